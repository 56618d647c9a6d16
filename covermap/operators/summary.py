"""Per-survey species statistics: frequency, abundance, relative coverage and presence.

Statistics are aggregated on wide rows (one row per visit) and unpivoted afterwards, so the
shuffle carries one partial row per group instead of eight per visit. Every aggregate is
combinable, so Spark pre-aggregates map-side and a hot region or survey never reaches one
task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covermap.config import MAX_SCORE, TRACKED_SPECIES
from covermap.functions.columns import min_if_complete, utc_date
from covermap.operators.clean import (
    content_columns,
    dedupe_records,
    drop_unvisited,
    registered_regions,
    visited_rows,
    zero_filled,
)
from covermap.operators.reshape import presence_flag, stack_aggregates

SURVEY_KEY = ["region", "survey_number"]


def _species_measures(species: tuple[str, ...]) -> list[Column]:
    aggs = []
    for s in species:
        aggs.append(F.count(F.when(F.col(s) != 0, F.lit(1))).alias(f"count__{s}"))
        aggs.append(F.coalesce(F.sum(s), F.lit(0.0)).alias(f"abundance__{s}"))
    return aggs


def species_statistics(rows: DataFrame, keys: list[str] = SURVEY_KEY,
                       species: tuple[str, ...] = TRACKED_SPECIES,
                       max_score: float = MAX_SCORE, obs_date: Column | None = None,
                       survey_measures: dict[str, Column] | None = None) -> DataFrame:
    """One row per ``keys`` and species: n, count, frequency, abundance, relative coverage and
    the survey's earliest date (null when any date is null).

    ``rows`` must already be deduplicated and filtered; a null key value is a group. ``obs_date``
    is the date of a row if it isn't that of its ``date`` timestamp; ``survey_measures`` are
    aggregates of the whole group to add as columns.
    """
    extra = survey_measures or {}
    wide = rows.groupBy(*keys).agg(
        min_if_complete(utc_date("date") if obs_date is None else obs_date).alias("obs_date"),
        F.count(F.lit(1)).alias("n"),
        *_species_measures(species),
        *[measure.alias(name) for name, measure in extra.items()],
    )
    long = stack_aggregates(wide, keys + ["obs_date", "n", *extra], ["count", "abundance"], species)
    return long.select(
        *keys,
        "species",
        "species_ord",
        "obs_date",
        "n",
        "count",
        (F.col("count") / F.col("n")).alias("frequency"),
        F.col("abundance").cast("double").alias("abundance"),
        (F.col("abundance") / F.lit(max_score) / F.col("n") * F.lit(100.0)).alias("relative_coverage"),
        *extra,
    )


CONFLICT = "rows agree except in tracked covers"


def distinct_visits(rows: DataFrame) -> DataFrame:
    """Distinct visit contents with tracked covers zero-filled, comparing every column except
    the landing identifiers (nulls compare equal)."""
    df = zero_filled(rows)
    return df.select(*content_columns(df)).distinct()


def checked_distinct_visits(rows: DataFrame, species: tuple[str, ...] = TRACKED_SPECIES) -> DataFrame:
    """Distinct visit contents (as :func:`distinct_visits`) that fail the job, naming the
    group, when two rows agree on everything but the tracked covers.

    One combinable hash aggregate: per non-cover content, each species' least and greatest
    cover. They differ exactly when the group holds conflicting rows.
    """
    df = zero_filled(rows, species)
    non_cover = [c for c in content_columns(df) if c not in species]
    bounds = []
    for s in species:
        bounds += [F.min(s).alias(s), F.max(s).alias(f"__hi_{s}")]
    grouped = df.groupBy(*non_cover).agg(*bounds)
    differ = None
    for s in species:
        d = F.col(s) != F.col(f"__hi_{s}")
        differ = d if differ is None else differ | d
    named = F.to_json(F.struct(*[F.col(c) for c in ("region", "site", "survey_number", "source_file", "date")
                                 if c in non_cover]))
    msg = F.concat(F.lit(f"{CONFLICT}: "), named)
    guard = F.when(differ, F.raise_error(msg)).otherwise(F.lit(True))
    return grouped.filter(guard).select(*non_cover, *species)


def presence_by_survey(visits: DataFrame, keys: list[str] = SURVEY_KEY,
                       species: tuple[str, ...] = TRACKED_SPECIES) -> DataFrame:
    """Per survey: distinct visits, those with any tracked cover, and their share."""
    return (
        visits.withColumn("__present", presence_flag(species))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_visits"), F.sum("__present").cast("long").alias("n_present"))
        .withColumn("presence_frequency", F.col("n_present") / F.col("n_visits"))
    )


def presence_frequency(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Share of distinct site visits per region and survey where any tracked species was
    recorded. Repeated visits count once here, unlike in the per-species counts."""
    rows = registered_regions(drop_unvisited(records), registry)
    return presence_by_survey(distinct_visits(rows)).select(
        *SURVEY_KEY, "n_visits", "n_present", "presence_frequency")


def abundance_and_frequency(records: DataFrame, registry: DataFrame,
                            species: tuple[str, ...] = TRACKED_SPECIES) -> DataFrame:
    """Per registered region, survey and species: sites visited, sites with the species,
    frequency, summed cover, relative coverage and the survey's presence frequency.

    Fails when rows agree except in tracked covers, because the presence step would have to
    choose between them.
    """
    visited = drop_unvisited(registered_regions(records, registry))
    stats = species_statistics(
        dedupe_records(visited, ["region", "survey_number", "date", *species]), SURVEY_KEY, species)
    presence = presence_by_survey(checked_distinct_visits(visited, species), SURVEY_KEY, species)
    joined = stats.join(
        presence.withColumnRenamed("region", "__r").withColumnRenamed("survey_number", "__s"),
        (stats["region"] == F.col("__r")) & stats["survey_number"].eqNullSafe(F.col("__s")),
        "left",
    )
    return joined.select(
        "region", "survey_number", "species", "obs_date", "n", "count", "frequency", "abundance",
        "relative_coverage", "presence_frequency",
    )


def all_region_summary(records: DataFrame, species: tuple[str, ...] = TRACKED_SPECIES) -> DataFrame:
    """Species statistics for every region text in the data, registered or not, with the
    survey-number consistency check per group."""
    rows = visited_rows(records, columns=["region", "survey_number", "date", *species])
    wide = rows.groupBy("region", "survey_number").agg(
        min_if_complete(utc_date("date")).alias("obs_date"),
        F.count(F.lit(1)).alias("n"),
        F.min("survey_number").alias("survey_min"),
        F.max("survey_number").alias("survey_max"),
        *_species_measures(species),
    )
    keys = ["region", "survey_number", "obs_date", "n", "survey_min", "survey_max"]
    long = stack_aggregates(wide, keys, ["count", "abundance"], species)
    return long.select(
        "region", "survey_number", "species", "obs_date", "n", "count",
        (F.col("count") / F.col("n")).alias("frequency"),
        F.col("abundance").cast("double").alias("abundance"),
        "survey_min", "survey_max",
        (F.col("survey_max") - F.col("survey_min")).alias("survey_spread"),
    )


def normalized_season(season: str = "season") -> Column:
    """'Wet' or 'Dry' whatever the case and surrounding space; anything else is null."""
    s = F.lower(F.regexp_replace(F.col(season), r"^\s+|\s+$", ""))
    return F.when(s == "wet", F.lit("Wet")).when(s == "dry", F.lit("Dry"))


def season_summary(records: DataFrame, registry: DataFrame,
                   species: tuple[str, ...] = TRACKED_SPECIES) -> DataFrame:
    """Species frequency and abundance per region, water year and season."""
    rows = visited_rows(records, registry, ["region", "water_year", "season", "survey_number", *species])
    rows = rows.withColumn("season", normalized_season())
    keys = ["region", "water_year", "season"]
    wide = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_visits"),
        F.countDistinct("survey_number").alias("n_surveys"),
        *_species_measures(species),
    )
    long = stack_aggregates(wide, keys + ["n_visits", "n_surveys"], ["count", "abundance"], species)
    return long.select(
        *keys, "species", "n_visits", "n_surveys", "count",
        (F.col("count") / F.col("n_visits")).alias("frequency"),
        F.col("abundance").cast("double").alias("abundance"),
        (F.col("abundance") / F.col("n_visits")).alias("mean_cover"),
    )


def complex_season_rollup(records: DataFrame, registry: DataFrame,
                          species: tuple[str, ...] = TRACKED_SPECIES) -> DataFrame:
    """Species frequency per water year and season at three levels: each cell (region), each
    treatment complex (region text before the first '_') and all cells together.

    The cell level is aggregated from the rows once; the coarser levels are sums of that small
    result, so the big table is scanned and shuffled a single time.
    """
    rows = visited_rows(records, registry, ["region", "water_year", "season", *species])
    rows = rows.withColumn("season", normalized_season())
    keys = ["region", "water_year", "season"]
    counts = [F.count(F.when(F.col(s) != 0, F.lit(1))).alias(f"count__{s}") for s in species]
    cells = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_visits"), *counts)
    measure_cols = ["n_visits"] + [f"count__{s}" for s in species]
    complexes = (
        cells.withColumn("complex", F.substring_index("region", "_", 1))
        .groupBy("complex", "water_year", "season")
        .agg(*[F.sum(c).alias(c) for c in measure_cols])
    )
    everything = cells.groupBy("water_year", "season").agg(*[F.sum(c).alias(c) for c in measure_cols])
    levels = (
        cells.select(F.lit("region").alias("level"), F.col("region").alias("key"), "water_year", "season", *measure_cols)
        .unionByName(complexes.select(F.lit("complex").alias("level"), F.col("complex").alias("key"),
                                      "water_year", "season", *measure_cols))
        .unionByName(everything.select(F.lit("all").alias("level"), F.lit(None).cast("string").alias("key"),
                                       "water_year", "season", *measure_cols))
    )
    long = stack_aggregates(levels, ["level", "key", "water_year", "season", "n_visits"], ["count"], species)
    return long.select(
        "level", "key", "water_year", "season", "species",
        F.col("n_visits").cast("long").alias("n_visits"),
        F.col("count").cast("long").alias("count"),
        (F.col("count") / F.col("n_visits")).alias("frequency"),
    )
