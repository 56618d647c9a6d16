"""Summaries across deliveries: figures then and now, and visits merged from sheets and uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covermap.config import MAX_SCORE, TRACKED_SPECIES, VISIT_KEY
from covermap.functions.columns import is_visited, min_if_complete, nan_to_null, utc_date
from covermap.operators.clean import dedupe_records, registered_regions, visited_rows
from covermap.operators.reshape import presence_flag, stack_aggregates
from covermap.operators.summary import SURVEY_KEY, species_statistics
from covermap.operators.visits import utc_timestamp


def figure_revisions(records: DataFrame, registry: DataFrame, cutoff: str, species: tuple[str, ...] = TRACKED_SPECIES) -> DataFrame:
    """Species figures of each survey as they stood at ``cutoff`` (UTC) and as they stand now, for the
    surveys that had rows then and have gained some since.

    Both come from one pass: every figure is aggregated over all rows and over those landed by the
    cutoff.
    """
    rows = visited_rows(records, registry, ["region", "survey_number", "date", "loaded_at", *species])
    rows = rows.withColumn("then", F.col("loaded_at") <= utc_timestamp(cutoff))
    then, day = F.col("then"), utc_date("date")
    early = lambda value: F.when(then, value)
    n_then = F.count(early(F.lit(1)))
    aggregates = [
        F.when(F.count(early(day)) == n_then, F.min(early(day))).alias("obs_date_then"), min_if_complete(day).alias("obs_date_now"),
        n_then.alias("n_then"), F.count(F.lit(1)).alias("n_now"), F.max("loaded_at").alias("last_loaded")]
    for s in species:
        for name, value in (("then", early(F.col(s))), ("now", F.col(s))):
            aggregates += [F.count(F.when(value != 0, F.lit(1))).alias(f"count_{name}__{s}"),
                           F.coalesce(F.sum(value), F.lit(0.0)).alias(f"abundance_{name}__{s}")]
    surveys = rows.groupBy(*SURVEY_KEY).agg(*aggregates).filter("n_then > 0 and n_now > n_then")
    keys = [*SURVEY_KEY, "obs_date_then", "obs_date_now", "n_then", "n_now", "last_loaded"]
    long = stack_aggregates(surveys, keys, ["count_then", "count_now", "abundance_then", "abundance_now"], species)
    return long.select(
        *SURVEY_KEY, "species", "obs_date_then", "obs_date_now", "n_then", "n_now",
        (F.col("count_then") / F.col("n_then")).alias("frequency_then"), (F.col("count_now") / F.col("n_now")).alias("frequency_now"),
        "abundance_then", "abundance_now", "last_loaded")


def crew_effort(records: DataFrame, workbook_rows: DataFrame, species: tuple[str, ...] = TRACKED_SPECIES) -> DataFrame:
    """Visits, skipped sites and unreadable scores per crew, region and survey.

    ``workbook_rows`` carry the names of their ``unreadable`` cells; landed rows have NaN there. A
    site with a visited and a skipped row is visited.
    """
    keys = ["crew", *SURVEY_KEY]
    landed = dedupe_records(records, [*keys, "site", "sav_status", *species])
    amiss = sum((F.coalesce(F.isnan(s), F.lit(False)).cast("long") for s in species), F.lit(0))
    unread = F.size(F.array_intersect("unreadable", F.array(*map(F.lit, species)))).cast("long")
    columns = [*keys, "site", is_visited("sav_status").alias("visited")]
    rows = landed.select(*columns, amiss.alias("amiss")).unionByName(workbook_rows.select(*columns, unread.alias("amiss")))
    sites = rows.groupBy(*keys, "site").agg(F.max("visited").alias("visited"), F.sum("amiss").alias("amiss"))
    count = lambda condition: F.count(F.when(F.col("site").isNotNull() & condition, F.lit(1)))
    return sites.groupBy(*keys).agg(count(F.col("visited")).alias("visits"), count(~F.col("visited")).alias("skipped_sites"),
                                    F.sum("amiss").cast("long").alias("unreadable_scores"))


def latest_visits(records: DataFrame, workbook_rows: DataFrame, registry: DataFrame, species: tuple[str, ...] = TRACKED_SPECIES) -> DataFrame:
    """The version landed last of each visit (region, site, survey) from landed rows and workbook
    uploads, skipped ones included.

    ``workbook_rows`` have the ``modified_at`` of their upload. Of versions landed at once an upload's
    wins, then the larger record id, or the larger upload id and sheet row.
    """
    values = [F.col("sav_status"), *[nan_to_null(s).alias(s) for s in species]]
    landed = dedupe_records(records, [*VISIT_KEY, "loaded_at", "date", "sav_status", *species]).select(
        *VISIT_KEY, F.struct(F.col("loaded_at").alias("landed_at"), F.lit(0).alias("from_upload"), F.col("record_id").alias("source_id"),
                             F.lit(0).alias("sheet_row"), utc_date("date").alias("obs_date"), *values).alias("version"))
    uploaded = workbook_rows.select(
        *VISIT_KEY, F.struct(F.col("modified_at").alias("landed_at"), F.lit(1).alias("from_upload"), F.col("file_id").alias("source_id"),
                             F.col("sheet_row"), F.col("obs_date"), *values).alias("version"))
    rows = registered_regions(landed.unionByName(uploaded).dropna(subset=list(VISIT_KEY)), registry)
    return rows.groupBy(*VISIT_KEY).agg(F.max("version").alias("version")).select(*VISIT_KEY, "version.*")


def impossible_visits(visits: DataFrame, species: tuple[str, ...] = TRACKED_SPECIES) -> DataFrame:
    """Visits with a tracked cover outside 0 to 3."""
    amiss = F.lit(False)
    for s in species:
        amiss = amiss | F.coalesce(~F.col(s).between(0.0, MAX_SCORE), F.lit(False))
    return visits.filter(amiss)


def visit_summary(visits: DataFrame, species: tuple[str, ...] = TRACKED_SPECIES) -> DataFrame:
    """Species statistics per region and survey over visits, one row each, with the share of visits
    that have any vegetation."""
    stats = species_statistics(visits.filter(is_visited("sav_status")), SURVEY_KEY, species, obs_date=F.col("obs_date"),
                               survey_measures={"presence_frequency": F.avg(presence_flag(species))})
    return stats.drop("species_ord")
