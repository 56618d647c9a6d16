"""Survey summary jobs over a folder of landed tables.

Each job takes a session and the folder holding the tables, and returns its result as a
DataFrame. Jobs whose output feeds other systems also write it, partitioned by region, and
return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermap.config import TRACKED_SPECIES
from covermap.functions.columns import region_label as region_label_expr
from covermap.functions.columns import utc_date
from covermap.operators import clean, history, quality, ranking, reshape, summary
from covermap.sources import tables
from covermap.sources.sinks import dataset_output, write_partitioned


def _inputs(spark: SparkSession, tables_dir: str, regions: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Landed rows, of chosen regions if given, and the cell registry."""
    records = tables.sav_records(spark, tables_dir)
    return (records if regions is None else clean.filter_regions(records, regions)), tables.cell_registry(spark, tables_dir)


def tidy_survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visited rows with UTC observation dates and display labels, written by region."""
    df = clean.tidy_survey(tables.sav_records(spark, tables_dir))
    return write_partitioned(df, dataset_output(spark, tables_dir, "tidy_survey"))


def long_cover_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per visited record and tracked species, covers as given."""
    rows = clean.visited_rows(tables.sav_records(spark, tables_dir),
                              columns=["region", "site", "survey_number", "date", *TRACKED_SPECIES])
    rows = rows.withColumn("obs_date", utc_date("date"))
    long = reshape.unpivot_cover(rows, ["record_id", "region", "site", "survey_number", "obs_date"])
    return long.select("record_id", "species", "region", "site", "survey_number", "obs_date",
                       F.col("species_ord").cast("int").alias("species_ord"), "cover")


def abundance_and_frequency_table(spark: SparkSession, tables_dir: str, regions: list[str] | None = None) -> DataFrame:
    """The per-survey species summary of all registered cells or of chosen ones, not written."""
    records, registry = _inputs(spark, tables_dir, regions)
    return summary.abundance_and_frequency(records, registry)


def abundance_and_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region, survey and species statistics, written by region. Fails on rows that agree
    except in tracked covers, and then lists all of them in a table of their own."""
    df = abundance_and_frequency_table(spark, tables_dir)
    try:
        return write_partitioned(df, dataset_output(spark, tables_dir, "abundance_and_frequency"))
    except Exception as exc:
        if summary.CONFLICT not in str(exc):
            raise
        raise _conflicts(spark, tables_dir) from exc


def _conflicts(spark: SparkSession, tables_dir: str, shown: int = 100) -> ValueError:
    """An error that names the conflicting groups and the table that holds the whole list."""
    records, registry = _inputs(spark, tables_dir)
    path = dataset_output(spark, tables_dir, "conflicting_rows")
    found = write_partitioned(quality.conflicting_duplicates(
        clean.drop_unvisited(clean.registered_regions(records, registry))), path)
    keys = found.select("region", "site", "survey_number").distinct()
    names = "; ".join("/".join(map(str, row)) for row in keys.orderBy(*keys.columns).limit(shown).collect())
    return ValueError(f"{summary.CONFLICT} ({keys.count()} visits, all listed in {path}): {names}")


def presence_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    records, registry = _inputs(spark, tables_dir)
    return summary.presence_frequency(records, registry)


def wide_presence_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct visits back in wide form with a vegetation-present flag; fails on rows that
    agree except in tracked covers."""
    rows = clean.drop_unvisited(tables.sav_records(spark, tables_dir))
    visits = summary.checked_distinct_visits(rows)
    return visits.select(
        "region", "site", "survey_number", "source_file", utc_date("date").alias("obs_date"),
        *TRACKED_SPECIES, reshape.presence_flag().alias("present"))


def region_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display label of every region code found in the rows or the registry."""
    records, registry = _inputs(spark, tables_dir)
    codes = records.select("region").unionByName(registry.select("region")).filter(
        F.col("region").isNotNull()).distinct()
    return codes.select("region", region_label_expr("region").alias("cell_name"))


def survey_display_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    records, registry = _inputs(spark, tables_dir)
    located = clean.located_rows(records, registry, ["region", "survey_number", "date"])
    return ranking.survey_display_dates(located).select(
        "region", "survey_number", "first_date", "display_date", "n_rows")


def site_total_cover(spark: SparkSession, tables_dir: str) -> DataFrame:
    records, registry = _inputs(spark, tables_dir)
    return ranking.site_total_cover(records, registry)


def all_region_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.all_region_summary(tables.sav_records(spark, tables_dir))


def season_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    records, registry = _inputs(spark, tables_dir)
    return summary.season_summary(records, registry)


def complex_season_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    records, registry = _inputs(spark, tables_dir)
    return summary.complex_season_rollup(records, registry)


def species_frequency_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    records, registry = _inputs(spark, tables_dir)
    return history.species_frequency_change(records, registry)


def site_species_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    records, registry = _inputs(spark, tables_dir)
    return history.site_species_turnover(records, registry)


def frequency_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend of species frequency per year; reads the same per-survey statistics as the
    summary job."""
    records, registry = _inputs(spark, tables_dir)
    rows = clean.visited_rows(records, registry, ["region", "survey_number", "date", *TRACKED_SPECIES])
    return history.frequency_trend(summary.species_statistics(rows))


def survey_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.survey_completeness(tables.sav_records(spark, tables_dir))


def survey_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    records, registry = _inputs(spark, tables_dir)
    return quality.survey_calendar(records, registry)


def approx_distinct_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.approx_distinct_sites(tables.sav_records(spark, tables_dir))


def approx_total_cover_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    records, registry = _inputs(spark, tables_dir)
    return quality.approx_total_cover_quantiles(ranking.site_total_cover(records, registry))
