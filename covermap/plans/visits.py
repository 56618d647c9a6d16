"""Landing jobs for sheet rows: the typed survey table with its quarantine, and the
current-visit table maintained by idempotent merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermap.operators import visits
from covermap.sources import tables
from covermap.sources.sinks import dataset_output, read_runs, write_partitioned, write_run

DEFAULT_CUTOFF = "2024-01-01 00:00:00"


def survey_sheet_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land sheet rows as the typed survey table, partitioned by region; rows with an
    impossible tracked cover also go to a quarantine table."""
    typed = visits.typed_survey(tables.sav_records(spark, tables_dir))
    out = write_partitioned(typed, dataset_output(spark, tables_dir, "typed_survey"))
    write_partitioned(out.filter(~F.col("cover_ok")), dataset_output(spark, tables_dir, "typed_survey_quarantine"))
    return out




def merge_visit_batch(spark: SparkSession, batch: DataFrame, log_path: str) -> DataFrame:
    """Merge a batch of landed rows into the visit version log at ``log_path`` and return
    the current-visit table.

    A merge appends the versions that the log doesn't hold yet, as a run of its own; nothing is
    rewritten. Repeating a batch, or merging batches in any order, gives the same visits.
    """
    incoming = visits.visit_versions(batch)
    known = read_runs(spark, log_path, incoming.schema, latest=False)
    write_run(incoming if known is None else incoming.subtract(known), log_path)
    return visits.current_visits(read_runs(spark, log_path, incoming.schema, latest=False))


def survey_visit_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert all landed rows into the persistent visit table: the latest delivery of each
    visit plus its number of versions."""
    log_path = dataset_output(spark, tables_dir, "visit_versions")
    return merge_visit_batch(spark, tables.sav_records(spark, tables_dir), log_path)


def survey_visits_as_of(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """The current-visit table as it stood at ``cutoff`` (UTC landing time)."""
    versions = visits.visit_versions(tables.sav_records(spark, tables_dir))
    return visits.current_visits(versions, cutoff=cutoff, with_versions=False)

