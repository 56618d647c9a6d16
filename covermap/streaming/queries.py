"""Streaming jobs run over a folder of landed tables until all available input is consumed.

Each job keeps its checkpoint and tables in the job's output folder, so running it again
resumes from the checkpoint: finished input is not read again, and the returned table is the
maintained result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from covermap.operators import ranking, summary
from covermap.sources import tables, workbooks
from covermap.sources.sinks import dataset_output, path_exists, read_runs
from covermap.streaming import jobs


def _table_stream_source(tables_dir: str, name: str) -> str:
    """Glob naming one table file, so a file stream can watch it like a landing folder."""
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"


def _paths(spark: SparkSession, tables_dir: str, name: str) -> dict[str, str]:
    base = dataset_output(spark, tables_dir, name)
    return {k: f"{base}/{k}" for k in ("checkpoint", "state", "out")}


def _maintained(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The latest finished version of a table that a stream maintains; empty before the first."""
    table = read_runs(spark, path, like.schema)
    return spark.createDataFrame([], like.schema) if table is None else table


def _read(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], like.schema)
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def survey_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed survey rows streamed in landing order, one row per record_id."""
    p = _paths(spark, tables_dir, "survey_stream_ingest")
    jobs.survey_stream_ingest(spark, _table_stream_source(tables_dir, "sav_records"), p["out"], p["checkpoint"])
    like = jobs.typed_stream_rows(tables.sav_records(spark, tables_dir))
    return spark.read.schema(like.schema).parquet(p["out"]).select(*like.columns)


def streaming_species_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-survey species summary maintained from the sheet-row stream."""
    p = _paths(spark, tables_dir, "streaming_species_summary")
    registry = tables.cell_registry(spark, tables_dir)
    jobs.streaming_species_summary(spark, _table_stream_source(tables_dir, "sav_records"), registry,
                                   p["state"], p["out"], p["checkpoint"])
    like = summary.abundance_and_frequency(tables.sav_records(spark, tables_dir), registry)
    return _maintained(spark, p["out"], like)


def streaming_dominant_species(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dominant species per site and display month maintained from the sheet-row stream."""
    p = _paths(spark, tables_dir, "streaming_dominant_species")
    registry = tables.cell_registry(spark, tables_dir)
    jobs.streaming_dominant_species(spark, _table_stream_source(tables_dir, "sav_records"), registry,
                                    p["state"], p["out"], p["checkpoint"])
    like = ranking.dominant_species(tables.sav_records(spark, tables_dir), registry)
    return _maintained(spark, p["out"], like)


def streaming_arrival_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows per region and arrival day from the sheet-row stream."""
    p = _paths(spark, tables_dir, "streaming_arrival_counts")
    jobs.streaming_arrival_counts(spark, _table_stream_source(tables_dir, "sav_records"), p["out"], p["checkpoint"])
    like = jobs.arrival_counts(tables.sav_records(spark, tables_dir))
    return _maintained(spark, p["out"], like)


def workbook_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workbook rows ingested from the upload stream, one row per upload and sheet row."""
    p = _paths(spark, tables_dir, "workbook_stream_ingest")
    jobs.workbook_stream_ingest(spark, _table_stream_source(tables_dir, "workbook_files"), p["out"],
                                f"{p['state']}/rejected", p["checkpoint"])
    like = spark.createDataFrame([], workbooks.ROW_SCHEMA)
    return _read(spark, p["out"], like)
