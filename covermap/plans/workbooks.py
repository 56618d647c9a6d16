"""Workbook upload jobs: audit uploads, and ingest their Data sheets into the landing table.

Ingest is idempotent per upload: parsed rows are written partitioned by ``file_id`` with
dynamic partition overwrite, so ingesting an upload again replaces its rows instead of
adding them, and uploads listed in the ingest log are skipped altogether. Each upload is
decoded once; its rows and its audit come from the same pass.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermap.sources import tables, workbooks
from covermap.sources.sinks import dataset_output, path_exists, rebalanced

LOG_COLUMNS = ["file_id", "path", "readable", "has_data_sheet", "data_rows", "reason"]


def workbook_file_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit each upload: readable, has a Data sheet, its rows and unreadable numeric cells."""
    audit = workbooks.workbook_audit(tables.workbook_files(spark, tables_dir))
    return audit.select("file_id", "path", "length", "readable", "has_data_sheet", "data_rows", "bad_numeric_cells")




def ingest_uploads(spark: SparkSession, uploads: DataFrame, landing_path: str, log_path: str) -> None:
    """Parse the uploads not yet in the ingest log, write their rows to the landing table
    (one partition per upload, replaced if it exists) and record every upload, with the
    reason when it could not be read, in the log."""
    pending = uploads
    if path_exists(spark, log_path):
        done = spark.read.parquet(log_path).select("file_id")
        pending = uploads.join(done, "file_id", "left_anti")
    decoded = workbooks.decoded_uploads(pending).persist(StorageLevel.MEMORY_AND_DISK)
    rows = rebalanced(workbooks.rows_of(decoded), ["file_id"])
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("file_id").parquet(landing_path))
    log = workbooks.audits_of(decoded).select(*LOG_COLUMNS).withColumn("ingested_at", F.current_timestamp())
    (log.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("file_id").parquet(log_path))
    decoded.unpersist()


def landing_rows(spark: SparkSession, landing_path: str) -> DataFrame:
    cols = [f.name for f in workbooks.ROW_SCHEMA.fields]
    if not path_exists(spark, landing_path):
        return spark.createDataFrame([], workbooks.ROW_SCHEMA)
    return spark.read.schema(workbooks.ROW_SCHEMA).parquet(landing_path).select(*cols)


def rejected_uploads(spark: SparkSession, log_path: str) -> DataFrame:
    """Uploads that could not be ingested, with their path and reason."""
    log = spark.read.parquet(log_path)
    return log.filter(~F.col("readable") | ~F.coalesce(F.col("has_data_sheet"), F.lit(False))).select(
        "file_id", "path", "reason")


def workbook_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every upload's Data sheet into the landing table and return its rows."""
    landing = dataset_output(spark, tables_dir, "workbook_landing")
    log = dataset_output(spark, tables_dir, "workbook_ingest_log")
    ingest_uploads(spark, tables.workbook_files(spark, tables_dir), landing, log)
    return landing_rows(spark, landing)
