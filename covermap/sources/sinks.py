"""Writers for job outputs.

Tables are written as Parquet partitioned by their natural key (region or layer). Every run
writes a folder of its own and then names it in a manifest, so a table always equals the input
of its latest finished run.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from covermap.session import checkpoint_dir, output_dir


def new_folder(spark: SparkSession) -> str:
    """Path of a folder in the shared checkpoint folder that nothing has used yet."""
    return f"{checkpoint_dir(spark)}/tables-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and return the written table.

    Cuts the lineage: later steps read files that survive the loss of any executor, and the
    planner knows the table's real size. Each call writes a folder of its own.
    """
    spark = df.sparkSession
    path = new_folder(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def dataset_output(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Output folder of job ``name`` for the input tables in ``tables_dir``.

    Outputs of different input folders never share a folder, so partitions of one dataset
    cannot leak into another's results.
    """
    tag = hashlib.sha1(os.path.abspath(tables_dir).encode()).hexdigest()[:12]
    base = os.path.basename(os.path.normpath(tables_dir)) or "tables"
    return output_dir(spark, f"{base}-{tag}/{name}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def rebalanced(df: DataFrame, cols: list[str]) -> DataFrame:
    """Group rows by the partition columns before a partitioned write, so each task writes few
    partition folders; adaptive execution splits a hot partition value over several tasks
    and merges small ones (the ``REBALANCE`` hint)."""
    return df.hint("rebalance", *cols)


MANIFEST = "run string, parts array<string>"


def _folder_column(partition_by: str) -> str:
    return f"{partition_by}_folder"


def write_run(df: DataFrame, path: str, partition_by: str | None = "region", parts: list[str] | None = None,
              adds: bool = False) -> str:
    """Write ``df`` as a new run below ``path`` and return the run's name.

    Each run has a folder of its own. Its name goes into the manifest once all is written, so
    readers see either a whole run or none of it, and rows that left the input are gone. Files
    are partitioned by a copy of the column, which leaves the column itself, empty texts
    included, as it was.

    ``parts`` lists the values of the column that the run replaces; the rest of the table stays as
    earlier runs left it. Without it the run is the whole table, or with ``adds`` further rows of it.
    With ``partition_by=None`` the files are not partitioned, so their number doesn't grow with the
    column's values.
    """
    run = f"run-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    if parts is not None:
        df = df.filter(F.col(partition_by).isin(list(parts)))
    if partition_by is None:
        df.write.parquet(f"{path}/{run}")
    else:
        folder = _folder_column(partition_by)
        (rebalanced(df.withColumn(folder, F.col(partition_by)), [folder]).write.partitionBy(folder).parquet(f"{path}/{run}"))
    manifest = df.sparkSession.createDataFrame([(run, [] if adds else parts)], MANIFEST)
    manifest.coalesce(1).write.mode("append").parquet(f"{path}/manifest")
    return run


def read_runs(spark: SparkSession, path: str, schema: StructType, latest: bool = True, partition_by: str = "region",
              only: list[str] | None = None) -> DataFrame | None:
    """The table as the finished runs below ``path`` left it, or the rows of all runs; None before
    the first one. ``only`` limits it to some values of the partition column, whose folders alone
    are read."""
    if not path_exists(spark, f"{path}/manifest/_SUCCESS"):
        return None
    runs = sorted(tuple(r) for r in spark.read.schema(MANIFEST).parquet(f"{path}/manifest").collect())
    table, replaced = None, set()
    for run, parts in reversed(runs):
        rows = _read(spark, schema, f"{path}/{run}", partition_by, only, replaced if latest else set())
        table = rows if table is None else table.unionByName(rows)
        if latest and parts is None:
            break
        replaced |= set(parts or [])
    return table


def _read(spark: SparkSession, schema: StructType, run: str, partition_by: str, only: list[str] | None = None,
          without: set[str] | frozenset = frozenset()) -> DataFrame:
    """Rows of one run, reading only the folders of wanted partition values."""
    folder = _folder_column(partition_by)
    rows = spark.read.schema(StructType([*schema.fields, StructField(folder, StringType())])).parquet(run)
    if only is not None:
        rows = rows.filter(F.col(folder).isin(list(only)))
    if without:
        rows = rows.filter(F.col(folder).isNull() | ~F.col(folder).isin(sorted(without)))
    return rows.select(*schema.names)


def write_partitioned(df: DataFrame, path: str, partition_by: str = "region", parts: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path``, or some ``parts`` of it, by ``df`` and return it as written."""
    run = write_run(df, path, partition_by, parts)
    if parts is not None:
        return read_runs(df.sparkSession, path, df.schema, partition_by=partition_by)
    return _read(df.sparkSession, df.schema, f"{path}/{run}", partition_by)
