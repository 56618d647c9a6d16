"""Declared schemas and readers for the landed survey tables.

Every reader takes the folder that holds the tables and reads with a declared schema, so a
scan never infers types and column pruning and filter pushdown reach the Parquet files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from covermap.config import OTHER_TAXA, TRACKED_SPECIES

COVER_COLUMNS = TRACKED_SPECIES + OTHER_TAXA

SAV_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("file_row", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("date", T.TimestampType()),
        T.StructField("region", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("survey_number", T.IntegerType()),
        T.StructField("sav_status", T.StringType()),
        T.StructField("water_year", T.IntegerType()),
        T.StructField("season", T.StringType()),
        T.StructField("cell", T.StringType()),
        T.StructField("lat_dd", T.StringType()),
        T.StructField("long_dd", T.StringType()),
        T.StructField("water_depth_ft", T.DoubleType()),
    ]
    + [T.StructField(name, T.DoubleType()) for name in COVER_COLUMNS]
    + [
        T.StructField("crew", T.StringType()),
        T.StructField("comments", T.StringType()),
    ]
)

CELL_REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("layer", T.StringType()),
        T.StructField("display_name", T.StringType()),
    ]
)

OUTLINE_POINTS_SCHEMA = T.StructType(
    [
        T.StructField("point_id", T.LongType()),
        T.StructField("layer", T.StringType()),
        T.StructField("piece", T.IntegerType()),
        T.StructField("point_order", T.IntegerType()),
        T.StructField("long", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("hole", T.BooleanType()),
    ]
)

XY = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])

CELL_SHAPES_SCHEMA = T.StructType(
    [
        T.StructField("shape_id", T.LongType()),
        T.StructField("layer", T.StringType()),
        T.StructField("part_id", T.IntegerType()),
        T.StructField("rings", T.ArrayType(T.ArrayType(XY))),
    ]
)

# A listing of uploaded files with their content.
UPLOADS_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

SCHEMAS = {
    "sav_records": SAV_RECORDS_SCHEMA,
    "cell_registry": CELL_REGISTRY_SCHEMA,
    "outline_points": OUTLINE_POINTS_SCHEMA,
    "cell_shapes": CELL_SHAPES_SCHEMA,
    "workbook_files": UPLOADS_SCHEMA,
    "shapefile_files": UPLOADS_SCHEMA,
    "outline_workbooks": UPLOADS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def sav_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sav_records")


def cell_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cell_registry")


def outline_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "outline_points")


def cell_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cell_shapes")


def workbook_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "workbook_files")


def shapefile_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shapefile_files")


def outline_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "outline_workbooks")
