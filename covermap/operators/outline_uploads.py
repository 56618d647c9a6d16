"""Outlines from uploads: sets of outline workbooks, and shapefiles that replace outlines in use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from covermap.functions.columns import degrees, trim_space
from covermap.operators.spatial import explode_vertices, project_vertices, registry_layers
from covermap.sources.workbooks import decoded_uploads, headed_cells, rows_of

REGISTRY_FILE = "Cell Outline Names.xlsx"
# Columns of a set's registry by position, under the names that the loader types as text.
REGISTRY_COLUMNS = (("REGION", "region"), ("LAYER", "cell"))

# Shapefile layers are named after the region; the outline layer adds this.
LAYER_SUFFIX = "_11"

OUTLINE_SCHEMA = T.StructType([
    T.StructField("region", T.StringType()), T.StructField("layer", T.StringType()), T.StructField("source", T.StringType()),
    T.StructField("file_id", T.LongType()), T.StructField("piece", T.IntegerType()), T.StructField("ring_id", T.IntegerType()),
    T.StructField("vertex_seq", T.IntegerType()), T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])


def _placed(files: DataFrame) -> DataFrame:
    """Workbook uploads with their folder (the set) and the layer that the file name gives."""
    name = F.regexp_extract("path", "([^/]*)$", 1)
    return files.withColumns({"folder": F.regexp_replace("path", "/?[^/]*$", ""), "name": name,
                              "layer": trim_space(F.regexp_replace(name, "(?i)[.]xlsx$", ""))}).filter(name.rlike("(?i)[.]xlsx$"))


def set_registries(files: DataFrame) -> DataFrame:
    """Registered (folder, region, layer) of every set, each once, from its registry workbook."""
    own = _placed(files).filter(F.col("name") == REGISTRY_FILE)
    rows = rows_of(decoded_uploads(own, sheet=None, columns=REGISTRY_COLUMNS), REGISTRY_COLUMNS)
    pairs = rows.join(own.select("file_id", "folder"), "file_id").select("folder", "region", trim_space("cell").alias("layer"))
    return pairs.filter("trim(region) <> '' and layer <> ''").distinct()


def outline_cells(files: DataFrame, registered: DataFrame) -> DataFrame:
    """Longitude and latitude texts of the registered layers' workbooks, with one row a workbook that
    tells whether it was read (see ``headed_cells``)."""
    own = _placed(files).filter(F.col("name") != REGISTRY_FILE).join(registered, ["folder", "layer"], "left_semi")
    return headed_cells(own, ("long", "lat")).join(own.select("file_id", "folder", "layer"), "file_id")


def outline_rows(registered: DataFrame, cells: DataFrame) -> DataFrame:
    """One row per registered region and row of its layer's workbook, in drawing order by sheet_row."""
    return cells.filter("sheet_row is not null").join(registered, ["folder", "layer"]).select(
        "file_id", "region", "sheet_row", "folder", "layer",
        degrees(F.get("cells", F.lit(0))).alias("long"), degrees(F.get("cells", F.lit(1))).alias("lat"))


def layers_without_workbook(registered: DataFrame, cells: DataFrame) -> DataFrame:
    """Registered layers that have no workbook that can be read, with the problem if there is one."""
    files = cells.filter("sheet_row is null")
    read = files.filter("problem is null")
    problems = files.groupBy("folder", "layer").agg(F.max("problem").alias("problem"))
    return registered.join(read, ["folder", "layer"], "left_anti").join(problems, ["folder", "layer"], "left").select(
        "folder", "region", "layer", F.coalesce("problem", F.lit("no workbook")).alias("problem"))


def latest_uploads(features: DataFrame, registry: DataFrame) -> DataFrame:
    """The shapefile in force for each registered region: of those with a vertex the latest, ties to
    the larger file id. A damaged upload has no features and so changes nothing."""
    drawn = features.filter(F.exists("rings", lambda ring: F.size(ring) > 0)).select(
        F.concat("layer", F.lit(LAYER_SUFFIX)).alias("layer"), F.struct("modified_at", "file_id").alias("upload"))
    newest = drawn.groupBy("layer").agg(F.max("upload").alias("upload"))
    return registry_layers(registry).join(newest, "layer").select("region", "layer", "upload.file_id")


def uploaded_outlines(features: DataFrame, latest: DataFrame) -> DataFrame:
    """Vertices of the uploads in ``latest`` in degrees; a shape's record number is its piece."""
    shapes = features.filter("rings is not null").select(
        F.col("file_id").alias("shape_id"), F.col("layer"), F.col("record").alias("part_id"), "rings")
    vertices = project_vertices(explode_vertices(shapes)).drop("layer")
    return vertices.join(latest, F.col("shape_id") == F.col("file_id")).select(
        "region", "layer", F.lit("upload").alias("source"), "file_id", F.col("part_id").alias("piece"), "ring_id", "vertex_seq", "lon", "lat")
