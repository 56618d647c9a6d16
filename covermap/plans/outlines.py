"""Outline and location jobs: vertex tables in feet and degrees, ring checks, sites outside
their cell, position drift and the interpolated cover grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from covermap.operators import kriging, outline_uploads, ranking, spatial
from covermap.session import checkpoint_dir
from covermap.sources import tables
from covermap.sources.shapefiles import shapefile_features, shapefile_inventory
from covermap.sources.sinks import dataset_output, read_runs, write_partitioned


def explode_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spatial.explode_vertices(tables.cell_shapes(spark, tables_dir))


def shapefile_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features of all uploaded shapefile layers in State Plane feet; layers that can't be read
    are listed with their problem."""
    return shapefile_features(tables.shapefile_files(spark, tables_dir))


def shapefile_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State of every shapefile upload: its files, whether it is complete, and its shapes."""
    return shapefile_inventory(tables.shapefile_files(spark, tables_dir), tables.cell_registry(spark, tables_dir))


def outline_workbook_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outline of every registered cell from sets of outline workbooks, each set read through its
    own registry workbook. The registry rows and the registered layers without a readable workbook
    are written as tables."""
    checkpoint_dir(spark)
    files = tables.outline_workbooks(spark, tables_dir)
    registered = outline_uploads.set_registries(files).checkpoint()
    cells = outline_uploads.outline_cells(files, registered).checkpoint()
    write_partitioned(registered, dataset_output(spark, tables_dir, "outline_registries"))
    write_partitioned(outline_uploads.layers_without_workbook(registered, cells),
                      dataset_output(spark, tables_dir, "outline_layers_missing"))
    return outline_uploads.outline_rows(registered, cells)


def refresh_outlines(spark: SparkSession, kept: DataFrame, features: DataFrame, registry: DataFrame, path: str) -> DataFrame:
    """Bring the outline table at ``path`` up to date and return it.

    A region whose newest readable upload is in the table already stays as it is. All others are
    replaced, and their old vertices go. Regions without an upload have the outline in ``kept``.
    """
    latest = outline_uploads.latest_uploads(features, registry).checkpoint()
    current = read_runs(spark, path, outline_uploads.OUTLINE_SCHEMA)
    kept = kept.join(latest.select("region"), "region", "left_anti")
    whole = outline_uploads.uploaded_outlines(features, latest).unionByName(kept.select(
        "region", "layer", F.lit("kept").alias("source"), F.lit(None).cast("long").alias("file_id"), "piece", "ring_id", "vertex_seq", "lon", "lat"))
    if current is None:
        return write_partitioned(whole, path)
    same = latest.join(current.filter("source = 'upload'").select("region", "file_id").distinct(), ["region", "file_id"], "left_semi")
    regions = current.select("region").union(registry.select("region")).distinct()
    changed = [row.region for row in regions.join(same, "region", "left_anti").collect()]
    return write_partitioned(whole, path, parts=changed) if changed else current


def outline_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlines in use after each registered cell's newest readable shapefile upload has replaced
    its outline."""
    checkpoint_dir(spark)
    registry = tables.cell_registry(spark, tables_dir)
    kept = spatial.outline_load(registry, tables.outline_points(spark, tables_dir), tables.cell_shapes(spark, tables_dir))
    features = shapefile_features(tables.shapefile_files(spark, tables_dir)).checkpoint()
    return refresh_outlines(spark, kept, features, registry, dataset_output(spark, tables_dir, "outlines_in_use"))


def outline_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feet outlines converted to degrees and written as one vertex table per layer."""
    df = spatial.outline_build(tables.cell_shapes(spark, tables_dir))
    return write_partitioned(df, dataset_output(spark, tables_dir, "outline_build"), "layer")


def outline_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every registered cell's outline in degrees from either source, written by region."""
    df = spatial.outline_load(tables.cell_registry(spark, tables_dir), tables.outline_points(spark, tables_dir),
                              tables.cell_shapes(spark, tables_dir))
    return write_partitioned(df, dataset_output(spark, tables_dir, "outline_load"))


def outline_ring_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spatial.ring_check(tables.outline_points(spark, tables_dir), tables.cell_shapes(spark, tables_dir))


def sites_outside_outline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spatial.sites_outside_outline(
        tables.sav_records(spark, tables_dir), tables.cell_registry(spark, tables_dir),
        tables.outline_points(spark, tables_dir), tables.cell_shapes(spark, tables_dir))


def site_location_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spatial.site_location_drift(tables.sav_records(spark, tables_dir))


def cover_interpolation_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    dominant = ranking.dominant_species(tables.sav_records(spark, tables_dir), tables.cell_registry(spark, tables_dir))
    return spatial.cover_interpolation_grid(dominant)


def cover_kriging_surface(spark: SparkSession, tables_dir: str) -> DataFrame:
    dominant = ranking.dominant_species(tables.sav_records(spark, tables_dir), tables.cell_registry(spark, tables_dir))
    return kriging.cover_kriging_surface(dominant)
