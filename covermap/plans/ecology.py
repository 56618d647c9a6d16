"""Jobs on how plants live in the cells: communities, depth response and spread."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from covermap.operators import communities, depth, spread
from covermap.sources import tables
from covermap.sources.sinks import dataset_output, write_partitioned, write_run


def vegetation_communities(spark: SparkSession, tables_dir: str, k: int = 6) -> DataFrame:
    """Community of every site visit, numbered by size, with the distance to the community's mean.
    The means are written as a table of their own."""
    covers = communities.visit_covers(tables.sav_records(spark, tables_dir), tables.cell_registry(spark, tables_dir))
    means = communities.community_means(covers, k)
    write_run(communities.community_table(covers, means), dataset_output(spark, tables_dir, "community_means"), "community")
    return communities.assign_communities(covers, means)


def depth_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of each species by foot of water depth, observed and by its fitted curve. The
    curves are written by region."""
    counts = depth.stored_counts(tables.sav_records(spark, tables_dir), tables.cell_registry(spark, tables_dir))
    curves = depth.curve_table(counts, depth.fit_curves(counts))
    curves = write_partitioned(curves, dataset_output(spark, tables_dir, "depth_curves"))
    return depth.depth_response(counts, curves)


def species_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites that each species newly colonised, with the distance to the nearest site held before."""
    return spread.species_spread(tables.sav_records(spark, tables_dir), tables.cell_registry(spark, tables_dir))
