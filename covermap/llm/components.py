"""Connected components of a link table, by repeated contraction in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covermap.llm.shared import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every vertex that has a link.

    ``links`` has two BIGINT columns ``a`` and ``b``; the result has ``vertex`` and
    ``component``, one of the component's vertices. Each round merges every vertex into its
    smallest neighbour and keeps only the links between different merged vertices, so long
    chains shrink geometrically when the ids are hashes. Links to itself, repeated and null
    links change nothing. Nothing is gathered on the driver but the count of links left.
    """
    edges = stored(_distinct_links(links))
    both = edges.select(F.col("a").alias("vertex")).union(edges.select(F.col("b").alias("vertex")))
    labels = both.distinct().withColumn("component", F.col("vertex"))
    while edges.take(1):
        towards = edges.union(edges.select("b", "a"))
        parents = stored(towards.groupBy(F.col("a").alias("v")).agg(
            F.least(F.min("b"), F.col("v")).alias("parent")))
        labels = stored(
            labels.join(parents, F.col("component") == F.col("v"), "left")
            .select("vertex", F.coalesce("parent", "component").alias("component")))
        pa = parents.select(F.col("v").alias("a"), F.col("parent").alias("pa"))
        pb = parents.select(F.col("v").alias("b"), F.col("parent").alias("pb"))
        edges = stored(_distinct_links(edges.join(pa, "a").join(pb, "b").select(
            F.col("pa").alias("a"), F.col("pb").alias("b"))))
    return labels


def _distinct_links(links: DataFrame) -> DataFrame:
    return (links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .filter("a < b").distinct())
