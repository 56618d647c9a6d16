"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from covermap.session import ship_package
from covermap.sources.sinks import new_folder, stored

__all__ = ["in_tasks", "new_folder", "stored", "tasks"]


def tasks(df: DataFrame) -> int:
    """Number of tasks that the session gives to a shuffle."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def in_tasks(df: DataFrame, step: Callable, schema: str | StructType) -> DataFrame:
    """Run ``step`` over the Arrow batches of each task, with this package at hand there."""
    ship_package(df.sparkSession)
    return df.mapInArrow(step, schema)
