"""Physical plans keep the properties the jobs rely on at scale: no cartesian products or
nested-loop joins, scans read only the columns a job needs, the registry is broadcast, and
species statistics shuffle wide rows rather than the unpivoted ones."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from covermap.operators import history, ranking, spatial, summary
from covermap.sources import tables

import fixtures


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    return (tables.sav_records(spark, folder), tables.cell_registry(spark, folder),
            tables.outline_points(spark, folder), tables.cell_shapes(spark, folder))


def jobs(inputs):
    records, registry, points, shapes = inputs
    return {
        "summary": summary.abundance_and_frequency(records, registry),
        "dominant": ranking.dominant_species(records, registry),
        "codominant": ranking.codominant_species(records, registry),
        "top": ranking.top_species_per_site(records, registry),
        "pairs": history.codominant_pairs(ranking.codominant_species(records, registry)),
        "outside": spatial.sites_outside_outline(records, registry, points, shapes),
    }


def test_no_cartesian_or_nested_loop_joins(inputs):
    for name, df in jobs(inputs).items():
        plan = physical(df)
        assert "CartesianProduct" not in plan, name
        assert "BroadcastNestedLoopJoin" not in plan, name


def test_rankings_read_only_needed_columns_and_broadcast_the_registry(inputs):
    plan = physical(jobs(inputs)["dominant"])
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "sav_records" in line]
    assert scans
    for line in scans:
        assert "comments" not in line and "crew" not in line and "water_depth_ft" not in line
    assert "BroadcastHashJoin" in plan
    assert "LeftSemi" in plan


def test_species_statistics_aggregate_before_unpivot(inputs):
    records, registry, _, _ = inputs
    rows = records.select("record_id", "region", "survey_number", "date", "chara", "ceratophyllum", "hydrilla",
                          "najas_guadalupensis", "najas_marina", "potamogeton", "vallisneria", "utricularia")
    plan = physical(summary.species_statistics(rows))
    # The generator that unpivots species sits above the last exchange.
    assert plan.index("Generate") < plan.index("Exchange")
