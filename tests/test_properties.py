"""Properties that hold on any input: bounds, round trips, partition independence,
region independence, stacking and idempotent merges."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from covermap.config import TRACKED_SPECIES
from covermap.operators import clean, ranking, reshape, summary
from covermap.plans import visits as visit_jobs
from covermap.sources import tables

from compare import same_rows


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_frequencies_are_shares(spark, small):
    df = summary.abundance_and_frequency(tables.sav_records(spark, small), tables.cell_registry(spark, small))
    bad = df.filter((F.col("frequency") < 0) | (F.col("frequency") > 1) | (F.col("presence_frequency") < 0)
                    | (F.col("presence_frequency") > 1) | (F.col("count") > F.col("n")))
    assert bad.count() == 0


def test_pivot_undoes_unpivot(spark, small):
    wide = clean.dedupe_records(tables.sav_records(spark, small), list(TRACKED_SPECIES))
    long = reshape.unpivot_cover(wide, ["record_id"])
    back = reshape.pivot_cover(long, ["record_id"])
    ok, msg = same_rows(rows_of(back.select("record_id", *TRACKED_SPECIES)),
                        rows_of(wide.select("record_id", *TRACKED_SPECIES)))
    assert ok, msg


def test_results_do_not_depend_on_partitioning(spark, small):
    records, registry = tables.sav_records(spark, small), tables.cell_registry(spark, small)
    shuffled = records.repartition(13, "site")
    for build in (ranking.dominant_species, ranking.codominant_species, summary.abundance_and_frequency):
        ok, msg = same_rows(rows_of(build(records, registry)), rows_of(build(shuffled, registry)))
        assert ok, (build.__name__, msg)


def test_all_regions_equal_the_union_of_single_regions(spark, small):
    records, registry = tables.sav_records(spark, small), tables.cell_registry(spark, small)
    whole = rows_of(summary.abundance_and_frequency(records, registry))
    parts = []
    for code in ("STA1W_5B", "STA2_3", "STA34_1B"):
        parts += rows_of(summary.abundance_and_frequency(records, registry.filter(F.col("region") == code)))
    subset = [r for r in whole if r[0] in ("STA1W_5B", "STA2_3", "STA34_1B")]
    ok, msg = same_rows(parts, subset)
    assert ok, msg


def test_visit_merge_is_order_free_and_idempotent(spark, small, scratch):
    records = tables.sav_records(spark, small)
    halves = records.randomSplit([0.5, 0.5], seed=7)
    a_then_b = os.path.join(scratch, "ab")
    b_then_a = os.path.join(scratch, "ba")
    visit_jobs.merge_visit_batch(spark, halves[0], a_then_b)
    first = visit_jobs.merge_visit_batch(spark, halves[1], a_then_b)
    visit_jobs.merge_visit_batch(spark, halves[1], b_then_a)
    visit_jobs.merge_visit_batch(spark, halves[0], b_then_a)
    second = visit_jobs.merge_visit_batch(spark, halves[0], b_then_a)
    ok, msg = same_rows(rows_of(first), rows_of(second))
    assert ok, msg
    whole = visit_jobs.merge_visit_batch(spark, records, os.path.join(scratch, "whole"))
    ok, msg = same_rows(rows_of(first), rows_of(whole))
    assert ok, msg
