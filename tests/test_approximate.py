"""Approximate and model-based jobs checked against exact brute-force answers and held-out
points."""

from __future__ import annotations

import math
import os
import random

import pytest

from pyspark.sql import functions as F

from covermap.operators import kriging
from covermap.plans import summaries
from covermap.sources import tables


def test_distinct_site_estimates_within_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {(r.region, r.water_year): (r.n_rows, r.sites_estimate)
           for r in summaries.approx_distinct_sites(spark, folder).collect()}
    rows = tables.sav_records(spark, folder).filter(
        F.col("sav_status").isNull() | ~F.lower("sav_status").contains("not visited")).filter(
        F.col("region").isNotNull())
    exact = rows.groupBy("region", "water_year").agg(
        F.countDistinct("record_id").alias("n"), F.countDistinct("site").alias("sites")).collect()
    assert len(exact) == len(got)
    for r in exact:
        n_rows, estimate = got[(r.region, r.water_year)]
        assert n_rows == r.n
        if r.sites < 100:
            assert estimate == r.sites
        else:
            assert abs(estimate - r.sites) <= 0.05 * r.sites


def test_kriging_beats_the_mean_on_held_out_points(spark):
    # A smooth made-up cover field sampled on part of a 0.001-degree lattice.
    rng = random.Random(11)

    def field(x, y):
        return 2.0 + math.sin((x + 80.4) * 150) + math.cos((y - 26.6) * 120)

    cells = [(-80.43 + i / 1000, 26.58 + j / 1000) for i in range(30) for j in range(30)]
    rng.shuffle(cells)
    train, held = cells[:300], cells[300:400]
    pts = spark.createDataFrame(
        [("R", "2020 Jan", round(x, 3), round(y, 3), field(x, y)) for x, y in train],
        "region string, display_date string, x double, y double, total_cover double")
    surface = kriging.cover_kriging_surface(pts)
    grid = {(round(r.gx, 3), round(r.gy, 3)): (r.prediction, r.variance) for r in surface.collect()}
    assert all(v >= 0 for _, v in grid.values())
    mean = sum(field(x, y) for x, y in train) / len(train)
    err_krige = sum((grid[(round(x, 3), round(y, 3))][0] - field(x, y)) ** 2 for x, y in held)
    err_mean = sum((mean - field(x, y)) ** 2 for x, y in held)
    assert err_krige < 0.25 * err_mean
    for x, y in train[:20]:
        assert grid[(round(x, 3), round(y, 3))][0] == pytest.approx(field(x, y), abs=0.05)


def test_every_position_counts_in_kriging(spark):
    # Made-up points: 24 near the origin and a 25th further away, whose value changes.
    def corner(value):
        points = [("R", "m", i % 5 / 1000, i // 5 / 1000, float(i % 3)) for i in range(24)] + [("R", "m", 0.012, 0.012, value)]
        df = spark.createDataFrame(points, "region string, display_date string, x double, y double, total_cover double")
        return next(r.prediction for r in kriging.cover_kriging_surface(df).collect() if (r.gx, r.gy) == (0.005, 0.005))

    assert corner(1.0) != pytest.approx(corner(9.0), abs=1e-6)
