"""Communities, depth response and spread against plain computations over the same rows."""

from __future__ import annotations

import os

import numpy as np
import pytest

from covermap.config import TRACKED_SPECIES
from covermap.operators import communities, depth, spread
from covermap.plans import ecology
from covermap.plans.statements import duckdb_statements
from covermap.sources import tables

from compare import compare, duckdb_rows


def squared_distances(points, means):
    return ((points[:, None, :] - means[None]) ** 2).sum(axis=2)


def least_cost(points, weights, k, starts=60):
    """Least sum of squares of many plain k-means runs."""
    dice, best = np.random.default_rng(9), np.inf
    for _ in range(starts):
        means = points[dice.choice(len(points), k, replace=False, p=weights / weights.sum())]
        for _ in range(60):
            near = squared_distances(points, means).argmin(axis=1)
            means = np.stack([np.average(points[near == i], axis=0, weights=weights[near == i]) if (near == i).any() else means[i]
                              for i in range(k)])
        best = min(best, (weights * squared_distances(points, means).min(axis=1)).sum())
    return best


def test_communities_are_close_to_the_best_known(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    covers = communities.visit_covers(tables.sav_records(spark, folder), tables.cell_registry(spark, folder))
    found = ecology.vegetation_communities(spark, folder).join(covers, ["region", "site", "survey_number"]).toPandas()
    points = found[list(TRACKED_SPECIES)].to_numpy(dtype=float)
    number = found["community"].to_numpy()
    sizes = np.bincount(number)[1:]
    assert len(sizes) == 6 and list(sizes) == sorted(sizes, reverse=True)
    means = np.stack([points[number == i].mean(axis=0) for i in range(1, 7)])
    distances = np.sqrt(squared_distances(points, means))
    own = distances[np.arange(len(number)), number - 1]
    assert np.allclose(own, found["distance"], atol=1e-6)
    assert (own <= distances.min(axis=1) + 0.01).all()
    distinct, weights = np.unique(points, axis=0, return_counts=True)
    assert (own**2).sum() <= 1.1 * least_cost(distinct, weights, 6)


def test_fewer_communities_than_asked_for(spark):
    rows = [("A", str(i), 1, float(i % 3), *[0.0] * 7) for i in range(9)]
    covers = spark.createDataFrame(rows, "region string, site string, survey_number int, " + ", ".join(f"{s} double" for s in TRACKED_SPECIES))
    means = communities.community_means(covers, 6)
    assert sorted(means[:, 0]) == [0.0, 1.0, 2.0]
    assert communities.assign_communities(covers, means).filter("distance > 0").count() == 0
    assert len(communities.community_means(covers.limit(0), 6)) == 0


def minimiser(depths, present, penalty=0.001):
    """Coefficients by gradient descent with a step that adapts, independent of Newton's method."""
    x = np.stack([np.ones_like(depths), depths, depths**2], axis=1)
    beta, step, last = np.zeros(3), 1.0, np.inf
    metric = np.linalg.inv(x.T @ x / len(x) / 4 + 2 * penalty * np.diag([0, 1, 1]) + 1e-12 * np.eye(3))
    for _ in range(20000):
        odds = x @ beta
        loss = (np.logaddexp(0, odds) - present * odds).mean() + penalty * (beta[1:] ** 2).sum()
        slope = x.T @ (1 / (1 + np.exp(-odds)) - present) / len(x) + 2 * penalty * np.array([0, *beta[1:]])
        if abs(last - loss) < 1e-16:
            break
        last = loss
        beta = beta - step * metric @ slope
    return beta


def test_depth_curves_equal_an_independent_minimiser(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    found = ecology.depth_response(spark, folder).toPandas()
    assert found["predicted"].between(0, 1).all() and (found["n_visits"] > 0).all()
    _, rows = duckdb_rows(folder, f"""
        SELECT DISTINCT region, record_id, water_depth_ft, {', '.join(TRACKED_SPECIES)} FROM sav_records
        WHERE region IN (SELECT region FROM cell_registry) AND water_depth_ft >= 0 AND isfinite(water_depth_ft)
          AND (sav_status IS NULL OR NOT contains(lower(sav_status), 'not visited'))""")
    regions = sorted({r[0] for r in rows})
    assert set(found["region"]) == set(regions)
    for region in regions[::4]:
        own = [r for r in rows if r[0] == region]
        depths = np.array([r[2] for r in own])
        for i, species in enumerate(TRACKED_SPECIES):
            present = np.array([(r[3 + i] or 0) > 0 for r in own], dtype=float)
            curve = found[(found["region"] == region) & (found["species"] == species)]
            feet = curve["depth_ft"].to_numpy()
            for foot, n, frequency in zip(feet, curve["n_visits"], curve["frequency"]):
                inside = np.floor(depths) == foot
                assert n == inside.sum() and frequency == pytest.approx(present[inside].mean())
            expected = present.mean() if present.mean() in (0, 1) else None
            if expected is None:
                a, b, c = minimiser(depths, present)
                middle = feet + 0.5
                expected = 1 / (1 + np.exp(-(a + b * middle + c * middle**2)))
            assert np.abs(curve["predicted"] - expected).max() < 0.001, (region, species)


def test_spread_equals_all_pairs_on_odd_positions(spark):
    dice = np.random.default_rng(4)
    rows = [("A", "s", i, int(dice.integers(1, 9)), 0, float(lat), float(lon)) for i, (lat, lon) in enumerate(
        np.concatenate([dice.normal([26, -80], 0.01, (150, 2)), dice.uniform([-90, -180], [90, 180], (30, 2)), [[26, 179.999], [26, -179.999]]]))]
    sites = spark.createDataFrame(rows, "region string, species string, site int, survey_number int, first_visit int, lat double, lon double")
    got = {r.site: r.nearest_m for r in spread.nearest_earlier(sites, sites).collect()}
    for row in rows:
        lat, lon = np.radians([r[5] for r in rows if r[3] < row[3]]), np.radians([r[6] for r in rows if r[3] < row[3]])
        if not len(lat):
            assert row[2] not in got
            continue
        a, b = np.radians(row[5]), np.radians(row[6])
        h = np.sin((lat - a) / 2) ** 2 + np.cos(a) * np.cos(lat) * np.sin((lon - b) / 2) ** 2
        assert got[row[2]] == pytest.approx(2 * 6371008.8 * np.arcsin(np.sqrt(h)).min(), abs=1e-3)


def test_spread_has_no_all_pairs_join(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = ecology.species_spread(spark, folder)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
    ok, message = compare(found, folder, duckdb_statements()["species_spread"])
    assert ok, message


def test_spread_shuffles_no_covers(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    sites = spread.first_presence(tables.sav_records(spark, folder), tables.cell_registry(spark, folder))
    plan = sites._jdf.queryExecution().executedPlan().toString()
    distinct = [line for line in plan.splitlines() if "keys=[record_id" in line]
    assert distinct and not any("chara" in line for line in distinct)
