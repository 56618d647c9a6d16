"""How often each species occurs by water depth, beside a fitted response curve.

The curve is a logistic one with a linear and a squared term. Rows are first counted per region
and recorded depth, and Newton's method runs in passes over these counts for all regions and
species at once: tasks return the sums that a step needs, the driver solves one small system per
curve.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covermap.config import TRACKED_SPECIES
from covermap.operators.clean import visited_rows
from covermap.operators.reshape import stack_aggregates
from covermap.session import checkpoint_dir, ship_package

PENALTY = 0.001
PASSES = 60


def depth_counts(records: DataFrame, registry: DataFrame, species: tuple[str, ...] = TRACKED_SPECIES) -> DataFrame:
    """Per registered region and recorded depth: visited rows, and rows with each species."""
    depth = F.col("water_depth_ft")
    rows = visited_rows(records.filter(depth.isNotNull() & ~F.isnan(depth) & (depth >= 0) & (depth < float("inf"))),
                        registry, ["region", "water_depth_ft", *species])
    present = [F.count(F.when(~F.isnan(s) & (F.col(s) > 0), F.lit(1))).alias(f"count__{s}") for s in species]
    return rows.groupBy("region", "water_depth_ft").agg(F.count(F.lit(1)).alias("n"), *present)


def _curve_sums(batches: Iterator[pd.DataFrame], curves: dict[str, np.ndarray], scales: dict[str, float]) -> Iterator[pd.DataFrame]:
    """For each region and species: loss, slope (3) and curvature (5 power sums) at ``curves``."""
    found: dict[str, np.ndarray] = {}
    for batch in batches:
        for region, rows in batch.groupby("region", sort=False):
            depth = rows["water_depth_ft"].to_numpy(dtype=float) / scales[region]
            n, seen = rows["n"].to_numpy(dtype=float)[:, None], rows.iloc[:, 3:].to_numpy(dtype=float)
            powers = depth[:, None] ** np.arange(5)
            odds = powers[:, :3] @ curves[region].T
            p = 1 / (1 + np.exp(-np.clip(odds, -700, 700)))
            loss = (n * np.logaddexp(0, odds) - seen * odds).sum(axis=0)
            sums = np.concatenate([loss[:, None], (n * p - seen).T @ powers[:, :3], (n * p * (1 - p)).T @ powers], axis=1)
            found[region] = found.get(region, 0) + sums
    rows = [(region, i, j, value) for region, sums in found.items() for (i, j), value in np.ndenumerate(sums)]
    yield pd.DataFrame(rows, columns=["region", "species_ord", "part", "value"])


def fit_curves(counts: DataFrame, species: tuple[str, ...] = TRACKED_SPECIES, penalty: float = PENALTY) -> pd.DataFrame:
    """Coefficients a, b and c of each region and species: the log-odds at depth d are
    ``a + b*d + c*d*d``. They minimise the mean negative log-likelihood plus ``penalty * (b*b + c*c)``.

    Null where a species is absent or present everywhere. The driver gets one row a curve.
    """
    totals = counts.groupBy("region").agg(
        F.sum("n").alias("n"), F.max("water_depth_ft").alias("deepest"), *[F.sum(f"count__{s}").alias(s) for s in species]).toPandas()
    regions = list(totals["region"])
    n = totals["n"].to_numpy(dtype=float)[:, None]
    seen = totals[list(species)].to_numpy(dtype=float)
    # Depths are divided by the region's greatest, which keeps the systems well conditioned.
    scale = np.maximum(totals["deepest"].to_numpy(dtype=float), 1e-6)
    ridge = 2 * penalty * np.stack([np.zeros(len(regions)), scale**-2.0, scale**-4.0], axis=1)[:, None, :]
    fitted = (seen > 0) & (seen < n)
    share = np.clip(seen / n, 1e-9, 1 - 1e-9)
    curve = np.stack([np.log(share / (1 - share)), np.zeros_like(share), np.zeros_like(share)], axis=2)
    kept, kept_loss, step = curve, np.full(share.shape, np.inf), np.zeros_like(curve)
    ship_package(counts.sparkSession)
    for _ in range(PASSES if fitted.any() else 0):
        at = partial(_curve_sums, curves=dict(zip(regions, curve)), scales=dict(zip(regions, scale)))
        sums = (counts.mapInPandas(at, "region string, species_ord int, part int, value double")
                .groupBy("region", "species_ord", "part").agg(F.sum("value").alias("value")).toPandas())
        found = np.zeros((len(regions), len(species), 9))
        found[pd.Index(regions).get_indexer(sums["region"]), sums["species_ord"], sums["part"]] = sums["value"]
        found /= n[:, :, None]
        loss = found[:, :, 0] + (ridge * curve**2).sum(axis=2) / 2
        better = loss <= kept_loss + 1e-13
        slope = found[:, :, 1:4] + ridge * curve
        bend = found[:, :, 4:][:, :, np.add.outer(np.arange(3), np.arange(3))] + ridge[:, :, :, None] * np.eye(3)
        newton = np.linalg.solve(bend + 1e-12 * np.eye(3), slope[..., None])[..., 0]
        # A step that made things worse is halved, from where it began.
        kept, kept_loss = np.where(better[..., None], curve, kept), np.where(better, loss, kept_loss)
        step = np.where(better[..., None], newton, step / 2)
        if np.abs(step[fitted]).max() < 1e-7:
            break
        curve = kept - step
    kept = np.where(fitted[..., None], kept / np.stack([np.ones_like(scale), scale, scale**2], axis=1)[:, None, :], np.nan)
    return pd.DataFrame({"region": np.repeat(regions, len(species)), "species": list(species) * len(regions),
                         "present": seen.ravel() > 0, **{name: kept[:, :, i].ravel() for i, name in enumerate("abc")}})


def curve_table(counts: DataFrame, curves: pd.DataFrame) -> DataFrame:
    """Fitted curves as a table: region, species, whether it occurs at all, a, b and c."""
    rows = [(r.region, r.species, bool(r.present), *(None if np.isnan(v) else float(v) for v in (r.a, r.b, r.c)))
            for r in curves.itertuples()]
    return counts.sparkSession.createDataFrame(rows, "region string, species string, present boolean, a double, b double, c double")


def depth_response(counts: DataFrame, curves: DataFrame, species: tuple[str, ...] = TRACKED_SPECIES) -> DataFrame:
    """One row per region, species and whole foot of depth: rows, the share with the species, and
    the curve's value at half a foot more."""
    by_foot = counts.groupBy("region", F.floor("water_depth_ft").cast("long").alias("depth_ft")).agg(
        F.sum("n").alias("n_visits"), *[F.sum(f"count__{s}").alias(f"count__{s}") for s in species])
    long = stack_aggregates(by_foot, ["region", "depth_ft", "n_visits"], ["count"], species)
    middle = F.col("depth_ft") + 0.5
    odds = F.col("a") + F.col("b") * middle + F.col("c") * middle * middle
    predicted = F.when(F.col("a").isNotNull(), 1 / (1 + F.exp(-odds))).when(F.col("present"), 1.0).otherwise(0.0)
    return long.join(curves, ["region", "species"]).select(
        "region", "species", "depth_ft", "n_visits", (F.col("count") / F.col("n_visits")).alias("frequency"), predicted.alias("predicted"))


def stored_counts(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Depth counts, written once for the passes that read them."""
    checkpoint_dir(records.sparkSession)
    return depth_counts(records, registry).checkpoint()
