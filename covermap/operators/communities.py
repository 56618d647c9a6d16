"""Recurring plant communities: visits grouped by their species covers.

Covers are scores, so many visits share the same eight numbers. Visits are first counted per
distinct cover vector, and k-means then runs in passes over that much smaller table: each task
assigns its vectors to the nearest means and returns sums, and the driver gets one row for each
community and start. Several starts run side by side in one pass; the worse half of them is
dropped every few passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covermap.config import MAX_SCORE, TRACKED_SPECIES, VISIT_KEY
from covermap.operators.clean import drop_unvisited, registered_regions
from covermap.session import checkpoint_dir, ship_package

STARTS = 16
PASSES = 200
# Most cover vectors that the first means are drawn from.
SEED_SAMPLE = 4000


def visit_covers(records: DataFrame, registry: DataFrame, species: tuple[str, ...] = TRACKED_SPECIES) -> DataFrame:
    """Highest possible score of each species at every visit (region, site, survey) of a registered
    cell; 0 where there is none. Impossible scores are ignored."""
    rows = registered_regions(drop_unvisited(records), registry).dropna(subset=list(VISIT_KEY))
    possible = {s: F.when(~F.isnan(s) & F.col(s).between(0.0, MAX_SCORE), F.col(s)) for s in species}
    return rows.groupBy(*VISIT_KEY).agg(*[F.coalesce(F.max(c), F.lit(0.0)).alias(s) for s, c in possible.items()])


def _distances(points: np.ndarray, means: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each mean."""
    return np.maximum((points**2).sum(1)[:, None] - 2 * points @ means.T + (means**2).sum(1), 0)


def _assign(batches: Iterator[pd.DataFrame], means: np.ndarray) -> Iterator[pd.DataFrame]:
    """Sums of the vectors nearest to each mean, for each start (first axis of ``means``)."""
    starts, k, width = means.shape
    totals = np.zeros((starts * k, width + 2))
    for batch in batches:
        values = batch.to_numpy(dtype=float)
        points, n = values[:, :-1], values[:, -1]
        for start in range(starts):
            distances = _distances(points, means[start])
            nearest = distances.argmin(axis=1)
            cost = n * distances[np.arange(len(n)), nearest]
            for column, weights in enumerate([n, cost, *(points * n[:, None]).T]):
                totals[start * k : (start + 1) * k, column] += np.bincount(nearest, weights, k)
    yield pd.DataFrame({"at": np.repeat(np.arange(starts * k), width + 2), "part": np.tile(np.arange(width + 2), starts * k),
                        "value": totals.ravel()})


def _first_means(vectors: np.ndarray, n: np.ndarray, k: int, dice: np.random.Generator) -> np.ndarray:
    """Means to begin with: drawn one by one, far ones more often."""
    chosen = [dice.choice(len(n), p=n / n.sum())]
    while len(chosen) < k:
        odds = n * _distances(vectors, vectors[chosen]).min(axis=1)
        if not odds.sum():
            odds = np.where(np.isin(np.arange(len(n)), chosen), 0.0, 1.0)
        chosen.append(dice.choice(len(n), p=odds / odds.sum()))
    return vectors[chosen]


def community_means(covers: DataFrame, k: int = 6, species: tuple[str, ...] = TRACKED_SPECIES, starts: int = STARTS,
                    seed: int = 1) -> np.ndarray:
    """Means of ``k`` communities of the visits in ``covers`` (fewer only if there are fewer distinct
    covers), the one with most visits first."""
    spark = covers.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    counts = covers.groupBy(*species).agg(F.count(F.lit(1)).cast("double").alias("n")).checkpoint()
    # The smallest of these keys are a sample in which vectors of many visits are likelier.
    chance = (F.pmod(F.xxhash64(*species), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    sample = counts.orderBy(-F.log(chance) / F.col("n"), *species).limit(SEED_SAMPLE).toPandas().to_numpy(dtype=float)
    if not len(sample):
        return np.zeros((0, len(species)))
    dice, vectors, n = np.random.default_rng(seed), sample[:, :-1], sample[:, -1]
    k = min(k, len(vectors))
    means = np.stack([_first_means(vectors, n, k, dice) for _ in range(starts)])
    for turn in range(1, PASSES + 1):
        sums = (counts.mapInPandas(partial(_assign, means=means), "at long, part long, value double")
                .groupBy("at", "part").agg(F.sum("value").alias("value")).toPandas())
        totals = np.zeros((len(means) * k, len(species) + 2))
        totals[sums["at"], sums["part"]] = sums["value"]
        totals = totals.reshape(len(means), k, -1)
        held, cost = totals[:, :, 0], totals[:, :, 1].sum(axis=1)
        moved = np.where(held[:, :, None] > 0, totals[:, :, 2:] / np.maximum(held, 1)[:, :, None],
                         vectors[dice.integers(0, len(vectors), held.shape)])
        still = np.abs(moved - means).max(axis=(1, 2)) < 1e-9
        best = int(cost.argmin())
        if still[best] and len(means) == 1:
            break
        keep = np.argsort(cost, kind="stable")[: max(1, len(means) // 2)] if turn % 5 == 0 or still.all() else np.arange(len(means))
        means = moved[keep]
    return means[best][np.lexsort((*means[best].T[::-1], -held[best]))]


def assign_communities(covers: DataFrame, means: np.ndarray, species: tuple[str, ...] = TRACKED_SPECIES) -> DataFrame:
    """Visits with the number of the nearest mean, from 1, and the ``distance`` to it."""
    def distance(mean):
        return F.sqrt(sum((F.pow(F.col(s) - F.lit(float(m)), 2) for s, m in zip(species, mean)), F.lit(0.0)))

    if not len(means):
        return covers.select(*VISIT_KEY, F.lit(None).cast("int").alias("community"), F.lit(None).cast("double").alias("distance"))
    options = [F.struct(distance(m).alias("distance"), F.lit(i + 1).alias("community")) for i, m in enumerate(means)]
    nearest = F.array_min(F.array(*options))
    return covers.withColumn("nearest", nearest).select(*VISIT_KEY, "nearest.community", "nearest.distance")


def community_table(covers: DataFrame, means: np.ndarray, species: tuple[str, ...] = TRACKED_SPECIES) -> DataFrame:
    """The means, one row a community."""
    schema = "community int, " + ", ".join(f"{s} double" for s in species)
    return covers.sparkSession.createDataFrame([(i + 1, *map(float, m)) for i, m in enumerate(means)], schema)
