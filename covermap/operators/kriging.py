"""Ordinary kriging of site total cover per region and display month.

Points are combined per distinct map position first (mean value and count), so the work per
region and month is bounded by the cell's extent on the 0.001-degree map lattice rather than
by the number of visits. Each group then runs as one vectorised pandas task: an exponential
semivariogram is fitted to the binned empirical semivariogram, and every grid node is
predicted by ordinary kriging from all positions, with the kriging variance as the uncertainty.
One system of equations serves all nodes of a group.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covermap.session import ship_package

KRIGING_SCHEMA = (
    "region string, display_date string, gx double, gy double, n_points long, prediction double, "
    "variance double, nugget double, sill double, range_deg double"
)


def fit_exponential(xs, ys, vs, n_bins: int = 24):
    """Nugget, partial sill and range of an exponential semivariogram fitted by least squares
    to binned half squared differences (grid search over the range)."""
    import numpy as np

    dx = xs[:, None] - xs[None, :]
    dy = ys[:, None] - ys[None, :]
    d = np.sqrt(dx * dx + dy * dy)
    g = 0.5 * (vs[:, None] - vs[None, :]) ** 2
    iu = np.triu_indices(len(xs), 1)
    d, g = d[iu], g[iu]
    var = float(np.var(vs)) if len(vs) > 1 else 0.0
    if len(d) == 0 or d.max() == 0 or var == 0:
        return var, 0.0, 1.0
    edges = np.linspace(0, d.max(), n_bins + 1)
    idx = np.minimum(np.digitize(d, edges) - 1, n_bins - 1)
    sums = np.bincount(idx, weights=g, minlength=n_bins)
    cnts = np.bincount(idx, minlength=n_bins)
    ok = cnts > 0
    h = ((edges[:-1] + edges[1:]) / 2)[ok]
    gamma = sums[ok] / cnts[ok]
    w = cnts[ok].astype(float)
    best = (float("inf"), var, 0.0, float(edges[-1]) or 1.0)
    for a in np.geomspace(max(edges[1] / 4, 1e-6), max(edges[-1] * 4, 2e-6), 40):
        basis = 1 - np.exp(-h / a)
        A = np.stack([np.ones_like(h), basis], axis=1) * np.sqrt(w)[:, None]
        coef, *_ = np.linalg.lstsq(A, gamma * np.sqrt(w), rcond=None)
        c0, c = max(float(coef[0]), 0.0), max(float(coef[1]), 0.0)
        err = float((w * (c0 + c * basis - gamma) ** 2).sum())
        if err < best[0]:
            best = (err, c0, c, float(a))
    _, c0, c, a = best
    if c0 + c == 0:
        return var, 0.0, a
    return c0, c, a


def _krige_group(key, pdf):
    import numpy as np
    import pandas as pd

    region, display_date = key
    xs = pdf["x"].to_numpy(dtype=float)
    ys = pdf["y"].to_numpy(dtype=float)
    vs = pdf["v_mean"].to_numpy(dtype=float)
    n_points = int(pdf["n"].sum())
    nugget, sill, rng = fit_exponential(xs, ys, vs)

    def cov(h):
        return np.where(h == 0, nugget + sill, sill * np.exp(-h / rng))

    kx = np.arange(math.floor(round(xs.min() * 1000, 6)), math.ceil(round(xs.max() * 1000, 6)) + 1)
    ky = np.arange(math.floor(round(ys.min() * 1000, 6)), math.ceil(round(ys.max() * 1000, 6)) + 1)
    gx = np.repeat(kx / 1000.0, len(ky))
    gy = np.tile(ky / 1000.0, len(kx))
    n, total = len(xs), nugget + sill
    preds = np.full(len(gx), vs.mean())
    variances = np.zeros(len(gx))
    if total > 0:
        system = np.ones((n + 1, n + 1))
        system[:n, :n] = cov(np.hypot(xs[:, None] - xs, ys[:, None] - ys)) + np.eye(n) * 1e-10 * total
        system[n, n] = 0.0
        inverse = np.linalg.inv(system)
        chunk = max(1, 2_000_000 // n)
        for s in range(0, len(gx), chunk):
            rhs = np.ones((len(gx[s:s + chunk]), n + 1))
            rhs[:, :n] = cov(np.hypot(gx[s:s + chunk, None] - xs, gy[s:s + chunk, None] - ys))
            weights = rhs @ inverse
            preds[s:s + chunk] = weights[:, :n] @ vs
            variances[s:s + chunk] = np.maximum(total - (weights * rhs).sum(axis=1), 0.0)
    return pd.DataFrame({
        "region": region, "display_date": display_date, "gx": gx, "gy": gy, "n_points": n_points,
        "prediction": preds, "variance": variances, "nugget": nugget, "sill": nugget + sill, "range_deg": rng,
    })


def cover_kriging_surface(dominant: DataFrame) -> DataFrame:
    """Kriged total cover and kriging variance on the 0.001-degree grid per region and month,
    from the dominant-species map points (total cover at each located site)."""
    pts = dominant.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    combined = pts.groupBy("region", "display_date", "x", "y").agg(
        F.avg("total_cover").alias("v_mean"), F.count(F.lit(1)).alias("n"))
    ship_package(dominant.sparkSession)
    return combined.groupBy("region", "display_date").applyInPandas(_krige_group, KRIGING_SCHEMA)
