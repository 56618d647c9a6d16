"""Cell outlines and location checks.

Outlines come from two fixed-size sources: vertex rows already in degrees
(``outline_points``) and polygon features in State Plane feet (``cell_shapes``). Both are
flattened to one vertex table ``(layer, piece, ring_id, vertex_seq, lon, lat)``; nested
rings are exploded with ``posexplode`` so vertex order travels as data, not as row order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covermap.config import EARTH_RADIUS_M
from covermap.functions.columns import degrees, trim_space
from covermap.functions.projection import grid_to_lonlat
from covermap.operators.clean import dedupe_records, registered_regions
from covermap.operators.ranking import join_on
from covermap.session import ship_package

def explode_vertices(shapes: DataFrame) -> DataFrame:
    """One row per vertex of every ring, in the stored feet: shape_id, layer, part_id,
    ring_id and vertex_seq (0-based positions), x, y. Null or empty rings give no rows."""
    rings = shapes.select("shape_id", "layer", "part_id", F.posexplode("rings").alias("ring_id", "ring"))
    verts = rings.select("shape_id", "layer", "part_id", "ring_id",
                         F.posexplode("ring").alias("vertex_seq", "v"))
    return verts.select(
        "shape_id",
        F.col("ring_id").cast("int").alias("ring_id"),
        F.col("vertex_seq").cast("int").alias("vertex_seq"),
        "layer", "part_id",
        F.col("v.x").alias("x"), F.col("v.y").alias("y"),
    )


def project_vertices(vertices: DataFrame) -> DataFrame:
    """Add ``lon``, ``lat`` from State Plane ``x``, ``y`` feet."""
    lon, lat = grid_to_lonlat(F.col("x"), F.col("y"))
    return vertices.withColumns({"lon": lon, "lat": lat})


def outline_build(shapes: DataFrame) -> DataFrame:
    """Every cell outline held in feet as longitude/latitude vertices, rings kept apart."""
    return project_vertices(explode_vertices(shapes)).select(
        "shape_id", "ring_id", "vertex_seq", "layer", "part_id", "lon", "lat")


def registry_layers(registry: DataFrame) -> DataFrame:
    """Region and its outline layer name with surrounding white space removed."""
    return registry.select("region", trim_space("layer").alias("layer"))


def point_outline_vertices(points: DataFrame) -> DataFrame:
    """Vertex rows of ``outline_points``: one ring per piece, ordered by point_order."""
    order = Window.partitionBy("layer", "piece").orderBy("point_order")
    return points.select(
        "layer", "piece", F.lit(0).alias("ring_id"),
        (F.rank().over(order) - 1).cast("int").alias("vertex_seq"),
        F.col("long").alias("lon"), "lat",
        F.lit("points").alias("source"),
    )


def shape_outline_vertices(shapes: DataFrame) -> DataFrame:
    """Vertex rows of ``cell_shapes``, projected to degrees; the part is the piece."""
    built = outline_build(shapes)
    return built.select("layer", F.col("part_id").alias("piece"), "ring_id", "vertex_seq", "lon", "lat",
                        F.lit("shapes").alias("source"))


def all_outline_vertices(points: DataFrame, shapes: DataFrame) -> DataFrame:
    return point_outline_vertices(points).unionByName(shape_outline_vertices(shapes))


def outline_load(registry: DataFrame, points: DataFrame, shapes: DataFrame) -> DataFrame:
    """The outline of every registered cell as one longitude/latitude vertex table, from
    whichever source holds its layer. Regions whose layer has no vertices give nothing."""
    verts = all_outline_vertices(points, shapes)
    return registry_layers(registry).join(verts, "layer").select(
        "region", "layer", "source", "piece", "ring_id", "vertex_seq", "lon", "lat")


def ring_check(points: DataFrame, shapes: DataFrame) -> DataFrame:
    """Per ring of either source: vertex count, closure, signed shoelace area (positive
    counter-clockwise, in the source's units) and orientation.

    The shoelace sum runs as an aggregate over consecutive vertex pairs, so a ring's vertices
    are never gathered into one array.
    """
    order = Window.partitionBy("layer", "piece").orderBy("point_order")
    pts = points.select(
        F.lit("points").alias("source"), "layer", F.col("piece").cast("long").alias("id"),
        F.lit(0).alias("ring_id"), (F.row_number().over(order) - 1).alias("seq"),
        F.col("long").alias("x"), F.col("lat").alias("y"))
    shp = explode_vertices(shapes).select(
        F.lit("shapes").alias("source"), "layer", F.col("shape_id").alias("id"),
        "ring_id", F.col("vertex_seq").alias("seq"), "x", "y")
    verts = pts.unionByName(shp)
    ring = ["source", "layer", "id", "ring_id"]
    w = Window.partitionBy(*ring).orderBy("seq")
    edges = verts.withColumns({"nx": F.lead("x").over(w), "ny": F.lead("y").over(w)})
    firsts = verts.groupBy(*ring).agg(
        F.min_by(F.struct("x", "y"), "seq").alias("first"),
        F.max_by(F.struct("x", "y"), "seq").alias("last"),
        F.count(F.lit(1)).alias("n_vertices"),
    )
    # Cross products of consecutive vertices; the closing edge (last to first) is added below.
    partial = edges.groupBy(*ring).agg(
        F.sum(F.when(F.col("nx").isNotNull(), F.col("x") * F.col("ny") - F.col("nx") * F.col("y"))).alias("s"))
    out = firsts.join(partial, ring)
    closing = F.col("last.x") * F.col("first.y") - F.col("first.x") * F.col("last.y")
    area = (F.coalesce(F.col("s"), F.lit(0.0)) + closing) / 2
    return out.select(
        *ring, "n_vertices",
        ((F.col("first.x") == F.col("last.x")) & (F.col("first.y") == F.col("last.y"))).alias("closed"),
        area.alias("signed_area"),
    ).withColumn(
        "orientation",
        F.when(F.col("signed_area") > 0, "ccw").when(F.col("signed_area") < 0, "cw").otherwise("flat"),
    )


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres on a sphere."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def positioned_rows(records: DataFrame) -> DataFrame:
    """Rows (each record once) whose latitude and longitude text both read as numbers."""
    rows = dedupe_records(records, ["region", "site", "lat_dd", "long_dd"])
    return rows.select("record_id", "region", "site", degrees("lat_dd").alias("lat"),
                       degrees("long_dd").alias("lon")).filter(
        F.col("lat").isNotNull() & F.col("lon").isNotNull())


def site_location_drift(records: DataFrame) -> DataFrame:
    """How far recorded positions of one site wander: mean position, the largest distance of
    any row from it, and the number of distinct positions at 4 decimals."""
    rows = positioned_rows(records).filter(F.col("region").isNotNull() & F.col("site").isNotNull())
    key = ["region", "site"]
    means = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows"), F.avg("lat").alias("mean_lat"),
                                   F.avg("lon").alias("mean_lon"))
    dist = rows.join(means, key).withColumn(
        "d", haversine_m(F.col("lat"), F.col("lon"), F.col("mean_lat"), F.col("mean_lon")))
    spread = dist.groupBy(*key).agg(
        F.max("d").alias("max_drift_m"),
        F.count_distinct(F.bround("lat", 4), F.bround("lon", 4)).alias("n_positions"),
    )
    return means.join(spread, key).select(*key, "n_rows", "mean_lat", "mean_lon", "max_drift_m", "n_positions")


def _band(v: Column, width: float) -> Column:
    return F.floor(v / F.lit(width)).cast("long")


def sites_outside_outline(records: DataFrame, registry: DataFrame, points: DataFrame, shapes: DataFrame,
                          band_width: float = 0.001) -> DataFrame:
    """Per registered region and site: mean recorded position and whether it lies inside the
    region's outline (even-odd rule over all rings, edges counting as inside); null when the
    region has no outline.

    Each outline edge is listed under every latitude band it spans, and a site meets only the
    edges of its own band: an equi-join on (region, band) instead of testing every site
    against every edge.
    """
    rows = registered_regions(positioned_rows(records), registry)
    sites = rows.groupBy("region", "site").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("lon").alias("lon"), F.avg("lat").alias("lat"))
    verts = outline_load(registry, points, shapes)
    ring = ["region", "source", "piece", "ring_id"]
    w = Window.partitionBy(*ring).orderBy("vertex_seq")
    nxt = verts.withColumns({
        "x2": F.coalesce(F.lead("lon").over(w), F.first("lon").over(w.rowsBetween(Window.unboundedPreceding, 0))),
        "y2": F.coalesce(F.lead("lat").over(w), F.first("lat").over(w.rowsBetween(Window.unboundedPreceding, 0))),
    })
    edges = nxt.select("region", F.col("lon").alias("x1"), F.col("lat").alias("y1"), "x2", "y2")
    banded = edges.withColumn(
        "band", F.explode(F.sequence(_band(F.least("y1", "y2"), band_width), _band(F.greatest("y1", "y2"), band_width))))
    outlined = verts.select("region").distinct()
    probe = sites.withColumn("band", _band(F.col("lat"), band_width))
    pairs = probe.join(banded, ["region", "band"])
    px, py = F.col("lon"), F.col("lat")
    x1, y1, x2, y2 = F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")
    straddles = (y1 > py) != (y2 > py)
    x_cross = x1 + (py - y1) * (x2 - x1) / F.when(y2 != y1, y2 - y1)
    crossing = straddles & (px < x_cross)
    cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
    on_edge = (cross == 0) & (px >= F.least(x1, x2)) & (px <= F.greatest(x1, x2)) & (
        py >= F.least(y1, y2)) & (py <= F.greatest(y1, y2))
    hits = pairs.groupBy("region", "site").agg(
        F.sum(F.when(crossing, 1).otherwise(0)).alias("crossings"),
        F.max(on_edge.cast("int")).alias("on_edge"),
    )
    out = join_on(sites, hits, ["region", "site"], "left")
    out = out.join(outlined.withColumn("__has", F.lit(True)), "region", "left")
    inside = F.when(F.col("__has").isNull(), F.lit(None).cast("boolean")).otherwise(
        (F.coalesce(F.col("crossings"), F.lit(0)) % 2 == 1) | (F.coalesce(F.col("on_edge"), F.lit(0)) == 1))
    return out.select("region", "site", "n_rows", "lon", "lat", inside.alias("inside"))


def idw_grid_schema() -> str:
    return "region string, display_date string, gx double, gy double, n_points long, value double"


def _idw_group(key, pdf):
    """Inverse-distance-weighted grid for one region and month, from positions already
    combined (sum of values and count per distinct position)."""
    import numpy as np
    import pandas as pd

    region, display_date = key
    xs = pdf["x"].to_numpy(dtype=float)
    ys = pdf["y"].to_numpy(dtype=float)
    sums = pdf["v_sum"].to_numpy(dtype=float)
    counts = pdf["n"].to_numpy(dtype=float)
    n_points = int(counts.sum())
    kx = np.arange(math.floor(round(xs.min() * 1000, 6)), math.ceil(round(xs.max() * 1000, 6)) + 1)
    ky = np.arange(math.floor(round(ys.min() * 1000, 6)), math.ceil(round(ys.max() * 1000, 6)) + 1)
    gx_all = kx / 1000.0
    gy_all = ky / 1000.0
    out = []
    step = max(1, 4_000_000 // max(1, len(xs) * len(gy_all)))
    for start in range(0, len(gx_all), step):
        gx = np.repeat(gx_all[start:start + step], len(gy_all))
        gy = np.tile(gy_all, len(gx_all[start:start + step]))
        d2 = (gx[:, None] - xs[None, :]) ** 2 + (gy[:, None] - ys[None, :]) ** 2
        zero = d2 == 0
        with np.errstate(divide="ignore", invalid="ignore"):
            w = np.where(zero, 0.0, 1.0 / d2)
            value = (w * sums[None, :]).sum(axis=1) / (w * counts[None, :]).sum(axis=1)
        hit = zero.any(axis=1)
        if hit.any():
            zs = (zero * sums[None, :]).sum(axis=1)
            zc = (zero * counts[None, :]).sum(axis=1)
            value = np.where(hit, zs / np.where(zc == 0, 1, zc), value)
        out.append(pd.DataFrame({"region": region, "display_date": display_date, "gx": gx, "gy": gy,
                                 "n_points": n_points, "value": value}))
    return pd.concat(out, ignore_index=True)


def cover_interpolation_grid(dominant: DataFrame) -> DataFrame:
    """Inverse-distance-weighted total cover on a 0.001-degree grid per region and month.

    Map points sit on the same 0.001-degree lattice, so points are first combined per
    distinct position (sum and count, a combinable aggregate). Each group's work is then
    bounded by its grid extent, not by the number of visits, and runs as one vectorised
    pandas task per region and month.
    """
    pts = dominant.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    combined = pts.groupBy("region", "display_date", "x", "y").agg(
        F.sum("total_cover").alias("v_sum"), F.count(F.lit(1)).alias("n"))
    ship_package(dominant.sparkSession)
    return combined.groupBy("region", "display_date").applyInPandas(_idw_group, idw_grid_schema())
