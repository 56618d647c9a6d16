"""How species spread through a cell: newly colonised sites and the nearest site held before.

The nearest earlier site is looked up in cubes of space, not among all pairs. Positions are taken
as points on the globe, so no map projection distorts distances. A first join, on cube numbers
alone, finds for each new site the smallest cube around it that holds an earlier site; that bounds
the distance. A second one reads only the sites in the cubes within that bound.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covermap.config import EARTH_RADIUS_M, TRACKED_SPECIES
from covermap.functions.columns import degrees
from covermap.operators.clean import dedupe_records, drop_unvisited, registered_regions
from covermap.operators.reshape import species_stack
from covermap.operators.spatial import haversine_m
from covermap.session import checkpoint_dir

# Edge of the smallest cubes in metres; each level's are four times as wide as the last, up to
# ones that hold the globe.
SMALLEST_CUBE_M = 32.0
LEVELS = 11


def first_presence(records: DataFrame, registry: DataFrame, species: tuple[str, ...] = TRACKED_SPECIES) -> DataFrame:
    """Per registered region, species and site where it was ever found: first survey with it, first
    survey of the site at all, and the site's mean position."""
    rows = registered_regions(drop_unvisited(records), registry).dropna(subset=["site", "survey_number"])
    lat, lon = degrees("lat_dd"), degrees("long_dd")
    found = [F.when(~F.isnan(s) & (F.col(s) > 0), F.lit(1 << i)).otherwise(F.lit(0)) for i, s in enumerate(species)]
    # Narrow before the shuffle: one number tells which species a row has.
    rows = dedupe_records(rows.withColumns({"lat": lat, "lon": lon, "found": reduce(Column.__add__, found)}),
                          ["region", "site", "survey_number", "lat", "lon", "found"])
    located = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    firsts = [F.min(F.when(F.col("found").bitwiseAND(F.lit(1 << i)) != 0, F.col("survey_number"))).cast("double").alias(s)
              for i, s in enumerate(species)]
    sites = rows.groupBy("region", "site").agg(
        F.min("survey_number").alias("first_visit"), F.avg(F.when(located, F.col("lat"))).alias("lat"),
        F.avg(F.when(located, F.col("lon"))).alias("lon"), *firsts)
    long = sites.select("region", "site", "first_visit", "lat", "lon", species_stack(species)).filter("cover is not null")
    return long.select("region", "species", "site", F.col("cover").cast("int").alias("survey_number"), "first_visit", "lat", "lon")


def _globe_point() -> list[Column]:
    """Position in space in metres, from a corner outside the globe: no axis crosses zero, so the
    widest cube holds everything."""
    lat, lon = F.radians("lat"), F.radians("lon")
    return [EARTH_RADIUS_M * (v + 1.1) for v in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def _cube(edge: Column) -> list[Column]:
    """Number of the cube that holds the point, along each axis."""
    return [F.floor(F.col(axis) / edge).alias(f"c{axis}") for axis in "xyz"]


def nearest_earlier(new: DataFrame, held: DataFrame, smallest: float = SMALLEST_CUBE_M, levels: int = LEVELS) -> DataFrame:
    """``region``, ``species``, ``site`` and ``nearest_m`` of each row of ``new`` for which ``held``
    has a site of a lower ``survey_number`` in the same region and with the same species."""
    edge = F.lit(smallest) * F.pow(F.lit(4.0), F.col("level"))
    group, cube, key = ["region", "species"], ["cx", "cy", "cz"], ["region", "species", "site"]
    point = dict(zip("xyz", _globe_point()))
    new, held = (df.filter("lat is not null and lon is not null").withColumns(point) for df in (new, held))
    level = F.explode(F.sequence(F.lit(0), F.lit(levels - 1))).alias("level")
    at_levels = lambda df: df.select("*", level).select("*", *_cube(edge))
    cubes = at_levels(held).groupBy(*group, "level", *cube).agg(F.min("survey_number").alias("earliest"))
    # Two sites in one cube are less than 1.75 times its edge apart. Cubes of three times the edge
    # hold what lies within that in about ten of them.
    reach, wide = 1.75 * edge, 3 * edge
    bounded = (at_levels(new).join(cubes, [*group, "level", *cube]).filter("earliest < survey_number")
               .groupBy(*key).agg(F.min("level").alias("level")))
    asked = new.join(bounded, key).select(*key, "survey_number", "lat", "lon", "level", "x", "y", "z")
    for axis in "xyz":
        within = F.sequence(F.floor((F.col(axis) - reach) / wide), F.floor((F.col(axis) + reach) / wide))
        asked = asked.select("*", F.explode(within).alias(f"c{axis}")).drop(axis)
    options = held.select(*group, F.col("survey_number").alias("held_since"), F.col("lat").alias("held_lat"),
                          F.col("lon").alias("held_lon"), "x", "y", "z", level).select("*", *_cube(wide)).drop("x", "y", "z")
    metres = haversine_m(F.col("lat"), F.col("lon"), F.col("held_lat"), F.col("held_lon"))
    return (asked.join(options, [*group, "level", *cube]).filter("held_since < survey_number")
            .groupBy(*key).agg(F.min(metres).alias("nearest_m")))


def species_spread(records: DataFrame, registry: DataFrame, species: tuple[str, ...] = TRACKED_SPECIES) -> DataFrame:
    """One row per region, species and colonised site: a site where the species turned up after a
    survey without it. ``held_sites`` counts the region's sites that had the species in an earlier
    survey; ``nearest_m`` is the distance to the nearest of them, null without one."""
    checkpoint_dir(records.sparkSession)
    held = first_presence(records, registry, species).checkpoint()
    new = held.filter("first_visit < survey_number")
    surveys = held.groupBy("region", "species", "survey_number").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("region", "species").orderBy("survey_number").rowsBetween(Window.unboundedPreceding, -1)
    counts = surveys.select("region", "species", "survey_number", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("held_sites"))
    return (new.join(counts, ["region", "species", "survey_number"])
            .join(nearest_earlier(new, held), ["region", "species", "site"], "left")
            .select("region", "species", "site", "survey_number", "held_sites", "nearest_m"))
