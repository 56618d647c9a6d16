"""Cleaning steps applied to landed survey rows before any summary or ranking.

Filters run before deduplication wherever they only read the row itself: rows that share a
``record_id`` are exact copies, so filtering first is equivalent and shrinks the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covermap.config import LANDING_COLUMNS, TRACKED_SPECIES
from covermap.functions.columns import has_position, is_visited, region_label, utc_date


def dedupe_records(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``record_id``; rows landed twice under one id are copies.

    Because copies are equal throughout, a plain ``distinct`` over the needed columns is
    exact; it runs as a hash aggregate with map-side combining. Pass ``columns`` to project
    before the shuffle; without it every column is kept.
    """
    if columns is not None:
        keep = list(dict.fromkeys(["record_id", *columns]))
        df = df.select(*keep)
    return df.distinct()


def drop_unvisited(df: DataFrame, status: str = "sav_status") -> DataFrame:
    """Drop rows whose status says the site was not visited; keep a null status."""
    return df.filter(is_visited(status))


def drop_unlocated(df: DataFrame, lat: str = "lat_dd") -> DataFrame:
    """Drop rows without a latitude (null or the null marker); longitude is not checked."""
    return df.filter(has_position(lat))


def registered_regions(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Keep rows whose region equals a registry code exactly.

    The registry is a small dimension table; the planner broadcasts it from its file size.
    """
    return df.join(registry.select("region"), "region", "left_semi")


def filter_regions(df: DataFrame, regions: list[str]) -> DataFrame:
    """Keep rows of the given region codes (exact text); a literal list for ad-hoc work."""
    return df.filter(F.col("region").isin(list(regions)))


def project_observations(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select the columns named in ``mapping`` and rename them to its values."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def cover_zero_to_null(df: DataFrame, species: tuple[str, ...] = TRACKED_SPECIES) -> DataFrame:
    """Read a cover of 0 as missing, so it is neither counted as present nor ranked."""
    return df.withColumns({s: F.when(F.col(s) != 0, F.col(s)) for s in species})


def exclude_species(long: DataFrame, names: list[str]) -> DataFrame:
    """Drop long rows of the named species (e.g. a derived total category)."""
    return long.filter(~F.col("species").isin(list(names)))


def date_parts(df: DataFrame, source: str = "date") -> DataFrame:
    """UTC calendar date of ``source`` with its year, month and day."""
    d = utc_date(source)
    return df.withColumns({"obs_date": d, "year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d)})


def visited_rows(records: DataFrame, registry: DataFrame | None = None,
                 columns: list[str] | None = None) -> DataFrame:
    """Visited rows, each ``record_id`` once, optionally limited to registered regions."""
    df = drop_unvisited(records)
    if registry is not None:
        df = registered_regions(df, registry)
    return dedupe_records(df, columns)


def located_rows(records: DataFrame, registry: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Visited, located rows of registered regions, each ``record_id`` once."""
    df = drop_unlocated(drop_unvisited(records))
    return dedupe_records(registered_regions(df, registry), columns)


def with_obs_date(df: DataFrame, source: str = "date") -> DataFrame:
    return df.withColumn("obs_date", utc_date(source))


def tidy_survey(records: DataFrame) -> DataFrame:
    """Visited rows with the observation date reduced to its UTC calendar date and the
    region's display label added as ``cell_name``."""
    df = dedupe_records(drop_unvisited(records))
    cols = [utc_date("date").alias("obs_date") if c == "date" else F.col(c) for c in records.columns]
    return df.select(*cols, region_label("region").alias("cell_name"))


def content_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    """Columns that describe the visit: everything except the landing identifiers."""
    skip = set(LANDING_COLUMNS) | set(exclude)
    return [c for c in df.columns if c not in skip]


def content_digest(df: DataFrame, columns: list[str]) -> Column:
    """16 bytes that stand for the values of ``columns`` in any order, nulls and signed zeros equal, so
    that comments and the like needn't be shuffled or remembered to tell rows apart."""
    exact = {"timestamp": F.unix_micros, "double": lambda c: F.col(c) + F.lit(0.0)}
    kinds = dict(df.dtypes)
    values = [exact.get(kinds[c], F.col)(c).alias(c) for c in sorted(columns)]
    return F.unhex(F.md5(F.to_json(F.struct(*values))))


def zero_filled(df: DataFrame, species: tuple[str, ...] = TRACKED_SPECIES) -> DataFrame:
    """Read missing tracked covers as 0."""
    return df.withColumns({s: F.coalesce(F.col(s), F.lit(0.0)) for s in species})
