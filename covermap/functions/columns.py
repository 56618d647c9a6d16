"""Column expressions shared by the survey jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation
and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from covermap.config import (
    MAP_DIGITS,
    NOT_VISITED_PHRASE,
    NULL_COORDINATE,
    REGION_LABEL_REWRITES,
    TRACKED_SPECIES,
    VALID_SCORES,
)

MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def not_visited(status: str | Column = "sav_status") -> Column:
    """True when the status text says the site was skipped; null for a null status."""
    return F.lower(col(status)).contains(NOT_VISITED_PHRASE)


def is_visited(status: str | Column = "sav_status") -> Column:
    """Visited unless the status says otherwise; a null status counts as visited."""
    s = col(status)
    return s.isNull() | ~not_visited(s)


def has_position(lat: str | Column = "lat_dd") -> Column:
    """The sheet's own test for a located row: latitude present and not the null marker."""
    s = col(lat)
    return s.isNotNull() & (s != F.lit(NULL_COORDINATE))


def trim_space(text: str | Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col(text), r"^\s+|\s+$", "")


def degrees(text: str | Column) -> Column:
    """Decimal degrees from sheet text; the null marker or anything but a decimal number gives null."""
    trimmed = trim_space(text)
    return F.when(trimmed.rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"), trimmed.try_cast("double"))


def map_coordinate(text: str | Column, digits: int = MAP_DIGITS) -> Column:
    """Degrees rounded for the map grid, halves to even."""
    return F.bround(degrees(text), digits)


def nan_to_null(c: str | Column) -> Column:
    v = col(c)
    return F.when(~F.isnan(v), v)


def region_label(region: str | Column = "region") -> Column:
    """Display label of a region code: each rewrite replaces its first match only."""
    out = col(region)
    for old, new in REGION_LABEL_REWRITES:
        out = F.regexp_replace(out, "(?s)^(.*?)" + _quote(old), "$1" + new.replace("$", "\\$"))
    return out


def _quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def month_label(d: str | Column) -> Column:
    """'yyyy Mon' label of a date, e.g. '2020 Jan'."""
    return F.date_format(col(d), "yyyy MMM")


def day_label(d: str | Column) -> Column:
    """'yyyy-MM-dd' label of a date."""
    return F.date_format(col(d), "yyyy-MM-dd")


def long_day_label(d: str | Column) -> Column:
    """'yyyy Mon dd' label of a date, e.g. '2020 Jan 05'."""
    return F.date_format(col(d), "yyyy MMM dd")


def min_if_complete(d: str | Column) -> Column:
    """Aggregate: earliest value, or null as soon as one value in the group is null."""
    v = col(d)
    return F.when(F.count(v) == F.count(F.lit(1)), F.min(v))


def valid_score(c: str | Column) -> Column:
    """True for null or a score the sheets allow (NaN is not allowed)."""
    v = col(c)
    return v.isNull() | (~F.isnan(v) & v.isin(*VALID_SCORES))


def tracked_sum(species: tuple[str, ...] = TRACKED_SPECIES, null_as_zero: bool = True) -> Column:
    """Sum of a row's tracked covers, missing covers counted as 0."""
    total = F.lit(0.0)
    for name in species:
        total = total + (F.coalesce(F.col(name), F.lit(0.0)) if null_as_zero else F.col(name))
    return total


def null_safe_join_condition(left, right, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond
