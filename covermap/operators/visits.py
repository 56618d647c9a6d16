"""Typed survey rows and the current-visit table.

The current-visit table keeps, for each visit key (region, site, survey), the row of the
latest delivery. It is derived from an append-only version log, so merging a batch is
idempotent and independent of batch order: the log is a set of distinct rows, and the
current row is an ``argmax`` over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covermap.config import MAX_SCORE, TRACKED_SPECIES, VISIT_KEY
from covermap.functions.columns import degrees, is_visited, nan_to_null, utc_date
from covermap.operators.clean import dedupe_records

VERSION_COLUMNS = ["record_id", "source_file", "loaded_at", "sav_status", *TRACKED_SPECIES, "date"]


def typed_survey(records: DataFrame, species: tuple[str, ...] = TRACKED_SPECIES) -> DataFrame:
    """Landed sheet rows as a typed table: dates, coordinates as numbers, NaN covers as
    null, and visited, located and cover_ok flags. A cover is amiss if it lies outside 0 to 3."""
    rows = dedupe_records(records)
    lat = degrees("lat_dd")
    ok = None
    for s in species:
        v = F.coalesce(nan_to_null(s).between(0.0, MAX_SCORE), F.lit(True))
        ok = v if ok is None else ok & v
    return rows.select(
        "record_id", "source_file", "file_row", "loaded_at",
        utc_date("date").alias("obs_date"),
        "region", "site", "survey_number", "sav_status",
        lat.alias("lat"), degrees("long_dd").alias("lon"),
        *[nan_to_null(s).alias(s) for s in species],
        is_visited("sav_status").alias("visited"),
        lat.isNotNull().alias("located"),
        ok.alias("cover_ok"),
    )


def visit_versions(records: DataFrame) -> DataFrame:
    """Distinct landed rows with a complete visit key: the version log of each visit."""
    rows = dedupe_records(records, [*VISIT_KEY, *VERSION_COLUMNS])
    for k in VISIT_KEY:
        rows = rows.filter(F.col(k).isNotNull())
    return rows


def current_visits(versions: DataFrame, cutoff=None, with_versions: bool = True) -> DataFrame:
    """One row per visit key: the version with the latest ``loaded_at`` (ties to the larger
    record_id), optionally only among versions landed at or before ``cutoff``.

    The pick is a ``max`` over an ordered struct, a combinable aggregate.
    """
    rows = versions
    if cutoff is not None:
        rows = rows.filter(F.col("loaded_at") <= utc_timestamp(cutoff))
    payload = [c for c in VERSION_COLUMNS if c not in ("loaded_at", "record_id")]
    latest = F.struct(F.col("loaded_at"), F.col("record_id"), *[F.col(c) for c in payload])
    aggs = [F.max(latest).alias("__v")]
    if with_versions:
        aggs.append(F.count(F.lit(1)).alias("versions"))
    out = rows.groupBy(*VISIT_KEY).agg(*aggs)
    cols = [*VISIT_KEY, F.col("__v.record_id").alias("record_id"), F.col("__v.source_file").alias("source_file"),
            F.col("__v.loaded_at").alias("loaded_at"), F.col("__v.sav_status").alias("sav_status"),
            *[F.col(f"__v.{s}").alias(s) for s in TRACKED_SPECIES],
            utc_date(F.col("__v.date")).alias("obs_date")]
    if with_versions:
        cols.append("versions")
    return out.select(*cols)


def utc_timestamp(text: str):
    """Timestamp literal read as UTC whatever the session time zone."""
    t = text.strip().replace(" ", "T", 1)
    if not (t.endswith("Z") or "+" in t[10:] or "-" in t[10:]):
        t += "Z"
    return F.lit(t).cast("timestamp")
