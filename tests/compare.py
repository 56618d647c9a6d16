"""Helpers that compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("sav_records", "cell_registry", "outline_points", "cell_shapes", "workbook_files")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def normalize(value, digits: int = 6):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) + 0.0
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v, digits)) for k, v in value.items()))
    return value


def row_counter(rows, digits: int = 6) -> Counter:
    return Counter(tuple(normalize(v, digits) for v in row) for row in rows)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def _split(row):
    exact, approx = [], []
    for v in row:
        if isinstance(v, float) and not math.isnan(v):
            approx.append(v)
            exact.append("~")
        else:
            exact.append(normalize(v))
    return tuple(exact), approx


def _close(a: list[float], b: list[float], rel: float, abs_tol: float) -> bool:
    return all(math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol) for x, y in zip(a, b))


def same_rows(left, right, rel: float = 1e-9, abs_tol: float = 1e-7) -> tuple[bool, str]:
    """Multiset equality of rows, floats compared with a tolerance (engines may sum in a
    different order)."""
    if len(left) != len(right):
        return False, f"{len(left)} vs {len(right)} rows"
    groups: dict = {}
    for row in left:
        key, approx = _split(row)
        groups.setdefault(key, [[], []])[0].append(approx)
    for row in right:
        key, approx = _split(row)
        groups.setdefault(key, [[], []])[1].append(approx)
    for key, (a, b) in groups.items():
        if len(a) != len(b):
            return False, f"group {key}: {len(a)} vs {len(b)} rows"
        a, b = sorted(a), sorted(b)
        if not all(_close(x, y, rel, abs_tol) for x, y in zip(a, b)):
            return False, f"group {key}: values {a[:2]} vs {b[:2]}"
    return True, f"{len(left)} rows match"


def compare(df, tables_dir: str, sql: str) -> tuple[bool, str]:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(tables_dir, sql)
    if s_cols != d_cols:
        return False, f"columns differ: {s_cols} vs {d_cols}"
    return same_rows(s_rows, d_rows)
