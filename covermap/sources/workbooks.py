"""Survey workbooks (Office Open XML spreadsheets) as Spark rows.

A workbook cannot be split, so parallelism is across uploads: rows of the upload table are
spread over tasks by ``file_id`` and each task decodes its workbooks with ``zipfile`` and a
streaming XML parser, emitting Arrow batches of sheet rows. Columns are taken by position in
the sheet's documented order.
"""

from __future__ import annotations

import io
import math
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import date, timedelta
from functools import partial
from xml.etree import ElementTree as ET

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from covermap.config import OTHER_TAXA, TRACKED_SPECIES
from covermap.session import ship_package

MAIN_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"

DATA_SHEET = "Data"

# Sheet columns in their documented order, with the name each gets in the landing table.
SHEET_COLUMNS: tuple[tuple[str, str], ...] = (
    ("DATE", "obs_date"),
    ("REGION", "region"),
    ("SITE", "site"),
    ("SAV_STATUS", "sav_status"),
    ("CELL", "cell"),
    ("Survey Number", "survey_number"),
    ("WATER_YEAR", "water_year"),
    ("SEASON", "season"),
    ("LAT_DD", "lat_dd"),
    ("LONG_DD", "long_dd"),
    ("WATER_DEPTH_FT", "water_depth_ft"),
    *((s.upper(), s) for s in TRACKED_SPECIES),
    *((s.upper(), s) for s in OTHER_TAXA),
    ("CREW", "crew"),
    ("COMMENTS", "comments"),
)
TEXT_COLUMNS = frozenset({"region", "site", "sav_status", "cell", "season", "lat_dd", "long_dd", "crew", "comments"})
INTEGER_COLUMNS = frozenset({"survey_number", "water_year"})
DATE_COLUMN = "obs_date"

# Day zero of spreadsheet serial dates (the 1900 date system as used by current software).
SERIAL_EPOCH = date(1899, 12, 30)

Columns = tuple[tuple[str, str], ...]


def _column_type(name: str) -> T.DataType:
    if name == DATE_COLUMN:
        return T.DateType()
    return T.StringType() if name in TEXT_COLUMNS else T.IntegerType() if name in INTEGER_COLUMNS else T.DoubleType()


def row_schema(columns: Columns) -> T.StructType:
    """Schema of a sheet's typed rows: the upload, the row number and ``columns`` by their names."""
    return T.StructType([T.StructField("file_id", T.LongType()), T.StructField("sheet_row", T.IntegerType()),
                         *[T.StructField(name, _column_type(name)) for _, name in columns]])


ROW_SCHEMA = row_schema(SHEET_COLUMNS)

AUDIT_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("readable", T.BooleanType()),
    T.StructField("has_data_sheet", T.BooleanType()),
    T.StructField("data_rows", T.LongType()),
    T.StructField("bad_numeric_cells", T.LongType()),
    T.StructField("reason", T.StringType()),
])

_CELL_REF = re.compile(r"([A-Z]+)(\d*)")
_NUMBER = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")


class UnreadableWorkbook(Exception):
    """The upload is not a complete, readable workbook archive."""


# What the archive and XML readers raise on damaged bytes, wrong references and odd values.
DAMAGE = (zipfile.BadZipFile, zlib.error, ET.ParseError, EOFError, OSError, ValueError, LookupError, TypeError,
          AttributeError, NotImplementedError, RuntimeError)


def column_index(ref: str) -> int:
    """0-based column of a cell reference such as 'AA12'."""
    letters = _CELL_REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(elem) -> str:
    return "".join(t.text or "" for t in elem.iter(f"{MAIN_NS}t"))


def _open(content: bytes) -> zipfile.ZipFile:
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        bad = zf.testzip()
    except DAMAGE as exc:
        raise UnreadableWorkbook(f"not a readable archive: {exc}") from exc
    if bad is not None:
        raise UnreadableWorkbook(f"corrupt part {bad}")
    return zf


def _read_xml(zf: zipfile.ZipFile, name: str):
    try:
        return ET.fromstring(zf.read(name))
    except DAMAGE as exc:
        raise UnreadableWorkbook(f"cannot read part {name}: {exc}") from exc


def sheet_part(zf: zipfile.ZipFile, sheet_name: str | None) -> str | None:
    """Archive path of the named sheet (of the first one if the name is None), or None when the
    workbook has no such sheet."""
    book = _read_xml(zf, "xl/workbook.xml")
    rels = _read_xml(zf, "xl/_rels/workbook.xml.rels")
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{PKG_REL_NS}Relationship")}
    for sheet in book.iter(f"{MAIN_NS}sheet"):
        if sheet_name is None or sheet.get("name") == sheet_name:
            target = targets.get(sheet.get(f"{REL_NS}id"))
            if target is None:
                raise UnreadableWorkbook(f"sheet {sheet_name!r} has no part")
            return target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    return None


def shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    root = _read_xml(zf, "xl/sharedStrings.xml")
    return [_text_of(si) for si in root.iter(f"{MAIN_NS}si")]


def iter_sheet_rows(zf: zipfile.ZipFile, part: str, strings: list[str]) -> Iterator[tuple[int, dict[int, tuple[str, object]]]]:
    """Stream (row number, {column: (kind, value)}) for every row element of a sheet; kind is
    'n' for a number cell, 's' for text and 'b' for a boolean."""
    try:
        handle, number = zf.open(part), 0
        for _, elem in ET.iterparse(handle, events=("end",)):
            if elem.tag != f"{MAIN_NS}row":
                continue
            cells: dict[int, tuple[str, object]] = {}
            for pos, c in enumerate(elem.iter(f"{MAIN_NS}c")):
                ref = c.get("r")
                col = column_index(ref) if ref else pos
                kind = c.get("t", "n")
                v = c.find(f"{MAIN_NS}v")
                if kind == "inlineStr":
                    is_ = c.find(f"{MAIN_NS}is")
                    cells[col] = ("s", _text_of(is_) if is_ is not None else "")
                elif kind == "s":
                    cells[col] = ("s", strings[int(v.text)] if v is not None and v.text else "")
                elif kind in ("str", "e"):
                    cells[col] = ("s", v.text or "" if v is not None else "")
                elif kind == "b":
                    cells[col] = ("b", v is not None and v.text == "1")
                elif v is not None and v.text is not None:
                    cells[col] = ("n", float(v.text))
            number = int(elem.get("r") or number + 1)
            yield number, cells
            elem.clear()
    except DAMAGE as exc:
        raise UnreadableWorkbook(f"cannot read sheet: {exc}") from exc


def read_number(cell: tuple[str, object] | None) -> tuple[float | None, bool]:
    """Number of a numeric-column cell and whether it was unreadable text."""
    if cell is None:
        return None, False
    kind, value = cell
    if kind == "n":
        return value, False
    if kind == "b":
        return float(value), False
    text = str(value).strip()
    number = float(text) if _NUMBER.fullmatch(text) else math.nan
    return (number, False) if math.isfinite(number) else (None, True)


def read_text(cell: tuple[str, object] | None) -> str | None:
    if cell is None:
        return None
    kind, value = cell
    if kind == "n":
        return str(int(value)) if float(value).is_integer() else repr(value)
    if kind == "b":
        return "TRUE" if value else "FALSE"
    return value


def serial_to_date(serial: float | None) -> date | None:
    """Day of a sheet's serial number; null where it is none that a calendar has."""
    try:
        return None if serial is None else SERIAL_EPOCH + timedelta(days=int(serial // 1))
    except (OverflowError, ValueError):
        return None


def decode_rows(file_id: int, content: bytes, sheet: str | None = DATA_SHEET, columns: Columns = SHEET_COLUMNS) -> Iterator[dict]:
    """Typed rows of one sheet of a workbook; raises UnreadableWorkbook."""
    zf = _open(content)
    part = sheet_part(zf, sheet)
    if part is None:
        return
    strings = shared_strings(zf)
    for row_no, cells in iter_sheet_rows(zf, part, strings):
        if row_no > 1:
            yield _typed_row(file_id, row_no, cells, columns)


def _typed_row(file_id: int, row_no: int, cells: dict, columns: Columns) -> dict:
    """Values by column name; ``unreadable`` names the number columns that hold other text."""
    out = {"file_id": file_id, "sheet_row": row_no, "unreadable": []}
    for idx, (_, name) in enumerate(columns):
        cell = cells.get(idx)
        if name == DATE_COLUMN:
            out[name] = serial_to_date(read_number(cell)[0])
        elif name in TEXT_COLUMNS:
            out[name] = read_text(cell)
        else:
            value, unreadable = read_number(cell)
            if unreadable:
                out["unreadable"].append(name)
            if name in INTEGER_COLUMNS and value is not None:
                value = int(value) if value == value and abs(value) < 2 ** 31 else None
            out[name] = value
    return out


def decoded_schema(columns: Columns) -> T.StructType:
    return T.StructType([T.StructField("kind", T.StringType()), *row_schema(columns).fields,
                         T.StructField("unreadable", T.ArrayType(T.StringType())),
                         *[f for f in AUDIT_SCHEMA.fields if f.name != "file_id"]])


def decode_upload(file_id: int, path: str, length, content: bytes, sheet: str | None = DATA_SHEET,
                  columns: Columns = SHEET_COLUMNS) -> Iterator[dict]:
    """Every row of an upload's sheet (kind 'row') followed by its audit (kind 'audit'), from
    one pass over the workbook."""
    audit = {"kind": "audit", "file_id": file_id, "path": path, "length": length, "readable": False,
             "has_data_sheet": None, "data_rows": None, "bad_numeric_cells": None, "reason": None}
    rows: list[dict] = []
    try:
        zf = _open(content)
        part = sheet_part(zf, sheet)
        if part is not None:
            strings = shared_strings(zf)
            rows = [_typed_row(file_id, row_no, cells, columns) for row_no, cells in iter_sheet_rows(zf, part, strings) if row_no > 1]
    except UnreadableWorkbook as exc:
        audit["reason"] = str(exc)
        yield audit
        return
    audit["readable"] = True
    audit["has_data_sheet"] = part is not None
    if part is not None:
        audit["data_rows"], audit["bad_numeric_cells"] = len(rows), sum(len(row["unreadable"]) for row in rows)
    else:
        audit["reason"] = f"no sheet named {sheet!r}"
    for row in rows:
        row["kind"] = "row"
        yield row
    yield audit


def _decode_partition(batches, sheet: str | None, columns: Columns, batch_rows: int = 20000):
    import pandas as pd

    names = decoded_schema(columns).names
    for pdf in batches:
        buf = []
        for f, p, n, c in zip(pdf["file_id"], pdf["path"], pdf["length"], pdf["content"]):
            for row in decode_upload(int(f), p, int(n) if n == n else None, bytes(c), sheet, columns):
                buf.append([row.get(name) for name in names])
                if len(buf) >= batch_rows:
                    yield pd.DataFrame(buf, columns=names)
                    buf = []
        if buf:
            yield pd.DataFrame(buf, columns=names)


def decoded_uploads(uploads: DataFrame, sheet: str | None = DATA_SHEET, columns: Columns = SHEET_COLUMNS) -> DataFrame:
    """Rows of one sheet (None: the first) and the audit of every upload in one pass. ``columns``
    gives (header, name) by position. Uploads are spread over tasks by file_id (a workbook cannot
    be split)."""
    ship_package(uploads.sparkSession)
    src = uploads.select("file_id", "path", "length", "content").repartition("file_id")
    return src.mapInPandas(partial(_decode_partition, sheet=sheet, columns=columns), decoded_schema(columns))


def _headed_cells(batches, headers: tuple[str, ...]):
    import pandas as pd

    for pdf in batches:
        out = []
        for file_id, content in zip(pdf["file_id"], pdf["content"]):
            file_id = int(file_id)
            try:
                zf = _open(bytes(content))
                part = sheet_part(zf, None)
                rows = list(iter_sheet_rows(zf, part, shared_strings(zf))) if part else []
                titles = {read_text(cell): at for at, cell in reversed(rows[0][1].items())} if rows and rows[0][0] == 1 else {}
                missing = [h for h in headers if h not in titles]
                problem = f"no column {missing[0]!r}" if missing else None
            except UnreadableWorkbook as exc:
                problem = str(exc)
            if problem is None:
                out += [(file_id, row, [None if (c := cells.get(titles[h])) is None else read_text(c) for h in headers], None)
                        for row, cells in rows if row > 1]
            out.append((file_id, None, None, problem))
        yield pd.DataFrame(out, columns=["file_id", "sheet_row", "cells", "problem"], dtype=object)


def headed_cells(uploads: DataFrame, headers: tuple[str, ...]) -> DataFrame:
    """Texts of the columns headed ``headers``, in any position of each upload's first sheet.

    ``file_id``, ``sheet_row`` and ``cells`` for each row below the header, and for each upload one
    row without a sheet_row, whose ``problem`` is null if it was read.
    """
    ship_package(uploads.sparkSession)
    return uploads.select("file_id", "content").repartition("file_id").mapInPandas(
        partial(_headed_cells, headers=headers), "file_id long, sheet_row int, cells array<string>, problem string")


def rows_of(decoded: DataFrame, columns: Columns = SHEET_COLUMNS) -> DataFrame:
    return decoded.filter(F.col("kind") == "row").select(*row_schema(columns).names)


def audits_of(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("kind") == "audit").select(*[f.name for f in AUDIT_SCHEMA.fields])


def workbook_rows(uploads: DataFrame) -> DataFrame:
    """Typed rows of every readable upload's Data sheet (file_id, sheet_row, columns)."""
    return rows_of(decoded_uploads(uploads))


def workbook_audit(uploads: DataFrame) -> DataFrame:
    """One row per upload: readable, has_data_sheet, data_rows, bad_numeric_cells, reason."""
    return audits_of(decoded_uploads(uploads))
