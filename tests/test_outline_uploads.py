"""Outline workbooks, the inventory of shapefile uploads and the refresh of outlines in use.

The uploads are made up for the tests; some are damaged on purpose.
"""

from __future__ import annotations

import datetime as dt
import io
import struct
import zipfile

import pytest

from covermap.operators import outline_uploads as uploads
from covermap.plans import outlines
from covermap.sources.shapefiles import shapefile_features, shapefile_inventory
from covermap.sources.tables import UPLOADS_SCHEMA

from test_shapefiles import SQUARE, polygon_file
from workbook_files import workbook_bytes

NOON = dt.datetime(2024, 5, 1, 12, tzinfo=dt.timezone.utc)


def listing(spark, files):
    """An upload table from (path, content) or (path, content, hours after noon)."""
    rows = [(i, path, NOON + dt.timedelta(hours=late[0] if late else i), len(content), bytearray(content))
            for i, (path, content, *late) in enumerate(files, start=1)]
    return spark.createDataFrame(rows, UPLOADS_SCHEMA)


def sheet(rows):
    """A workbook with ``rows`` as its first sheet, header included."""
    content = workbook_bytes(rows, sheet_name="Sheet1")
    source, out = zipfile.ZipFile(io.BytesIO(content)), io.BytesIO()
    with zipfile.ZipFile(out, "w") as target:
        for name in source.namelist():
            text = source.read(name).decode()
            if name.endswith("sheet1.xml"):
                start, end = text.index('<row r="1">'), text.index('<row r="2">') if rows else text.index("</sheetData>")
                text = text[:start] + text[end:]
                for number in range(2, len(rows) + 2):
                    text = text.replace(f'r="{number}"', f'r="{number - 1}"')
                    for letter in "ABCDEFG":
                        text = text.replace(f'r="{letter}{number}"', f'r="{letter}{number - 1}"')
            if name == "xl/workbook.xml":
                text = text.replace('<sheet name="Notes" sheetId="1" r:id="rId2"/>', "")
            target.writestr(name, text)
    return out.getvalue()


def attributes(records: int) -> bytes:
    """An attribute file with ``records`` records and the one field PART_ID."""
    field = b"PART_ID".ljust(11, b"\0") + b"N" + bytes(4) + bytes([2, 0]) + bytes(14)
    return struct.pack("<4BIHH20x", 3, 24, 1, 1, records, 65, 3) + field + b"\r" + b"  1" * records


def test_outline_workbooks_are_read_through_their_registry(spark):
    registry = sheet([["REGION", "LAYER", "NAME"], ["R1", "L1 ", "one"], ["R1", "L1", "again"], ["R2", "L1", "two"],
                      [None, "L9", "x"], ["R3", "gone", "x"], ["R4", "cut", "x"], ["R5", "odd", "x"]])
    outline = sheet([["lat", "hole", "long"], [26.5, None, -80.25], [" 26.6 ", None, "<Null>"], [None, None, "1_5"]])
    files = listing(spark, [
        ("s/Cell Outline Names.xlsx", registry), ("s/L1 .xlsx", outline), ("s/unnamed.xlsx", outline), ("t/L1.xlsx", outline),
        ("s/cut.xlsx", outline[:200]), ("s/odd.xlsx", sheet([["lat", "x"], [1, 2]]))])
    registered = uploads.set_registries(files)
    cells = uploads.outline_cells(files, registered)
    rows = sorted(tuple(r) for r in uploads.outline_rows(registered, cells).collect())
    expected = [(2, region, n, "s", "L1", *position) for region in ("R1", "R2")
                for n, position in ((2, (-80.25, 26.5)), (3, (None, 26.6)), (4, (None, None)))]
    assert sorted(map(str, rows)) == sorted(map(str, expected))
    missing = {r.region: r.problem for r in uploads.layers_without_workbook(registered, cells).collect()}
    assert set(missing) == {"R3", "R4", "R5"} and missing["R3"] == "no workbook" and "long" in missing["R5"]


def test_every_status_of_an_upload(spark):
    one, two = polygon_file(SQUARE), polygon_file(SQUARE, SQUARE)
    null_shape = struct.pack(">2i", 1, 2) + struct.pack("<i", 0)
    null = struct.pack(">7i", 9994, 0, 0, 0, 0, 0, 56) + struct.pack("<2i8d", 1000, 5, *[0.0] * 8) + null_shape
    files = listing(spark, [
        ("a/R1.SHP", two), ("a/R1.dbf", attributes(2)), ("a/R2.shp", two[:-9]), ("a/R2.dbf", attributes(2)), ("b/R1.shp", one),
        ("b/R3.dbf", attributes(1)), ("c/R1.shp", two), ("c/R1.dbf", attributes(1)), ("d/R1.shp", one), ("d/R1.dbf", b"x"),
        ("e/R1.shp", one, 1), ("e/R1.SHP", two, 0), ("e/R1.dbf", attributes(1)), ("f/R1.shp", null), ("f/R1.dbf", attributes(1)), ("a/R1.prj", b"")])
    registry = spark.createDataFrame([("R1", "R1_11", "x")], "region string, layer string, display_name string")
    got = {r.upload: (r.region, r.registered, r.n_files, r.status, r.n_shapes, r.n_null_shapes)
           for r in shapefile_inventory(files, registry).collect()}
    assert got == {
        "a/R1": ("R1", True, 2, "ok", 2, 0), "a/R2": ("R2", False, 2, "damaged", None, None), "b/R1": ("R1", True, 1, "no dbf", 1, 0),
        "b/R3": ("R3", False, 1, "no shp", None, None), "c/R1": ("R1", True, 2, "mismatch", 2, 0), "d/R1": ("R1", True, 2, "mismatch", 1, 0),
        "e/R1": ("R1", True, 3, "ok", 1, 0), "f/R1": ("R1", True, 2, "ok", 1, 1)}
    problems = {r.folder for r in shapefile_features(files).collect() if r.problem}
    assert problems == {"a/", "b/", "c/", "d/"}


def test_only_newer_readable_uploads_replace_outlines(spark, scratch):
    registry = spark.createDataFrame([("R1", "R1_11 ", "x"), ("R2", "R2_11", "x")], "region string, layer string, display_name string")
    kept = spark.createDataFrame([(r, f"{r}_11", "points", 1, 0, i, -80.0, 26.0) for r in ("R1", "R2") for i in range(5)],
                                 "region string, layer string, source string, piece int, ring_id int, vertex_seq int, lon double, lat double")
    path, square = f"{scratch}/outlines", [(656166.667 + x, 823772.974 + y) for x, y in SQUARE]

    def refreshed(*files):
        table = outlines.refresh_outlines(spark, kept, shapefile_features(listing(spark, list(files))), registry, path)
        return {(r.region, r.source, r.file_id): n for r, n in ((r, r["count"]) for r in table.groupBy("region", "source", "file_id").count().collect())}

    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    first, late, damaged = ("a/R1.shp", polygon_file(square), 5), ("b/R1.shp", polygon_file(square, square), 1), ("c/R1.shp", polygon_file(square)[:-9], 9)
    assert refreshed(first) == {("R1", "upload", 1): 4, ("R2", "kept", None): 5}
    assert refreshed(first, late, damaged) == {("R1", "upload", 1): 4, ("R2", "kept", None): 5}
    newer = ("d/R1.shp", polygon_file(square, square), 10)
    assert refreshed(first, late, damaged, newer) == {("R1", "upload", 4): 8, ("R2", "kept", None): 5}
    from covermap.sources.sinks import read_runs
    only = read_runs(spark, path, uploads.OUTLINE_SCHEMA, only=["R1"])
    assert {r.region for r in only.collect()} == {"R1"}
    assert only.filter("vertex_seq = 0").first().lon == pytest.approx(-81.0, abs=1e-6)
