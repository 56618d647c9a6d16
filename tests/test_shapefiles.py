"""Decoding of uploaded shapefile layers."""

from __future__ import annotations

import struct

from covermap.plans.outlines import shapefile_ingest
from covermap.sources.shapefiles import shapefile_features

SQUARE = [(0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (0.0, 0.0)]


def polygon_file(*rings) -> bytes:
    """A shapefile with one polygon for each ring."""
    body = b""
    for number, ring in enumerate(rings, start=1):
        shape = struct.pack("<i4d2ii", 5, 0, 0, 1, 1, 1, len(ring), 0) + b"".join(struct.pack("<2d", *p) for p in ring)
        body += struct.pack(">2i", number, len(shape) // 2) + shape
    return struct.pack(">7i", 9994, 0, 0, 0, 0, 0, (100 + len(body)) // 2) + struct.pack("<2i8d", 1000, 5, *[0.0] * 8) + body


def test_no_layer_is_lost(spark):
    whole = polygon_file(SQUARE, SQUARE)
    one = len(polygon_file(SQUARE))
    files = [("x/a.shp", whole), ("y/a.SHP", polygon_file(SQUARE)), ("y/cut.shp", whole[:one]), ("y/alone.dbf", b""), ("y/a.txt", b"")]
    got = shapefile_features(spark.createDataFrame(files, "path string, content binary")).collect()
    assert sorted((r.folder, r.layer, r.record) for r in got if r.problem is None) == [("x/", "a", 1), ("x/", "a", 2), ("y/", "a", 1)]
    assert {r.layer for r in got if r.problem} == {"cut", "alone"}
    assert [tuple(p) for p in next(r for r in got if r.rings).rings[0]] == SQUARE


def test_every_upload_gives_features_or_a_problem(spark, data_root):
    tables = f"{data_root}/sf0.01"
    got = shapefile_ingest(spark, tables).collect()
    paths = [r.path for r in spark.read.parquet(f"{tables}/shapefile_files.parquet").select("path").collect()]
    assert {r.folder + r.layer for r in got} == {p.rsplit(".", 1)[0] for p in paths}
    assert any(r.problem for r in got) and any(r.cell_name for r in got)
