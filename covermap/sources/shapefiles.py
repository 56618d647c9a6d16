"""Polygon shapefiles as Spark rows.

A layer is a ``.shp`` file (geometry) with a ``.dbf`` file (attributes) of the same stem.
Files are read as binary rows (``binaryFile`` or any ``path, content`` table), paired by stem
(two rows per layer) and decoded inside tasks with ``struct``; each polygon record becomes
one feature row with its rings as nested arrays of (x, y), in the file's units. Parallelism
is across layers.
"""

from __future__ import annotations

import json
import struct

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from covermap.session import ship_package
from covermap.sources.tables import XY

NULL_SHAPE = 0
POLYGON = 5

RINGS = T.ArrayType(T.ArrayType(XY))

# Rings leave the decoding task as JSON text (exact for doubles) and are parsed by Spark.
DECODED_SCHEMA = T.StructType([
    T.StructField("folder", T.StringType()),
    T.StructField("layer", T.StringType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("record", T.IntegerType()),
    T.StructField("shape_id", T.LongType()),
    T.StructField("part_id", T.IntegerType()),
    T.StructField("cell_name", T.StringType()),
    T.StructField("rings_json", T.StringType()),
    T.StructField("problem", T.StringType()),
])


class UnreadableShapefile(Exception):
    """The geometry or attribute file is truncated or not in the expected format."""


def decode_shp(content: bytes) -> list[tuple[int, list[list[tuple[float, float]]] | None]]:
    """(record number, rings) per record; rings is None for a null shape."""
    if len(content) < 100 or struct.unpack(">i", content[:4])[0] != 9994:
        raise UnreadableShapefile("not a shapefile header")
    if struct.unpack("<i", content[32:36])[0] not in (NULL_SHAPE, POLYGON):
        raise UnreadableShapefile("not a polygon layer")
    end = struct.unpack(">i", content[24:28])[0] * 2
    if len(content) < end:
        raise UnreadableShapefile(f"cut off after {len(content)} of {end} bytes")
    pos, out = 100, []
    while pos + 8 <= end:
        number, words = struct.unpack(">ii", content[pos:pos + 8])
        body = content[pos + 8: pos + 8 + words * 2]
        if len(body) < 4:
            raise UnreadableShapefile(f"record {number} is truncated")
        kind = struct.unpack("<i", body[:4])[0]
        if kind == NULL_SHAPE:
            out.append((number, None))
        elif kind == POLYGON:
            n_parts, n_points = struct.unpack("<ii", body[36:44])
            starts = list(struct.unpack(f"<{n_parts}i", body[44:44 + 4 * n_parts]))
            base = 44 + 4 * n_parts
            coords = struct.unpack(f"<{2 * n_points}d", body[base:base + 16 * n_points])
            points = [(coords[2 * i], coords[2 * i + 1]) for i in range(n_points)]
            bounds = starts[1:] + [n_points]
            out.append((number, [points[a:b] for a, b in zip(starts, bounds)]))
        else:
            raise UnreadableShapefile(f"record {number} has shape type {kind}, not a polygon")
        pos += 8 + words * 2
    return out


def decode_dbf(content: bytes) -> list[dict[str, str]]:
    """Attribute records of a dBASE table as text by field name (deleted records skipped)."""
    if len(content) < 32:
        raise UnreadableShapefile("attribute table too short")
    n_records, header_len, record_len = struct.unpack("<IHH", content[4:12])
    fields, pos = [], 32
    while pos < header_len - 1 and content[pos] != 0x0D:
        name = content[pos:pos + 11].split(b"\x00", 1)[0].decode("ascii")
        fields.append((name, content[pos + 16]))
        pos += 32
    rows = []
    for i in range(n_records):
        start = header_len + i * record_len
        rec = content[start:start + record_len]
        if len(rec) < record_len:
            raise UnreadableShapefile("attribute table is truncated")
        if rec[:1] == b"*":
            rows.append(None)
            continue
        values, off = {}, 1
        for name, width in fields:
            values[name] = rec[off:off + width].decode("utf-8", "replace").strip()
            off += width
        rows.append(values)
    return rows


def _number(text: str | None):
    if text is None or text == "":
        return None
    try:
        return int(float(text))
    except ValueError:
        return None


def decode_layer(layer: str, shp: bytes, dbf: bytes | None) -> list[dict]:
    shapes = decode_shp(shp)
    attrs = decode_dbf(dbf) if dbf is not None else []
    if dbf is not None and len(attrs) != len(shapes):
        raise UnreadableShapefile(f"{len(shapes)} shapes but {len(attrs)} attribute records")
    out = []
    for i, (number, rings) in enumerate(shapes):
        row = attrs[i] if i < len(attrs) else None
        if attrs and row is None:
            continue
        row = row or {}
        out.append({
            "layer": layer, "record": number,
            "shape_id": _number(row.get("SHAPE_ID")), "part_id": _number(row.get("PART_ID")),
            "cell_name": row.get("CELL_NAME") or None,
            "rings_json": None if rings is None else json.dumps([[{"x": x, "y": y} for x, y in ring]
                                                                for ring in rings]),
        })
    return out


# What damaged geometry or attribute bytes raise.
DAMAGE = (UnreadableShapefile, struct.error, ValueError, IndexError, MemoryError)


def _decode_groups(key, pdf):
    import pandas as pd

    folder, layer = key
    newest = pdf.sort_values(["modified_at", "file_id"], na_position="first", kind="stable")
    files = {row.ext: row for row in newest.itertuples()}
    shape, attributes = files.get("shp"), files.get("dbf")
    try:
        if shape is None:
            raise UnreadableShapefile("no geometry file")
        rows = decode_layer(layer, bytes(shape.content), None if attributes is None else bytes(attributes.content))
    except DAMAGE as exc:
        rows = [{"layer": layer, "problem": str(exc)}]
    known = {} if shape is None else {"file_id": None if pd.isna(shape.file_id) else int(shape.file_id),
                                      "modified_at": None if pd.isna(shape.modified_at) else shape.modified_at}
    return pd.DataFrame([{"folder": folder, **known, **row} for row in rows], columns=DECODED_SCHEMA.names, dtype=object)


def _layer_files(files: DataFrame) -> DataFrame:
    """The geometry and attribute files among ``files``, with their folder, layer and extension."""
    named = r"^(.*?)([^/]+)\.(?i:(shp|dbf))$"
    known = [F.col(c) if c in files.columns else F.lit(None).cast(t).alias(c) for c, t in (("file_id", "long"), ("modified_at", "timestamp"))]
    return files.filter(F.col("path").rlike(named)).select(
        F.regexp_extract("path", named, 1).alias("folder"), F.regexp_extract("path", named, 2).alias("layer"),
        F.lower(F.regexp_extract("path", named, 3)).alias("ext"), *known, "content")


def shapefile_features(files: DataFrame) -> DataFrame:
    """Features of every layer in ``files`` (``path``, ``content`` and, if known, ``file_id`` and
    ``modified_at``).

    A layer is the files of one folder and stem, whatever the case of their extensions; of several
    with one extension the latest counts. Each feature has its folder, layer (the stem), the id
    and time of its geometry file, record number, ``SHAPE_ID``, ``PART_ID`` and ``CELL_NAME``
    attributes, and rings. A layer that can't be read whole gives one row with its name, file and
    the ``problem``.
    """
    ship_package(files.sparkSession)
    decoded = _layer_files(files).groupBy("folder", "layer").applyInPandas(_decode_groups, DECODED_SCHEMA)
    return decoded.select("folder", "layer", "file_id", "modified_at", "record", "shape_id", "part_id", "cell_name",
                          F.from_json("rings_json", RINGS).alias("rings"), "problem")


def _count_records(batches):
    import pandas as pd

    for pdf in batches:
        out = []
        for ext, content in zip(pdf["ext"], pdf["content"]):
            try:
                records = decode_shp(bytes(content)) if ext == "shp" else decode_dbf(bytes(content))
                out.append((len(records), sum(1 for r in records if ext == "shp" and r[1] is None)))
            except DAMAGE:
                out.append((None, None))
        counts = pd.DataFrame(out, columns=["records", "null_shapes"], dtype=object)
        yield pd.concat([pdf.drop(columns="content").reset_index(drop=True), counts], axis=1)


def shapefile_inventory(files: DataFrame, registry: DataFrame) -> DataFrame:
    """State of every upload: the geometry and attribute files of one path without extension.

    ``status`` is the first that applies of 'no shp', 'damaged' (geometry can't be read whole),
    'no dbf', 'mismatch' (attributes can't be read or don't fit the shapes) and 'ok'. Files are
    read where they lie; only their counts are shuffled.
    """
    ship_package(files.sparkSession)
    counted = _layer_files(files).mapInPandas(
        _count_records, "folder string, layer string, ext string, file_id long, modified_at timestamp, records long, null_shapes long")
    latest = lambda ext: F.max(F.when(F.col("ext") == ext, F.struct("modified_at", "file_id", "records", "null_shapes"))).alias(ext)
    uploads = counted.groupBy("folder", "layer").agg(
        F.count(F.lit(1)).alias("n_files"), F.max("modified_at").alias("last_modified"), latest("shp"), latest("dbf"))
    shapes, attributes = F.col("shp.records"), F.col("dbf.records")
    status = (F.when(F.col("shp").isNull(), "no shp").when(shapes.isNull(), "damaged").when(F.col("dbf").isNull(), "no dbf")
              .when(attributes.isNull() | (attributes != shapes), "mismatch").otherwise("ok"))
    known = registry.select(F.col("region").alias("layer"), F.lit(True).alias("known")).distinct()
    return uploads.join(known, "layer", "left").select(
        F.concat("folder", "layer").alias("upload"), F.col("layer").alias("region"), F.coalesce("known", F.lit(False)).alias("registered"),
        "n_files", "last_modified", status.alias("status"), shapes.alias("n_shapes"), F.col("shp.null_shapes").alias("n_null_shapes"))


def read_shapefiles(spark: SparkSession, pattern: str) -> DataFrame:
    """Decode the shapefiles matching ``pattern`` (e.g. ``/landing/outlines/*``)."""
    files = spark.read.format("binaryFile").load(pattern)
    return shapefile_features(files.select("path", F.col("modificationTime").alias("modified_at"), "content"))
