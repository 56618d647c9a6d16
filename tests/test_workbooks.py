"""Workbook decoding: positions, shared and inline strings, sparse rows, unreadable numbers,
truncated and sheet-less uploads, and idempotent ingest."""

from __future__ import annotations

import datetime as dt

from covermap.plans import workbooks as workbook_jobs
from covermap.sources import workbooks

import fixtures
from workbook_files import visit_row, workbook_bytes

COVERS = [1, 0, 2, None, 0, 0, 3, 0, 0, 0, None, 0, 0, 0]


def uploads():
    good = workbook_bytes([
        visit_row(43861.75, "STA1W_3", "S1", 4, COVERS, comments="µ café"),
        visit_row(43862.0, "STA1W_3", "S2", 4, ["tr", 1, "<Null>", "2?", 0, 0, 0, 0, 0, 0, 0, 0, 0, 0]),
        [None, "STA1W_3"],
    ])
    inline = workbook_bytes([visit_row(43863, "STA2_3", "S9", 1, COVERS)], shared=False)
    no_data = workbook_bytes([visit_row(43863, "STA2_3", "S9", 1, COVERS)], sheet_name="Sheet1")
    # A deliberately cut-off upload, made up for the test.
    truncated = good[: len(good) // 2]
    stamp = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i, (path, content) in enumerate([("a.xlsx", good), ("b.xlsx", inline), ("c.xlsx", no_data),
                                        ("d.xlsx", truncated)], start=1):
        rows.append({"file_id": i, "path": path, "modified_at": stamp + dt.timedelta(hours=i),
                     "length": len(content), "content": bytearray(content)})
    return rows


def test_decode_rows_by_position():
    rows = list(workbooks.decode_rows(1, uploads()[0]["content"]))
    assert [r["sheet_row"] for r in rows] == [2, 3, 4]
    first = rows[0]
    assert first["obs_date"] == dt.date(2020, 1, 31)
    assert (first["region"], first["site"], first["survey_number"], first["water_year"]) == ("STA1W_3", "S1", 4, 2020)
    assert (first["chara"], first["hydrilla"], first["najas_guadalupensis"], first["vallisneria"]) == (1.0, 2.0, None, 3.0)
    assert first["comments"] == "µ café" and first["lat_dd"] == "26.60030"
    second = rows[1]
    assert (second["chara"], second["ceratophyllum"], second["hydrilla"], second["najas_guadalupensis"]) == (
        None, 1.0, None, None)
    assert rows[2]["site"] is None and rows[2]["obs_date"] is None


def test_audit_and_ingest_are_idempotent(spark, scratch):
    folder = fixtures.write_tables(spark, scratch, [], uploads=uploads())
    audit = {r.file_id: r for r in workbook_jobs.workbook_file_check(spark, folder).collect()}
    assert (audit[1].readable, audit[1].has_data_sheet, audit[1].data_rows, audit[1].bad_numeric_cells) == (
        True, True, 3, 3)
    assert (audit[2].readable, audit[2].data_rows, audit[2].bad_numeric_cells) == (True, 1, 0)
    assert (audit[3].readable, audit[3].has_data_sheet, audit[3].data_rows) == (True, False, None)
    assert (audit[4].readable, audit[4].has_data_sheet) == (False, None)
    first = sorted((r.file_id, r.sheet_row) for r in workbook_jobs.workbook_ingest(spark, folder).collect())
    assert first == [(1, 2), (1, 3), (1, 4), (2, 2)]
    again = sorted((r.file_id, r.sheet_row) for r in workbook_jobs.workbook_ingest(spark, folder).collect())
    assert again == first


def test_upload_stream_ingests_each_upload_once(spark, scratch):
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    from covermap.sources import tables
    from covermap.streaming import jobs

    schema = pa.schema([pa.field("file_id", pa.int64()), pa.field("path", pa.string()),
                        pa.field("modified_at", pa.timestamp("us", tz="UTC")), pa.field("length", pa.int64()),
                        pa.field("content", pa.binary())])
    rows = [dict(r, content=bytes(r["content"])) for r in uploads()]
    landing = os.path.join(scratch, "uploads")
    os.makedirs(landing)
    target, rejected, ck = (os.path.join(scratch, n) for n in ("rows", "rejected", "ck"))
    for i, part in enumerate([rows[:2], rows[1:]]):
        pq.write_table(pa.Table.from_pylist(part, schema=schema), os.path.join(landing, f"part-{i}.parquet"))
        jobs.workbook_stream_ingest(spark, landing, target, rejected, ck)
    got = sorted((r.file_id, r.sheet_row) for r in spark.read.parquet(target).collect())
    assert got == [(1, 2), (1, 3), (1, 4), (2, 2)]
    assert sorted(r.file_id for r in spark.read.parquet(rejected).collect()) == [3, 4]
    assert tables.UPLOADS_SCHEMA.names == schema.names


def test_any_damage_only_costs_the_damaged_upload():
    # Deliberately corrupted uploads, made up for the test: one byte flipped at a time.
    good = bytes(uploads()[0]["content"])
    for at in range(40, len(good) - 1, max(1, len(good) // 150)):
        damaged = good[:at] + bytes([good[at] ^ 0xFF]) + good[at + 1:]
        *_, audit = workbooks.decode_upload(1, "x.xlsx", len(damaged), damaged)
        assert audit["kind"] == "audit" and (audit["readable"] or audit["reason"])


def test_dates_outside_the_calendar_are_null():
    # Made-up sheet rows with impossible dates.
    content = workbook_bytes([visit_row(9e9, "A", "S1", 1, COVERS), visit_row("nan", "A", "S2", 1, COVERS)])
    assert [r["obs_date"] for r in workbooks.decode_rows(1, content)] == [None, None]
