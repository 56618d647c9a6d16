"""Streaming jobs consume landed files in any batching, survive restarts, ignore repeated
record ids, keep late rows, and end equal to the batch jobs over all rows."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from covermap.operators import ranking, summary
from covermap.sources import tables
from covermap.sources.sinks import read_runs
from covermap.streaming import jobs

import fixtures
from compare import same_rows

UTC = dt.timezone.utc


def arrow_schema():
    fields = []
    for f in tables.SAV_RECORDS_SCHEMA.fields:
        kind = {"LongType": pa.int64(), "IntegerType": pa.int32(), "DoubleType": pa.float64(),
                "StringType": pa.string(), "TimestampType": pa.timestamp("us", tz="UTC")}[type(f.dataType).__name__]
        fields.append(pa.field(f.name, kind))
    return pa.schema(fields)


def land(folder: str, name: str, rows: list[dict]) -> None:
    os.makedirs(folder, exist_ok=True)
    schema = arrow_schema()
    table = pa.Table.from_pylist(rows, schema=schema)
    pq.write_table(table, os.path.join(folder, name))


def batches():
    """Golden rows split over three landings; the last repeats an id, carries a late row for
    the first survey (which moves its display month) and a corrected re-delivery."""
    rows = fixtures.golden_records()
    for i, r in enumerate(rows):
        r["loaded_at"] = dt.datetime(2021, 1, 1 + i, tzinfo=UTC)
    late = fixtures.record(11, "F", 1, dt.date(2019, 12, 15), "Visited", 26.64, -80.44, [0, 0, 0, 2, 0, 0, 0, 0],
                           loaded_at=dt.datetime(2022, 5, 1, tzinfo=UTC))
    redo = dict(rows[6], record_id=12, source_file="sav_test_r2.xlsx", chara=3.0,
                loaded_at=dt.datetime(2022, 5, 2, tzinfo=UTC))
    return [rows[:4], rows[4:8], [rows[2], rows[8], rows[9], late, redo]]


def all_rows():
    out = {}
    for b in batches():
        for r in b:
            out[r["record_id"]] = r
    return list(out.values())


def test_sheet_streams_match_batch_jobs_across_restarts(spark, scratch):
    landing = os.path.join(scratch, "landing")
    registry = spark.createDataFrame(fixtures.registry_rows(), tables.CELL_REGISTRY_SCHEMA)
    out = {k: os.path.join(scratch, k) for k in ("typed", "sum_state", "sum", "dom_state", "dom", "arrivals")}
    ck = {k: os.path.join(scratch, "ck", k) for k in ("typed", "sum", "dom", "arrivals")}

    def run_all():
        jobs.survey_stream_ingest(spark, landing, out["typed"], ck["typed"])
        jobs.streaming_species_summary(spark, landing, registry, out["sum_state"], out["sum"], ck["sum"])
        jobs.streaming_dominant_species(spark, landing, registry, out["dom_state"], out["dom"], ck["dom"])
        jobs.streaming_arrival_counts(spark, landing, out["arrivals"], ck["arrivals"])

    for i, rows in enumerate(batches()):
        land(landing, f"part-{i}.parquet", rows)
        run_all()  # each run stops when the landed files are consumed; the next one resumes
    run_all()

    whole = fixtures.write_tables(spark, os.path.join(scratch, "whole"), all_rows())
    records, reg = tables.sav_records(spark, whole), tables.cell_registry(spark, whole)

    typed = spark.read.parquet(out["typed"])
    assert typed.count() == 12
    assert typed.select("record_id").distinct().count() == 12

    expect = summary.abundance_and_frequency(records, reg)
    got = read_runs(spark, out["sum"], expect.schema)
    ok, msg = same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expect.collect()])
    assert ok, msg

    expect = ranking.dominant_species(records, reg)
    got = read_runs(spark, out["dom"], expect.schema)
    ok, msg = same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expect.collect()])
    assert ok, msg
    assert "2020 Jan" not in {r.display_date for r in got.collect()}

    arrivals = read_runs(spark, out["arrivals"], jobs.arrival_counts(records).schema)
    assert arrivals.groupBy().sum("n_rows").first()[0] == 12
    late = sum(1 for r in all_rows() if r["date"] is not None
               and (r["loaded_at"].date() - r["date"].date()).days > 60)
    assert arrivals.groupBy().sum("late_rows").first()[0] == late
    skipped = sum(1 for r in all_rows() if r["sav_status"] and "not visited" in r["sav_status"].lower())
    assert arrivals.groupBy().sum("not_visited").first()[0] == skipped


def test_state_is_on_disk_and_conflicts_are_named(spark, scratch):
    # A session that keeps state in the heap unless a job says otherwise, and made-up rows.
    own = spark.newSession()
    heap = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    own.conf.set("spark.sql.streaming.stateStore.providerClass", heap)
    landing = os.path.join(scratch, "landing")
    registry = own.createDataFrame(fixtures.registry_rows(), tables.CELL_REGISTRY_SCHEMA)
    rows = fixtures.golden_records()
    paths = [os.path.join(scratch, name) for name in ("state", "out", "checkpoint")]
    land(landing, "part-0.parquet", rows[:8])
    for query in jobs.streaming_species_summary(own, landing, registry, *paths):
        for operator in query.lastProgress.stateOperators:
            assert "rocksdbPutCount" in operator.customMetrics
    assert own.conf.get("spark.sql.streaming.stateStore.providerClass") == heap
    land(landing, "part-1.parquet", [dict(rows[7], record_id=20, chara=3.0)])
    with pytest.raises(Exception, match="agree except in tracked covers.*'site': 'B', 'survey_number': 2"):
        jobs.streaming_species_summary(own, landing, registry, *paths)


def test_small_files_share_a_batch(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    for i in range(20):
        day = dt.date(2020, 1, 1 + i)
        land(landing, f"part-{i:02}.parquet", [fixtures.record(i, f"R{i}", 1, day, "Visited", 26.6, -80.4, [1] * 8)])
    query = jobs.streaming_arrival_counts(spark, landing, out, os.path.join(scratch, "checkpoint"))
    assert len([p for p in query.recentProgress if p.numInputRows]) == 1
    assert spark.read.parquet(f"{out}/run-*").groupBy().sum("n_rows").first()[0] == 20


def test_dominant_species_are_picked_once_for_all_batches(spark, scratch):
    landing, state, out = (os.path.join(scratch, name) for name in ("landing", "state", "out"))
    registry = spark.createDataFrame(fixtures.registry_rows(), tables.CELL_REGISTRY_SCHEMA)
    for i, rows in enumerate(batches()):
        land(landing, f"part-{i}.parquet", rows)
    jobs.streaming_dominant_species(spark, landing, registry, state, out, os.path.join(scratch, "checkpoint"), files_per_trigger=1)
    assert len([name for name in os.listdir(out) if name.startswith("run-")]) == 1
    expect = ranking.dominant_species(spark.createDataFrame(all_rows(), tables.SAV_RECORDS_SCHEMA), registry)
    got = read_runs(spark, out, expect.schema)
    ok, msg = same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expect.collect()])
    assert ok, msg
