"""Structured Streaming jobs over landed sheet rows and workbook uploads.

Every job reads its source as a file stream and drops repeated ``record_id`` values with the
built-in stateful ``dropDuplicates`` (state lives in the checkpoint, so a restart resumes
where it stopped and never re-admits a seen id). Derived tables come from stateful
aggregations in update mode: each micro-batch carries the current values of the groups it
changed, which replace the stored rows of those groups, so re-running a batch writes the
same table and late rows revise or retract earlier output in place.

No watermark is used: late rows are never dropped.
"""

from __future__ import annotations

import time

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from covermap.config import MAX_SCORE, TRACKED_SPECIES
from covermap.functions.columns import is_visited, nan_to_null, not_visited, utc_date
from covermap.operators import clean, ranking, reshape, summary
from covermap.session import STATE_ON_DISK
from covermap.sources import tables, workbooks
from covermap.sources.sinks import read_runs, rebalanced, write_run

BATCH_BYTES = 2 << 30
UPLOADS_PER_BATCH = 16


def sheet_row_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """Landed sheet rows as a stream; ``source`` is a folder or glob of Parquet files in the
    ``sav_records`` layout. Files are taken oldest first, ``files_per_trigger`` or else
    ``BATCH_BYTES`` at a time: each batch opens all state anew, so many small files share one."""
    size = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    return (spark.readStream.schema(tables.SAV_RECORDS_SCHEMA)
            .option(*size)
            .option("latestFirst", "false")
            .parquet(source))


def _start(spark: SparkSession, writer, available_now: bool):
    """Start a query that keeps its state on disk, whatever the session's own settings are."""
    before = {key: spark.conf.get(key, None) for key in STATE_ON_DISK}
    for key, value in STATE_ON_DISK.items():
        spark.conf.set(key, value)
    try:
        return writer.trigger(availableNow=True).start() if available_now else writer.start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _run(spark: SparkSession, writer, available_now: bool = True):
    query = _start(spark, writer, available_now)
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def typed_stream_rows(rows: DataFrame) -> DataFrame:
    return rows.select(
        "record_id", "loaded_at", "region", "site", "survey_number", "sav_status",
        utc_date("date").alias("obs_date"), is_visited("sav_status").alias("visited"),
        *[nan_to_null(s).alias(s) for s in TRACKED_SPECIES])


def survey_stream_ingest(spark: SparkSession, source: str, target: str, checkpoint: str,
                         files_per_trigger: int | None = None, available_now: bool = True):
    """Stream sheet rows into the typed survey table exactly once: stateful dedupe on
    record_id and the transactional file sink (its log commits each batch once)."""
    rows = sheet_row_stream(spark, source, files_per_trigger).dropDuplicates(["record_id"])
    writer = (typed_stream_rows(rows).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", target))
    return _run(spark, writer, available_now)


def merge_keyed(batch: DataFrame, path: str, keys: list[str]) -> None:
    """Replace the stored rows of the keys in ``batch`` with the batch rows.

    Update-mode output carries each group's full current values, so repeating a batch writes the
    same table. Each merge writes a run of its own and leaves the last one in place until it is
    complete: a crash at any moment loses nothing. For tables bounded by surveys or days.
    """
    spark = batch.sparkSession
    merged, known = batch, read_runs(spark, path, batch.schema)
    if known is not None:
        updated = batch.select(*[F.col(k).alias(f"__{k}") for k in keys])
        cond = None
        for k in keys:
            c = known[k].eqNullSafe(updated[f"__{k}"])
            cond = c if cond is None else cond & c
        merged = known.join(updated, cond, "left_anti").unionByName(batch)
    write_run(merged, path, partition_by=None)


def newest(rows: DataFrame, keys: list[str], version: str) -> DataFrame:
    """Of the rows with equal ``keys`` (nulls are equal), one with the greatest ``version``."""
    rest = [c for c in rows.columns if c not in (*keys, version)]
    last = F.max(F.struct(version, *rest)).alias("last")
    return rows.groupBy(*keys).agg(last).select(*keys, *[F.col(f"last.{c}").alias(c) for c in (*rest, version)])


def survey_statistics_stream(rows: DataFrame, species=TRACKED_SPECIES) -> DataFrame:
    """Mergeable per-survey aggregates of deduplicated visited rows."""
    aggs = [F.count(F.lit(1)).alias("n"), F.count("date").alias("n_dates"), F.min(utc_date("date")).alias("first_date")]
    for s in species:
        aggs.append(F.count(F.when(F.col(s) != 0, F.lit(1))).alias(f"count__{s}"))
        aggs.append(F.sum(s).alias(f"abundance__{s}"))
    return rows.dropDuplicates(["record_id"]).groupBy("region", "survey_number").agg(*aggs)


def survey_presence_stream(rows: DataFrame, species=TRACKED_SPECIES) -> DataFrame:
    """Distinct visit contents (covers zero-filled) counted per survey, with those present. A digest
    of each visit is all that is remembered of it."""
    filled = clean.zero_filled(rows, species)
    visits = filled.select("region", "survey_number", reshape.presence_flag(species).alias("present"),
                           clean.content_digest(filled, clean.content_columns(filled)).alias("visit"))
    return visits.dropDuplicates(["visit"]).groupBy("region", "survey_number").agg(
        F.count(F.lit(1)).alias("n_visits"), F.sum("present").cast("long").alias("n_present"))


def with_visit(rows: DataFrame, species=TRACKED_SPECIES) -> DataFrame:
    """``rows`` with a digest of all their content but the tracked covers, as ``visit``."""
    return rows.withColumn("visit", clean.content_digest(rows, clean.content_columns(rows, exclude=species)))


def conflict_stream(rows: DataFrame, species=TRACKED_SPECIES) -> DataFrame:
    """Per visit content other than tracked covers: the least and greatest digest of the covers."""
    filled = with_visit(clean.zero_filled(rows, species), species)
    covers = clean.content_digest(filled, list(species))
    return filled.groupBy("visit").agg(F.min(covers).alias("least"), F.max(covers).alias("greatest"))


def fail_on_conflicts(batch: DataFrame, landed: DataFrame) -> None:
    """Stop the stream, naming the groups, when rows agree except in tracked covers. ``landed`` holds
    the rows landed so far, where the names are looked up."""
    bad = [row.visit for row in batch.filter("least != greatest").select("visit").limit(100).collect()]
    if bad:
        named = with_visit(landed).filter(F.col("visit").isin(bad)).select(
            "region", "site", "survey_number", "source_file", "date").distinct().collect()
        raise ValueError(f"{summary.CONFLICT}: " + "; ".join(str(row.asDict()) for row in named))


def summary_from_state(stats: DataFrame, presence: DataFrame, species=TRACKED_SPECIES) -> DataFrame:
    """The per-survey species summary rebuilt from the maintained aggregates."""
    wide = stats.withColumn("obs_date", F.when(F.col("n_dates") == F.col("n"), F.col("first_date")))
    for s in species:
        wide = wide.withColumn(f"abundance__{s}", F.coalesce(F.col(f"abundance__{s}"), F.lit(0.0)))
    long = reshape.stack_aggregates(wide, ["region", "survey_number", "obs_date", "n"], ["count", "abundance"], species)
    pres = presence.select(F.col("region").alias("__r"), F.col("survey_number").alias("__s"),
                           (F.col("n_present") / F.col("n_visits")).alias("presence_frequency"))
    joined = long.join(pres, (long["region"] == pres["__r"]) & long["survey_number"].eqNullSafe(pres["__s"]), "left")
    return joined.select(
        "region", "survey_number", "species", "obs_date", "n", "count",
        (F.col("count") / F.col("n")).alias("frequency"), F.col("abundance").cast("double").alias("abundance"),
        (F.col("abundance") / F.lit(MAX_SCORE) / F.col("n") * F.lit(100.0)).alias("relative_coverage"),
        "presence_frequency")


def streaming_species_summary(spark: SparkSession, source: str, registry: DataFrame, state: str, out: str,
                              checkpoint: str, files_per_trigger: int | None = None,
                              available_now: bool = True):
    """Keep the per-survey species summary current with two stateful streaming aggregations:
    species statistics over rows deduplicated by record_id, and presence over distinct visit
    contents. Each emits, per batch, the surveys it changed (update mode); they replace the
    stored rows of those surveys, and the summary is rebuilt from the two small tables. A
    late row for an old survey updates that survey's aggregates instead of adding rows. A
    third stateful aggregation keeps the least and greatest digest of the covers per visit content
    and stops the stream, naming the rows, when they differ, as the batch summary fails. State is
    kept on disk and holds digests and ids, not whole rows."""
    keys = ["region", "survey_number"]
    rows = clean.drop_unvisited(clean.registered_regions(sheet_row_stream(spark, source, files_per_trigger), registry))
    paths = {"stats": f"{state}/stats", "presence": f"{state}/presence"}

    kept = {"stats": survey_statistics_stream(rows), "presence": survey_presence_stream(rows)}

    def rebuild() -> None:
        stats, presence = (read_runs(spark, paths[name], agg.schema) for name, agg in kept.items())
        if stats is not None and presence is not None:
            write_run(summary_from_state(stats, presence), out, partition_by=None)

    def merge_into(name: str):
        def process(batch: DataFrame, epoch_id: int) -> None:
            merge_keyed(batch, paths[name], keys)
            if not available_now:
                rebuild()
        return process

    def check(batch: DataFrame, epoch_id: int) -> None:
        fail_on_conflicts(batch, batch.sparkSession.read.schema(tables.SAV_RECORDS_SCHEMA).parquet(source))

    writers = [conflict_stream(rows).writeStream.outputMode("update").foreachBatch(check)
               .option("checkpointLocation", f"{checkpoint}/conflicts")]
    for name, agg in kept.items():
        writers.append(agg.writeStream.outputMode("update").foreachBatch(merge_into(name))
                       .option("checkpointLocation", f"{checkpoint}/{name}"))
    # The three queries are independent until the rebuild, so they run side by side.
    queries = [_start(spark, w, available_now) for w in writers]
    if available_now:
        try:
            for q in queries:
                q.awaitTermination()
        finally:
            for q in queries:
                if q.isActive:
                    q.stop()
        rebuild()
    return queries


def streaming_dominant_species(spark: SparkSession, source: str, registry: DataFrame, state: str, out: str,
                               checkpoint: str, files_per_trigger: int | None = None,
                               available_now: bool = True):
    """Maintain the dominant species per site and display month. A stateful aggregation keeps,
    per site and survey, the best candidate, total cover and date counts (update mode). Each
    batch adds the parts it changed to the stored ones. Once the input is consumed, or after each
    batch of a stream that goes on, the newest part of each site and survey stays and the whole
    output is picked from those, so a late row that moves a survey's display month or changes a
    pick retracts the superseded rows."""
    rows = clean.registered_regions(sheet_row_stream(spark, source, files_per_trigger), registry)
    rows = clean.drop_unlocated(clean.drop_unvisited(rows)).dropDuplicates(["record_id"])
    partials = ranking.site_survey_partials(rows)
    stored = StructType([*partials.schema.fields, StructField("written", LongType())])

    def rebuild() -> None:
        parts = read_runs(spark, f"{state}/parts", stored)
        if parts is None:
            return
        write_run(newest(parts, ranking.SITE_SURVEY, "written"), f"{state}/parts", partition_by=None)
        write_run(ranking.dominant_from_partials(read_runs(spark, f"{state}/parts", stored)), out, partition_by=None)

    def process(batch: DataFrame, epoch_id: int) -> None:
        write_run(batch.withColumn("written", F.lit(time.time_ns())), f"{state}/parts", partition_by=None, adds=True)
        if not available_now:
            rebuild()

    writer = (partials.writeStream.outputMode("update").foreachBatch(process)
              .option("checkpointLocation", checkpoint))
    query = _run(spark, writer, available_now)
    if available_now:
        rebuild()
    return query


def arrival_counts(rows: DataFrame, late_days: int = 60) -> DataFrame:
    """Rows per region and UTC arrival day, with not-visited and late rows."""
    day = utc_date("loaded_at")
    late = F.col("date").isNotNull() & (F.datediff(day, utc_date("date")) > late_days)
    return rows.groupBy("region", day.alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.coalesce(not_visited("sav_status"), F.lit(False)), 1)).alias("not_visited"),
        F.count(F.when(late, 1)).alias("late_rows"),
    )


def streaming_arrival_counts(spark: SparkSession, source: str, out: str, checkpoint: str,
                             files_per_trigger: int | None = None, available_now: bool = True):
    """Landing monitor: a stateful streaming aggregation in update mode. Each batch emits the
    current totals of the (region, day) groups it changed; they replace the stored rows of
    those groups, so re-running a batch writes the same values."""
    rows = sheet_row_stream(spark, source, files_per_trigger).dropDuplicates(["record_id"])
    counts = arrival_counts(rows)

    def process(batch: DataFrame, epoch_id: int) -> None:
        merge_keyed(batch, out, ["region", "arrival_day"])

    writer = counts.writeStream.outputMode("update").foreachBatch(process).option("checkpointLocation", checkpoint)
    return _run(spark, writer, available_now)


def workbook_upload_stream(spark: SparkSession, source: str, files_per_trigger: int = UPLOADS_PER_BATCH) -> DataFrame:
    """Upload rows (``workbook_files`` layout) as a stream of new files."""
    return (spark.readStream.schema(tables.UPLOADS_SCHEMA)
            .option("maxFilesPerTrigger", files_per_trigger).parquet(source))


def workbook_stream_ingest(spark: SparkSession, source: str, landing: str, rejected: str, checkpoint: str,
                           files_per_trigger: int = UPLOADS_PER_BATCH, available_now: bool = True):
    """Ingest uploads as they land: parsed rows are written one partition per upload
    (replaced, never duplicated, if an upload is seen again) and unreadable uploads are
    listed once in the rejected table, also one partition per upload."""
    uploads = workbook_upload_stream(spark, source, files_per_trigger).dropDuplicates(["file_id"])

    def process(batch: DataFrame, epoch_id: int) -> None:
        decoded = workbooks.decoded_uploads(batch).persist(StorageLevel.MEMORY_AND_DISK)
        (rebalanced(workbooks.rows_of(decoded), ["file_id"]).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("file_id").parquet(landing))
        audit = workbooks.audits_of(decoded)
        bad = audit.filter(~F.col("readable") | ~F.coalesce(F.col("has_data_sheet"), F.lit(False)))
        (bad.select("file_id", "path", "reason").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("file_id").parquet(rejected))
        decoded.unpersist()

    writer = uploads.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _run(spark, writer, available_now)
