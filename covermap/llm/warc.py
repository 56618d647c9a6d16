"""Web captures as WARC 1.1 archives: written from a page table, and read back.

A capture is a transaction of three records: the request, the response (or, for a payload that
another capture already holds, a revisit) and metadata. The request and the metadata name the
response in ``WARC-Concurrent-To``; reading joins them through it, wherever they lie.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covermap.llm.shared import in_tasks, stored

LINE = "\r\n"
RECORDS_PER_FILE = 6000

RECORDS = ("record_id string, record_type string, concurrent_to string, refers_to string, target_uri string, "
           "captured_at string, payload_digest string, payload_length long, payload binary, fields map<string,string>")


# ---- writing --------------------------------------------------------------------------

def _named(pages: DataFrame) -> DataFrame:
    """``pages`` with a ``name`` that no two rows share and that stays the same if a task runs again.

    It is the ``page_id``. Rows that repeat one or have none are named by their content as well,
    and equal ones are numbered.
    """
    pages = pages.select("page_id", "url", "html")
    ids = pages.groupBy(F.col("page_id").alias("again")).count().filter("count > 1 or again is null")
    repeated = stored(ids.select("again", F.lit(True).alias("shared")))
    by_id = F.col("page_id").cast("string").alias("name")
    if repeated.isEmpty():
        return pages.select("*", by_id)
    marked = pages.join(repeated, F.col("page_id").eqNullSafe(F.col("again")), "left")
    content = F.sha2(F.to_json(F.struct("url", "html")).cast("binary"), 256)
    several = (marked.filter("shared").groupBy("page_id", "url", "html").count()
               .select("page_id", "url", "html", content.alias("content"), F.explode(F.sequence(F.lit(1), F.col("count"))).alias("copy")))
    return marked.filter("shared is null").select("page_id", "url", "html", by_id).union(
        several.select("page_id", "url", "html", F.concat_ws(":", F.coalesce(F.col("page_id").cast("string"), F.lit("")), "content", "copy")))


def _record_id(kind: str, name: Column) -> Column:
    """A stable identifier, so that a task that runs again writes the same record."""
    digits = F.md5(F.concat(F.lit(f"{kind}:"), name).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digits, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"),
                    F.lit(">"))


def _record(kind: Column | str, record_id: Column, block: Column, headers: dict[str, Column], content_type: str) -> Column:
    """Text of one record up to its last line ends. A header whose value is null is left out."""
    named = [F.concat(F.lit(f"{name}: "), value) for name, value in headers.items()]
    return F.concat_ws(
        LINE, F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.lit(kind) if isinstance(kind, str) else kind),
        F.concat(F.lit("WARC-Record-ID: "), record_id), *named, F.lit(f"Content-Type: {content_type}"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")), F.lit(""), block)


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 100) -> None:
    """Write one capture for each row of ``pages`` (``page_id``, ``url``, ``html``) to gzipped
    archives in the new folder ``path``.

    Of captures with equal payloads of at least ``min_revisit_bytes`` bytes, the one with the
    smallest ``page_id`` holds the payload and the others revisit it. A null html is an empty
    payload; a null url leaves its header out; line ends and other controls in a url are
    percent-encoded. Rows that repeat a ``page_id`` or have none are captures of their own.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = _named(pages).select("page_id", "name", "url", payload.alias("html"), F.octet_length(payload).alias("bytes"),
                        F.sha2(payload.cast("binary"), 256).alias("digest"))
    # Stored, so that the planner knows its size: if it is small, no page has to be shuffled.
    first = stored(rows.filter(F.col("bytes") >= min_revisit_bytes).groupBy(F.unhex("digest").alias("same"))
                   .agg(F.min(F.struct(F.col("page_id").isNull(), "page_id", "name")).alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    rows = rows.join(first, F.unhex("digest") == F.col("same"), "left")

    revisit = F.coalesce(F.col("first.name") != F.col("name"), F.lit(False))
    response_id = _record_id("response", F.col("name"))
    url = F.regexp_replace(F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A"), r"[\x00-\x1F\x7F]", "%20")
    common = {"WARC-Date": F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                                         "yyyy-MM-dd'T'HH:mm:ss'Z'"),
              "WARC-Target-URI": url}
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
                    F.col("bytes").cast("string"), F.lit(LINE * 2), F.when(revisit, "").otherwise(F.col("html")))
    response = _record(
        F.when(revisit, "revisit").otherwise("response"), response_id, http,
        common | {"WARC-Payload-Digest": F.concat(F.lit("sha256:"), F.col("digest")),
                  "WARC-Refers-To": F.when(revisit, _record_id("response", F.col("first.name"))),
                  "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")},
        "application/http; msgtype=response")
    concurrent = common | {"WARC-Concurrent-To": response_id}
    request = _record("request", _record_id("request", F.col("name")),
                      F.concat(F.lit("GET "), F.coalesce(url, F.lit("/")), F.lit(f" HTTP/1.1{LINE * 2}")),
                      concurrent, "application/http; msgtype=request")
    metadata = _record("metadata", _record_id("metadata", F.col("name")),
                       F.coalesce(F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit(LINE)), F.lit("")),
                       concurrent, "application/warc-fields")
    (rows.select(F.explode(F.array(request, response, metadata)).alias("value")).write
     .option("lineSep", LINE * 2).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


# ---- reading --------------------------------------------------------------------------

def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    """Named lines up to the next empty one; names in lower case."""
    found = {}
    while line := stream.readline().decode("utf-8", "replace").rstrip("\r\n"):
        name, _, value = line.partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def read_records(content: bytes) -> Iterator[dict]:
    """The records of one archive, gzipped or not, one at a time."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content))) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            continue  # the empty lines after a record
        head = _headers(stream)
        block = stream.read(int(head.get("content-length", 0)))
        kind, length, fields = head.get("warc-type"), None, {}
        if kind in ("response", "revisit"):
            http, _, block = block.partition(b"\r\n\r\n")
            http_head = _headers(io.BytesIO(http.partition(b"\r\n")[2]))
            length = len(block) if kind == "response" else int(http_head.get("content-length", 0))
        elif kind == "metadata":
            fields = _headers(io.BytesIO(block))
        yield {"record_id": head.get("warc-record-id"), "record_type": kind,
               "concurrent_to": head.get("warc-concurrent-to"), "refers_to": head.get("warc-refers-to"),
               "target_uri": head.get("warc-target-uri"), "captured_at": head.get("warc-date"),
               "payload_digest": head.get("warc-payload-digest", "").removeprefix("sha256:") or None,
               "payload_length": length, "payload": block, "fields": list(fields.items())}


_ARROW = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("concurrent_to", pa.string()),
                    ("refers_to", pa.string()), ("target_uri", pa.string()), ("captured_at", pa.string()),
                    ("payload_digest", pa.string()), ("payload_length", pa.int64()), ("payload", pa.binary()),
                    ("fields", pa.map_(pa.string(), pa.string()))])


def _read_archives(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        for content in batch.column(0):
            held, size = [], 0
            for record in read_records(content.as_py()):
                held.append(record)
                size += len(record["payload"])
                if size > 1 << 22 or len(held) == 5000:
                    yield pa.RecordBatch.from_pylist(held, _ARROW)
                    held, size = [], 0
            if held:
                yield pa.RecordBatch.from_pylist(held, _ARROW)


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """One nested row per capture in the archives of folder ``path``.

    ``capture_id`` names the response; ``request`` (its text), ``response`` (type, digest,
    length, payload, and for a revisit the response it refers to) and ``metadata`` (its fields)
    are null where the archives lack that record. Records of other types are skipped.
    """
    records = in_tasks(spark.read.format("binaryFile").load(path).select("content"), _read_archives, RECORDS)
    is_response = F.col("record_type").isin("response", "revisit")
    part = lambda when, value, name: F.first(F.when(when, value), ignorenulls=True).alias(name)
    return (records.filter(is_response | F.col("record_type").isin("request", "metadata"))
            .groupBy(F.when(is_response, F.col("record_id")).otherwise(F.col("concurrent_to")).alias("capture_id"))
            .agg(part(is_response, F.struct("record_type", "refers_to", "target_uri", "captured_at", "payload_digest",
                                            "payload_length", "payload"), "response"),
                 part(F.col("record_type") == "request", F.col("payload").cast("string"), "request"),
                 part(F.col("record_type") == "metadata", F.col("fields"), "metadata")))
