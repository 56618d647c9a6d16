"""Exact token counts of texts of any length.

Huge texts are encoded in overlapping chunks. Two chunks are spliced at a boundary that both
encodings must have: between two characters that stand side by side in no piece of the
vocabulary, so that no merge can ever join them, whatever surrounds them. Where the overlap
has no such place, it is widened, up to the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermap.llm.shared import in_tasks

CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 8
SPACE = "▁"


class PieceCounter:
    """Counts the pieces of a text as the model's library does for the whole text."""

    def __init__(self, model: bytes, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.chunk, self.overlap = chunk, overlap
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())
                  if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i))]
        self.joined = {piece[i : i + 2] for piece in pieces for i in range(len(piece) - 1)}
        # Chunks are only exact if the library leaves the characters of a text as they are.
        probe = "  a ﬁ 　b\t\r\n c  "
        self.plain = self.model.normalize(probe).lstrip(SPACE) == probe.replace(" ", SPACE).lstrip(SPACE)

    def boundary(self, text: str, begin: int, end: int) -> int | None:
        """First place from ``begin`` to ``end`` that no merge can cross."""
        for at in range(max(begin, 1), min(end, len(text))):
            if text[at - 1 : at + 1].replace(" ", SPACE) not in self.joined:
                return at
        return None

    def _ends(self, text: str) -> np.ndarray:
        """Where each piece of ``text`` ends, in characters. Of a character spelled in bytes, all
        but the last byte end where the character begins, in either chunk that holds it."""
        return np.array([end for _, end in self.model.encode(text, return_type="offset_mapping")["offsets"]], dtype=np.int64)

    def count(self, text: str) -> int:
        if len(text) <= self.chunk or not self.plain:
            return len(self.model.encode(text))
        total, begin, splice = 0, 0, -1
        while True:
            end, overlap = begin + self.chunk, self.overlap
            while end < len(text) and (next_splice := self.boundary(text, end - overlap, end)) is None:
                overlap *= 2
                end += overlap
            ends = self._ends(text[begin:end]) + begin
            if end >= len(text):
                return total + int((ends > splice).sum())
            total += int(((ends > splice) & (ends <= next_splice)).sum())
            splice = next_splice
            begin = max(begin + 1, splice - self.overlap)

    def counts(self, texts: list[str | None]) -> list[int]:
        short = [t if t and len(t) <= self.chunk else "" for t in texts]
        found = [len(x) for x in self.model.encode(short, num_threads=1)]
        return [self.count(t) if t and len(t) > self.chunk else n for t, n in zip(texts, found)]


@lru_cache(maxsize=2)
def piece_counter(model: bytes) -> PieceCounter:
    return PieceCounter(model)


def read_model(spark: SparkSession, path: str) -> bytes:
    """A vocabulary file, from any store that Spark reads. It is a few megabytes at most and
    travels to the tasks with the step that uses it."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def _count_batches(batches: Iterator[pa.RecordBatch], model: bytes, limit: int):
    counter = piece_counter(model)
    for batch in batches:
        texts = batch.column(1).to_pylist()
        counts = []
        for i in range(0, len(texts), 256):
            counts += counter.counts(texts[i : i + 256])
        yield pa.RecordBatch.from_arrays([
            batch.column(0), batch.column(2), pa.array(counts, pa.int64()),
            pa.array([n > limit for n in counts], pa.bool_()),
        ], ["doc_id", "n_bytes", "n_tokens", "over_limit"])


def count_tokens(documents: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Token count of each document under a sentencepiece model, without begin or end tokens.

    Needs ``doc_id`` and ``text``; returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit`` (more than ``limit`` tokens) for each input row. A null text counts as
    empty. No shuffle; a text of any length is encoded a chunk at a time.
    """
    model = read_model(documents.sparkSession, model_path)
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                            F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return in_tasks(docs, partial(_count_batches, model=model, limit=limit),
                    "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
