"""Passages that repeat themselves: maximal runs of words with a period.

A run is a stretch of consecutive words in which words ``q`` apart are equal, at least four
periods and six words long, and as long as it can be. Periods are searched by octave (1, 2 to 3,
4 to 7, ...). For each octave a text is cut into tiles that overlap by several periods. A tile is
solved on its own: whatever run it holds covers a boundary between blocks of three fourths of a
period, and the values that a Z-function has there (how far the words behind the boundary agree
with those one period on, and the same backwards) give the run's ends, or as much of it as lies
in the tile. These pieces are shuffled by text and period and joined where they overlap.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from covermap.llm.shared import in_tasks, stored
from covermap.llm.words import mix, text_slices

REPEATS = 4
LEAST_WORDS = 6
TILE_WORDS = 1 << 16
_FACTOR = 0x9E3779B97F4A7C15


def least_length(period):
    return np.maximum(LEAST_WORDS, REPEATS * period)


@lru_cache(maxsize=4)
def _powers(bits: int) -> np.ndarray:
    steps = np.full(1 << bits, _FACTOR, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


@lru_cache(maxsize=1 << 16)
def prime_factors(n: int) -> tuple[int, ...]:
    found, factor = [], 2
    while factor * factor <= n:
        if n % factor == 0:
            found.append(factor)
            while n % factor == 0:
                n //= factor
        factor += 1
    return (*found, n) if n > 1 else tuple(found)


class _Row:
    """Codes of words in a row, in which any two stretches can be compared at once."""

    def __init__(self, codes: np.ndarray):
        self.size = len(codes)
        self.powers = _powers(max(16, int(self.size).bit_length()))
        self.sums = np.zeros(self.size + 1, dtype=np.uint64)
        np.cumsum(mix(codes) * self.powers[: self.size], out=self.sums[1:])

    def blocks(self, length: int) -> np.ndarray:
        """A number for the stretch of ``length`` words from each place; equal stretches have equal numbers."""
        return (self.sums[length:] - self.sums[:-length]) * self.powers[self.size - length :: -1]

    def same(self, at: np.ndarray, step: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the ``length`` words from ``at`` equal those ``step`` words on."""
        here = self.sums[at + length] - self.sums[at]
        there = self.sums[at + step + length] - self.sums[at + step]
        return here * self.powers[step] == there

    def agreement(self, at: np.ndarray, step: np.ndarray, forward: bool) -> np.ndarray:
        """Z-values of boundaries: for how many words from ``at`` on (or before it) each word equals
        the one ``step`` words on."""
        low = np.zeros(len(at), dtype=np.int64)
        high = self.size - at - step if forward else at.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.same(at if forward else at - middle, step, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def octave_runs(codes: np.ndarray, octave: int) -> list[tuple[int, int, int]]:
    """(start, end, period) of the runs in ``codes`` with a period from ``octave`` up to, not
    including, its double; ``octave`` is a power of two."""
    block = max(LEAST_WORDS // 2, 3 * octave // 2)
    row = _Row(codes)
    if row.size < block + octave:
        return []
    numbers = row.blocks(block)
    padded = np.append(numbers[octave:], mix(np.arange(octave, dtype=np.uint64)))
    windows = np.lib.stride_tricks.sliding_window_view(padded, octave)[::block]
    own = numbers[::block]
    windows = windows[: len(own)]
    which, step = np.nonzero(windows == own[: len(windows), None])
    at, period = which.astype(np.int64) * block, step.astype(np.int64) + octave
    inside = at + period + block <= row.size
    at, period = at[inside], period[inside]
    start = at - row.agreement(at, period, forward=False)
    end = at + period + row.agreement(at, period, forward=True)
    long_enough = end - start >= least_length(period)
    found = np.unique(np.stack([start, end, period], axis=1)[long_enough], axis=0)
    return [(s, e, p) for s, e, p in found.tolist() if not _has_shorter_period(row, s, e, p)]


def _has_shorter_period(row: _Row, start: int, end: int, period: int) -> bool:
    """Whether a stretch that repeats with ``period`` also does with one of its divisors."""
    if period == 1:
        return False
    shorter = np.array([period // prime for prime in prime_factors(period)])
    return bool(row.same(np.full(len(shorter), start), shorter, end - start - shorter).any())


def tiles(length: int, octave: int, tile_words: int) -> Iterator[tuple[int, int]]:
    """Bounds of the overlapping tiles of a text for one octave. A run that meets the core of a
    tile lies in it whole, or fills at least the margin of eight octaves on one side."""
    core, margin = max(tile_words, 16 * octave), 8 * octave
    for begin in range(0, length, core):
        yield max(0, begin - margin), min(length, begin + core + margin)


def text_pieces(texts: Sequence[np.ndarray], tile_words: int = TILE_WORDS) -> list[list[tuple[int, int, int]]]:
    """Pieces (start, end, period) of runs for each text, given as codes of its words.

    The tiles of many texts are solved side by side, with a code between them that no word has.
    """
    pieces: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    longest = max((len(t) for t in texts), default=0)
    unused = int(max((int(t.max()) for t in texts if len(t)), default=0)) + 1
    octave = 1
    while longest >= least_length(octave):
        batch, held = [], 0
        for i, text in enumerate(texts):
            if len(text) < least_length(octave):
                continue
            for begin, end in tiles(len(text), octave, tile_words):
                batch.append((i, begin, end))
                held += end - begin + 1
                if held >= 4 * tile_words:
                    _solve(texts, batch, octave, unused, pieces)
                    batch, held = [], 0
        if batch:
            _solve(texts, batch, octave, unused, pieces)
        octave *= 2
    return pieces


def _solve(texts, batch, octave: int, unused: int, pieces) -> None:
    parts, edges, at = [], [], 0
    for n, (i, begin, end) in enumerate(batch):
        edges.append(at)
        parts += [texts[i][begin:end], [unused + n]]
        at += end - begin + 1
    for start, end, period in octave_runs(np.concatenate(parts).astype(np.uint64), octave):
        n = int(np.searchsorted(edges, start, side="right")) - 1
        i, begin, _ = batch[n]
        shift = begin - edges[n]
        pieces[i].append((start + shift, end + shift, period))


PIECES = "array<struct<start: long, end: long, period: long>>"


def _piece_batches(batches: Iterator[pa.RecordBatch], tile_words: int):
    """Each text with a number of its own, its count of words and the pieces of its runs."""
    piece = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "end", "period")]))
    number = TaskContext.get().partitionId() << 33
    for batch in batches:
        texts = batch.column(1).to_pylist()
        for begin, end in text_slices(texts, 1 << 20):
            words = [(text or "").encode("utf-8", "replace").split() for text in texts[begin:end]]
            edges = np.cumsum([0] + [len(w) for w in words])
            codes, _ = pd.factorize(np.array([w for part in words for w in part] + [None], dtype=object)[:-1])
            pieces = text_pieces([codes[a:b] for a, b in zip(edges, edges[1:])], tile_words)
            found = [[dict(zip(("start", "end", "period"), p)) for p in part] for part in pieces]
            yield pa.RecordBatch.from_arrays([
                pa.array(range(number, number + end - begin), pa.int64()), batch.column(0).slice(begin, end - begin),
                pa.array(np.diff(edges), pa.int64()), pa.array([b" ".join(w).decode("utf-8", "replace") for w in words], pa.string()),
                pa.array(found, piece)], ["row", "doc_id", "n_words", "text", "pieces"])
            number += end - begin


def join_pieces(pieces: DataFrame) -> DataFrame:
    """Whole runs (``row``, ``start``, ``length``, ``period``) from pieces of them. Pieces of one run
    overlap by a period or more; two runs of one period never do."""
    order = Window.partitionBy("row", "period").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.when(reached.isNull() | (F.col("start") > reached - F.col("period")), 1).otherwise(0)
    return (pieces.withColumn("fresh", fresh).withColumn("run", F.sum("fresh").over(order))
            .groupBy("row", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .select("row", "start", (F.col("end") - F.col("start")).alias("length"), "period"))


def _collapse_batches(batches: Iterator[pa.RecordBatch]):
    """Texts (column 0) without the words that a run (column 1) repeats."""
    for batch in batches:
        out = []
        for text, runs in zip(batch.column(3).to_pylist(), batch.column(4).to_pylist()):
            words = text.split(" ")
            marks = np.zeros(len(words) + 1, dtype=np.int64)
            for run in runs:
                marks[run["start"] + run["period"]] += 1
                marks[run["start"] + run["length"]] -= 1
            out.append(" ".join(words[i] for i in np.flatnonzero(np.cumsum(marks[:-1]) == 0)))
        yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(2), batch.column(4), pa.array(out, pa.string())],
                                         ["doc_id", "n_words", "runs", "collapsed"])


def find_periodic_runs(documents: DataFrame, tile_words: int = TILE_WORDS) -> DataFrame:
    """Runs of every text of ``documents`` (``doc_id``, ``text``), and the text without them.

    One row a document: ``doc_id``, ``n_words``, its ``runs`` (``start`` counted in words from 0,
    ``length``, ``period``) in order of start and period, and ``collapsed``, its words joined by
    one space, less those that any run repeats after its first period.

    Words are separated by spaces and the controls 9 to 13 and compared as they are. A null or
    empty text has no words. Each row is treated on its own, whether its ``doc_id`` is null or
    repeated; other columns are ignored. The texts are read once and stored; only those with
    runs are shuffled.
    """
    schema = f"row long, doc_id long, n_words long, text string, pieces {PIECES}"
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    found = stored(in_tasks(texts, partial(_piece_batches, tile_words=tile_words), schema))
    pieces = found.filter(F.size("pieces") > 0).select("row", F.inline("pieces"))
    run = F.struct("start", "length", "period")
    runs = join_pieces(pieces).groupBy("row").agg(F.sort_array(F.collect_list(run)).alias("runs"))
    kind = "array<struct<start: long, length: long, period: long>>"
    busy = found.filter(F.size("pieces") > 0).join(runs, "row").select("row", "doc_id", "n_words", "text", "runs")
    quiet = found.filter(F.size("pieces") == 0).select("doc_id", "n_words", F.array().cast(kind).alias("runs"),
                                                      F.col("text").alias("collapsed"))
    return quiet.unionByName(in_tasks(busy, _collapse_batches, f"doc_id long, n_words long, runs {kind}, collapsed string"))
