"""Find documents that hold items of a benchmark, word for word or reworded.

An item counts as held if enough of its words stand in a window of a document in the item's order
(longest common subsequence); for fewer of them, the item's answer must be near too. Windows grow
with the item: three times its words, so that as many foreign words may stand between them.

Comparing every item with every window would take too long. A window that holds enough of an item
lacks only so many of its words, so of any larger choice of the item's words it must hold some.
Each item is looked up by such a choice, its rarest words, and only windows with enough of them
are compared. This leaves out no window that counts, however many items there are, however long
they are and however often they were copied. No text is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covermap.llm.shared import in_tasks
from covermap.llm.words import text_slices, word_hashes

BUCKETS = 1 << 17
MIN_OVERLAP = 0.7
MIN_OVERLAP_WITH_ANSWER = 0.5
ANSWER_DISTANCE = 48
# Items of fewer words than these count only word for word, or only as a document's whole text:
# scattered or single words of theirs turn up by chance.
LEAST_REWORDED, LEAST_WITHIN_TEXT = 8, 3
ITEMS_AT_ONCE = 10_000
_BLOCK = 1 << 14
_PLACES_AT_ONCE = 1 << 20


# ---- sums over all tasks --------------------------------------------------------------

def sum_over_tasks(df: DataFrame, measure: Callable, size: int) -> np.ndarray:
    """Sum of the vectors of ``size`` numbers that ``measure`` returns for each task's batches.

    Vectors travel in blocks, each summed in one task, so the driver gets one vector in all.
    """
    rows = in_tasks(df, partial(_vector_blocks, measure=measure, size=size), "block int, numbers binary")
    blocks = -(-size // _BLOCK)
    total = np.zeros(size)
    for block, numbers in in_tasks(rows.repartitionById(blocks, F.col("block")), _sum_blocks,
                                   "block int, numbers binary").toLocalIterator():
        total[block * _BLOCK : (block + 1) * _BLOCK] = np.frombuffer(numbers)
    return total


def _vector_blocks(batches: Iterator[pa.RecordBatch], measure: Callable, size: int):
    total = np.zeros(size)
    for batch in batches:
        total += measure(batch)
    cuts = [total[i : i + _BLOCK].tobytes() for i in range(0, size, _BLOCK)]
    yield pa.RecordBatch.from_arrays([pa.array(range(len(cuts)), pa.int32()), pa.array(cuts, pa.binary())], ["block", "numbers"])


def _sum_blocks(batches: Iterator[pa.RecordBatch]):
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, numbers in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            totals[block] = totals.get(block, 0) + np.frombuffer(numbers)
    yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()),
                                      pa.array([t.tobytes() for t in totals.values()], pa.binary())], ["block", "numbers"])


def _document_frequency(batch: pa.RecordBatch) -> np.ndarray:
    """In how many texts each word bucket occurs; at the end, the number of texts."""
    texts, total = batch.column(0).to_pylist(), np.zeros(BUCKETS + 1)
    for begin, end in text_slices(texts):
        hashes, at = word_hashes(texts[begin:end])
        buckets = _buckets(hashes)
        for a, b in zip(at, at[1:]):
            total[buckets[a:b]] += 1  # once for each bucket of the text, however often it occurs
    total[-1] += len(texts)
    return total


def inverse_frequencies(documents: DataFrame) -> np.ndarray:
    counts = sum_over_tasks(documents.select("text"), _document_frequency, BUCKETS + 1)
    return (np.log((1 + counts[-1]) / (1 + counts[:-1])) + 0.01).astype(np.float32)


# ---- search ---------------------------------------------------------------------------

@dataclass(frozen=True)
class Items:
    """A block of benchmark items, ready to be looked for.

    ``keys`` are the sorted words by which items are looked up; item ``key_items[i]`` has the
    word ``keys[key_slots[i]]``, in the order of items. A window that holds enough of an item
    has at least ``least_keys`` of its key words.
    """

    ids: list
    words: list[np.ndarray]
    answers: list[np.ndarray]
    inverse: np.ndarray
    keys: np.ndarray
    key_slots: np.ndarray
    key_items: np.ndarray
    least_keys: np.ndarray


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(BUCKETS)).astype(np.int64)


def prepare_items(ids: list, texts: list[str], answers: list[str | None], inverse: np.ndarray) -> Items:
    cut = lambda found: np.split(found[0], found[1][1:-1])
    words, replies = cut(word_hashes(texts)), cut(word_hashes(answers))
    chosen, least = [], []
    for item, answer in zip(words, replies):
        share = MIN_OVERLAP_WITH_ANSWER if len(answer) else MIN_OVERLAP
        needed = math.ceil(share * len(item) - 1e-9)
        least.append(max(1, needed // 4))
        distinct, counts = np.unique(item, return_counts=True)
        rarest = np.argsort(-inverse[_buckets(distinct)], kind="stable")
        enough = np.searchsorted(np.cumsum(counts[rarest]), len(item) - needed + least[-1]) + 1
        chosen.append(distinct[rarest[:enough]])
    keys, slots = np.unique(np.concatenate(chosen), return_inverse=True)
    return Items(ids, words, replies, inverse, keys, slots, np.repeat(np.arange(len(chosen)), [len(c) for c in chosen]),
                 np.array(least))


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, a word of ``b`` at a time over all of ``a``."""
    where: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        where[word] = where.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for word in b.tolist():
        if match := where.get(word):
            met = row & match
            row = ((row + met) | (row - met)) & full
    return len(a) - row.bit_count()


def _holds(words: np.ndarray, run: np.ndarray) -> bool:
    """Whether ``run`` stands in ``words`` without a gap."""
    if not len(run) or len(run) > len(words):
        return False
    return bool((np.lib.stride_tricks.sliding_window_view(words, len(run)) == run).all(axis=1).any())


def _windows(hashes: np.ndarray, edges: np.ndarray, items: Items) -> Iterator[tuple[int, int]]:
    """Item and first word of each window with enough of the item's key words.

    Windows of an item of n words begin every n words of a text and have 3n words, so any stretch
    of 2n words lies within one.
    """
    slots = np.minimum(np.searchsorted(items.keys, hashes), len(items.keys) - 1)
    places = np.flatnonzero(items.keys[slots] == hashes)
    places = places[np.argsort(slots[places], kind="stable")]
    found = np.bincount(slots[places], minlength=len(items.keys))
    first = np.cumsum(found) - found
    size = np.array([len(w) for w in items.words])
    # Items are taken in runs whose key words have a bounded number of places in these texts.
    ends = np.cumsum(np.bincount(items.key_items, found[items.key_slots], len(size)))
    runs = np.searchsorted(items.key_items, np.flatnonzero(np.diff(ends // _PLACES_AT_ONCE, prepend=0)))
    for slot, item in zip(np.split(items.key_slots, runs), np.split(items.key_items, runs)):
        times = found[slot]
        at = places[np.repeat(first[slot] - np.cumsum(times) + times, times) + np.arange(times.sum())]
        item = np.repeat(item, times)
        begin = edges[np.searchsorted(edges, at, "right") - 1]
        last = (at - begin) // size[item]
        codes = np.concatenate([(item * len(hashes) + begin + (last - back) * size[item])[last >= back] for back in range(3)])
        codes, keys = np.unique(codes, return_counts=True)
        held = codes[keys >= items.least_keys[codes // max(len(hashes), 1)]]
        yield from zip((held // max(len(hashes), 1)).tolist(), (held % max(len(hashes), 1)).tolist())


def _cosine(a: np.ndarray, b: np.ndarray, inverse: np.ndarray) -> float:
    """Cosine of the TF-IDF vectors of two runs of words."""
    used, back = np.unique(_buckets(np.concatenate([a, b])), return_inverse=True)
    x, y = (np.bincount(part, minlength=len(used)) * inverse[used].astype(np.float64) for part in (back[: len(a)], back[len(a) :]))
    return float(x @ y / np.sqrt((x @ x) * (y @ y)))


def find_in_texts(texts: list[str | None], items: Items) -> dict[tuple[int, int], tuple[float, float]]:
    """Overlap and cosine of the best window of each text and each item that it holds."""
    found: dict[tuple[int, int], tuple[float, float]] = {}
    for first, last in text_slices(texts):
        hashes, edges = word_hashes(texts[first:last])
        for item, begin in _windows(hashes, edges, items):
            wanted, answer = items.words[item], items.answers[item]
            text = int(np.searchsorted(edges, begin, "right")) - 1
            window = hashes[begin : min(edges[text + 1], begin + 3 * len(wanted))]
            if len(wanted) < LEAST_REWORDED and not _holds(window, wanted):
                continue
            if len(wanted) < LEAST_WITHIN_TEXT and edges[text + 1] - edges[text] > len(wanted):
                continue
            overlap = common_subsequence(wanted, window) / len(wanted)
            if overlap < MIN_OVERLAP:
                reach = ANSWER_DISTANCE + len(answer)
                around = hashes[max(edges[text], begin - reach) : min(edges[text + 1], begin + 3 * len(wanted) + reach)]
                if overlap < MIN_OVERLAP_WITH_ANSWER or not _holds(around, answer):
                    continue
            best = overlap, _cosine(wanted, window, items.inverse)
            found[first + text, item] = max(found.get((first + text, item), best), best)
    return found


def _search(batches: Iterator[pa.RecordBatch], items: Items):
    for batch in batches:
        ids, found = batch.column(0).to_pylist(), find_in_texts(batch.column(1).to_pylist(), items)
        yield pa.RecordBatch.from_arrays([
            pa.array([ids[text] for text, _ in found], pa.int64()), pa.array([items.ids[item] for _, item in found], pa.int64()),
            pa.array([o for o, _ in found.values()], pa.float64()), pa.array([c for _, c in found.values()], pa.float64()),
        ], ["doc_id", "item_id", "overlap", "cosine"])


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold benchmark items.

    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text`` and may
    have an ``answer``. Returns ``doc_id``, ``item_id``, ``overlap`` (share of the item's words
    found in order, 0.7 or more, or 0.5 with the answer) and ``cosine`` (of the TF-IDF vectors of
    the item and the words around its place), one row for each item in each document row. Capitals
    of any alphabet equal small letters. Items of fewer than eight words count only word for word,
    and those of one or two words only as a whole text. Null or wordless documents and items match
    nothing. Items are taken in blocks of ten thousand, each looked for in all documents.
    """
    docs = documents.select(F.col("doc_id").cast("long"), F.lower("text").alias("text"))
    answer = F.lower("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    wanted = (benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.lower("text").alias("text"), answer.alias("answer"))
              .filter(F.col("text").rlike(r"[^\x20\x09-\x0D]")).distinct())
    inverse = inverse_frequencies(docs)
    blocks = -(-wanted.count() // ITEMS_AT_ONCE)
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(blocks, 1)))
    found = [_find_block(docs, wanted.filter(part == i), inverse) for i in range(blocks)]
    if not found:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, overlap double, cosine double")
    return reduce(DataFrame.union, found)


def _find_block(docs: DataFrame, block: DataFrame, inverse: np.ndarray) -> DataFrame:
    rows = block.orderBy("item_id", "text").collect()
    items = prepare_items([r["item_id"] for r in rows], [r["text"] for r in rows], [r["answer"] for r in rows], inverse)
    return in_tasks(docs, partial(_search, items=items), "doc_id long, item_id long, overlap double, cosine double")
