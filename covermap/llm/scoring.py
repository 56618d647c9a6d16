"""Language-model scores of documents: word counts of a corpus over a subword lattice.

The probability of a word mixes its share of the training text with what a unigram model of
subword pieces gives it over all its segmentations; the weight of the latter is the share of
words that the training text holds only once. The pieces come from an existing vocabulary,
whose scores are the first weights; how often each piece is expected in the training words
then adjusts them. A word unseen in training is thus spelled from pieces, never impossible.

Counts are spread over the tasks by word. A document's frequent words are scored where its
text is read. Its other words go to the tasks that hold their counts, packed by slice of texts,
and the sums of each slice meet again in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covermap.llm.lattice import Pieces, read_pieces, word_log_probabilities
from covermap.llm.shared import in_tasks, stored, tasks
from covermap.llm.tokens import read_model
from covermap.llm.words import find_words, text_slices

FREQUENT_WORDS = 1 << 16
SLICE_CHARS = 1 << 22
HELD_WORDS = 1 << 21
NO_ID = -(1 << 63)
END_SHARE = 0.01
LINE_END = 10

COUNTS = "part int, words binary, counts binary, spelled binary, letters binary"
VOCABULARY = "part int, words binary, counts binary, n_words long, n_tokens long, n_once long, expected binary"
ROUTED = "part int, kind int, slice long, ids binary, words binary, values binary"
RETURNED = "slice long, ids binary, values binary"
SUMS = "doc_id long, n_tokens long, n_known long, base double, score double"
VOCABULARY_KIND, RARE_KIND, SUMS_KIND = 0, 1, 2


def _summed(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct words and the sum of the counts of each."""
    order = np.argsort(words, kind="stable")
    words = words[order]
    first = np.flatnonzero(np.append(True, words[1:] != words[:-1])) if len(words) else np.empty(0, np.int64)
    return words[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def _batch(names: str, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) if not isinstance(c, pa.Array) else c for c in columns], names.split())


def _bytes(arrays) -> pa.Array:
    return pa.array([a.tobytes() for a in arrays], pa.binary())


# ---- learning -------------------------------------------------------------------------

def _letters(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The stretches of ``data`` from starts to ends, each followed by a line end."""
    if not len(starts):
        return np.empty(0, np.uint8)
    sizes = ends - starts + 1
    at = np.cumsum(sizes) - sizes
    out = data[np.minimum(np.arange(sizes.sum()) + np.repeat(starts - at, sizes), len(data) - 1)]
    out[at + sizes - 1] = LINE_END
    return out


def _count_words(batches: Iterator[pa.RecordBatch], parts: int):
    """Word counts of a task by part, and the letters of each word the first time that it is met."""
    words, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
    names = "part words counts spelled letters"
    part_of = lambda hashes: (hashes % np.uint64(parts)).astype(np.int64)

    def packed():
        part = part_of(words)
        order = np.argsort(part, kind="stable")
        at = np.searchsorted(part[order], np.arange(1, parts))
        none = _bytes([words[:0]] * parts)
        return _batch(names, pa.array(range(parts), pa.int32()), _bytes(np.split(words[order], at)),
                      _bytes(np.split(counts[order], at)), none, none)

    for batch in batches:
        texts = batch.column(0).to_pylist()
        for begin, end in text_slices(texts, SLICE_CHARS):
            found = find_words(texts[begin:end])
            own, first, n = np.unique(found.hashes, return_index=True, return_counts=True)
            fresh = ~np.isin(own, words, assume_unique=True)
            part = part_of(own[fresh])
            order = np.argsort(part, kind="stable")
            at = np.searchsorted(part[order], np.arange(1, parts))
            new = np.split(first[fresh][order], at)
            none = _bytes([words[:0]] * parts)
            yield _batch(names, pa.array(range(parts), pa.int32()), none, none, _bytes(np.split(own[fresh][order], at)),
                         _bytes([_letters(found.data, found.starts[i], found.ends[i]) for i in new]))
            words, counts = _summed(np.concatenate([words, own]), np.concatenate([counts, n]))
            if len(words) > HELD_WORDS:
                yield packed()
                words, counts = words[:0], counts[:0]
    if len(words):
        yield packed()


def _expected_pieces(pieces: Pieces, spelled: list[np.ndarray], letters: list[np.ndarray]) -> np.ndarray:
    """How often each piece is expected in the given words, each distinct word taken once."""
    expected = np.zeros(len(pieces.weights))
    data = np.concatenate([*letters, np.empty(0, np.uint8)])
    ends = np.flatnonzero(data == LINE_END)
    _, first = np.unique(np.concatenate([*spelled, np.empty(0, np.uint64)]), return_index=True)
    starts = np.append(0, ends[:-1] + 1)
    for i in range(0, len(first), 1 << 18):
        some = first[i : i + (1 << 18)]
        word_log_probabilities(pieces, data, starts[some], ends[some], expected)
    return expected


def _merge_counts(batches: Iterator[pa.RecordBatch], pieces: Pieces):
    """One row for the words of a part, with the pieces expected in them. The words of all tasks are
    merged first, so the result doesn't depend on how the texts were dealt out."""
    words, counts, new, held, part = np.empty(0, np.uint64), np.empty(0, np.int64), [], 0, None
    spelled, letters = [], []
    for batch in batches:
        for row in batch.to_pylist():
            part = row["part"]
            if row["spelled"]:
                spelled.append(np.frombuffer(row["spelled"], np.uint64))
                letters.append(np.frombuffer(row["letters"], np.uint8))
            new.append((np.frombuffer(row["words"], np.uint64), np.frombuffer(row["counts"], np.int64)))
            held += len(new[-1][0])
            if held > max(len(words), 1 << 16):
                words, counts = _summed(*(np.concatenate(x) for x in zip((words, counts), *new)))
                new, held = [], 0
    if new:
        words, counts = _summed(*(np.concatenate(x) for x in zip((words, counts), *new)))
    if part is not None:
        yield _batch("part words counts n_words n_tokens n_once expected", pa.array([part], pa.int32()), _bytes([words]),
                     _bytes([counts]), [len(words)], [int(counts.sum())], [int((counts == 1).sum())],
                     _bytes([_expected_pieces(pieces, spelled, letters)]))


def _sum_expected(batches: Iterator[pa.RecordBatch]):
    total = 0.0
    for batch in batches:
        for value in batch.column(0).to_pylist():
            total = total + np.frombuffer(value, np.float64)
    if not isinstance(total, float):
        yield _batch("expected", _bytes([total]))


def _most_frequent(batches: Iterator[pa.RecordBatch], limit: int):
    for batch in batches:
        for row in batch.to_pylist():
            words, counts = np.frombuffer(row["words"], np.uint64), np.frombuffer(row["counts"], np.int64)
            best = np.argsort(-counts, kind="stable")[:limit]
            yield _batch("word count", words[best].view(np.int64), counts[best])


# ---- scoring --------------------------------------------------------------------------

def _logs(counts: np.ndarray, spelled: np.ndarray, weight: float) -> tuple[np.ndarray, np.ndarray]:
    """Log10 numerators of the base score and of the model, of words with these counts and
    natural log probabilities under the lattice."""
    return np.log10(counts + 0.1), np.log10(counts + weight * (1 - END_SHARE) * np.exp(spelled) + 1e-300)


def _score_texts(batches: Iterator[pa.RecordBatch], pieces: Pieces, parts: int, frequent: np.ndarray,
                 frequent_counts: np.ndarray, weight: float):
    """Sums over the frequent words of each document, and all its other words by part.

    A slice is named by its place in the input, so a task that runs again gives the same name.
    """
    task, slices = TaskContext.get().partitionId(), 0
    spelled = np.full(len(frequent), np.nan)
    for batch in batches:
        ids, texts = batch.column(0).to_numpy(), batch.column(1).to_pylist()
        for begin, end in text_slices(texts, SLICE_CHARS):
            found = find_words(texts[begin:end])
            n = np.diff(found.edges)
            doc = np.repeat(np.arange(end - begin), n)
            at = np.minimum(np.searchsorted(frequent, found.hashes), max(len(frequent) - 1, 0))
            known = frequent[at] == found.hashes if len(frequent) else np.zeros(len(doc), bool)
            at, in_doc = at[known], doc[known]
            new, first = np.unique(at[np.isnan(spelled[at])], return_index=True)
            where = np.flatnonzero(known)[np.isnan(spelled[at])][first]
            spelled[new] = word_log_probabilities(pieces, found.data, found.starts[where], found.ends[where])
            base, score = _logs(frequent_counts[at], spelled[at], weight)
            sums = np.stack([n.astype(float), np.bincount(in_doc, minlength=len(n)),
                             np.bincount(in_doc, base, len(n)), np.bincount(in_doc, score, len(n))])

            rare = np.flatnonzero(~known)
            words, first, back = np.unique(found.hashes[rare], return_index=True, return_inverse=True)
            logs = word_log_probabilities(pieces, found.data, found.starts[rare[first]], found.ends[rare[first]])
            part = (found.hashes[rare] % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            cut = lambda x: np.split(x[order], np.searchsorted(part[order], np.arange(1, parts)))
            name = (task << 32) + slices
            slices += 1
            yield _batch("part kind slice ids words values", pa.array([*range(parts), name % parts], pa.int32()),
                         pa.array([RARE_KIND] * parts + [SUMS_KIND], pa.int32()), [name] * (parts + 1),
                         _bytes([*cut(doc[rare].astype(np.int32)), ids[begin:end].astype(np.int64)]),
                         _bytes([*cut(found.hashes[rare]), words[:0]]),
                         _bytes([*cut(logs[back].astype(np.float32)), sums]))


def _score_rare(batches: Iterator[pa.RecordBatch], weight: float):
    """Sums over the routed words of each slice; the counts of the part come before them."""
    vocabulary, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            words = np.frombuffer(row["words"], np.uint64)
            if row["kind"] == VOCABULARY_KIND:
                vocabulary, counts = words, np.frombuffer(row["values"], np.int64)
            elif row["kind"] == SUMS_KIND:
                out.append((row["slice"], row["ids"], row["values"]))
            elif len(words):
                at = np.minimum(np.searchsorted(vocabulary, words), max(len(vocabulary) - 1, 0))
                c = np.where(vocabulary[at] == words, counts[at], 0) if len(vocabulary) else np.zeros(len(words))
                base, score = _logs(c, np.frombuffer(row["values"], np.float32).astype(float), weight)
                own, back = np.unique(np.frombuffer(row["ids"], np.int32), return_inverse=True)
                sums = np.stack([own, np.bincount(back, c > 0), np.bincount(back, base), np.bincount(back, score)])
                out.append((row["slice"], None, sums.astype(np.float64).tobytes()))
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate(
            (pa.int64(), pa.binary(), pa.binary()))], ["slice", "ids", "values"])


def _sum_slices(batches: Iterator[pa.RecordBatch]):
    """Final sums of each document; the row that lists a slice's documents comes first."""
    names, ids, sums, current = "doc_id n_tokens n_known base score", None, None, None

    def done():
        return _batch(names, ids, sums[0].astype(np.int64), sums[1].astype(np.int64), sums[2], sums[3])

    for batch in batches:
        for row in batch.to_pylist():
            if row["slice"] != current:
                if current is not None:
                    yield done()
                current, ids = row["slice"], np.frombuffer(row["ids"], np.int64)
                sums = np.frombuffer(row["values"], np.float64).reshape(4, -1).copy()
            else:
                part = np.frombuffer(row["values"], np.float64).reshape(4, -1)
                sums[1:, part[0].astype(np.int64)] += part[1:]
    if current is not None:
        yield done()


def score_documents(documents: DataFrame, training: DataFrame, model_path: str) -> DataFrame:
    """Log10 probability of every text in ``documents`` under a model of the texts in ``training``.

    Both need ``text``, the first also ``doc_id``; a null text is empty. The tokens of a text
    are its words, then one end. Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens that
    training holds), ``train_tokens``, ``base_score`` (single words, 0.1 added to each count)
    and ``score``. One row for each input row.
    """
    parts = tasks(documents)
    pieces = read_pieces(read_model(documents.sparkSession, model_path))
    counted = in_tasks(training.select("text"), partial(_count_words, parts=parts), COUNTS)
    vocabulary = stored(in_tasks(counted.repartitionById(parts, F.col("part")), partial(_merge_counts, pieces=pieces), VOCABULARY))
    ends = training.count()
    n_words, n_tokens, n_once = (x or 0 for x in vocabulary.agg(F.sum("n_words"), F.sum("n_tokens"), F.sum("n_once")).first())
    total, weight = n_tokens + ends, float(max(n_once, 1))
    expected = in_tasks(vocabulary.select("expected").coalesce(1), _sum_expected, "expected binary").first()
    if expected:
        pieces = pieces.reweighted(np.frombuffer(expected[0], np.float64))
    top = in_tasks(vocabulary.select("words", "counts"), partial(_most_frequent, limit=-(-FREQUENT_WORDS // parts)),
                   "word long, count long").toPandas()
    frequent = top["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(frequent)

    docs = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    routed = in_tasks(docs, partial(_score_texts, pieces=pieces, parts=parts, frequent=frequent[order],
                                    frequent_counts=top["count"].to_numpy(np.int64)[order], weight=weight), ROUTED)
    counts = vocabulary.select("part", F.lit(VOCABULARY_KIND).alias("kind"), F.lit(0).cast("long").alias("slice"),
                               F.lit(b"").alias("ids"), "words", F.col("counts").alias("values"))
    returned = in_tasks(counts.union(routed).repartitionById(parts, F.col("part")).sortWithinPartitions("kind"),
                        partial(_score_rare, weight=weight), RETURNED)
    sums = in_tasks(returned.repartitionById(parts, (F.col("slice") % parts).cast("int"))
                    .sortWithinPartitions("slice", F.col("ids").isNull()), _sum_slices, SUMS)

    tokens = F.col("n_tokens") + 1
    known_types = n_words + (ends > 0)
    return sums.select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), tokens.alias("n_tokens"),
        (F.col("n_known") + (1 if ends else 0)).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + float(np.log10(ends + 0.1)) - tokens * float(np.log10(total + 0.1 * (known_types + 1)))).alias("base_score"),
        (F.col("score") + float(np.log10(ends + weight * END_SHARE)) - tokens * float(np.log10(total + weight))).alias("score"))
