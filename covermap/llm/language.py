"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. A run of three letters is bound into one
vector: the first letter's vector rotated twice, times the second's rotated once, times the
third's. A text is the bundle (sum) of its runs, a language the bundle of its labelled texts,
and a text gets the language whose vector has the largest cosine with its own.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covermap.llm.shared import in_tasks
from covermap.llm.words import text_slices

DIMENSIONS = 1024
UNKNOWN = "und"
# The share of the low scores of labelled texts that is still accepted, the steps in which these scores
# are counted, and the size class of the longest texts (by powers of two).
SCORE_STEPS = 10_000
LEAST_SHARE = 0.75
LONGEST_BAND = 12
_TABLE = 1 << 16
_RUNS_AT_ONCE = 2048


@lru_cache(maxsize=1 << 14)
def letter_vector(code: int, dimensions: int = DIMENSIONS) -> np.ndarray:
    """The random vector of one letter; 0 stands for the gap between words."""
    bits = np.random.default_rng([dimensions, code]).integers(0, 2, dimensions, dtype=np.int8)
    return (2 * bits - 1).astype(np.float32)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case code of each letter of the basic plane; 0 for all other characters."""
    table = np.zeros(_TABLE, dtype=np.uint32)
    for code in range(_TABLE):
        table[code] = _lower_letter(code)
    return table


def _lower_letter(code: int) -> int:
    character = chr(code)
    if not unicodedata.category(character).startswith("L"):
        return 0
    lower = character.lower()
    return ord(lower) if len(lower) == 1 else code


def letter_runs(text: str | None) -> np.ndarray:
    """Codes of all runs of three in the text's letters. Anything between letters, and either
    end of the text, counts as one gap. Empty if the text has no letter."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "replace"), dtype=np.uint32)
    letters = np.zeros(len(codes) + 2, dtype=np.uint64)
    basic = codes < _TABLE
    letters[1:-1][basic] = _letters()[codes[basic]]
    for i in np.flatnonzero(~basic):
        letters[i + 1] = _lower_letter(int(codes[i]))
    keep = letters > 0
    if not keep.any():
        return np.empty(0, dtype=np.uint64)
    keep[1:] |= letters[:-1] > 0
    keep[0] = True
    letters = letters[keep]
    if letters[1] == 0:
        letters = letters[1:]
    if letters[-1]:
        letters = np.append(letters, np.uint64(0))
    return (letters[:-2] << np.uint64(42)) | (letters[1:-1] << np.uint64(21)) | letters[2:]


def run_vectors(runs: np.ndarray, dimensions: int = DIMENSIONS) -> np.ndarray:
    """Bound vectors of distinct runs, one row each."""
    low = np.uint64((1 << 21) - 1)
    bound = np.ones((len(runs), dimensions), dtype=np.float32)
    for shift, turn in ((42, 2), (21, 1), (0, 0)):
        codes, at = np.unique((runs >> np.uint64(shift)) & low, return_inverse=True)
        vectors = np.stack([np.roll(letter_vector(int(c), dimensions), turn) for c in codes])
        bound *= vectors[at]
    return bound


def text_vectors(texts: list[str | None], dimensions: int = DIMENSIONS) -> tuple[np.ndarray, np.ndarray]:
    """Unit bundle of each text, zero if it has no letter, and the texts' numbers of runs."""
    runs = [letter_runs(t) for t in texts]
    sizes = np.array([len(r) for r in runs], dtype=np.int64)
    out = np.zeros((len(texts), dimensions), dtype=np.float32)
    if not sizes.sum():
        return out, sizes
    found, which = np.unique(np.concatenate(runs), return_inverse=True)
    order = np.argsort(which, kind="stable")
    which, owner = which[order], np.repeat(np.arange(len(texts)), sizes)[order]
    for i in range(0, len(found), _RUNS_AT_ONCE):
        vectors = run_vectors(found[i : i + _RUNS_AT_ONCE], dimensions)
        a, b = np.searchsorted(which, [i, i + _RUNS_AT_ONCE])
        counts = np.bincount(owner[a:b] * len(vectors) + which[a:b] - i, minlength=len(texts) * len(vectors))
        out += counts.reshape(len(texts), -1).astype(np.float32) @ vectors
    length = np.linalg.norm(out, axis=1, keepdims=True)
    return np.divide(out, length, out=out, where=length > 0), sizes


def _slices(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    for begin, end in text_slices(texts, 1 << 18):
        for i in range(begin, end, 256):
            yield i, min(end, i + 256)


def _bundle_batches(batches: Iterator[pa.RecordBatch], dimensions: int):
    """One bundle for each language that a task meets."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        texts, languages = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for begin, end in _slices(texts):
            vectors, _ = text_vectors(texts[begin:end], dimensions)
            own = np.array(languages[begin:end], dtype=object)
            for language in set(own):
                totals[language] = totals.get(language, 0) + vectors[own == language].sum(axis=0, dtype=np.float64)
    yield pa.RecordBatch.from_arrays([
        pa.array(list(totals), pa.string()),
        pa.array([v.tolist() for v in totals.values()], pa.list_(pa.float64())),
    ], ["lang", "bundle"])


@dataclass(frozen=True)
class LanguageProfiles:
    """Learned languages in order of name and the unit vector of each."""

    languages: list[str]
    vectors: np.ndarray


def learn_languages(documents: DataFrame, dimensions: int = DIMENSIONS) -> LanguageProfiles:
    """Bundle all labelled texts (``text``, ``lang``) by language.

    Rows without a language or without letters teach nothing. Each text has the same weight,
    whatever its length. The driver gets one vector a language.
    """
    known = documents.select("text", F.col("lang").alias("lang")).filter("lang is not null and text is not null")
    rows = (in_tasks(known, partial(_bundle_batches, dimensions=dimensions), "lang string, bundle array<double>")
            .select("lang", F.posexplode("bundle").alias("at", "value"))
            .groupBy("lang", "at").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("bundle"))
            .select("lang", "bundle.value").collect())
    rows = sorted((r for r in rows if any(r[1])), key=lambda r: r[0])
    if not rows:
        return LanguageProfiles([], np.zeros((0, dimensions), np.float32))
    vectors = np.array([r[1] for r in rows])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return LanguageProfiles([r[0] for r in rows], vectors.astype(np.float32))


def _predict_batches(batches: Iterator[pa.RecordBatch], profiles: LanguageProfiles):
    for batch in batches:
        texts, languages, scores = batch.column(1).to_pylist(), [], []
        for begin, end in _slices(texts):
            vectors, sizes = text_vectors(texts[begin:end], profiles.vectors.shape[1])
            if not profiles.languages:
                languages += [UNKNOWN] * len(sizes)
                scores += [0.0] * len(sizes)
                continue
            cosines = vectors @ profiles.vectors.T
            best = cosines.argmax(axis=1)
            languages += [profiles.languages[b] if n else UNKNOWN for b, n in zip(best, sizes)]
            scores += np.where(sizes > 0, np.clip(cosines.max(axis=1), 0, 1), 0).astype(float).tolist()
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
            ["doc_id", "lang_pred", "score"])


def identify_languages(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (cosine, 0 to 1) for each input row.

    Only ``text`` decides. A text that is null or has no letter is ``und`` with score 0, as is
    any text if no language was learned. Equal cosines go to the first language by name.
    No shuffle.
    """
    return in_tasks(documents.select(F.col("doc_id").cast("long"), "text"),
                    partial(_predict_batches, profiles=profiles), "doc_id long, lang_pred string, score double")


def fold(doc_id: str | Column, folds: int) -> Column:
    """A stable fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.pmod(F.crc32(F.coalesce(column.cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def _band(text: Column) -> Column:
    """Size class of a text; the cosines of short texts are lower."""
    return F.least(F.floor(F.log2(F.length(text) + 1)), F.lit(LONGEST_BAND)).cast("int")


def least_scores(documents: DataFrame, profiles: LanguageProfiles) -> dict[tuple[str, int], float]:
    """The score below which a text is no text of a language, by language and size class.

    It lies well under the scores of labelled texts that are recognised rightly, of which all are
    scored. Scores are counted in small steps, so that no group holds more than a few values.
    """
    known = documents.select("text", F.col("lang").alias("known")).filter("known is not null and text is not null")
    numbered = known.select(F.array("known", _band(F.col("text")).cast("string")).alias("kind"), "text")
    scored = in_tasks(numbered, partial(_score_labelled, profiles=profiles), "known string, band int, score double")
    steps = scored.withColumn("step", F.floor(F.col("score") * SCORE_STEPS) / SCORE_STEPS)
    low = F.expr("percentile_disc(0.01) WITHIN GROUP (ORDER BY step)")
    rows = steps.groupBy("known", "band").agg(low.alias("low")).collect()
    return {(row.known, row.band): LEAST_SHARE * row.low for row in rows}


def _score_labelled(batches: Iterator[pa.RecordBatch], profiles: LanguageProfiles):
    for batch in batches:
        kinds = batch.column(0).to_pylist()
        for found in _predict_batches([batch], profiles):
            rows = [(known, int(band), score) for (known, band), language, score in
                    zip(kinds, found.column(1).to_pylist(), found.column(2).to_pylist()) if language == known]
            columns = list(zip(*rows)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.float64()))],
                                             ["known", "band", "score"])


def _keep_languages(batches: Iterator[pa.RecordBatch], profiles: LanguageProfiles, least: dict[tuple[str, int], float],
                    wanted: frozenset[str], at: int, lang: int | None):
    for batch in batches:
        texts = batch.select([batch.schema.names[at]] * 2)
        languages, keep = [], []
        for found in _predict_batches([texts], profiles):
            for text, language, score in zip(texts.column(0).to_pylist(), found.column(1).to_pylist(), found.column(2).to_pylist()):
                band = min(int(math.log2(len(text or "") + 1)), LONGEST_BAND)
                languages.append(language)
                keep.append(language in wanted and score >= least.get((language, band), 0.0))
        if lang is not None:
            given = batch.column(lang).to_pylist()
            batch = batch.set_column(lang, batch.schema.field(lang), pa.array([g if g is not None else f for g, f in zip(given, languages)], pa.string()))
        yield batch.filter(pa.array(keep, pa.bool_()))


def documents_in_languages(documents: DataFrame, profiles: LanguageProfiles, least: dict[tuple[str, int], float],
                           languages: list[str] | None = None) -> DataFrame:
    """The rows whose text is written in one of ``languages`` (all learned ones by default), with all
    their columns; a null ``lang`` becomes the language found.

    Texts without a letter go, as do those that resemble no language as much as ``least_scores``
    asks. If no language was learned, all rows stay. No shuffle.
    """
    if not profiles.languages:
        return documents
    wanted = frozenset(profiles.languages if languages is None else languages)
    columns = documents.columns
    return in_tasks(documents, partial(_keep_languages, profiles=profiles, least=least, wanted=wanted, at=columns.index("text"),
                                       lang=columns.index("lang") if "lang" in columns else None), documents.schema)
