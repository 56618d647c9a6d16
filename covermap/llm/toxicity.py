"""Toxicity of texts, from a lexicon that survives misspellings and knows a quotation from abuse.

Labelled documents teach a lexicon of word beginnings that tell toxic documents from clean ones.
Texts are searched for them with an automaton that tolerates misspellings. The words around each
hit decide whether it is quoted or meant: quotation marks on both sides and words that report speech
against words that address somebody. A logistic model weighs the hits of a text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covermap.llm.misspellings import LexiconAutomaton
from covermap.llm.shared import in_tasks, stored
from covermap.llm.words import shingle_set, text_slices, word_hashes

# Most labelled documents of each class that are learned from; bounds what the driver gets.
SAMPLE = 20_000
LONGEST_TERM = 12
WINDOW = 8
# How many of the chosen terms may owe their place to chance.
CHANCE_FINDS = 100.0
QUOTATION_MARKS = frozenset("\"“”„«»")
# What the surroundings of a term say: a hit counts as quoted from a sum of 1 on.
BETWEEN_MARKS, REPORTING, ADDRESSING, QUOTED_FROM = 1.5, 1.0, -1.0, 1.0
# Words that report speech or speak of words, and words that address somebody, in English, German, French and Spanish.
REPORTING_WORDS = ("called", "quote", "quoted", "said", "says", "saying", "slur", "term", "word", "wrote", "insult",
                   "nannte", "sagte", "schimpfwort", "wort", "zitat",
                   "citation", "disait", "insulte", "mot",
                   "dijo", "insulto", "llamó", "palabra")
ADDRESSING_WORDS = ("you", "your", "du", "dich", "ihr", "tu", "toi", "vous", "eres", "tú", "usted")
FEATURES = 6

_CUES = dict.fromkeys(REPORTING_WORDS, REPORTING) | dict.fromkeys(ADDRESSING_WORDS, ADDRESSING)
_TOKEN = re.compile("\\w+|[" + "".join(sorted(QUOTATION_MARKS)) + "]")


@dataclass
class Tokens:
    """Lower-case words and quotation marks of some texts: a code for each, the distinct ones by
    code, and where each text begins."""

    codes: np.ndarray
    distinct: np.ndarray
    edges: np.ndarray


def find_tokens(texts: Sequence[str | None]) -> Tokens:
    parts = [_TOKEN.findall((text or "").lower()) for text in texts]
    codes, distinct = pd.factorize(np.array([t for part in parts for t in part], dtype=object))
    return Tokens(codes, distinct, np.cumsum([0] + [len(p) for p in parts]))


@dataclass
class ToxicityModel:
    """Terms, their weights when spelt right and when misspelt, and the coefficients of the score."""

    terms: list[str]
    weights: np.ndarray
    misspelt: np.ndarray
    coefficients: np.ndarray | None = None

    def automaton(self) -> LexiconAutomaton:
        return LexiconAutomaton(self.terms)


@dataclass
class Hits:
    """Terms found in some texts: place among the tokens, text, term, edits and whether quoted."""

    at: np.ndarray
    text: np.ndarray
    term: np.ndarray
    edits: np.ndarray
    quoted: np.ndarray


def find_hits(tokens: Tokens, model: ToxicityModel, automaton: LexiconAutomaton) -> Hits:
    term, edits = automaton.match(tokens.distinct)
    at = np.flatnonzero(term[tokens.codes] >= 0) if len(tokens.codes) else np.empty(0, np.int64)
    text = np.searchsorted(tokens.edges, at, side="right") - 1
    begin, end = tokens.edges[text], tokens.edges[text + 1]
    left, right = np.maximum(begin, at - WINDOW), np.minimum(end, at + WINDOW + 1)
    mark = np.fromiter((t in QUOTATION_MARKS for t in tokens.distinct), np.int64, len(tokens.distinct))
    cue = np.fromiter((_CUES.get(t, 0.0) for t in tokens.distinct), np.float64, len(tokens.distinct))
    marks, cues = (np.concatenate([[0], np.cumsum(values[tokens.codes])]) if len(tokens.codes) else np.zeros(1)
                   for values in (mark, cue))
    opened = (marks[at] - marks[begin]) % 2 == 1
    enclosed = opened & (marks[at] > marks[left]) & (marks[right] > marks[at])
    context = BETWEEN_MARKS * enclosed + cues[right] - cues[left] - (cues[at + 1] - cues[at] if len(at) else 0)
    codes = tokens.codes[at]
    return Hits(at, text, term[codes], edits[codes], context >= QUOTED_FROM)


def text_features(texts: Sequence[str | None], model: ToxicityModel, automaton: LexiconAutomaton) -> np.ndarray:
    """What the score of each text is made of: the weights of its abusive and of its quoted terms,
    its heaviest term, its different terms, and its length."""
    tokens = find_tokens(texts)
    hits = find_hits(tokens, model, automaton)
    weight = np.where(hits.edits == 0, np.append(model.weights, 0)[hits.term], np.append(model.misspelt, 0)[hits.term])
    n, meant = len(texts), ~hits.quoted & (weight > 0)
    total = lambda chosen: np.log1p(np.bincount(hits.text[chosen], weight[chosen], n))
    heaviest = np.zeros(n)
    np.maximum.at(heaviest, hits.text[meant], weight[meant])
    pairs = np.unique(np.stack([hits.text[meant], hits.term[meant]]), axis=1)
    return np.stack([np.ones(n), total(meant), total(hits.quoted), heaviest, np.log1p(np.bincount(pairs[0], minlength=n)),
                     np.log1p(np.diff(tokens.edges))], axis=1)


def _beginnings(words: set[str]) -> set[str]:
    """Beginnings of words from four letters on; shorter words as they are."""
    return {word[:n] for word in words for n in range(min(4, len(word)), min(LONGEST_TERM, len(word)) + 1)}


def _count_batches(batches: Iterator[pa.RecordBatch], most: int = 1 << 19):
    """Toxic and clean documents that hold each word beginning; partial counts."""
    counts: dict[str, list[int]] = {}

    def flush():
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), *(
            pa.array([c[k] for c in counts.values()], pa.int64()) for k in (1, 0))], ["term", "toxic", "clean"])

    for batch in batches:
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            for term in _beginnings(set(_TOKEN.findall(text.lower())) - QUOTATION_MARKS):
                counts.setdefault(term, [0, 0])[toxic] += 1
            if len(counts) > most:
                yield flush()
                counts.clear()
    yield flush()


def _misspelling_batches(batches: Iterator[pa.RecordBatch], terms: list[str]):
    """Toxic and clean documents that hold misspellings of each term; partial counts by its number."""
    automaton = LexiconAutomaton(terms)
    for batch in batches:
        texts, toxic = batch.column(0).to_pylist(), np.array(batch.column(1).to_pylist(), dtype=np.int64)
        for begin, end in text_slices(texts):
            tokens = find_tokens(texts[begin:end])
            term, edits = automaton.match(tokens.distinct)
            at = np.flatnonzero((edits > 0)[tokens.codes]) if len(tokens.codes) else np.empty(0, np.int64)
            text = np.searchsorted(tokens.edges, at, side="right") - 1
            pairs = np.unique(np.stack([text, term[tokens.codes[at]]]), axis=1)
            own = toxic[begin:end][pairs[0]]
            counts = [np.bincount(pairs[1][own == k], minlength=len(terms)) for k in (1, 0)]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(terms))), pa.array(counts[0]), pa.array(counts[1])],
                                             ["term", "toxic", "clean"])


def _misspelt_weights(rows: DataFrame, terms: list[str], weights: np.ndarray) -> np.ndarray:
    """Weights of misspelt terms: as if spelt right, less the log of how many clean documents have
    such words for each toxic one. So a term close to common words counts only when spelt right."""
    seen = in_tasks(rows, partial(_misspelling_batches, terms=terms), "term long, toxic long, clean long").groupBy("term").agg(
        F.sum("toxic"), F.sum("clean")).collect()
    out = weights.copy()
    for term, toxic, clean in seen:
        out[term] = max(0.0, out[term] - math.log1p(clean / (toxic + 1)))
    return out


def _feature_batches(batches: Iterator[pa.RecordBatch], model: ToxicityModel):
    automaton = model.automaton()
    for batch in batches:
        texts, rows = batch.column(0).to_pylist(), []
        for begin, end in text_slices(texts):
            rows += text_features(texts[begin:end], model, automaton).tolist()
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch.column(1)], ["features", "toxic"])


def _telling(counts: DataFrame, all_toxic: int, all_clean: int) -> list[tuple[str, float, float]]:
    """(term, weight, evidence) of the terms that are more common in toxic documents.

    The weight is the log of how much more common; the evidence is how far the counts are from
    what chance gives (relative entropy, in nats), less the log of the number of terms tried.
    """
    tried = counts.count()
    if not tried or not all_toxic or not all_clean:
        return []
    share, toxic, clean = all_toxic / (all_toxic + all_clean), F.col("toxic"), F.col("clean")
    part = lambda n, expected: F.when(n > 0, n * F.log(n / (toxic + clean) / expected)).otherwise(0.0)
    evidence = part(toxic, share) + part(clean, 1 - share) - math.log(tried / CHANCE_FINDS)
    weight = F.log((toxic + 0.5) / (all_toxic + 1.0)) - F.log((clean + 0.5) / (all_clean + 1.0))
    found = counts.select("term", weight.alias("weight"), evidence.alias("evidence")).filter("weight > 0 and evidence > 0")
    return [tuple(row) for row in found.collect()]


def choose_terms(found: Sequence[tuple[str, float, float]]) -> tuple[list[str], np.ndarray]:
    """From (term, weight, evidence), the terms with the most evidence of which none begins another.
    Of equal ones the longest is taken."""
    chosen: dict[str, float] = {}
    begun: set[str] = set()
    for term, weight, _ in sorted(found, key=lambda f: (-f[2], -len(f[0]), f[0])):
        if term not in begun and not any(term[:n] in chosen for n in range(1, len(term) + 1) if n >= 4):
            chosen[term] = weight
            begun.update(term[:n] for n in range(4, len(term) + 1))
    return list(chosen), np.array(list(chosen.values()))


def fit_logistic(features: np.ndarray, wanted: np.ndarray, weights: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Coefficients of a logistic model by Newton's method; the first feature is the constant."""
    ridge = np.full(features.shape[1], penalty)
    ridge[0] = 1e-3
    beta = np.zeros(features.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ beta, -30, 30)))
        slope = features.T @ (weights * (p - wanted)) + ridge * beta
        curve = (features * (weights * p * (1 - p))[:, None]).T @ features + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        beta -= step * min(1.0, 5.0 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return beta


def _mark_batches(batches: Iterator[pa.RecordBatch]):
    """Add the least shingle of each text, which edited copies mostly share."""
    for batch in batches:
        marks, texts = [], batch.column(0).to_pylist()
        for begin, end in text_slices(texts):
            hashes, edges = word_hashes(texts[begin:end])
            marks += [int(s[0] >> np.uint64(1)) if len(s := shingle_set(hashes[a:b], 5)) else 0 for a, b in zip(edges, edges[1:])]
        yield batch.append_column("mark", pa.array(marks, pa.int64()))


def _labelled_sample(documents: DataFrame, labels: DataFrame, sample: int) -> tuple[DataFrame, dict[int, int]]:
    """Texts of at most ``sample`` labelled documents a class, one of each set of copies, and how
    many labels each class has."""
    known = (labels.select(F.col("doc_id").alias("labelled"), F.col("toxic").cast("int").alias("toxic"))
             .filter("toxic in (0, 1)").dropna().distinct())
    sizes = {row.toxic: row["count"] for row in known.groupBy("toxic").count().collect()}
    chosen = [known.filter(F.col("toxic") == toxic).orderBy(F.xxhash64("labelled"), "labelled").limit(sample) for toxic in (0, 1)]
    texts = documents.select(F.col("doc_id").alias("text_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = texts.join(stored(chosen[0].union(chosen[1])), F.col("text_id") == F.col("labelled")).select("text", "toxic")
    marked = in_tasks(rows, _mark_batches, "text string, toxic int, mark long")
    return stored(marked.dropDuplicates(["mark", "toxic"]).select("text", "toxic")), sizes


def learn_toxicity(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Learn from ``documents`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most ``sample`` labels of each class are used, chosen by a hash of the id; edited copies of
    a text count once. Labels that are null or have no document teach nothing; without any, every
    text scores one half.
    """
    rows, sizes = _labelled_sample(documents, labels, sample)
    taken = {row.toxic: row["count"] for row in rows.groupBy("toxic").count().collect()}
    clean, toxic = taken.get(0, 0), taken.get(1, 0)

    terms = stored(in_tasks(rows, _count_batches, "term string, toxic long, clean long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    chosen, weights = choose_terms(_telling(terms, toxic, clean))
    model = ToxicityModel(chosen, weights, _misspelt_weights(rows, chosen, weights))
    sampled = in_tasks(rows, partial(_feature_batches, model=model), "features array<double>, toxic int").toPandas()
    model.coefficients = np.zeros(FEATURES)
    if len(sampled):
        wanted = sampled["toxic"].to_numpy(dtype=float)
        weights = np.where(wanted == 1, sizes.get(1, 0) / max(toxic, 1), sizes.get(0, 0) / max(clean, 1))
        model.coefficients = fit_logistic(np.stack(sampled["features"].to_numpy()), wanted, weights / weights.mean())
    return model


def _score_batches(batches: Iterator[pa.RecordBatch], model: ToxicityModel):
    automaton = model.automaton()
    for batch in batches:
        texts, scores = batch.column(1).to_pylist(), []
        for begin, end in text_slices(texts):
            odds = text_features(texts[begin:end], model, automaton) @ model.coefficients
            scores += (1 / (1 + np.exp(-np.clip(odds, -30, 30)))).tolist()
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, the probability of a toxic label) for each input row.

    Only ``text`` decides; a null text scores as an empty one. No shuffle.
    """
    return in_tasks(documents.select(F.col("doc_id").cast("long"), "text"), partial(_score_batches, model=model),
                    "doc_id long, score double")
