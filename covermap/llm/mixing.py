"""Mix documents to target amounts of text per domain, with soft domains.

A classifier learned from labelled documents gives every document a probability for each
domain. Each document then gets a rate: how often it should be drawn on average. Rates are the
nonnegative solution of a least-squares problem, in which the expected words of each domain
(rate times words times probability, summed over all documents) match the targets. Projected
gradient steps solve it: each step sums one number a domain over all documents and moves every
rate against its own gradient, down to zero at most.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from covermap.llm.shared import in_tasks, stored
from covermap.llm.words import LOWER, find_words, mix, text_slices

BUCKETS = 1 << 19
# Most labelled documents of each domain that are learned from; bounds what the driver gets.
SAMPLE = 3_000
# Letters of the word beginnings that count besides whole words: they join inflected and misspelt forms.
BEGINNINGS = (4, 6, 8)
# Evidence at which a word has half its say; the best on held-out labels is taken.
EVIDENCE = (20.0, 40.0)
# Evidence that one word in twenty reaches by chance.
CHANCE = 3.84
PENALTY = 0.3
# Words that the driver works on at a time while it learns.
SLICE = 1 << 20

_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[97:123] = _IS_LETTER[128:] = True


@dataclass(frozen=True)
class DomainClassifier:
    """Softmax regression on the set of a text's words and word beginnings, hashed into buckets."""

    domains: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def posteriors(self, words: np.ndarray) -> np.ndarray:
        logits = self.weights[words].sum(axis=0) + self.bias
        odds = np.exp(logits - logits.max())
        return odds / odds.sum()


def text_features(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray]]:
    """Number of words of each text, and the distinct buckets of its words and their beginnings."""
    for begin, end in text_slices(texts):
        words = find_words(texts[begin:end])
        hashes = [words.hashes]
        letters = np.zeros(len(words.starts), np.uint64)
        inside = np.ones(len(words.starts), bool)
        for place in range(max(BEGINNINGS)):
            letter = LOWER[words.data[np.minimum(words.starts + place, len(words.data) - 1)]]
            inside &= (words.starts + place < words.ends) & _IS_LETTER[letter]
            letters |= np.where(inside, letter, 0).astype(np.uint64) << np.uint64(8 * place)
            if place + 1 in BEGINNINGS:
                hashes.append(mix(letters + np.uint64(place)))
        buckets = (np.stack(hashes, axis=1) % np.uint64(BUCKETS)).astype(np.int32)
        for i, j in zip(words.edges, words.edges[1:]):
            yield int(j - i), np.unique(buckets[i:j])


def fit_classifier(features: list[np.ndarray], domains: list[str], counts: dict[str, int]) -> DomainClassifier:
    """Fit on the driver. ``counts`` has the number of labelled documents of each domain, of which
    ``features`` may hold only a sample: each document stands for as many as it was drawn from.

    How much evidence a word needs is chosen by the likelihood of a fifth of the documents, in
    which all domains count alike and copies of one text are on the same side. A domain without
    documents is never likely; without any documents, all are equally likely.
    """
    names = sorted(counts)
    wanted = np.array([names.index(d) for d in domains], int)
    stands_for = np.array([counts[d] for d in names]) / np.maximum(np.bincount(wanted, minlength=len(names)), 1)
    known = np.array([zlib.crc32(f.tobytes()) % 5 > 0 for f in features], bool)
    if known.all() or not known.any():
        return _fit(features, wanted, stands_for, names, EVIDENCE[0])

    held_out = np.bincount(wanted[~known], minlength=len(names))

    def misfit(evidence: float) -> float:
        fitted = _fit([f for f, k in zip(features, known) if k], wanted[known], stands_for, names, evidence)
        return -sum(np.log(fitted.posteriors(f)[d] + 1e-9) / held_out[d] for f, d, k in zip(features, wanted, known) if not k)

    return _fit(features, wanted, stands_for, names, min(EVIDENCE, key=misfit))


def _slices(features: list[np.ndarray]) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """The documents in slices of about ``SLICE`` words: their places, and for each word its document,
    counted within the slice, and itself. What is computed for each word then never exists for all at once."""
    sizes = np.array([len(f) for f in features], int)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE)) + 1
    for begin, end in zip([0, *cuts], [*cuts, len(features)]):
        if sizes[begin:end].any():
            yield slice(begin, end), np.repeat(np.arange(end - begin), sizes[begin:end]), np.concatenate(features[begin:end]).astype(int)


def _evidence(inside: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How surely each word is more or less frequent in a domain than elsewhere: the log-likelihood
    ratio of its documents ``inside`` each domain against chance."""
    total = inside.sum(axis=1, keepdims=True)
    chance = total * sizes / max(sizes.sum(), 1)
    gain = lambda seen, expected: seen * np.log(np.maximum(seen, 1e-9) / np.maximum(expected, 1e-9))
    return 2 * np.maximum(gain(inside, chance) + gain(total - inside, total - chance), 0)


def _fit(features: list[np.ndarray], wanted: np.ndarray, stands_for: np.ndarray, names: list[str], evidence: float,
         steps: int = 50) -> DomainClassifier:
    """Softmax regression with steps scaled for each weight. A word's say grows with its evidence,
    by half at ``evidence``; words that chance explains have none."""
    k = len(names)
    sizes = np.bincount(wanted, minlength=k)
    inside = np.zeros((BUCKETS, k), np.int32)
    for docs, doc, word in _slices(features):
        for d in range(k):
            inside[:, d] += np.bincount(word[wanted[docs][doc] == d], minlength=BUCKETS)
    used = np.flatnonzero(inside.any(axis=1))
    found = _evidence(inside[used].astype(float), sizes)
    telling = found.max(axis=1, initial=0) > CHANCE
    used, say = used[telling], found[telling] ** 2 / (found[telling] ** 2 + evidence**2)
    place = np.full(BUCKETS, -1, np.int32)
    place[used] = np.arange(len(used))
    features = [p[p >= 0] for p in (place[f] for f in features)]
    share = sizes * stands_for / max((sizes * stands_for).sum(), 1)
    bias = np.log(share + 1e-9)
    importance = (stands_for * sizes.sum() / max((sizes * stands_for).sum(), 1))[wanted]
    weights = np.zeros((len(used), k))
    squares = np.ones_like(weights)
    for _ in range(steps if len(used) else 0):
        scores = np.ascontiguousarray((weights * say).T)
        slope = np.zeros_like(scores)
        for docs, doc, word in _slices(features):
            n = docs.stop - docs.start
            lengths = np.bincount(doc, minlength=n)
            logits = np.stack([np.bincount(doc, scores[d][word], n) for d in range(k)], 1) + bias
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = odds / odds.sum(axis=1, keepdims=True)
            error[np.arange(n), wanted[docs]] -= 1
            error *= importance[docs, None]
            for d in range(k):
                slope[d] += np.bincount(word, np.repeat(error[:, d], lengths), len(used))
        slope = slope.T * say + PENALTY * weights
        squares += slope**2
        weights -= 0.5 * slope / np.sqrt(squares)
    spread = np.zeros((BUCKETS, k), np.float32)
    spread[used] = weights * say
    return DomainClassifier(names, spread, bias)


def _sample_features(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        found = [f.tobytes() for _, f in text_features(batch.column(0).to_pylist())]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column(1)], ["features", "domain"])


def learn_domains(documents: DataFrame, labels: DataFrame, domains: Iterable[str] = (), sample: int = SAMPLE) -> DomainClassifier:
    """Learn domains from labelled documents: ``labels`` has ``doc_id`` and ``domain``; ``domains``
    names those to know even if no document has them.

    At most ``sample`` labels of each domain are used, chosen by a hash of the id; that bounds what
    the driver gets and keeps rare domains whole. Null labels and ids without a document are skipped.
    """
    labelled = stored(documents.select("doc_id").distinct().join(labels.select("doc_id", "domain").dropna().distinct(), "doc_id"))
    counts = dict.fromkeys(domains, 0) | {r["domain"]: r["count"] for r in labelled.groupBy("domain").count().collect()}
    order = Window.partitionBy("domain").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = stored(labelled.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= sample)
                    .select(F.col("doc_id").alias("labelled"), "domain"))
    texts = documents.join(chosen, F.col("doc_id") == F.col("labelled")).select("text", "domain")
    rows = in_tasks(texts, _sample_features, "features binary, domain string").toArrow()
    rows = rows.sort_by([("domain", "ascending"), ("features", "ascending")])
    return fit_classifier([np.frombuffer(f.as_buffer(), np.int32) for f in rows["features"]], rows["domain"].to_pylist(), counts)


def _classify(batches: Iterator[pa.RecordBatch], classifier: DomainClassifier):
    for batch in batches:
        sizes, found = [], []
        for n, words in text_features(batch.column(1).to_pylist()):
            sizes.append(n)
            found.append(classifier.posteriors(words).tolist())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()),
                                          pa.array(found, pa.list_(pa.float64()))], ["doc_id", "n_words", "posteriors"])


def domain_posteriors(documents: DataFrame, classifier: DomainClassifier) -> DataFrame:
    """``doc_id``, ``n_words`` and ``posteriors`` (by domain name) of each input row; a null or
    wordless text has the shares of the labelled sample. No shuffle."""
    return in_tasks(documents.select(F.col("doc_id").cast("long"), "text"), partial(_classify, classifier=classifier),
                    "doc_id long, n_words long, posteriors array<double>")


def fit_rates(scored: DataFrame, targets: list[float], steps: int = 60, tolerance: float = 1e-3) -> DataFrame:
    """Add ``rate`` to rows of ``n_words`` and ``posteriors``.

    ``scored`` is read once a step, so it should be a stored table. ``targets`` are the expected words wanted of each domain. Stops when all are met within
    ``tolerance`` of their sum, or after ``steps`` steps: some targets can't be met, such as
    none of a domain to which every document belongs a little.
    """
    wanted = np.array(targets, dtype=float)
    k = len(wanted)
    p = [F.get("posteriors", i) for i in range(k)]
    words = F.col("n_words").cast("double")
    sums = scored.agg(F.sum(words), *[F.sum(words * p[i] * p[j]) for i in range(k) for j in range(k)]).first()
    if not sums[0]:
        return scored.withColumn("rate", F.lit(0.0))
    # Scaling the misfit by the domains' overlap makes a full step a safe one.
    overlap = np.linalg.pinv(np.array(sums[1:], dtype=float).reshape(k, k) / sums[0], rcond=1e-9)
    moves: list[list[float]] = []
    start = wanted.sum() / sums[0]

    def rate():
        if not moves:
            return F.lit(start)
        made = F.array(*[F.array(*map(F.lit, move)) for move in moves])
        return F.aggregate(made, F.lit(start), lambda r, move: F.greatest(
            F.lit(0.0), r - F.aggregate(F.zip_with(F.col("posteriors"), move, lambda x, y: x * y), F.lit(0.0), lambda a, b: a + b)))

    for _ in range(steps):
        current = scored.select(words.alias("w"), "posteriors", rate().alias("r"))
        got = np.array(current.agg(*[F.sum(F.col("w") * F.col("r") * F.get("posteriors", i)) for i in range(k)]).first(), dtype=float)
        misfit = (got - wanted) / sums[0]
        if np.abs(misfit).sum() <= tolerance * wanted.sum() / sums[0]:
            break
        moves.append((overlap @ misfit).tolist())
    return scored.withColumn("rate", rate())


def mix_documents(documents: DataFrame, labels: DataFrame, shares: dict[str, float], budget: float = 1.0,
                  sample: int = SAMPLE) -> DataFrame:
    """Rates that bring the domains of ``documents`` to given shares of the text.

    ``shares`` maps domain names of ``labels`` to their wanted share; a domain left out gets
    none. ``budget`` is the wanted number of words in all, as a multiple of what there is.
    Returns ``doc_id``, ``n_words``, ``domain`` (the likeliest, first by name among equals),
    ``posteriors`` and ``rate`` for each input row; an empty table gives an empty result. The
    share of a domain without labelled documents can't be met.
    """
    classifier = learn_domains(documents.select("doc_id", "text"), labels, shares, sample)
    scored = stored(domain_posteriors(documents, classifier))
    total = scored.agg(F.sum("n_words")).first()[0] or 0
    scale = budget * total / (sum(shares.values()) or 1.0)
    rated = fit_rates(scored, [scale * shares.get(d, 0.0) for d in classifier.domains])
    names = F.array(*[F.lit(d) for d in classifier.domains])
    likeliest = F.get(names, F.array_position("posteriors", F.array_max("posteriors")).cast("int") - 1)
    return rated.select("doc_id", "n_words", likeliest.alias("domain"), "posteriors", "rate")
