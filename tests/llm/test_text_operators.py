"""Operators that score or describe single documents, against plain Python."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from covermap.llm import fingerprints
from covermap.llm.language import LEAST_SHARE, identify_languages, learn_languages, least_scores
from covermap.llm.lattice import read_pieces, word_log_probabilities
from covermap.llm.scoring import score_documents
from covermap.llm.tokens import PieceCounter, count_tokens
from covermap.llm.words import find_words, shingle_set, word_hashes

DOCUMENT = "doc_id long, text string"
# Made-up texts with odd characters, spaces and lengths.
ODD_TEXTS = [None, "", " \t\n", "one", "One two", "é É ß", "a b c\x0bd", "x" * 3000, "漢字 🙂🙂 <s></s>", "to be or not to be " * 40]


@pytest.fixture(scope="module")
def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(model_path) -> bytes:
    with open(model_path, "rb") as file:
        return file.read()


def words_of(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="aBéb \t\n\x0b z", max_size=30)), max_size=6))
def test_equal_words_have_equal_hashes(texts):
    hashes, edges = word_hashes(texts)
    words = [w for t in texts for w in words_of(t)]
    assert [int(b - a) for a, b in zip(edges, edges[1:])] == [len(words_of(t)) for t in texts]
    assert len(set(zip(words, hashes.tolist()))) == len(set(words)) == len(set(hashes.tolist()))


def test_fingerprints_estimate_and_merge():
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(5000)]
    text = " ".join(rng.choices(vocabulary, k=3000))
    other = text[: len(text) * 3 // 4] + " ".join(rng.choices(vocabulary, k=700))
    sets = [shingle_set(word_hashes([t])[0], 5) for t in (text, other)]
    a, b = fingerprints.sketches([text, other])
    shared = len(np.intersect1d(*sets))
    assert fingerprints.resemblance(a, b) == pytest.approx(shared / len(np.union1d(*sets)), abs=0.15)
    assert fingerprints.containment(a, b) == pytest.approx(shared / len(sets[0]), abs=0.2)
    assert fingerprints.distinct_count(a) == pytest.approx(len(sets[0]), rel=0.3)
    assert (fingerprints.merge(a, b) == fingerprints.sketch(np.union1d(*sets))).all()
    assert (fingerprints.from_text(fingerprints.to_text(a)) == a).all()
    nothing, word = fingerprints.sketches([None, "word"])
    assert fingerprints.resemblance(nothing, nothing) == 1 and fingerprints.resemblance(nothing, word) == 0


def test_resemblance_of_columns_needs_no_python_workers(spark):
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", "word", " ".join(words[:60]), " ".join(words[:90]), " ".join(words[:300]), " ".join(words[20:]), " ".join(words)]
    marks = [fingerprints.to_text(s) for s in fingerprints.sketches(texts)] + [None]
    pairs = spark.createDataFrame([(a, b) for a in marks for b in marks], "a string, b string")
    got = pairs.select("a", "b", fingerprints.resemblance_column(spark, "a", "b").alias("near"))
    for a, b, near in got.collect():
        assert near == fingerprints.resemblance(*(fingerprints.from_text(x or "") for x in (a, b)))
    assert "EvalPython" not in got._jdf.queryExecution().toString()


@pytest.mark.parametrize("chunk,overlap", [(40, 4), (300, 16)])
def test_spliced_counts_equal_those_of_the_whole_text(model, chunk, overlap):
    whole, spliced = PieceCounter(model), PieceCounter(model, chunk, overlap)
    texts = [t or "" for t in ODD_TEXTS] + ["aaaa bbbb" * 99, "ab▁ cd▁▁" * 99, "\n\n \n" * 99, "héllo, wörld. " * 99]
    assert [spliced.count(t) for t in texts] == [len(whole.model.encode(t)) for t in texts]


def test_token_counts_of_odd_rows(spark, model, model_path):
    rows = list(enumerate(ODD_TEXTS)) + [(1, "again"), (None, "no id")]
    got = count_tokens(spark.createDataFrame(rows, DOCUMENT), model_path, limit=100).collect()
    library = PieceCounter(model).model
    want = Counter((i, len((t or "").encode()), len(library.encode(t or ""))) for i, t in rows)
    assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in got) == want
    assert all(r.over_limit == (r.n_tokens > 100) for r in got)


def test_languages_are_told_apart(spark):
    # Two made-up languages with letters in common.
    rng = random.Random(2)
    speak = lambda parts: " ".join("".join(rng.choices(parts, k=3)) for _ in range(60))
    parts = {"aa": ["ba", "lo", "mi", "te"], "bb": ["sch", "ein", "te", "ung"]}
    rows = [(i, speak(parts[lang]), lang) for i, lang in enumerate(["aa", "bb"] * 20)]
    profiles = learn_languages(spark.createDataFrame(rows + [(90, "x", None), (91, None, "cc")], DOCUMENT + ", lang string"))
    assert profiles.languages == ["aa", "bb"]
    fresh = [(0, speak(parts["aa"])), (1, speak(parts["bb"])), (2, None), (3, "12 !?"), (4, "")]
    got = {r.doc_id: r for r in identify_languages(spark.createDataFrame(fresh, DOCUMENT), profiles).collect()}
    assert [got[i].lang_pred for i in range(5)] == ["aa", "bb", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in got.values())


def test_every_labelled_text_counts_for_the_least_scores(spark):
    # Made-up texts, one in eighty of which is spelled unlike the others.
    docs = spark.range(0, 30_000, 1, 4).selectExpr(
        "id as doc_id", "case when id % 80 = 0 then 'abn' else concat('ab', repeat('c', cast(id % 3 as int))) end as text", "'aa' as lang")
    profiles = learn_languages(docs)
    scores = {r.text: r.score for r in identify_languages(docs.limit(100), profiles).join(docs, "doc_id").collect()}
    assert min(scores, key=scores.get) == "abn"
    assert least_scores(docs, profiles)["aa", 2] == pytest.approx(LEAST_SHARE * scores["abn"], abs=1e-4)


def test_lattice_sums_over_all_segmentations(model):
    pieces = read_pieces(model)
    weight = {(int(h), bool(f)): w for h, f, w in zip(pieces.hashes, pieces.first, pieces.weights)}
    from covermap.llm.lattice import _hash

    def total(word: bytes, first: bool = True) -> float:
        if not word:
            return math.exp(pieces.weights[-2])
        return sum(math.exp(weight[key]) * total(word[n:], False) for n in range(1, len(word) + 1)
                   if (key := (_hash(word[:n], first), first)) in weight)

    found = find_words(["the Hello zq étions"])
    got = word_log_probabilities(pieces, found.data, found.starts, found.ends)
    assert np.exp(got) == pytest.approx([total(w.encode()) for w in ("the", "hello", "zq", "étions")])
    long = find_words(["the" * 40])
    assert np.isfinite(word_log_probabilities(pieces, long.data, long.starts, long.ends)).all()


def test_long_words_teach_pieces_like_short_ones(model, monkeypatch):
    pieces = read_pieces(model)
    found = find_words(["the" * 40 + " " + "zqétions" * 20])
    learned = []
    for longest_side_by_side in (64, 1000):
        monkeypatch.setattr("covermap.llm.lattice._LONG", longest_side_by_side)
        learned.append(np.zeros(len(pieces.weights)))
        word_log_probabilities(pieces, found.data, found.starts, found.ends, learned[-1])
    assert learned[0] == pytest.approx(learned[1]) and learned[0][-2] == 2 and learned[0].sum() > 40


def test_scores_against_counts(spark, model_path):
    training = ["the cat sat", "the dog sat down", None, "the end"]
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS + ["the cat", "cat the"])]
    df = spark.createDataFrame(rows, DOCUMENT)
    got = {r.doc_id: r for r in score_documents(df, spark.createDataFrame([(t,) for t in training], "text string"), model_path).collect()}
    counts = Counter(w for t in training for w in [*words_of(t), None])
    total, distinct = sum(counts.values()), len(counts)
    assert len(got) == len(rows)
    for i, text in rows:
        tokens = [*words_of(text), None]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in tokens)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert got[i].base_score == pytest.approx(base) and -1e9 < got[i].score < 0
    assert got[len(rows) - 1].score == pytest.approx(got[len(rows) - 2].score)


def test_nothing_to_learn_from(spark, model_path):
    empty = spark.createDataFrame([], DOCUMENT + ", lang string")
    assert score_documents(empty, empty, model_path).count() == 0
    assert learn_languages(empty).languages == []
    assert identify_languages(empty, learn_languages(empty)).count() == 0


def test_scores_do_not_depend_on_how_the_training_texts_are_dealt_out(spark, data_root, model_path):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).select("doc_id", "text")
    few, many = ({r.doc_id: r.score for r in score_documents(docs, docs.repartition(n), model_path).collect()} for n in (1, 64))
    assert few.keys() == many.keys()
    assert all(abs(few[i] - many[i]) <= 1e-6 * abs(few[i]) for i in few)
