"""Toxicity scores: misspelt terms against plain edit distances, quotations, held-out labels, odd rows."""

from __future__ import annotations

import os
import random

from covermap.llm.language import fold
from covermap.llm.misspellings import LexiconAutomaton, allowed_edits
from covermap.llm.toxicity import learn_toxicity, score_toxicity


def edits_to_a_beginning(word: str, term: str) -> int:
    """Fewest edits that turn ``term`` into some beginning of ``word``, by the usual table."""
    row = list(range(len(term) + 1))
    least = row[-1]
    for letter in word:
        new = [row[0] + 1]
        for i, other in enumerate(term):
            new.append(min(row[i] + (letter != other), row[i + 1] + 1, new[i] + 1))
        row = new
        least = min(least, row[-1])
    return least


def test_automaton_equals_edit_distances():
    dice = random.Random(3)
    terms = ["blorf", "grunkel", "snark", "quibblewort", "zib", "snar", "grunk", "zibb"]
    words = ["", "zib", "zibs"]
    for _ in range(4000):
        word = list(dice.choice(terms))
        for _ in range(dice.randint(0, 3)):
            at = dice.randint(0, len(word))
            word[at : at + dice.randint(0, 1)] = dice.choice(["", "b", "é", "k"])
        words.append("".join(word) + dice.choice(["", "s", "ling"]))
    found, edits = LexiconAutomaton(terms).match(words)
    for word, term, cost in zip(words, found, edits):
        wanted = [(0, i) for i, t in enumerate(terms) if len(t) < 4 and t == word]
        wanted += [(d, i) for i, t in enumerate(terms) if len(t) >= 4 and (d := edits_to_a_beginning(word, t)) <= allowed_edits(t)]
        assert ((cost, term) if term >= 0 else None) == min(wanted, default=None), word


def made_up_documents(count: int) -> list[tuple[int, str, int]]:
    """Documents made up for the test; the toxic half calls the reader names that exist in no language."""
    dice = random.Random(8)
    plain = [f"word{i}" for i in range(300)]
    out = []
    for i in range(count):
        words = dice.choices(plain, k=60)
        if i % 2:
            for name in ("blorfhead", "grunkel", "snarkish"):
                words.insert(dice.randint(0, 60), name)
        out.append((i, " ".join(words), i % 2))
    return out


def test_misspellings_are_caught_and_quotations_left_alone(spark):
    rows = made_up_documents(300)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(5, None), (None, 1), (10**9, 1)], "doc_id long, toxic int")
    model = learn_toxicity(docs, labels)
    plain = " ".join(f"word{i}" for i in range(40))
    texts = {
        1: f"{plain} you blorfhaed you grunkl you snorkish {plain}",
        2: f'{plain} she said "blorfhead" {plain} the word "grunkel" {plain} "snarkish" {plain}',
        3: plain, 4: "", 5: None, None: f"{plain} you grunkel blorfhead snarkish",
    }
    asked = spark.createDataFrame([(k, v, "x") for k, v in texts.items()], "doc_id long, text string, score string")
    scores = {r.doc_id: r.score for r in score_toxicity(asked, model).collect()}
    assert scores[1] > 0.5 and scores[None] > 0.5
    assert max(scores[2], scores[3], scores[4], scores[5]) < 0.5
    assert scores[4] == scores[5]


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score for r in score_toxicity(docs, learn_toxicity(docs, labels)).collect()] == [0.5]
    assert score_toxicity(docs.limit(0), learn_toxicity(docs.limit(0), labels)).count() == 0


def test_held_out_labels(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    scores = score_toxicity(docs, learn_toxicity(docs, labels.filter(fold("doc_id", 5) != 0)))
    held_out = scores.join(labels.filter(fold("doc_id", 5) == 0), "doc_id").select("toxic", "score").collect()
    recall = [r.score >= 0.5 for r in held_out if r.toxic == 1]
    false = [r.score >= 0.5 for r in held_out if r.toxic == 0]
    assert sum(recall) >= 0.9 * len(recall) and sum(false) <= 0.02 * len(false)
