"""Periodic runs against a search over all periods and starts."""

from __future__ import annotations

import random

import pytest

from covermap.llm.periodic_runs import find_periodic_runs

RUN_ROWS = "doc_id long, text string, row string, runs long, pieces long"


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period), found by trying every period at every place."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at + period - start
            if at > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            at += at == start
    return sorted((start, length, period) for (start, length), period in found.items())


def without_repeats(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in repeated)


def made_up_texts(count: int) -> list[str]:
    """Texts made up for the test: blocks of few or many different words, repeated and cut off anywhere."""
    dice = random.Random(5)
    texts = []
    for _ in range(count):
        words: list[str] = []
        for _ in range(dice.randint(0, 8)):
            block = [f"w{dice.randint(0, dice.choice([1, 3, 50]))}" for _ in range(dice.randint(1, 20))]
            words += (block * dice.randint(1, 8))[: dice.randint(1, 100)]
        texts.append(dice.choice([" ", "\t\n"]).join(words))
    return texts


@pytest.mark.parametrize("tile_words", [8, 1 << 16])
def test_runs_and_collapsed_texts_equal_brute_force(spark, tile_words):
    texts = ["", " \n", "é é é é é é", "Ab ab " * 4, " ".join(map(str, range(300))) * 5, *made_up_texts(150)]
    rows = [(i % 140, text, "x", 0, 0) for i, text in enumerate(texts)]
    found = find_periodic_runs(spark.createDataFrame(rows, RUN_ROWS), tile_words).collect()
    expected = []
    for i, text, *_ in rows:
        words = [w for w in text.replace("\t", " ").replace("\n", " ").split(" ") if w]
        runs = all_runs(words)
        expected.append((i, len(words), runs, without_repeats(words, runs)))
    assert sorted((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found) == sorted(expected)


def test_null_and_missing_rows(spark):
    rows = [(None, None, None, None, None), (None, "a " * 9, None, None, None), (None, "a " * 9, None, None, None)]
    found = find_periodic_runs(spark.createDataFrame(rows, RUN_ROWS)).collect()
    assert sorted((r.n_words, r.collapsed, len(r.runs)) for r in found) == [(0, "", 0), (9, "a", 1), (9, "a", 1)]
    assert find_periodic_runs(spark.createDataFrame([], RUN_ROWS)).count() == 0
