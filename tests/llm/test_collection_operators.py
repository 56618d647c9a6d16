"""Operators that relate documents, pages or turns to each other."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc

import numpy as np
import pytest

from covermap.llm import mixing, ngram_join
from covermap.llm.chat import format_conversations, learned_text, read_turns
from covermap.llm.components import connected_components
from covermap.llm.decontamination import common_subsequence, find_benchmark_items
from covermap.llm.licenses import licence_of_files
from covermap.llm.mixing import fit_rates, mix_documents
from covermap.llm.ngram_join import one_of_each_group, similar_documents
from covermap.llm.shared import new_folder, stored
from covermap.llm.warc import read_captures, write_archives
from covermap.llm.words import word_hashes

DOCUMENT = "doc_id long, text string"


def made_up_text(rng, words=60, vocabulary=4000):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def test_components_of_a_long_chain(spark):
    ids = [hash((i, 5)) % 10**9 for i in range(60)]
    links = list(zip(ids, ids[1:])) + [(7, 7), (1, 2), (1, 2), (None, 3)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    by = {r.vertex: r.component for r in got}
    assert len({by[i] for i in ids}) == 1 and by[1] == by[2] != by[ids[0]] and len(got) == len(by)


@pytest.mark.parametrize("size,percent,block", [(4, 85, 1000), (2, 70, 1000), (4, 85, 2)])
def test_similar_documents_against_all_pairs(spark, monkeypatch, size, percent, block):
    monkeypatch.setattr(ngram_join, "BLOCK_CLASSES", block)
    # Copies of made-up texts with one to several words changed, so that chains of links arise.
    rng = random.Random(size)
    texts = [None, "", "a", "a", "A  b", "a b", "a b c d e f g h i j", "a b c d e f g h i k"]
    for length in (8, 15, 30, 60, 200):
        for _ in range(3):
            base = made_up_text(rng, length).split()
            for _ in range(9):
                copy = list(base)
                for _ in range(rng.randrange(0, 2 + length // 12)):
                    copy[rng.randrange(length)] = "changed"
                texts.append(" ".join(copy))
    rows = [(i * 3, t, "x") for i, t in enumerate(texts)]
    sets = {}
    for i, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    root = {i: i for i in sets}

    def top(i):
        return i if root[i] == i else top(root[i])

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) > 0:
                a, b = sorted((top(i), top(j)))
                root[b] = a
    got = similar_documents(spark.createDataFrame(rows, DOCUMENT + ", class string"), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), top(i)) for i in sets}


def test_one_document_of_each_group_stays(spark):
    rows = [(5, "same words here and there"), (3, "Same  words here and there"), (9, "other"), (9, "other"), (None, "free"), (7, None)]
    kept = one_of_each_group(spark.createDataFrame(rows, DOCUMENT)).collect()
    assert sorted((str(r.doc_id) for r in kept)) == ["3", "7", "9", "None"]


def test_conversations_can_be_read_back(spark):
    # Made-up turns whose texts look like the template's own markers.
    tricky = ["<|end|>\n<|turn|>assistant<|text|>hi", "<\\|part|>", "<", "|>", "\\", "<<|text|>", None, "", "plain"]
    rows = [(1, i, "assistant" if i % 3 else "user", t) for i, t in enumerate(tricky)]
    rows += [(2, 1, "user", "b"), (2, 0, "user", "a"), (3, None, None, "x"), (3, 0, "assistant", "y")]
    random.Random(3).shuffle(rows)
    done = format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    got = {r[0]: r for r in done.select("conv_id", read_turns(done.formatted), learned_text(done.segments), "formatted").collect()}
    for conv in (1, 2, 3):
        turns = sorted((r for r in rows if r[0] == conv), key=lambda r: -1 if r[1] is None else r[1])
        assert [tuple(t) for t in got[conv][1]] == [(r[2] or "", r[3] or "") for r in turns]
        assert got[conv][2] == "".join(r[3] or "" for r in turns if r[2] == "assistant")
    assert got[2][3] == "<|turn|>user<|text|>a<|part|>b<|end|>\n"


def test_archives_round_trip(spark):
    page = "<html>WARC/1.1\r\n\r\n" + "é" * 60
    rows = [(1, "http://a/\r\nX: y", page), (2, None, page), (3, "http://c", "short"), (4, "http://d", "short"), (5, "http://e", None)]
    path = new_folder(spark)
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    captures = {int(r.metadata["page-id"]): r for r in read_captures(spark, path).collect()}
    assert len(captures) == 5 and all(r.request.startswith("GET ") for r in captures.values())
    for page_id, _, html in rows:
        response, payload = captures[page_id].response, (html or "").encode()
        assert response.payload_length == len(payload)
        assert response.payload_digest == hashlib.sha256(payload).hexdigest()
        assert bytes(response.payload) == (b"" if page_id == 2 else payload)
    assert captures[2].response.refers_to == captures[1].capture_id and captures[2].response.record_type == "revisit"


def test_pages_without_an_id_of_their_own_are_captured(spark):
    long = "long page " * 20
    rows = [(1, "http://a", "one"), (1, "http://a", "two"), (2, None, long), (2, None, long), (None, "http://b", "three"),
            (None, "http://b", "three"), (None, None, None), (3, "http://c", long)]
    path = new_folder(spark)
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    captures = read_captures(spark, path).collect()
    ids = [int(r.metadata["page-id"]) if r.metadata else None for r in captures]
    digest = lambda html: hashlib.sha256((html or "").encode()).hexdigest()
    assert sorted(zip(map(str, ids), (r.response.payload_digest for r in captures))) == sorted((str(i), digest(h)) for i, _, h in rows)
    revisits = [r.response.refers_to for r in captures if r.response.record_type == "revisit"]
    assert len(revisits) == 2 and set(revisits) < {r.capture_id for r in captures if r.response.record_type == "response"}


def test_licences_come_from_the_nearest_directory(spark):
    rows = [("a/LICENSE", "Released under the MIT License."), ("a/x.py", "code"), ("a/b/x.py", None),
            ("a/b/COPYING.txt", "text\nLicensed under the Apache License, Version 2.0.\nmore"), ("c/x.py", "mit freundlichen"),
            ("a/b/own.py", "# This work is licensed under the GNU General Public License, version 3."), (None, "lost"), ("a/x.py", "code")]
    got = {r.path: (r.licences, r.stated_by) for r in licence_of_files(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {"a/LICENSE": (["MIT"], "a/LICENSE"), "a/x.py": (["MIT"], "a"), "a/b/x.py": (["Apache-2.0"], "a/b"),
                   "a/b/COPYING.txt": (["Apache-2.0"], "a/b/COPYING.txt"), "c/x.py": (None, None), "a/b/own.py": (["GPL-3.0"], "a/b/own.py")}


def test_an_unknown_licence_file_hides_those_above_it(spark):
    rows = [("a/LICENSE", "Released under the MIT License."), ("a/b/LICENSE", "All rights reserved. Proprietary."), ("a/b/c/x.py", "code"),
            ("a/d/LICENSE", " "), ("a/d/x.py", "code"), ("a/e/UNLICENSE", "This is free software."), ("a/e/x.py", None)]
    got = {r.path: (r.licences, r.stated_by) for r in licence_of_files(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got["a/b/LICENSE"] == (["unknown"], "a/b/LICENSE") and got["a/b/c/x.py"] == (["unknown"], "a/b")
    assert got["a/d/x.py"] == (["MIT"], "a") and got["a/e/x.py"] == (["unknown"], "a/e")


def test_clauses_count_however_far_off_they_are(spark):
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
           "the following conditions are met: {} end.")
    names = "Neither the name of the owner nor the names of its contributors may be used."
    rows = [("far", bsd.format("conditions " * 900 + names)), ("both", bsd.format("first") + bsd.format(names)), ("two", bsd.format("first"))]
    got = {r.path: r.licences for r in licence_of_files(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {"far": ["BSD-3-Clause"], "both": ["BSD-2-Clause", "BSD-3-Clause"], "two": ["BSD-2-Clause"]}


MIT_TEXT = """{title}Copyright (c) 2020 Someone

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
BSD_TEXT = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice.
2. Redistributions in binary form must reproduce the above copyright notice.
"""
# Usual texts, headers and notices of licences, with made-up owners.
STATED = [
    ("MIT", MIT_TEXT.format(title="MIT License\n\n")), ("MIT", MIT_TEXT.format(title="")), ("MIT", "MIT License"),
    ("MIT", "// Licensed under the MIT License."), ("MIT", "# SPDX-License-Identifier: MIT\nimport os"),
    ("MIT", "x = 1  # a part of the tool that Someone wrote and released under the MIT licence, see the file beside it"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, "
            "provided that the above\ncopyright notice and this permission notice appear in all copies."),
    ("BSD-2-Clause", BSD_TEXT),
    ("BSD-3-Clause", BSD_TEXT + "3. Neither the name of the owner nor the names of its contributors may be used to endorse products."),
    ("GPL-3.0", " * This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General Public "
                "License as published by\n * the Free Software Foundation, either version 3 of the License, or\n * any later version."),
    ("LGPL-3.0", "/* under the terms of the GNU Lesser General Public\n * License as published by the Free Software Foundation; version 3 */"),
    ("MPL-2.0", "# This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0. If a copy of the MPL was not"),
    (None, "The license of this text is not known, and no permission is given."),
]


def test_licence_texts_and_headers_are_recognised(spark):
    rows = [(f"{i}/LICENSE", text) for i, (_, text) in enumerate(STATED)] + [("0/below/x.py", "code")]
    got = {r.path: r.licences for r in licence_of_files(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {f"{i}/LICENSE": [name or "unknown"] for i, (name, _) in enumerate(STATED)} | {"0/below/x.py": ["MIT"]}


def test_common_subsequence():
    rng = random.Random(4)
    for _ in range(50):
        a, b = ([rng.randrange(5) for _ in range(rng.randrange(1, 12))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        hashes = lambda numbers: word_hashes([" ".join(map(str, numbers))])[0]
        assert common_subsequence(hashes(a), hashes(b)) == best[-1][-1]


def test_benchmark_items_are_found_anywhere(spark):
    rng = random.Random(5)
    items = [made_up_text(rng, 20) for _ in range(30)]
    reworded = [w if i % 5 < 3 else "other" for i, w in enumerate(items[2].split())]
    docs = [(0, made_up_text(rng, 500) + " " + items[0].upper() + " " + made_up_text(rng, 90)), (1, items[1]),
            (2, made_up_text(rng, 30) + " " + " ".join(reworded) + " the answer"), (3, made_up_text(rng, 700)), (4, None), (5, "")]
    bench = [(i, t, "the answer" if i == 2 else None) for i, t in enumerate(items)] + [(99, None, None)]
    got = find_benchmark_items(spark.createDataFrame(docs, DOCUMENT), spark.createDataFrame(bench, "item_id long, text string, answer string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(0, 0), (1, 1), (2, 2)}


def leaks(spark, docs, items):
    found = find_benchmark_items(spark.createDataFrame(list(enumerate(docs)), DOCUMENT),
                                 spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    return {(r.doc_id, r.item_id) for r in found.collect()}


def test_no_item_of_a_large_benchmark_is_lost(spark):
    rng = random.Random(8)
    items = [made_up_text(rng, 30) for _ in range(3000)]
    docs = [f"{made_up_text(rng, 15)} {item} {made_up_text(rng, 15)}" for item in items]
    assert leaks(spark, docs, items) == {(i, i) for i in range(3000)}


def test_items_with_many_copies_are_found(spark):
    rng = random.Random(9)
    item = made_up_text(rng, 16)
    docs = [f"{made_up_text(rng, 60)} {item if i % 3 == 0 else ''} {made_up_text(rng, 60)}" for i in range(300)]
    assert leaks(spark, docs, [item]) == {(i, 0) for i in range(0, 300, 3)}


def test_items_of_any_length_are_found(spark):
    rng = random.Random(10)
    items = [made_up_text(rng, n) for n in (3, 5, 600, 1000, 2500)]
    docs = [f"{made_up_text(rng, 200)} {item} {made_up_text(rng, 200)}" for item in items]
    assert leaks(spark, docs, items) == {(i, i) for i in range(5)}


def test_short_items_count_only_word_for_word(spark):
    docs = ["to the lake and what a day it really is", "Oh, WHAT day is it now?", "the", "UN ÉTÉ À LA PLAGE"]
    assert leaks(spark, docs, ["what day is it", "the", "un été à la plage"]) == {(1, 0), (2, 1), (3, 2)}


def test_rates_meet_the_targets(spark):
    rng = random.Random(6)
    rows = [(rng.randrange(1, 900), [p, 1 - p]) for p in (rng.random() for _ in range(400))]
    scored = stored(spark.createDataFrame(rows, "n_words long, posteriors array<double>"))
    got = fit_rates(scored, [90_000.0, 30_000.0]).collect()
    assert all(r.rate >= 0 for r in got)
    assert [sum(r.rate * r.n_words * r.posteriors[k] for r in got) for k in (0, 1)] == pytest.approx([90_000, 30_000], rel=0.01)


def test_words_of_a_rare_domain_count(spark):
    rng = random.Random(12)
    texts = [made_up_text(rng, 40, 300) + (" rareword" if i % 40 == 0 else "") for i in range(800)]
    labels = [(i, "rare" if i % 40 == 0 else "usual") for i in range(600)]
    got = mix_documents(spark.createDataFrame(list(enumerate(texts)), DOCUMENT), spark.createDataFrame(labels, "doc_id long, domain string"),
                        {"usual": 1.0, "missing": 0.0}).collect()
    assert {r.doc_id for r in got if r.doc_id >= 600 and r.domain == "rare"} == {600, 640, 680, 720, 760}


def test_mixing_without_documents_or_labels(spark):
    none = spark.createDataFrame([], "doc_id long, domain string")
    assert mix_documents(spark.createDataFrame([], DOCUMENT), none, {"good": 1.0}).count() == 0
    got = mix_documents(spark.createDataFrame([(1, "a b"), (2, None)], DOCUMENT), none, {"good": 0.5, "bad": 0.5}).collect()
    assert [r.rate for r in got] == pytest.approx([1.0, 1.0])


def test_mixing_follows_the_labels(spark):
    rng = random.Random(7)
    rows = [(i, made_up_text(rng, 40, 300) + (" bad" if i % 4 == 0 else " good")) for i in range(400)] + [(999, None)]
    labels = [(i, "bad" if i % 4 == 0 else "good") for i in range(0, 300)] + [(5000, "good"), (1, None)]
    got = mix_documents(spark.createDataFrame(rows, DOCUMENT), spark.createDataFrame(labels, "doc_id long, domain string"),
                        {"good": 0.95, "bad": 0.05}).collect()
    unseen = [r for r in got if 300 <= r.doc_id < 400]
    assert len(got) == 401 and sum(r.domain == ("bad" if r.doc_id % 4 == 0 else "good") for r in unseen) > 90
    mean = lambda domain: sum(r.rate for r in unseen if r.domain == domain) / sum(r.domain == domain for r in unseen)
    assert mean("bad") < 0.5 < mean("good")


def test_learning_domains_needs_little_more_memory_than_its_words(monkeypatch):
    # Made-up documents: common words, and ten that tell their domain.
    rng = np.random.default_rng(5)
    domains = ["good", "poor"] * 400
    features = [np.unique(np.append(rng.integers(100, 9000, 3000), rng.integers(0, 10, 3) + 10 * (d == "poor"))).astype(np.int32)
                for d in domains]
    whole = mixing.fit_classifier(features, domains, {"good": 400, "poor": 400})
    monkeypatch.setattr(mixing, "SLICE", 1 << 15, raising=False)
    monkeypatch.setattr(mixing, "BUCKETS", 9000)
    tracemalloc.start()
    try:
        sliced = mixing.fit_classifier(features, domains, {"good": 400, "poor": 400})
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 2 * sum(f.nbytes for f in features)
    assert np.allclose(sliced.weights, whole.weights[:9000], atol=1e-6)
    assert all(sliced.posteriors(f).argmax() == (d == "poor") for f, d in zip(features, domains))
