"""Tie positions computed from bucket counts equal a plain ordering, also for one group that
holds most rows and spans many buckets."""

from __future__ import annotations

import random

from covermap.operators.ranking import ordered_positions


def test_bucketed_positions_match_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for rid in rng.sample(range(1, 50_000), 3000):
        group = "hot" if rng.random() < 0.8 else rng.choice(["a", "b", None])
        rows.append((group, rng.randrange(8), rid))
    df = spark.createDataFrame(rows, "g string, species_ord int, record_id long")
    got = {(r.g, r.record_id, r.species_ord): (r.tie_pos, r.n_tied)
           for r in ordered_positions(df, ["g"], bits=4).collect()}
    expected = {}
    for group in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == group), key=lambda r: (r[1], r[2]))
        for pos, (g, s, rid) in enumerate(members, start=1):
            expected[(g, rid, s)] = (pos, len(members))
    assert got == expected
