"""Conversation repair against a search through all lists of edits."""

from __future__ import annotations

import itertools
import re

from covermap.llm.conversation_repair import apply_edits, lightest_repair, repair_conversations

ROLES = {"u": "user", "a": "assistant", "s": "system", "x": "tool"}


def cheapest_by_trial(signature: str) -> tuple[int, str]:
    """Best of all lists of edits with up to two inserted turns at each place."""
    turns = [signature[i : i + 2] for i in range(0, len(signature), 2)]
    inserts = [(3 * n, "I" * n, "".join(roles)) for n in range(3) for roles in itertools.product("ua", repeat=n)]
    found = [(0, "", "")]
    for turn in [*turns, None]:
        options = [(0, "", "")]
        if turn:
            initial, fault = turn
            options = [(4, "D", "")]
            if fault not in "bd":
                extra = 3 if fault == "t" else 0
                options += [(extra, "K", initial), (3 + extra, "R", "u"), (3 + extra, "R", "a")]
        found = [(a[0] + b[0] + c[0], a[1] + b[1] + c[1], a[2] + b[2] + c[2]) for a in found for b in inserts for c in options]
        found = [f for f in found if re.fullmatch("s?(ua)*u?", f[2])]
    return min((cost, edits) for cost, edits, roles in found if re.fullmatch("(s?(ua)+)?", roles))


def test_short_conversations_equal_a_search_through_all_repairs():
    kinds = ["u-", "a-", "s-", "x-", "ut", "at", "ab", "ud"]
    for length in range(4):
        for turns in itertools.product(kinds, repeat=length):
            signature = "".join(turns)
            assert lightest_repair(signature) == cheapest_by_trial(signature), signature


def test_long_conversations_take_time_in_proportion():
    cost, edits = lightest_repair("u-a-" * 20000 + "u-")
    assert (cost, len(edits)) == (3, 40002)
    assert lightest_repair("u-" * 5000) == (7500, "KR" * 2500)


def test_repaired_roles_follow_each_other():
    turns = [("assistant", "Hi."), ("user", "a?"), ("user", "b?"), ("system", "c.")]
    cost, edits = lightest_repair("a-u-u-s-")
    repaired = apply_edits(turns, edits)
    assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in repaired))


def test_odd_rows(spark):
    # The turns are made up for the test.
    rows = [
        (1, 0, "user", "How?", "x"), (1, 1, "assistant", "So.", "x"), (1, 4, "user", "And", "x"),
        (2, None, None, None, "x"), (2, 3, "user", "How?", "x"), (2, 3, "user", "How?", "x"), (2, 4, "assistant", "So.", "x"),
        (None, 7, "assistant", "", "x"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    found = {r.conv_id: r for r in repair_conversations(turns).collect()}
    one, two, none = found[1], found[2], found[None]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (2, 0, 0, 1, 0, 4, "KKD")
    assert (two.gaps, two.blank, two.duplicate, two.truncated, two.illegal, two.cost, two.audit) == (0, 1, 1, 0, 2, 8, "DKDK")
    assert [tuple(t) for t in two.turns] == [("user", "How?"), ("assistant", "So.")]
    assert (none.gaps, none.blank, none.cost, none.audit, none.turns) == (0, 1, 4, "D", [])
    assert repair_conversations(turns.limit(0)).count() == 0
