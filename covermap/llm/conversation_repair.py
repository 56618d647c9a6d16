"""Repair of damaged conversations by lightest derivations.

A training conversation reads: perhaps one system turn, then user and assistant turns in
alternation, ending with an assistant. A damaged one is led back to that form by the cheapest
edits: keep a turn, give it another role, delete it, or insert an empty one.

The repair is a weighted deduction. The item (i, state) says that the turns from the i-th on can
be completed if the turns before them left the conversation in ``state``. A rule derives an item
from a turn and an item about the rest, and adds the price of its edit. Items leave an agenda
lightest first, so the first time that the item for the whole conversation leaves it, its
derivation is the cheapest repair. Among equally cheap repairs the one whose list of edits comes
first in ASCII order wins. Building items from the end makes that order safe: what is put before
two lists never changes which of them comes first.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covermap.llm.shared import in_tasks

KEEP, REROLE, DELETE, INSERT = "KRDI"
PRICE = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_PRICE = 3

BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt-"
SPACES = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"

# What may follow in each state, by the first letter of the role: the state is the initial of the
# last turn, or "" at the beginning. A conversation may end in "" (no turn at all) or "a".
NEXT = {"": ("s", "u"), "s": ("u",), "u": ("a",), "a": ("u",)}
BEFORE = {turn: [state for state, turns in NEXT.items() if turn in turns] for turn in "sua"}
ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}

SCHEMA = ("conv_id long, turns array<struct<role: string, text: string>>, gaps long, blank long, duplicate long, "
          "truncated long, illegal long, cost long, audit string")


class _Agenda:
    """Items about one conversation, each with the best derivation known."""

    def __init__(self, turns: int):
        self.turns = turns
        self.best: dict[tuple[int, str], tuple[int, str, tuple[int, str] | None]] = {}
        self.queue: list[tuple[int, int, str]] = []
        self.order: dict[tuple, int] = {}

    def offer(self, item: tuple[int, str], cost: int, edit: str, rest: tuple[int, str] | None) -> None:
        known = self.best.get(item)
        if known and (cost > known[0] or cost == known[0] and self._compare((edit, rest), known[1:]) >= 0):
            return
        self.best[item] = (cost, edit, rest)
        if not known or cost < known[0]:
            heapq.heappush(self.queue, (cost, self.turns - item[0], item[1]))

    def _compare(self, left: tuple, right: tuple) -> int:
        """Order of two lists of edits, each given by its first edit and the item that has the rest.
        Results are kept, so that long lists which run side by side are walked once."""
        walked, result = [], None
        while result is None:
            (a, x), (b, y) = left, right
            if a != b or x == y:
                result = (a > b) - (a < b)
            elif (x, y) in self.order:
                result = self.order[x, y]
            else:
                walked.append((x, y))
                left, right = self.best[x][1:], self.best[y][1:]
        for pair in walked:
            self.order[pair] = result
        return result

    def edits(self, item: tuple[int, str]) -> str:
        out = []
        while item is not None:
            _, edit, item = self.best[item]
            out.append(edit)
        return "".join(out)


def lightest_repair(signature: str) -> tuple[int, str]:
    """Cost and edits of the cheapest repair.

    ``signature`` has two letters a turn: the initial of its role and its fault. Blank turns and
    duplicates must go; a truncated turn costs extra unless it goes.
    """
    turns = len(signature) // 2
    agenda, done = _Agenda(turns), set()
    for state in ENDS:
        agenda.offer((turns, state), 0, "", None)
    while agenda.queue:
        cost, behind, state = heapq.heappop(agenda.queue)
        at = turns - behind
        rest = (at, state)
        if rest in done:
            continue
        done.add(rest)
        if rest == (0, ""):
            return cost, agenda.edits(rest)
        for before in BEFORE.get(state, ()) if state in ROLES else ():
            agenda.offer((at, before), cost + PRICE[INSERT], INSERT, rest)
        if not at:
            continue
        initial, fault = signature[2 * at - 2 : 2 * at]
        agenda.offer((at - 1, state), cost + PRICE[DELETE], DELETE, rest)
        if fault in (BLANK, DUPLICATE):
            continue
        extra = cost + (TRUNCATED_PRICE if fault == TRUNCATED else 0)
        for before in BEFORE.get(state, ()):
            if initial == state:
                agenda.offer((at - 1, before), extra + PRICE[KEEP], KEEP, rest)
            if state in ROLES:
                agenda.offer((at - 1, before), extra + PRICE[REROLE], REROLE, rest)
    raise AssertionError("every conversation can be emptied")


_short_repair = lru_cache(maxsize=1 << 16)(lightest_repair)


def faults(turns: Sequence[tuple[str, str]]) -> str:
    """First fault of each (role, text): blank, duplicate of an earlier turn, truncated, or none."""
    seen, out = set(), []
    for turn in turns:
        text = turn[1].rstrip(SPACES)
        out.append(BLANK if not text else DUPLICATE if turn in seen else SOUND if text[-1] in SENTENCE_ENDS else TRUNCATED)
        seen.add(turn)
    return "".join(out)


def apply_edits(turns: Sequence[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The turns after ``edits``. Which role an edit gives follows from the turn before it."""
    out, at, state = [], 0, ""
    for edit in edits:
        if edit == DELETE:
            at += 1
            continue
        role, text = turns[at] if edit != INSERT else ("", "")
        if edit != KEEP:
            role = ROLES[NEXT[state][-1]]
        at += edit != INSERT
        state = role[:1]
        out.append((role, text))
    return out


def repair(conv_id: int | None, numbers: list[int | None], turns: list[tuple[str, str]]) -> tuple:
    """One result row (see ``repair_conversations``) for the ordered turns of a conversation."""
    found = faults(turns)
    initials = [role[:1] or "-" for role, _ in turns]
    signature = "".join(i + f for i, f in zip(initials, found))
    cost, edits = (_short_repair if len(signature) < 64 else lightest_repair)(signature)
    known = {n for n in numbers if n is not None}
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    repaired = [{"role": role, "text": text} for role, text in apply_edits(turns, edits)]
    return (conv_id, repaired, gaps, found.count(BLANK), found.count(DUPLICATE), found.count(TRUNCATED), illegal, cost, edits)


def _repair_batches(batches: Iterator[pa.RecordBatch], schema: pa.Schema):
    """Repair the conversations of a task, whose turns come in order."""
    rows: list[tuple] = []
    held = 0
    current, numbers, turns = None, [], []

    def flush():
        return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)

    for batch in batches:
        for conv_id, number, role, text in zip(*[column.to_pylist() for column in batch.columns]):
            if turns and conv_id != current:
                rows.append(repair(current, numbers, turns))
                numbers, turns = [], []
                if held > 1 << 22:
                    yield flush()
                    rows, held = [], 0
            current = conv_id
            numbers.append(number)
            turns.append((role, text))
            held += len(text) + 100
    if turns:
        rows.append(repair(current, numbers, turns))
    if rows:
        yield flush()


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repair every conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    One row a conversation: its repaired ``turns``; ``gaps``, the turn numbers missing between
    its least and greatest; how many turns are ``blank``, ``duplicate`` (role and text of an
    earlier one) or ``truncated`` (no sentence end), each by its first fault; ``illegal``, the
    neighbours whose roles don't follow each other; and the ``cost`` and ``audit`` of the repair,
    one letter an edit: K keep, R give another role, D delete, I insert.

    Turns are ordered by number, those without one first; turns that share a number by role and
    text. A null role or text counts as one space. Rows without a conversation id belong together.
    Other columns are ignored; an empty table gives an empty result. The turns are shuffled once
    and a task holds one conversation at a time.
    """
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema([("conv_id", pa.int64()), ("turns", pa.list_(turn)), *[(n, pa.int64()) for n in numbers],
                        ("audit", pa.string())])
    return in_tasks(ordered, partial(_repair_batches, schema=schema), SCHEMA)
