"""Conversations as training texts, with Spark expressions only.

A conversation reads

    <|turn|>user<|text|>How are you?<|end|>
    <|turn|>assistant<|text|>Fine.<|part|>And you?<|end|>

Adjacent turns of one role share a block, a ``<|part|>`` between their texts. Where a role or
a text itself holds ``<|``, a backslash is put between the two characters (one more if there
are some already), so that no text can pass for a marker and the original can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, PART, END = "<|turn|>", "<|text|>", "<|part|>", "<|end|>\n"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``segments`` and ``formatted``.

    Needs ``conv_id``, ``turn``, ``role`` and ``text``, one row per turn. ``segments`` are the
    pieces of the formatted text in order, each with ``in_loss``: true for the texts of the
    assistant, which a model learns to write, and for nothing else. ``formatted`` is all
    segments joined. Turns are ordered by ``turn`` (null first), then role and text; a repeated
    row is a turn of its own. A null role or text counts as empty; rows with a null ``conv_id``
    form one conversation.
    """
    turns = conversations.select(
        "conv_id", F.struct(F.col("turn"), escaped(F.coalesce("role", F.lit(""))).alias("role"),
                            escaped(F.coalesce("text", F.lit(""))).alias("text")).alias("item"))
    collected = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("item")).alias("turns"))

    # A block begins at the first turn and wherever the role changes.
    begins = collected.withColumn("begins", F.filter(
        F.sequence(F.lit(0), F.size("turns") - 1),
        lambda i: (i == 0) | (F.get("turns", i)["role"] != F.get("turns", i - 1)["role"])))
    blocks = begins.select("conv_id", F.transform("begins", lambda begin, k: F.struct(
        F.get("turns", begin)["role"].alias("role"),
        F.slice("turns", begin + 1, F.coalesce(F.get("begins", k + 1), F.size("turns")) - begin).alias("turns"),
    )).alias("blocks"))

    marker = lambda text: F.struct(text.alias("text"), F.lit(False).alias("in_loss"))
    segments = F.flatten(F.transform("blocks", lambda block: F.concat(
        F.flatten(F.transform(block["turns"], lambda turn, k: F.array(
            marker(F.when(k == 0, F.concat(F.lit(TURN), block["role"], F.lit(TEXT))).otherwise(F.lit(PART))),
            F.struct(turn["text"].alias("text"), (block["role"] == LEARNED_ROLE).alias("in_loss"))))),
        F.array(marker(F.lit(END))))))
    return (blocks.select("conv_id", segments.alias("segments"))
            .withColumn("formatted", F.array_join("segments.text", "")))


def read_turns(formatted: Column) -> Column:
    """The turns (``role``, ``text``) of a formatted conversation, as they were before."""
    blocks = F.filter(F.split(formatted, r"<\|turn\|>", -1), lambda block: block != "")
    return F.flatten(F.transform(blocks, lambda block: F.transform(
        F.split(_between(block, TEXT, END), r"<\|part\|>", -1),
        lambda text: F.struct(unescaped(F.substring_index(block, TEXT, 1)).alias("role"),
                              unescaped(text).alias("text")))))


def _between(block: Column, begin: str, end: str) -> Column:
    after = F.instr(block, begin) + len(begin)
    return F.substr(block, after, F.length(block) - len(end) - after + 1)


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before formatting, nothing between."""
    texts = F.transform(F.filter(segments, lambda s: s["in_loss"]), lambda s: unescaped(s["text"]))
    return F.array_join(texts, "")
