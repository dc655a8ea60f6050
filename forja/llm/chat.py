"""Conversations as one text each, with turns marked and the parts to learn from.

A turn reads ``<|im_start|>role``, a line feed, the text and ``<|im_end|>``. Neighbouring
turns of one role share a pair of marks and are set apart by ``<|im_next|>``. Texts and roles
may hold such marks themselves: a backslash after the ``<`` takes their meaning away, and one
more is added where backslashes stand already, so that reading undoes it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, NEXT, CLOSE, LINE = "<|im_start|>", "<|im_next|>", "<|im_end|>", "<|line|>"


def escape(text: Column) -> Column:
    """``text`` without anything that reads as a mark."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """What ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _segment(text: Column, learn: Column) -> Column:
    return F.struct(text.alias("text"), learn.alias("learn"))


def format_chats(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id`` and ``segments``, an array of (text, learn).

    The segments' texts, joined, are the formatted conversation; ``learn`` is the loss mask and
    is true for texts of the role ``learn_from`` alone, marks excluded.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns
    are sorted by ``turn`` (NULL first), then role and text, so that ties and repeated rows give
    the same result every time; each row is a turn. NULL roles and texts are empty. Rows without
    ``conv_id`` form one conversation. An empty table gives no rows. A conversation is one value
    of the result and must fit in a row.
    """
    said = F.struct("turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                    F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("_turns"))

    def merged(turn: Column, before: Column) -> Column:
        """The segments from the end of the text before to the end of this one."""
        role = F.replace(escape(turn["role"]), F.lit("\n"), F.lit(LINE))
        opening = F.concat(F.lit(OPEN), role, F.lit("\n"))
        closing = F.lit(CLOSE + "\n")
        marks = (F.when(before.isNull(), opening).when(turn.isNull(), closing)
                 .when(before == turn["role"], F.lit(NEXT)).otherwise(F.concat(closing, opening)))
        mark = _segment(marks, F.lit(False))
        return F.when(turn.isNull(), F.array(mark)).otherwise(
            F.array(mark, _segment(escape(turn["text"]), turn["role"] == learn_from)))

    # Each turn beside the role before it; the last role stands beside no turn and closes the text.
    roles = F.concat(F.array(F.lit(None).cast("string")), F.transform("_turns", lambda t: t["role"]))
    return sorted_turns.select("conv_id", F.flatten(F.zip_with("_turns", roles, merged)).alias("segments"))


def chat_text(segments: Column) -> Column:
    """The formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learn"]), lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text) in order."""
    def turns(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        start = F.length(role) + 2
        body = F.substring(block, start, F.length(block) - start + F.lit(1 - len(CLOSE + "\n")))
        name = unescape(F.replace(role, F.lit(LINE), F.lit("\n")))
        return F.transform(F.split(body, r"<\|im_next\|>"),
                           lambda text: F.struct(name.alias("role"), unescape(text).alias("text")))

    blocks = F.split(formatted, r"<\|im_start\|>")
    return F.flatten(F.transform(F.slice(blocks, 2, F.greatest(F.size(blocks) - 1, F.lit(0))), turns))


def chat_digests(chats: DataFrame) -> DataFrame:
    """Sizes and digests of formatted conversations, read from the formatted text and its mask.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn; ``loss_sha256``
    and ``loss_chars`` cover the text to learn from.
    """
    read = chats.select("conv_id", chat_text(F.col("segments")).alias("formatted"),
                        learned_text(F.col("segments")).alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (read.withColumn("turns", read_turns(F.col("formatted")))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
