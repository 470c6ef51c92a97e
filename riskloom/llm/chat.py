"""Conversations as training text, with the parts to learn from marked.

A conversation becomes one string: its turns sorted, neighbouring turns of one
role merged into a block, and blocks joined by the template's marks. Control
strings inside texts are escaped, so the string can be read back exactly. All
of it is Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A block is OPEN role SAYS text (NEXT text)* CLOSE.
OPEN, SAYS, NEXT, CLOSE = "<|turn|>", "<|says|>", "<|next|>", "<|end|>\n"
#: Where control strings of this and other common templates begin.
CONTROL = r"(<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\]))"


def escape(text: Column) -> Column:
    """The text with a backslash within every control string; its own backslashes are doubled."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """(conv_id, formatted, loss_spans) for each conversation.

    ``turns`` has conv_id, turn, role and text; turns go by number, then role,
    then text. ``loss_spans`` are the texts of role ``learn_from`` as (start,
    length) in code points of ``formatted``. NULL roles and texts are empty;
    turns without number come first; rows without conv_id form a conversation;
    repeated rows are turns of their own.
    """
    told = turns.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                                            F.coalesce("text", F.lit("")).alias("text")).alias("turn"))
    sorted_turns = told.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def piece(turn: Column, i: Column) -> Column:
        same = lambda j: F.coalesce(F.get("turns", j)["role"] == turn["role"], F.lit(False))
        before = F.when(same(i - 1), NEXT).otherwise(F.concat(F.lit(OPEN), escape(turn["role"]), F.lit(SAYS)))
        return F.struct(before.alias("before"), escape(turn["text"]).alias("text"),
                        F.when(same(i + 1), "").otherwise(CLOSE).alias("after"), (turn["role"] == learn_from).alias("learn"))

    pieces = sorted_turns.select("conv_id", F.transform("turns", piece).alias("pieces"))
    no_spans = F.expr("cast(array() as array<struct<start:int,length:int>>)")

    def advance(state: Column, p: Column) -> Column:
        start, size = state["at"] + F.length(p["before"]), F.length(p["text"])
        span = F.array(F.struct(start.alias("start"), size.alias("length")))
        return F.struct((start + size + F.length(p["after"])).alias("at"),
                        F.when(p["learn"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return pieces.select(
        "conv_id", F.array_join(F.transform("pieces", lambda p: F.concat(p["before"], p["text"], p["after"])), "").alias("formatted"),
        F.aggregate("pieces", F.struct(F.lit(0).alias("at"), no_spans.alias("spans")), advance, lambda s: s["spans"]).alias("loss_spans"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """(conv_id, turns, loss_text, formatted_chars) from what :func:`format_conversations` returns.

    ``turns`` lists (role, text) as they were before merging; ``loss_text`` is
    all text under the loss spans.
    """
    quoted = lambda mark: rf"\Q{mark}\E"

    def block_turns(block: Column) -> Column:
        parts = F.split(F.substring(block, len(OPEN) + 1, 1 << 30), quoted(SAYS), -1)
        return F.transform(F.split(parts[1], quoted(NEXT), -1),
                           lambda text: F.struct(unescape(parts[0]).alias("role"), unescape(text).alias("text")))

    blocks = F.filter(F.split("formatted", quoted(CLOSE), -1), lambda block: block != "")
    learned = F.transform("loss_spans", lambda s: F.substring(F.col("formatted"), s["start"] + 1, s["length"]))
    return formatted.select("conv_id", F.flatten(F.transform(blocks, block_turns)).alias("turns"),
                            unescape(F.array_join(learned, "")).alias("loss_text"), F.length("formatted").alias("formatted_chars"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars), read back from the formatted text."""
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_conversations(formatted).select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("loss_text").cast("bigint").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("bigint"))
