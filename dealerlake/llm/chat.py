"""Formatting conversations as training texts, with a mask of what the model learns to say.

A conversation becomes one string: ``<|turn|>`` role ``<|text|>`` text ``<|end|>`` for each turn.
Neighbouring rows of one role share a turn, their texts separated by ``<|next|>``. Inside roles and
texts a backslash after ``<`` keeps anything that looks like such a mark apart from the real ones.
Everything is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealerlake.llm.columns import let

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"


def escape(text: Column) -> Column:
    """``<|`` becomes ``<\\|``; one that has backslashes already gets one more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _merged(turns: Column) -> Column:
    """Sorted rows as an array of ``role`` and ``texts``, one for neighbours of the same role."""
    def role(place: Column) -> Column:
        return F.get(turns, place)["role"]

    starts = F.filter(F.sequence(F.lit(0), F.size(turns) - 1),
                      lambda i: (i == 0) | (role(i) != role(i - 1)))
    return let(starts, lambda at: F.transform(at, lambda start, i: F.struct(
        role(start).alias("role"),
        F.transform(F.slice(turns, start + 1,
                            F.coalesce(F.get(at, i + 1), F.size(turns)) - start),
                    lambda t: t["text"]).alias("texts"))))


def format_conversations(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text",
                         learned_role: str = "assistant") -> DataFrame:
    """``id_col``, ``formatted`` and ``learned`` for each conversation.

    ``learned`` has ``start`` (from 1) and ``length`` of each text of ``learned_role`` in the
    formatted string, without marks. Rows are taken by turn (null first), those of one turn by role
    and text. Null roles and texts are empty, repeated rows are kept, rows with a null id form one
    conversation. Other columns are not read.
    """
    empty = F.lit("")
    turns = F.sort_array(F.collect_list(F.struct(
        F.col(turn_col).alias("turn"), escape(F.coalesce(role_col, empty)).alias("role"),
        escape(F.coalesce(text_col, empty)).alias("text"))))
    merged = rows.groupBy(id_col).agg(turns.alias("turns")).select(
        id_col, let(F.col("turns"), _merged).alias("turns"))
    # Each text with what stands before it; ends of turns open the next piece.
    pieces = F.flatten(F.transform("turns", lambda t: F.transform(t["texts"], lambda text, i: (
        F.struct(F.when(i == 0, F.concat(F.lit(TURN), t["role"], F.lit(TEXT)))
                 .otherwise(NEXT).alias("before"), text.alias("text"),
                 F.when(i == F.size(t["texts"]) - 1, END).otherwise("").alias("after"),
                 (t["role"] == learned_role).alias("learned"))))))
    start = F.struct(F.lit(1).alias("at"),
                     F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def step(done: Column, piece: Column) -> Column:
        at, length = done["at"] + F.length(piece["before"]), F.length(piece["text"])
        span = F.array(F.struct(at.alias("start"), length.alias("length")))
        return F.struct((at + length + F.length(piece["after"])).alias("at"),
                        F.when(piece["learned"], F.concat(done["spans"], span))
                        .otherwise(done["spans"]).alias("spans"))

    return merged.select(id_col, pieces.alias("pieces")).select(
        id_col, F.array_join(F.transform("pieces", lambda p: F.concat(
            p["before"], p["text"], p["after"])), "").alias("formatted"),
        F.aggregate("pieces", start, step, lambda done: done["spans"]).alias("learned"))


def read_turns(formatted: Column) -> Column:
    """The rows of a formatted conversation again: an array of ``role`` and ``text``."""
    def rows(turn: Column) -> Column:
        parts = F.split(turn, r"<\|text\|>|<\|next\|>|<\|end\|>", -1)
        return let(parts, lambda p: F.transform(
            F.slice(p, 2, F.size(p) - 2),
            lambda text: F.struct(unescape(F.get(p, F.lit(0))).alias("role"),
                                  unescape(text).alias("text"))))

    turns = F.split(formatted, r"<\|turn\|>", -1)
    return F.flatten(let(turns, lambda t: F.transform(F.slice(t, 2, F.size(t)), rows)))


def learned_texts(formatted: Column, learned: Column) -> Column:
    """The texts under the mask, as they were before formatting."""
    return F.transform(learned, lambda s: unescape(
        F.substring(formatted, s["start"], s["length"])))
