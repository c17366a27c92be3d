"""Conversations as training text with a loss mask, in Spark expressions only.

Template: ``<turn:ROLE>text</turn>`` and a newline for each run of turns of one role;
``<turn/>`` stands between the texts of one run. In texts, a backslash is put after the
``<`` of anything that looks like one of these marks (also one that has backslashes there
already), so marks are never found inside texts and every text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*/?turn)", "<$1")


def _escape_role(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit(">"), F.lit("%3E"))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("%3E"), F.lit(">")), F.lit("%25"), F.lit("%"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row for each ``conv_id``: the formatted ``text`` and its ``segments``.

    ``segments`` are the parts of ``text`` in order, each with ``loss``: whether a model is
    trained on it. That is so for the texts of assistant turns, not for marks. Turns go by
    ``turn``, null first, ties by role and text. Null roles and texts count as empty,
    repeated rows as turns of their own; rows without ``conv_id`` form one conversation.
    Other columns are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("_turns"))

    def segments(t: Column, i: Column) -> Column:
        role = lambda at: F.get("_turns", at)["role"]
        begins = (i == 0) | ~role(i - 1).eqNullSafe(t["role"])
        ends = ~role(i + 1).eqNullSafe(t["role"])
        part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(
            part(F.when(begins, F.concat(F.lit("<turn:"), _escape_role(t["role"]), F.lit(">"))).otherwise(F.lit("<turn/>")), F.lit(False)),
            part(escape(t["text"]), t["role"] == TRAINED_ROLE),
            part(F.when(ends, F.lit("</turn>\n")).otherwise(F.lit("")), F.lit(False)),
        )

    formatted = sorted_turns.select("conv_id", F.flatten(F.transform("_turns", segments)).alias("segments"))
    return formatted.select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("text"), "segments")


def read_turns(text: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    runs = F.filter(F.split(text, "</turn>\n"), lambda run: run != "")

    def turns(run: Column) -> Column:
        role = _unescape_role(F.regexp_extract(run, "^<turn:([^>]*)>", 1))
        texts = F.split(F.regexp_replace(run, "^<turn:[^>]*>", ""), "<turn/>")
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(runs, turns))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations, as counts and SHA-256 digests.

    ``turns_sha256`` covers role, newline, text and newline of every turn, ``loss_sha256``
    the text that is trained on.
    """
    read = formatted.select(
        "conv_id",
        read_turns(F.col("text")).alias("_turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "").alias("_loss"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
    return read.select(
        "conv_id",
        F.size("_turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("_loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("_loss"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
