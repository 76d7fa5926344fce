"""Render multi-party dialogues once per participant, with that participant as the assistant.

A dialogue with n speakers gives n training examples.  In each one the chosen
speaker's turns are written as ``assistant``, everybody else's as a named
``user``, and only the chosen speaker's words and end marker carry loss.

Long dialogues are rendered in consecutive parts of ``turns_per_part`` turn
numbers, so that one huge dialogue is spread over many tasks; the parts'
texts, joined in order, are the whole dialogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "<|im_start|>"
END = "<|im_end|>"


def _plain(text: Column) -> Column:
    """Text in which no marker can be mistaken for a real one."""
    return F.replace(text, F.lit("<|"), F.lit("< |"))


def chat_perspectives(turns: DataFrame, context_roles: tuple[str, ...] = ("system",),
                      turns_per_part: int = 256) -> DataFrame:
    """(conv_id, speaker, part, n_turns, text, mask) for every speaker of every dialogue.

    ``turns`` has conv_id, turn, role (the speaker's name) and text; other
    columns are ignored.  ``mask`` lists runs of characters that cover ``text``
    in order, each with whether it carries loss.

    - Roles in ``context_roles`` are written as they are and get no rendering of their own.
    - Rows without a conv_id belong to no dialogue and are left out.
    - A missing role is the speaker ``unknown``; a missing text is empty; a missing turn number comes first.
    - Rows equal in all four columns count once; different rows with one turn number are ordered by speaker, then text.
    - Speaker names keep letters, digits, ``_``, ``-`` and ``.``; anything else becomes ``_``.
    """
    said = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(-1)).cast("long").alias("part"),
        F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    parts = said.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_set(F.struct("turn", "role", "text"))).alias("said"))
    speakers = (said.where(~F.col("role").isin(*context_roles))
                .select("conv_id", F.col("role").alias("speaker")).distinct())

    def piece(row: Column) -> Column:
        own = row["role"] == F.col("speaker")
        name = F.regexp_replace(row["role"], r"[^\p{L}\p{N}_.\-]", "_")
        head = (F.when(own, F.lit("assistant"))
                .when(row["role"].isin(*context_roles), name)
                .otherwise(F.concat(F.lit("user name="), name)))
        return F.struct(F.concat(F.lit(START), head, F.lit("\n")).alias("head"),
                        F.concat(_plain(row["text"]), F.lit(END)).alias("body"), own.alias("own"))

    pieces = F.transform("said", piece)
    runs = F.flatten(F.transform("pieces", lambda p: F.array(
        F.struct(F.length(p["head"]).alias("n_chars"), F.lit(False).alias("loss")),
        F.struct(F.length(p["body"]).alias("n_chars"), p["own"].alias("loss")),
        F.struct(F.lit(1).alias("n_chars"), F.lit(False).alias("loss")))))
    text = F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit("\n"))), "")
    return (parts.join(speakers, "conv_id").withColumn("pieces", pieces)
            .select("conv_id", "speaker", "part", F.size("pieces").alias("n_turns"),
                    text.alias("text"), runs.alias("mask")))
