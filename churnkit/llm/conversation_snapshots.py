"""Keep only the longest version of each logged conversation and write it as chat text.

Chat services log a conversation again after every turn, so a log holds many
beginnings of the same conversation. Each turn gets a fingerprint of the whole
conversation up to there. A conversation whose last fingerprint also occurs
before the last turn of another one is a beginning of it and goes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnkit.llm import tables

_PREFIX = ["first_half", "second_half", "position"]


def _filled(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit("")).alias(name)


def _text_hash(salt: int) -> Column:
    return F.xxhash64(F.lit(salt), _filled("text"))


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """Each turn with its position, the conversation's length and a 128-bit fingerprint up to there.

    The fingerprint combines one hash for each (position, role, text), so it
    can be kept up while the turns stream by in order. Texts are hashed where
    they are read and never shuffled.
    """
    turns = turns.select("conv_id", "turn", _filled("role"), *[_text_hash(salt).alias(f"text_{salt}") for salt in (1, 2)]).distinct()
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text_1", "text_2")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = turns.withColumn("position", F.row_number().over(in_order)).withColumn(
        "is_last", F.lead("position").over(in_order).isNull()
    )
    for name, salt in (("first_half", 1), ("second_half", 2)):
        own = F.xxhash64(F.lit(salt), "position", "role", f"text_{salt}")
        numbered = numbered.withColumn(name, F.bit_xor(own).over(so_far))
    return numbered


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """conv_id and n_turns of the conversations that no other one continues.

    Of equal conversations the one with the smallest conv_id stays. Popular
    beginnings are reduced to one row each before anything is joined.
    """
    prefixes = tables.stored(turn_prefixes(turns).select("conv_id", "is_last", *_PREFIX))
    whole = prefixes.filter("is_last").groupBy(*_PREFIX).agg(F.min("conv_id").alias("conv_id"))
    begun = prefixes.filter("NOT is_last").select(*_PREFIX).distinct()
    return whole.join(begun, _PREFIX, "left_anti").select("conv_id", F.col("position").cast("long").alias("n_turns"))


def _without_markers(text: Column) -> Column:
    """``text`` with a space in each marker it holds, so no turn can end itself and begin another."""
    return F.regexp_replace(text, r"<\|(?=im_(start|end)\|>)", "<| ")


def as_chat_text(turns: Column) -> Column:
    """Render an ordered array of (turn, role, text) with a marker line around each turn.

    Markers within a text or role are broken up, and a role stays on its line.
    """
    role = lambda t: F.translate(_without_markers(t["role"]), "\r\n", "  ")
    one = lambda t: F.concat(F.lit("<|im_start|>"), role(t), F.lit("\n"), _without_markers(t["text"]), F.lit("<|im_end|>\n"))
    return F.array_join(F.transform(turns, one), "")


def render_conversations(turns: DataFrame) -> DataFrame:
    """conv_id, n_turns and text of every maximal conversation.

    Turns are ordered by ``turn``, then role, then a hash of the text; repeated
    rows count once; a null role or text is empty. Rows without a conv_id
    belong to no conversation and are left out.
    """
    turns = turns.filter("conv_id IS NOT NULL")
    kept = tables.sent_if_small(tables.stored(maximal_conversations(turns)))
    turn = F.struct("turn", _filled("role"), _text_hash(1).alias("text_1"), _text_hash(2).alias("text_2"), _filled("text"))
    return (
        turns.join(kept, "conv_id")
        .groupBy("conv_id", "n_turns")
        .agg(as_chat_text(F.sort_array(F.collect_set(turn))).alias("text"))
    )


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``conversations`` table as training text, without logged beginnings."""
    return render_conversations(tables.conversations(spark, data_dir))
