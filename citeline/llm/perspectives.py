"""Chat formatting by perspective: every participant in turn is the assistant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """Render each dialogue once per participant, who speaks as the assistant.

    Reads conv_id, turn, role and text.  Participants are the distinct roles
    of a dialogue except ``system``, whose turns stay system turns in every
    rendering.  A null role is a participant of its own, rendered as ``unknown``.
    Marks of the chat format inside a text or a name get a space after their
    ``<``, so they cannot open or close a turn; names lose their line breaks.

    Returns one row per turn and participant of its dialogue: conv_id,
    assistant (the participant), turn, speaker (the turn's own role), rendered
    (the turn in chat markup; users carry their names) and the character span
    [mask_start, mask_end) of ``rendered`` that counts in training: content
    and end mark of the assistant's own turns, empty for all others.  The
    rendering of a dialogue is its rows in order of turn; it is never gathered
    into one row, so its length does not matter.  Null text is empty; repeated
    turns are all rendered; a dialogue of system turns only has no rendering.
    """
    def tame(text: Column) -> Column:
        return F.replace(text, F.lit("<|"), F.lit("< |"))

    named = turns.select("conv_id", "turn", F.col("role").alias("speaker"),
                         tame(F.coalesce("text", F.lit(""))).alias("content"))
    is_system = F.col("speaker").eqNullSafe("system")
    cast = (named.where(~is_system)
            .select(F.col("conv_id").alias("_conv"), F.col("speaker").alias("assistant")).distinct())
    views = named.join(cast, F.col("conv_id").eqNullSafe(F.col("_conv")))
    own = F.col("speaker").eqNullSafe(F.col("assistant"))
    name = F.translate(tame(F.coalesce("speaker", F.lit("unknown"))), "\r\n", "  ")
    header = F.concat(F.lit(OPEN), F.when(is_system, F.lit("system")).when(own, F.lit("assistant"))
                      .otherwise(F.concat(F.lit("user name="), name)), F.lit("\n"))
    body = F.concat("content", F.lit(CLOSE))
    start = F.length(header)
    return views.select(
        "conv_id", "assistant", "turn", "speaker", F.concat(header, body, F.lit("\n")).alias("rendered"),
        start.alias("mask_start"), F.when(own, start + F.length(body)).otherwise(start).alias("mask_end"))
