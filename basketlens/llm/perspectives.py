"""Training dialogues from every participant's point of view.

For each participant of a conversation, the whole dialogue is rendered once with
that speaker as the assistant and all others as users with their names in front.
Only the assistant's words are marked for training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Speaker whose turns set the scene; rendered as such and never as the assistant.
SYSTEM = "system"


def _message(turn: Column, assistant: Column) -> tuple[Column, Column]:
    """What stands before the words to learn, and those words (empty for other speakers)."""
    speaker, text = turn["speaker"], turn["text"]
    own = speaker == assistant
    before = (F.when(own, F.lit("<|assistant|>\n"))
              .when(speaker == SYSTEM, F.concat(F.lit("<|system|>\n"), text, F.lit("<|end|>\n")))
              .otherwise(F.concat(F.lit("<|user|>\n"), speaker, F.lit(": "), text, F.lit("<|end|>\n"))))
    return before, F.when(own, F.concat(text, F.lit("<|end|>\n"))).otherwise("")


def speaker_perspectives(turns: DataFrame, conversation: str = "conv_id", order: str = "turn",
                         speaker: str = "role", text: str = "text") -> DataFrame:
    """Render each conversation once for every participant.

    Returns ``conversation``, ``assistant`` (the participant that speaks as the
    assistant), ``text`` and ``learned``, the start and stop (excluded)
    in characters of each stretch of ``text`` to train on. A dialogue is never cut. Turns with equal numbers follow
    each other by speaker, then text; repeated rows count once. A null speaker is
    called ``unknown``, a null text is empty, a null turn number comes first, and
    rows without a conversation are left out. Participants who say nothing have
    an empty ``learned``. Conversations of system turns alone have
    no participant and no rows. Other columns are ignored.
    """
    rows = turns.select(
        F.col(conversation).alias("conversation"), F.coalesce(F.col(order).cast("long"), F.lit(-1)).alias("turn"),
        F.coalesce(F.col(speaker).cast("string"), F.lit("unknown")).alias("speaker"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text")).where("conversation is not null").distinct()
    whole = (rows.groupBy("conversation")
             .agg(F.sort_array(F.collect_list(F.struct("turn", "speaker", "text"))).alias("turns")))
    speakers = rows.where(F.col("speaker") != SYSTEM).select("conversation", F.col("speaker").alias("assistant")).distinct()

    def step(state: Column, turn: Column) -> Column:
        before, own = _message(turn, F.col("assistant"))
        start = state["at"] + F.length(before)
        stop = start + F.length(own)
        span = F.array(F.struct(start.alias("start"), stop.alias("stop")))
        return F.struct(stop.alias("at"), F.when(F.length(own) > 0, F.concat(state["learned"], span))
                        .otherwise(state["learned"]).alias("learned"))

    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,stop:int>>").alias("learned"))
    return whole.join(speakers, "conversation").select(
        F.col("conversation").alias(conversation), "assistant",
        F.array_join(F.transform("turns", lambda t: F.concat(*_message(t, F.col("assistant")))), "").alias("text"),
        F.aggregate("turns", first, step, lambda s: s["learned"]).alias("learned"))


def perspectives_job(spark: SparkSession, folder: str) -> DataFrame:
    """All conversations from the point of view of each participant."""
    return speaker_perspectives(spark.read.parquet(f"{folder}/conversations.parquet"))
