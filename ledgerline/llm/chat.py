"""Chat formatting by perspective rotation, in DataFrame functions alone.

Every participant of a conversation becomes the assistant of a training example of their own: their
turns are rendered as the assistant's and trained on, those of all others as turns of named users.
System turns stay as they are and belong to no participant.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def _without_markers(text: Column) -> Column:
    return F.regexp_replace(text, r"<\|im_(start|end)\|>", "<im_$1>")


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """(conv_id, perspective, n_turns, text, mask) for turns (conv_id, turn, role, text).

    `role` names the speaker. `mask` lists the character spans to train on: the speaker's words with
    the end mark. Turns come in order of `turn`, ties by role and text; a row that repeats counts
    once. A null text is an empty message, a null role a user without a name, which has no perspective. A null
    turn comes before all others. A conversation without participants gives one example with a null perspective
    and nothing to train on. Markers inside a text or a name are broken up, and a name stays on its line, so that
    no message can open another.
    """
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", _without_markers(F.coalesce("text", F.lit(""))).alias("body")).distinct()
    speakers = turns.where("role <> 'system'").select(F.col("conv_id").alias("_conv"), F.col("role").alias("perspective")).distinct()
    seen = turns.join(speakers, turns["conv_id"].eqNullSafe(F.col("_conv")), "left").drop("_conv")
    own = F.coalesce(F.col("role") == F.col("perspective"), F.lit(False))
    name = F.concat(F.lit(" name="), F.regexp_replace(_without_markers(F.col("role")), r"\s+", " "))
    header = F.when(own, "assistant").when(F.col("role") == "system", "system").otherwise(F.concat(F.lit("user"), F.coalesce(name, F.lit(""))))
    told = seen.select("*", own.alias("own"), F.concat(F.lit(OPEN), header, F.lit("\n")).alias("header")).withColumn("message", F.concat("header", "body", F.lit(CLOSE)))
    # Running lengths tell where each message lies in the text, however long the conversation is.
    so_far = Window.partitionBy("conv_id", "perspective").orderBy("turn", "role", "body").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = told.withColumn("end", F.sum(F.length("message")).over(so_far).cast("int"))
    start = (F.col("end") - F.length("message") + F.length("header")).alias("start")
    examples = placed.groupBy("conv_id", "perspective").agg(
        F.array_sort(F.collect_list(F.struct("end", "message"))).alias("messages"), F.array_sort(F.collect_list(F.when(F.col("own"), F.struct(start, "end")))).alias("mask")
    )
    return examples.select("conv_id", "perspective", F.size("messages").alias("n_turns"), F.array_join("messages.message", "").alias("text"), "mask")


def chat_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Training examples from every participant's perspective, for all conversations."""
    return rotate_perspectives(spark.read.parquet(f"{sf_dir}/conversations.parquet"))
