"""Training examples from pairs of conversations of which one is preferred.

The turns that both conversations share from the start are rendered once,
as the prompt.  What follows is rendered for each, with the spans of the
assistant's words, on which alone a model is trained.  All steps are
DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kibble.llm.tables import spread_join

#: Turns in one row of the result; a longer conversation continues in rows of its own.
TURNS = 128
SPANS = "array<struct<start:int,stop:int>>"


def rendered(turns: Column) -> Column:
    """(text, trained) of turns with a role and a text: each ``<|role|>``, line end, text, ``<|end|>``, line end."""

    def step(done: Column, turn: Column) -> Column:
        head = F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))
        said = F.concat(turn["text"], F.lit("<|end|>"))
        start = F.length(done["text"]) + F.length(head)
        span = F.array(F.struct(start.alias("start"), (start + F.length(said)).alias("stop")))
        trained = F.when(turn["role"] == "assistant", F.concat(done["trained"], span)).otherwise(done["trained"])
        return F.struct(F.concat(done["text"], head, said, F.lit("\n")).alias("text"), trained.alias("trained"))

    return F.aggregate(turns, F.struct(F.lit("").alias("text"), F.array().cast(SPANS).alias("trained")), step)


def preference_examples(
    chosen: DataFrame, rejected: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """(conv_id, part, prompt, chosen, chosen_spans, rejected, rejected_spans) of each pair.

    Both tables have a row for each turn; conversations with the same id are
    a pair.  Spans are code points of the completion next to them, end
    exclusive, and cover the assistant's texts and their end marks.  A pair
    of equal conversations has a prompt and empty completions; one that
    lacks a side has an empty prompt and one completion.  ``part`` counts
    rows of TURNS turns each, from 0 in most conversations;
    ``with_whole_prompts`` joins their prompts.  A turn that is
    stored twice counts once, turns with the same number are sorted by role
    and text, null roles count as "user" and null texts as empty.
    """

    def side(df: DataFrame, name: str) -> DataFrame:
        said = (F.coalesce(F.col(role), F.lit("user")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
        key = F.struct(F.col(conv_id).alias("conv_id")).alias("key")
        return df.select(key, F.coalesce(F.col(turn), F.lit(0)).cast("long").alias("turn"), *said, F.lit(name).alias("side"))

    turns = side(chosen, "chosen").union(side(rejected, "rejected"))
    says = lambda name: F.sort_array(F.collect_set(F.when(F.col("side") == name, F.xxhash64("role", "text"))))
    differs = turns.groupBy("key", "turn").agg((says("chosen") != says("rejected")).alias("differs"))
    fork = differs.groupBy("key").agg(F.min(F.when(F.col("differs"), F.col("turn"))).alias("fork"))
    rows = spread_join(turns, fork, ["key"])
    shared = F.col("fork").isNull() | (F.col("turn") < F.col("fork"))
    rows = rows.where(~shared | (F.col("side") == "chosen")).withColumn("side", F.when(shared, "prompt").otherwise(F.col("side")))
    said = F.sort_array(F.collect_set(F.struct("turn", "role", "text", "side"))).alias("said")
    parts = rows.groupBy("key", F.floor(F.col("turn") / TURNS).alias("part")).agg(said)
    of = lambda name: rendered(F.filter("said", lambda t: t["side"] == name)).alias(name)
    return parts.select("key.conv_id", "part", of("prompt"), of("chosen"), of("rejected")).select(
        "conv_id",
        "part",
        F.col("prompt.text").alias("prompt"),
        F.col("chosen.text").alias("chosen"),
        F.col("chosen.trained").alias("chosen_spans"),
        F.col("rejected.text").alias("rejected"),
        F.col("rejected.trained").alias("rejected_spans"),
    )


def with_whole_prompts(examples: DataFrame) -> DataFrame:
    """The rows of ``preference_examples`` that have a completion, each with the prompts of all its conversation's parts in order.

    A pair of equal conversations keeps its first row, with the whole prompt.
    """
    parts = F.array_sort(F.collect_list(F.when(F.col("prompt") != "", F.struct("part", "prompt"))))
    completed = (F.col("chosen") != "") | (F.col("rejected") != "")
    whole = F.array_join(F.transform(parts, lambda p: p["prompt"]), "")
    wholes = examples.groupBy(F.struct("conv_id").alias("key")).agg(whole.alias("whole"), F.max(completed).alias("differs"), F.min("part").alias("first"))
    rows = examples.withColumn("key", F.struct("conv_id")).join(wholes, "key")
    rows = rows.where(completed | (~F.col("differs") & (F.col("part") == F.col("first"))))
    return rows.withColumn("prompt", F.col("whole")).select(examples.columns)
