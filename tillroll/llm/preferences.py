"""Preference pairs of conversations as a prompt and two masked completions.

The turns that a chosen and a rejected conversation begin with alike are rendered once, as
the prompt. What follows in each is its completion: a list of texts in order, each with a
flag that says whether a model is trained on it, as it is on what the assistant says.

A null conversation has no turns, and null roles or texts count as empty. Two equal
conversations share all their turns and leave empty completions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role: string, text: string>>"


def head(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def body(turn: Column) -> Column:
    return F.concat(turn["text"], F.lit("<|end|>\n"))


def turns(column: str) -> Column:
    """Turns without nulls."""
    text = lambda turn, name: F.coalesce(turn[name], F.lit("")).alias(name)
    return F.transform(F.coalesce(F.col(column).cast(TURNS), F.array().cast(TURNS)),
                       lambda turn: F.struct(text(turn, "role"), text(turn, "text")))


def completion(column: str) -> Column:
    rest = F.slice(column, F.col("n_shared") + 1, F.size(column))
    return F.flatten(F.transform(rest, lambda turn: F.array(
        F.struct(head(turn).alias("text"), F.lit(False).alias("train")),
        F.struct(body(turn).alias("text"), (turn["role"] == "assistant").alias("train")))))


def preference_examples(pairs: DataFrame, key: str = "pair_id") -> DataFrame:
    """key, n_shared (turns in the prompt), prompt, chosen and rejected, from arrays of turns of these names."""
    pairs = pairs.select(key, turns("chosen").alias("chosen"), turns("rejected").alias("rejected"))
    alike = F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b))
    differ = F.array_position(alike, F.lit(False))  # 0: nowhere
    pairs = pairs.withColumn("n_shared", F.when(differ == 0, F.size("chosen")).otherwise(differ - 1).cast("int"))
    shared = F.transform(F.slice("chosen", F.lit(1), F.col("n_shared")), lambda turn: F.concat(head(turn), body(turn)))
    return pairs.select(key, "n_shared", F.array_join(shared, "").alias("prompt"),
                        completion("chosen").alias("chosen"), completion("rejected").alias("rejected"))
