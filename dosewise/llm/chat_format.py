"""Preference formatting: one prompt and two masked completions from a pair of conversations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _render(turns: Column, template: str) -> Column:
    before, between, after = (F.lit(part) for part in template.split("{}"))
    return F.transform(turns, lambda t: F.concat(before, F.coalesce(t["role"], F.lit("")), between, F.coalesce(t["text"], F.lit("")), after))


def _spans(turns: Column, pieces: Column, template: str, learned: str) -> Column:
    """Start and length, in characters, of the learned role's texts within the joined pieces."""
    before, between, after = template.split("{}")
    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def step(held: Column, pair: Column) -> Column:
        turn, size = pair["turn"], F.length(pair["piece"])
        length = F.length(F.coalesce(turn["text"], F.lit("")))
        start = held["at"] + size - length - len(after)
        own = F.when(turn["role"] == learned, F.array(F.struct(start.alias("start"), length.alias("length")))).otherwise(F.array())
        return F.struct((held["at"] + size).alias("at"), F.concat(held["spans"], own).alias("spans"))

    return F.aggregate(F.arrays_zip(turns.alias("turn"), pieces.alias("piece")), first, step, lambda held: held["spans"])


def preference_pairs(
    turns: DataFrame, template: str = "<|{}|>\n{}\n", learned_role: str = "assistant"
) -> DataFrame:
    """Formats chosen and rejected conversations for preference training.

    ``turns`` has the columns ``pair_id``, ``side`` (``chosen`` or ``rejected``), ``turn`` (its
    order), ``role`` and ``text``. The longest run of first turns that both sides share, role
    and text, is rendered once as ``prompt``. What follows on each side is a completion.
    Its mask lists the character spans to learn from: the texts of ``learned_role``.

    Returns one row per pair: ``pair_id``, ``n_shared`` turns, ``prompt``, ``chosen``,
    ``chosen_mask``, ``rejected`` and ``rejected_mask``. A missing side, and a side that adds
    nothing to the prompt, has an empty completion. Null roles and texts count as empty; turns
    of equal order are sorted by role and text, and repeated rows stay repeated turns.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    side = lambda name: F.array_sort(F.collect_list(F.when(F.col("side") == name, turn)))
    pairs = turns.groupBy("pair_id").agg(side("chosen").alias("a"), side("rejected").alias("b"))
    differs = F.transform(F.arrays_zip("a", "b"), lambda p: ~(p["a"]["role"].eqNullSafe(p["b"]["role"]) & p["a"]["text"].eqNullSafe(p["b"]["text"])))
    first = F.array_position(differs, True).cast("int")
    pairs = pairs.withColumn("n_shared", F.when(first > 0, first - 1).otherwise(F.size("a")))
    rest = lambda c: F.slice(c, F.col("n_shared") + 1, F.size(c))
    pairs = pairs.select(
        "pair_id", "n_shared", F.array_join(_render(F.slice("a", F.lit(1), F.col("n_shared")), template), "").alias("prompt"),
        rest("a").alias("a"), rest("b").alias("b"))
    pairs = pairs.withColumns({"pa": _render(F.col("a"), template), "pb": _render(F.col("b"), template)})
    return pairs.select(
        "pair_id", "n_shared", "prompt",
        F.array_join("pa", "").alias("chosen"), _spans(F.col("a"), F.col("pa"), template, learned_role).alias("chosen_mask"),
        F.array_join("pb", "").alias("rejected"), _spans(F.col("b"), F.col("pb"), template, learned_role).alias("rejected_mask"))
