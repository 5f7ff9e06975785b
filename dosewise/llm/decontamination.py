"""Benchmark decontamination: word windows of benchmark items found in training texts."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosewise.llm.common import ascii_lower, small_enough
from dosewise.sources import pin

# Between words: ASCII other than letters and digits. Every other character is part of one.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Benchmark windows whose anchors are compiled into the scan as a set; more go into a bit filter.
ANCHOR_LIMIT = 20_000
# Greatest size of that filter: 2 MB, whatever the benchmark's size.
FILTER_BITS = 1 << 24


def _word_hashes(text: Column) -> Column:
    words = F.filter(F.split(ascii_lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), lambda word: word != "")
    return F.transform(words, lambda word: F.xxhash64(word))


def _anchor(words: Column, at: Column, length: int) -> Column:
    """A cheap hash of a window: its first, middle and last word."""
    return F.xxhash64(F.get(words, at), F.get(words, at + length // 2), F.get(words, at + (length - 1)))


def _windows(words: Column, length: int, known: Callable[[Column], Column] | None = None) -> Column:
    """Start, length and hashes of each run of ``length`` words, or of those whose anchor may be ``known``."""
    starts = F.sequence(F.lit(0), F.size(words) - length)
    if known is not None:
        starts = F.filter(starts, lambda i: known(_anchor(words, i, length)))
    window = lambda i: F.struct(
        i.alias("at"), F.lit(length).alias("length"), _anchor(words, i, length).alias("anchor"),
        F.xxhash64(F.slice(words, i + 1, F.lit(length))).alias("key"))
    return F.when(F.size(words) >= length, F.transform(starts, window)).otherwise(F.array())


def _anchor_filter(table: DataFrame) -> Callable[[Column], Column]:
    """A test of anchors against a constant array with a bit set for each known one, in groups of 32.

    With 128 bits for each window, fewer than one unknown window in 100 passes. If ``FILTER_BITS`` doesn't
    allow for that many, more pass; the lookup that follows sorts them out.
    """
    bits = min(FILTER_BITS, 1 << max(10, (128 * table.count()).bit_length()))
    bit = F.col("anchor").bitwiseAND(F.lit(bits - 1))
    groups = table.groupBy(F.shiftright(bit, 5).alias("at")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(F.lit(31)).cast("int"))).alias("held"))
    held = [0] * (bits // 32)
    for row in groups.collect():  # at most bits / 32 rows
        held[row["at"]] = row["held"]
    known = F.from_json(F.lit(json.dumps(held)), "array<bigint>")  # Spark folds it into one constant

    def passes(anchor: Column) -> Column:
        at = anchor.bitwiseAND(F.lit(bits - 1))
        return F.getbit(F.get(known, F.shiftright(at, 5).cast("int")), at.bitwiseAND(F.lit(31)).cast("int")) == 1

    return passes


def benchmark_hits(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", width: int = 13, one_in: int = 20,
) -> DataFrame:
    """Finds benchmark text in documents.

    Words are runs of ASCII letters and digits (A-Z lower-cased) and of all characters
    beyond ASCII. A window is ``width`` consecutive words of an item, or the whole item if it
    has fewer; items without words have none. A document word inside any occurrence of a
    window is hit. Returns one row per document: the id, ``n_words``, ``hits`` (start and
    length of each occurrence, in words), ``n_hit``, ``items`` (ids of the items found, as
    sorted strings) and ``contaminated`` (at least one word in ``one_in`` is hit). A null
    text has no words; without benchmark items nothing is hit.

    Windows are looked up by a hash of all their words in a broadcast table, and a match
    counts only if a separate hash of three of them agrees. That second hash also is the
    first test: windows with an unknown one are passed over inside the scan (nearly all of them if the benchmark is large). No document is
    shuffled before the lookup. A benchmark too large to broadcast is joined by a shuffle.
    """
    item_words = items.select(F.col(item_col).cast("string").alias("item"), _word_hashes(F.col(item_text_col)).alias("words"))
    item_words = pin(item_words.where(F.size("words") > 0))
    length = F.least(F.size("words"), F.lit(width))
    lengths = sorted(r["n"] for r in item_words.select(length.alias("n")).distinct().collect())  # at most `width` values
    # Every document carries one marker that always matches, so those without a hit stay.
    table = items.sparkSession.range(1).select(
        F.lit(0).alias("length"), F.lit(0).cast("long").alias("anchor"), F.lit(0).cast("long").alias("key"),
        F.array().cast("array<string>").alias("items"))
    for n in lengths:
        found = item_words.where(length == n).select("item", F.explode(_windows(F.col("words"), n)).alias("w"))
        table = table.unionByName(found.groupBy("w.length", "w.anchor", "w.key").agg(F.collect_set("item").alias("items")))
    table = pin(table)
    if table.count() <= ANCHOR_LIMIT:
        rows = table.select("length", "anchor").distinct().collect()
        anchors = {n: [r["anchor"] for r in rows if r["length"] == n] for n in lengths}
        known = {n: (lambda anchor, held=anchors[n]: anchor.isin(held)) for n in lengths}
    else:
        known = dict.fromkeys(lengths, _anchor_filter(table))

    words = docs.select(F.col(id_col).alias("id"), _word_hashes(F.col(text_col)).alias("words"))
    marker = F.array(F.struct(
        F.lit(-1).alias("at"), F.lit(0).alias("length"), F.lit(0).cast("long").alias("anchor"), F.lit(0).cast("long").alias("key")))
    windows = F.concat(marker, *[_windows(F.col("words"), n, known[n]) for n in lengths])
    found = words.select("id", F.size("words").alias("n_words"), F.explode(windows).alias("w"))
    table = small_enough(table.select(F.col("key").alias("_key"), F.col("anchor").alias("_anchor"), "items"))
    hits = found.join(table, (F.col("w.key") == F.col("_key")) & (F.col("w.anchor") == F.col("_anchor")))
    covered = F.flatten(F.transform("hits", lambda h: F.sequence(h["at"], h["at"] + h["length"] - 1)))
    return (
        hits.groupBy("id", "n_words").agg(
            F.collect_list(F.when(F.col("w.length") > 0, F.struct("w.at", "w.length"))).alias("hits"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
        .withColumn("n_hit", F.size(F.array_distinct(covered)))
        .select(
            F.col("id").alias(id_col), F.col("n_words").cast("long").alias("n_words"), "hits", F.col("n_hit").cast("long").alias("n_hit"), "items",
            ((F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words"))).alias("contaminated"))
    )
