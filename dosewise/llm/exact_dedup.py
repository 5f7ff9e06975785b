"""Exact deduplication: frequent texts are removed map-side, all others by a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewise.llm.common import ascii_lower
from dosewise.sources import pin


def frequent_digests(rows: DataFrame, support: float) -> DataFrame:
    """Digests that may be held by more than a share ``support`` of the rows; none of those is missing.

    They are counted as text, because ``freqItems`` takes every binary value for a new one.
    """
    found = rows.select(F.hex("digest").alias("digest")).stat.freqItems(["digest"], support)
    return found.select(F.explode(F.transform("digest_freqItems", F.unhex)).alias("digest"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", support: float = 0.001) -> DataFrame:
    """Says for each document which of its equal copies stays.

    Texts are equal if they are identical after lower-casing A-Z; null counts as empty. Of
    equal texts the row with the largest id stays. Returns one row per input row: the id,
    ``keep_id`` (the id that stays), ``group_size``, ``kept`` and ``digest`` (the SHA-256 of
    the normalised text, 32 bytes). Rows that repeat an id and its text are all kept or all
    dropped; an empty table gives an empty result.

    A text held by many rows would gather them in one task. So a Misra-Gries summary
    (``freqItems``: at most ``1 / support`` entries, none above that share of rows missing)
    first names the digests that may be frequent. Those are counted exactly, with map-side
    partial sums, and the few winners are broadcast to the rows that hold them. The other
    digests are grouped and joined by ordinary shuffles. Only digests are moved, never texts.
    """
    digest = F.unhex(F.sha2(ascii_lower(F.coalesce(F.col(text_col), F.lit(""))), 256))
    rows = pin(docs.select(F.col(id_col).alias("id"), digest.alias("digest")))

    frequent = frequent_digests(rows, support)
    group = [F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")]
    winners = pin(rows.join(F.broadcast(frequent), "digest", "left_semi").groupBy("digest").agg(*group))

    hot = rows.join(F.broadcast(winners), "digest")
    others = rows.join(F.broadcast(winners), "digest", "left_anti")
    rest = others.join(others.groupBy("digest").agg(*group), "digest")
    return hot.unionByName(rest).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest",
    )
