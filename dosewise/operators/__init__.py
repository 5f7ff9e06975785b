"""Reusable DataFrame operators built from Spark's own joins, aggregates and windows.

Each operator is written so that a hot key (one batch, station or patient holding a
large share of rows) is pre-aggregated before any shuffle on that key, instead of being
gathered whole into one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Cols = Sequence[str]

# Hashes of keys sent to all tasks at most; each takes some 50 bytes there.
SENT_HASHES = 8_000_000
# Values counted in one task; each takes some 200 bytes there.
COUNTED_VALUES = 500_000


def repeated_values(values: DataFrame) -> DataFrame:
    """The values of a frame with one column that several of its rows hold, once each.

    Meant for keys and hashes that are mostly unique. Counts made before the shuffle would then merge
    nothing, but fill memory and spill once a scan's tasks are large. So values are dealt out first, in
    parts whose number follows the rows, and only counted there.
    """
    [name] = values.columns
    parts = values.count() // COUNTED_VALUES + 1
    counts = values.repartition(parts, name).groupBy(name).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") > 1).select(name)


def split_by_hash(df: DataFrame, hashed: Column, hashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose hash is among ``hashes``, and all others.

    ``hashes`` is a stored table with one column. Up to ``SENT_HASHES`` of them are sent to the rows,
    which then aren't shuffled; more are joined by a shuffle. Different keys may share a hash, so only
    the second part is certain: none of its keys was asked for.
    """
    held = F.broadcast(hashes) if hashes.count() <= SENT_HASHES else hashes
    same = hashed == F.col(hashes.columns[0])
    return df.join(held, same, "left_semi"), df.join(held, same, "left_anti")


def latest_per_key(df: DataFrame, key: Cols, order: str) -> DataFrame:
    """Rows whose ``order`` value equals the maximum of their key; ties all survive.

    The maximum is a partial (map-side) aggregate, and the join back is an equi-join
    on ``key + [order]``, so a key with many rows is spread over its distinct values.
    Rows with a null ``order`` never qualify; rows with a null in their key form a group.
    """
    both = [*key, order]
    latest = df.where(F.col(order).isNotNull()).groupBy(*key).agg(F.max(order).alias(order))
    latest = latest.select(*[F.col(c).alias(f"_latest_{c}") for c in both])
    same = reduce(and_, (df[c].eqNullSafe(latest[f"_latest_{c}"]) for c in both))
    return df.join(latest, same, "left_semi")


def top_k_per_group(df: DataFrame, group: Cols, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1.

    Spark plans ``row_number() <= k`` as a ``WindowGroupLimit``, which keeps only the
    top ``k`` per group inside each map task before the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def first_per_key(df: DataFrame, key: Cols, order: Sequence[Column]) -> DataFrame:
    """One row per key: the first in ``order`` (ties broken by whatever ``order`` leaves).

    Planned as a per-group limit of one, so each map task keeps a single row per key
    before the shuffle; a key holding many rows never reaches one task whole.
    """
    return top_k_per_group(df, key, order, 1, "_first").drop("_first")


def running_total(df: DataFrame, order: str, value: str, out: str = "total") -> DataFrame:
    """Adds the running sum of ``value`` in ``order`` order.

    Intended for series that are already aggregated to one row per date: the window has
    no partition key, so its input must stay small (one row per campaign day).
    """
    w = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.sum(value).over(w))


def running_count(df: DataFrame, date_col: str, out: str = "total") -> DataFrame:
    """Counts rows per date, then accumulates in date order; dates with no rows are absent."""
    daily = df.groupBy(date_col).agg(F.count(F.lit(1)).alias("_n"))
    return running_total(daily, date_col, "_n", out).drop("_n")


def share_of_group(df: DataFrame, group: Cols, category: Cols, out: str = "percent") -> DataFrame:
    """Row count per (group, category) as a percentage of the group's row count."""
    counts = df.groupBy(*group, *category).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*group)
    return counts.withColumn(out, F.col("_n") * F.lit(100.0) / F.sum("_n").over(w)).drop("_n")


def ordered_pairs(df: DataFrame, key: str, order: str, carry: Cols = ()) -> DataFrame:
    """Pairs each event with every later event of the same key (``order`` strictly greater).

    Returns columns key, ``order``1, carry1..., ``order``2, carry2... . Inputs should be
    reduced to distinct (key, order, carry) first, which bounds the pairs per key by the
    number of distinct values rather than by repeated rows.
    """
    left = df.select(key, *[F.col(c).alias(f"{c}1") for c in [order, *carry]])
    right = df.select(F.col(key).alias("_k2"), *[F.col(c).alias(f"{c}2") for c in [order, *carry]])
    joined = left.join(right, (F.col(key) == F.col("_k2")) & (F.col(f"{order}1") < F.col(f"{order}2")), "inner")
    return joined.drop("_k2")


def unique_attribute(df: DataFrame, key: str, attribute: str) -> DataFrame:
    """One row per key whose rows agree on one non-null ``attribute`` value.

    Keys with a null value or with two different values are left out.
    """
    agg = df.groupBy(key).agg(
        F.count_if(F.col(attribute).isNull()).alias("_nulls"),
        F.min(attribute).alias("_lo"),
        F.max(attribute).alias("_hi"),
    )
    return agg.where((F.col("_nulls") == 0) & (F.col("_lo") == F.col("_hi"))).select(
        key, F.col("_lo").alias(attribute)
    )


def as_of_latest(
    events: DataFrame, anchors: DataFrame, key: str, event_date: str, anchor_date: str, out: str
) -> DataFrame:
    """For each anchor row, the latest ``event_date`` of its key on or before ``anchor_date``.

    An as-of join done as one sorted pass per key: events and anchors are unioned and a
    running ``last(..., ignorenulls)`` carries the latest event date forward, so no pairs
    of rows are formed. Events sort before anchors on the same date.
    """
    ev = events.select(key, F.col(event_date).alias("_d"), F.lit(0).alias("_kind"), F.col(event_date).alias("_ev"))
    cols = [c for c in anchors.columns]
    an = anchors.select(key, F.col(anchor_date).alias("_d"), F.lit(1).alias("_kind"), F.lit(None).cast("date").alias("_ev"), F.struct(*cols).alias("_row"))
    ev = ev.withColumn("_row", F.lit(None).cast(an.schema["_row"].dataType))
    w = Window.partitionBy(key).orderBy("_d", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = ev.unionByName(an).withColumn(out, F.last("_ev", ignorenulls=True).over(w))
    return merged.where(F.col("_kind") == 1).select("_row.*", out)
