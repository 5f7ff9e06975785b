"""Reusable operators against brute-force answers on small inputs, odd rows included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from dosewise.operators import (
    as_of_latest, latest_per_key, ordered_pairs, running_count, share_of_group, top_k_per_group, unique_attribute,
)
from dosewise.sources import with_row_index


def test_latest_per_key_keeps_ties_and_skips_nulls(spark):
    df = spark.createDataFrame(
        [("a", 1, "x"), ("a", 3, "y"), ("a", 3, "z"), ("b", None, "w"), ("c", 2, "v")], "k string, o int, v string"
    )
    got = sorted(tuple(r) for r in latest_per_key(df, ["k"], "o").select("k", "o", "v").collect())
    assert got == [("a", 3, "y"), ("a", 3, "z"), ("c", 2, "v")]


def test_top_k_per_group(spark):
    df = spark.createDataFrame([("g", i, f"s{i % 4}") for i in range(10)] + [("h", 1, "a")], "g string, n int, s string")
    top = top_k_per_group(df, ["g"], [F.col("n").desc(), F.col("s")], 3)
    assert sorted((r["g"], r["rank"], r["n"]) for r in top.collect()) == [
        ("g", 1, 9), ("g", 2, 8), ("g", 3, 7), ("h", 1, 1)]


def test_running_count(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, d),) for d in (3, 1, 3, 2, 3)], "d date")
    assert [(r["d"].day, r["total"]) for r in running_count(df, "d").orderBy("d").collect()] == [(1, 1), (2, 2), (3, 5)]


def test_share_of_group(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), ("b", 2)], "g string, c int")
    got = {(r["g"], r["c"]): round(r["percent"], 6) for r in share_of_group(df, ["g"], ["c"]).collect()}
    assert got == {("a", 1): 66.666667, ("a", 2): 33.333333, ("b", 2): 100.0}


def test_ordered_pairs(spark):
    df = spark.createDataFrame([("p", 1, "x"), ("p", 2, "y"), ("p", 2, "z"), ("q", 5, "w")], "k string, d int, t string")
    got = sorted(tuple(r) for r in ordered_pairs(df, "k", "d", ["t"]).collect())
    assert got == [("p", 1, "x", 2, "y"), ("p", 1, "x", 2, "z")]


def test_unique_attribute(spark):
    df = spark.createDataFrame([("a", "F"), ("a", "F"), ("b", "F"), ("b", "M"), ("c", None), ("d", "M")], "k string, g string")
    assert sorted(tuple(r) for r in unique_attribute(df, "k", "g").collect()) == [("a", "F"), ("d", "M")]


def test_as_of_latest_matches_brute_force(spark):
    events = [("p", dt.date(2021, 1, d)) for d in (2, 5, 9)] + [("q", dt.date(2021, 1, 4))]
    anchors = [("p", dt.date(2021, 1, d), f"a{d}") for d in (1, 2, 6, 30)] + [("q", dt.date(2021, 1, 3), "b"), ("r", dt.date(2021, 1, 3), "c")]
    ev = spark.createDataFrame(events, "k string, e date")
    an = spark.createDataFrame(anchors, "k string, at date, tag string")
    got = {r["tag"]: r["latest"] for r in as_of_latest(ev, an, "k", "e", "at", "latest").collect()}
    expect = {tag: max((e for k2, e in events if k2 == k and e <= at), default=None) for k, at, tag in anchors}
    assert got == expect


def test_with_row_index_is_dense(spark):
    df = spark.range(0, 1000, 1, 7).withColumn("x", F.col("id") % 13).repartition(5)
    idx = sorted(r["index"] for r in with_row_index(df).collect())
    assert idx == list(range(1000))


def test_with_row_index_in_order_with_a_hot_value(spark):
    data = [(i % 7, f"r{i}") for i in range(300)] + [(3, "hot")] * 400 + [(None, "n")]
    df = spark.createDataFrame(data, "k int, v string").repartition(5)
    got = with_row_index(df, order_by=["k"]).collect()
    assert sorted(r["index"] for r in got) == list(range(len(data)))
    by_index = [r["k"] for r in sorted(got, key=lambda r: r["index"])]
    assert by_index == sorted(by_index, key=lambda k: (k is not None, k))
