"""Row-level data-quality operators, first-per-key, table declaration and JDBC options,
checked against brute-force answers on small made-up rows, odd rows included."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dosewise.catalog import RAW_SCHEMAS, TABLE_NAMES
from dosewise.operators import first_per_key
from dosewise.plans import quality
from dosewise.sources import create_tables, jdbc_options


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_null_violations(spark):
    df = spark.createDataFrame([("a", 1), (None, 2), ("c", None), (None, None)], "k string, v int")
    assert rows(quality.null_violations(df)) == rows(df.where("k IS NULL OR v IS NULL"))
    assert rows(quality.null_violations(df, ["v"])) == [("c", None), (None, None)]


def test_check_violations_lets_null_pass(spark):
    df = spark.createDataFrame([("a", 2), ("b", 0), ("c", -1), ("d", None)], "k string, doses int")
    assert rows(quality.check_violations(df, F.col("doses") > 0)) == [("b", 0), ("c", -1)]


def _brute_key_violations(data, key_idx, stored=()):
    distinct = {r for r in data if all(r[i] is not None for i in key_idx)}
    stored = {r for r in stored if all(r[i] is not None for i in key_idx)}
    k = lambda r: tuple(r[i] for i in key_idx)
    out = set()
    for r in distinct:
        if any(o != r and k(o) == k(r) for o in distinct):
            out.add(r)
        if r not in stored and any(k(s) == k(r) for s in stored):
            out.add(r)
    return sorted(out, key=repr)


def test_key_violations_against_brute_force(spark):
    rng = random.Random(7)
    values = ["a", "b", None]
    data = [(rng.choice(values), rng.choice([1, 2, None]), rng.choice(["x", "y"])) for _ in range(60)]
    stored = [(rng.choice(values), rng.choice([1, 2]), rng.choice(["x", "z"])) for _ in range(6)]
    schema = "k1 string, k2 int, v string"
    df, ex = spark.createDataFrame(data, schema), spark.createDataFrame(stored, schema)
    assert rows(quality.key_violations(df, ["k1", "k2"])) == _brute_key_violations(data, (0, 1))
    assert rows(quality.key_violations(df, ["k1", "k2"], ex)) == _brute_key_violations(data, (0, 1), stored)


def test_key_violations_copies_are_not_clashes(spark):
    # Many copies of one row and an exact copy of a stored row break nothing.
    df = spark.createDataFrame([("a", "x")] * 50 + [("b", "y")], "k string, v string")
    ex = spark.createDataFrame([("b", "y")], "k string, v string")
    assert quality.key_violations(df, ["k"], ex).count() == 0


def test_type_violations(spark):
    df = spark.createDataFrame(
        [("1", "2021-05-01", "ok"), ("x", "2021-02-30", "toolong"), (None, None, None), (" 7", "31.12.2021", "abc")],
        "n string, d string, s string",
    )
    got = quality.type_violations(df, {"n": T.IntegerType(), "d": T.DateType(), "s": 5})
    assert sorted((r["n"], r["bad_columns"]) for r in got.collect()) == [
        (" 7", ["d"]), ("x", ["n", "d", "s"])]


def test_type_violations_declared_types(spark):
    spec = quality.declared_types("patient")
    assert spec == {"patient_id": 100, "name": 100, "birthday": T.DateType(), "gender": 5}
    df = spark.createDataFrame([("P1", "N", dt.date(1990, 1, 1), "female"), ("P2", "M", None, "F")],
                               RAW_SCHEMAS["patient"])
    assert [r["patient_id"] for r in quality.type_violations(df, spec).collect()] == ["P1"]
    assert quality.declared_types("diagnosis")["diagnosed_on"] == T.DateType()


def test_coerce_dates_and_drop_incomplete(spark):
    df = spark.createDataFrame([("P1", "2021-05-01"), ("P2", "2021-13-01"), ("P3", None)], "p string, d string")
    coerced = quality.coerce_dates(df, "d")
    assert coerced.schema["d"].dataType == T.DateType()
    assert rows(quality.drop_incomplete(coerced)) == [("P1", dt.date(2021, 5, 1))]


def test_first_per_key_against_brute_force(spark):
    rng = random.Random(3)
    data = [(rng.choice("abc"), rng.randint(1, 5), i) for i in range(80)] + [("hot", 1, i) for i in range(200)]
    df = spark.createDataFrame(data, "k string, d int, i int")
    got = rows(first_per_key(df, ["k"], [F.col("d"), F.col("i")]))
    want = sorted((min(g, key=lambda r: (r[1], r[2])) for _, g in
                   itertools.groupby(sorted(data), key=lambda r: r[0])), key=repr)
    assert got == want


def test_create_tables_declares_empty_tables_and_keeps_existing(spark):
    root = tempfile.mkdtemp(prefix="declare-")
    t = create_tables(spark, root)
    assert set(t) == set(TABLE_NAMES)
    assert all(t[n].count() == 0 and t[n].schema == RAW_SCHEMAS[n] for n in TABLE_NAMES)
    spark.createDataFrame([("S1", "addr", "123")], RAW_SCHEMAS["station"]).write.mode("append").parquet(
        f"{root}/station.parquet")
    assert create_tables(spark, root).station.count() == 1


def test_jdbc_options():
    assert jdbc_options("SELECT 1") == {"query": "SELECT 1"}
    opts = jdbc_options("SELECT * FROM patient", "birthday", "1930-01-01", "2020-12-31", 16)
    assert opts == {"dbtable": "(SELECT * FROM patient) AS q", "partitionColumn": "birthday",
                    "lowerBound": "1930-01-01", "upperBound": "2020-12-31", "numPartitions": "16"}
    with pytest.raises(ValueError):
        jdbc_options("SELECT 1", "id")
