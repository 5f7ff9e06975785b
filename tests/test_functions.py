"""Scalar functions: date cells, weekday names, ages, bands."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dosewise.functions import (
    age_group, age_in_years, count_non_null, date_label, frequency_band, parse_date_cell, weekday_name,
)


def one(spark, expr, value, kind):
    return spark.createDataFrame([(value,)], f"x {kind}").select(expr(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize("cell,expected", [
    ("2021-05-10", dt.date(2021, 5, 10)),
    ("2021-05-10 00:00:00", dt.date(2021, 5, 10)),
    ("2021-05-10 13:45:10", dt.date(2021, 5, 10)),
    (" 2021-05-10 ", dt.date(2021, 5, 10)),
    ("2021-02-29", None), ("44237", None), ("junk", None), ("", None), ("n/a", None),
    ("2021-5-1", None), ("2021-05-10 25:00:00", None), ("2021-05-10T00:00:00", None), (None, None),
])
def test_parse_date_cell(spark, cell, expected):
    assert one(spark, parse_date_cell, cell, "string") == expected


def test_weekday_and_label(spark):
    assert one(spark, weekday_name, dt.date(2021, 5, 10), "date") == "Monday"
    assert one(spark, weekday_name, dt.date(2021, 5, 12), "date") == "Wednesday"
    assert one(spark, date_label, dt.date(2021, 5, 3), "date") == "03-05-21"


@pytest.mark.parametrize("born,as_of,age", [
    ("2000-02-29", "2021-02-28", 21), ("2000-02-29", "2024-02-28", 23), ("2000-02-29", "2024-02-29", 24),
    ("1961-06-01", "2021-06-01", 60), ("1961-06-02", "2021-06-01", 59), ("1990-01-31", "2021-01-30", 30),
    ("2030-01-01", "2021-06-01", -9),
])
def test_age_in_years(spark, born, as_of, age):
    got = one(spark, lambda c: age_in_years(c, as_of), dt.date.fromisoformat(born), "date")
    assert got == age


@pytest.mark.parametrize("age,band", [(-3, "0-10"), (10, "0-10"), (11, "10-20"), (20, "10-20"), (40, "20-40"),
                                      (60, "40-60"), (61, "60+"), (None, None)])
def test_age_group(spark, age, band):
    assert one(spark, age_group, age, "int") == band


@pytest.mark.parametrize("f,band", [(0.1, "very common"), (0.099, "common"), (0.05, "common"),
                                    (0.049, "rare"), (0.0, "-"), (None, "-")])
def test_frequency_band(spark, f, band):
    assert one(spark, frequency_band, f, "double") == band


def test_count_non_null(spark):
    df = spark.createDataFrame([(1, None, 3)], "a int, b int, c int")
    assert df.select(count_non_null("a", "b", "c").alias("n")).first()["n"] == 2
