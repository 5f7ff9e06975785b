"""Spelling variants brought to their standard form, so that analyses find those rows.

A dictionary is built from the distinct values of each column, which are few beside the rows,
and joined back. Values compare without outer white space and regardless of case.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise.catalog import Tables
from dosewise.sources import pin, write_version

WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

# The standard values of each column, with the further spellings that mean them (compared in lower case).
SPELLINGS: dict[tuple[str, str], dict[str, tuple[str, ...]]] = {
    ("staff", "role"): {role: () for role in ("nurse", "doctor", "pharmacist", "assistant")},
    ("shift", "weekday"): {day: (day[:3].lower(),) for day in WEEKDAYS},
    ("patient", "gender"): {"F": ("female",), "M": ("male",), "X": ()},
}
COLUMNS = [*SPELLINGS, ("diagnosis", "symptom")]


def trimmed(value: Column) -> Column:
    """A value without white space of any kind around it."""
    return F.regexp_replace(value, r"(?U)^\s+|\s+$", "")


def comparable(value: Column) -> Column:
    """A value without white space of any kind around it, in lower case."""
    return F.lower(trimmed(value))


def standard_value(table: str, column: str) -> Column:
    """The standard form of a column with listed spellings; other values stay as they are."""
    known = [F.lit(word) for standard, others in SPELLINGS[table, column].items() for key in (standard.lower(), *others) for word in (key, standard)]
    return F.coalesce(F.try_element_at(F.create_map(*known), comparable(F.col(column))), F.col(column))


def _spellings(spark: SparkSession, table: str, column: str) -> DataFrame:
    held = SPELLINGS[table, column]
    rows = [(spelling, standard) for standard, others in held.items() for spelling in (standard.lower(), *others)]
    return spark.createDataFrame(rows, "key string, standard string")


def value_report(t: Tables) -> DataFrame:
    """Every distinct value of the four columns with its standard form (null if unknown) and its rows.

    A symptom's standard form is its name in the symptom table: an equal one, else the smallest
    of those that differ only in case and outer white space.
    """
    parts = []
    for table, column in COLUMNS:
        values = t[table].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("input_rows"))
        values = values.withColumn("key", comparable(F.col("value")))
        if table == "diagnosis":
            names = t.symptom.where(F.col("symptom").isNotNull()).select(F.col("symptom").alias("equal")).distinct()
            known = names.groupBy(comparable(F.col("equal")).alias("key")).agg(F.min("equal").alias("standard"))
            found = values.join(known, "key", "left").join(names, F.col("value") == F.col("equal"), "left")
            found = found.withColumn("standard", F.coalesce("equal", "standard"))
        else:
            found = values.join(_spellings(t.spark, table, column), "key", "left")
        parts.append(found.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "standard", "input_rows"))
    return reduce(DataFrame.unionByName, parts)


def standardised(t: Tables, report: DataFrame) -> Tables:
    """The tables with standard values; a value without a standard form stays as it is."""
    changed = {}
    for table, column in COLUMNS:
        rows = t[table]
        this = (F.col("table_name") == table) & (F.col("column_name") == column) & (F.col("value") != F.col("standard"))
        renamed = report.where(this).select(F.col("value").alias("_value"), F.col("standard").alias("_standard"))
        joined = rows.join(renamed, rows[column] == F.col("_value"), "left")
        changed[table] = joined.select(*(F.coalesce("_standard", c).alias(c) if c == column else rows[c] for c in rows.columns))
    return t.replace(**changed)


def standardise_values(t: Tables, out_dir: str) -> DataFrame:
    """Writes the four tables with standard values under ``out_dir`` and returns the report."""
    report = pin(value_report(t))
    better = standardised(t, report)
    for table, _ in COLUMNS:
        write_version(better[table], f"{out_dir}/{table}")
    return report
