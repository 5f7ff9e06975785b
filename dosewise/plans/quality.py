"""Data-quality checks that stand in for the registry's NOT NULL, PRIMARY KEY, FOREIGN KEY,
CHECK and VARCHAR(n) rules, which Parquet tables do not enforce.

Each check scans a table once with one aggregate (all columns at a time) and returns a
small report DataFrame; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dosewise.catalog import DECLARED_LINKS, IMPLIED_LINKS, PRIMARY_KEYS, RAW_SCHEMAS, TABLE_NAMES, Tables, text_limit
from dosewise.functions import parse_date_cell
from dosewise.plans import facts

# Row rules declared as CHECK constraints: (table, rule text, key column, tested column, predicate that holds).
ROW_RULES: tuple[tuple[str, str, str, str], ...] = (
    ("vaccine_type", "doses > 0", "type_id", "doses"),
    ("batch", "made_on > 2019-12-31", "batch_id", "made_on"),
)


def null_violations(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows with a null in any of ``cols`` (every column by default): the NOT NULL rule."""
    cols = list(cols or df.columns)
    return df.where(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols]))


def check_violations(df: DataFrame, predicate: F.Column) -> DataFrame:
    """Rows for which a CHECK predicate is false; a null outcome passes, as in SQL."""
    return df.where(~F.coalesce(predicate, F.lit(True)))


def key_violations(df: DataFrame, key: Sequence[str], existing: DataFrame | None = None) -> DataFrame:
    """Distinct rows whose complete key is also held by a different row.

    A key is judged among the rows of ``df`` and, when given, against ``existing`` rows
    (a table already loaded): a row whose key is stored with other values breaks the key;
    an exact copy of a stored row does not. Rows with a null key part are left to
    :func:`null_violations`. Keys are counted with a partial aggregate, so a key held by
    many copies of one row reaches the shuffle as a single row per task.
    """
    key = list(key)
    complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
    rows = df.where(complete).distinct()
    shared = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 1)
    bad = rows.join(shared.select(*key), key, "left_semi")
    if existing is not None:
        stored = existing.select(*df.columns).where(complete).distinct()
        held = rows.subtract(stored).join(stored.select(*key).distinct(), key, "left_semi")
        bad = bad.unionByName(held).distinct()
    return bad


def declared_types(table: str) -> dict[str, T.DataType | int]:
    """The type rule of each column of a table: a Spark type, or the VARCHAR length for text.

    Diagnosis dates are text cells that must hold a date.
    """
    spec: dict[str, T.DataType | int] = {}
    for f in RAW_SCHEMAS[table].fields:
        spec[f.name] = text_limit(table, f.name) if isinstance(f.dataType, T.StringType) else f.dataType
    if table == "diagnosis":
        spec["diagnosed_on"] = T.DateType()
    return spec


def type_violations(df: DataFrame, spec: Mapping[str, T.DataType | int]) -> DataFrame:
    """Rows with a non-null cell that does not fit its declared type, and which columns.

    ``spec`` maps a column to a Spark type, which the cell's text must convert to (dates
    as the loader reads date cells), or to an integer *n* meaning text of at most *n*
    characters. Adds ``bad_columns``, the failing columns in ``spec`` order.
    """
    flags = []
    for name, kind in spec.items():
        c = F.col(name)
        if isinstance(kind, int):
            bad = F.char_length(c.cast("string")) > kind
        elif df.schema[name].dataType == kind:
            continue
        elif isinstance(kind, T.DateType):
            bad = c.isNotNull() & parse_date_cell(c.cast("string")).isNull()
        else:
            bad = c.isNotNull() & c.cast("string").try_cast(kind).isNull()
        flags.append(F.when(F.coalesce(bad, F.lit(False)), F.lit(name)))
    if not flags:
        return df.withColumn("bad_columns", F.array().cast("array<string>")).where(F.lit(False))
    bad_columns = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return df.withColumn("bad_columns", bad_columns).where(F.size("bad_columns") > 0)


def coerce_dates(df: DataFrame, *cols: str) -> DataFrame:
    """Replaces each named column by its cell read as a date; unreadable cells become null."""
    return df.withColumns({c: parse_date_cell(F.col(c).cast("string")) for c in cols})


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drops every row with a null in any column."""
    return df.na.drop("any")


def _rule_holds(rule: str) -> F.Column:
    return {
        "doses > 0": F.col("doses") > 0,
        "made_on > 2019-12-31": F.col("made_on") > F.lit("2019-12-31").cast("date"),
    }[rule]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _stack(df: DataFrame, table: str, names: list[str], fields: dict[str, str]) -> DataFrame:
    """Turns a one-row aggregate with one struct per column into one row per column."""
    rows = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(n).alias("column_name"),
                              *[F.col(f"`{n}__{k}`").alias(k) for k in fields]) for n in names])
    return df.select(F.explode(rows).alias("r")).select("r.*")


def null_cell_counts(t: Tables) -> DataFrame:
    """Null cells per column of every table; empty or blank strings are not null."""
    parts = []
    for name in TABLE_NAMES:
        cols = [f.name for f in RAW_SCHEMAS[name].fields]
        agg = t[name].agg(*[F.count_if(F.col(c).isNull()).alias(f"{c}__null_cells") for c in cols])
        parts.append(_stack(agg, name, cols, {"null_cells": "bigint"}))
    return _union(parts)


def length_violations(t: Tables) -> DataFrame:
    """Text longer than the declared VARCHAR limit, per string column of every table."""
    parts = []
    for name in TABLE_NAMES:
        cols = [f.name for f in RAW_SCHEMAS[name].fields if isinstance(f.dataType, T.StringType)]
        aggs = []
        for c in cols:
            n = F.char_length(F.col(c))
            aggs += [F.lit(text_limit(name, c)).alias(f"{c}__limit"),
                     F.count_if(n > text_limit(name, c)).alias(f"{c}__too_long"),
                     F.max(n).alias(f"{c}__longest")]
        agg = t[name].agg(*aggs)
        parts.append(_stack(agg, name, cols, {"limit": "int", "too_long": "bigint", "longest": "int"}))
    return _union(parts).select("table_name", "column_name", F.col("limit").cast("int"),
                                F.col("too_long").cast("bigint"), F.col("longest").cast("int"))


def key_text(cols: list[str]) -> F.Column:
    """Key values joined with '|', dates as yyyy-MM-dd and nulls as empty text."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def duplicate_keys(t: Tables) -> DataFrame:
    """Primary-key values held by two or more rows, with how many distinct whole rows share them.

    Whole rows are counted first (a partial aggregate that collapses exact repeats), then
    grouped by key, so a heavily repeated row never reaches one task as many rows.
    """
    parts = []
    for name in TABLE_NAMES:
        key = list(PRIMARY_KEYS[name])
        cols = [f.name for f in RAW_SCHEMAS[name].fields]
        rows = t[name].groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
        keyed = rows.groupBy(*key).agg(F.sum("_n").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows"))
        parts.append(keyed.where(F.col("total_rows") >= 2).select(
            F.lit(name).alias("table_name"), key_text(key).alias("key_value"),
            F.col("total_rows").cast("bigint"), F.col("distinct_rows").cast("bigint"),
        ))
    return _union(parts)


def orphan_rows(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-null reference matches no parent value (repeats kept)."""
    keys = parent.select(F.col(parent_column).alias(column)).distinct()
    return child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def foreign_key_orphans(t: Tables) -> DataFrame:
    """Orphaned child rows per declared and implied link between tables."""
    parts = []
    for declared, links in ((True, DECLARED_LINKS), (False, IMPLIED_LINKS)):
        for child, col, parent, pcol in links:
            n = orphan_rows(t[child].select(col), col, t[parent], pcol).agg(F.count(F.lit(1)).alias("orphan_rows"))
            parts.append(n.select(
                F.lit(f"{child}.{col}->{parent}.{pcol}").alias("link"), F.lit(declared).alias("declared"),
                F.col("orphan_rows").cast("bigint"),
            ))
    return _union(parts)


def rule_violations(t: Tables) -> DataFrame:
    """Rows breaking a declared CHECK rule; a null value passes."""
    parts = []
    for table, rule, key, col in ROW_RULES:
        bad = t[table].where(~_rule_holds(rule))
        parts.append(bad.select(
            F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
            F.col(key).alias("key_value"), F.col(col).cast("string").alias("value"),
        ))
    return _union(parts)


def clean_diagnoses(t: Tables) -> DataFrame:
    """Diagnosis rows as loaded: dates coerced, incomplete or unparseable rows dropped."""
    return facts.valid_diagnoses(t, distinct=False)


def clean_diagnoses_report(t: Tables) -> DataFrame:
    """How many diagnosis rows were read, kept and dropped by the loader's date rule."""
    valid = parse_date_cell("diagnosed_on").isNotNull() & F.col("patient_id").isNotNull() & F.col("symptom").isNotNull()
    counts = t.diagnosis.agg(F.count(F.lit(1)).alias("rows_read"), F.count_if(valid).alias("rows_kept"))
    return counts.withColumn("rows_dropped", F.col("rows_read") - F.col("rows_kept"))


# Reference SQL (DuckDB) over views named like the tables.
def _null_sql() -> str:
    parts = []
    for name in TABLE_NAMES:
        for f in RAW_SCHEMAS[name].fields:
            parts.append(f"SELECT '{name}' AS table_name, '{f.name}' AS column_name, "
                         f"count(*) FILTER (WHERE \"{f.name}\" IS NULL) AS null_cells FROM {name}")
    return "\nUNION ALL\n".join(parts)


def _length_sql() -> str:
    parts = []
    for name in TABLE_NAMES:
        for f in RAW_SCHEMAS[name].fields:
            if isinstance(f.dataType, T.StringType):
                lim = text_limit(name, f.name)
                parts.append(f"SELECT '{name}' AS table_name, '{f.name}' AS column_name, {lim} AS \"limit\", "
                             f"count(*) FILTER (WHERE length(\"{f.name}\") > {lim}) AS too_long, "
                             f"CAST(max(length(\"{f.name}\")) AS INTEGER) AS longest FROM {name}")
    return "\nUNION ALL\n".join(parts)


def _duplicate_sql() -> str:
    parts = []
    for name in TABLE_NAMES:
        key = PRIMARY_KEYS[name]
        kt = " || '|' || ".join(f"coalesce(CAST(\"{c}\" AS VARCHAR), '')" for c in key)
        cols = ", ".join(f'"{f.name}"' for f in RAW_SCHEMAS[name].fields)
        parts.append(f"SELECT '{name}' AS table_name, {kt} AS key_value, sum(n) AS total_rows, count(*) AS distinct_rows "
                     f"FROM (SELECT {cols}, count(*) AS n FROM {name} GROUP BY ALL) "
                     f"GROUP BY {', '.join(key)} HAVING sum(n) >= 2")
    return "\nUNION ALL\n".join(parts)


def _orphan_sql() -> str:
    parts = []
    for declared, links in (("true", DECLARED_LINKS), ("false", IMPLIED_LINKS)):
        for child, col, parent, pcol in links:
            parts.append(f"SELECT '{child}.{col}->{parent}.{pcol}' AS link, {declared} AS declared, count(*) AS orphan_rows "
                         f"FROM {child} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {parent} "
                         f"WHERE {pcol} IS NOT NULL)")
    return "\nUNION ALL\n".join(parts)


NULL_CELL_COUNTS_SQL = _null_sql()
LENGTH_VIOLATIONS_SQL = _length_sql()
DUPLICATE_KEYS_SQL = _duplicate_sql()
FOREIGN_KEY_ORPHANS_SQL = _orphan_sql()

RULE_VIOLATIONS_SQL = """
SELECT 'vaccine_type' AS table_name, 'doses > 0' AS rule, type_id AS key_value, CAST(doses AS VARCHAR) AS value
FROM vaccine_type WHERE doses <= 0
UNION ALL
SELECT 'batch', 'made_on > 2019-12-31', batch_id, strftime(made_on, '%Y-%m-%d') FROM batch WHERE made_on <= DATE '2019-12-31'
"""

CLEAN_DIAGNOSES_SQL = f"""
WITH {facts.VALID_DIAGNOSES_CTE.strip().replace('SELECT DISTINCT', 'SELECT')}
SELECT * FROM valid_dx
"""
