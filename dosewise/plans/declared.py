"""The twelve tables declared by name in Spark's catalog, over the clean rows of a load.

SQL scripts then find them as ``campaign.patient`` and so on. Text columns are declared with their
greatest length. Spark's file tables have no keys, so the primary key and the references are table
properties: ``primary_key`` lists columns, ``references.<column>`` names the parent's column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dosewise.catalog import DECLARED_LINKS, PRIMARY_KEYS, TABLE_NAMES, Tables, text_limit
from dosewise.plans.loading import CLEAN_SCHEMAS, clean_path

DATABASE = "campaign"
REPORT_SCHEMA = (
    "table_name string, position int, column_name string, data_type string, max_length int, key_position int, parent string")


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def declaration(name: str, location: str, database: str = DATABASE) -> str:
    """The CREATE TABLE statement of one table over the Parquet files in ``location``."""
    kind = lambda f: f"VARCHAR({text_limit(name, f.name)})" if isinstance(f.dataType, T.StringType) else f.dataType.simpleString().upper()
    columns = ", ".join(f"{f.name} {kind(f)}" for f in CLEAN_SCHEMAS[name].fields)
    properties = {"primary_key": ",".join(PRIMARY_KEYS[name])}
    properties |= {f"references.{column}": f"{parent}.{key}" for child, column, parent, key in DECLARED_LINKS if child == name}
    held = ", ".join(f"{_text(k)} = {_text(v)}" for k, v in properties.items())
    return f"CREATE TABLE {database}.{name} ({columns}) USING parquet LOCATION {_text(location)} TBLPROPERTIES ({held})"


def declare_tables(spark: SparkSession, store: str, database: str = DATABASE) -> Tables:
    """Declares all tables of a finished load; earlier declarations of the names are replaced.

    Only names change hands: the files of a table declared before stay where they are.
    """
    paths = {name: clean_path(spark, store, name) for name in TABLE_NAMES}
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_text(f'{store}/catalog')}")
    for name, path in paths.items():
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        spark.sql(declaration(name, path, database))
    return declared_tables(spark, database)


def declared_tables(spark: SparkSession, database: str = DATABASE) -> Tables:
    """The tables as SQL finds them by name."""
    return Tables({name: spark.table(f"{database}.{name}") for name in TABLE_NAMES})


def describe_tables(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    """One row per declared column, read from the catalog, with the rows found in its table by name."""
    columns, counts = [], []
    for name in TABLE_NAMES:
        properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {database}.{name}").collect()}
        key = properties["primary_key"].split(",")
        for i, (column, declared, _) in enumerate(spark.sql(f"DESCRIBE TABLE {database}.{name}").collect(), start=1):
            kind, _, length = declared.rstrip(")").partition("(")
            columns.append((
                name, i, column, "string" if kind == "varchar" else kind, int(length) if length else None,
                key.index(column) + 1 if column in key else None, properties.get(f"references.{column}")))
        counts.append(spark.sql(f"SELECT '{name}' AS table_name, count(*) AS rows_stored FROM {database}.{name}"))
    return spark.createDataFrame(columns, REPORT_SCHEMA).join(reduce(DataFrame.unionByName, counts), "table_name").select(
        *(c.split(" ")[0] for c in REPORT_SCHEMA.split(", ")), F.col("rows_stored"))
