"""Scans and sinks: raw table reads, derived-table writes and the shared work folder."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from dosewise.catalog import RAW_SCHEMAS, TABLE_NAMES, Tables, read_table, table_path

__all__ = [
    "RAW_SCHEMAS", "TABLE_NAMES", "Tables", "read_table", "table_path",
    "work_dir", "new_run_dir", "write_version", "complete_versions", "newest_version", "read_version", "pin", "stored_rows", "with_row_index", "append_table",
    "create_tables", "jdbc_options", "read_jdbc",
]


# Parquet files of whole tables: about a quarter smaller than with Spark's default.
COMPRESSION = "zstd"


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; every executor can reach it."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-used folder under the work folder for one run of one job."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_dir(spark)}/{purpose}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def pin(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder.

    The checkpoint survives lost executors, and its partitions no longer change when
    they are recomputed, which position-based numbering needs.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(work_dir(df.sparkSession) + "/checkpoints")
    return df.checkpoint(eager=True)


def stored_rows(df: DataFrame) -> DataFrame:
    """Cut lineage like :func:`pin`, but as compressed Parquet: the choice for whole tables.

    A checkpoint holds rows as they lie in memory, about ten times as large. Rows keep no
    set partitions here; their file and their place in it are in Spark's ``_metadata``.
    """
    path = new_run_dir(df.sparkSession, "rows")
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_version(df: DataFrame, table_dir: str, stamp: str | None = None) -> DataFrame:
    """Replaces a derived table by writing a new version beside the old ones, and returns it.

    Nothing is deleted. A version counts once its name is recorded under
    ``<table_dir>/complete``, which happens after its last row is stored. Versions sort by
    their ``stamp``, the current time if none is given.
    """
    stamp = stamp or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    version = f"{stamp}-{uuid.uuid4().hex[:8]}"
    spark = df.sparkSession
    df.write.mode("errorifexists").parquet(f"{table_dir}/rows/{version}", compression=COMPRESSION)
    spark.range(1, numPartitions=1).select(F.lit(version).alias("version")).write.parquet(f"{table_dir}/complete/{version}")
    return spark.read.parquet(f"{table_dir}/rows/{version}")


def complete_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """The names of a derived table's complete versions, oldest first."""
    try:
        found = spark.read.schema("version string").parquet(f"{table_dir}/complete/*").collect()
    except AnalysisException:
        return []
    return sorted(row["version"] for row in found)


def newest_version(spark: SparkSession, table_dir: str) -> str | None:
    """The name of the newest complete version of a derived table, or None if there is none."""
    return max(complete_versions(spark, table_dir), default=None)


def read_version(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The newest complete version of a derived table, or None if there is none."""
    newest = newest_version(spark, table_dir)
    return spark.read.parquet(f"{table_dir}/rows/{newest}") if newest else None


def append_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Appends rows by column name; creates the table on first use."""
    df.write.mode("append").format(fmt).save(path)


def create_tables(spark: SparkSession, root: str) -> Tables:
    """Declares the twelve tables under ``root`` as empty Parquet tables of the raw schemas.

    A table that already exists is left as it is, so this is safe to run before every
    load; returns the bundle of all twelve.
    """
    for name in TABLE_NAMES:
        spark.createDataFrame([], RAW_SCHEMAS[name]).write.mode("ignore").parquet(table_path(root, name))
    return Tables.open(spark, root)


def jdbc_options(
    query: str,
    partition_column: str | None = None,
    lower: object = None,
    upper: object = None,
    num_partitions: int | None = None,
) -> dict[str, str]:
    """Reader options for a JDBC query, split into ``num_partitions`` parallel slices.

    Unsplit reads pass the text as ``query``; split reads need a table expression, so the
    query becomes a derived table and Spark adds one range predicate on
    ``partition_column`` per slice (rows outside the bounds land in the end slices).
    """
    if partition_column is None:
        return {"query": query}
    if lower is None or upper is None or not num_partitions:
        raise ValueError("a split read needs lower, upper and num_partitions")
    return {
        "dbtable": f"({query}) AS q", "partitionColumn": partition_column,
        "lowerBound": str(lower), "upperBound": str(upper), "numPartitions": str(num_partitions),
    }


def read_jdbc(
    spark: SparkSession,
    url: str,
    query: str,
    partition_column: str | None = None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Runs a query in a relational database and returns its rows as a distributed frame.

    With ``partition_column`` (numeric, date or timestamp) the rows are read in
    ``num_partitions`` slices by parallel tasks; the slice bounds come from one min/max
    query run in the database, so only one row reaches the driver.
    """
    def reader():
        r = spark.read.format("jdbc").option("url", url)
        for k, v in (properties or {}).items():
            r = r.option(k, v)
        return r

    if partition_column is None:
        return reader().options(**jdbc_options(query)).load()
    bounds = reader().options(**jdbc_options(
        f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM ({query}) AS b"
    )).load().first()
    if bounds is None or bounds["lo"] is None:
        return reader().options(**jdbc_options(query)).load()
    opts = jdbc_options(query, partition_column, bounds["lo"], bounds["hi"], num_partitions or 1)
    return reader().options(**opts).load()


def with_row_index(df: DataFrame, index_col: str = "index", order_by: Sequence[str] = ()) -> DataFrame:
    """Adds a dense 0-based row number without moving all rows to one task.

    The input is stored first. Each row's position inside its file is known to Spark, and each
    file's offset comes from a running sum over the rows per file, which is one row per file.

    With ``order_by`` the numbers follow that order: a global sort range-partitions the
    rows first. Rows equal in ``order_by`` are numbered in no set order; a hash of the
    whole row and a random draw break their ties, so a value held by a large share of
    the rows is spread over many range partitions instead of one.
    """
    if order_by:
        df = df.orderBy(*order_by, F.xxhash64(*df.columns), F.rand(17))
    placed = stored_rows(df).select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_at"))
    sizes = placed.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(F.length("_file"), "_file").rowsBetween(Window.unboundedPreceding, -1)  # part-99999 comes before part-100000
    offsets = sizes.select("_file", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    indexed = placed.join(F.broadcast(offsets), "_file")
    return indexed.select((F.col("_offset") + F.col("_at")).cast("bigint").alias(index_col), *[F.col(c) for c in df.columns])
