"""Erasing people from stored tables: the cleaned rows, the quarantined ones and what was derived.

Parquet files can't be changed in place, and older versions would keep the erased rows. So the tables are
written anew, without these people, to a folder of their own. Nothing is deleted here: once readers
use the new folder, the owner of the old one has to delete it to complete the erasure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dosewise.catalog import TABLE_NAMES
from dosewise.operators import SENT_HASHES, split_by_hash
from dosewise.plans import loading
from dosewise.plans.privacy import PERSONAL_TABLES
from dosewise.sources import read_version, stored_rows, write_version

DERIVED_TABLES = ("patient_symptoms", "patient_vaccine_info")  # below ``derived`` in a store


def _divided(rows: DataFrame, code: Column, codes: DataFrame, hashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose code is a requested one, exactly as written, and those left; only the first are shuffled."""
    alike, others = split_by_hash(rows, F.xxhash64(code), hashes)
    asked = code == F.col("_code")
    return alike.join(codes, asked, "left_semi"), others.unionByName(alike.join(codes, asked, "left_anti"))


def _renumbered(left: DataFrame, erased: DataFrame, last: int) -> DataFrame:
    """The rows left with a dense ``index`` in the old order: each number falls by the erased ones below it.

    ``last`` is the greatest old number. Numbers are looked up in blocks of 1,024, so nothing is sorted.
    """
    block = F.shiftright("index", 10)
    gone = erased.groupBy(block.alias("_block")).agg(F.collect_list("index").alias("_gone"))
    blocks = left.sparkSession.range((last >> 10) + 1).withColumnRenamed("id", "_block").join(gone, "_block", "left")
    blocks = blocks.select("_block", F.coalesce("_gone", F.array().cast("array<bigint>")).alias("_gone"))
    below = F.sum(F.size("_gone")).over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
    blocks = stored_rows(blocks.withColumn("_below", F.coalesce(below, F.lit(0))))
    if blocks.agg(F.sum(F.size("_gone"))).first()[0] <= SENT_HASHES:
        blocks = F.broadcast(blocks)
    number = F.col("index") - F.col("_below") - F.size(F.filter("_gone", lambda gone: gone < F.col("index")))
    return left.join(blocks, block == F.col("_block")).select(number.alias("index"), *[c for c in left.columns if c != "index"])


def erase_persons(spark: SparkSession, store: str, requested: DataFrame, new_store: str) -> DataFrame:
    """Writes a store's tables to ``new_store`` without the people whose codes are in ``requested`` (one column).

    ``store`` is a finished load with derived tables below ``derived``; it stays as it is. All other rows keep
    their values, and the ``index`` of derived tables is dense again, in the old order. Repeated, unknown and
    null codes do no harm. A table counts as stored only when it is complete, so after a stop the erasure
    is simply run again with another new folder.

    Returns one row for each table with people: rows before, erased and left, and quarantined rows erased.
    """
    code = F.col(f"`{requested.columns[0]}`")
    codes = stored_rows(requested.select(code.cast("string").alias("_code")).where(code.isNotNull()).distinct())
    hashes = stored_rows(codes.select(F.xxhash64("_code").alias("_hash")).distinct())
    report = []
    for name in TABLE_NAMES:
        clean, aside = loading.read_clean(spark, store, name), loading.read_quarantine(spark, store, name)
        erased = erased_aside = 0
        if name in PERSONAL_TABLES:
            column = PERSONAL_TABLES[name][0]
            before = clean.count()
            gone, clean = _divided(clean, F.col(column), codes, hashes)
            gone_aside, aside = _divided(aside, F.from_json("row", f"{column} string")[column], codes, hashes)
            erased, erased_aside = gone.count(), gone_aside.count()
            report.append((name, before, erased, before - erased, erased_aside))
        counts = loading.table_report(spark, store, name)
        loading.commit_table(new_store, name, clean, aside, counts.withColumns({
            "rows_read": F.col("rows_read") - erased - erased_aside,
            "rows_loaded": F.col("rows_loaded") - erased, "rows_quarantined": F.col("rows_quarantined") - erased_aside}))
    for name in DERIVED_TABLES:
        rows = read_version(spark, f"{store}/derived/{name}")
        before, last = rows.agg(F.count(F.lit(1)), F.coalesce(F.max("index"), F.lit(0))).first()
        gone, left = _divided(rows, F.col("patient_id"), codes, hashes)
        gone = stored_rows(gone.select("index"))
        erased = gone.count()
        write_version(_renumbered(left, gone, last), f"{new_store}/derived/{name}")
        report.append((name, before, erased, before - erased, 0))
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_erased bigint, rows_left bigint, quarantine_erased bigint")
