"""Keeping stored records right: differing registrations merged, and tables brought in line
with a full export while everything that was replaced is kept."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise.catalog import PRIMARY_KEYS
from dosewise.plans.standard import comparable, standard_value, trimmed
from dosewise.sources import complete_versions, pin, read_version, write_version

# The columns that the registrations of one person must agree on, in the order of reports.
PERSON_COLS = ("name", "birthday", "gender")


# Registrations of one patient code
def merged_patients(patient: DataFrame) -> DataFrame:
    """One record per patient code, with the columns in which its registrations contradict each other.

    Texts agree if only case and outer white space differ; nulls and blank texts are missing and
    agree with everything. Agreeing registrations give one spelling: of names the greatest by code
    points (``Anna`` before ``ANNA``), of standardised genders the smallest. A column that is
    missing everywhere or contradicts is null. ``records`` counts the distinct registrations.

    Only smallest and greatest values are kept per code, so one with very many rows is no burden.
    """
    gender = trimmed(standard_value("patient", "gender"))
    rows = patient.select("patient_id", *PERSON_COLS).distinct().select(
        "patient_id", F.nullif(trimmed(F.col("name")), F.lit("")).alias("name"), "birthday", F.nullif(gender, F.lit("")).alias("gender"))
    alike = {"name": comparable(F.col("name")), "birthday": F.col("birthday"), "gender": comparable(F.col("gender"))}
    found = rows.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.max("name").alias("name"), F.min("birthday").alias("birthday"), F.min("gender").alias("gender"),
        *[F.coalesce(F.min(value) != F.max(value), F.lit(False)).alias(f"{c}_differs") for c, value in alike.items()],
    )
    differs = {c: F.col(f"{c}_differs") for c in PERSON_COLS}
    conflicts = F.array_compact(F.array(*[F.when(differs[c], F.lit(c)) for c in PERSON_COLS]))
    return found.select("patient_id", *[F.when(~differs[c], F.col(c)).alias(c) for c in PERSON_COLS], "records", conflicts.alias("conflicts"))


def merge_patient_records(patient: DataFrame, out_dir: str) -> DataFrame:
    """Writes the merged ``patient`` table and, under ``to_review``, the registrations that contradict.

    Both are versioned tables below ``out_dir``. Returns the merged records with their conflicts.
    """
    merged = write_version(merged_patients(patient), f"{out_dir}/patient")
    contradicting = merged.where(F.size("conflicts") > 0).select("patient_id", "conflicts")
    write_version(patient.distinct().join(contradicting, "patient_id"), f"{out_dir}/to_review")
    return merged


# Full exports
def _same(columns: Sequence[str]) -> Column:
    return reduce(Column.__and__, (F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in columns), F.lit(True))


def compared_with_export(stored: DataFrame, export: DataFrame, key: Sequence[str]) -> DataFrame:
    """The rows of an export and the stored rows that it replaces, in one table.

    ``state`` is ``current`` or ``replaced``; ``change`` tells what happened to the row's key:
    ``inserted``, ``updated``, ``deleted`` or ``unchanged``. Neither side may repeat a key.
    """
    old, new = F.col("old.there").isNotNull(), F.col("new.there").isNotNull()
    marked = [df.withColumn("there", F.lit(True)).alias(side) for df, side in ((stored, "old"), (export, "new"))]
    keys = reduce(Column.__and__, (F.col(f"old.{c}") == F.col(f"new.{c}") for c in key))
    change = (F.when(~old, "inserted").when(~new, "deleted").when(_same(export.columns), "unchanged").otherwise("updated"))
    joined = marked[0].join(marked[1], keys, "full").withColumn("change", change)

    def row(side: str, state: str) -> Column:
        return F.struct(*[F.col(f"{side}.{c}").alias(c) for c in export.columns], F.lit(state).alias("state"))

    rows = F.array_compact(F.array(
        F.when(new, row("new", "current")), F.when(F.col("change").isin("updated", "deleted"), row("old", "replaced"))))
    return joined.select("change", F.explode(rows).alias("row")).select("row.*", "change")


def stored_rows(spark: SparkSession, store: str, name: str) -> DataFrame | None:
    """A table as the last export left it, or None before the first."""
    found = read_version(spark, f"{store}/{name}")
    return None if found is None else found.where(F.col("state") == "current").drop("state", "change")


def replaced_rows(spark: SparkSession, store: str, name: str) -> DataFrame:
    """All rows that exports updated or deleted, in their old form, with the ``change`` that ended them."""
    versions = [f"{store}/{name}/rows/{version}" for version in complete_versions(spark, f"{store}/{name}")]
    return spark.read.parquet(*versions).where(F.col("state") == "replaced").drop("state")


def apply_export(spark: SparkSession, store: str, export: Mapping[str, DataFrame]) -> DataFrame:
    """Brings the stored tables in line with a full export and reports what changed in each.

    The export's rows and those they replace are stored as one new version, which counts only when
    it is complete: after a stop a table is either as before or fully up to date, history
    included, and applying the same export again changes nothing. Tables not stored yet are new.
    """
    reports = []
    for name, rows in export.items():
        stored = stored_rows(spark, store, name)
        if stored is None:  # nothing to compare with, so no row is shuffled
            compared = rows.withColumns({"state": F.lit("current"), "change": F.lit("inserted")})
        else:
            compared = compared_with_export(stored, rows, PRIMARY_KEYS[name])
        applied = write_version(compared.sortWithinPartitions("state"), f"{store}/{name}")  # readers skip the other state's row groups
        current, change = F.col("state") == "current", F.col("change")
        reports.append(applied.agg(
            F.count_if(~current | (change == "unchanged")).alias("rows_before"),
            F.count_if(change == "inserted").alias("inserted"),
            F.count_if(current & (change == "updated")).alias("updated"),
            F.count_if(change == "deleted").alias("deleted"),
            F.count_if(change == "unchanged").alias("unchanged"),
            F.count_if(current).alias("rows_after"),
        ).select(F.lit(name).alias("table_name"), "*"))
    return pin(reduce(DataFrame.unionByName, reports))
