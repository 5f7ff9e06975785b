"""Derived tables: readers get the newest complete version."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from dosewise.plans import coverage, script
from dosewise.sources import new_run_dir, read_version, write_version

from compare import assert_same, spark_rows
from fixture import hand_tables


def test_newest_complete_version_is_read(spark):
    folder = new_run_dir(spark, "version-test")
    assert read_version(spark, folder) is None
    write_version(spark.range(3), folder)
    assert write_version(spark.range(5), folder).count() == 5
    spark.range(9).write.parquet(f"{folder}/rows/99999999-stopped")  # written, but never recorded as complete
    assert read_version(spark, folder).count() == 5


def test_a_failed_refresh_leaves_the_old_version(spark):
    t, folder = hand_tables(spark), new_run_dir(spark, "refresh-test")
    stored = script.refresh_derived_tables(t, folder)
    before = {name: spark_rows(df) for name, df in stored.items()}
    assert sorted(r["index"] for r in stored["patient_vaccine_info"].collect()) == list(range(stored["patient_vaccine_info"].count()))
    broken = t.replace(attendance=t.attendance.withColumn("patient_id", F.raise_error(F.lit("stopped")).cast("string")))
    with pytest.raises(Exception, match="stopped"):
        script.refresh_derived_tables(broken, folder)
    assert spark_rows(read_version(spark, f"{folder}/patient_vaccine_info")) == before["patient_vaccine_info"]
    script.refresh_derived_tables(t.replace(diagnosis=t.diagnosis.where("false")), folder)
    assert read_version(spark, f"{folder}/patient_symptoms").isEmpty()


def test_reports_read_the_stored_dose_pairs(spark):
    t, folder = hand_tables(spark), new_run_dir(spark, "refresh-test")
    held = t.replace(patient_vaccine_info=script.refresh_derived_tables(t, folder)["patient_vaccine_info"], attendance=t.attendance.where("false"))
    assert_same(spark_rows(coverage.coverage_by_age(held)), spark_rows(coverage.coverage_by_age(t)))
