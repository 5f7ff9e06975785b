"""The SQL-text versions of the sample queries agree with the DataFrame analyses."""

from __future__ import annotations

import os

import pytest

from dosewise import jobs
from dosewise.catalog import Tables
from dosewise.plans import coverage, logistics, safety, script, staffing

from compare import assert_same, spark_rows

SAME_AS = {
    "staff_on_duty": staffing.staff_on_duty,
    "staff_by_weekday": staffing.staff_by_weekday,
    "batches_in_place": logistics.batches_in_place,
    "batches_misplaced": logistics.batches_misplaced,
    "critical_case_doses": safety.critical_case_doses,
    "stock_by_station_type": logistics.stock_by_station_type,
    "stock_by_station": logistics.stock_by_station,
    "symptom_frequency": safety.symptom_frequency,
    "fully_vaccinated": coverage.fully_vaccinated,
}


@pytest.fixture(scope="module")
def results(spark, data_dir):
    root = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    if not os.path.isdir(root):
        root = os.path.join(data_dir, "sf0.01")
    t = Tables.open(spark, root)
    return t, script.run_sample_queries(t)


@pytest.mark.parametrize("name", sorted(SAME_AS))
def test_sql_text_matches_dataframe(results, name):
    t, out = results
    assert_same(spark_rows(out[name]), spark_rows(SAME_AS[name](t)))


def test_script_runs_report_counts(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    counts = {r["query"]: r["rows"] for r in jobs.sample_queries_run(spark, root).collect()}
    assert set(counts) == set(script.SAMPLE_QUERIES) | {"fully_vaccinated"}
    outputs = {r["output"]: r["rows"] for r in jobs.analysis_script_run(spark, root).collect()}
    assert {"patient_symptoms", "patient_vaccine_info", "uptake_timeline", "trace_contacts"} <= set(outputs)
    assert outputs["coverage_totals_by_age"] == 5
