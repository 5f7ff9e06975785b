"""Plan checks: no analysis pairs every row with every row or calls Python per row."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from dosewise import jobs

BATCH_JOBS = [
    "symptom_frequency", "symptom_bands", "symptom_frequency_by_gender", "symptom_frequency_by_age_group",
    "symptom_onset_days", "top_symptoms_by_gender", "critical_case_doses", "critical_cases_by_station",
    "patient_age_groups", "patient_dose_counts", "coverage_by_age", "coverage_totals_by_age",
    "cumulative_vaccinated", "cumulative_two_doses", "first_two_doses", "cumulative_second_doses",
    "uptake_timeline", "coverage_by_gender", "patients_without_doses", "fully_vaccinated",
    "fully_vaccinated_by_session", "mixed_type_patients", "patient_dose_history", "dose_intervals",
    "doses_by_age_group_and_month", "daily_doses_by_type", "batch_latest_location", "batches_in_place",
    "batches_misplaced", "stock_by_station_type", "stock_by_station", "stock_by_recorded_station",
    "batch_balance", "stock_by_type", "session_utilization", "reserve_estimate", "utilization_by_station",
    "expired_batch_sessions", "batches_shared_across_stations", "batch_routes", "transit_days_by_route",
    "top_stations_by_doses", "staff_on_duty", "unvaccinated_staff_on_duty", "staff_by_weekday",
    "staff_on_duty_all_days", "weekly_staffing", "trace_contacts", "trace_contacts_paired",
    "contacts_per_staff", "null_cell_counts", "duplicate_keys", "foreign_key_orphans", "rule_violations",
    "length_violations", "clean_diagnoses", "approx_patients_per_type", "approx_symptom_frequency",
    "approx_utilization_quantiles", "expiring_stock", "overdue_second_doses",
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_has_no_row_pairs_or_python(spark, data_dir, name):
    plan = plan_text(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert not [op for op in FORBIDDEN if op in plan]
    assert "Scan parquet" in plan


def test_scans_prune_columns_and_push_filters(spark, data_dir):
    plan = plan_text(jobs.staff_on_duty(spark, os.path.join(data_dir, "sf0.001")))
    assert "PushedFilters: [IsNotNull(session_date), EqualTo(session_date,2021-05-10)" in plan
    assert "ReadSchema: struct<session_date:date,station:string>" in plan


def test_date_cut_offs_reach_the_scans(spark, data_dir):
    plan = plan_text(jobs.expiring_stock(spark, os.path.join(data_dir, "sf0.001")))
    assert "LessThanOrEqual(session_date,2021-06-01)" in plan
    assert "LessThan(expires_on,2021-07-01)" in plan
    plan = plan_text(jobs.overdue_second_doses(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReadSchema: struct<session_date:date,station:string,patient_id:string>" in plan
    assert "LessThanOrEqual(session_date,2021-06-01)" in plan
