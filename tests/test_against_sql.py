"""Every analysis with a reference SQL statement is checked against DuckDB running that
statement over the same Parquet tables, on a regular scale and on the dirty copy that
holds nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from dosewise import jobs
from dosewise.plans import coverage, facts, logistics, quality, safety, staffing

from compare import assert_same, duck, spark_rows, sql_rows

CASES = {
    "dose_facts": (jobs.dose_facts, facts.DOSE_FACTS_SQL),
    "symptom_frequency": (jobs.symptom_frequency, safety.SYMPTOM_FREQUENCY_SQL),
    "symptom_bands": (jobs.symptom_bands, safety.SYMPTOM_BANDS_SQL),
    "symptom_frequency_by_gender": (jobs.symptom_frequency_by_gender, safety.SYMPTOM_FREQUENCY_BY_GENDER_SQL),
    "symptom_frequency_by_age_group": (jobs.symptom_frequency_by_age_group, safety.SYMPTOM_FREQUENCY_BY_AGE_GROUP_SQL),
    "symptom_onset_days": (jobs.symptom_onset_days, safety.SYMPTOM_ONSET_DAYS_SQL),
    "symptom_signals": (jobs.symptom_signals, safety.SYMPTOM_SIGNALS_SQL),
    "patient_symptoms": (jobs.patient_symptoms, safety.PATIENT_SYMPTOMS_SQL),
    "top_symptoms_by_gender": (jobs.top_symptoms_by_gender, safety.TOP_SYMPTOMS_BY_GENDER_SQL),
    "critical_case_doses": (jobs.critical_case_doses, safety.CRITICAL_CASE_DOSES_SQL),
    "critical_cases_by_station": (jobs.critical_cases_by_station, safety.CRITICAL_CASES_BY_STATION_SQL),
    "patient_age_groups": (jobs.patient_age_groups, coverage.PATIENT_AGE_GROUPS_SQL),
    "dose_pairs": (jobs.dose_pairs, coverage.DOSE_PAIRS_SQL),
    "patient_dose_counts": (jobs.patient_dose_counts, coverage.PATIENT_DOSE_COUNTS_SQL),
    "coverage_by_age": (jobs.coverage_by_age, coverage.COVERAGE_BY_AGE_SQL),
    "coverage_totals_by_age": (jobs.coverage_totals_by_age, coverage.COVERAGE_TOTALS_BY_AGE_SQL),
    "cumulative_vaccinated": (jobs.cumulative_vaccinated, coverage.CUMULATIVE_VACCINATED_SQL),
    "cumulative_two_doses": (jobs.cumulative_two_doses, coverage.CUMULATIVE_TWO_DOSES_SQL),
    "first_two_doses": (jobs.first_two_doses, coverage.FIRST_TWO_DOSES_SQL),
    "cumulative_second_doses": (jobs.cumulative_second_doses, coverage.CUMULATIVE_SECOND_DOSES_SQL),
    "uptake_timeline": (jobs.uptake_timeline, coverage.UPTAKE_TIMELINE_SQL),
    "coverage_by_gender": (jobs.coverage_by_gender, coverage.COVERAGE_BY_GENDER_SQL),
    "patients_without_doses": (jobs.patients_without_doses, coverage.PATIENTS_WITHOUT_DOSES_SQL),
    "overdue_second_doses": (jobs.overdue_second_doses, coverage.OVERDUE_SECOND_DOSES_SQL),
    "fully_vaccinated": (jobs.fully_vaccinated, coverage.FULLY_VACCINATED_SQL),
    "fully_vaccinated_by_session": (jobs.fully_vaccinated_by_session, coverage.FULLY_VACCINATED_BY_SESSION_SQL),
    "mixed_type_patients": (jobs.mixed_type_patients, coverage.MIXED_TYPE_PATIENTS_SQL),
    "dose_intervals": (jobs.dose_intervals, coverage.DOSE_INTERVALS_SQL),
    "doses_by_age_group_and_month": (jobs.doses_by_age_group_and_month, coverage.DOSES_BY_AGE_GROUP_AND_MONTH_SQL),
    "daily_doses_by_type": (jobs.daily_doses_by_type, coverage.DAILY_DOSES_BY_TYPE_SQL),
    "batch_latest_location": (jobs.batch_latest_location, logistics.BATCH_LATEST_LOCATION_SQL),
    "batches_in_place": (jobs.batches_in_place, logistics.BATCHES_IN_PLACE_SQL),
    "batches_misplaced": (jobs.batches_misplaced, logistics.BATCHES_MISPLACED_SQL),
    "stock_by_station_type": (jobs.stock_by_station_type, logistics.STOCK_BY_STATION_TYPE_SQL),
    "stock_by_station": (jobs.stock_by_station, logistics.STOCK_BY_STATION_SQL),
    "stock_by_recorded_station": (jobs.stock_by_recorded_station, logistics.STOCK_BY_RECORDED_STATION_SQL),
    "expiring_stock": (jobs.expiring_stock, logistics.EXPIRING_STOCK_SQL),
    "batch_balance": (jobs.batch_balance, logistics.BATCH_BALANCE_SQL),
    "stock_by_type": (jobs.stock_by_type, logistics.STOCK_BY_TYPE_SQL),
    "session_utilization": (jobs.session_utilization, logistics.SESSION_UTILIZATION_SQL),
    "reserve_estimate": (jobs.reserve_estimate, logistics.RESERVE_ESTIMATE_SQL),
    "utilization_by_station": (jobs.utilization_by_station, logistics.UTILIZATION_BY_STATION_SQL),
    "expired_batch_sessions": (jobs.expired_batch_sessions, logistics.EXPIRED_BATCH_SESSIONS_SQL),
    "batches_shared_across_stations": (jobs.batches_shared_across_stations, logistics.BATCHES_SHARED_ACROSS_STATIONS_SQL),
    "batch_routes": (jobs.batch_routes, logistics.BATCH_ROUTES_SQL),
    "transit_days_by_route": (jobs.transit_days_by_route, logistics.TRANSIT_DAYS_BY_ROUTE_SQL),
    "top_stations_by_doses": (jobs.top_stations_by_doses, logistics.TOP_STATIONS_BY_DOSES_SQL),
    "staff_on_duty": (jobs.staff_on_duty, staffing.STAFF_ON_DUTY_SQL),
    "unvaccinated_staff_on_duty": (jobs.unvaccinated_staff_on_duty, staffing.UNVACCINATED_STAFF_ON_DUTY_SQL),
    "staff_by_weekday": (jobs.staff_by_weekday, staffing.STAFF_BY_WEEKDAY_SQL),
    "staff_on_duty_all_days": (jobs.staff_on_duty_all_days, staffing.STAFF_ON_DUTY_ALL_DAYS_SQL),
    "weekly_staffing": (jobs.weekly_staffing, staffing.WEEKLY_STAFFING_SQL),
    "trace_contacts": (jobs.trace_contacts, staffing.TRACE_CONTACTS_SQL),
    "trace_contacts_paired": (jobs.trace_contacts_paired, staffing.TRACE_CONTACTS_PAIRED_SQL),
    "contacts_per_staff": (jobs.contacts_per_staff, staffing.CONTACTS_PER_STAFF_SQL),
    "contact_closure": (jobs.contact_closure, staffing.CONTACT_CLOSURE_SQL),
    "null_cell_counts": (jobs.null_cell_counts, quality.NULL_CELL_COUNTS_SQL),
    "duplicate_keys": (jobs.duplicate_keys, quality.DUPLICATE_KEYS_SQL),
    "foreign_key_orphans": (jobs.foreign_key_orphans, quality.FOREIGN_KEY_ORPHANS_SQL),
    "rule_violations": (jobs.rule_violations, quality.RULE_VIOLATIONS_SQL),
    "length_violations": (jobs.length_violations, quality.LENGTH_VIOLATIONS_SQL),
    "clean_diagnoses": (jobs.clean_diagnoses, quality.CLEAN_DIAGNOSES_SQL),
}

# Stored with a dense row index that numbers rows in no fixed order.
INDEXED = {"patient_symptoms", "dose_pairs"}

SCALES = ["sf0.01", "odd"]


def _root(data_dir: str, scale: str) -> str:
    path = os.path.join(data_dir, scale)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), scale)
    return path


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, name, scale):
    root = _root(data_dir, scale)
    if not os.path.isdir(root):
        pytest.skip(f"no {scale} tables")
    job, sql = CASES[name]
    df = job(spark, root)
    drop = ("index",) if name in INDEXED else ()
    assert_same(spark_rows(df, drop), sql_rows(duck(root), sql))
    if name in INDEXED:
        idx = sorted(r["index"] for r in df.select("index").collect())
        assert idx == list(range(len(idx)))
