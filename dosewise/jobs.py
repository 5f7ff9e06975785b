"""Runnable jobs: each takes a SparkSession and the folder holding the campaign tables,
runs one analysis over the whole tables with its default parameters and returns the
result DataFrame. Jobs that store a derived table write it under the shared work
folder (``spark.checkpoint.dir``) and return what was stored.
"""

from __future__ import annotations

import hashlib
import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise.catalog import Tables
from dosewise.plans import appointments, approx, coverage, declared, facts, loading, logistics, privacy, quality, records, safety, staffing, standard, supply
from dosewise.sources import new_run_dir, read_version, with_row_index, work_dir, write_version


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables.open(spark, root)


def _derived_dir(spark: SparkSession, root: str, name: str) -> str:
    campaign = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]
    return f"{work_dir(spark)}/derived/{campaign}/{name}"


def derived_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """A derived table as the last finished job stored it, or None if no job has.

    The names are ``dose_facts``, ``patient_symptoms``, ``patient_vaccine_info`` and
    ``clean_diagnoses_report``.
    """
    return read_version(spark, _derived_dir(spark, root, name))


def traced_worker(t: Tables) -> str | None:
    """The default worker to trace: the smallest staff_id with shifts at two or more stations."""
    row = (
        t.shift.groupBy("staff_id").agg(F.count_distinct("station").alias("n"))
        .where(F.col("n") >= 2).agg(F.min("staff_id").alias("w")).first()
    )
    return row["w"] if row else None


# Facts and derived tables
def dose_facts(spark: SparkSession, root: str) -> DataFrame:
    return write_version(facts.dose_facts(_t(spark, root)), _derived_dir(spark, root, "dose_facts"))


def patient_symptoms(spark: SparkSession, root: str) -> DataFrame:
    rows = safety.patient_symptoms(_t(spark, root))
    return write_version(with_row_index(rows), _derived_dir(spark, root, "patient_symptoms"))


def dose_pairs(spark: SparkSession, root: str) -> DataFrame:
    rows = coverage.dose_pairs(_t(spark, root))
    return write_version(with_row_index(rows), _derived_dir(spark, root, "patient_vaccine_info"))


# Safety
def symptom_frequency(spark: SparkSession, root: str) -> DataFrame:
    return safety.symptom_frequency(_t(spark, root))


def symptom_bands(spark: SparkSession, root: str) -> DataFrame:
    return safety.symptom_bands(_t(spark, root))


def symptom_frequency_by_gender(spark: SparkSession, root: str) -> DataFrame:
    return safety.symptom_frequency_by_gender(_t(spark, root))


def symptom_frequency_by_age_group(spark: SparkSession, root: str) -> DataFrame:
    return safety.symptom_frequency_by_age_group(_t(spark, root))


def symptom_onset_days(spark: SparkSession, root: str) -> DataFrame:
    return safety.symptom_onset_days(_t(spark, root))


def symptom_signals(spark: SparkSession, root: str) -> DataFrame:
    return safety.symptom_signals(_t(spark, root))


def top_symptoms_by_gender(spark: SparkSession, root: str) -> DataFrame:
    return safety.top_symptoms_by_gender(_t(spark, root))


def critical_case_doses(spark: SparkSession, root: str) -> DataFrame:
    return safety.critical_case_doses(_t(spark, root))


def critical_cases_by_station(spark: SparkSession, root: str) -> DataFrame:
    return safety.critical_cases_by_station(_t(spark, root))


# Coverage and uptake
def patient_age_groups(spark: SparkSession, root: str) -> DataFrame:
    return coverage.patient_age_groups(_t(spark, root))


def patient_dose_counts(spark: SparkSession, root: str) -> DataFrame:
    return coverage.patient_dose_counts(_t(spark, root))


def coverage_by_age(spark: SparkSession, root: str) -> DataFrame:
    return coverage.coverage_by_age(_t(spark, root))


def coverage_totals_by_age(spark: SparkSession, root: str) -> DataFrame:
    return coverage.coverage_totals_by_age(_t(spark, root))


def cumulative_vaccinated(spark: SparkSession, root: str) -> DataFrame:
    return coverage.cumulative_vaccinated(_t(spark, root))


def cumulative_two_doses(spark: SparkSession, root: str) -> DataFrame:
    return coverage.cumulative_two_doses(_t(spark, root))


def first_two_doses(spark: SparkSession, root: str) -> DataFrame:
    return coverage.first_two_doses(_t(spark, root))


def cumulative_second_doses(spark: SparkSession, root: str) -> DataFrame:
    return coverage.cumulative_second_doses(_t(spark, root))


def uptake_timeline(spark: SparkSession, root: str) -> DataFrame:
    return coverage.uptake_timeline(_t(spark, root))


def coverage_by_gender(spark: SparkSession, root: str) -> DataFrame:
    return coverage.coverage_by_gender(_t(spark, root))


def overdue_second_doses(spark: SparkSession, root: str) -> DataFrame:
    return coverage.overdue_second_doses(_t(spark, root))


def patients_without_doses(spark: SparkSession, root: str) -> DataFrame:
    return coverage.patients_without_doses(_t(spark, root))


def fully_vaccinated(spark: SparkSession, root: str) -> DataFrame:
    df = coverage.fully_vaccinated(_t(spark, root))
    df.createOrReplaceTempView("fully_vaccinated")
    return spark.table("fully_vaccinated")


def fully_vaccinated_by_session(spark: SparkSession, root: str) -> DataFrame:
    return coverage.fully_vaccinated_by_session(_t(spark, root))


def mixed_type_patients(spark: SparkSession, root: str) -> DataFrame:
    return coverage.mixed_type_patients(_t(spark, root))


def patient_dose_history(spark: SparkSession, root: str) -> DataFrame:
    return coverage.patient_dose_history(_t(spark, root))


def dose_intervals(spark: SparkSession, root: str) -> DataFrame:
    return coverage.dose_intervals(_t(spark, root))


def doses_by_age_group_and_month(spark: SparkSession, root: str) -> DataFrame:
    return coverage.doses_by_age_group_and_month(_t(spark, root))


def daily_doses_by_type(spark: SparkSession, root: str) -> DataFrame:
    return coverage.daily_doses_by_type(_t(spark, root))


# Logistics
def batch_latest_location(spark: SparkSession, root: str) -> DataFrame:
    return logistics.batch_latest_location(_t(spark, root))


def batches_in_place(spark: SparkSession, root: str) -> DataFrame:
    return logistics.batches_in_place(_t(spark, root))


def batches_misplaced(spark: SparkSession, root: str) -> DataFrame:
    return logistics.batches_misplaced(_t(spark, root))


def stock_by_station_type(spark: SparkSession, root: str) -> DataFrame:
    return logistics.stock_by_station_type(_t(spark, root))


def stock_by_station(spark: SparkSession, root: str) -> DataFrame:
    return logistics.stock_by_station(_t(spark, root))


def expiring_stock(spark: SparkSession, root: str) -> DataFrame:
    return logistics.expiring_stock(_t(spark, root))


def stock_by_recorded_station(spark: SparkSession, root: str) -> DataFrame:
    return logistics.stock_by_recorded_station(_t(spark, root))


def batch_balance(spark: SparkSession, root: str) -> DataFrame:
    return logistics.batch_balance(_t(spark, root))


def stock_by_type(spark: SparkSession, root: str) -> DataFrame:
    return logistics.stock_by_type(_t(spark, root))


def session_utilization(spark: SparkSession, root: str) -> DataFrame:
    return logistics.session_utilization(_t(spark, root))


def reserve_estimate(spark: SparkSession, root: str) -> DataFrame:
    return logistics.reserve_estimate(_t(spark, root))


def utilization_by_station(spark: SparkSession, root: str) -> DataFrame:
    return logistics.utilization_by_station(_t(spark, root))


def expired_batch_sessions(spark: SparkSession, root: str) -> DataFrame:
    return logistics.expired_batch_sessions(_t(spark, root))


def batches_shared_across_stations(spark: SparkSession, root: str) -> DataFrame:
    return logistics.batches_shared_across_stations(_t(spark, root))


def batch_routes(spark: SparkSession, root: str) -> DataFrame:
    return logistics.batch_routes(_t(spark, root))


def transit_days_by_route(spark: SparkSession, root: str) -> DataFrame:
    return logistics.transit_days_by_route(_t(spark, root))


def top_stations_by_doses(spark: SparkSession, root: str) -> DataFrame:
    return logistics.top_stations_by_doses(_t(spark, root))


# Staffing and tracing
def staff_on_duty(spark: SparkSession, root: str) -> DataFrame:
    return staffing.staff_on_duty(_t(spark, root))


def unvaccinated_staff_on_duty(spark: SparkSession, root: str) -> DataFrame:
    return staffing.unvaccinated_staff_on_duty(_t(spark, root))


def staff_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    return staffing.staff_by_weekday(_t(spark, root))


def staff_on_duty_all_days(spark: SparkSession, root: str) -> DataFrame:
    return staffing.staff_on_duty_all_days(_t(spark, root))


def weekly_staffing(spark: SparkSession, root: str) -> DataFrame:
    return staffing.weekly_staffing(_t(spark, root))


def trace_contacts(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return staffing.trace_contacts(t, traced_worker(t))


def trace_contacts_paired(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return staffing.trace_contacts_paired(t, traced_worker(t))


def contacts_per_staff(spark: SparkSession, root: str) -> DataFrame:
    return staffing.contacts_per_staff(_t(spark, root))


def contact_closure(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return staffing.contact_closure(t, traced_worker(t))


# Data quality
def null_cell_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_cell_counts(_t(spark, root))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_keys(_t(spark, root))


def foreign_key_orphans(spark: SparkSession, root: str) -> DataFrame:
    return quality.foreign_key_orphans(_t(spark, root))


def rule_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.rule_violations(_t(spark, root))


def length_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.length_violations(_t(spark, root))


def clean_diagnoses(spark: SparkSession, root: str) -> DataFrame:
    """Valid diagnoses; how many rows were dropped is stored as ``clean_diagnoses_report``."""
    t = _t(spark, root)
    write_version(quality.clean_diagnoses_report(t), _derived_dir(spark, root, "clean_diagnoses_report"))
    return quality.clean_diagnoses(t)


# Approximate analyses
def approx_patients_per_type(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_patients_per_type(_t(spark, root))


def approx_symptom_frequency(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_symptom_frequency(_t(spark, root))


def approx_utilization_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_utilization_quantiles(_t(spark, root))


# Loading
def load_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    return loading.load_tables(_t(spark, root), new_run_dir(spark, "load"))


# Streaming: each job streams one table's files through its report and returns the
# result once every file present at start has been processed. A job called again with the
# same ``run_dir`` resumes there and reads only new files. Tables that a stream is joined
# with are computed once per call and stored, not once per micro-batch.
def _stream_dirs(spark: SparkSession, name: str, run_dir: str | None) -> tuple[str, str, str]:
    run = run_dir or new_run_dir(spark, f"stream-{name}")
    return f"{run}/sink", f"{run}/checkpoint", f"{run}/static"


def stream_daily_doses(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    from dosewise.streaming import jobs as s

    sink, ck, _ = _stream_dirs(spark, "daily-doses", run_dir)
    s.run_changelog(s.daily_dose_updates(s.read_stream(spark, f"{root}/attendance.parquet", "attendance")), sink, ck, s.DAILY_DOSES_KEY)
    return s.daily_doses(spark, sink)


def stream_cumulative_vaccinated(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    from dosewise.streaming import jobs as s

    sink, ck, _ = _stream_dirs(spark, "cumulative-vaccinated", run_dir)
    s.run_changelog(s.first_dose_updates(s.read_stream(spark, f"{root}/attendance.parquet", "attendance")), sink, ck, s.FIRST_DOSE_KEY)
    return s.cumulative_vaccinated(spark, sink)


def stream_batch_location(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    from dosewise.streaming import jobs as s

    sink, ck, _ = _stream_dirs(spark, "batch-location", run_dir)
    s.run_changelog(s.batch_location_updates(s.read_stream(spark, f"{root}/transport.parquet", "transport")), sink, ck, s.LOCATION_KEY)
    return s.batch_locations(spark, sink)


def stream_stock_balance(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    from dosewise.streaming import jobs as s

    t = _t(spark, root)
    sink, ck, static = _stream_dirs(spark, "stock-balance", run_dir)
    sessions = write_version(facts.sessions(t), f"{static}/sessions")
    s.run_changelog(s.stock_updates(s.read_stream(spark, f"{root}/attendance.parquet", "attendance"), sessions), sink, ck, s.STOCK_KEY)
    return s.stock_by_station(spark, sink, t)


def stream_symptom_frequency(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    from dosewise.streaming import jobs as s

    t = _t(spark, root)
    sink, ck, static = _stream_dirs(spark, "symptom-frequency", run_dir)
    first_doses = write_version(s.first_doses(t), f"{static}/first_doses")
    reports = s.symptom_report_updates(s.read_stream(spark, f"{root}/diagnosis.parquet", "diagnosis"), t.symptom, first_doses)
    s.run_changelog(reports, sink, ck, s.REPORTS_KEY)
    return s.symptom_frequency(spark, sink, t)


def stream_critical_alerts(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    from dosewise.streaming import jobs as s

    t = _t(spark, root)
    sink, ck, static = _stream_dirs(spark, "critical-alerts", run_dir)
    doses = write_version(facts.doses(t), f"{static}/doses")
    s.run_files(s.critical_alerts(s.read_stream(spark, f"{root}/diagnosis.parquet", "diagnosis"), t.symptom, doses), sink, ck)
    return spark.read.parquet(sink).select(*s.ALERT_COLS)


def stream_attendance_quarantine(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Attendance with its status; each status has a folder of its own, ``valid`` being the clean table."""
    from dosewise.streaming import jobs as s

    t = _t(spark, root)
    sink, ck, static = _stream_dirs(spark, "attendance-quarantine", run_dir)
    patients = write_version(t.patient.select("patient_id").distinct(), f"{static}/patients")
    sessions = write_version(t.vaccination.select(*facts.SESSION_KEY).distinct(), f"{static}/sessions")
    rows = s.attendance_status(s.read_stream(spark, f"{root}/attendance.parquet", "attendance"), patients, sessions)
    s.run_files(rows, sink, ck, partition_by="status")
    return spark.read.parquet(sink).select("session_date", "station", "patient_id", "status")


# The registry's scripts
def sample_queries_run(spark: SparkSession, root: str) -> DataFrame:
    from dosewise.plans import script

    return script.run_sql_script(_t(spark, root), new_run_dir(spark, "sql-script"))


def analysis_script_run(spark: SparkSession, root: str) -> DataFrame:
    from dosewise.plans import script

    t = _t(spark, root)
    return script.run_analysis_script(t, new_run_dir(spark, "analysis-script"), traced_worker(t))


def declare_tables(spark: SparkSession, root: str) -> DataFrame:
    """Loads the tables, declares them by name and describes their columns."""
    store = new_run_dir(spark, "declare")
    loading.load_tables(_t(spark, root), store)
    declared.declare_tables(spark, store)
    return declared.describe_tables(spark)


# Supply, privacy and standard values
def plan_stock_transfers(spark: SparkSession, root: str) -> DataFrame:
    return supply.plan_stock_transfers(_t(spark, root))


def forecast_session_attendance(spark: SparkSession, root: str) -> DataFrame:
    return supply.forecast_session_attendance(_t(spark, root))


def batch_recall(spark: SparkSession, root: str) -> DataFrame:
    return supply.batch_recall(_t(spark, root))


def book_next_doses(spark: SparkSession, root: str) -> DataFrame:
    return appointments.book_next_doses(_t(spark, root))


def pseudonymise_registry(spark: SparkSession, root: str) -> DataFrame:
    """Makes a research copy with the secret in the environment variable PSEUDONYM_SECRET.

    If it isn't set, a secret is drawn for this copy alone and forgotten.
    """
    secret = os.environ.get("PSEUDONYM_SECRET", "").encode() or secrets.token_bytes(32)
    return privacy.pseudonymise_registry(_t(spark, root), secret, new_run_dir(spark, "research"))


def standardise_values(spark: SparkSession, root: str) -> DataFrame:
    return standard.standardise_values(_t(spark, root), new_run_dir(spark, "standard"))


def merge_patient_records(spark: SparkSession, root: str) -> DataFrame:
    return records.merge_patient_records(_t(spark, root).patient, new_run_dir(spark, "merged-patients"))
