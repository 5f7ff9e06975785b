"""The central fact tables every analysis shares: sessions, doses and valid diagnoses.

A *dose* is a distinct attendance row matched to the vaccination session held at the
same date and station. Session rows that agree on (date, station) are copies, so after
``distinct`` each dose matches exactly one session and the join never fans out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewise.catalog import Tables
from dosewise.functions import parse_date_cell

SESSION_KEY = ["session_date", "station"]


def sessions(t: Tables) -> DataFrame:
    """Distinct vaccination sessions: (session_date, station, batch_id), unique per key."""
    return t.vaccination.select("session_date", "station", "batch_id").distinct()


def attendance_rows(t: Tables) -> DataFrame:
    """Distinct attendance rows; a repeated load of the same dose counts once."""
    return t.attendance.select("session_date", "station", "patient_id").distinct()


def doses(t: Tables, distinct: bool = True) -> DataFrame:
    """Doses with the batch their session used: session_date, station, patient_id, batch_id.

    ``distinct=False`` keeps repeated attendance rows; callers that only take a minimum,
    maximum or existence per key pass it to skip a high-cardinality aggregation.
    """
    rows = attendance_rows(t) if distinct else t.attendance.select("session_date", "station", "patient_id")
    return rows.join(sessions(t), SESSION_KEY, "inner")


def typed_sessions(t: Tables) -> DataFrame:
    """Sessions with the vaccine type of their batch; type_id is null when the batch is unknown.

    Sessions are few beside doses. Looking up their batches first means that doses are
    joined once, on their session, and never shuffled by batch or type.
    """
    return sessions(t).join(t.batch.select("batch_id", "type_id"), "batch_id", "left")


def dose_types(t: Tables, distinct: bool = True) -> DataFrame:
    """Doses with batch and type: session_date, station, patient_id, batch_id, type_id (null if unknown)."""
    rows = attendance_rows(t) if distinct else t.attendance.select("session_date", "station", "patient_id")
    return rows.join(typed_sessions(t), SESSION_KEY, "inner")


def dose_facts(t: Tables) -> DataFrame:
    """Each dose with its batch, vaccine type and the type's required number of doses.

    type_id is null when the batch is unknown, doses_required when the type is unknown.
    """
    types = t.vaccine_type.select("type_id", F.col("doses").alias("doses_required"))
    held = typed_sessions(t).join(types, "type_id", "left")
    return attendance_rows(t).join(held, SESSION_KEY, "inner").select(
        "session_date", "station", "patient_id", "batch_id", "type_id", "doses_required"
    )


def typed_doses(t: Tables, distinct: bool = True) -> DataFrame:
    """Doses whose batch is known: session_date, station, patient_id, batch_id, type_id."""
    known = sessions(t).join(t.batch.select("batch_id", "type_id"), "batch_id", "inner")
    rows = attendance_rows(t) if distinct else t.attendance.select("session_date", "station", "patient_id")
    return rows.join(known, SESSION_KEY, "inner")


def listed_type_doses(t: Tables, distinct: bool = True) -> DataFrame:
    """Doses whose type is listed in vaccine_type."""
    listed = typed_sessions(t).join(t.vaccine_type.select("type_id").distinct(), "type_id", "left_semi")
    rows = attendance_rows(t) if distinct else t.attendance.select("session_date", "station", "patient_id")
    return rows.join(listed, SESSION_KEY, "inner")


def valid_diagnoses(t: Tables, distinct: bool = True) -> DataFrame:
    """Diagnoses the loader keeps: patient and symptom present and a real date cell.

    Returns patient_id, symptom, diagnosed_on (date). With ``distinct`` repeated rows
    collapse; otherwise every valid input row is kept.
    """
    parsed = t.diagnosis.select("patient_id", "symptom", parse_date_cell("diagnosed_on").alias("diagnosed_on"))
    valid = parsed.where(
        F.col("patient_id").isNotNull() & F.col("symptom").isNotNull() & F.col("diagnosed_on").isNotNull()
    )
    return valid.distinct() if distinct else valid


def listed_diagnoses(t: Tables, distinct: bool = True) -> DataFrame:
    """Valid diagnoses whose symptom is listed in symptom, with its criticality."""
    return valid_diagnoses(t, distinct).join(t.symptom.select("symptom", "criticality").distinct(), "symptom", "inner")


def critical_diagnoses(t: Tables, distinct: bool = True) -> DataFrame:
    """Valid diagnoses of a criticality-1 symptom."""
    critical = t.symptom.where(F.col("criticality") == 1).select("symptom").distinct()
    return valid_diagnoses(t, distinct).join(critical, "symptom", "left_semi")


# Reference SQL (DuckDB) for the dose facts, as used by the tests.
DOSE_FACTS_SQL = """
WITH s AS (SELECT DISTINCT session_date, station, batch_id FROM vaccination),
     a AS (SELECT DISTINCT session_date, station, patient_id FROM attendance)
SELECT a.session_date, a.station, a.patient_id, s.batch_id, b.type_id, v.doses AS doses_required
FROM a JOIN s USING (session_date, station)
LEFT JOIN batch b ON b.batch_id = s.batch_id
LEFT JOIN vaccine_type v ON v.type_id = b.type_id
"""

# Valid diagnoses in DuckDB: the same rule as parse_date_cell.
VALID_DIAGNOSES_CTE = """
valid_dx AS (
  SELECT DISTINCT patient_id, symptom,
         CAST(try_strptime(substr(trim(diagnosed_on), 1, 10), '%Y-%m-%d') AS DATE) AS diagnosed_on
  FROM diagnosis
  WHERE patient_id IS NOT NULL AND symptom IS NOT NULL
    AND regexp_matches(trim(diagnosed_on), '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$')
    AND (length(trim(diagnosed_on)) = 10 OR try_strptime(trim(diagnosed_on), '%Y-%m-%d %H:%M:%S') IS NOT NULL)
    AND try_strptime(substr(trim(diagnosed_on), 1, 10), '%Y-%m-%d') IS NOT NULL
)"""

DOSES_CTE = """
sess AS (SELECT DISTINCT session_date, station, batch_id FROM vaccination),
att AS (SELECT DISTINCT session_date, station, patient_id FROM attendance),
doses AS (SELECT a.session_date, a.station, a.patient_id, s.batch_id, b.type_id
          FROM att a JOIN sess s USING (session_date, station)
          LEFT JOIN batch b ON b.batch_id = s.batch_id)"""
