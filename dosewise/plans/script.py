"""The registry's two scripts as Spark jobs.

* The **SQL script** loads and declares the tables, then runs the sample queries as SQL text
  through ``spark.sql``, the route for users who work in SQL. Parameters that
  the original queries wrote as literals are bound with named parameter markers.
* The **analysis script** produces every report of the analysis run from one read of
  the tables: each table is listed once and the same DataFrames feed every report, so
  all reports see the same files even if new files land during the run.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise.catalog import TABLE_NAMES, Tables
from dosewise.plans import coverage, logistics, safety, staffing
from dosewise.plans.declared import declare_tables
from dosewise.plans.loading import load_tables
from dosewise.sources import with_row_index, write_version

# The sample queries in Spark SQL, over temp views named like the tables. Rows of the views don't repeat.
SAMPLE_QUERIES: dict[str, str] = {
    "staff_on_duty": """
        SELECT DISTINCT s.staff_id, s.name, s.phone, s.role, s.vaccination_status, s.station
        FROM staff s JOIN shift h ON h.staff_id = s.staff_id AND h.station = s.station
        JOIN vaccination v ON v.station = s.station
        WHERE v.session_date = :day AND h.weekday = date_format(:day, 'EEEE')""",
    "staff_by_weekday": """
        SELECT s.staff_id, s.name, s.phone, s.vaccination_status, s.station
        FROM staff s JOIN shift h ON h.staff_id = s.staff_id
        WHERE h.weekday = :weekday AND s.role = :role""",
    "batches_in_place": """
        WITH legs AS (SELECT * FROM transport),
             last AS (SELECT batch_id, max(arrived_on) AS arrived_on FROM legs GROUP BY batch_id)
        SELECT l.batch_id, b.station, l.to_station
        FROM legs l JOIN last USING (batch_id, arrived_on) JOIN batch b ON b.batch_id = l.batch_id
        WHERE b.station = l.to_station""",
    "batches_misplaced": """
        WITH legs AS (SELECT * FROM transport),
             last AS (SELECT batch_id, max(arrived_on) AS arrived_on FROM legs GROUP BY batch_id)
        SELECT l.batch_id, b.station, l.to_station, s.phone
        FROM legs l JOIN last USING (batch_id, arrived_on) JOIN batch b ON b.batch_id = l.batch_id
        JOIN station s ON s.station = b.station
        WHERE b.station <> l.to_station""",
    "critical_case_doses": """
        WITH dx AS (
          SELECT patient_id, symptom,
                 to_date(try_to_timestamp(substr(trim(diagnosed_on), 1, 10), 'yyyy-MM-dd')) AS diagnosed_on
          FROM diagnosis
          WHERE trim(diagnosed_on) RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$'
            AND (length(trim(diagnosed_on)) = 10 OR try_to_timestamp(trim(diagnosed_on), 'yyyy-MM-dd HH:mm:ss') IS NOT NULL))
        SELECT DISTINCT a.patient_id, v.batch_id, b.type_id, a.session_date, a.station
        FROM attendance a JOIN vaccination v USING (session_date, station) JOIN batch b ON b.batch_id = v.batch_id
        WHERE a.patient_id IN (
          SELECT dx.patient_id FROM dx JOIN symptom y ON y.symptom = dx.symptom
          WHERE y.criticality = 1 AND dx.diagnosed_on > :after)""",
    "stock_by_station_type": """
        WITH sess AS (SELECT * FROM vaccination),
             att AS (SELECT session_date, station, count(*) AS n FROM attendance GROUP BY 1, 2),
             used AS (SELECT s.station, s.batch_id, sum(a.n) AS given FROM att a JOIN sess s USING (session_date, station)
                      GROUP BY s.station, s.batch_id)
        SELECT station, type_id, CAST(sum(doses_left) AS BIGINT) AS doses_left FROM (
          SELECT u.station, b.type_id, b.amount - u.given AS doses_left FROM used u LEFT JOIN batch b USING (batch_id)
          UNION ALL
          SELECT station, type_id, amount FROM batch b WHERE NOT EXISTS (SELECT 1 FROM sess s WHERE s.batch_id = b.batch_id)
        ) GROUP BY station, type_id""",
    "stock_by_station": """
        SELECT station, CAST(sum(doses_left) AS BIGINT) AS doses_left FROM stock_by_station_type GROUP BY station""",
    "symptom_frequency": """
        WITH sess AS (SELECT * FROM vaccination),
             typed AS (SELECT b.type_id, a.patient_id, min(a.session_date) AS first_dose
                       FROM attendance a JOIN sess s USING (session_date, station) JOIN batch b ON b.batch_id = s.batch_id
                       WHERE b.type_id IN (SELECT type_id FROM vaccine_type) GROUP BY b.type_id, a.patient_id),
             dx AS (SELECT d.patient_id, d.symptom, max(to_date(substr(trim(d.diagnosed_on), 1, 10))) AS last_report
                    FROM diagnosis d JOIN symptom y ON y.symptom = d.symptom
                    WHERE trim(d.diagnosed_on) RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$'
                      AND try_to_date(substr(trim(d.diagnosed_on), 1, 10), 'yyyy-MM-dd') IS NOT NULL
                      AND (length(trim(d.diagnosed_on)) = 10
                           OR try_to_timestamp(trim(d.diagnosed_on), 'yyyy-MM-dd HH:mm:ss') IS NOT NULL)
                    GROUP BY d.patient_id, d.symptom),
             tot AS (SELECT type_id, count(*) AS patients FROM typed GROUP BY type_id),
             rep AS (SELECT t.type_id, x.symptom, count(*) AS reports FROM typed t JOIN dx x USING (patient_id)
                     WHERE x.last_report >= t.first_dose GROUP BY t.type_id, x.symptom)
        SELECT r.type_id, r.symptom, CAST(r.reports AS DOUBLE) / t.patients AS frequency
        FROM rep r JOIN tot t USING (type_id) ORDER BY r.type_id, r.symptom""",
}

# The view the script creates: patients whose dose count (doses matched to sessions on
# the same date at any station) equals their vaccine's required doses.
FULLY_VACCINATED_VIEW = """
    CREATE OR REPLACE TEMP VIEW fully_vaccinated AS
    WITH req AS (SELECT s.session_date, t.doses AS required, count(*) AS sessions
                 FROM vaccination s JOIN batch b ON b.batch_id = s.batch_id
                 JOIN vaccine_type t ON t.type_id = b.type_id GROUP BY s.session_date, t.doses),
         n AS (SELECT /*+ BROADCAST(req) */ patient_id, required, sum(sessions) AS vaccination_status
               FROM attendance JOIN req USING (session_date) GROUP BY patient_id, required)
    SELECT p.patient_id, p.name, p.birthday, p.gender, CAST(n.vaccination_status AS BIGINT) AS vaccination_status
    FROM patient p JOIN n USING (patient_id) WHERE n.vaccination_status = n.required"""

SAMPLE_ARGS = {"day": dt.date(2021, 5, 10), "weekday": "Wednesday", "role": "doctor", "after": dt.date(2021, 5, 10)}


def register_views(t: Tables, loaded: bool = False) -> None:
    """Names every table so that SQL reaches it without a database (temp views of the session).

    Repeated rows count once. ``loaded`` tells that the tables come from a load, which has removed them.
    """
    for name in TABLE_NAMES:
        (t[name] if loaded else t[name].distinct()).createOrReplaceTempView(name)


def run_sample_queries(t: Tables, args: dict | None = None, loaded: bool = False) -> dict[str, DataFrame]:
    """Names the tables, creates the view and returns each sample query's result; see :func:`register_views`."""
    spark = t.spark
    args = {**SAMPLE_ARGS, **(args or {})}
    register_views(t, loaded)
    spark.sql(FULLY_VACCINATED_VIEW)
    out: dict[str, DataFrame] = {}
    for name, sql in SAMPLE_QUERIES.items():
        used = {k: v for k, v in args.items() if f":{k}" in sql}
        df = spark.sql(sql, args=used)
        if name == "stock_by_station_type":
            df.createOrReplaceTempView("stock_by_station_type")
        out[name] = df
    out["fully_vaccinated"] = spark.table("fully_vaccinated")
    return out


def row_counts(results: dict[str, DataFrame], label: str = "report") -> DataFrame:
    """One row per result with its row count, as one lazy DataFrame."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias(label), "rows")
             for name, df in results.items()]
    return reduce(DataFrame.unionByName, parts)


def refresh_derived_tables(t: Tables, out_dir: str) -> dict[str, DataFrame]:
    """Replaces both derived tables, each with a dense 0-based ``index``, and returns what was stored.

    A table is a folder below ``out_dir`` that keeps its name. Readers use ``sources.read_version``: until the
    last row of a new version is stored they get the old one, and so they do if a refresh fails.
    """
    derived = {"patient_symptoms": safety.patient_symptoms(t), "patient_vaccine_info": coverage.dose_pairs(t)}
    return {name: write_version(with_row_index(df), f"{out_dir}/{name}") for name, df in derived.items()}


def run_analysis_script(t: Tables, out_dir: str, worker: str | None = None,
                        as_of: dt.date | str = "2021-06-01") -> DataFrame:
    """Writes the two derived tables and every report of the analysis run under ``out_dir``.

    All reports are computed from the same table DataFrames (one file listing per table). Those that build
    on another output read its stored rows.
    Returns one row per written output with its row count, read back from storage.
    """
    written = refresh_derived_tables(t, out_dir)
    t = t.replace(**written)
    reports = {
        "top_symptoms_by_gender": lambda: safety.top_symptoms_by_gender(t),
        "patient_age_groups": lambda: coverage.patient_age_groups(t, as_of),
        "patient_dose_counts": lambda: coverage.patient_dose_counts(t, as_of, written["patient_age_groups"]),
        "coverage_by_age": lambda: coverage.coverage_by_age(t, as_of, written["patient_dose_counts"]),
        "coverage_totals_by_age": lambda: coverage.coverage_totals_by_age(t, as_of, written["patient_dose_counts"]),
        "symptom_bands": lambda: safety.symptom_bands(t),
        "session_utilization": lambda: logistics.session_utilization(t),
        "reserve_estimate": lambda: logistics.reserve_estimate(t, written["session_utilization"]),
        "cumulative_vaccinated": lambda: coverage.cumulative_vaccinated(t),
        "cumulative_two_doses": lambda: coverage.cumulative_two_doses(t),
        "uptake_timeline": lambda: coverage.uptake_timeline(t),
    }
    if worker is not None:
        reports["trace_contacts"] = lambda: staffing.trace_contacts(t, worker)
    for name, report in reports.items():
        written[name] = write_version(report(), f"{out_dir}/{name}")
    return row_counts(written, "output")


def run_sql_script(t: Tables, out_dir: str) -> DataFrame:
    """Loads and declares the tables, then stores the result of each sample query and of the view.

    Returns one row per stored result with its row count, read back from storage.
    """
    load_tables(t, f"{out_dir}/store")
    results = run_sample_queries(declare_tables(t.spark, f"{out_dir}/store"), loaded=True)
    return row_counts({name: write_version(df, f"{out_dir}/{name}") for name, df in results.items()}, "query")
