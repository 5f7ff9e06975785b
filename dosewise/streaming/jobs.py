"""Structured Streaming versions of the campaign reports.

Each report is a streaming plan over one table read as a stream of appended Parquet
files, joined to static tables where needed, plus a reader that turns the sink into the
current result. Two sinks are used:

* **changelog** (aggregations, update mode): each micro-batch appends its updated rows
  tagged with the micro-batch id; the current value of a key is its rows from the
  highest id. A micro-batch replayed after a failure appends identical rows, which the
  reader collapses, so restarts never double count. Once the changes outnumber the
  current rows, the current rows are stored as a snapshot, and later changes go to a
  folder that belongs to it. Readers need only the newest snapshot and its changes.
* **files** (append-only results): Spark's exactly-once file sink.

State (deduplication sets, per-key aggregates, latest legs) lives in the checkpoint,
so a stopped query resumes where it left off. No watermark is set: late rows must
still count, so state is kept for every key.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.utils import AnalysisException

from dosewise.catalog import RAW_SCHEMAS, Tables
from dosewise.functions import date_label, parse_date_cell
from dosewise.operators import latest_per_key, running_count
from dosewise.plans import facts
from dosewise.sources import newest_version, write_version

BATCH_COL = "_micro_batch"
COMPACT_EVERY = 20

# The stateful function below runs in Python workers; shipping this module by value lets
# it run on executors where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_stream(spark: SparkSession, path: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """Streams the Parquet files under ``path`` (a folder or a glob) with the table's schema.

    A single table file is streamed through a glob that matches only it, because the
    file source watches folders or patterns, not files.
    """
    if path.endswith(".parquet"):
        path = path[:-1] + "[t]"
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def run_changelog(
    df: DataFrame, sink: str, checkpoint: str, key: Sequence[str], available_now: bool = True,
    compact_every: int = COMPACT_EVERY,
) -> None:
    """Runs an update-mode streaming plan, appending each micro-batch's updated rows.

    ``key`` names the columns whose rows a later micro-batch replaces. After every
    ``compact_every`` micro-batches the changelog is compacted if it has grown enough.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changes = _changes_dir(sink, newest_version(spark, f"{sink}/snapshots"))
        batch.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint")).write.mode("append").parquet(changes)
        if (batch_id + 1) % compact_every == 0:
            compact(spark, sink, key, batch_id)

    writer = df.writeStream.outputMode("update").foreachBatch(append).option("checkpointLocation", checkpoint)
    _run(writer, available_now)


def _changes_dir(sink: str, snapshot: str | None) -> str:
    return f"{sink}/changes/{snapshot or 'first'}"


def _snapshot_and_changes(spark: SparkSession, sink: str) -> tuple[DataFrame | None, DataFrame | None]:
    """The newest complete snapshot and the changes made since; None for what does not exist yet."""
    newest = newest_version(spark, f"{sink}/snapshots")
    snapshot = spark.read.parquet(f"{sink}/snapshots/rows/{newest}") if newest else None
    try:
        return snapshot, spark.read.parquet(_changes_dir(sink, newest))
    except AnalysisException:
        if snapshot is None:
            raise
        return snapshot, None


def compact(spark: SparkSession, sink: str, key: Sequence[str], batch_id: int) -> bool:
    """Stores the current rows as a new snapshot once the changes since the last are at least as many.

    Each snapshot therefore costs no more than the changes it replaces, and a reader sees at
    most about twice the current rows. A snapshot counts only when it is complete: if this is
    stopped halfway, the earlier snapshot and its changes, which are kept, still hold everything.
    Returns whether a snapshot was stored.
    """
    snapshot, changes = _snapshot_and_changes(spark, sink)
    if changes is None or (snapshot is not None and changes.count() < snapshot.count()):
        return False
    write_version(_latest_rows(snapshot, changes, key), f"{sink}/snapshots", stamp=f"{batch_id:019d}")
    return True


def _latest_rows(snapshot: DataFrame | None, changes: DataFrame | None, key: Sequence[str]) -> DataFrame:
    """For each key, the distinct rows of its latest micro-batch."""
    if changes is None:
        return snapshot
    log = changes if snapshot is None else snapshot.unionByName(changes)
    return latest_per_key(log.distinct(), key, BATCH_COL)


def run_files(df: DataFrame, sink: str, checkpoint: str, available_now: bool = True, partition_by: str | None = None) -> None:
    """Runs an append-mode streaming plan into Spark's exactly-once Parquet file sink.

    ``partition_by`` gives each value of a column a folder of its own.
    """
    writer = df.writeStream.outputMode("append").format("parquet").option("path", sink).option(
        "checkpointLocation", checkpoint
    )
    _run(writer.partitionBy(partition_by) if partition_by else writer, available_now)


def _run(writer, available_now: bool) -> None:
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    query.awaitTermination()


def current(spark: SparkSession, sink: str, key: Sequence[str]) -> DataFrame:
    """The current rows of a changelog: for each key, the rows of its latest micro-batch."""
    return _latest_rows(*_snapshot_and_changes(spark, sink), key).drop(BATCH_COL)


# Daily doses per station
DAILY_DOSES_KEY = ("session_date", "station")


def daily_dose_updates(attendance: DataFrame) -> DataFrame:
    rows = attendance.dropDuplicates(["session_date", "station", "patient_id"])
    return rows.groupBy("session_date", "station").agg(F.count(F.lit(1)).alias("doses"))


def daily_doses(spark: SparkSession, sink: str) -> DataFrame:
    return current(spark, sink, DAILY_DOSES_KEY)


# Running number of people with a first dose
FIRST_DOSE_KEY = ("patient_id",)


def first_dose_updates(attendance: DataFrame) -> DataFrame:
    return attendance.groupBy("patient_id").agg(F.min("session_date").alias("first_date"))


def cumulative_vaccinated(spark: SparkSession, sink: str) -> DataFrame:
    firsts = current(spark, sink, FIRST_DOSE_KEY)
    out = running_count(firsts.select(F.col("first_date").alias("date")), "date")
    return out.select("date", date_label("date").alias("label"), "total")


# Latest location of every batch
LOCATION_KEY = ("batch_id",)
LEG_COLS = ["to_station", "from_station", "arrived_on", "departed_on"]
LEG_STATE = "to_station array<string>, from_station array<string>, arrived_on date, departed_on array<date>"
LEG_OUT = "batch_id string, to_station string, arrived_on date, legs bigint"


def _latest_legs(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keeps, per batch, the distinct legs with the latest arrival date; legs without one don't count.

    Most batches have a few legs only, for which plain values are many times faster than operations on frames.
    """
    latest, legs = None, set()
    if state.exists:
        to_station, from_station, latest, departed_on = state.get
        legs = set(zip(to_station, from_station, departed_on))
    for frame in frames:
        for to, origin, arrived, departed in zip(*(frame[c].tolist() for c in LEG_COLS)):
            if arrived is None or (latest is not None and arrived < latest):
                continue
            if arrived != latest:
                latest, legs = arrived, set()
            legs.add((to, origin, departed))
    if not legs:
        return
    to_station, from_station, departed_on = map(list, zip(*legs))
    state.update((to_station, from_station, latest, departed_on))
    places = Counter(to_station)
    yield pd.DataFrame({"batch_id": key[0], "to_station": list(places), "arrived_on": latest, "legs": list(places.values())})


def batch_location_updates(transport: DataFrame) -> DataFrame:
    """Per batch, the current latest legs, re-emitted whenever the batch gets a new leg."""
    return transport.groupBy("batch_id").applyInPandasWithState(
        _latest_legs, LEG_OUT, LEG_STATE, "update", GroupStateTimeout.NoTimeout
    )


def batch_locations(spark: SparkSession, sink: str) -> DataFrame:
    return current(spark, sink, LOCATION_KEY).select("batch_id", "to_station", "arrived_on", "legs")


# Stock balance per station
STOCK_KEY = ("station", "batch_id")


def stock_updates(attendance: DataFrame, sessions: DataFrame) -> DataFrame:
    """Doses given per station and batch; ``sessions`` are distinct."""
    rows = attendance.dropDuplicates(["session_date", "station", "patient_id"])
    used = rows.join(sessions, facts.SESSION_KEY, "inner")
    return used.groupBy("station", "batch_id").agg(F.count(F.lit(1)).alias("given"))


def stock_by_station(spark: SparkSession, sink: str, t: Tables) -> DataFrame:
    given = current(spark, sink, STOCK_KEY)
    used = given.join(t.batch.select("batch_id", "type_id", "amount"), "batch_id", "left").select(
        "station", "type_id", (F.col("amount") - F.col("given")).alias("doses_left")
    )
    unused = t.batch.join(facts.sessions(t).select("batch_id"), "batch_id", "left_anti").select(
        "station", "type_id", F.col("amount").cast("bigint").alias("doses_left")
    )
    return used.unionByName(unused).groupBy("station").agg(F.sum("doses_left").cast("bigint").alias("doses_left"))


# Symptom frequency per vaccine type
REPORTS_KEY = ("type_id", "symptom")


def first_doses(t: Tables) -> DataFrame:
    """The date of each patient's first dose of each listed vaccine type."""
    doses = facts.listed_type_doses(t, distinct=False)
    return doses.groupBy("type_id", "patient_id").agg(F.min("session_date").alias("first_dose"))


def symptom_report_updates(diagnosis: DataFrame, symptoms: DataFrame, firsts: DataFrame) -> DataFrame:
    """Distinct reporting patients per (type, symptom), counted as diagnoses arrive."""
    dx = diagnosis.select("patient_id", "symptom", parse_date_cell("diagnosed_on").alias("diagnosed_on")).where(
        F.col("patient_id").isNotNull() & F.col("symptom").isNotNull() & F.col("diagnosed_on").isNotNull()
    )
    listed = dx.join(symptoms.select("symptom"), "symptom", "left_semi")
    hits = listed.join(firsts, "patient_id", "inner").where(F.col("diagnosed_on") >= F.col("first_dose"))
    reporters = hits.select("type_id", "symptom", "patient_id").dropDuplicates(["type_id", "symptom", "patient_id"])
    return reporters.groupBy("type_id", "symptom").agg(F.count(F.lit(1)).alias("reports"))


def symptom_frequency(spark: SparkSession, sink: str, t: Tables) -> DataFrame:
    reports = current(spark, sink, REPORTS_KEY)
    totals = facts.listed_type_doses(t, distinct=False).groupBy("type_id").agg(
        F.count_distinct("patient_id").alias("patients")
    )
    out = reports.join(totals, "type_id").select(
        "type_id", "symptom", (F.col("reports") / F.col("patients")).alias("frequency")
    )
    return out.orderBy("type_id", "symptom")


# Critical alerts
ALERT_COLS = ["patient_id", "symptom", "diagnosed_on", "session_date", "station", "batch_id"]


def critical_alerts(diagnosis: DataFrame, symptoms: DataFrame, doses: DataFrame) -> DataFrame:
    """One alert row per new critical diagnosis and each dose given on or before it."""
    dx = diagnosis.select("patient_id", "symptom", parse_date_cell("diagnosed_on").alias("diagnosed_on")).where(
        F.col("patient_id").isNotNull() & F.col("symptom").isNotNull() & F.col("diagnosed_on").isNotNull()
    )
    critical = symptoms.where(F.col("criticality") == 1).select("symptom")
    alerts = dx.join(critical, "symptom", "left_semi").dropDuplicates(["patient_id", "symptom", "diagnosed_on"])
    doses = doses.select(F.col("patient_id").alias("_pid"), "session_date", "station", "batch_id")
    cond = (F.col("patient_id") == F.col("_pid")) & (F.col("session_date") <= F.col("diagnosed_on"))
    return alerts.join(doses, cond, "left").select(*ALERT_COLS)


# Attendance validation
def attendance_status(attendance: DataFrame, patients: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each new distinct attendance row with status valid, unknown_patient or unknown_session.

    ``patients`` holds the distinct known ids, ``sessions`` the distinct dates and stations.
    """
    rows = attendance.dropDuplicates(["session_date", "station", "patient_id"])
    people = patients.withColumn("_known_patient", F.lit(True))
    sess = sessions.withColumn("_known_session", F.lit(True))
    flagged = rows.join(people, "patient_id", "left").join(sess, facts.SESSION_KEY, "left")
    status = (
        F.when(F.col("_known_patient").isNull(), "unknown_patient")
        .when(F.col("_known_session").isNull(), "unknown_session")
        .otherwise("valid")
    )
    return flagged.select("session_date", "station", "patient_id", status.alias("status"))


# Reference SQL (DuckDB) for the final results, over views named like the tables.
DAILY_DOSES_SQL = """
SELECT session_date, station, count(*) AS doses FROM (SELECT DISTINCT * FROM attendance) GROUP BY 1, 2
"""

CRITICAL_ALERTS_SQL = f"""
WITH {facts.DOSES_CTE.strip()},
{facts.VALID_DIAGNOSES_CTE.strip()},
alerts AS (SELECT x.* FROM valid_dx x JOIN symptom s ON s.symptom = x.symptom WHERE s.criticality = 1)
SELECT a.patient_id, a.symptom, a.diagnosed_on, d.session_date, d.station, d.batch_id
FROM alerts a LEFT JOIN doses d ON d.patient_id = a.patient_id AND d.session_date <= a.diagnosed_on
"""

ATTENDANCE_STATUS_SQL = """
SELECT a.session_date, a.station, a.patient_id,
  CASE WHEN a.patient_id NOT IN (SELECT patient_id FROM patient) THEN 'unknown_patient'
       WHEN NOT EXISTS (SELECT 1 FROM vaccination v WHERE v.session_date = a.session_date AND v.station = a.station)
       THEN 'unknown_session' ELSE 'valid' END AS status
FROM (SELECT DISTINCT * FROM attendance) a
"""
