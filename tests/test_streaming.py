"""Streaming reports fed a folder of files in several micro-batches, stopped and resumed
from their checkpoint, must end equal to the batch report over all rows."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from dosewise import jobs
from dosewise.catalog import Tables
from dosewise.plans import coverage, facts, logistics, safety
from dosewise.streaming import jobs as s

from compare import assert_same, duck, spark_rows, sql_rows


def _split(spark, df, folder, parts):
    """Writes ``df`` as ``parts`` files in row order, then the first rows again at the
    end: a repeated, back-dated block arriving late."""
    rows = df.withColumn("_pos", F.monotonically_increasing_id())
    n = rows.count()
    step = n // parts + 1
    for i in range(parts):
        part = rows.where((F.col("_pos") >= i * step) & (F.col("_pos") < (i + 1) * step)).drop("_pos")
        part.coalesce(1).write.parquet(f"{folder}/part-{i:03d}")
    rows.where(F.col("_pos") < step // 3).drop("_pos").coalesce(1).write.parquet(f"{folder}/part-{parts:03d}")
    return [f"{folder}/part-{i:03d}" for i in range(parts + 1)]


@pytest.fixture(scope="module")
def odd(data_dir):
    root = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    if not os.path.isdir(root):
        root = os.path.join(data_dir, "sf0.001")
    return root


def _resume(spark, table, updates, key, odd, tmp, compact_every=s.COMPACT_EVERY):
    """Streams the first parts, stops, then resumes with the rest from the checkpoint."""
    t = Tables.open(spark, odd)
    src = f"{tmp}/src"
    os.makedirs(src)
    _split(spark, t[table], f"{tmp}/staged", 3)
    staged = sorted(os.listdir(f"{tmp}/staged"))
    for name in staged[:2]:
        os.rename(f"{tmp}/staged/{name}", f"{src}/{name}")
    sink, ck = f"{tmp}/sink", f"{tmp}/ck"
    s.run_changelog(updates(s.read_stream(spark, f"{src}/*", table, files_per_trigger=1)), sink, ck, key, compact_every=compact_every)
    for name in staged[2:]:
        os.rename(f"{tmp}/staged/{name}", f"{src}/{name}")
    s.run_changelog(updates(s.read_stream(spark, f"{src}/*", table, files_per_trigger=1)), sink, ck, key, compact_every=compact_every)
    return t, sink


def test_daily_doses_resume(spark, odd):
    tmp = tempfile.mkdtemp(prefix="stream-test-")
    t, sink = _resume(spark, "attendance", s.daily_dose_updates, s.DAILY_DOSES_KEY, odd, tmp)
    assert_same(spark_rows(s.daily_doses(spark, sink)), sql_rows(duck(odd), s.DAILY_DOSES_SQL))


def test_cumulative_vaccinated_resume(spark, odd):
    tmp = tempfile.mkdtemp(prefix="stream-test-")
    t, sink = _resume(spark, "attendance", s.first_dose_updates, s.FIRST_DOSE_KEY, odd, tmp)
    assert_same(spark_rows(s.cumulative_vaccinated(spark, sink)), sql_rows(duck(odd), coverage.CUMULATIVE_VACCINATED_SQL))


def test_batch_location_resume(spark, odd):
    tmp = tempfile.mkdtemp(prefix="stream-test-")
    t, sink = _resume(spark, "transport", s.batch_location_updates, s.LOCATION_KEY, odd, tmp)
    assert_same(spark_rows(s.batch_locations(spark, sink)), sql_rows(duck(odd), logistics.BATCH_LATEST_LOCATION_SQL))


def test_stock_balance_resume(spark, odd):
    tmp = tempfile.mkdtemp(prefix="stream-test-")
    t = Tables.open(spark, odd)
    _, sink = _resume(spark, "attendance", lambda df: s.stock_updates(df, facts.sessions(t)), s.STOCK_KEY, odd, tmp)
    assert_same(spark_rows(s.stock_by_station(spark, sink, t)), sql_rows(duck(odd), logistics.STOCK_BY_STATION_SQL))


def test_symptom_frequency_resume(spark, odd):
    tmp = tempfile.mkdtemp(prefix="stream-test-")
    t = Tables.open(spark, odd)
    _, sink = _resume(spark, "diagnosis", lambda df: s.symptom_report_updates(df, t.symptom, s.first_doses(t)), s.REPORTS_KEY, odd, tmp)
    assert_same(spark_rows(s.symptom_frequency(spark, sink, t)), sql_rows(duck(odd), safety.SYMPTOM_FREQUENCY_SQL))


def _stream_locations(spark, odd, **options):
    tmp = tempfile.mkdtemp(prefix="stream-test-")
    return _resume(spark, "transport", s.batch_location_updates, s.LOCATION_KEY, odd, tmp, **options)[1]


def test_readers_use_the_snapshot_and_later_changes_only(spark, odd):
    sink = _stream_locations(spark, odd, compact_every=2)
    files = s.batch_locations(spark, sink).inputFiles()
    assert not [f for f in files if "/changes/first/" in f]
    assert [f for f in files if "/snapshots/rows/" in f]
    assert_same(spark_rows(s.batch_locations(spark, sink)), sql_rows(duck(odd), logistics.BATCH_LATEST_LOCATION_SQL))


def test_a_compaction_stopped_halfway_loses_nothing(spark, odd, monkeypatch):
    """The rows of the new snapshot are stored, but its completion is never recorded."""
    def stopped(df, table_dir, stamp):
        df.write.parquet(f"{table_dir}/rows/{stamp}-stopped")
        raise RuntimeError("stopped for the test")

    tmp = tempfile.mkdtemp(prefix="stream-test-")
    read = lambda: s.daily_dose_updates(s.read_stream(spark, f"{odd}/attendance.parquet", "attendance"))
    with monkeypatch.context() as patch:
        patch.setattr(s, "write_version", stopped)
        with pytest.raises(Exception, match="stopped for the test"):
            s.run_changelog(read(), f"{tmp}/sink", f"{tmp}/ck", s.DAILY_DOSES_KEY, compact_every=1)
    expected = sql_rows(duck(odd), s.DAILY_DOSES_SQL)
    assert_same(spark_rows(s.daily_doses(spark, f"{tmp}/sink")), expected)
    s.run_changelog(read(), f"{tmp}/sink", f"{tmp}/ck", s.DAILY_DOSES_KEY, compact_every=1)
    assert_same(spark_rows(s.daily_doses(spark, f"{tmp}/sink")), expected)
    assert "/snapshots/rows/" in "".join(s.daily_doses(spark, f"{tmp}/sink").inputFiles())


@pytest.mark.parametrize("name,sql", [
    ("stream_critical_alerts", s.CRITICAL_ALERTS_SQL),
    ("stream_attendance_quarantine", s.ATTENDANCE_STATUS_SQL),
    ("stream_daily_doses", s.DAILY_DOSES_SQL),
])
def test_stream_jobs_resume_in_their_run_folder(spark, odd, name, sql):
    """A job run on half the rows, then again on all of them with some repeated, ends like one run."""
    tmp = tempfile.mkdtemp(prefix="stream-test-")
    t = Tables.open(spark, odd)
    table = "diagnosis" if name == "stream_critical_alerts" else "attendance"
    for other in t:
        if other != table:
            t[other].write.parquet(f"{tmp}/{other}.parquet")
    half = F.xxhash64("patient_id") % 2 == 0
    t[table].where(half).write.parquet(f"{tmp}/{table}.parquet")
    first = getattr(jobs, name)(spark, tmp, f"{tmp}/run").count()
    t[table].where(~half | half.isNull()).unionByName(t[table].limit(50)).write.mode("append").parquet(f"{tmp}/{table}.parquet")
    found = getattr(jobs, name)(spark, tmp, f"{tmp}/run")
    assert 0 < first < found.count()
    assert_same(spark_rows(found), sql_rows(duck(odd), sql))
