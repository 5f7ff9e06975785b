"""Steps over whole tables shuffle and hold no more than they need, whatever the size of the tables."""

from __future__ import annotations

import datetime as dt
import re
import time

import pandas as pd
import pytest
from pyspark.sql import functions as F
from dosewise.catalog import RAW_SCHEMAS, TABLE_NAMES, Tables
from dosewise.operators import split_by_hash
from dosewise.plans import coverage, erasure, logistics, records, safety, script
from dosewise.sources import new_run_dir, stored_rows, with_row_index
from dosewise.streaming import jobs as streaming

DAY = dt.date(2021, 5, 11)


@pytest.fixture(scope="module")
def t(spark):
    """A few rows per table, made up for the test: p1 had both doses of V1 and a critical symptom, p2 one dose."""
    rows = {
        "vaccine_type": [("V1", "one", 2, 0, 5)], "batch": [("b", 10, "V1", "m", DAY, DAY, "s")], "symptom": [("ache", 1)],
        "vaccination": [(DAY, "s", "b"), (dt.date(2021, 6, 11), "s", "b")],
        "patient": [("p1", "A", DAY, "F"), ("p2", "B", DAY, "M"), ("p3", "C", DAY, "F"), ("p3", "D", DAY, "F"), (None, "E", DAY, "F")],
        "attendance": [(DAY, "s", "p1"), (DAY, "s", "p1"), (dt.date(2021, 6, 11), "s", "p1"), (DAY, "s", "p2"), (DAY, "s", None)],
        "diagnosis": [("p1", "ache", "2021-05-12"), ("p2", "ache", "2021-05-01")],
    }
    return Tables({name: spark.createDataFrame(rows.get(name, []), RAW_SCHEMAS[name]) for name in TABLE_NAMES})


@pytest.fixture
def shuffled_joins(spark):
    """Joins are planned as for tables too large to be sent to all tasks."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_are_split_by_hash_without_a_shuffle(spark, shuffled_joins):
    hashes = stored_rows(spark.range(0, 100, 7).selectExpr("xxhash64(id) AS _hash"))
    alike, others = split_by_hash(spark.range(100), F.xxhash64("id"), hashes)
    assert "hashpartitioning" not in plan(alike) + plan(others)
    assert [r["id"] for r in alike.collect()] == list(range(0, 100, 7)) and others.count() == 85


def test_rows_left_are_numbered_without_a_sort(spark):
    rows = spark.range(5000).selectExpr("id AS index", "id AS was")
    gone = "was % 7 = 0 OR was BETWEEN 1000 AND 2100"
    left = erasure._renumbered(rows.where(f"NOT ({gone})"), rows.where(gone).select("index"), 4999)
    assert "rangepartitioning" not in plan(left)
    found = sorted(tuple(r) for r in left.collect())
    assert found == list(enumerate(i for i in range(5000) if i % 7 and not 1000 <= i <= 2100))


def test_first_export_is_stored_without_a_shuffle(t, spark, shuffled_joins, monkeypatch):
    plans, write = [], records.write_version
    monkeypatch.setattr(records, "write_version", lambda df, path: plans.append(plan(df)) or write(df, path))
    report = records.apply_export(spark, new_run_dir(spark, "export-test"), {"vaccination": t.vaccination})
    assert "Exchange" not in plans[0] and report.first()[1:] == (0, 2, 0, 0, 0, 2)


def test_symptoms_and_patients_are_shuffled_once(t, shuffled_joins):
    found = safety.patient_symptoms(t)
    assert plan(found).count("Exchange hashpartitioning") == 2
    assert sorted(r["patient_id"] for r in found.collect()) == ["p1", "p2"]


def test_analysis_reports_read_stored_outputs(t, spark, monkeypatch):
    calls = []
    for module, name in ((coverage, "patient_age_groups"), (coverage, "patient_dose_counts"), (logistics, "session_utilization")):
        step = getattr(module, name)
        monkeypatch.setattr(module, name, lambda *args, name=name, step=step: calls.append(name) or step(*args))
    found = {r["output"]: r["rows"] for r in script.run_analysis_script(t, new_run_dir(spark, "analysis-test")).collect()}
    assert sorted(calls) == ["patient_age_groups", "patient_dose_counts", "session_utilization"]
    assert (found["patient_symptoms"], found["patient_age_groups"], found["coverage_totals_by_age"]) == (2, 5, 5)


def test_row_index_is_read_from_compressed_files(spark):
    rows = with_row_index(spark.range(1000, numPartitions=7).selectExpr("id AS v"), order_by=["v"])
    assert rows.inputFiles() and all(r["index"] == r["v"] for r in rows.collect())


def test_sample_queries_do_not_look_for_repeats_in_loaded_tables(t, shuffled_joins):
    unique = t.replace(**{name: t[name].distinct().localCheckpoint() for name in ("attendance", "patient")})
    found = script.run_sample_queries(unique, loaded=True)
    for name in ("stock_by_station_type", "stock_by_station", "fully_vaccinated"):
        keys = re.findall(r"hashpartitioning\(([^)]*)\)", plan(found[name]))
        assert keys and not any("session_date" in k and "patient_id" in k for k in keys)
    assert [r["patient_id"] for r in found["fully_vaccinated"].collect()] == ["p1"]


def test_doses_are_dealt_out_by_patient_in_parts_of_bounded_size(t, shuffled_joins):
    found = coverage.fully_vaccinated(t)
    assert "hashpartitioning(session_date" not in plan(found).split("BroadcastExchange")[0]
    assert [tuple(r) for r in found.collect()] == [("p1", "A", DAY, "F", 2)]
    assert coverage._dealt_by_patient(t, rows=1).attendance.rdd.getNumPartitions() >= 5


def test_only_doses_of_critical_cases_are_compared(t, shuffled_joins):
    found = safety.critical_case_doses(t)
    steps = plan(found)
    assert steps.index("HashAggregate") < steps.index("LeftSemi")
    assert sorted(r["session_date"] for r in found.collect()) == [DAY, dt.date(2021, 6, 11)]


class State:
    """Stands for the state that Spark keeps for one batch."""

    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value


def test_latest_legs_of_many_batches_take_little_time():
    legs = pd.DataFrame({"to_station": ["s", "s", "r", None], "from_station": ["a", None, "a", "a"], "arrived_on": [DAY, DAY, dt.date(2021, 1, 1), None],
                         "departed_on": [None, DAY, DAY, DAY]}, dtype=object)
    begun = time.process_time()
    for i in range(2000):
        state = State()
        for _ in range(2):
            [found] = streaming._latest_legs((f"b{i}",), iter([legs]), state)
    assert time.process_time() - begun < 8
    assert found.values.tolist() == [["b1999", "s", DAY, 2]]
