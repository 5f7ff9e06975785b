"""Transfers, attendance forecasts and recalls: every limit of a plan is checked on whole tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from dosewise.catalog import RAW_SCHEMAS, Tables
from dosewise.plans import facts, supply

from compare import assert_same, duck, spark_rows, sql_rows

D = dt.date


def assert_plan_holds(transfers, balance):
    """Nobody sends or gets too much, the smaller side is used up, and rows are few."""
    sent, got, rows, pairs = defaultdict(int), defaultdict(int), defaultdict(int), set()
    for r in transfers:
        assert r["doses"] >= 1
        sent[r["type_id"], r["from_station"]] += r["doses"]
        got[r["type_id"], r["to_station"]] += r["doses"]
        rows[r["type_id"]] += 1
        pairs.add((r["type_id"], r["from_station"], r["to_station"]))
    assert len(pairs) == len(transfers)
    surplus, shortage, stations = defaultdict(int), defaultdict(int), defaultdict(int)
    for (station, kind), n in balance.items():
        surplus[kind] += max(n, 0)
        shortage[kind] += max(-n, 0)
        stations[kind] += n != 0
    assert all(n <= balance[station, kind] for (kind, station), n in sent.items())
    assert all(n <= -balance[station, kind] for (kind, station), n in got.items())
    for kind in stations:
        assert sum(n for (k, _), n in sent.items() if k == kind) == min(surplus[kind], shortage[kind])
        assert rows[kind] <= stations[kind]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_transfers_keep_every_limit(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    if not os.path.isdir(root):
        pytest.skip(f"no {scale} tables")
    t = Tables.open(spark, root)
    balance = supply.stock_balance(t, "2021-06-01", "2021-06-15")
    assert_same(spark_rows(balance), sql_rows(duck(root), supply.STOCK_BALANCE_SQL))
    transfers = supply.plan_stock_transfers(t).collect()
    assert transfers
    assert_plan_holds(transfers, {(r["station"], r["type_id"]): r["balance"] for r in balance.collect()})
    assert_same(spark_rows(supply.batch_recall(t)), sql_rows(duck(root), supply.BATCH_RECALL_SQL))


def test_transfers_with_ties_and_without_stock(spark):
    """Made up: equal surpluses and shortages whose ends coincide, and a type that nobody has."""
    made, keeps, day = D(2021, 1, 1), D(2022, 1, 1), D(2021, 6, 2)
    batches = [("B1", 2, "V1", "M", made, keeps, "A"), ("B2", 2, "V1", "M", made, keeps, "B"), ("B3", 0, "V1", "M", made, keeps, "C"),
               ("B4", 0, "V1", "M", made, keeps, "D"), ("B5", 0, "V2", "M", made, keeps, "C"), ("B6", None, "V2", "M", made, keeps, "A")]
    t = Tables({
        "batch": spark.createDataFrame(batches, RAW_SCHEMAS["batch"]),
        "vaccination": spark.createDataFrame([(day, "C", "B3"), (day, "D", "B4"), (day, "E", "B5")], RAW_SCHEMAS["vaccination"]),
        "attendance": spark.createDataFrame([(day, s, f"P{i}") for s in "CDE" for i in range(2)], RAW_SCHEMAS["attendance"])})
    got = supply.plan_stock_transfers(t).collect()
    assert sorted((r["from_station"], r["to_station"], r["doses"]) for r in got) == [("A", "C", 2), ("B", "D", 2)]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_the_plain_one_and_ignores_later_attendance(spark, data_dir, scale):
    t = Tables.open(spark, os.path.join(data_dir, scale))
    forecast = supply.forecast_session_attendance(t).cache()
    past = facts.sessions(t).where("session_date < '2022-02-01'").join(
        facts.attendance_rows(t).groupBy("session_date", "station").count(), ["session_date", "station"], "left").fillna(0)
    mean = past.agg(F.avg("count")).first()[0]
    plain = {r[0]: r[1] for r in past.groupBy("station").agg(F.avg("count")).collect()}
    rows = forecast.collect()
    assert len(rows) == facts.sessions(t).where("session_date between '2022-02-01' and '2022-02-28'").count()
    assert all(r["predicted"] >= 0 for r in rows)
    error = sum(abs(r["predicted"] - r["attendees"]) for r in rows)
    assert error <= 0.8 * sum(abs(plain.get(r["station"], mean) - r["attendees"]) for r in rows)
    later = supply.forecast_session_attendance(t.replace(attendance=t.attendance.where("session_date < '2022-02-01'")))
    assert_same(spark_rows(later, ["attendees"]), spark_rows(forecast, ["attendees"]))
    assert later.agg(F.sum("attendees")).first()[0] == 0
