"""Bookings of next doses: every rule is checked against a plain reading of the same tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from dosewise.catalog import RAW_SCHEMAS, Tables
from dosewise.plans import appointments

D = dt.date
DAY, GAP = D(2021, 6, 1), 42


def assert_bookings_hold(t: Tables, rows) -> None:
    """Only due patients, each once, in sessions they can take; no batch overbooked; nobody left out needlessly."""
    batches = {b["batch_id"]: b for b in t.batch.distinct().collect()}
    required = {v["type_id"]: v["doses"] for v in t.vaccine_type.collect()}
    sessions = {(v["session_date"], v["station"]): v["batch_id"] for v in t.vaccination.collect()}
    had, rest = defaultdict(list), {b: (r["amount"] or 0) for b, r in batches.items()}
    for date, station, patient in set(map(tuple, t.attendance.select("session_date", "station", "patient_id").collect())):
        batch = sessions.get((date, station))
        if (date, station) in sessions and date < DAY:
            had[patient].append((date, station, batches[batch]["type_id"] if batch in batches else None))
            if batch in rest:
                rest[batch] -= 1
    due = {p: d for p, d in had.items() if len({k for *_, k in d}) == 1 and len(d) < (required.get(d[0][2]) or 0)}
    assert Counter(r["patient_id"] for r in rows) == Counter(list(due))
    by_station = defaultdict(list)
    for (date, station), batch in sessions.items():
        if DAY <= date < DAY + dt.timedelta(28) and batch in batches:
            by_station[station].append((date, station, batch))

    def can_take(patient):
        latest, kind = max(d for d, *_ in due[patient]), due[patient][0][2]
        for station in {s for _, s, _ in due[patient]}:
            for date, _, batch in by_station[station]:
                b = batches[batch]
                if b["type_id"] == kind and date >= latest + dt.timedelta(GAP) and (b["expires_on"] is None or b["expires_on"] >= date):
                    yield date, station, batch

    booked = Counter(r["batch_id"] for r in rows if r["batch_id"] is not None)
    assert all(n <= rest[b] for b, n in booked.items())
    for r in rows:
        assert (r["type_id"], r["doses_had"]) == (due[r["patient_id"]][0][2], len(due[r["patient_id"]]))
        session = r["session_date"], r["station"], r["batch_id"]
        if session == (None, None, None):
            assert all(rest[b] - booked[b] <= 0 for *_, b in can_take(r["patient_id"]))
        else:
            assert session in can_take(r["patient_id"])


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_bookings_keep_every_rule(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    if not os.path.isdir(root):
        pytest.skip(f"no {scale} tables")
    t = Tables.open(spark, root)
    rows = appointments.book_next_doses(t).collect()
    assert any(r["batch_id"] for r in rows)
    assert_bookings_hold(t, rows)


def made_up(spark, amounts, attendance):
    """Made up: two stations share a batch, a third has its own, one batch expires early and one has no amount."""
    june = lambda n: D(2021, 6, n)
    sessions = [(D(2021, 4, 1), "A", "OLD"), (D(2021, 4, 2), "B", "OLD"), (D(2021, 5, 30), "C", "OLD"),
                (june(2), "A", "B1"), (june(3), "B", "B1"), (june(9), "B", "B2"), (june(20), "A", "GONE"), (june(21), "A", "NONE"), (june(29), "A", "B2")]
    batches = [(b, n, "V1", "M", D(2021, 1, 1), D(2021, 6, 19) if b == "GONE" else None, "A") for b, n in amounts.items()]
    return Tables({
        "vaccine_type": spark.createDataFrame([("V1", "Alpha", 2, 0, 1)], RAW_SCHEMAS["vaccine_type"]),
        "batch": spark.createDataFrame(batches, RAW_SCHEMAS["batch"]),
        "vaccination": spark.createDataFrame(sessions, RAW_SCHEMAS["vaccination"]),
        "attendance": spark.createDataFrame(attendance, RAW_SCHEMAS["attendance"])})


def test_scarce_batches_go_round(spark):
    """Both stations want the same small batch; those left over move on to the next one."""
    came = [(D(2021, 4, 1), "A", f"P{i}") for i in range(5)] + [(D(2021, 4, 2), "B", f"Q{i}") for i in range(5)]
    came += [(D(2021, 5, 30), "C", "LATE"), (D(2021, 4, 1), "A", "DONE"), (D(2021, 4, 2), "B", "DONE"), came[0]]
    t = made_up(spark, {"OLD": 20, "B1": 7, "B2": 2, "GONE": 9, "NONE": None}, came)
    rows = appointments.book_next_doses(t).collect()
    assert_bookings_hold(t, rows)
    assert Counter(r["batch_id"] for r in rows) == {"B1": 7, "B2": 2, None: 2}
    assert "DONE" not in {r["patient_id"] for r in rows}


def test_without_stock_or_patients(spark):
    nothing_left = made_up(spark, {"OLD": 20, "B1": 0, "B2": None, "GONE": 1, "NONE": None}, [(D(2021, 4, 1), "A", "P")])
    assert [tuple(r) for r in appointments.book_next_doses(nothing_left).collect()] == [("P", "V1", 1, None, None, None)]
    assert appointments.book_next_doses(made_up(spark, {"OLD": 20, "B1": 5}, [])).collect() == []
