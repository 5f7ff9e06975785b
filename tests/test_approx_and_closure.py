"""Approximate analyses stay within their stated error of the exact answers, and the
contact closure equals a breadth-first search done by brute force."""

from __future__ import annotations

import os
from collections import defaultdict, deque

import duckdb
from pyspark.sql import functions as F

from dosewise import jobs
from dosewise.catalog import Tables, table_path
from dosewise.plans import approx, safety, staffing


def test_approx_patients_per_type(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    con = duckdb.connect()
    exact = dict(con.execute(f"""
        WITH s AS (SELECT DISTINCT * FROM '{table_path(root, "vaccination")}')
        SELECT b.type_id, count(DISTINCT a.patient_id) FROM '{table_path(root, "attendance")}' a
        JOIN s USING (session_date, station) JOIN '{table_path(root, "batch")}' b ON b.batch_id = s.batch_id
        GROUP BY b.type_id""").fetchall())
    got = {r["type_id"]: r["patients_estimate"] for r in jobs.approx_patients_per_type(spark, root).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_approx_symptom_frequency(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    exact = {(r["type_id"], r["symptom"]): r["frequency"] for r in jobs.symptom_frequency(spark, root).collect()}
    got = {(r["type_id"], r["symptom"]): r["frequency"] for r in jobs.approx_symptom_frequency(spark, root).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.1 * v for k, v in exact.items())


def test_approx_utilization_quantiles(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    values = sorted(r["utilization"] for r in jobs.session_utilization(spark, root).collect() if r["utilization"] is not None)
    n = len(values)
    for r in jobs.approx_utilization_quantiles(spark, root).collect():
        lo = sum(1 for v in values if v < r["utilization"])
        hi = sum(1 for v in values if v <= r["utilization"])
        assert lo - 0.01 * n <= r["q"] * n <= hi + 0.01 * n


def brute_force_closure(t: Tables, worker: str, start: str, end: str, k: int) -> dict[str, int]:
    staff_ids = {r["staff_id"] for r in t.staff.select("staff_id").collect()}
    patient_ids = {r["patient_id"] for r in t.patient.select("patient_id").collect()}
    staff_slots = defaultdict(set)
    for r in t.shift.collect():
        if r["staff_id"] in staff_ids:
            staff_slots[r["staff_id"]].add((r["weekday"], r["station"]))
    patient_slots = defaultdict(set)
    for r in t.attendance.collect():
        d = r["session_date"].isoformat()
        if start <= d < end and r["patient_id"] in patient_ids:
            patient_slots[r["patient_id"]].add((r["session_date"].strftime("%A"), r["station"]))
    by_slot_staff, by_slot_patient = defaultdict(set), defaultdict(set)
    for s, slots in staff_slots.items():
        for slot in slots:
            by_slot_staff[slot].add(s)
    for p, slots in patient_slots.items():
        for slot in slots:
            by_slot_patient[slot].add(p)

    def neighbours(x):
        out = set()
        for slot in staff_slots.get(x, ()):
            out |= by_slot_staff[slot] | by_slot_patient[slot]
        for slot in patient_slots.get(x, ()):
            out |= by_slot_staff[slot]
        return out

    hops, queue = {worker: 0}, deque([worker])
    while queue:
        x = queue.popleft()
        if hops[x] == k:
            continue
        for y in neighbours(x):
            if y not in hops:
                hops[y] = hops[x] + 1
                queue.append(y)
    return {p: h for p, h in hops.items() if h >= 1}


def test_contact_closure_matches_brute_force(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    t = Tables.open(spark, root)
    worker = jobs.traced_worker(t)
    got = {r["person_id"]: r["hops"] for r in staffing.contact_closure(t, worker).collect()}
    assert got == brute_force_closure(t, worker, "2021-05-05", "2021-05-15", 3)
    assert got


def test_distinct_patients_of_small_groups(spark):
    """Five patients each in thousands of groups: every estimate rounds to five."""
    ids = spark.range(50_000).select((F.col("id") / 5).cast("long").alias("g"), F.concat(F.lit("p"), F.col("id")).alias("patient_id"))
    counts = ids.unionByName(ids).groupBy("g").agg(approx._distinct_patients(approx.LG_REGISTERS).alias("n"))
    assert counts.count() == 10_000 and counts.where("n != 5").count() == 0
