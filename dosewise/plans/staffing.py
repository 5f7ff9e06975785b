"""Staffing and contact tracing.

Contacts are found through *slots*: a (weekday, station) pair. Staff occupy the slots of
their shift rows; patients occupy the slot of each dose given in the tracing period.
Every query works on sets of slots with semi-joins, so no person x person pairs are
formed except where a per-person count is the result itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewise.catalog import Tables
from dosewise.functions import as_date, weekday_name, weekday_of
from dosewise.sources import pin

STAFF_COLS = ["staff_id", "name", "phone", "role", "vaccination_status", "station"]
TRACE_START, TRACE_END = "2021-05-05", "2021-05-15"


def _home_shifts(t: Tables) -> DataFrame:
    """Distinct (staff_id, station, weekday) of shifts worked at the staff member's home station."""
    home = t.staff.select("staff_id", "station").distinct()
    return t.shift.select("staff_id", "station", "weekday").distinct().join(home, ["staff_id", "station"], "left_semi")


def staff_on_duty(t: Tables, day: dt.date | str = "2021-05-10") -> DataFrame:
    """Staff with a home-station shift on ``day``'s weekday where that station holds a session."""
    wd = weekday_of(day)
    shifts = _home_shifts(t).where(F.col("weekday") == wd).select("staff_id", "station")
    open_stations = t.vaccination.where(F.col("session_date") == as_date(day)).select("station")
    staff = t.staff.select(*STAFF_COLS).distinct()
    return staff.join(shifts, ["staff_id", "station"], "left_semi").join(open_stations, "station", "left_semi").select(
        *STAFF_COLS
    )


def unvaccinated_staff_on_duty(t: Tables, day: dt.date | str = "2021-05-10") -> DataFrame:
    """Staff on duty on ``day`` whose vaccination status is recorded as 0."""
    return staff_on_duty(t, day).where(F.col("vaccination_status") == 0)


def staff_by_weekday(t: Tables, weekday: str = "Wednesday", role: str = "doctor") -> DataFrame:
    """Staff of ``role`` with a shift anywhere on ``weekday``; one row per such shift."""
    staff = t.staff.select(*STAFF_COLS).distinct().where(F.col("role") == role)
    shifts = t.shift.select("station", "weekday", "staff_id").distinct().where(F.col("weekday") == weekday)
    return staff.join(shifts.select("staff_id"), "staff_id", "inner").select(
        "staff_id", "name", "phone", "vaccination_status", "station"
    )


def staff_on_duty_all_days(t: Tables) -> DataFrame:
    """For every session (date, station), how many staff and doctors are on duty there.

    Duty depends only on (station, weekday), so it is counted once per slot and joined
    to the sessions, instead of pairing every session with every shift.
    """
    roles = t.staff.select("staff_id", "role").distinct()
    per_slot = _home_shifts(t).join(roles, "staff_id", "inner").groupBy("station", "weekday").agg(
        F.count_distinct("staff_id").alias("on_duty"),
        F.count_distinct(F.when(F.col("role") == "doctor", F.col("staff_id"))).alias("doctors"),
    )
    sessions = t.vaccination.select("session_date", "station").distinct().withColumn(
        "weekday", weekday_name("session_date")
    )
    out = sessions.join(per_slot, ["station", "weekday"], "left")
    return out.select(
        "session_date", "station",
        F.coalesce("on_duty", F.lit(0)).cast("bigint").alias("on_duty"),
        F.coalesce("doctors", F.lit(0)).cast("bigint").alias("doctors"),
    )


def weekly_staffing(t: Tables) -> DataFrame:
    """Distinct staff per (shift station, weekday, role) as stored."""
    s = t.shift.select("station", "weekday", "staff_id").distinct()
    roles = t.staff.select("staff_id", "role").distinct()
    return s.join(roles, "staff_id", "inner").groupBy("station", "weekday", "role").agg(
        F.count_distinct("staff_id").alias("staff")
    )


def _dose_slots(t: Tables, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """(patient_id, weekday, station) of doses dated in [start, end)."""
    a = t.attendance.where((F.col("session_date") >= as_date(start)) & (F.col("session_date") < as_date(end)))
    return a.select("patient_id", weekday_name("session_date").alias("weekday"), "station").distinct()


def trace_contacts(
    t: Tables, worker: str, start: dt.date | str = TRACE_START, end: dt.date | str = TRACE_END, paired: bool = False
) -> DataFrame:
    """People a staff member may have met: co-workers and patients dosed in [start, end).

    By default a contact's weekday and station are tested separately against the
    worker's sets of shift weekdays and shift stations; ``paired`` matches the
    (weekday, station) of one of the worker's shifts.
    """
    mine = t.shift.where(F.col("staff_id") == worker).select("weekday", "station").distinct()
    shifts = t.shift.select("staff_id", "weekday", "station")
    doses = _dose_slots(t, start, end)
    if paired:
        co = shifts.join(mine, ["weekday", "station"], "left_semi")
        pats = doses.join(mine, ["weekday", "station"], "left_semi")
    else:
        days, places = mine.select("weekday").distinct(), mine.select("station").distinct()
        co = shifts.join(days, "weekday", "left_semi").join(places, "station", "left_semi")
        pats = doses.join(days, "weekday", "left_semi").join(places, "station", "left_semi")
    staff = t.staff.select(F.col("staff_id").alias("person_id"), "name").join(
        co.select(F.col("staff_id").alias("person_id")).where(F.col("person_id") != worker), "person_id", "left_semi"
    )
    patients = t.patient.select(F.col("patient_id").alias("person_id"), "name").join(
        pats.select(F.col("patient_id").alias("person_id")), "person_id", "left_semi"
    )
    return staff.unionByName(patients).distinct()


def trace_contacts_paired(
    t: Tables, worker: str, start: dt.date | str = TRACE_START, end: dt.date | str = TRACE_END
) -> DataFrame:
    """Contacts matching weekday and station together as one of the worker's shifts."""
    return trace_contacts(t, worker, start, end, paired=True)


def _people_met(signatures: DataFrame, slots: DataFrame) -> DataFrame:
    """How many people have a slot on one of ``days`` at one of ``places``, per signature.

    People are counted per station and set of weekdays, and these counts are added up over
    the stations of a signature. That counts a person once for each of them, so those met at
    several stations are taken off again. They are found by pairs of stations: ``n`` stations
    make ``n (n - 1) / 2`` pairs, from which ``n - 1`` follows.
    """
    at = slots.groupBy("person_id", "station").agg(F.array_sort(F.collect_set("weekday")).alias("on"))
    groups = at.groupBy("station", "on").agg(F.count(F.lit(1)).alias("people"))
    spread = signatures.select("days", "places", F.explode("places").alias("station"))
    per_station = spread.select("days", "station").distinct().join(groups, "station").where(
        F.arrays_overlap("days", "on")
    ).groupBy("days", "station").agg(F.sum("people").alias("people"))
    total = spread.join(per_station, ["days", "station"]).select("days", "places", "people")

    movers = at.where(F.col("station").isNotNull()).groupBy("person_id").agg(
        F.array_sort(F.collect_list(F.struct("station", "on"))).alias("seen")
    ).where(F.size("seen") > 1).groupBy("seen").agg(F.count(F.lit(1)).alias("people"))
    mover_pairs = movers.select("seen", "people", F.explode("seen").alias("a")).select(
        "seen", "people", "a", F.explode("seen").alias("b")
    ).where("a.station < b.station").select(
        "seen", "people", F.col("a.station").alias("one"), F.col("b.station").alias("other"),
        F.col("a.on").alias("on_one"), F.col("b.on").alias("on_other"))
    asked_pairs = spread.where(F.size("places") > 1).withColumnRenamed("station", "one").select(
        "days", "places", "one", F.explode("places").alias("other")
    ).where("one < other")
    again = asked_pairs.join(mover_pairs, ["one", "other"]).where(
        F.arrays_overlap("days", "on_one") & F.arrays_overlap("days", "on_other")
    ).groupBy("days", "places", "seen").agg(F.count(F.lit(1)).alias("pairs"), F.first("people").alias("people"))
    repeats = F.round((F.sqrt(8 * F.col("pairs") + 1) - 1) / 2).cast("bigint")
    return total.unionByName(again.select("days", "places", (-F.col("people") * repeats).alias("people"))).groupBy(
        "days", "places"
    ).agg(F.sum("people").alias("people"))


def contacts_per_staff(t: Tables, start: dt.date | str = TRACE_START, end: dt.date | str = TRACE_END) -> DataFrame:
    """For every staff member with shifts, how many co-workers and patients they may have met.

    Staff with the same weekday set and station set have the same contacts, so contacts
    are counted once per distinct (weekday set, station set) signature, then handed back to
    each staff member. A busy station adds a few counts to a signature, not all its people.
    """
    known_staff = t.staff.select("staff_id").distinct()
    shifts = t.shift.select("staff_id", "weekday", "station").distinct().join(known_staff, "staff_id", "left_semi")
    sig = shifts.groupBy("staff_id").agg(
        F.array_sort(F.collect_set("weekday")).alias("days"), F.array_sort(F.collect_set("station")).alias("places")
    )
    signatures = sig.select("days", "places").distinct()
    staff_slots = shifts.select("weekday", "station", F.col("staff_id").alias("person_id"))
    patients = t.patient.select("patient_id").distinct()
    patient_slots = _dose_slots(t, start, end).join(patients, "patient_id", "left_semi").select(
        "weekday", "station", F.col("patient_id").alias("person_id")
    )
    sig_key = ["days", "places"]
    met_staff = _people_met(signatures, staff_slots).withColumnRenamed("people", "_staff")
    met_patients = _people_met(signatures, patient_slots).withColumnRenamed("people", "_patients")
    out = sig.join(met_staff, sig_key, "left").join(met_patients, sig_key, "left")
    return out.select(
        "staff_id",
        F.greatest(F.coalesce("_staff", F.lit(0)) - 1, F.lit(0)).cast("bigint").alias("staff_contacts"),  # without themselves
        F.coalesce("_patients", F.lit(0)).cast("bigint").alias("patient_contacts"),
    )


def contact_closure(
    t: Tables, worker: str, start: dt.date | str = TRACE_START, end: dt.date | str = TRACE_END, k: int = 3
) -> DataFrame:
    """Everyone reachable from ``worker`` within ``k`` contact steps, with the fewest steps.

    Breadth-first search over slots: each step turns the new frontier into the set of
    slots it occupies and finds who else occupies them. Staff link to staff and to
    patients through a shared slot; patients link only to staff. Every step is a pair of
    semi-joins against a slot set, so no person pairs are formed.
    """
    staff_ids = t.staff.select(F.col("staff_id").alias("person_id")).distinct()
    staff_slots = t.shift.select(F.col("staff_id").alias("person_id"), "weekday", "station").distinct().join(
        staff_ids, "person_id", "left_semi"
    )
    patient_ids = t.patient.select(F.col("patient_id").alias("person_id")).distinct()
    patient_slots = _dose_slots(t, start, end).select(
        F.col("patient_id").alias("person_id"), "weekday", "station"
    ).join(patient_ids, "person_id", "left_semi")

    spark = t.spark
    seen = spark.createDataFrame([(worker, 0)], "person_id string, hops int")
    frontier = seen.select("person_id")
    for hop in range(1, k + 1):
        from_staff = staff_slots.join(frontier, "person_id", "left_semi").select("weekday", "station").distinct()
        from_patients = patient_slots.join(frontier, "person_id", "left_semi").select("weekday", "station").distinct()
        reached = (
            staff_slots.join(from_staff.unionByName(from_patients), ["weekday", "station"], "left_semi")
            .select("person_id")
            .unionByName(patient_slots.join(from_staff, ["weekday", "station"], "left_semi").select("person_id"))
            .distinct()
        )
        frontier = reached.join(seen, "person_id", "left_anti")
        frontier = pin(frontier)
        seen = seen.unionByName(frontier.withColumn("hops", F.lit(hop)))
    return seen.where(F.col("hops") >= 1)


# Reference SQL (DuckDB) over views named like the tables.
STAFF_ON_DUTY_SQL = """
SELECT DISTINCT s.staff_id, s.name, s.phone, s.role, s.vaccination_status, s.station
FROM staff s
WHERE EXISTS (SELECT 1 FROM shift h WHERE h.staff_id = s.staff_id AND h.station = s.station
              AND h.weekday = strftime(DATE '2021-05-10', '%A'))
  AND EXISTS (SELECT 1 FROM vaccination v WHERE v.station = s.station AND v.session_date = DATE '2021-05-10')
"""

UNVACCINATED_STAFF_ON_DUTY_SQL = f"SELECT * FROM ({STAFF_ON_DUTY_SQL}) WHERE vaccination_status = 0"

STAFF_BY_WEEKDAY_SQL = """
WITH s AS (SELECT DISTINCT * FROM staff), h AS (SELECT DISTINCT * FROM shift)
SELECT s.staff_id, s.name, s.phone, s.vaccination_status, s.station
FROM s JOIN h ON h.staff_id = s.staff_id WHERE s.role = 'doctor' AND h.weekday = 'Wednesday'
"""

STAFF_ON_DUTY_ALL_DAYS_SQL = """
WITH v AS (SELECT DISTINCT session_date, station FROM vaccination),
d AS (SELECT DISTINCT s.staff_id, s.role, s.station, h.weekday FROM staff s
      JOIN shift h ON h.staff_id = s.staff_id AND h.station = s.station)
SELECT v.session_date, v.station, count(DISTINCT d.staff_id) AS on_duty,
       count(DISTINCT d.staff_id) FILTER (WHERE d.role = 'doctor') AS doctors
FROM v LEFT JOIN d ON d.station = v.station AND d.weekday = strftime(v.session_date, '%A')
GROUP BY v.session_date, v.station
"""

WEEKLY_STAFFING_SQL = """
SELECT h.station, h.weekday, s.role, count(DISTINCT h.staff_id) AS staff
FROM (SELECT DISTINCT * FROM shift) h JOIN staff s ON s.staff_id = h.staff_id
GROUP BY h.station, h.weekday, s.role
"""

# The traced worker: the smallest staff_id with shift rows at two or more stations.
_WORKER = "(SELECT min(staff_id) FROM (SELECT staff_id FROM shift GROUP BY staff_id HAVING count(DISTINCT station) >= 2))"

TRACE_CONTACTS_SQL = f"""
WITH w AS (SELECT * FROM shift WHERE staff_id = {_WORKER})
SELECT DISTINCT s.staff_id AS person_id, s.name FROM staff s JOIN shift h ON h.staff_id = s.staff_id
WHERE h.weekday IN (SELECT weekday FROM w) AND h.station IN (SELECT station FROM w) AND s.staff_id <> {_WORKER}
UNION
SELECT DISTINCT p.patient_id, p.name FROM patient p JOIN attendance a ON a.patient_id = p.patient_id
WHERE a.session_date >= DATE '2021-05-05' AND a.session_date < DATE '2021-05-15'
  AND strftime(a.session_date, '%A') IN (SELECT weekday FROM w) AND a.station IN (SELECT station FROM w)
"""

TRACE_CONTACTS_PAIRED_SQL = f"""
WITH w AS (SELECT DISTINCT weekday, station FROM shift WHERE staff_id = {_WORKER})
SELECT DISTINCT s.staff_id AS person_id, s.name FROM staff s JOIN shift h ON h.staff_id = s.staff_id
JOIN w ON w.weekday = h.weekday AND w.station = h.station WHERE s.staff_id <> {_WORKER}
UNION
SELECT DISTINCT p.patient_id, p.name FROM patient p JOIN attendance a ON a.patient_id = p.patient_id
JOIN w ON w.weekday = strftime(a.session_date, '%A') AND w.station = a.station
WHERE a.session_date >= DATE '2021-05-05' AND a.session_date < DATE '2021-05-15'
"""

# Breadth-first levels over occupied slots: a person joins level n when they share a
# slot with someone of level n-1, at least one of the two as staff, and no earlier level
# holds them.
CONTACT_CLOSURE_SQL = f"""
WITH occ AS (
  SELECT DISTINCT h.staff_id AS person_id, h.weekday, h.station, TRUE AS is_staff FROM shift h
  WHERE h.staff_id IN (SELECT staff_id FROM staff)
  UNION
  SELECT DISTINCT a.patient_id, strftime(a.session_date, '%A'), a.station, FALSE FROM attendance a
  WHERE a.session_date >= DATE '2021-05-05' AND a.session_date < DATE '2021-05-15'
    AND a.patient_id IN (SELECT patient_id FROM patient)),
l0 AS (SELECT {_WORKER} AS person_id),
s1 AS (SELECT DISTINCT o.weekday, o.station, o.is_staff FROM occ o WHERE o.person_id IN (SELECT person_id FROM l0)),
l1 AS (SELECT DISTINCT o.person_id FROM occ o JOIN s1 ON o.weekday = s1.weekday AND o.station = s1.station
       WHERE (o.is_staff OR s1.is_staff) AND o.person_id NOT IN (SELECT person_id FROM l0)),
s2 AS (SELECT DISTINCT o.weekday, o.station, o.is_staff FROM occ o WHERE o.person_id IN (SELECT person_id FROM l1)),
l2 AS (SELECT DISTINCT o.person_id FROM occ o JOIN s2 ON o.weekday = s2.weekday AND o.station = s2.station
       WHERE (o.is_staff OR s2.is_staff) AND o.person_id NOT IN (SELECT person_id FROM l0 UNION SELECT person_id FROM l1)),
s3 AS (SELECT DISTINCT o.weekday, o.station, o.is_staff FROM occ o WHERE o.person_id IN (SELECT person_id FROM l2)),
l3 AS (SELECT DISTINCT o.person_id FROM occ o JOIN s3 ON o.weekday = s3.weekday AND o.station = s3.station
       WHERE (o.is_staff OR s3.is_staff) AND o.person_id NOT IN (SELECT person_id FROM l0 UNION SELECT person_id FROM l1 UNION SELECT person_id FROM l2))
SELECT person_id, 1 AS hops FROM l1 UNION ALL SELECT person_id, 2 FROM l2 UNION ALL SELECT person_id, 3 FROM l3
"""

CONTACTS_PER_STAFF_SQL = """
WITH sh AS (SELECT DISTINCT h.staff_id, h.weekday, h.station FROM shift h WHERE h.staff_id IN (SELECT staff_id FROM staff)),
wd AS (SELECT DISTINCT staff_id, weekday FROM sh), st AS (SELECT DISTINCT staff_id, station FROM sh),
ps AS (SELECT DISTINCT a.patient_id, strftime(a.session_date, '%A') AS weekday, a.station FROM attendance a
       WHERE a.session_date >= DATE '2021-05-05' AND a.session_date < DATE '2021-05-15'
         AND a.patient_id IN (SELECT patient_id FROM patient)),
sc AS (SELECT w.staff_id, count(DISTINCT o.staff_id) AS n FROM wd w JOIN st s USING (staff_id)
       JOIN sh o ON o.weekday = w.weekday AND o.station = s.station AND o.staff_id <> w.staff_id GROUP BY w.staff_id),
pc AS (SELECT w.staff_id, count(DISTINCT p.patient_id) AS n FROM wd w JOIN st s USING (staff_id)
       JOIN ps p ON p.weekday = w.weekday AND p.station = s.station GROUP BY w.staff_id)
SELECT k.staff_id, coalesce(sc.n, 0) AS staff_contacts, coalesce(pc.n, 0) AS patient_contacts
FROM (SELECT DISTINCT staff_id FROM sh) k LEFT JOIN sc USING (staff_id) LEFT JOIN pc USING (staff_id)
"""
