"""Logistics: where batches are, how much stock is left and how sessions use their batch.

Attendance, the largest table, is always reduced to one count per session
(session_date, station) before it meets sessions or batches, so every later join works
on session-sized inputs; the count is a partial aggregate, so a busy station or day
never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dosewise.catalog import Tables
from dosewise.functions import as_date, ratio
from dosewise.operators import latest_per_key
from dosewise.plans import facts


def attendees(t: Tables) -> DataFrame:
    """(session_date, station) -> attendees, over distinct attendance rows."""
    return facts.attendance_rows(t).groupBy(*facts.SESSION_KEY).agg(F.count(F.lit(1)).alias("attendees"))


def _latest_legs(t: Tables) -> DataFrame:
    """Distinct transport rows dated on their batch's latest arrival day (ties kept)."""
    legs = t.transport.select("batch_id", "to_station", "from_station", "arrived_on", "departed_on").distinct()
    return latest_per_key(legs, ["batch_id"], "arrived_on")


def batch_latest_location(t: Tables) -> DataFrame:
    """Where each shipped batch arrived last, one row per tied destination."""
    return _latest_legs(t).groupBy("batch_id", "to_station", "arrived_on").agg(F.count(F.lit(1)).alias("legs"))


def batches_in_place(t: Tables) -> DataFrame:
    """Latest legs that arrived at the batch's recorded station."""
    b = t.batch.select("batch_id", "station")
    return _latest_legs(t).join(b, "batch_id").where(F.col("to_station") == F.col("station")).select(
        "batch_id", "station", "to_station"
    )


def batches_misplaced(t: Tables) -> DataFrame:
    """Latest legs that arrived elsewhere, with the phone of the recorded station."""
    b = t.batch.select("batch_id", "station")
    phones = t.station.select("station", "phone")
    off = _latest_legs(t).join(b, "batch_id").where(F.col("to_station") != F.col("station"))
    return off.join(phones, "station").select("batch_id", "station", "to_station", "phone")


def _stock_parts(t: Tables) -> DataFrame:
    """station, type_id, doses_left for used (session station, batch) pairs and unused batches."""
    sess = facts.sessions(t)
    used = (
        attendees(t)
        .join(sess, facts.SESSION_KEY, "inner")
        .groupBy("station", "batch_id")
        .agg(F.sum("attendees").alias("given"))
        .join(t.batch.select("batch_id", "type_id", "amount"), "batch_id", "left")
        .select("station", "type_id", (F.col("amount") - F.col("given")).alias("doses_left"))
    )
    unused = t.batch.join(sess.select("batch_id"), "batch_id", "left_anti").select(
        "station", "type_id", F.col("amount").cast("bigint").alias("doses_left")
    )
    return used.unionByName(unused)


def stock_by_station_type(t: Tables) -> DataFrame:
    """Doses left per (station, type): used batches per session station, unused at home."""
    return _stock_parts(t).groupBy("station", "type_id").agg(F.sum("doses_left").cast("bigint").alias("doses_left"))


def stock_by_station(t: Tables) -> DataFrame:
    """Doses left per station; a batch used at two stations counts in full at both."""
    return _stock_parts(t).groupBy("station").agg(F.sum("doses_left").cast("bigint").alias("doses_left"))


def batch_balance(t: Tables) -> DataFrame:
    """Per batch row: sessions using it, doses given from it anywhere and doses left."""
    sess = facts.sessions(t).join(t.batch.select("batch_id", "expires_on"), "batch_id", "inner")
    per_session = sess.join(attendees(t), facts.SESSION_KEY, "left")
    per_batch = per_session.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.coalesce(F.sum("attendees"), F.lit(0)).alias("doses_given"),
        F.max((F.col("session_date") > F.col("expires_on")).cast("int")).alias("_expired"),
    )
    out = t.batch.select("batch_id", "station", "amount").join(per_batch, "batch_id", "left")
    return out.select(
        "batch_id", "station", "amount",
        F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
        F.coalesce("doses_given", F.lit(0)).cast("bigint").alias("doses_given"),
        (F.col("amount") - F.coalesce("doses_given", F.lit(0))).cast("bigint").alias("doses_left"),
        F.coalesce(F.col("_expired") == 1, F.lit(False)).alias("expired_in_use"),
    )


def expiring_stock(t: Tables, as_of: dt.date | str = "2021-06-01", days: int = 30) -> DataFrame:
    """Batches still holding doses on ``as_of`` that expire before ``as_of`` + ``days``.

    Doses left count the sessions dated on or before ``as_of``. A negative
    ``days_to_expiry`` marks stock that has already expired: to write off rather than to
    move to a busier station. Batches with an unknown amount or expiry are left out.
    """
    day = as_date(as_of)
    given = (
        facts.attendance_rows(t).where(F.col("session_date") <= day)
        .groupBy(*facts.SESSION_KEY).agg(F.count(F.lit(1)).alias("attendees"))
        .join(facts.sessions(t).where(F.col("session_date") <= day), facts.SESSION_KEY, "inner")
        .groupBy("batch_id").agg(F.sum("attendees").alias("doses_given"))
    )
    batches = t.batch.select("batch_id", "station", "type_id", "amount", "expires_on").distinct().where(
        F.col("expires_on") < F.date_add(day, days)
    )
    out = batches.join(given, "batch_id", "left").select(
        "batch_id", "station", "type_id", "expires_on",
        F.datediff("expires_on", day).cast("int").alias("days_to_expiry"),
        (F.col("amount") - F.coalesce("doses_given", F.lit(0))).cast("bigint").alias("doses_left"),
    )
    return out.where(F.col("doses_left") > 0)


def stock_by_recorded_station(t: Tables) -> DataFrame:
    """Doses left per recorded batch station, each batch counted once."""
    return batch_balance(t).groupBy("station").agg(F.sum("doses_left").cast("bigint").alias("doses_left"))


def stock_by_type(t: Tables) -> DataFrame:
    """National doses left per vaccine type, each batch counted once."""
    bal = batch_balance(t).join(t.batch.select("batch_id", "type_id"), "batch_id")
    return bal.groupBy("type_id").agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("doses_given").cast("bigint").alias("doses_given"),
        F.sum("doses_left").cast("bigint").alias("doses_left"),
    )


def session_utilization(t: Tables) -> DataFrame:
    """Attendees over the batch amount for every attended session with a known batch."""
    s = attendees(t).join(facts.sessions(t), facts.SESSION_KEY, "inner").join(
        t.batch.select("batch_id", "amount"), "batch_id", "inner"
    )
    util = F.when(F.col("amount") != 0, ratio("attendees", "amount"))
    return s.select("session_date", "station", "attendees", "amount", util.alias("utilization"))


def reserve_estimate(t: Tables, sessions: DataFrame | None = None) -> DataFrame:
    """Mean session utilization plus one sample standard deviation, sessions weighted equally.

    ``sessions`` are the stored rows of :func:`session_utilization`, if there are any.
    """
    u = (session_utilization(t) if sessions is None else sessions).where(F.col("utilization").isNotNull())
    agg = u.agg(F.avg("utilization").alias("mean"), F.stddev_samp("utilization").alias("stddev"))
    return agg.select("mean", "stddev", (F.col("mean") + F.col("stddev")).alias("estimate"))


def utilization_by_station(t: Tables) -> DataFrame:
    """Per station: attended sessions, their attendees and mean utilization."""
    return session_utilization(t).groupBy("station").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("attendees").cast("bigint").alias("attendees"),
        F.avg("utilization").alias("mean_utilization"),
    )


def expired_batch_sessions(t: Tables) -> DataFrame:
    """Sessions that used a batch after its expiry date, with the doses given there."""
    late = facts.sessions(t).join(
        t.batch.select("batch_id", "expires_on").where(F.col("expires_on").isNotNull()), "batch_id"
    ).where(F.col("expires_on") < F.col("session_date"))
    out = late.join(attendees(t), facts.SESSION_KEY, "left")
    return out.select(
        "session_date", "station", "batch_id", "expires_on",
        F.coalesce("attendees", F.lit(0)).cast("bigint").alias("doses"),
    )


def batches_shared_across_stations(t: Tables) -> DataFrame:
    """Batches used in sessions at two or more stations."""
    per = facts.sessions(t).groupBy("batch_id").agg(
        F.count_distinct("station").alias("stations"), F.count(F.lit(1)).alias("sessions")
    ).where(F.col("stations") >= 2)
    rec = t.batch.select("batch_id", F.col("station").alias("recorded_station"))
    return per.join(rec, "batch_id", "left").select("batch_id", "stations", "sessions", "recorded_station")


def batch_routes(t: Tables) -> DataFrame:
    """Each batch's distinct legs numbered in departure order, flagging broken chains."""
    legs = t.transport.select("batch_id", "to_station", "from_station", "arrived_on", "departed_on").distinct()
    w = Window.partitionBy("batch_id").orderBy(
        "departed_on", F.col("arrived_on").asc_nulls_last(), "to_station", "from_station"
    )
    prev = F.lag("to_station").over(w)
    return legs.select(
        "batch_id",
        F.row_number().over(w).cast("int").alias("leg"),
        "from_station", "to_station", "departed_on", "arrived_on",
        F.when(prev.isNull(), F.lit(None).cast("boolean")).otherwise(F.col("from_station") == prev).alias("continuous"),
    )


def transit_days_by_route(t: Tables) -> DataFrame:
    """Per route: legs, bad legs, and mean and longest transit days of the good ones."""
    legs = t.transport.select("batch_id", "to_station", "from_station", "arrived_on", "departed_on").distinct()
    bad = F.col("arrived_on").isNull() | (F.col("arrived_on") < F.col("departed_on"))
    days = F.when(~bad, F.datediff("arrived_on", "departed_on"))
    return legs.groupBy("from_station", "to_station").agg(
        F.count(F.lit(1)).alias("legs"),
        F.count_if(bad).alias("bad_legs"),
        F.avg(days).alias("mean_days"),
        F.max(days).cast("int").alias("max_days"),
    )


def top_stations_by_doses(t: Tables, k: int = 10) -> DataFrame:
    """The ``k`` stations with most distinct attendance rows; ties by station name."""
    per = facts.attendance_rows(t).groupBy("station").agg(F.count(F.lit(1)).alias("doses"))
    top = per.orderBy(F.col("doses").desc(), F.col("station").asc()).limit(k)
    w = Window.orderBy(F.col("doses").desc(), F.col("station").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "station", "doses")


# Reference SQL (DuckDB) over views named like the tables.
_LATEST = """
legs AS (SELECT DISTINCT * FROM transport),
mx AS (SELECT batch_id, max(arrived_on) AS m FROM legs GROUP BY batch_id),
latest AS (SELECT l.* FROM legs l JOIN mx ON mx.batch_id = l.batch_id AND l.arrived_on = mx.m)"""

BATCH_LATEST_LOCATION_SQL = f"""
WITH {_LATEST.strip()}
SELECT batch_id, to_station, arrived_on, count(*) AS legs FROM latest GROUP BY 1, 2, 3
"""

BATCHES_IN_PLACE_SQL = f"""
WITH {_LATEST.strip()}
SELECT l.batch_id, b.station, l.to_station FROM latest l JOIN batch b ON b.batch_id = l.batch_id
WHERE l.to_station = b.station
"""

BATCHES_MISPLACED_SQL = f"""
WITH {_LATEST.strip()}
SELECT l.batch_id, b.station, l.to_station, s.phone FROM latest l JOIN batch b ON b.batch_id = l.batch_id
JOIN station s ON s.station = b.station WHERE l.to_station <> b.station
"""

_STOCK_PARTS = """
sess AS (SELECT DISTINCT * FROM vaccination),
att AS (SELECT DISTINCT * FROM attendance),
used AS (
  SELECT s.station, b.type_id, b.amount - count(*) AS doses_left
  FROM att a JOIN sess s USING (session_date, station) LEFT JOIN batch b ON b.batch_id = s.batch_id
  GROUP BY s.station, s.batch_id, b.type_id, b.amount),
parts AS (
  SELECT * FROM used
  UNION ALL
  SELECT station, type_id, amount FROM batch WHERE batch_id NOT IN (SELECT batch_id FROM sess))"""

STOCK_BY_STATION_TYPE_SQL = f"""
WITH {_STOCK_PARTS.strip()}
SELECT station, type_id, CAST(sum(doses_left) AS BIGINT) AS doses_left FROM parts GROUP BY station, type_id
"""

STOCK_BY_STATION_SQL = f"""
WITH {_STOCK_PARTS.strip()}
SELECT station, CAST(sum(doses_left) AS BIGINT) AS doses_left FROM parts GROUP BY station
"""

BATCH_BALANCE_SQL = """
WITH sess AS (SELECT DISTINCT * FROM vaccination),
att AS (SELECT DISTINCT * FROM attendance),
given AS (SELECT s.batch_id, count(*) AS n FROM att a JOIN sess s USING (session_date, station) GROUP BY s.batch_id),
ses AS (SELECT s.batch_id, count(*) AS n, bool_or(s.session_date > b.expires_on) AS expired
        FROM sess s JOIN batch b ON b.batch_id = s.batch_id GROUP BY s.batch_id)
SELECT b.batch_id, b.station, b.amount, coalesce(ses.n, 0) AS sessions, coalesce(given.n, 0) AS doses_given,
       b.amount - coalesce(given.n, 0) AS doses_left, coalesce(ses.expired, false) AS expired_in_use
FROM batch b LEFT JOIN given USING (batch_id) LEFT JOIN ses USING (batch_id)
"""

EXPIRING_STOCK_SQL = """
WITH given AS (SELECT s.batch_id, count(*) AS n FROM (SELECT DISTINCT * FROM attendance) a
               JOIN (SELECT DISTINCT session_date, station, batch_id FROM vaccination) s USING (session_date, station)
               WHERE a.session_date <= DATE '2021-06-01' GROUP BY s.batch_id),
b AS (SELECT DISTINCT batch_id, station, type_id, amount, expires_on FROM batch)
SELECT b.batch_id, b.station, b.type_id, b.expires_on,
       CAST(b.expires_on - DATE '2021-06-01' AS INTEGER) AS days_to_expiry,
       CAST(b.amount - coalesce(g.n, 0) AS BIGINT) AS doses_left
FROM b LEFT JOIN given g USING (batch_id)
WHERE b.expires_on < DATE '2021-06-01' + INTERVAL 30 DAY AND b.amount - coalesce(g.n, 0) > 0
"""

STOCK_BY_RECORDED_STATION_SQL = f"""
WITH bal AS ({BATCH_BALANCE_SQL})
SELECT station, CAST(sum(doses_left) AS BIGINT) AS doses_left FROM bal GROUP BY station
"""

STOCK_BY_TYPE_SQL = f"""
WITH bal AS ({BATCH_BALANCE_SQL})
SELECT b.type_id, count(*) AS batches, CAST(sum(bal.doses_given) AS BIGINT) AS doses_given,
       CAST(sum(bal.doses_left) AS BIGINT) AS doses_left
FROM bal JOIN batch b USING (batch_id) GROUP BY b.type_id
"""

SESSION_UTILIZATION_SQL = """
WITH sess AS (SELECT DISTINCT * FROM vaccination),
att AS (SELECT session_date, station, count(*) AS attendees FROM (SELECT DISTINCT * FROM attendance) GROUP BY 1, 2)
SELECT a.session_date, a.station, a.attendees, b.amount,
       CASE WHEN b.amount = 0 THEN NULL ELSE CAST(a.attendees AS DOUBLE) / b.amount END AS utilization
FROM att a JOIN sess s USING (session_date, station) JOIN batch b ON b.batch_id = s.batch_id
"""

RESERVE_ESTIMATE_SQL = f"""
WITH u AS ({SESSION_UTILIZATION_SQL})
SELECT avg(utilization) AS mean, stddev_samp(utilization) AS stddev,
       avg(utilization) + stddev_samp(utilization) AS estimate
FROM u WHERE utilization IS NOT NULL
"""

UTILIZATION_BY_STATION_SQL = f"""
WITH u AS ({SESSION_UTILIZATION_SQL})
SELECT station, count(*) AS sessions, CAST(sum(attendees) AS BIGINT) AS attendees, avg(utilization) AS mean_utilization
FROM u GROUP BY station
"""

EXPIRED_BATCH_SESSIONS_SQL = """
WITH sess AS (SELECT DISTINCT * FROM vaccination),
att AS (SELECT session_date, station, count(*) AS n FROM (SELECT DISTINCT * FROM attendance) GROUP BY 1, 2)
SELECT s.session_date, s.station, s.batch_id, b.expires_on, coalesce(a.n, 0) AS doses
FROM sess s JOIN batch b ON b.batch_id = s.batch_id
LEFT JOIN att a ON a.session_date = s.session_date AND a.station = s.station
WHERE b.expires_on IS NOT NULL AND b.expires_on < s.session_date
"""

BATCHES_SHARED_ACROSS_STATIONS_SQL = """
WITH sess AS (SELECT DISTINCT * FROM vaccination)
SELECT s.batch_id, count(DISTINCT s.station) AS stations, count(*) AS sessions, min(b.station) AS recorded_station
FROM sess s LEFT JOIN batch b ON b.batch_id = s.batch_id GROUP BY s.batch_id HAVING count(DISTINCT s.station) >= 2
"""

BATCH_ROUTES_SQL = """
WITH legs AS (SELECT DISTINCT * FROM transport),
n AS (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY departed_on, arrived_on NULLS LAST,
                                    to_station, from_station) AS leg FROM legs)
SELECT batch_id, CAST(leg AS INTEGER) AS leg, from_station, to_station, departed_on, arrived_on,
       CASE WHEN leg = 1 THEN NULL
            ELSE from_station = lag(to_station) OVER (PARTITION BY batch_id ORDER BY leg) END AS continuous
FROM n
"""

TRANSIT_DAYS_BY_ROUTE_SQL = """
WITH legs AS (SELECT DISTINCT * FROM transport)
SELECT from_station, to_station, count(*) AS legs,
       count(*) FILTER (WHERE arrived_on IS NULL OR arrived_on < departed_on) AS bad_legs,
       avg(arrived_on - departed_on) FILTER (WHERE arrived_on >= departed_on) AS mean_days,
       CAST(max(arrived_on - departed_on) FILTER (WHERE arrived_on >= departed_on) AS INTEGER) AS max_days
FROM legs GROUP BY from_station, to_station
"""

TOP_STATIONS_BY_DOSES_SQL = """
WITH c AS (SELECT station, count(*) AS doses FROM (SELECT DISTINCT * FROM attendance) GROUP BY station)
SELECT CAST(row_number() OVER (ORDER BY doses DESC, station) AS INTEGER) AS rank, station, doses
FROM c ORDER BY doses DESC, station LIMIT 10
"""
