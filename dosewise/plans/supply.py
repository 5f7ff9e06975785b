"""Supply decisions: moving surplus stock, sizing deliveries and calling batches back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dosewise.catalog import Tables
from dosewise.functions import as_date
from dosewise.plans import facts, logistics

SESSIONS = facts.SESSION_KEY


def _doses_by(t: Tables, *key: str, since: dt.date | str | None = None, before: dt.date | str) -> DataFrame:
    """Doses of known batches per key of their session, over a range of session dates."""
    dated = F.col("session_date") < as_date(before)
    if since is not None:
        dated = dated & (F.col("session_date") >= as_date(since))
    known = facts.sessions(t).where(dated).join(t.batch.select("batch_id", "type_id").distinct(), "batch_id")
    counts = facts.attendance_rows(t).where(dated).groupBy(*SESSIONS).agg(F.count(F.lit(1)).alias("n"))
    return counts.join(known, SESSIONS).groupBy(*key).agg(F.sum("n").alias("doses"))


def stock_balance(t: Tables, day: dt.date | str, end: dt.date | str) -> DataFrame:
    """Usable stock minus need per station and vaccine type, for the days from ``day`` to before ``end``.

    Stock counts batches recorded at the station that are made by ``day`` and keep until ``end``; what
    was given from a batch anywhere before ``day`` is gone. Need is the doses of those days.
    """
    given = _doses_by(t, "batch_id", before=day)
    usable = t.batch.distinct().where(
        F.col("amount").isNotNull() & (F.col("made_on") <= as_date(day)) & (F.col("expires_on") >= as_date(end)))
    stock = usable.join(given, "batch_id", "left").select(
        "station", "type_id", F.greatest(F.col("amount") - F.coalesce("doses", F.lit(0)), F.lit(0)).alias("doses"))
    need = _doses_by(t, "station", "type_id", since=day, before=end).select("station", "type_id", (-F.col("doses")).alias("doses"))
    return stock.unionByName(need).groupBy("station", "type_id").agg(F.sum("doses").alias("balance"))


def plan_stock_transfers(t: Tables, day: dt.date | str = "2021-06-01", end: dt.date | str = "2021-06-15") -> DataFrame:
    """Which stations send how many doses where, so that shortages are met from surplus.

    Surpluses of a type are laid end to end in a line, and so are its shortages. Where both
    lines are cut at all ends of either, each piece has one sender and one receiver: that is a
    transfer. So nobody sends or gets too much, the smaller side is used up, and there are fewer
    transfers than stations. Rows are stations here, not doses, and each type is one window.
    """
    sides = stock_balance(t, day, end).where("balance <> 0").withColumn("sends", F.col("balance") > 0)
    line = Window.partitionBy("type_id", "sends").orderBy("station").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = sides.withColumn("upto", F.sum(F.abs("balance")).over(line))
    # From the far end backwards, the last sender and receiver seen are those whose stretch covers the piece.
    back = Window.partitionBy("type_id").orderBy(F.desc("upto"), "sends", "station")
    seen = back.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pieces = ends.select(
        "type_id",
        F.last(F.when(F.col("sends"), F.col("station")), ignorenulls=True).over(seen).alias("from_station"),
        F.last(F.when(~F.col("sends"), F.col("station")), ignorenulls=True).over(seen).alias("to_station"),
        (F.col("upto") - F.lead("upto", 1, 0).over(back)).cast("bigint").alias("doses"))
    return pieces.where(F.col("from_station").isNotNull() & F.col("to_station").isNotNull() & (F.col("doses") > 0))


def forecast_session_attendance(t: Tables, day: dt.date | str = "2022-02-01", days: int = 28) -> DataFrame:
    """Expected attendees of each session in the ``days`` from ``day`` on, beside the true number.

    A station is expected to draw what it drew on average, times the level of the whole
    campaign: how the last ``days`` before ``day`` compare with those averages. Stations without
    past sessions count as average ones. Only attendance before ``day`` is used.
    """
    start = as_date(day)
    held = facts.sessions(t).join(logistics.attendees(t), SESSIONS, "left").select(*SESSIONS, F.coalesce("attendees", F.lit(0)).alias("attendees"))
    recent = F.col("session_date") >= F.date_sub(start, days)
    stations = held.where(F.col("session_date") < start).groupBy("station").agg(
        F.avg("attendees").alias("mean"), F.sum("attendees").alias("attendees"), F.count(F.lit(1)).alias("sessions"),
        F.sum(F.when(recent, F.col("attendees"))).alias("recent"), F.count_if(recent).alias("recent_sessions"))
    whole = stations.agg(
        F.sum("attendees") / F.sum("sessions"), F.try_divide(F.sum("recent"), F.sum(F.col("recent_sessions") * F.col("mean")))).first()
    mean, level = whole[0] or 0.0, 1.0 if whole[1] is None else whole[1]
    planned = held.where((F.col("session_date") >= start) & (F.col("session_date") < F.date_add(start, days)))
    return planned.join(stations.select("station", "mean"), "station", "left").select(
        *SESSIONS, F.col("attendees").cast("bigint").alias("attendees"), (F.coalesce("mean", F.lit(mean)) * level).alias("predicted"))


def batch_recall(t: Tables, manufacturer_id: str = "M07", made_from: dt.date | str = "2021-05-01", made_to: dt.date | str = "2021-05-31") -> DataFrame:
    """Whom to contact and where to withdraw doses when a maker recalls the batches of some days.

    A ``contact`` row is a dose given from a recalled batch; a ``withdraw`` row is a place where such a
    batch arrived last, if doses may be left of it. A batch that was never shipped is looked for at its
    recorded station; one whose last legs arrived at several places on one day is listed at each.
    """
    recalled = t.batch.distinct().where(
        (F.col("manufacturer_id") == manufacturer_id) & F.col("made_on").between(as_date(made_from), as_date(made_to)))
    ids = recalled.select("batch_id").distinct()
    sessions = facts.sessions(t).join(ids, "batch_id", "left_semi")
    contacts = facts.attendance_rows(t).join(sessions, SESSIONS).select(
        F.lit("contact").alias("action"), "batch_id", "patient_id", "station", F.col("session_date").alias("date"), F.lit(1).cast("bigint").alias("doses"))
    only = t.replace(batch=recalled, transport=t.transport.join(ids, "batch_id", "left_semi"))
    left = logistics.batch_balance(only).where(F.col("doses_left").isNull() | (F.col("doses_left") > 0))
    places = left.join(logistics.batch_latest_location(only), "batch_id", "left").select(
        F.lit("withdraw").alias("action"), "batch_id", F.lit(None).cast("string").alias("patient_id"),
        F.coalesce("to_station", "station").alias("station"), F.col("arrived_on").alias("date"), F.col("doses_left").alias("doses"))
    return contacts.unionByName(places)


# Reference SQL (DuckDB) for the tests.
BATCH_RECALL_SQL = """
WITH b AS (SELECT DISTINCT * FROM batch WHERE manufacturer_id = 'M07' AND made_on BETWEEN DATE '2021-05-01' AND DATE '2021-05-31'),
     doses AS (SELECT DISTINCT a.session_date, a.station, a.patient_id, v.batch_id
               FROM attendance a JOIN vaccination v USING (session_date, station) WHERE v.batch_id IN (SELECT batch_id FROM b)),
     given AS (SELECT batch_id, count(*) AS n FROM doses GROUP BY batch_id),
     legs AS (SELECT batch_id, to_station, arrived_on FROM transport
              QUALIFY arrived_on = max(arrived_on) OVER (PARTITION BY batch_id))
SELECT 'contact' AS action, batch_id, patient_id, station, session_date AS date, CAST(1 AS BIGINT) AS doses FROM doses
UNION ALL
SELECT DISTINCT 'withdraw', b.batch_id, NULL, coalesce(l.to_station, b.station), l.arrived_on, CAST(b.amount - coalesce(g.n, 0) AS BIGINT)
FROM b LEFT JOIN given g USING (batch_id) LEFT JOIN legs l USING (batch_id)
WHERE b.amount IS NULL OR b.amount > coalesce(g.n, 0)
"""

STOCK_BALANCE_SQL = """
WITH doses AS (SELECT DISTINCT a.session_date, a.station, a.patient_id, v.batch_id, b.type_id
               FROM attendance a JOIN vaccination v USING (session_date, station) JOIN batch b USING (batch_id)),
     need AS (SELECT station, type_id, -count(*) AS n FROM doses
              WHERE session_date >= DATE '2021-06-01' AND session_date < DATE '2021-06-15' GROUP BY 1, 2),
     given AS (SELECT batch_id, count(*) AS n FROM doses WHERE session_date < DATE '2021-06-01' GROUP BY 1),
     stock AS (SELECT b.station, b.type_id, greatest(b.amount - coalesce(g.n, 0), 0) AS n
               FROM (SELECT DISTINCT * FROM batch) b LEFT JOIN given g USING (batch_id)
               WHERE b.amount IS NOT NULL AND b.made_on <= DATE '2021-06-01' AND b.expires_on >= DATE '2021-06-15')
SELECT station, type_id, CAST(sum(n) AS BIGINT) AS balance
FROM (SELECT * FROM need UNION ALL SELECT * FROM stock) GROUP BY 1, 2
"""
