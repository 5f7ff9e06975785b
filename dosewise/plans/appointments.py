"""Booking the next dose of patients who still need one, within what the batches hold.

Patients with the same vaccine type, the same stations and the same first possible day can
take the same sessions. Such a group is booked as one row with a count, so the rounds that hand out
doses work on groups, not on people; at the end each person takes one place of their group.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dosewise.catalog import Tables
from dosewise.functions import as_date
from dosewise.plans import facts
from dosewise.sources import pin, with_row_index

GROUP = ["type_id", "free_from", "stations"]


def due_patients(t: Tables, day: dt.date | str, gap: int) -> DataFrame:
    """Patients whose doses before ``day`` are all of one listed type and fewer than it requires.

    ``free_from`` is the first day they can come: ``day``, or ``gap`` days after their latest dose if that
    is later. ``stations`` lists where they had a dose.
    """
    had = facts.dose_facts(t).where((F.col("session_date") < as_date(day)) & F.col("patient_id").isNotNull())
    people = had.groupBy("patient_id").agg(
        F.min("type_id").alias("type_id"), F.max("type_id").alias("_last_type"), F.count("type_id").alias("_typed"),
        F.max("doses_required").alias("_required"), F.count(F.lit(1)).alias("doses_had"),
        F.greatest(as_date(day), F.date_add(F.max("session_date"), gap)).alias("free_from"),
        F.sort_array(F.collect_set("station")).alias("stations"))
    one_type = (F.col("type_id") == F.col("_last_type")) & (F.col("_typed") == F.col("doses_had"))
    return people.where(one_type & (F.col("doses_had") < F.col("_required"))).select("patient_id", "doses_had", *GROUP)


def open_sessions(t: Tables, day: dt.date | str, days: int) -> DataFrame:
    """Sessions of the ``days`` from ``day`` on whose batch keeps until then and has doses ``left``."""
    given = facts.doses(t).where(F.col("session_date") < as_date(day)).groupBy("batch_id").agg(F.count(F.lit(1)).alias("given"))
    stock = t.batch.join(given, "batch_id", "left").select(
        "batch_id", "type_id", "expires_on", (F.col("amount") - F.coalesce("given", F.lit(0))).alias("left")).where("left > 0")
    coming = facts.sessions(t).where((F.col("session_date") >= as_date(day)) & (F.col("session_date") < F.date_add(as_date(day), days)))
    keeps = F.col("expires_on").isNull() | (F.col("expires_on") >= F.col("session_date"))
    return coming.join(stock, "batch_id").where(keeps).drop("expires_on")


def hand_out(choices: DataFrame) -> list[DataFrame]:
    """Gives the doses of batches to groups until no group that waits can use a batch with doses left.

    ``choices`` has a row for each group and batch: how many people wait and how many doses are ``left``. In
    each round a group asks for its earliest session, and the batch serves those who can come
    first. Afterwards either the whole group is served or that batch is empty, so there are at most as many
    rounds as one group has batches. Each result row holds the places ``taken`` before and ``given`` now.
    """
    group = Window.partitionBy(*GROUP)
    first = F.row_number().over(group.orderBy("session_date", "station", "batch_id")) == 1
    queue = Window.partitionBy("batch_id").orderBy(*GROUP[1:]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    asked = F.when(F.col("_first"), F.col("waiting")).otherwise(0)
    served = F.greatest(F.lit(0), F.least(F.col("waiting"), F.col("left") - F.col("_upto") + F.col("waiting")))
    rounds, open_choices = [], choices.withColumn("taken", F.lit(0).cast("bigint"))
    while True:
        asks = open_choices.withColumn("_first", first).withColumn("_upto", F.sum(asked).over(queue))
        state = pin(asks.withColumn("given", F.when(F.col("_first"), served).otherwise(0)).drop("_first", "_upto"))
        if state.isEmpty():
            return rounds
        rounds.append(state.where("given > 0"))
        batch = Window.partitionBy("batch_id")
        open_choices = state.withColumn("_group", F.sum("given").over(group)).withColumn("left", F.col("left") - F.sum("given").over(batch)).withColumn(
            "waiting", F.col("waiting") - F.col("_group")).withColumn("taken", F.col("taken") + F.col("_group")).drop("_group", "given").where(
            "waiting > 0 AND left > 0")


def book_next_doses(t: Tables, day: dt.date | str = "2021-06-01", gap: int = 42, days: int = 28) -> DataFrame:
    """One row per patient who still needs a dose, with the session booked for it (nulls if there is none).

    Sessions lie in the ``days`` from ``day`` on, at a station where the patient had a dose and at least ``gap``
    days after the latest one. A batch is never booked beyond its amount minus the doses given from
    it, and nobody who could still use a batch with doses left stays without a session.
    """
    people = with_row_index(due_patients(t, day, gap), "_at", order_by=GROUP)
    groups = people.groupBy(*GROUP).agg(F.min("_at").alias("_start"), F.count(F.lit(1)).alias("waiting"))
    visits = groups.withColumn("station", F.explode("stations")).join(open_sessions(t, day, days), ["type_id", "station"])
    session = F.min(F.struct("session_date", "station")).alias("session")
    choices = visits.where(F.col("session_date") >= F.col("free_from")).groupBy(*GROUP, "_start", "waiting", "batch_id", "left").agg(session)
    rounds = hand_out(choices.select(*GROUP, "_start", "waiting", "batch_id", "left", "session.*"))
    booked = ["session_date", "station", "batch_id"]
    if not rounds:
        nothing = [F.lit(None).cast(t.vaccination.schema[c].dataType).alias(c) for c in booked]
        return people.select("patient_id", "type_id", "doses_had", *nothing)
    low = F.col("_start") + F.col("taken")
    places = reduce(DataFrame.unionByName, rounds).select(
        *[F.col(c).alias(f"_{c}") for c in GROUP], low.alias("_low"), (low + F.col("given")).alias("_high"), *booked)
    same_group = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"_{c}") for c in GROUP])
    return people.join(places, same_group & (F.col("_at") >= F.col("_low")) & (F.col("_at") < F.col("_high")), "left").select(
        "patient_id", "type_id", "doses_had", *booked)
