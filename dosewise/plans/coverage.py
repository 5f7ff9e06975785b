"""Coverage and uptake: age groups, dose pairs, running totals and completion status."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dosewise.catalog import Tables
from dosewise.functions import AGE_GROUPS, age_group, age_in_years, as_date, count_non_null, date_label, ratio
from dosewise.operators import running_count, running_total, share_of_group, top_k_per_group
from dosewise.plans import facts

AS_OF = "2021-06-01"


def patient_age_groups(t: Tables, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Every distinct patient row with its age band on ``as_of``."""
    p = t.patient.select("patient_id", "name", "birthday", "gender").distinct()
    return p.withColumn("age_group", age_group(age_in_years("birthday", as_of)))


def dose_pairs(t: Tables) -> DataFrame:
    """Each patient's doses side by side as ordered pairs of dates with their types.

    Every pair of a patient's dose dates with date1 < date2; a patient whose doses share
    one date gets each dose alone; a patient without doses gets one all-null row.

    Doses are reduced to each patient's set of distinct (date, type) events with a
    map-side ``collect_set``; the set is bounded by campaign days x vaccine types however
    many rows repeat, and the pairs are generated from it without a self-join.

    If the bundle holds the stored table ``patient_vaccine_info``, its rows are read instead.
    """
    if "patient_vaccine_info" in t:
        return t["patient_vaccine_info"].select("patient_id", "date1", "type1", "date2", "type2")
    sess = facts.sessions(t).join(t.batch.select("batch_id", "type_id"), "batch_id", "left")
    typed = t.attendance.select(*facts.SESSION_KEY, "patient_id").join(
        sess.select(*facts.SESSION_KEY, "type_id"), facts.SESSION_KEY, "left"
    )
    events = typed.groupBy("patient_id").agg(
        F.collect_set(F.struct(F.col("session_date").alias("date"), F.col("type_id").alias("type"))).alias("ev")
    )
    pair_type = "struct<date1:date,type1:string,date2:date,type2:string>"

    def pair(x, y):
        return F.struct(x["date"].alias("date1"), x["type"].alias("type1"), y["date"].alias("date2"), y["type"].alias("type2"))

    none = F.lit(None).cast("struct<date:date,type:string>")
    pairs = F.flatten(F.transform("ev", lambda x: F.transform(F.filter("ev", lambda y: y["date"] > x["date"]), lambda y: pair(x, y))))
    singles = F.transform("ev", lambda x: pair(x, none))
    one_day = F.size(F.array_distinct(F.transform("ev", lambda x: x["date"]))) == 1
    rows = (
        F.when(F.col("ev").isNull(), F.array(F.lit(None).cast(pair_type)))
        .when(one_day, singles)
        .otherwise(pairs)
    )
    people = t.patient.select("patient_id").distinct()
    out = people.join(events, "patient_id", "left").select("patient_id", F.explode(rows).alias("p"))
    return out.select(
        "patient_id", F.col("p.date1").alias("date1"), F.col("p.type1").alias("type1"),
        F.col("p.date2").alias("date2"), F.col("p.type2").alias("type2"),
    )


def patient_dose_counts(t: Tables, as_of: dt.date | str = AS_OF, groups: DataFrame | None = None) -> DataFrame:
    """Patients with their age band and the number of dates in each of their dose pairs.

    ``groups`` are the stored rows of :func:`patient_age_groups` for the same day, if there are any.
    """
    pairs = dose_pairs(t).select("patient_id", count_non_null("date1", "date2").alias("dose_count"))
    return (patient_age_groups(t, as_of) if groups is None else groups).join(pairs, "patient_id", "inner").select(
        "patient_id", "name", "birthday", "gender", "age_group", F.col("dose_count").cast("int")
    )


def coverage_by_age(t: Tables, as_of: dt.date | str = AS_OF, counts: DataFrame | None = None) -> DataFrame:
    """Percent of each age band's dose-pair rows with 0, 1 or 2 dose dates; one column per band.

    ``counts`` are the stored rows of :func:`patient_dose_counts` for the same day, if there are any.
    """
    rows = (patient_dose_counts(t, as_of) if counts is None else counts).where(F.col("age_group").isNotNull())
    shares = share_of_group(rows, ["age_group"], ["dose_count"])
    wide = shares.groupBy("dose_count").pivot("age_group", list(AGE_GROUPS)).agg(F.first("percent"))
    return wide.select("dose_count", *[F.col(f"`{g}`") for g in AGE_GROUPS])


def coverage_totals_by_age(t: Tables, as_of: dt.date | str = AS_OF, counts: DataFrame | None = None) -> DataFrame:
    """Column totals of the coverage table; each populated band totals 100, an empty one 0. See :func:`coverage_by_age`."""
    wide = coverage_by_age(t, as_of, counts)
    sums = wide.agg(*[F.coalesce(F.sum(F.col(f"`{g}`")), F.lit(0.0)).alias(g) for g in AGE_GROUPS])
    stacked = sums.select(F.explode(F.array(*[
        F.struct(F.lit(g).alias("age_group"), F.col(f"`{g}`").cast("double").alias("total")) for g in AGE_GROUPS
    ])).alias("r"))
    return stacked.select("r.age_group", "r.total")


def cumulative_vaccinated(t: Tables) -> DataFrame:
    """Running number of people with at least one dose, by the date of their first dose."""
    first = t.attendance.groupBy("patient_id").agg(F.min("session_date").alias("date"))
    return running_count(first, "date").select("date", date_label("date").alias("label"), "total")


def cumulative_two_doses(t: Tables) -> DataFrame:
    """Running number of complete dose pairs by the date of the second dose."""
    done = dose_pairs(t).na.drop(subset=["date1", "type1", "date2", "type2"]).select(F.col("date2").alias("date"))
    return running_count(done, "date").select("date", date_label("date").alias("label"), "total")


def first_two_doses(t: Tables) -> DataFrame:
    """One row per patient: the first dose and the first dose on a later date, with types.

    Per (patient, date) the smallest station is the chosen row; the first two dates come
    from a per-patient top-2, which Spark limits inside each map task before shuffling.
    """
    people = t.patient.select("patient_id").distinct()
    per_day = t.attendance.join(people, "patient_id", "left_semi").groupBy(
        "patient_id", "session_date"
    ).agg(F.min("station").alias("station"))
    top2 = top_k_per_group(per_day, ["patient_id"], [F.col("session_date")], 2, "n")
    sess = facts.sessions(t).join(t.batch.select("batch_id", "type_id"), "batch_id", "left")
    typed = top2.join(sess.select(*facts.SESSION_KEY, "type_id"), facts.SESSION_KEY, "left")
    wide = typed.groupBy("patient_id").agg(
        F.max(F.when(F.col("n") == 1, F.col("session_date"))).alias("date1"),
        F.max(F.when(F.col("n") == 1, F.col("type_id"))).alias("type1"),
        F.max(F.when(F.col("n") == 2, F.col("session_date"))).alias("date2"),
        F.max(F.when(F.col("n") == 2, F.col("type_id"))).alias("type2"),
    )
    return people.join(wide, "patient_id", "left").select("patient_id", "date1", "type1", "date2", "type2")


def cumulative_second_doses(t: Tables) -> DataFrame:
    """Running number of patients with a complete first pair, by the second dose's date."""
    done = first_two_doses(t).na.drop(subset=["date1", "type1", "date2", "type2"]).select(F.col("date2").alias("date"))
    return running_count(done, "date").select("date", date_label("date").alias("label"), "total")


def uptake_timeline(t: Tables) -> DataFrame:
    """People with a first dose and complete dose pairs as running totals on one date axis."""
    first = t.attendance.groupBy("patient_id").agg(F.min("session_date").alias("date"))
    ones = first.groupBy("date").agg(F.count(F.lit(1)).alias("v"), F.lit(0).cast("bigint").alias("p"))
    done = dose_pairs(t).na.drop(subset=["date1", "type1", "date2", "type2"])
    twos = done.groupBy(F.col("date2").alias("date")).agg(F.lit(0).cast("bigint").alias("v"), F.count(F.lit(1)).alias("p"))
    daily = ones.unionByName(twos).groupBy("date").agg(F.sum("v").alias("v"), F.sum("p").alias("p"))
    out = running_total(running_total(daily, "date", "v", "vaccinated"), "date", "p", "two_doses")
    return out.select("date", "vaccinated", "two_doses")


def coverage_by_gender(t: Tables) -> DataFrame:
    """Per recorded gender, patients and how many of them have at least one dose."""
    people = t.patient.select("patient_id", "gender").distinct()
    dosed = t.attendance.select("patient_id").distinct().withColumn("_dosed", F.lit(1))
    flagged = people.join(dosed, "patient_id", "left")
    out = flagged.groupBy("gender").agg(
        F.count(F.lit(1)).alias("patients"), F.count("_dosed").alias("vaccinated")
    )
    return out.withColumn("share", ratio("vaccinated", "patients"))


def overdue_second_doses(t: Tables, as_of: dt.date | str = AS_OF, interval_days: int = 42) -> DataFrame:
    """Registered patients due a further dose: by ``as_of`` they have one dose date only, at least
    ``interval_days`` days back, from a vaccine type that needs two or more doses.

    One row per (patient, type of that dose). Every attendance row dated up to ``as_of``
    counts as a dose date; the type comes from the session's batch. Dates and the
    patient's set of types are one partial aggregate per patient; the set is bounded by
    the number of vaccine types, however many rows a patient has.
    """
    day = as_date(as_of)
    session_types = facts.sessions(t).join(t.batch.select("batch_id", "type_id"), "batch_id", "inner").select(
        *facts.SESSION_KEY, "type_id"
    )
    rows = t.attendance.where(F.col("session_date") <= day).select("patient_id", *facts.SESSION_KEY)
    per = rows.join(session_types, facts.SESSION_KEY, "left").groupBy("patient_id").agg(
        F.min("session_date").alias("first_dose"), F.max("session_date").alias("_last"),
        F.collect_set("type_id").alias("_types"),
    )
    due = per.where((F.col("first_dose") == F.col("_last")) & (F.col("first_dose") <= F.date_sub(day, interval_days)))
    needs = t.vaccine_type.where(F.col("doses") >= 2).select("type_id", F.col("doses").alias("doses_required"))
    known = due.join(t.patient.select("patient_id"), "patient_id", "left_semi")
    return known.select("patient_id", F.explode("_types").alias("type_id"), "first_dose").join(
        needs, "type_id", "inner"
    ).select(
        "patient_id", "type_id", "first_dose", "doses_required",
        F.datediff(day, "first_dose").cast("int").alias("days_since_first"),
    )


def patients_without_doses(t: Tables) -> DataFrame:
    """Registered patients with no recorded dose at all."""
    return t.patient.select("patient_id").distinct().join(
        t.attendance.select("patient_id"), "patient_id", "left_anti"
    )


def parts_for(*tables: DataFrame, rows: int = 250_000) -> int:
    """Partitions for tables that are dealt out alike: a task gets about ``rows`` rows whatever their size."""
    return max(tables[0].sparkSession.sparkContext.defaultParallelism, -(-max(table.count() for table in tables) // rows))


def _dealt_by_patient(t: Tables, rows: int = 250_000) -> Tables:
    """Deals patients and their doses out by patient, once for all steps that follow."""
    parts = parts_for(t.attendance, t.patient, rows=rows)
    dealt = lambda df: df.where(F.col("patient_id").isNotNull()).repartition(parts, "patient_id")
    return t.replace(attendance=dealt(t.attendance), patient=dealt(t.patient))


def fully_vaccinated(t: Tables) -> DataFrame:
    """Patients whose dose count equals the required doses, matching sessions by date only.

    Each dose counts once per session held anywhere that day. Sessions are first counted
    per (date, required doses), so the date-only match never forms dose x session pairs. These
    counts are a few for each campaign day; they are sent to the doses, as doses dealt out by
    day would put a whole day into one task.
    """
    t = _dealt_by_patient(t)
    req = facts.sessions(t).join(t.batch.select("batch_id", "type_id"), "batch_id", "inner").join(
        t.vaccine_type.select("type_id", F.col("doses").alias("required")), "type_id", "inner"
    )
    per_day = req.groupBy("session_date", "required").agg(F.count(F.lit(1)).alias("_sessions"))
    n = facts.attendance_rows(t).join(F.broadcast(per_day), "session_date", "inner").groupBy("patient_id", "required").agg(
        F.sum("_sessions").alias("vaccination_status")
    )
    return _complete(t, n)


def fully_vaccinated_by_session(t: Tables) -> DataFrame:
    """Patients whose dose count equals the required doses, each dose matched to its own session."""
    t = _dealt_by_patient(t)
    d = facts.dose_facts(t).where(F.col("doses_required").isNotNull())
    n = d.groupBy("patient_id", F.col("doses_required").alias("required")).agg(
        F.count(F.lit(1)).alias("vaccination_status")
    )
    return _complete(t, n)


def _complete(t: Tables, n: DataFrame) -> DataFrame:
    done = n.where(F.col("vaccination_status") == F.col("required")).select("patient_id", "vaccination_status")
    people = t.patient.select("patient_id", "name", "birthday", "gender").distinct()
    return people.join(done, "patient_id", "inner").select(
        "patient_id", "name", "birthday", "gender", F.col("vaccination_status").cast("bigint")
    )


def mixed_type_patients(t: Tables) -> DataFrame:
    """Patients whose doses came from two or more vaccine types, with the sorted type list."""
    pt = facts.typed_doses(t, distinct=False).select("patient_id", "type_id").distinct()
    agg = pt.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("types"), F.array_sort(F.collect_list("type_id")).alias("type_list")
    )
    return agg.where(F.col("types") >= 2)


def patient_dose_history(t: Tables) -> DataFrame:
    """Each patient's dose history as one list ordered by date then station."""
    sess = facts.sessions(t).join(t.batch.select("batch_id", "type_id"), "batch_id", "left")
    rows = facts.attendance_rows(t).join(sess, facts.SESSION_KEY, "left")
    item = F.struct("session_date", "station", "batch_id", "type_id")
    agg = rows.groupBy("patient_id").agg(F.sort_array(F.collect_list(item)).alias("doses"))
    return agg.select("patient_id", F.size("doses").alias("dose_count"), "doses")


def dose_intervals(t: Tables) -> DataFrame:
    """Each patient's successive dose dates and the days since the previous one."""
    dates = t.attendance.select("patient_id", "session_date").distinct()
    w = Window.partitionBy("patient_id").orderBy("session_date")
    return dates.select(
        "patient_id",
        F.row_number().over(w).cast("int").alias("dose_number"),
        "session_date",
        F.datediff("session_date", F.lag("session_date").over(w)).alias("days_since_previous"),
    )


def doses_by_age_group_and_month(t: Tables, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Doses and distinct patients per calendar month, vaccine type and age band."""
    from dosewise.operators import unique_attribute

    groups = unique_attribute(patient_age_groups(t, as_of).select("patient_id", "age_group"), "patient_id", "age_group")
    d = facts.dose_types(t).join(groups, "patient_id", "inner")
    return d.groupBy(F.trunc("session_date", "month").alias("month"), "type_id", "age_group").agg(
        F.count(F.lit(1)).alias("doses"), F.count_distinct("patient_id").alias("patients")
    )


def daily_doses_by_type(t: Tables) -> DataFrame:
    """Doses per day and vaccine type, with the number of stations that gave them."""
    d = facts.dose_types(t)
    return d.groupBy("session_date", "type_id").agg(
        F.count(F.lit(1)).alias("doses"), F.count_distinct("station").alias("stations")
    )


# Reference SQL (DuckDB) over views named like the tables.
PATIENT_AGE_GROUPS_SQL = """
SELECT patient_id, name, birthday, gender,
  CASE WHEN birthday IS NULL THEN NULL WHEN age <= 10 THEN '0-10' WHEN age <= 20 THEN '10-20'
       WHEN age <= 40 THEN '20-40' WHEN age <= 60 THEN '40-60' ELSE '60+' END AS age_group
FROM (SELECT DISTINCT *, (2021 - year(birthday) - CASE WHEN 601 < month(birthday) * 100 +
      least(day(birthday), day(last_day(make_date(2021, month(birthday), 1)))) THEN 1 ELSE 0 END) AS age
      FROM patient)
"""

_TYPED_ATT = """
sess AS (SELECT DISTINCT s.session_date, s.station, b.type_id FROM vaccination s LEFT JOIN batch b USING (batch_id)),
ev AS (SELECT DISTINCT a.patient_id, a.session_date AS date, s.type_id AS type
       FROM (SELECT DISTINCT * FROM attendance) a LEFT JOIN sess s USING (session_date, station)
       WHERE a.patient_id IN (SELECT patient_id FROM patient))"""

DOSE_PAIRS_SQL = f"""
WITH {_TYPED_ATT.strip()},
days AS (SELECT patient_id, count(DISTINCT date) AS n FROM ev GROUP BY patient_id)
SELECT a.patient_id, a.date AS date1, a.type AS type1, b.date AS date2, b.type AS type2
FROM ev a JOIN ev b ON a.patient_id = b.patient_id AND a.date < b.date
UNION
SELECT e.patient_id, e.date, e.type, NULL, NULL FROM ev e JOIN days d USING (patient_id) WHERE d.n = 1
UNION
SELECT DISTINCT patient_id, NULL, NULL, NULL, NULL FROM patient WHERE patient_id NOT IN (SELECT patient_id FROM ev)
"""

PATIENT_DOSE_COUNTS_SQL = f"""
WITH pairs AS ({DOSE_PAIRS_SQL}),
ages AS ({PATIENT_AGE_GROUPS_SQL})
SELECT a.*, CAST((p.date1 IS NOT NULL)::INT + (p.date2 IS NOT NULL)::INT AS INTEGER) AS dose_count
FROM ages a JOIN pairs p USING (patient_id)
"""

COVERAGE_TOTALS_BY_AGE_SQL = f"""
WITH r AS ({PATIENT_DOSE_COUNTS_SQL}),
g AS (SELECT * FROM (VALUES ('0-10'), ('10-20'), ('20-40'), ('40-60'), ('60+')) v(age_group)),
c AS (SELECT age_group, dose_count, count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY age_group) AS pct
      FROM r WHERE age_group IS NOT NULL GROUP BY age_group, dose_count)
SELECT g.age_group, coalesce(sum(c.pct), 0.0)::DOUBLE AS total FROM g LEFT JOIN c USING (age_group) GROUP BY g.age_group
"""

COVERAGE_BY_AGE_SQL = f"""
WITH r AS ({PATIENT_DOSE_COUNTS_SQL}),
c AS (SELECT age_group, dose_count, count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY age_group) AS pct
      FROM r WHERE age_group IS NOT NULL GROUP BY age_group, dose_count)
SELECT dose_count,
       max(pct) FILTER (WHERE age_group = '0-10')::DOUBLE AS "0-10",
       max(pct) FILTER (WHERE age_group = '10-20')::DOUBLE AS "10-20",
       max(pct) FILTER (WHERE age_group = '20-40')::DOUBLE AS "20-40",
       max(pct) FILTER (WHERE age_group = '40-60')::DOUBLE AS "40-60",
       max(pct) FILTER (WHERE age_group = '60+')::DOUBLE AS "60+"
FROM c GROUP BY dose_count
"""

CUMULATIVE_VACCINATED_SQL = """
WITH f AS (SELECT patient_id, min(session_date) AS date FROM attendance GROUP BY patient_id),
d AS (SELECT date, count(*) AS n FROM f GROUP BY date)
SELECT date, strftime(date, '%d-%m-%y') AS label, sum(n) OVER (ORDER BY date) AS total FROM d
"""

CUMULATIVE_TWO_DOSES_SQL = f"""
WITH p AS ({DOSE_PAIRS_SQL}),
d AS (SELECT date2 AS date, count(*) AS n FROM p
      WHERE date1 IS NOT NULL AND type1 IS NOT NULL AND date2 IS NOT NULL AND type2 IS NOT NULL GROUP BY date2)
SELECT date, strftime(date, '%d-%m-%y') AS label, sum(n) OVER (ORDER BY date) AS total FROM d
"""

FIRST_TWO_DOSES_SQL = """
WITH sess AS (SELECT DISTINCT s.session_date, s.station, b.type_id FROM vaccination s LEFT JOIN batch b USING (batch_id)),
pd AS (SELECT patient_id, session_date, min(station) AS station FROM attendance
       WHERE patient_id IN (SELECT patient_id FROM patient) GROUP BY patient_id, session_date),
r AS (SELECT pd.*, s.type_id, row_number() OVER (PARTITION BY patient_id ORDER BY session_date) AS n
      FROM pd LEFT JOIN sess s USING (session_date, station)),
p AS (SELECT DISTINCT patient_id FROM patient)
SELECT p.patient_id, r1.session_date AS date1, r1.type_id AS type1, r2.session_date AS date2, r2.type_id AS type2
FROM p LEFT JOIN r r1 ON r1.patient_id = p.patient_id AND r1.n = 1
LEFT JOIN r r2 ON r2.patient_id = p.patient_id AND r2.n = 2
"""

CUMULATIVE_SECOND_DOSES_SQL = f"""
WITH p AS ({FIRST_TWO_DOSES_SQL}),
d AS (SELECT date2 AS date, count(*) AS n FROM p
      WHERE date1 IS NOT NULL AND type1 IS NOT NULL AND date2 IS NOT NULL AND type2 IS NOT NULL GROUP BY date2)
SELECT date, strftime(date, '%d-%m-%y') AS label, sum(n) OVER (ORDER BY date) AS total FROM d
"""

UPTAKE_TIMELINE_SQL = f"""
WITH v AS ({CUMULATIVE_VACCINATED_SQL}), w AS ({CUMULATIVE_TWO_DOSES_SQL}),
d AS (SELECT date FROM v UNION SELECT date FROM w)
SELECT d.date,
  coalesce((SELECT max(total) FROM v WHERE v.date <= d.date), 0)::BIGINT AS vaccinated,
  coalesce((SELECT max(total) FROM w WHERE w.date <= d.date), 0)::BIGINT AS two_doses
FROM d
"""

COVERAGE_BY_GENDER_SQL = """
WITH p AS (SELECT DISTINCT patient_id, gender FROM patient)
SELECT gender, count(*) AS patients,
  count(*) FILTER (WHERE patient_id IN (SELECT patient_id FROM attendance)) AS vaccinated,
  CAST(count(*) FILTER (WHERE patient_id IN (SELECT patient_id FROM attendance)) AS DOUBLE) / count(*) AS share
FROM p GROUP BY gender
"""

OVERDUE_SECOND_DOSES_SQL = """
WITH a AS (SELECT * FROM attendance WHERE session_date <= DATE '2021-06-01'),
per AS (SELECT patient_id, min(session_date) AS first_dose FROM a GROUP BY patient_id
        HAVING min(session_date) = max(session_date) AND min(session_date) <= DATE '2021-06-01' - INTERVAL 42 DAY),
ty AS (SELECT DISTINCT a.patient_id, b.type_id FROM a
       JOIN (SELECT DISTINCT session_date, station, batch_id FROM vaccination) s USING (session_date, station)
       JOIN batch b ON b.batch_id = s.batch_id)
SELECT p.patient_id, ty.type_id, p.first_dose, v.doses AS doses_required,
       CAST(DATE '2021-06-01' - p.first_dose AS INTEGER) AS days_since_first
FROM per p JOIN ty USING (patient_id) JOIN vaccine_type v ON v.type_id = ty.type_id
WHERE v.doses >= 2 AND p.patient_id IN (SELECT patient_id FROM patient)
"""

PATIENTS_WITHOUT_DOSES_SQL = """
SELECT DISTINCT patient_id FROM patient WHERE patient_id NOT IN (SELECT patient_id FROM attendance)
"""

FULLY_VACCINATED_SQL = """
WITH p AS (SELECT DISTINCT * FROM patient),
a AS (SELECT DISTINCT * FROM attendance),
s AS (SELECT DISTINCT s.session_date, s.station, v.doses AS required FROM vaccination s
      JOIN batch b USING (batch_id) JOIN vaccine_type v ON v.type_id = b.type_id),
n AS (SELECT a.patient_id, s.required, count(*) AS n FROM a JOIN s ON s.session_date = a.session_date
      GROUP BY a.patient_id, s.required)
SELECT p.patient_id, p.name, p.birthday, p.gender, n.n AS vaccination_status
FROM p JOIN n USING (patient_id) WHERE n.n = n.required
"""

FULLY_VACCINATED_BY_SESSION_SQL = f"""
WITH {facts.DOSES_CTE.strip()},
p AS (SELECT DISTINCT * FROM patient),
n AS (SELECT d.patient_id, v.doses AS required, count(*) AS n FROM doses d
      JOIN vaccine_type v ON v.type_id = d.type_id GROUP BY d.patient_id, v.doses)
SELECT p.patient_id, p.name, p.birthday, p.gender, n.n AS vaccination_status
FROM p JOIN n USING (patient_id) WHERE n.n = n.required
"""

MIXED_TYPE_PATIENTS_SQL = f"""
WITH {facts.DOSES_CTE.strip()}
SELECT patient_id, count(DISTINCT type_id) AS types, list_sort(list(DISTINCT type_id)) AS type_list
FROM doses WHERE batch_id IN (SELECT batch_id FROM batch)
GROUP BY patient_id HAVING count(DISTINCT type_id) >= 2
"""

DOSE_INTERVALS_SQL = """
WITH d AS (SELECT DISTINCT patient_id, session_date FROM attendance)
SELECT patient_id, CAST(row_number() OVER w AS INTEGER) AS dose_number, session_date,
       CAST(session_date - lag(session_date) OVER w AS INTEGER) AS days_since_previous
FROM d WINDOW w AS (PARTITION BY patient_id ORDER BY session_date)
"""

DOSES_BY_AGE_GROUP_AND_MONTH_SQL = f"""
WITH {facts.DOSES_CTE.strip()},
ages AS ({PATIENT_AGE_GROUPS_SQL}),
g AS (SELECT patient_id, min(age_group) AS age_group FROM ages GROUP BY patient_id
      HAVING count(*) FILTER (WHERE age_group IS NULL) = 0 AND count(DISTINCT age_group) = 1)
SELECT CAST(date_trunc('month', d.session_date) AS DATE) AS month, d.type_id, g.age_group,
       count(*) AS doses, count(DISTINCT d.patient_id) AS patients
FROM doses d JOIN g USING (patient_id) GROUP BY 1, 2, 3
"""

DAILY_DOSES_BY_TYPE_SQL = f"""
WITH {facts.DOSES_CTE.strip()}
SELECT session_date, type_id, count(*) AS doses, count(DISTINCT station) AS stations
FROM doses GROUP BY session_date, type_id
"""

