"""Safety analyses: how often each symptom follows each vaccine type, critical cases and
the patient-symptom table.

Symptom frequency reduces both sides before joining: doses to the first dose date per
(type, patient) and diagnoses to the last report date per (patient, symptom). A patient
reported a symptom on or after some dose of a type exactly when the last report is on
or after the first dose, so the join on patient_id sees at most (types x symptoms) rows
per patient however many doses or repeated reports they have.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dosewise.catalog import Tables
from dosewise.functions import as_date, frequency_band, ratio
from dosewise.operators import as_of_latest, top_k_per_group, unique_attribute
from dosewise.plans import facts
from dosewise.plans.coverage import parts_for, patient_age_groups

BAND_TYPES: tuple[str, ...] = ("V01", "V02", "V03")


def _first_dose_per_type(t: Tables, extra: Sequence[str] = ()) -> DataFrame:
    """(type_id, patient_id, *extra) -> first_dose, over doses of types listed in vaccine_type."""
    # The explicit null test matches the one Spark infers for the join on patient_id, so
    # the join branch and the totals branch plan the same aggregate and share its shuffle.
    d = facts.listed_type_doses(t, distinct=False).where(F.col("patient_id").isNotNull())
    return d.groupBy("type_id", "patient_id", *extra).agg(F.min("session_date").alias("first_dose"))


def _last_report(t: Tables) -> DataFrame:
    """(patient_id, symptom) -> last_report, over valid diagnoses of listed symptoms."""
    return facts.listed_diagnoses(t, distinct=False).groupBy("patient_id", "symptom").agg(F.max("diagnosed_on").alias("last_report"))


def _frequency(firsts: DataFrame, reports: DataFrame, group: Sequence[str]) -> DataFrame:
    group = list(group)
    # Counting first_dose (never null) rather than rows keeps the first-dose aggregate in
    # this branch too, so both branches share one shuffle of (type, patient) instead of
    # Catalyst pruning it here into a second, different aggregation.
    totals = firsts.groupBy(*group, "type_id").agg(F.count("first_dose").alias("patients"))
    hits = (
        firsts.join(reports, "patient_id", "inner")
        .where(F.col("last_report") >= F.col("first_dose"))
        .groupBy(*group, "type_id", "symptom")
        .agg(F.count(F.lit(1)).alias("reports"))
    )
    return hits.join(totals, group + ["type_id"], "inner").withColumn("frequency", ratio("reports", "patients"))


def symptom_frequency(t: Tables) -> DataFrame:
    """Share of each type's dosed patients who later reported each listed symptom."""
    freq = _frequency(_first_dose_per_type(t), _last_report(t), [])
    return freq.select("type_id", "symptom", "frequency").orderBy("type_id", "symptom")


def symptom_frequency_by_gender(t: Tables) -> DataFrame:
    """Symptom frequency per type within each recorded gender (ids with one clear gender)."""
    genders = unique_attribute(t.patient.select("patient_id", "gender"), "patient_id", "gender")
    firsts = _first_dose_per_type(t).join(genders, "patient_id", "inner")
    freq = _frequency(firsts, _last_report(t), ["gender"])
    return freq.select("gender", "type_id", "symptom", "patients", "reports", "frequency")


def symptom_frequency_by_age_group(t: Tables, as_of: dt.date | str = "2021-06-01") -> DataFrame:
    """Symptom frequency per type within each age group on ``as_of``."""
    groups = unique_attribute(patient_age_groups(t, as_of).select("patient_id", "age_group"), "patient_id", "age_group")
    firsts = _first_dose_per_type(t).join(groups, "patient_id", "inner")
    freq = _frequency(firsts, _last_report(t), ["age_group"])
    return freq.select("age_group", "type_id", "symptom", "patients", "reports", "frequency")


def symptom_bands(t: Tables, types: Sequence[str] = BAND_TYPES) -> DataFrame:
    """Every listed symptom with its criticality and a frequency band per requested type."""
    freq = symptom_frequency(t).where(F.col("type_id").isin(list(types)))
    wide = freq.groupBy("symptom").pivot("type_id", list(types)).agg(F.first("frequency"))
    out = t.symptom.select("symptom", "criticality").join(wide, "symptom", "left")
    return out.select("symptom", "criticality", *[frequency_band(F.col(f"`{ty}`")).alias(ty) for ty in types])


def patient_symptoms(t: Tables) -> DataFrame:
    """Each valid diagnosis of a known patient with the patient's gender and birthday.

    Both tables are dealt out by patient once, for the removal of repeats as well as for the join.

    If the bundle holds the stored table ``patient_symptoms``, its rows are read instead.
    """
    if "patient_symptoms" in t:
        return t["patient_symptoms"].select("patient_id", "gender", "birthday", "symptom", "diagnosed_on")
    parts = parts_for(t.diagnosis, t.patient)
    dx = facts.valid_diagnoses(t, distinct=False).repartition(parts, "patient_id").distinct()
    people = t.patient.select("patient_id", "gender", "birthday").where(F.col("patient_id").isNotNull()).repartition(parts, "patient_id").distinct()
    return dx.join(people, "patient_id", "inner").select(
        "patient_id", "gender", "birthday", "symptom", "diagnosed_on"
    ).distinct()


def top_symptoms_by_gender(t: Tables, k: int = 3, genders: Sequence[str] = ("F", "M")) -> DataFrame:
    """The ``k`` symptoms with most patient-symptom rows per gender; ties by symptom name."""
    rows = patient_symptoms(t).where(F.col("gender").isin(list(genders)))
    counts = rows.groupBy("gender", "symptom").agg(F.count(F.lit(1)).alias("reports"))
    top = top_k_per_group(counts, ["gender"], [F.col("reports").desc(), F.col("symptom").asc()], k)
    return top.select("gender", F.col("rank").cast("int"), "symptom", "reports")


def critical_case_doses(t: Tables, after: dt.date | str = "2021-05-10") -> DataFrame:
    """Every dose (with a known batch) of patients with a critical diagnosis after ``after``."""
    cases = facts.critical_diagnoses(t, distinct=False).where(F.col("diagnosed_on") > as_date(after)).select("patient_id").distinct()
    theirs = t.attendance.join(cases, "patient_id", "left_semi")  # first, so that other people's doses are not sorted out and joined
    return facts.typed_doses(t.replace(attendance=theirs)).select(
        "patient_id", "batch_id", "type_id", "session_date", "station"
    )


def critical_cases_by_station(t: Tables) -> DataFrame:
    """Per (station, type), patients dosed there who later had a critical diagnosis."""
    d = facts.dose_types(t, distinct=False)
    firsts = d.groupBy("station", "type_id", "patient_id").agg(F.min("session_date").alias("first_dose"))
    last = facts.critical_diagnoses(t, distinct=False).groupBy("patient_id").agg(F.max("diagnosed_on").alias("last_report"))
    hits = firsts.join(last, "patient_id", "inner").where(F.col("last_report") >= F.col("first_dose"))
    return hits.groupBy("station", "type_id").agg(F.count(F.lit(1)).alias("patients"))


def symptom_onset_days(t: Tables) -> DataFrame:
    """Days from the latest earlier dose to each report, per type and symptom.

    The latest dose on or before each diagnosis is found with a sorted as-of pass per
    patient, then matched to the types given that day; no dose-diagnosis pairs are formed.
    """
    typed = facts.typed_doses(t, distinct=False).select("patient_id", "session_date", "type_id").distinct()
    dates = typed.select("patient_id", "session_date").distinct()
    dx = facts.listed_diagnoses(t).select("patient_id", "symptom", "diagnosed_on")
    anchored = as_of_latest(dates, dx, "patient_id", "session_date", "diagnosed_on", "anchor")
    joined = anchored.where(F.col("anchor").isNotNull()).join(
        typed.withColumnRenamed("session_date", "anchor"), ["patient_id", "anchor"], "inner"
    )
    days = F.datediff("diagnosed_on", "anchor")
    return joined.groupBy("type_id", "symptom").agg(
        F.count(F.lit(1)).alias("reports"),
        F.avg(days).alias("mean_days"),
        F.max(days).cast("int").alias("max_days"),
    )


def symptom_signals(t: Tables) -> DataFrame:
    """Symptoms reported out of proportion after one vaccine type compared with all others.

    ``ratio`` is the proportional reporting ratio: the symptom's share of this type's reports
    over its share of the other types' reports (null if they have none). A signal needs three
    reports, twice the others' share and a chi-squared value of 4. The windows run over one row
    per listed type and symptom, not over reports.
    """
    counts = symptom_onset_days(t).select("type_id", "symptom", F.col("reports"), F.col("reports").cast("double").alias("a"))
    total = F.sum("a").over(Window.partitionBy(F.lit(0)))
    parts = counts.select(
        "type_id", "symptom", "reports", "a",
        (F.sum("a").over(Window.partitionBy("type_id")) - F.col("a")).alias("b"),
        (F.sum("a").over(Window.partitionBy("symptom")) - F.col("a")).alias("c"), total.alias("n"),
    ).withColumn("d", F.col("n") - F.col("a") - F.col("b") - F.col("c"))
    a, b, c, d = map(F.col, "abcd")
    chi_squared = F.try_divide(F.col("n") * (a * d - b * c) * (a * d - b * c), (a + b) * (c + d) * (a + c) * (b + d))
    signal = (a >= 3) & (a * (c + d) >= 2 * c * (a + b)) & (F.col("chi_squared") >= 4)
    return parts.withColumn("chi_squared", chi_squared).select(
        "type_id", "symptom", "reports", F.when(c > 0, F.try_divide(a * (c + d), (a + b) * c)).alias("ratio"), "chi_squared",
        F.coalesce(signal, F.lit(False)).alias("signal"))


# Reference SQL (DuckDB) over views named like the tables.
SYMPTOM_FREQUENCY_SQL = f"""
WITH {facts.DOSES_CTE.strip()},
{facts.VALID_DIAGNOSES_CTE.strip()},
typed AS (SELECT d.* FROM doses d WHERE d.type_id IN (SELECT type_id FROM vaccine_type)),
tot AS (SELECT type_id, count(DISTINCT patient_id) AS total FROM typed GROUP BY type_id),
rep AS (
  SELECT d.type_id, x.symptom, count(DISTINCT x.patient_id) AS reports
  FROM typed d JOIN valid_dx x ON x.patient_id = d.patient_id AND x.diagnosed_on >= d.session_date
  WHERE x.symptom IN (SELECT symptom FROM symptom)
  GROUP BY d.type_id, x.symptom)
SELECT r.type_id, r.symptom, CAST(r.reports AS DOUBLE) / t.total AS frequency
FROM rep r JOIN tot t USING (type_id)
ORDER BY r.type_id, r.symptom
"""

SYMPTOM_BANDS_SQL = f"""
WITH f AS ({SYMPTOM_FREQUENCY_SQL.replace('ORDER BY r.type_id, r.symptom', '')}),
b AS (
  SELECT s.symptom, s.criticality, ty.type_id, coalesce(f.frequency, 0) AS fr
  FROM symptom s CROSS JOIN (VALUES ('V01'), ('V02'), ('V03')) ty(type_id)
  LEFT JOIN f ON f.symptom = s.symptom AND f.type_id = ty.type_id)
SELECT symptom, criticality,
  max(CASE WHEN type_id = 'V01' THEN lbl END) AS V01,
  max(CASE WHEN type_id = 'V02' THEN lbl END) AS V02,
  max(CASE WHEN type_id = 'V03' THEN lbl END) AS V03
FROM (SELECT *, CASE WHEN fr >= 0.1 THEN 'very common' WHEN fr >= 0.05 THEN 'common'
                     WHEN fr > 0 THEN 'rare' ELSE '-' END AS lbl FROM b)
GROUP BY symptom, criticality
"""

PATIENT_SYMPTOMS_SQL = f"""
WITH {facts.VALID_DIAGNOSES_CTE.strip()}
SELECT DISTINCT x.patient_id, p.gender, p.birthday, x.symptom, x.diagnosed_on
FROM valid_dx x JOIN patient p ON p.patient_id = x.patient_id
"""

TOP_SYMPTOMS_BY_GENDER_SQL = f"""
WITH ps AS ({PATIENT_SYMPTOMS_SQL}),
c AS (SELECT gender, symptom, count(*) AS reports FROM ps WHERE gender IN ('F', 'M') GROUP BY gender, symptom),
r AS (SELECT *, row_number() OVER (PARTITION BY gender ORDER BY reports DESC, symptom) AS rank FROM c)
SELECT gender, CAST(rank AS INTEGER) AS rank, symptom, reports FROM r WHERE rank <= 3
"""

CRITICAL_CASE_DOSES_SQL = f"""
WITH {facts.DOSES_CTE.strip()},
{facts.VALID_DIAGNOSES_CTE.strip()},
cases AS (SELECT DISTINCT x.patient_id FROM valid_dx x JOIN symptom s ON s.symptom = x.symptom
          WHERE s.criticality = 1 AND x.diagnosed_on > DATE '2021-05-10')
SELECT d.patient_id, d.batch_id, b.type_id, d.session_date, d.station
FROM doses d JOIN batch b ON b.batch_id = d.batch_id
WHERE d.patient_id IN (SELECT patient_id FROM cases)
"""

CRITICAL_CASES_BY_STATION_SQL = f"""
WITH {facts.DOSES_CTE.strip()},
{facts.VALID_DIAGNOSES_CTE.strip()},
crit AS (SELECT x.* FROM valid_dx x JOIN symptom s ON s.symptom = x.symptom WHERE s.criticality = 1)
SELECT d.station, d.type_id, count(DISTINCT d.patient_id) AS patients
FROM doses d JOIN crit c ON c.patient_id = d.patient_id AND c.diagnosed_on >= d.session_date
GROUP BY d.station, d.type_id
"""

_GROUPED_FREQUENCY_SQL = """
WITH {doses},
{dx},
grp AS ({grp}),
typed AS (SELECT d.*, g.grp FROM doses d JOIN grp g ON g.patient_id = d.patient_id
          WHERE d.type_id IN (SELECT type_id FROM vaccine_type)),
tot AS (SELECT grp, type_id, count(DISTINCT patient_id) AS patients FROM typed GROUP BY grp, type_id),
rep AS (
  SELECT d.grp, d.type_id, x.symptom, count(DISTINCT x.patient_id) AS reports
  FROM typed d JOIN valid_dx x ON x.patient_id = d.patient_id AND x.diagnosed_on >= d.session_date
  WHERE x.symptom IN (SELECT symptom FROM symptom)
  GROUP BY d.grp, d.type_id, x.symptom)
SELECT r.grp AS {name}, r.type_id, r.symptom, t.patients, r.reports,
       CAST(r.reports AS DOUBLE) / t.patients AS frequency
FROM rep r JOIN tot t USING (grp, type_id)
"""

SYMPTOM_FREQUENCY_BY_GENDER_SQL = _GROUPED_FREQUENCY_SQL.format(
    doses=facts.DOSES_CTE.strip(), dx=facts.VALID_DIAGNOSES_CTE.strip(), name="gender",
    grp="SELECT patient_id, min(gender) AS grp FROM patient GROUP BY patient_id "
        "HAVING count(*) FILTER (WHERE gender IS NULL) = 0 AND count(DISTINCT gender) = 1",
)

AGE_GROUP_SQL_EXPR = """CASE WHEN birthday IS NULL THEN NULL
  WHEN age <= 10 THEN '0-10' WHEN age <= 20 THEN '10-20' WHEN age <= 40 THEN '20-40'
  WHEN age <= 60 THEN '40-60' ELSE '60+' END"""

# Completed years on 2021-06-01; a 29 February birthday counts as 28 February in other years.
AGE_SQL_EXPR = """(2021 - year(birthday) - CASE WHEN 6 * 100 + 1 <
  month(birthday) * 100 + least(day(birthday), day(last_day(make_date(2021, month(birthday), 1))))
  THEN 1 ELSE 0 END)"""

PATIENT_AGE_GROUPS_SQL = f"""
SELECT patient_id, name, birthday, gender, {AGE_GROUP_SQL_EXPR} AS age_group
FROM (SELECT DISTINCT *, {AGE_SQL_EXPR} AS age FROM patient)
"""

SYMPTOM_FREQUENCY_BY_AGE_GROUP_SQL = _GROUPED_FREQUENCY_SQL.format(
    doses=facts.DOSES_CTE.strip(), dx=facts.VALID_DIAGNOSES_CTE.strip(), name="age_group",
    grp=f"SELECT patient_id, min(age_group) AS grp FROM ({PATIENT_AGE_GROUPS_SQL}) GROUP BY patient_id "
        "HAVING count(*) FILTER (WHERE age_group IS NULL) = 0 AND count(DISTINCT age_group) = 1",
)

SYMPTOM_ONSET_DAYS_SQL = f"""
WITH {facts.DOSES_CTE.strip()},
{facts.VALID_DIAGNOSES_CTE.strip()},
typed AS (SELECT DISTINCT patient_id, session_date, type_id FROM doses d
          WHERE d.batch_id IN (SELECT batch_id FROM batch)),
dx AS (SELECT * FROM valid_dx WHERE symptom IN (SELECT symptom FROM symptom)),
anchor AS (SELECT x.patient_id, x.symptom, x.diagnosed_on, max(t.session_date) AS anchor
           FROM dx x JOIN typed t ON t.patient_id = x.patient_id AND t.session_date <= x.diagnosed_on
           GROUP BY x.patient_id, x.symptom, x.diagnosed_on),
rows AS (SELECT a.*, t.type_id FROM anchor a JOIN typed t
         ON t.patient_id = a.patient_id AND t.session_date = a.anchor)
SELECT type_id, symptom, count(*) AS reports, avg(diagnosed_on - anchor) AS mean_days,
       CAST(max(diagnosed_on - anchor) AS INTEGER) AS max_days
FROM rows GROUP BY type_id, symptom
"""

SYMPTOM_SIGNALS_SQL = f"""
WITH o AS ({SYMPTOM_ONSET_DAYS_SQL}),
n AS (
  SELECT x.type_id, x.symptom, x.reports, CAST(x.reports AS DOUBLE) AS a,
    coalesce((SELECT sum(reports) FROM o WHERE type_id IS NOT DISTINCT FROM x.type_id AND symptom <> x.symptom), 0) AS b,
    coalesce((SELECT sum(reports) FROM o WHERE type_id IS DISTINCT FROM x.type_id AND symptom = x.symptom), 0) AS c,
    coalesce((SELECT sum(reports) FROM o WHERE type_id IS DISTINCT FROM x.type_id AND symptom <> x.symptom), 0) AS d
  FROM o x),
s AS (SELECT *, (a + b + c + d) * (a * d - b * c) ** 2 / nullif((a + b) * (c + d) * (a + c) * (b + d), 0) AS chi_squared FROM n)
SELECT type_id, symptom, reports, (a / (a + b)) / nullif(c / nullif(c + d, 0), 0) AS ratio, chi_squared,
  coalesce(a >= 3 AND a * (c + d) >= 2 * c * (a + b) AND chi_squared >= 4, false) AS signal
FROM s
"""
