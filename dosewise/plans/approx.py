"""Approximate analyses for full-scale monitoring: HyperLogLog distinct counts and
Greenwald-Khanna quantiles, both computed as mergeable partial aggregates, so a hot
group never needs its distinct values gathered in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewise.catalog import Tables
from dosewise.functions import ratio
from dosewise.plans import facts
from dosewise.plans.logistics import session_utilization

# Base-2 logarithm of the registers of a HyperLogLog sketch; 14 gives errors of about 1%.
LG_REGISTERS = 14
QUANTILES: tuple[float, ...] = (0.5, 0.9, 0.99)
# Relative rank error allowed for the quantile sketch.
QUANTILE_ACCURACY = 10_000


def _distinct_patients(lg_registers: int) -> F.Column:
    """Estimated number of distinct patients; exact sketches are kept while a group is small."""
    return F.hll_sketch_estimate(F.hll_sketch_agg("patient_id", F.lit(lg_registers)))


def approx_patients_per_type(t: Tables, lg_registers: int = LG_REGISTERS) -> DataFrame:
    """Approximate distinct patients dosed with each known vaccine type."""
    return facts.typed_doses(t, distinct=False).groupBy("type_id").agg(
        _distinct_patients(lg_registers).cast("double").alias("patients_estimate")
    )


def approx_symptom_frequency(t: Tables, lg_registers: int = LG_REGISTERS) -> DataFrame:
    """Symptom frequency per type from approximate distinct counts.

    No exact distinct count is taken: diagnoses are reduced to the last report per
    (patient, symptom), joined to the patient's doses, and both the reporting patients
    per (type, symptom) and the dosed patients per type are HyperLogLog sketches, which
    merge map-side in fixed memory however large or skewed a group is. The set of
    (type, symptom) rows is exact; only the counts are estimated.
    """
    doses = facts.listed_type_doses(t, distinct=False).select("type_id", "patient_id", "session_date")
    last = facts.listed_diagnoses(t, distinct=False).groupBy("patient_id", "symptom").agg(
        F.max("diagnosed_on").alias("last_report")
    )
    hits = doses.join(last, "patient_id").where(F.col("last_report") >= F.col("session_date"))
    reports = hits.groupBy("type_id", "symptom").agg(_distinct_patients(lg_registers).alias("reports"))
    totals = doses.groupBy("type_id").agg(_distinct_patients(lg_registers).alias("patients"))
    out = reports.join(totals, "type_id")
    return out.select("type_id", "symptom", F.least(ratio("reports", "patients"), F.lit(1.0)).alias("frequency"))


def approx_utilization_quantiles(t: Tables, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of session utilization."""
    u = session_utilization(t).where(F.col("utilization").isNotNull())
    qs = u.agg(F.percentile_approx("utilization", list(QUANTILES), accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.coalesce(
        F.col("v"), F.array_repeat(F.lit(None).cast("double"), len(QUANTILES))).alias("utilization"))
    return qs.select(F.explode(pairs).alias("r")).select(F.col("r.q").alias("q"), F.col("r.utilization").alias("utilization"))
