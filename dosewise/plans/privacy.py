"""A research copy of the personal tables: people stay linked but can't be identified.

Codes are replaced by a keyed hash (HMAC-SHA-256). Without the key nobody can work out a
pseudonym, not even by trying all codes. Spark has no such function, and a key written into an
expression would show in plans and event logs, so the hash runs in an Arrow function that
holds the key.
"""

from __future__ import annotations

import hashlib
import hmac
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosewise.catalog import Tables
from dosewise.sources import write_version

# Per personal table: the column with the code, and the columns that a copy keeps as they are.
PERSONAL_TABLES: dict[str, tuple[str, tuple[str, ...]]] = {
    "patient": ("patient_id", ("gender",)),
    "staff": ("staff_id", ("role", "vaccination_status", "station")),
    "shift": ("staff_id", ("station", "weekday")),
    "attendance": ("patient_id", ("session_date", "station")),
    "diagnosis": ("patient_id", ("symptom", "diagnosed_on")),
}


def pseudonym(code: Column, secret: bytes) -> Column:
    """The pseudonym of a code under a secret: 32 hexadecimal digits, null for null."""
    @F.arrow_udf("string")
    def pseudonyms(codes: pa.Array) -> pa.Array:
        start = hmac.new(secret, digestmod=hashlib.sha256)

        def keyed(code: str) -> str:
            one = start.copy()
            one.update(code.encode())
            return one.hexdigest()[:32]

        return pa.array([None if c is None else keyed(c) for c in codes.to_pylist()], pa.string())

    return pseudonyms(code)


def pseudonymised(t: Tables, secret: bytes) -> dict[str, DataFrame]:
    """The five personal tables with pseudonyms for codes, all rows kept.

    Names and phones are left out, and of a birthday only the year stays (``birth_year``).
    """
    if not secret:
        raise ValueError("the secret is empty")
    out = {}
    for name, (code, kept) in PERSONAL_TABLES.items():
        year = [F.year("birthday").alias("birth_year")] if "birthday" in t[name].columns else []
        out[name] = t[name].select(pseudonym(F.col(code), secret).alias(code), *year, *kept)
    return out


def pseudonymise_registry(t: Tables, secret: bytes, out_dir: str) -> DataFrame:
    """Writes the research copy under ``out_dir`` and counts each pseudonym's rows in its tables.

    With the same secret, a person has the same pseudonym in every table and every copy. Neither the
    secret nor a list of codes is written.
    """
    counts = []
    for name, copy in pseudonymised(t, secret).items():
        stored = write_version(copy, f"{out_dir}/{name}")
        per_code = stored.groupBy(F.col(PERSONAL_TABLES[name][0]).alias("pseudonym")).agg(F.count(F.lit(1)).alias("n"))
        counts.append(per_code.select("pseudonym", *(F.lit(0).alias(f"{other}_rows") if other != name else F.col("n").alias(f"{name}_rows") for other in PERSONAL_TABLES)))
    columns = [f"{name}_rows" for name in PERSONAL_TABLES]
    return reduce(DataFrame.unionByName, counts).groupBy("pseudonym").agg(*(F.sum(c).cast("bigint").alias(c) for c in columns))
