"""Schemas, keys and links of the twelve campaign tables, and the table bundle.

Every analysis in this package takes a :class:`Tables` bundle: a mapping from table
name to a lazy DataFrame. Bundles are opened from a folder of Parquet tables or
built from DataFrames already in hand (tests, ingest pipelines).
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, D = T.StringType(), T.IntegerType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


# Raw schemas, as exported from the registry. Diagnosis dates are raw text cells.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "vaccine_type": _schema(("type_id", S), ("name", S), ("doses", I), ("temp_min", I), ("temp_max", I)),
    "manufacturer": _schema(("manufacturer_id", S), ("country", S), ("phone", S), ("type_id", S)),
    "batch": _schema(
        ("batch_id", S), ("amount", I), ("type_id", S), ("manufacturer_id", S),
        ("made_on", D), ("expires_on", D), ("station", S),
    ),
    "station": _schema(("station", S), ("address", S), ("phone", S)),
    "transport": _schema(
        ("batch_id", S), ("to_station", S), ("from_station", S), ("arrived_on", D), ("departed_on", D),
    ),
    "staff": _schema(
        ("staff_id", S), ("name", S), ("birthday", D), ("phone", S), ("role", S),
        ("vaccination_status", I), ("station", S),
    ),
    "shift": _schema(("station", S), ("weekday", S), ("staff_id", S)),
    "vaccination": _schema(("session_date", D), ("station", S), ("batch_id", S)),
    "patient": _schema(("patient_id", S), ("name", S), ("birthday", D), ("gender", S)),
    "attendance": _schema(("session_date", D), ("station", S), ("patient_id", S)),
    "symptom": _schema(("symptom", S), ("criticality", I)),
    "diagnosis": _schema(("patient_id", S), ("symptom", S), ("diagnosed_on", S)),
}

# Load order: every table comes after the tables its declared foreign keys point to.
TABLE_NAMES: tuple[str, ...] = (
    "vaccine_type", "manufacturer", "station", "batch", "transport", "staff", "shift",
    "vaccination", "patient", "attendance", "symptom", "diagnosis",
)

# Primary keys as declared by the registry schema.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "vaccine_type": ("type_id",),
    "manufacturer": ("manufacturer_id",),
    "batch": ("batch_id",),
    "station": ("station",),
    "transport": ("batch_id", "to_station", "from_station", "departed_on"),
    "staff": ("staff_id",),
    "shift": ("weekday", "staff_id"),
    "vaccination": ("session_date", "station"),
    "patient": ("patient_id",),
    "attendance": ("session_date", "station", "patient_id"),
    "symptom": ("symptom",),
    "diagnosis": ("patient_id", "symptom", "diagnosed_on"),
}

# (child table, child column, parent table, parent column). The first six are declared
# foreign keys; the rest are references the queries rely on but the schema never enforced.
DECLARED_LINKS: tuple[tuple[str, str, str, str], ...] = (
    ("manufacturer", "type_id", "vaccine_type", "type_id"),
    ("batch", "type_id", "vaccine_type", "type_id"),
    ("batch", "manufacturer_id", "manufacturer", "manufacturer_id"),
    ("staff", "station", "station", "station"),
    ("shift", "staff_id", "staff", "staff_id"),
    ("vaccination", "batch_id", "batch", "batch_id"),
)
IMPLIED_LINKS: tuple[tuple[str, str, str, str], ...] = (
    ("batch", "station", "station", "station"),
    ("shift", "station", "station", "station"),
    ("vaccination", "station", "station", "station"),
    ("attendance", "patient_id", "patient", "patient_id"),
    ("diagnosis", "patient_id", "patient", "patient_id"),
    ("diagnosis", "symptom", "symptom", "symptom"),
    ("transport", "batch_id", "batch", "batch_id"),
)

# Longest text a column may hold: VARCHAR(100) everywhere except the patient's gender.
DEFAULT_TEXT_LIMIT = 100
TEXT_LIMITS: dict[tuple[str, str], int] = {("patient", "gender"): 5}


def text_limit(table: str, column: str) -> int:
    return TEXT_LIMITS.get((table, column), DEFAULT_TEXT_LIMIT)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one raw table with its declared schema (no inference, columns pruned lazily)."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(root, name))


class Tables(Mapping[str, DataFrame]):
    """A bundle of the campaign tables, addressable as ``t.attendance`` or ``t["attendance"]``."""

    def __init__(self, frames: Mapping[str, DataFrame]):
        self._frames = dict(frames)

    @classmethod
    def open(cls, spark: SparkSession, root: str, names: tuple[str, ...] = TABLE_NAMES) -> Tables:
        return cls({name: read_table(spark, root, name) for name in names})

    def __getitem__(self, name: str) -> DataFrame:
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        frames = self.__dict__.get("_frames", {})
        if name in frames:
            return frames[name]
        raise AttributeError(name)

    def __iter__(self) -> Iterator[str]:
        return iter(self._frames)

    def __len__(self) -> int:
        return len(self._frames)

    def replace(self, **frames: DataFrame) -> Tables:
        return Tables({**self._frames, **frames})

    @property
    def spark(self) -> SparkSession:
        return next(iter(self._frames.values())).sparkSession
