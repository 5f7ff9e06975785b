"""Scalar column functions. All are native Spark expressions, so they stay inside
whole-stage code generation and never call back into Python."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Age bands as (inclusive upper bound in completed years, label); older people are "60+".
AGE_BANDS: tuple[tuple[int, str], ...] = ((10, "0-10"), (20, "10-20"), (40, "20-40"), (60, "40-60"))
OLDEST_BAND = "60+"
AGE_GROUPS: tuple[str, ...] = tuple(label for _, label in AGE_BANDS) + (OLDEST_BAND,)

# Frequency bands as (inclusive lower bound, label); a positive share below the last bound
# is "rare" and a zero or missing share is "-".
FREQUENCY_BANDS: tuple[tuple[float, str], ...] = ((0.1, "very common"), (0.05, "common"))
RARE, NEVER = "rare", "-"

# A diagnosis date cell is valid when, trimmed, it is a real calendar date written
# yyyy-MM-dd, optionally followed by a time written HH:mm:ss.
DATE_CELL_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value: dt.date | str | Column) -> Column:
    """A date literal from a ``date``, an ISO string or a column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def weekday_name(date: ColumnOrName) -> Column:
    """Full English weekday name of a date, e.g. ``Monday``."""
    return F.date_format(_col(date), "EEEE")


def weekday_of(day: dt.date | str) -> str:
    """The weekday name of a date parameter, computed once on the driver."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return day.strftime("%A")


def parse_date_cell(cell: ColumnOrName) -> Column:
    """Coerce a raw date cell to a date; anything that is not a real date becomes null."""
    text = F.trim(_col(cell))
    day = F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")
    clock_ok = (F.length(text) == 10) | F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    return F.when(text.rlike(DATE_CELL_PATTERN) & clock_ok, day)


def date_label(date: ColumnOrName) -> Column:
    """Short date label ``dd-MM-yy`` used on charts."""
    return F.date_format(_col(date), "dd-MM-yy")


def age_in_years(birthday: ColumnOrName, as_of: dt.date | str | Column) -> Column:
    """Completed calendar years from ``birthday`` to ``as_of``.

    ``months_between`` counts month ends as whole months, so someone born on
    29 February turns a year older on 28 February in non-leap years.
    """
    return F.floor(F.months_between(as_date(as_of), _col(birthday)) / F.lit(12)).cast("int")


def age_group(age: ColumnOrName) -> Column:
    """Age band label; upper bounds are inclusive and negative ages fall in the first band."""
    age = _col(age)
    expr = None
    for bound, label in AGE_BANDS:
        expr = F.when(age <= bound, label) if expr is None else expr.when(age <= bound, label)
    return F.when(age.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(OLDEST_BAND))


def frequency_band(frequency: ColumnOrName) -> Column:
    """Band label of a share of patients; lower bounds are inclusive, zero is ``-``."""
    f = F.coalesce(_col(frequency), F.lit(0.0))
    expr = None
    for bound, label in FREQUENCY_BANDS:
        expr = F.when(f >= bound, label) if expr is None else expr.when(f >= bound, label)
    return expr.when(f > 0, RARE).otherwise(NEVER)


def count_non_null(*cols: ColumnOrName) -> Column:
    """Number of non-null cells among the given columns of a row."""
    total = F.lit(0)
    for c in cols:
        total = total + _col(c).isNotNull().cast("int")
    return total


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Double ratio; null (not an error) when the denominator is zero or null."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
