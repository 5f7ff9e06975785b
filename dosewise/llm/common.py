"""Column expressions and join helpers shared by the text operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosewise.sources import new_run_dir

# Rows a table may have to be broadcast; larger ones are joined by a shuffle.
BROADCAST_ROWS = 1_000_000
# The same for groups, whose rows are wider.
BROADCAST_GROUPS = 250_000


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z only; other capitals (É, Ä) stay.

    ``lower`` does the same, faster, on texts of one byte a character.
    """
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def small_enough(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Marks a stored table for broadcasting if it has at most ``rows`` rows.

    Beyond that the frame comes back unmarked, and Spark joins it by a shuffle. Count only
    narrow tables this way: the bound on bytes is the bound on rows times their width.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def stored(df: DataFrame, name: str) -> DataFrame:
    """Cuts lineage like a checkpoint, but as compressed Parquet in the shared folder."""
    path = f"{new_run_dir(df.sparkSession, 'text')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Joins rows to a stored table that has one row, and the number of its rows, for each key.

    Up to ``BROADCAST_GROUPS`` groups are sent to the rows. Of more, a key that holds over a
    thousandth of all rows would fill one task, so the rows of such keys stay where they are and
    meet their groups, a thousand at most, by broadcast. All others are joined by a shuffle.
    Rows without a group are left out.
    """
    if groups.limit(BROADCAST_GROUPS + 1).count() <= BROADCAST_GROUPS:
        return rows.join(F.broadcast(groups), key)
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.broadcast(groups.where(F.col(size) * 1000 > total))
    others = rows.join(large.select(key), key, "left_anti").join(groups.where(F.col(size) * 1000 <= total), key)
    return rows.join(large, key).unionByName(others)
