"""Line deduplication: lines that many documents share are kept in one document only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosewise.llm.common import ascii_lower, join_groups
from dosewise.sources import pin

WHITE_SPACE = " \t\n\x0b\x0c\r"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _without(lines: Column, dropped: Column) -> Column:
    """The lines between the dropped positions (0-based, sorted), by slices: linear in the document."""
    def run(i: Column) -> Column:
        start = F.when(i == 0, F.lit(0)).otherwise(F.get(dropped, i - 1) + 1)
        end = F.when(i == F.size(dropped), F.size(lines)).otherwise(F.get(dropped, i))
        return F.slice(lines, start + 1, end - start)

    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(dropped)), run))


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """Drops lines of ``min_chars`` or more characters that ``min_docs`` or more documents hold.

    Lines are compared without ASCII white space at their ends and with A-Z lower-cased. A
    repeated line stays, with all its occurrences, in the document with the largest id that
    holds it. The others are joined again in their order. Returns all columns of ``docs``
    with the shortened text, plus ``n_lines`` (before dropping) and ``n_dropped``; input
    columns of those two names are replaced. A null or empty text is one empty line and
    comes back as an empty text. Each row counts as a document, and ids must not repeat.

    Only 16-byte hashes of lines are exploded and counted, once for each document. The
    texts move once, to meet the positions that they lose.
    """
    docs = docs.drop("n_lines", "n_dropped")
    trimmed = F.transform(_lines(F.col(text_col)), lambda line: F.btrim(line, F.lit(WHITE_SPACE)))
    keys = F.transform(trimmed, lambda line: F.when(F.length(line) >= min_chars, F.unhex(F.md5(ascii_lower(line)))))
    keyed = pin(docs.select(F.col(id_col).alias("_id"), keys.alias("_keys")))

    once = F.filter(F.array_distinct("_keys"), lambda key: key.isNotNull())
    repeated = (
        keyed.select("_id", F.explode(once).alias("_key"))
        .groupBy("_key").agg(F.count(F.lit(1)).alias("_docs"), F.max("_id").alias("_keeper"))
        .where(F.col("_docs") >= min_docs)
    )
    found = keyed.select("_id", F.posexplode("_keys").alias("_at", "_key")).where(F.col("_key").isNotNull())
    dropped = (
        join_groups(found, pin(repeated), "_key", "_docs").where(F.col("_id") != F.col("_keeper"))
        .groupBy("_id").agg(F.array_sort(F.collect_list("_at")).alias("_dropped"))
    )
    lines = _lines(F.col(text_col))
    joined = docs.join(dropped, docs[id_col] == dropped["_id"], "left")
    text = F.when(dropped["_dropped"].isNull(), F.coalesce(F.col(text_col), F.lit(""))).otherwise(
        F.array_join(_without(lines, dropped["_dropped"]), "\n"))
    return joined.select(
        *[text.alias(c) if c == text_col else docs[c] for c in docs.columns],
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size(dropped["_dropped"]), F.lit(0)).cast("long").alias("n_dropped"),
    )
