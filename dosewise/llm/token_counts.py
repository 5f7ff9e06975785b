"""Token counts without token ids: pieces are counted once for each distinct pre-token."""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dosewise.llm.common import stored
from dosewise.llm.pretokens import units

SENT_ROWS = 400_000  # most frequent pre-tokens that every Python worker gets with their counts


def _special_strings(tokenizer: Tokenizer) -> list[str]:
    return [token.content for token in tokenizer.get_added_tokens_decoder().values()]


def _cutter(special: list[str]):
    """Cuts texts into units, with each special string as one of its own."""
    if not special:
        return units
    border = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")")

    def cut(text: str) -> list[str]:
        if not any(s in text for s in special):
            return units(text)
        return [u for i, part in enumerate(border.split(text)) for u in ([part] if i % 2 else units(part))]

    return cut


def token_counts(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", sent_rows: int = SENT_ROWS
) -> DataFrame:
    """Counts the tokens of whole texts for a byte-level BPE tokenizer (a ``tokenizers`` JSON file).

    Returns one row per document: the id, ``n_bytes`` (UTF-8) and ``n_tokens``. No special
    tokens are added; special strings inside a text count as one token, and nothing is cut
    or padded. A null text counts as empty. Ids must not repeat.

    The texts are read twice. First every distinct pre-token of the corpus is found and
    encoded once. Then each document's frequencies meet those counts: the ``sent_rows`` most
    frequent pre-tokens go to the workers, all others are joined by a shuffle.
    """
    with open(os.path.expandvars(tokenizer_file), encoding="utf-8") as f:
        model = f.read()
    special = _special_strings(Tokenizer.from_str(model))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut, seen = _cutter(special), Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update(cut(text))
                if len(seen) > 500_000:
                    yield pa.RecordBatch.from_pydict({"unit": list(seen), "n": list(seen.values())})
                    seen.clear()
        yield pa.RecordBatch.from_pydict({"unit": pa.array(list(seen), pa.string()), "n": pa.array(list(seen.values()), pa.int64())})

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(model)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in batches:
            for part in (batch.slice(i, 2000) for i in range(0, len(batch), 2000)):
                found = tokenizer.encode_batch_fast(part.column(0).to_pylist(), add_special_tokens=False)
                pieces = pa.array([len(x.ids) for x in found], pa.int64())
                yield pa.RecordBatch.from_arrays([*part.columns, pieces], names=["unit", "n", "pieces"])

    distinct = texts.select("text").mapInArrow(frequencies, "unit string, n long").groupBy("unit").agg(F.sum("n").alias("n"))
    counted = stored(distinct.mapInArrow(encoded, "unit string, n long, pieces long"), "pre_tokens")

    # The least frequency, as a power of two, that at most `sent_rows` pre-tokens reach.
    level = F.floor(F.log2("n")).cast("int")
    held, lowest = 0, 64
    for row in sorted(counted.groupBy(level.alias("level")).count().collect(), reverse=True):
        held += row["count"]
        if held > sent_rows:
            break
        lowest = row["level"]
    common = counted.where(level >= lowest).select("unit", "pieces").toArrow()
    sent = docs.sparkSession.sparkContext.broadcast(dict(zip(common.column(0).to_pylist(), common.column(1).to_pylist())))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut, pieces = _cutter(special), sent.value
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
                sums, rare, times = [], [], []
                for text in part.column(1).to_pylist():
                    found = cut(text)
                    known = list(map(pieces.get, found))
                    left = Counter(u for u, p in zip(found, known) if p is None) if None in known else {}
                    sums.append(sum(filter(None, known)))
                    rare.append(list(left))
                    times.append(list(left.values()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array(sums, pa.int64()), pa.array(rare, pa.list_(pa.string())), pa.array(times, pa.list_(pa.int64()))],
                    names=["id", "n_bytes", "known", "rare", "times"])

    kind = texts.schema["id"].dataType.simpleString()
    rows = stored(texts.select("id", "text", F.octet_length("text").cast("long").alias("n_bytes")).mapInArrow(
        summed, f"id {kind}, n_bytes long, known long, rare array<string>, times array<long>"), "documents")
    rare = rows.select("id", F.explode(F.arrays_zip("rare", "times")).alias("r")).select("id", F.col("r.rare").alias("unit"), F.col("r.times").alias("times"))
    pieces = counted.where(level < lowest).select("unit", "pieces")
    joined = rare.join(pieces, "unit").select("id", (F.col("times") * F.col("pieces")).alias("known"))
    total = rows.select("id", "n_bytes", "known").unionByName(joined.withColumn("n_bytes", F.lit(None).cast("long")))
    return total.groupBy("id").agg(F.max("n_bytes").alias("n_bytes"), F.sum("known").alias("n_tokens")).withColumnRenamed("id", id_col)
