"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15  # columns of the log-probability matrix
PIECE = 1 << 20  # characters hashed at once
_LETTER = regex.compile(r"\p{L}")


def _trigrams(text: str) -> Iterator[np.ndarray]:
    """Buckets of all runs of three characters of the lower-cased text with a space at each end."""
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    for low in range(0, len(chars) - 2, PIECE):
        c = chars[low : low + PIECE + 2]
        mixed = (c[:-2] * np.uint32(0x9E3779B1) ^ c[1:-1] * np.uint32(0x85EBCA77)) * np.uint32(0xC2B2AE3D) ^ c[2:] * np.uint32(0x27D4EB2F)
        yield ((mixed * np.uint32(0x165667B1)) >> np.uint32(17)).astype(np.int32)


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """Learns from all rows with a text and a language: the sorted languages and their log-probabilities.

    Every task adds up n-gram counts for each language and sends the non-zero ones; Spark sums
    them. The result has one row per language and one column per bucket, whatever the
    size of the corpus. The last column holds the log of the language's share of documents.
    """
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(BUCKETS + 1, np.int64))
        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                row = held[lang]
                row[BUCKETS] += 1
                for found in _trigrams(text):
                    if len(found) > BUCKETS // 8:
                        row[:BUCKETS] += np.bincount(found, minlength=BUCKETS)
                    else:
                        np.add.at(row, found, 1)
        for lang, row in held.items():
            at = np.flatnonzero(row)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(at), "bucket": at.astype(np.int32), "n": row[at]})

    rows = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(text_col, lang_col)
    summed = rows.mapInArrow(counts, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(set(summed.column("lang").to_pylist()))
    matrix = np.zeros((len(names), BUCKETS + 1))
    matrix[np.searchsorted(names, summed.column("lang").to_pylist()) if names else [], summed.column("bucket")] = summed.column("n")
    grams, share = matrix[:, :BUCKETS] + 0.5, matrix[:, BUCKETS:]
    logs = np.log(grams / grams.sum(axis=1, keepdims=True))
    return names, np.hstack([logs, np.log(share / max(1, share.sum()))]).astype(np.float32)


def _totals(table: np.ndarray, texts: list[str]) -> np.ndarray:
    """Log-likelihood of each text (rows) in each language (columns), up to a constant of the text.

    A text is a sparse row of n-gram counts, with at most ``BUCKETS`` entries whatever its length. Blocks of
    such rows are multiplied by the table at once; a block has at most three times as many entries.
    """
    blocks = np.cumsum([min(len(text), BUCKETS) for text in texts]) // (2 * BUCKETS)
    totals = []
    for _, block in groupby(zip(blocks, texts), key=itemgetter(0)):
        buckets, counts = [], []
        for _, text in block:
            row = sum(np.bincount(found, minlength=BUCKETS) for found in _trigrams(text))
            buckets.append(np.flatnonzero(row))
            counts.append(row[buckets[-1]])
        starts = np.cumsum([0, *map(len, buckets[:-1])])
        weighted = table[np.concatenate(buckets)] * np.concatenate(counts)[:, None].astype(np.float64)
        totals.append(np.add.reduceat(weighted, starts, axis=0))
    return np.concatenate(totals) + table[BUCKETS]


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predicts the language of whole texts.

    Returns one row per document: the id, ``lang_pred`` and ``score``, the probability of that
    language under the model. A null text or one without a letter is ``und`` with score 0,
    as is every text if nothing was learned. Of equally likely languages the first by name wins.
    """
    names, logs = model
    sent = docs.sparkSession.sparkContext.broadcast(np.ascontiguousarray(logs.T))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = sent.value
        for batch in batches:
            texts = batch.column(1).to_pylist()
            lettered = [i for i, text in enumerate(texts) if names and text is not None and _LETTER.search(text)]
            langs, scores = np.full(len(texts), "und", object), np.zeros(len(texts))
            if lettered:
                total = _totals(table, [texts[i] for i in lettered])
                best = total.argmax(axis=1)
                langs[lettered] = np.array(names, object)[best]
                scores[lettered] = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(scores)], names=[id_col, "lang_pred", "score"])

    rows = docs.select(id_col, text_col)
    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, lang_pred string, score double")


def fold(id_column: Column, folds: int) -> Column:
    """Which of ``folds`` parts a row falls in, by the CRC-32 of its id as text."""
    return F.crc32(id_column.cast("string").cast("binary")) % folds
