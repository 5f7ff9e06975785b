"""Quality classifier: a pairwise (Bradley-Terry) ranking of documents by text statistics.

It is learned from all labelled documents, and from every pair of a good and a bad one. The loss of a pair depends
only on the difference of two scores. So in each step the documents are gathered into narrow bins of equal scores,
by Spark, and the pairs of bins stand for the pairs of documents; only sums per bin reach the driver.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewise.llm.common import small_enough, stored

BINS = 512  # of scores, per label
STEPS = 25  # at most
THRESHOLD = 0.3  # score at the learned quantile


def statistics(text: str) -> list[float]:
    """Shares of kinds of characters, words and lines in a whole text; all between 0 and 1."""
    words, lines, size = text.split(), text.split("\n"), max(1, len(text))
    letters = sum(map(text.count, "eEaAiInNtTsSrR"))
    upper = sum(map(text.count, "EAINTSR"))
    symbols = [text.count(c) / size for c in "!#$%&*|<>{}=/@"]
    digits = sum(map(text.count, "0123456789")) / size
    count = Counter(words)
    n = max(1, len(words))
    same_next = sum(map(str.__eq__, words, words[1:])) / n
    return [
        upper / max(1, letters), digits, symbols[0], symbols[6], sum(symbols[1:6]), sum(symbols[7:]),
        text.count(".") / n, len(count) / n, max(count.values(), default=0) / n, same_next,
        1 - len(set(lines)) / len(lines), min(1, len(text) / n / 20), float(len(words) < 5), min(1.0, len(words) / 500),
    ]


@dataclass
class Ranking:
    """A linear score over text statistics; ``cut`` is the score at the quantile that parts the labels."""

    weights: np.ndarray
    cut: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Scores between 0 and 1; ``THRESHOLD`` lies at the cut."""
        raw = np.sqrt(rows) @ self.weights - self.cut + np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(raw, -500, 500)))


def _roots(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return np.sqrt(batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, size))


def _bins(rows: DataFrame, weights: np.ndarray, low: float, high: float) -> dict[str, np.ndarray]:
    """Sums over the documents of each label whose scores lie from ``low`` to ``high``, for each of ``BINS`` equal bins.

    ``n``, ``score``, ``x`` and ``xx`` are the number of documents and the sums of their scores, root statistics and
    products of two of these; ``least`` and ``most`` are the outer scores. Each has a row for bad documents and one for good ones.
    """
    size = len(weights)
    width = max((high - low) / BINS, np.finfo(float).tiny)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2 * BINS, 2 + size + size * size))
        least, most = np.full(2 * BINS, np.inf), np.full(2 * BINS, -np.inf)
        for batch in batches:
            x = _roots(batch, size)
            raw = _scores(x, weights)
            inside = (raw >= low) & (raw <= high)
            x, raw, good = x[inside], raw[inside], batch.column(1).to_numpy(zero_copy_only=False)[inside] == 1
            at = np.minimum((raw - low) / width, BINS - 1).astype(int) + BINS * good
            np.minimum.at(least, at, raw)
            np.maximum.at(most, at, raw)
            order = np.argsort(at, kind="stable")
            for part in np.split(order, np.flatnonzero(np.diff(at[order])) + 1):
                if len(part):
                    sums[at[part[0]]] += np.concatenate([[len(part), raw[part].sum()], x[part].sum(axis=0), (x[part].T @ x[part]).ravel()])
        held = np.flatnonzero(sums[:, 0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(held, pa.int32()), pa.array(least[held]), pa.array(most[held]), *map(pa.array, sums[held].T.copy())],
            names=["bin", "least", "most", *(f"s{i}" for i in range(sums.shape[1]))])

    columns = [f"s{i}" for i in range(2 + size + size * size)]
    schema = "bin int, least double, most double, " + ", ".join(f"{c} double" for c in columns)
    found = rows.mapInArrow(summed, schema).groupBy("bin").agg(
        F.min("least").alias("least"), F.max("most").alias("most"), *[F.sum(c).alias(c) for c in columns]).toArrow()
    at = found.column("bin").to_numpy()
    sums, least, most = np.zeros((2 * BINS, len(columns))), np.full(2 * BINS, np.inf), np.full(2 * BINS, -np.inf)
    for i, c in enumerate(columns):
        sums[at, i] = found.column(c).to_numpy()
    least[at], most[at] = found.column("least").to_numpy(), found.column("most").to_numpy()
    return {
        "n": sums[:, 0].reshape(2, -1), "score": sums[:, 1].reshape(2, -1), "x": sums[:, 2 : 2 + size].reshape(2, BINS, size),
        "xx": sums[:, 2 + size :].reshape(2, BINS, size, size), "least": least.reshape(2, -1), "most": most.reshape(2, -1)}


def _scores(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (x * weights).sum(axis=1)  # unlike a matrix product, the same in batches of any size


def _bounds(rows: DataFrame, weights: np.ndarray) -> tuple[float, float]:
    """The least and the greatest score."""
    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                raw = _scores(_roots(batch, len(weights)), weights)
                yield pa.RecordBatch.from_arrays([pa.array([raw.min()]), pa.array([raw.max()])], names=["low", "high"])

    return tuple(rows.mapInArrow(ends, "low double, high double").agg(F.min("low"), F.max("high")).first())


def _cut(rows: DataFrame, weights: np.ndarray, bad: int) -> float:
    """The middle between the two scores that part the ``bad`` lowest of all documents from the others, so that ties don't fall on it."""
    low, high = _bounds(rows, weights)
    below = 0  # how many documents lie below the bins
    while True:
        bins = _bins(rows, weights, low, high)
        n, least, most = bins["n"].sum(axis=0), bins["least"].min(axis=0), bins["most"].max(axis=0)
        held = np.flatnonzero(n)
        upto = below + np.cumsum(n[held])
        i = int(np.searchsorted(upto, bad))  # the bin with the last of the lowest scores
        if upto[i] == bad:
            return float((most[held[i]] + least[held[i + 1]]) / 2) if i + 1 < len(held) else float(most[held[i]])
        if least[held[i]] == most[held[i]]:
            return float(least[held[i]])
        below, low, high = (upto[i - 1] if i else below), float(least[held[i]]), float(most[held[i]])


def fit(rows: DataFrame, ridge: float = 1e-4) -> Ranking:
    """Learns weights so that a good document outscores a bad one, from stored rows of statistics (``row``) and a ``label``.

    Minimises the mean logistic loss of the differences between the statistics of a good and a
    bad document, over all such pairs, by Newton steps. The cut is the quantile of the training
    scores at the share of bad documents. Without both labels nothing can be ranked, and all
    documents get the same score.
    """
    size = len(statistics(""))
    weights = np.zeros(size)
    n_bad, n_good = (int(n) for n in rows.agg(F.count_if(F.col("label") != 1), F.count_if(F.col("label") == 1)).first())
    if not n_bad or not n_good:
        return Ranking(weights, -10.0 if n_good else 10.0)
    for _ in range(STEPS):
        bins = _bins(rows, weights, *_bounds(rows, weights))
        n, x, xx = bins["n"], bins["x"], bins["xx"]
        at = bins["score"] / np.maximum(n, 1)
        wrong = 1 / (1 + np.exp(np.clip(at[1][:, None] - at[0][None, :], -500, 500)))  # good bins x bad bins
        pairs = n_good * n_bad
        gradient = ((wrong @ n[0]) @ x[1] - (n[1] @ wrong) @ x[0]) / pairs - ridge * weights
        steep = wrong * (1 - wrong)
        crossed = x[1].T @ steep @ x[0]
        curve = np.tensordot(steep @ n[0], xx[1], 1) + np.tensordot(n[1] @ steep, xx[0], 1) - crossed - crossed.T
        step = np.linalg.solve(curve / pairs + ridge * np.eye(size), gradient)
        weights = weights + step
        if np.abs(step).max() < 1e-3 * max(1.0, np.abs(weights).max()):
            break
    return Ranking(weights, _cut(rows, weights, n_bad))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> Ranking:
    """Learns a ranking from all labelled documents (1 good, 0 bad; null labels are left out).

    Their statistics are stored in the shared folder, as they are read several times.
    """
    known = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label"))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [statistics(text or "") for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch.column(1)], names=["row", "label"])

    joined = docs.join(small_enough(known), docs[id_col] == known["_id"]).select(docs[text_col], known["_label"])
    return fit(stored(joined.mapInArrow(measured, "row array<double>, label int"), "statistics"))


def score(docs: DataFrame, ranking: Ranking, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores whole texts: the id and ``score``, higher for better ones. A null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([statistics(text or "") for text in batch.column(1).to_pylist()]).reshape(len(batch), -1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ranking.scores(rows) if len(rows) else [], pa.float64())], names=[id_col, "score"])

    rows = docs.select(id_col, text_col)
    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, score double")
