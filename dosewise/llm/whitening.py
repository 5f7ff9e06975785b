"""Whitening of embeddings: directions of greatest variance, each scaled to variance one.

The covariance is factored as ``L L^T`` by Cholesky with pivoting. One-sided Jacobi rotations
then make the columns of the triangular factor orthogonal: the squares of their norms are the
eigenvalues, and the columns at length one are the components. Working on the factor instead
of the covariance keeps small eigenvalues as exact as large ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 64  # an entry is rounded down to a whole number of 1/64
COMPONENTS = 32
_EPS = np.finfo(float).eps


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know of the vectors it was fitted to; entries count in steps."""

    n: int
    centre: np.ndarray  # whole number next to the mean of each dimension
    rest: np.ndarray  # sum of each dimension, measured from its centre
    components: np.ndarray  # one column each, by falling variance
    variances: np.ndarray  # of the components
    total: float  # variance of all dimensions together

    def project(self, steps: np.ndarray) -> np.ndarray:
        return (steps - self.centre - self.rest / max(self.n, 1)) @ (self.components / np.sqrt(self.variances))

    def deviations(self, steps: np.ndarray) -> list[int | None]:
        """Squared distance of each vector from the mean, times the square of ``n``: a whole number."""
        apart = steps - self.centre
        furthest = self.n * (float(np.abs(apart).max(initial=0)) + 1)
        exact = np.int64 if furthest**2 * max(steps.shape[1], 1) < 2**63 else object
        scaled = self.n * apart.astype(np.int64).astype(exact) - self.rest.astype(np.int64).astype(exact)
        return [x if x < 2**63 else None for x in (scaled * scaled).sum(axis=1).tolist()]


def _steps(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors can be used, and their entries in whole steps (one row each)."""
    sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    held = np.flatnonzero(sizes)
    if not len(held):
        return held, np.zeros((0, 0))
    entries = vectors.take(pa.array(held)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    if len(set(sizes[held].tolist())) > 1:
        raise ValueError("the vectors differ in length")
    entries = entries.reshape(len(held), -1)
    usable = np.isfinite(entries).all(axis=1)
    return held[usable], np.floor(STEPS * entries[usable])


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Adds up a small matrix made of each batch of vectors.

    Each task sends one matrix, by rows; equal rows meet in one task and are added there, so
    the driver gets a single matrix. Sums of whole numbers are exact up to 2**53.
    """
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            steps = _steps(batch.column(0))[1]
            if len(steps):
                total = part(steps) + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_pydict({"i": pa.array(range(len(total)), pa.int32()), "row": list(total)})

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, row in zip(batch.column(0).to_pylist(), batch.column(1)):
                total[i] = total.get(i, 0) + row.values.to_numpy(zero_copy_only=False)
        if total:
            yield pa.RecordBatch.from_pydict({"i": pa.array(total, pa.int32()), "row": list(total.values())})

    rows = vectors.mapInArrow(parts, "i int, row array<double>").repartition("i").mapInArrow(added, "i int, row array<double>")
    return np.array([r["row"] for r in sorted(rows.collect(), key=lambda r: r["i"])])


def triangular_factor(covariance: np.ndarray) -> np.ndarray:
    """``L`` with ``L @ L.T`` equal to the covariance, one column for each step of its rank.

    Each step takes the dimension with the most variance left. Rows keep the order of the
    dimensions; put in the order of the steps, they are a lower triangle.
    """
    left, columns = covariance.copy(), []
    least = len(left) * _EPS * left.diagonal().max(initial=0)
    while len(columns) < len(left):
        pivot = int(left.diagonal().argmax())
        if left[pivot, pivot] <= least:
            break
        column = left[:, pivot] / np.sqrt(left[pivot, pivot])
        left -= np.outer(column, column)
        left[pivot], left[:, pivot] = 0, 0
        columns.append(column)
    return np.array(columns).reshape(-1, len(left)).T


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotates pairs of columns until all are orthogonal, which leaves ``factor @ factor.T`` as it was.

    The pairs of one step have no column in common and are rotated together, as in the
    rounds of a tournament where each column meets every other one.
    """
    count = factor.shape[1]
    turned = np.hstack([factor, np.zeros((len(factor), count % 2))])
    order, half = np.arange(turned.shape[1]), turned.shape[1] // 2
    moved = count > 1
    while moved:
        moved = False
        for _ in range(len(order) - 1):
            p, q = order[:half], order[half:][::-1]
            a, b = turned[:, p], turned[:, q]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            open_ = np.abs(ab) > len(factor) * _EPS * np.sqrt(aa * bb)
            moved |= bool(open_.any())
            slope = np.where(open_, (bb - aa) / np.where(open_, 2 * ab, 1), 0)
            tangent = np.where(open_, np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope)), 0)
            cosine = 1 / np.hypot(1, tangent)
            turned[:, p], turned[:, q] = cosine * (a - tangent * b), cosine * (tangent * a + b)
            order[1:] = np.roll(order[1:], 1)
    return turned[:, :count]


def fit(df: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Learns the whitening from all usable vectors: two passes and a few small matrices.

    The covariance is worked out from whole numbers, so it doesn't depend on how the rows
    are divided among tasks. A table without usable vectors, or with equal ones only, gives
    no components; so do directions in which nothing varies.
    """
    vectors = df.select(vector_col)
    sums = _summed(vectors, lambda x: np.hstack([[len(x)], x.sum(axis=0)])[None])
    if not len(sums):
        return Whitening(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    n, sums = int(sums[0, 0]), sums[0, 1:]
    centre = np.round(sums / n)
    rest = sums - n * centre
    products = _summed(vectors, lambda x: (x - centre).T @ (x - centre))
    whole = lambda x: np.array([int(v) for v in x.ravel()], dtype=object).reshape(x.shape)
    covariance = ((n * whole(products) - np.outer(whole(rest), whole(rest))) / n**2).astype(float)
    turned = orthogonal_columns(triangular_factor(covariance))
    variances = (turned * turned).sum(axis=0)
    first = np.argsort(-variances, kind="stable")[:components]
    return Whitening(n, centre, rest, turned[:, first] / np.sqrt(variances[first]), variances[first], float(covariance.trace()))


def identity_error(df: DataFrame, model: Whitening, vector_col: str = "embedding") -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    if not len(model.variances):
        return 0.0
    products = _summed(df.select(vector_col), lambda x: model.project(x).T @ model.project(x))
    return float(np.abs(products / model.n - np.eye(len(products))).max())


def whiten(df: DataFrame, model: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Whitens every usable vector.

    Returns the id, ``whitened`` (one value for each component) and ``deviation`` (the squared
    distance from the mean in steps of 1/64, times the square of the number of vectors; null if it
    doesn't fit a long). A vector that is null or empty, or holds a null, a NaN or an infinite
    entry, gives no row. Repeated rows are kept. Vectors of different lengths are an error.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, steps = _steps(batch.column(1))
            if len(rows):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(list(model.project(steps)), pa.list_(pa.float64())), pa.array(model.deviations(steps), pa.int64())],
                    names=["id", "whitened", "deviation"])

    rows = df.select(F.col(id_col).alias("id"), F.col(vector_col))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, whitened array<double>, deviation long").withColumnRenamed("id", id_col)
