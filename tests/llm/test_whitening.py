"""Whitening, compared with plain numpy and with whole-number arithmetic."""

import numpy as np
import pytest

from dosewise.llm.whitening import fit, identity_error, orthogonal_columns, triangular_factor, whiten

SCHEMA = "vec_id long, embedding array<float>, whitened int, i int"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(5)
    rows = (rng.normal(size=(300, 8)) @ rng.normal(size=(8, 8)) + 3).astype(np.float32)
    rows[200:] = rows[:100]  # repeated rows
    return rows


@pytest.fixture(scope="module")
def table(spark, vectors):
    """The vectors, unusable ones among them, and columns with names that whitening uses itself."""
    odd = [None, [], [1.0] * 7 + [None], [float("nan")] + [1.0] * 7, [float("inf")] + [1.0] * 7]
    rows = [(i, v, 1, 2) for i, v in enumerate([*vectors.tolist(), *odd])]
    return spark.createDataFrame(rows, SCHEMA).repartition(7)


def test_whitened_vectors(table, vectors):
    model = fit(table)
    steps = np.floor(64 * vectors.astype(float)).astype(int)
    values, directions = np.linalg.eigh(np.cov(steps.T, bias=True))
    assert model.n == 300 and np.allclose(model.variances, values[::-1], rtol=1e-9)
    assert np.allclose(np.abs((model.components * directions[:, ::-1]).sum(axis=0)), 1)
    got = {r["vec_id"]: r for r in whiten(table, model).collect()}
    assert sorted(got) == list(range(300))
    apart = 300 * (steps + 1_000_000) - (steps + 1_000_000).sum(axis=0)
    assert [got[i]["deviation"] for i in range(300)] == (apart**2).sum(axis=1).tolist()
    white = np.array([got[i]["whitened"] for i in range(300)])
    assert np.abs(np.cov(white.T, bias=True) - np.eye(8)).max() < 1e-10
    assert identity_error(table, model) < 1e-10


def test_nothing_to_learn(table, spark):
    for rows in (table.where("false"), table.where("vec_id >= 300")):
        model = fit(rows)
        assert model.n == 0 and whiten(rows, model).count() == 0 and identity_error(rows, model) == 0
    same = spark.createDataFrame([(i, [1.0, 2.0], 0, 0) for i in range(4)], SCHEMA)
    assert [(r["whitened"], r["deviation"]) for r in whiten(same, fit(same)).collect()] == [([], 0)] * 4


def test_large_entries_and_direction_without_variance(spark):
    values = np.random.default_rng(1).integers(-(2**22), 2**22, (50, 2)).astype(float)
    rows = [(i, [a, b, a], 0, 0) for i, (a, b) in enumerate(values.tolist())]
    table = spark.createDataFrame(rows, SCHEMA)
    model = fit(table)
    assert len(model.variances) == 2 and identity_error(table, model) < 1e-9
    steps = [[int(64 * x) for x in r[1]] for r in rows]
    sums = [sum(c) for c in zip(*steps)]
    want = [sum((50 * x - s) ** 2 for x, s in zip(v, sums)) for v in steps]
    assert [r["deviation"] for r in whiten(table, model).orderBy("vec_id").collect()] == [x if x < 2**63 else None for x in want]


def test_small_variances_stay_exact():
    """A covariance whose dimensions differ by twelve orders of magnitude keeps its small eigenvalues."""
    scale = np.diag(10.0 ** -np.arange(7))
    near = np.eye(7) + 0.1 * np.ones((7, 7))
    turned = orthogonal_columns(triangular_factor(scale @ near @ scale))
    got = np.sort((turned * turned).sum(axis=0))
    inverse = np.linalg.inv(scale) @ np.linalg.inv(near) @ np.linalg.inv(scale)
    assert np.isclose(got[0], 1 / np.linalg.eigvalsh(inverse)[-1], rtol=1e-12)
    assert np.allclose(turned @ turned.T, scale @ near @ scale, rtol=1e-12, atol=0)
