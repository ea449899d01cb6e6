"""Whitening against NumPy's double-precision eigenvectors, also where eigenvalues are close."""

from __future__ import annotations

import numpy as np
import pytest

from recordflow.llm import whitening

KIND = "vec_id long, embedding array<double>"


def _matrix(values: list[float], seed: int = 1) -> np.ndarray:
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values),) * 2))[0]
    return turn @ np.diag(values) @ turn.T


@pytest.mark.parametrize("values", [
    [9, 5, 3, 1, 0.5],
    [1 + 1e-9, 1, 1 - 1e-9, 1 - 3e-9, 0.2, 0.1],  # closer than single precision can tell
    [2, 2, 2, 1, 1],
    [1e12, 1e6, 1, 1e-3],
    [3, 1, 0, 0],
    [0, 0, 0],
    [4],
])
def test_eigenvectors_have_double_precision(values):
    matrix = _matrix(values)
    found, axes = whitening.eigenvectors(matrix)
    size = max(*values, 1e-300) if len(values) > 1 else values[0]
    np.testing.assert_allclose(found, sorted(values, reverse=True), atol=1e-14 * size, rtol=0)
    np.testing.assert_allclose(axes.T @ axes, np.eye(len(values)), atol=1e-13)
    np.testing.assert_allclose(matrix @ axes, axes * found, atol=1e-14 * size * len(values))


def test_close_eigenvalues_are_told_apart():
    values = [1 + 2e-8, 1, 0.3, 0.2]
    matrix = _matrix(values, seed=2)
    exact = np.linalg.eigh(matrix)[1][:, ::-1]
    found = whitening.eigenvectors(matrix)[1]
    np.testing.assert_allclose(np.abs((exact * found).sum(axis=0)), 1, atol=1e-12)


def _fitted(spark, rows, components=16):
    table = spark.createDataFrame(rows, KIND).repartition(3)
    model, different = whitening.fit(table)
    found = {r.vec_id: r.whitened for r in whitening.whiten(table, model, components).collect()}
    return model, different, found


def test_whitened_vectors_are_uncorrelated(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(300, 6)) @ draw.normal(size=(6, 6)) + 1e6  # far from zero
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    model, different, found = _fitted(spark, rows + [(1000 + i, vectors[0].tolist()) for i in range(200)])
    assert model.count == 300  # copies count once
    white = np.array([found[i] for i in range(300)])
    np.testing.assert_allclose(np.cov(white.T, bias=True), np.eye(6), atol=1e-8)
    assert whitening.identity_error(different, model, 6) < 1e-8
    assert found[1000] == found[0]


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0]), (2, [2.0]), (2, [2.0, 0.0]), (3, [5.0, 1.0]), (4, None), (5, [None, 1.0]), (6, [nan, 1.0]), (7, [1.0, inf]), (8, [])]
    table = spark.createDataFrame(rows, KIND).withColumnsRenamed({}).selectExpr("*", "'kept' as place")
    model, _ = whitening.fit(table)
    found = whitening.whiten(table, model).collect()
    assert sorted(r.vec_id for r in found) == [1, 2, 2, 3, 8] and found[0].place == "kept"
    short, full = (r.whitened for r in found if r.vec_id == 2)
    assert short == full  # as if it ended in zeros


def test_vectors_without_variance_and_no_vectors(spark):
    _, different, found = _fitted(spark, [(1, [3.0, 4.0]), (2, [3.0, 4.0])])
    assert found == {1: [], 2: []}
    assert whitening.fit(spark.createDataFrame([(1, None)], KIND)) is None
    assert whitening.fit(spark.createDataFrame([], KIND)) is None
