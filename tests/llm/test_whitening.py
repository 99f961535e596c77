"""Whitening against numpy's own eigenvectors, and the spectral splitting on hard matrices."""

from __future__ import annotations

import numpy as np
import pytest

from clickcredit.llm import whitening

VECTORS = "vec_id long, embedding array<float>, n string, x string"


def matrix_with(values, seed=0):
    q, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    found = q @ np.diag(np.array(values, float)) @ q.T
    return (found + found.T) / 2


@pytest.mark.parametrize(
    "values",
    [[1.0], [2, 2, 2], range(20), [2.0**-i for i in range(40)], [3] * 5 + [1] * 9 + [0] * 6, [-1, 0, 1], [1e9, 1, 1e-3]],
)
def test_components_of_hard_matrices(values):
    matrix = matrix_with(list(values))
    found, vectors = whitening.leading_components(matrix, 16)
    scale = np.abs(list(values)).max()
    assert np.allclose(found, np.sort(list(values))[::-1][:16], atol=1e-13 * scale)
    assert np.linalg.norm(matrix @ vectors - vectors * found) < 1e-13 * scale * len(matrix)


def test_rows_equal_a_plain_whitening(spark):
    pick = np.random.default_rng(5)
    base = (pick.standard_normal((60, 6)) * [5, 3, 2, 1, 0.5, 0.3]).astype(np.float32)
    vectors = [*base.tolist(), *[base[0].tolist()] * 30]
    odd = [None, [], [None] * 6, [float("nan")] * 6, [float("inf")] + [0.0] * 5]
    rows = [(i, v, "n", "x") for i, v in enumerate([*vectors, *odd])]
    got = whitening.whiten(spark.createDataFrame(rows, VECTORS), most=4).collect()
    assert {r.vec_id for r in got} == set(range(90)) and len(got) == 90 * 4

    x = np.floor(64 * np.array(vectors, float)).astype(int) + 1_000_000
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    values, found = np.linalg.eigh(np.cov(fitted.T, bias=True))
    for r in got:
        value, direction = values[-r.component], found[:, -r.component]
        assert r.n == n and r.deviation == ((n * x[r.vec_id] - sums) ** 2).sum()
        assert abs(r.whitened) == pytest.approx(abs((x[r.vec_id] - sums / n) @ direction / value**0.5), abs=1e-8)
        assert r.explained == pytest.approx(value / values.sum()) and r.identity_error < 1e-9


def test_vectors_without_variance_and_of_several_lengths(spark):
    frame = lambda vectors: spark.createDataFrame([(i, v, "", "") for i, v in enumerate(vectors)], VECTORS)
    assert whitening.whiten(frame([])).count() == 0
    assert whitening.whiten(frame([[1.0, 2.0]] * 5)).count() == 0
    mixed = whitening.whiten(frame([[1.0, 0.0], [2.0, 1.0], [4.0, 0.0], [1.0], [3.0]])).collect()
    assert sorted((r.vec_id, r.component) for r in mixed) == [(0, 1), (0, 2), (1, 1), (1, 2), (2, 1), (2, 2), (3, 1), (4, 1)]


def test_deviations_beyond_a_long_are_null():
    fit = whitening.Whitening(10**6, np.array([10**12]), np.ones((1, 1)), np.ones(1), 0.0)
    assert whitening.squared_deviations(np.array([[10**6 + 1], [10**6 + 10**4]]), fit) == [10**12, None]
