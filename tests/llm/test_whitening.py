"""Whitened embeddings against numpy's own decomposition, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from fleetgap.llm import eigen, whitening


@pytest.mark.parametrize(
    "matrix",
    [
        np.diag([3.0, 1.0, 3.0, 2.0, 2.0]),
        np.zeros((4, 4)),
        np.array([[2.0]]),
        np.kron(np.eye(3), np.array([[2.0, 1.0], [1.0, 2.0]])),  # every eigenvalue three times
        np.cov(np.random.default_rng(5).standard_normal((30, 90)) * np.logspace(0, -5, 30)[:, None]),
    ],
)
def test_components_are_orthogonal_eigenvectors(matrix):
    values, vectors = eigen.leading_components(matrix, 20)
    size = max(abs(matrix).max(), 1.0)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:20], rtol=0, atol=1e-13 * size)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, rtol=0, atol=1e-13 * size)
    assert np.allclose(vectors @ vectors.T, np.eye(len(vectors)), rtol=0, atol=1e-13)


def _table(spark, vectors, kind="double"):
    return spark.createDataFrame(list(enumerate(vectors)), f"whitened long, v array<{kind}>")


def test_whitened_vectors_have_the_identity_as_covariance(spark):
    made = np.random.default_rng(7).standard_normal((300, 12)) @ np.random.default_rng(8).standard_normal((12, 12)) + 1e5
    rows = _table(spark, made.tolist()).repartition(7)
    model = whitening.fit(rows, "v", components=5)
    got = whitening.whiten(rows, "v", model, into="w")
    assert got.columns == ["whitened", "v", "w"]
    assert whitening.identity_error(got, model, "w") < 1e-9
    values, vectors = np.linalg.eigh(np.cov(made.T, bias=True))
    want = (made - made.mean(0)) @ vectors[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    found = np.array([row.w for row in got.orderBy("whitened").collect()])
    assert np.allclose(np.abs(found), np.abs(want), atol=1e-7)


def test_unusable_vectors_are_left_out(spark):
    vectors = [[1.0, 2.0], None, [1.0, None], [float("nan"), 0.0], [0.0, float("inf")], [], [1.0], [3.0, 4.0], [5.0, 9.0]]
    usable = whitening.usable_vectors(_table(spark, vectors), "v")
    assert sorted(row[0] for row in usable.collect()) == [0, 7, 8]


@pytest.mark.parametrize("vectors", [[], [[]], [[1.5, 2.5]], [[0.1, 0.2]] * 9, [[1.0, 5.0], [2.0, 5.0], [2.0, 5.0]]])
def test_directions_without_variance_have_no_component(spark, vectors):
    rows = whitening.usable_vectors(_table(spark, vectors), "v")
    model = whitening.fit(rows, "v", components=2)
    got = whitening.whiten(rows, "v", model, into="w").collect()
    varied = len({tuple(v) for v in vectors}) > 1
    assert [len(row.w) for row in got] == [int(varied)] * len(vectors)
    assert whitening.identity_error(whitening.whiten(rows, "v", model), model) < 1e-9


def test_whole_numbers_are_summed_exactly(spark):
    big = (1 << 60) + 1
    assert whitening.fit(_table(spark, [[big, 1], [3, 1]], "long"), "v", 1).sums.tolist() == [big + 3, 2]
