"""Directions and variances equal those of the covariance matrix, close and missing ones included."""

import numpy as np
import pytest

from tripzone.llm import whitening


def matrices():
    rng = np.random.default_rng(2)
    yield "random", rng.normal(size=(300, 40)) * np.linspace(1, 9, 40)
    yield "graded", rng.normal(size=(300, 12)) * 10.0 ** -np.arange(12)
    yield "equal", np.linalg.qr(rng.normal(size=(300, 24)))[0]
    yield "nearly equal", np.linalg.qr(rng.normal(size=(300, 24)))[0] * (1 + 1e-9 * np.arange(24))
    yield "diagonal", np.diag(np.arange(1.0, 9))
    yield "rank 3", rng.normal(size=(300, 3)) @ rng.normal(size=(3, 20))
    yield "one column", rng.normal(size=(50, 1))


@pytest.mark.parametrize("name, rows", list(matrices()), ids=lambda x: x if isinstance(x, str) else "")
def test_singular_values_and_vectors(name, rows):
    r = np.linalg.qr(rows, mode="r")
    diagonal, upper, right = whitening.bidiagonalize(r)
    size = len(diagonal)
    b = np.diag(diagonal) + np.diag(upper, 1)
    assert np.allclose(right.T @ right, np.eye(size), atol=1e-13)
    assert np.allclose((b @ right.T).T @ (b @ right.T), r.T @ r, atol=1e-12 * np.abs(r.T @ r).max())
    values = whitening.squared_singular_values(diagonal, upper)
    exact = np.linalg.svd(b, compute_uv=False)
    assert np.allclose(np.sqrt(values), exact, rtol=1e-11, atol=1e-14 * exact[0])
    kept = values[values > values[0] * 1e-26]
    v = whitening.right_vectors(diagonal, upper, kept)
    assert np.allclose(v.T @ v, np.eye(len(kept)), atol=1e-10)
    assert np.allclose(b.T @ (b @ v), v * kept, atol=1e-11 * kept[0])


def frame(spark, rows):
    return spark.createDataFrame([(i, x, "a") for i, x in rows], "vec_id long, x array<long>, whitened string")


def test_whitened_rows(spark):
    rng = np.random.default_rng(4)
    x = np.floor(rng.normal(size=(400, 10)) @ rng.normal(size=(10, 10)) * 30).astype(int) + 10 ** 6
    x[200:300] = x[0]       # copies count once
    vectors = frame(spark, [(i, row.tolist()) for i, row in enumerate(x)])
    found, error = whitening.fit(vectors, 4)
    distinct = np.unique(x, axis=0)
    assert found.n == len(distinct) == 300 and error < 1e-10
    variances, directions = np.linalg.eigh(np.cov(distinct.T, ddof=0))
    assert np.allclose(found.variances, variances[::-1][:4]) and np.allclose(found.explained, variances[::-1][:4] / variances.sum())
    rows = whitening.whiten(vectors, found, ["vec_id"]).orderBy("vec_id").collect()
    expected = (x - distinct.mean(axis=0)) @ directions[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    assert np.allclose(np.abs([r.whitened for r in rows]), np.abs(expected), atol=1e-9)
    total = distinct.sum(axis=0)
    assert [int(r.deviation) for r in rows] == [sum((300 * int(a) - int(b)) ** 2 for a, b in zip(row, total)) for row in x]


def test_without_variance(spark):
    same, error = whitening.fit(frame(spark, [(1, [5, 5]), (2, [5, 5])]), 16)
    assert same.n == 1 and len(same.variances) == 0 and error == 0
    assert whitening.whiten(frame(spark, [(1, [5, 5])]), same, ["vec_id"]).first().whitened == []
    none, _ = whitening.fit(frame(spark, [(1, [5, 5])]).limit(0), 16)
    assert none.n == 0 and whitening.whiten(frame(spark, []), none, ["vec_id"]).count() == 0


def test_far_vectors_have_exact_deviations(spark):
    far = 10 ** 12
    vectors = frame(spark, [(1, [far, 0]), (2, [-far, 3])])
    found, _ = whitening.fit(vectors, 2)
    assert int(whitening.whiten(vectors, found, ["vec_id"]).first().deviation) == 4 * far ** 2 + 9
