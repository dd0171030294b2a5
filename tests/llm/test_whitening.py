"""Whitening against an eigenvalue solver, on vectors with ties, gaps and values far from zero."""

from __future__ import annotations

import numpy as np
import pytest

from thermoload.llm import whitening

SCHEMA = "id long, vector array<double>, whitened string"


def test_rows_equal_an_eigenvalue_solver(spark):
    draw = np.random.default_rng(3)
    x = np.floor(draw.normal(size=(400, 12)) * np.arange(1, 13) * 50) + 1e5
    rows = [(i, v.tolist(), "old") for i, v in enumerate(x)]
    # made-up faults: each of these rows is left out
    rows += [(-1, None, None), (-2, [None] * 12, None), (-3, [float("nan")] * 12, None), (-4, [float("inf")] + [0.0] * 11, None), (-5, [], None), (-6, [1.0], None)]
    out, fitted, error = whitening.whiten_with_report(spark.createDataFrame(rows, SCHEMA).repartition(7), count=5)
    got = {r["id"]: r["whitened"] for r in out.collect()}
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    expected = centred @ vectors[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    found = np.array([got[i] for i in range(len(x))])
    assert len(got) == len(x) and fitted.n == len(x)
    assert np.allclose(np.abs(found), np.abs(expected), atol=1e-9)
    assert np.allclose(fitted.variances, values[::-1][:5], rtol=1e-12)
    assert fitted.total_variance == pytest.approx(values.sum())
    assert error < 1e-9
    assert (fitted.sums == x.sum(axis=0)).all()


@pytest.mark.parametrize("rows", [[], [(1, None, None)], [(1, [2.0, 3.0], None)], [(i, [2.0, 3.0], None) for i in range(5)]])
def test_without_variance_there_are_no_directions(spark, rows):
    out, fitted, error = whitening.whiten_with_report(spark.createDataFrame(rows, SCHEMA))
    assert [r["whitened"] for r in out.collect()] == [[] for r in rows if r[1]]
    assert len(fitted.variances) == 0 and error == 0


def random_triangles():
    draw = np.random.default_rng(1)
    for size in range(1, 12):
        for _ in range(20):
            yield np.triu(draw.integers(-2, 3, (size, size)).astype(float))
    for values in ([5.0] * 4 + [3.0] * 4, [3.0, 3, 2, 2, 0], list(np.logspace(0, -9, 9))):
        left, right = (np.linalg.qr(draw.normal(size=(len(values), len(values))))[0] for _ in range(2))
        yield left @ np.diag(values) @ right
        yield np.diag(values)


def test_directions_of_small_triangles():
    """Also with equal, tiny and zero singular values."""
    for r in random_triangles():
        expected = np.linalg.svd(r, compute_uv=False)
        values, vectors = whitening.principal_directions(r, len(r))
        assert len(values) == np.linalg.matrix_rank(r)
        assert np.allclose(values, expected[: len(values)], atol=1e-10)
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-9)
        assert np.allclose(r.T @ (r @ vectors), vectors * values**2, atol=1e-7)
