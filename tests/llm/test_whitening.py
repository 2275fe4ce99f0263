"""Exact whitening against numpy's eigenvectors, and its exact parts against plain integers."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pytest

from basketlab.llm import whitening


def table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [c if c is None else float(c) for c in v], 1)
                                  for i, v in rows], "vec_id long, embedding array<double>, n int")


def test_components_equal_numpy(spark):
    rng = np.random.default_rng(3)
    v = rng.normal(size=(500, 12)) * np.linspace(0.2, 3, 12) + 5
    v[400:] = v[:100]
    odd = [(-1, None), (-2, [None] * 12), (-3, [float("nan")] * 12), (-4, [float("inf")] * 12)]
    rows = [*enumerate(v), (None, v[0]), (7, v[0]), *odd]
    got = whitening.whiten(table(spark, rows)).toPandas()
    x = np.floor(256 * v).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, s = len(fit), fit.sum(axis=0)
    e, w = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = (x - fit.mean(axis=0)) @ w[:, :-5:-1] / np.sqrt(e[:-5:-1])
    assert len(got) == 4 * 502 and (got["n"] == n).all()
    plain = got[got["vec_id"].notna()].drop_duplicates(["vec_id", "component"]).sort_values(["vec_id", "component"])
    found = plain[plain["vec_id"] != 7]["whitened"].to_numpy().reshape(-1, 4)
    expected = np.delete(expected, 7, axis=0)
    assert np.abs(found * np.sign((found * expected).sum(axis=0)) - expected).max() < 1e-9
    assert dict(zip(plain["vec_id"], plain["deviation"]))[3] == ((n * x[3] - s) ** 2).sum()
    assert plain["explained"].head(4).to_numpy() == pytest.approx(e[:-5:-1] / e.sum())
    assert got["identity_error"].max() < 1e-9


def test_equal_and_missing_variances(spark):
    rows = enumerate([[1, 0, 0], [-1, 0, 0], [0, 1, 0], [0, -1], [0, 1, 0]])
    got = whitening.whiten(table(spark, rows)).toPandas()
    assert len(got) == 10 and set(got["explained"]) == {0.5} and got["identity_error"].max() < 1e-12
    for none in ([], [(1, None)], [(1, [2, 3]), (2, [2, 3])], [(1, [])]):
        assert whitening.whiten(table(spark, none)).count() == 0


def test_large_entries_stay_exact(spark):
    x = [[2**40 + 3, -5], [-2**45 + 1, 2**33], [7, 7]]
    rows = spark.createDataFrame([(r,) for r in x], "x array<long>")
    n, s, a = whitening.scatter(rows, 2)
    assert (n, s) == (3, [sum(c) for c in zip(*x)])
    assert a.tolist() == [[3 * sum(r[i] * r[j] for r in x) - s[i] * s[j] for j in (0, 1)] for i in (0, 1)]


def test_polynomial_roots_and_close_eigenvalues(spark):
    b = np.random.default_rng(1).integers(-9, 9, (6, 6)).astype(object)
    a = b @ b.T
    p = whitening.characteristic_polynomial(spark, a)
    power, total = np.eye(6, dtype=object).astype(int).astype(object), 0
    for c in p:
        total, power = total + c * power, power @ a
    assert not np.any(total) and p[-1] == 1     # a matrix is a root of its own polynomial
    near = np.array([[10**12, 1, 0], [1, 10**12, 0], [0, 0, 5]], object)
    values, vectors = whitening.components(spark, near, 4)
    assert [round(v) for v in values] == [10**12 + 1, 10**12 - 1, 5]
    assert np.abs(np.abs(vectors[0].astype(float)) - [0.5**0.5, 0.5**0.5, 0]).max() < 1e-15
    assert abs(vectors[0] @ vectors[1]) < Decimal(10) ** -30
