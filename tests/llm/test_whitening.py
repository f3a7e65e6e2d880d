"""Whitening against a dense eigenvalue solver and exact integer arithmetic."""

from __future__ import annotations

import math

import numpy as np
import pytest

from textmill.llm import whitening


def with_values(values, seed=0):
    basis, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    return basis @ np.diag(values) @ basis.T


@pytest.mark.parametrize(
    "values",
    [np.geomspace(1e6, 1e-3, 64), np.array([5.0, 5, 5, 2, 2, 1]), np.ones(7), np.array([3.0, 0, 0, 0]), np.array([1.0, 1 + 1e-9, 7, 4]), np.array([2.0])],
)
def test_components_match_a_dense_solver(values):
    a = with_values(values)
    found, vectors = whitening.main_components(a, 4)
    want = np.sort(values)[::-1][:4]
    assert np.allclose(found, want, rtol=1e-12, atol=1e-12 * values.max())
    assert np.allclose(vectors.T @ vectors, np.eye(len(want)), atol=1e-13)
    assert np.allclose(a @ vectors, vectors * found, atol=1e-12 * values.max())


def test_polar_factor_has_the_signs_of_the_eigenvalues():
    a = with_values([4, 1e-7, -1e-7, -2])
    values, vectors = np.linalg.eigh(a)
    assert np.allclose(whitening.polar_factor(a), vectors @ np.diag(np.sign(values)) @ vectors.T, atol=1e-8)


def test_rows_match_plain_arithmetic(spark):
    rng = np.random.default_rng(5)
    good = [list(map(float, v)) for v in np.float32(rng.standard_normal((300, 6)) * [3, 2, 1.5, 1, 0.5, 0.1])]
    rows = list(enumerate(good)) + [(i, good[0]) for i in range(300, 500)]
    odd = [(900, None), (901, []), (902, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (903, [math.nan] * 6), (904, [math.inf] + [0.0] * 5), (905, [1.0])]
    table = spark.createDataFrame(rows + odd, "id int, embedding array<float>").repartition(5)
    points = whitening.grid_points(table, "embedding")
    model = whitening.fit(points)
    result = {r.id: r.w for r in points.select("id", whitening.whiten(model, points.point).alias("w")).collect()}

    exact = {i: [math.floor(256 * c) for c in v] for i, v in rows}
    fitted = [list(v) for v in {tuple(v) for v in exact.values()}]
    sums = [sum(column) for column in zip(*fitted)]
    assert sorted(result) == sorted(exact) and model.rows == len(fitted) and list(model.sums) == sums
    centred = np.array(fitted) - np.array(sums) / len(fitted)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(fitted))
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    for i, x in exact.items():
        assert result[i].deviation == sum((len(fitted) * a - s) ** 2 for a, s in zip(x, sums))
        want = (np.array(x) - np.array(sums) / len(fitted)) @ vectors / np.sqrt(values)
        assert np.allclose(np.abs(result[i].whitened), np.abs(want), atol=1e-9)
    assert model.identity_error < 1e-10


def test_without_variance_or_rows(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "id int, embedding array<float>")
    points = whitening.grid_points(table, "embedding")
    model = whitening.fit(points)
    assert model.rows == 1 and model.matrix.shape == (2, 0)
    assert points.select(whitening.whiten(model, points.point).alias("w")).first().w.whitened == []
    assert whitening.fit(whitening.grid_points(table.filter("id > 5"), "embedding")) is None


def test_deviations_beyond_64_bits_are_null(spark):
    model = whitening.Whitening(10**9, np.array([0]), np.ones((1, 1)), np.ones(1), 0.0)
    table = spark.createDataFrame([(3,), (4,)], "x bigint").selectExpr("array(x) as p", "x")
    found = {r.x: r.w.deviation for r in table.select("x", whitening.whiten(model, table.p).alias("w")).collect()}
    assert found == {3: 9 * 10**18, 4: None}
