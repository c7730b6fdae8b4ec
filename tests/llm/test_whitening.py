"""Main directions and whitened vectors against numpy's eigenvectors of the whole covariance."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starlens.llm.whitening import least_eigenvalue, main_directions, whiten_vectors

ROWS = "vec_id long, embedding array<float>"


@pytest.mark.parametrize("spectrum", ["flat", "steep", "one"])
def test_directions_of_known_spectra(spectrum):
    rng = np.random.default_rng(3)
    size = 90
    values = {"flat": 1000 + np.arange(size)[::-1] * 1.5, "steep": 2.0 ** -np.arange(size) * 1e6,
              "one": np.array([5.0] + [0.0] * (size - 1))}[spectrum]
    basis = np.linalg.qr(rng.normal(size=(size, size)))[0]
    matrix = (basis * values) @ basis.T
    assert least_eigenvalue(lambda b: matrix @ b, size, 10) <= values[-1] + 1e-6 * values[0]
    k = 1 if spectrum == "one" else 4
    found, directions = main_directions(lambda b: matrix @ b, size, k)
    assert found == pytest.approx(values[:k], rel=1e-11)
    assert np.abs(np.abs((directions * basis[:, :k]).sum(0)) - 1).max() < 1e-12


def whitened(rows) -> dict:
    return {(r["vec_id"], r["component"]): r for r in rows.collect()}


def test_equals_numpy(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 12)) * np.arange(1, 13) / 10
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(vectors)] + [(300 + i, [float(c) for c in vectors[0]]) for i in range(150)]
    found = whitened(whiten_vectors(spark.createDataFrame(rows, ROWS)))
    x = np.floor(np.array([v for _, v in rows], dtype=np.float32).astype(float) * 256)
    fit = np.unique(x, axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    n, sums = len(fit), fit.sum(0)
    assert len(found) == 4 * len(rows)
    for c in range(4):
        expected = (x - fit.mean(0)) @ directions[:, -1 - c] / np.sqrt(values[-1 - c])
        own = np.array([found[i, c + 1]["whitened"] for i, _ in rows])
        assert min(np.abs(own - expected).max(), np.abs(own + expected).max()) < 1e-10
        assert found[0, c + 1]["explained"] == pytest.approx(values[-1 - c] / values.sum())
    for i, v in enumerate(x):
        assert int(found[i, 1]["deviation"]) == sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, sums))
    assert found[0, 1]["n"] == n and found[0, 1]["identity_error"] < 1e-9


def test_odd_rows(spark):
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [3.0, 1.0]), (3, None), (4, [None, 1.0]), (5, [float("nan"), 1.0]),
            (6, [float("inf"), 1.0]), (7, []), (8, [1.0]), (9, [0.0, 0.0])]
    table = spark.createDataFrame(rows, ROWS).withColumn("id", F.lit("x")).withColumn("x", F.lit("x"))
    found = whiten_vectors(table).collect()
    assert sorted((r["vec_id"] or 0, r["component"]) for r in found) == [
        (0, 1), (0, 2), (1, 1), (1, 1), (1, 2), (1, 2), (9, 1), (9, 2)]
    assert whiten_vectors(table.limit(0)).count() == 0


def test_without_variance_there_is_no_scale(spark):
    rows = whiten_vectors(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], ROWS)).collect()
    assert len(rows) == 4 and all(r["whitened"] is None and int(r["deviation"]) == 0 for r in rows)
    line = whiten_vectors(spark.createDataFrame([(1, [0.0, 2.0]), (2, [1.0, 2.0])], ROWS)).collect()
    assert sorted(r["whitened"] for r in line if r["component"] == 1) == pytest.approx([-1, 1])
    assert all(r["whitened"] is None for r in line if r["component"] == 2)
