from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest

from quarry.llm.bidiagonal import largest_singular
from quarry.llm.whitening import whitened_components

SCHEMA = "vec_id long, embedding array<float>, x string, n int"


def on_grid(vector) -> tuple[int, ...]:
    return tuple(math.floor(64 * np.float64(np.float32(c))) + 1_000_000 for c in vector)


@pytest.mark.parametrize("name", ["random", "repeated values", "graded", "few rows", "diagonal", "clustered", "zero", "ones"])
def test_singular_values_and_vectors(name):
    rng = np.random.default_rng(7)
    turn = lambda n: np.linalg.qr(rng.standard_normal((n, n)))[0]
    matrix = {
        "random": rng.standard_normal((40, 40)),
        "repeated values": turn(30) @ np.diag([4.0] * 10 + [2.0] * 10 + [0.5] * 10) @ turn(30),
        "graded": np.diag(10.0 ** -np.arange(9)) @ (np.eye(9) + np.triu(rng.standard_normal((9, 9)), 1)),
        "few rows": np.vstack([rng.standard_normal((5, 20)), np.zeros((15, 20))]),
        "diagonal": np.diag([3.0, 3, 1, 0, 0]),
        "clustered": turn(30) @ np.diag(1 + 1e-10 * np.arange(30)) @ turn(30),
        "zero": np.zeros((3, 3)),
        "ones": np.ones((6, 6)),
    }[name]
    squares, vectors = largest_singular(matrix, 16)
    expected = np.linalg.svd(matrix, compute_uv=False) ** 2
    rank = int((expected > 1e-24 * max(expected[0], 1e-300)).sum()) if expected[0] else 0
    assert len(squares) == min(16, rank)
    np.testing.assert_allclose(squares, expected[: len(squares)], rtol=1e-7 if name == "graded" else 1e-12)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(squares)), atol=1e-9)
    np.testing.assert_allclose(matrix.T @ (matrix @ vectors), vectors * squares, atol=1e-11 * max(expected[0], 1))


def test_components_equal_an_eigendecomposition(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((300, 20)) * np.linspace(3, 0.5, 20)).astype(np.float32).tolist()
    rows = [(i, v, "a", 1) for i, v in enumerate(vectors)]
    rows += [(900 + i, vectors[0], "a", 1) for i in range(50)]  # copies don't change the fit
    rows += [(7, vectors[7], None, None), (None, vectors[2], "", 2)]
    bad = [(1001, None), (1002, []), (1003, [None] * 20), (1004, [float("nan")] * 20), (1005, [1.0] * 19 + [float("inf")]), (1006, [1.0] * 3), (1007, [3e38] * 20)]
    found = whitened_components(spark.createDataFrame(rows + [(i, v, "a", 1) for i, v in bad], SCHEMA).repartition(5)).collect()

    cells = np.array(sorted({on_grid(v) for v in vectors}), object)
    n, sums = len(cells), cells.sum(axis=0)
    centred = np.array([[float(Fraction(int(n * c - s), n)) for c, s in zip(row, sums)] for row in cells])
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    assert len(found) == 16 * len(rows)
    signs: dict[int, float] = {}
    by_id = {r[0]: r[1] for r in rows}
    for r in found:
        x = np.array(on_grid(by_id[r["vec_id"]]), object)
        k = r["component"] - 1
        apart = n * x - sums
        expected = float(np.array(apart / n, float) @ directions[:, k] / math.sqrt(values[k]))
        assert r["n"] == n and r["deviation"] == int((apart**2).sum())
        assert r["explained"] == pytest.approx(values[k] / values.sum(), rel=1e-9)
        sign = signs.setdefault(k, math.copysign(1, r["whitened"] * expected))
        assert r["whitened"] == pytest.approx(sign * expected, abs=1e-9)
        assert 0 <= r["identity_error"] < 1e-9


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_tables_without_variance_have_no_components(spark, vectors):
    rows = [(i, v, "a", 1) for i, v in enumerate(vectors)]
    assert whitened_components(spark.createDataFrame(rows, SCHEMA)).collect() == []


def test_fewer_dimensions_and_overflow(spark):
    rows = [(1, [0.0, 5.0], "a", 1), (2, [2.0**40, 5.0], "a", 1), (3, [1.0, 5.0], "a", 1)]
    found = whitened_components(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["vec_id"], r["component"]) for r in found) == [(1, 1), (2, 1), (3, 1)]
    assert all(r["deviation"] is None for r in found)  # about 2**94
