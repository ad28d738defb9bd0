from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.cross_validation import cross_validate
from quarry.plans import airfoil as R

COEFF = 0.05


def _held_out(x, y, fold, k, penalty):
    """Errors of a model found by plain proximal descent over the training rows."""
    train = fold != k
    means, deviation = x[train].mean(axis=0), x[train].std(axis=0, ddof=1)
    z = np.divide(x - means, deviation, out=np.zeros_like(x), where=deviation > 0)
    w, b, rate = np.zeros(x.shape[1]), y[train].mean(), 0.05
    for _ in range(40_000):
        g = 2 * z[train].T @ (z[train] @ w + b - y[train]) / train.sum()
        w = w - rate * (g + (2 * COEFF * w if penalty == "l2" else 0))
        if penalty == "l1":
            w = np.sign(w) * np.maximum(np.abs(w) - rate * COEFF, 0)
    mse = np.mean((z[~train] @ w + b - y[~train]) ** 2)
    return mse, 1 - mse / y[~train].var() if y[~train].var() else None


def test_errors_equal_descent_over_the_rows(spark):
    rng = np.random.default_rng(8)
    x = np.c_[rng.standard_normal((120, 3)) * [1, 50, 1e-3] + [5, 1e4, 0], np.full(120, 7.0)]
    y = x[:, 0] * 2 + 0.01 * x[:, 1] + rng.standard_normal(120) * 0.3 + 100
    fold = np.arange(120) % 4
    y[fold == 3] = 103.0
    data = [(*map(float, row), float(label), int(k)) for row, label, k in zip(x, y, fold)]
    df = spark.createDataFrame(data, "a double, b double, c double, d double, y double, k int").repartition(3)
    found = {(r["penalty"], r["fold"]): r for r in cross_validate(df, ["a", "b", "c", "d"], "y", F.col("k"), COEFF).collect()}
    assert len(found) == 12
    for (penalty, k), r in found.items():
        mse, r2 = _held_out(x, y, fold, k, penalty)
        assert r["test_rows"] == 30 and r["mse"] == pytest.approx(mse, rel=1e-8)
        assert r["r2"] == (None if r2 is None else pytest.approx(r2, rel=1e-6))


def test_one_fold_has_no_training_rows(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "a double, y double")
    assert [tuple(r)[2:] for r in cross_validate(df, ["a"], "y", F.lit(0), COEFF).collect()] == [(1, None, None)] * 3
    assert cross_validate(df.where("false"), ["a"], "y", F.lit(0), COEFF).collect() == []


def test_noise_runs_are_validated_whole(spark, small_dir):
    found = R.penalty_cross_validation_job(spark, small_dir).collect()
    usable = R.usable_runs(spark, small_dir).count()
    assert sum(r["test_rows"] for r in found) == 3 * usable
    assert all(math.isfinite(r["mse"]) and r["r2"] < 1 for r in found)


def test_raw_feature_fit_equals_descent_over_the_rows(spark, small_dir):
    rows = np.array([tuple(r) for r in R.usable_runs(spark, small_dir).select(*R.MEASURED).collect()])
    x, y = rows[:, :-1], rows[:, -1]
    found = {}
    for r in R.raw_feature_clipped_fit(spark, small_dir, steps=300).collect():
        found.setdefault(r["penalty"], {})[r["position"]] = r["weight"]
    for penalty, slope in {"l1": np.sign, "l2": lambda w: 2 * w, "no_reg": np.zeros_like}.items():
        w = np.ones(5)
        for _ in range(300):
            g = 2 * x.T @ (x @ w - y) / len(y) + COEFF * slope(w)
            w = w - 0.05 * g / max(np.linalg.norm(g), 1)
        np.testing.assert_allclose([found[penalty][j] for j in range(5)], w, rtol=1e-6, atol=1e-9)
