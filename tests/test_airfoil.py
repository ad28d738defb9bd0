from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from duck_rows import assert_same_rows, duck_for
from quarry.operators.regression import (
    clipped_descent,
    descent_per_pass,
    gram_stats,
    loss_at,
    objective_rows,
    penalty_gradient,
)
from quarry.operators.stages import (
    GDLinearRegression,
    GDLinearRegressionModel,
    VectorStandardScaler,
    VectorStandardScalerModel,
)
from quarry.plans import airfoil as R
from quarry.plans import synthetic as S

TOL = 1e-4


def _vectors(spark, rows):
    return spark.createDataFrame([(Vectors.dense(r),) for r in rows], ["features"])


def _array(row, col="features"):
    return row[col].toArray().tolist()


def test_scaler_fitted_golden(spark):
    df = _vectors(spark, [[13.5, 12.0], [-1.0, 0.0]])
    model = VectorStandardScaler().fit(df)
    assert model.getOrDefault("mean") == pytest.approx([6.25, 6.0], abs=TOL)
    assert model.getOrDefault("std") == pytest.approx([10.25305, 8.48528], abs=TOL)
    out = [_array(r) for r in model.transform(df).collect()]
    assert out[0] == pytest.approx([0.70711, 0.70711], abs=TOL)
    assert out[1] == pytest.approx([-0.70711, -0.70711], abs=TOL)


@pytest.mark.parametrize("with_mean,first,second", [
    (True, [7.66667, 25.0], [-2.0, 1.0]),
    (False, [9.0, 24.0], [-0.66667, 0.0]),
])
def test_scaler_supplied_statistics_golden(spark, with_mean, first, second):
    df = _vectors(spark, [[13.5, 12.0], [-1.0, 0.0]])
    model = VectorStandardScalerModel(mean=[2.0, -0.5], std=[1.5, 0.5])
    model.set(model.withMean, with_mean)
    out = [_array(r) for r in model.transform(df).collect()]
    assert out[0] == pytest.approx(first, abs=TOL)
    assert out[1] == pytest.approx(second, abs=TOL)


def test_scaler_constant_column_gives_zero_and_one_row_has_zero_std(spark):
    df = _vectors(spark, [[1.0, 3.0], [2.0, 3.0]])
    out = [_array(r) for r in VectorStandardScaler().fit(df).transform(df).collect()]
    assert [o[1] for o in out] == [0.0, 0.0]
    one = _vectors(spark, [[4.0, 5.0]])
    model = VectorStandardScaler().fit(one)
    assert model.getOrDefault("std") == [0.0, 0.0]


def test_stages_reject_non_vector_columns(spark):
    df = spark.createDataFrame([([1.0, 2.0], 1.0)], "features array<double>, label double")
    with pytest.raises(TypeError):
        VectorStandardScaler().fit(df)
    with pytest.raises(TypeError):
        GDLinearRegression().fit(df)


def test_fixed_weight_prediction_golden(spark):
    w = [46.82544441, 87.59731255, 77.86859935, 86.70234718]
    rows = [
        ([1.0831739, 0.24972623, 0.35019626, 0.95278281], 182.47324376),
        ([-0.83118126, 1.09104714, -2.04925277, -1.06971245], -195.6666581),
        ([1.82273516, -2.70778954, 1.07529455, 1.34053698], 48.11468055),
    ]
    df = _vectors(spark, [r for r, _ in rows])
    got = [r["prediction"] for r in GDLinearRegressionModel(weights=w).transform(df).collect()]
    assert got == pytest.approx([p for _, p in rows], abs=TOL)


def _numpy_rows(spark, tables_dir):
    rows = R.usable_runs(spark, tables_dir).select(*R.FEATURES, R.LABEL).collect()
    X = np.array([[r[c] for c in R.FEATURES] for r in rows])
    y = np.array([r[R.LABEL] for r in rows])
    return X, y


def _direct_descent(X, y, loss, penalty, lr, steps, coeff, start, clip=True):
    w = np.full(X.shape[1], start)
    for _ in range(steps):
        r = X @ w - y
        g = (2 * X.T @ r / len(y)) if loss == "mse" else (X.T @ np.sign(r) / len(y))
        g = g + coeff * penalty_gradient(penalty, w)
        if clip and np.linalg.norm(g) > 1:
            g = g / np.linalg.norm(g)
        w = w - lr * g
    return w


@pytest.mark.parametrize("penalty", ["l1", "l2", "no_reg"])
def test_statistics_descent_equals_row_by_row_descent(spark, small_dir, penalty):
    X, y = _numpy_rows(spark, small_dir)
    norms = np.sqrt((X * X).sum(axis=0))
    Xn = X / np.where(norms == 0, 1, norms) * (norms != 0)
    expected = _direct_descent(Xn, y, "mse", penalty, 0.05, 300, 0.05, 1.0)
    stats = gram_stats(R.usable_runs(spark, small_dir), R.FEATURES, R.LABEL).normalized()
    got = clipped_descent(stats, penalty, 0.05, 300, 0.05, 1.0).weights
    assert got == pytest.approx(expected, abs=1e-9)


def test_absolute_loss_descent_per_pass(spark, small_dir):
    X, y = _numpy_rows(spark, small_dir)
    norms = np.sqrt((X * X).sum(axis=0))
    fits = R.clipped_mae_fits(R.usable_runs(spark, small_dir), steps=5)
    for penalty in ["l1", "l2", "no_reg"]:
        expected = _direct_descent(X / norms, y, "mae", penalty, 0.05, 5, 0.05, 1.0)
        assert fits[penalty] == pytest.approx(expected, abs=1e-9)
    single = descent_per_pass(R.usable_runs(spark, small_dir).select(
        *[(F.col(c) / float(s)).alias(c) for c, s in zip(R.FEATURES, norms)], R.LABEL), R.FEATURES, R.LABEL,
        "mae", "l2", steps=3)
    assert single == pytest.approx(_direct_descent(X / norms, y, "mae", "l2", 0.05, 3, 0.05, 1.0), abs=1e-9)


def test_history_loss_before_update_and_r2_after(spark, small_dir):
    X, y = _numpy_rows(spark, small_dir)
    Xn = X / np.sqrt((X * X).sum(axis=0))
    stats = gram_stats(R.usable_runs(spark, small_dir), R.FEATURES, R.LABEL).normalized()
    fit = clipped_descent(stats, "l1", 0.05, 20, 0.05, 1.0, history_every=10)
    w_before = _direct_descent(Xn, y, "mse", "l1", 0.05, 19, 0.05, 1.0)
    w_after = _direct_descent(Xn, y, "mse", "l1", 0.05, 20, 0.05, 1.0)
    step, loss, r2 = fit.history[1]
    assert step == 20
    assert loss == pytest.approx(np.mean((Xn @ w_before - y) ** 2) + 0.05 * np.abs(w_before).sum(), rel=1e-9)
    assert r2 == pytest.approx(1 - np.sum((y - Xn @ w_after) ** 2) / np.sum((y - y.mean()) ** 2), rel=1e-9)


def test_unknown_loss_or_penalty_is_an_error(spark, small_dir):
    stats = loss_at(R.usable_runs(spark, small_dir), R.FEATURES, R.LABEL, list(R.DEFAULT_WEIGHTS))
    with pytest.raises(ValueError):
        objective_rows(stats, R.DEFAULT_WEIGHTS, 0.05, losses=["huber"])
    with pytest.raises(ValueError):
        objective_rows(stats, R.DEFAULT_WEIGHTS, 0.05, penalties=["elastic"])
    with pytest.raises(ValueError):
        R.fixed_weight_predict(spark, small_dir, weights=(1.0, 2.0))


@pytest.mark.parametrize("name,sql", [
    ("fixed_weight_predict", R.FIXED_WEIGHT_PREDICT_SQL),
    ("mse_at_weights", R.MSE_AT_WEIGHTS_SQL),
    ("mae_at_weights", R.MAE_AT_WEIGHTS_SQL),
    ("mse_gradient", R.MSE_GRADIENT_SQL),
    ("mae_gradient", R.MAE_GRADIENT_SQL),
    ("regularized_objective", R.REGULARIZED_OBJECTIVE_SQL),
    ("r2_score", R.R2_SCORE_SQL),
    ("column_l2_normalize", R.COLUMN_L2_NORMALIZE_SQL),
    ("airfoil_scaler_fit", R.AIRFOIL_SCALER_FIT_SQL),
    ("airfoil_standardize", R.AIRFOIL_STANDARDIZE_SQL),
    ("airfoil_scale_only", R.AIRFOIL_SCALE_ONLY_SQL),
    ("vector_assemble", R.VECTOR_ASSEMBLE_SQL),
    ("packed_row_unpack", R.PACKED_ROW_UNPACK_SQL),
])
def test_airfoil_queries_match_sql(spark, odd_dir, name, sql):
    assert_same_rows(getattr(R, name)(spark, odd_dir), duck_for(odd_dir), sql)


def test_split_is_keyed_and_stable(spark, odd_dir):
    rows = R.with_split(R.noise_runs(spark, odd_dir)).select("run_id", "split")
    con = duck_for(odd_dir)
    assert_same_rows(rows, con, R.AIRFOIL_SPLIT_SQL)
    again = R.with_split(R.noise_runs(spark, odd_dir).repartition(5)).select("run_id", "split")
    assert sorted(map(tuple, rows.collect())) == sorted(map(tuple, again.collect()))


def test_normalized_predict_equals_descent_over_the_rows(spark, small_dir):
    rows = R.with_split(R.usable_runs(spark, small_dir)).select("split", "run_id", *R.FEATURES, R.LABEL).collect()
    values = {side: np.array([tuple(r)[2:] for r in rows if r["split"] == side]) for side in ("train", "test")}
    norms = {mode: np.sqrt((values[side][:, :-1] ** 2).sum(axis=0)) for mode, side in (("train", "train"), ("batch", "test"))}
    x, y, w = values["train"][:, :-1] / norms["train"], values["train"][:, -1], np.full(5, R.CLIPPED_START)
    for _ in range(50):
        g = 2 * x.T @ (x @ w - y) / len(y) + R.PENALTY_COEFF * np.sign(w)
        w = w - R.CLIPPED_RATE * g / max(np.linalg.norm(g), 1)
    ids = [r["run_id"] for r in rows if r["split"] == "test"]
    expected = sorted((mode, i, p) for mode in norms for i, p in zip(ids, values["test"][:, :-1] / norms[mode] @ w))
    found = sorted((r["mode"], r["run_id"], r["prediction"]) for r in R.normalized_predict(spark, small_dir, steps=50).collect())
    assert [f[:2] for f in found] == [e[:2] for e in expected]
    np.testing.assert_allclose([f[2] for f in found], [e[2] for e in expected], rtol=1e-8)


def test_gd_recovers_weights_and_ols_matches(spark, small_dir):
    rows = S.synthetic_linear_rows(spark, small_dir)
    con = duck_for(small_dir)
    assert_same_rows(rows, con, S.SYNTHETIC_LINEAR_ROWS_SQL)
    w = S.gd_weights(rows)
    assert w == pytest.approx(S.TRUE_WEIGHTS, abs=1e-3)
    cmp = {r["position"]: r for r in S.ols_baseline_compare(spark, small_dir).collect()}
    assert [cmp[j]["ols_weight"] for j in range(3)] == pytest.approx(S.TRUE_WEIGHTS, abs=1e-6)
    assert cmp[-1]["ols_weight"] == pytest.approx(0.0, abs=1e-6) and cmp[-1]["gd_weight"] is None


def test_pipeline_save_load_is_bit_identical(spark, small_dir, tmp_path):
    from pyspark.ml.feature import VectorAssembler

    data = VectorAssembler(inputCols=R.FEATURES, outputCol="features").transform(
        R.usable_runs(spark, small_dir)).select("run_id", "features", R.LABEL)
    chain = R.scaler_regression_chain()
    chain.save(str(tmp_path / "unfitted"))
    reloaded_chain = Pipeline.load(str(tmp_path / "unfitted"))
    assert [type(s).__name__ for s in reloaded_chain.getStages()] == ["VectorStandardScaler", "GDLinearRegression"]
    model = reloaded_chain.fit(data)
    model.save(str(tmp_path / "fitted"))
    again = PipelineModel.load(str(tmp_path / "fitted"))
    a = {r["run_id"]: r["prediction"] for r in model.transform(data).collect()}
    b = {r["run_id"]: r["prediction"] for r in again.transform(data).collect()}
    assert a == b
    est = GDLinearRegression()
    copy = est.copy({est.maxIter: 5})
    assert copy.getMaxIter() == 5 and est.getMaxIter() == 1000


def test_in_place_scaling_overwrites_input(spark):
    df = _vectors(spark, [[1.0], [3.0]])
    out = VectorStandardScaler(inputCol="features", outputCol="features").fit(df).transform(df)
    assert out.columns == ["features"]
    assert sorted(_array(r)[0] for r in out.collect()) == pytest.approx([-0.70711, 0.70711], abs=TOL)


def test_standardize_without_usable_rows(spark, small_dir, tmp_path):
    """No row comes out when every measured value is missing."""
    runs = spark.read.parquet(f"{small_dir}/noise_runs.parquet")
    empty = runs.select("run_id", *[F.lit(None).cast("double").alias(c) for c in runs.columns if c != "run_id"])
    empty.write.parquet(f"{tmp_path}/noise_runs.parquet")
    assert R.airfoil_standardize(spark, str(tmp_path)).count() == 0


def test_clipped_fits_without_normalisation_equal_row_by_row_descent(spark, small_dir):
    rows = R.usable_runs(spark, small_dir)
    data = np.array(rows.select(*R.FEATURES, R.LABEL).collect(), dtype=float)
    x, y = data[:, :-1], data[:, -1]
    for fits, gradient in (
        (R.clipped_mse_fits, lambda e: 2 * x.T @ e / len(y)),
        (R.clipped_mae_fits, lambda e: x.T @ np.sign(e) / len(y)),
    ):
        w = np.full(x.shape[1], R.CLIPPED_START)
        for _ in range(4):
            g = gradient(x @ w - y)
            w = w - R.CLIPPED_RATE * g / max(1.0, np.linalg.norm(g))
        found = fits(rows, steps=4, penalties=("no_reg",), normalize=False)["no_reg"]
        np.testing.assert_allclose(found, w, rtol=1e-8)


def test_scaled_vectors_keep_their_width(spark):
    model = VectorStandardScalerModel(mean=[1.0, 2.0], std=[1.0, 0.5])
    scaled = model.transform(_vectors(spark, [[1.0, 2.0]]).filter("false"))
    assert scaled.schema[model.getOutputCol()].metadata["ml_attr"]["num_attrs"] == 2
