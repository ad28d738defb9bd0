"""Feature scaling and linear regression on airfoil noise runs.

Five measured features (in table order) predict the scaled sound pressure
level.  Usable rows have no NULL among the six measured columns; repeated
runs are kept and counted.

* fixed-weight predictions, losses, gradients, penalised objectives and R^2
  at supplied weights: one aggregate each;
* column normalisation and standard scaling: one aggregate for the
  statistics, then literal-valued column arithmetic;
* clipped gradient descent (22,000 steps): one aggregate of the squared-loss
  statistics, the steps on the driver's 5 x 5 matrix;
* a standardise-then-regress ``Pipeline`` that saves, reloads and predicts.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.draws import seeded_unit, split_label
from quarry.operators.cross_validation import cross_validate
from quarry.operators.regression import (
    PENALTIES,
    clipped_descent,
    column_norms,
    complete_rows,
    descent_per_pass_multi,
    gradient_rows,
    gram_stats,
    loss_at,
    objective_rows,
    predict,
    r2_at,
    scaled_columns,
)
from quarry.operators.stages import GDLinearRegression, VectorStandardScaler, VectorStandardScalerModel
from quarry.session import fresh_path
from quarry.sources.csv import read_csv_with_header, tsv_named_scan, write_csv_with_header
from quarry.sources.sinks import write_predictions, write_tsv_result
from quarry.sources.tables import read_table

#: Feature columns in table order, and the label.
FEATURES = [
    "frequency",
    "angle_of_attack",
    "chord_length",
    "free_stream_velocity",
    "suction_side_displacement_thickness",
]
LABEL = "scaled_spl"
MEASURED = FEATURES + [LABEL]
#: Default supplied weights, one per feature in table order.
DEFAULT_WEIGHTS = (-0.001, -0.3, -30.0, 0.1, -150.0)
#: Clipped descent defaults: rate, penalty coefficient, steps, start value.
CLIPPED_RATE = 0.05
PENALTY_COEFF = 0.05
CLIPPED_STEPS = 22000
CLIPPED_START = 1.0
HISTORY_EVERY = 10
#: Train/test split: seed and training fraction.
SPLIT_SEED = 42
TRAIN_FRACTION = 0.8
RUN_SCHEMA = "run_id bigint, " + ", ".join(f"{c} double" for c in MEASURED)


def noise_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "noise_runs")


def usable_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return complete_rows(noise_runs(spark, tables_dir), MEASURED)


def _weights(weights) -> list[float]:
    w = [float(v) for v in weights]
    if len(w) != len(FEATURES):
        raise ValueError(f"expected {len(FEATURES)} weights, got {len(w)}")
    return w


# ------------------------------------------------------------------ fixed weights

def fixed_weight_predict(spark: SparkSession, tables_dir: str, weights=DEFAULT_WEIGHTS) -> DataFrame:
    rows = complete_rows(noise_runs(spark, tables_dir), FEATURES)
    return predict(rows, FEATURES, _weights(weights)).select("run_id", "prediction")


def _loss(spark, tables_dir, weights):
    return loss_at(usable_runs(spark, tables_dir), FEATURES, LABEL, _weights(weights))


def mse_at_weights(spark: SparkSession, tables_dir: str, weights=DEFAULT_WEIGHTS) -> DataFrame:
    return _loss(spark, tables_dir, weights).select("n", F.when(F.col("n") > 0, F.col("mse")).alias("mse"))


def mae_at_weights(spark: SparkSession, tables_dir: str, weights=DEFAULT_WEIGHTS) -> DataFrame:
    return _loss(spark, tables_dir, weights).select("n", F.when(F.col("n") > 0, F.col("mae")).alias("mae"))


def mse_gradient(spark: SparkSession, tables_dir: str, weights=DEFAULT_WEIGHTS) -> DataFrame:
    return gradient_rows(_loss(spark, tables_dir, weights), "mse", len(FEATURES))


def mae_gradient(spark: SparkSession, tables_dir: str, weights=DEFAULT_WEIGHTS) -> DataFrame:
    return gradient_rows(_loss(spark, tables_dir, weights), "mae", len(FEATURES))


def regularized_objective(spark: SparkSession, tables_dir: str, weights=DEFAULT_WEIGHTS,
                          coeff: float = PENALTY_COEFF) -> DataFrame:
    """Objective and gradient for every loss and penalty, all from one aggregate."""
    return objective_rows(_loss(spark, tables_dir, weights), _weights(weights), coeff)


def r2_score(spark: SparkSession, tables_dir: str, weights=DEFAULT_WEIGHTS) -> DataFrame:
    rows = usable_runs(spark, tables_dir)
    return r2_at(predict(rows, FEATURES, _weights(weights)), LABEL, "prediction")


# ------------------------------------------------------------------ scaling

def column_l2_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feature divided by its Euclidean norm over the usable rows (0.0 for a zero norm)."""
    rows = usable_runs(spark, tables_dir)
    norms = column_norms(rows, FEATURES)
    return rows.select("run_id", *scaled_columns(FEATURES, norms))


def scaler_statistics(rows: DataFrame) -> tuple[list[float], list[float]]:
    """Per-feature mean and sample standard deviation (0 for one row), one aggregate."""
    aggs = []
    for c in FEATURES:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_samp(c).alias(f"s_{c}")]
    row = rows.agg(*aggs).first()
    means = [row[f"m_{c}"] for c in FEATURES]
    stds = [float(row[f"s_{c}"]) if row[f"s_{c}"] is not None else 0.0 for c in FEATURES]
    return means, stds


def airfoil_scaler_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = usable_runs(spark, tables_dir)
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in FEATURES:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_samp(c).alias(f"s_{c}")]
    stats = rows.agg(*aggs)
    items = [
        F.struct(
            F.lit(j).alias("position"),
            F.lit(c).alias("feature"),
            F.col(f"m_{c}").alias("mean"),
            F.when(F.col("n") == 1, F.lit(0.0)).otherwise(F.col(f"s_{c}")).alias("std"),
        )
        for j, c in enumerate(FEATURES)
    ]
    return stats.select(F.explode(F.array(*items)).alias("s")).select("s.*")


def standardized_features(rows: DataFrame, means, stds, with_mean: bool = True) -> DataFrame:
    """``run_id`` and the array of ``(x - mean) / std`` (or ``x / std``); zero deviation gives 0.0."""
    items = []
    for c, m, s in zip(FEATURES, means, stds):
        x = F.col(c) - F.lit(float(m)) if with_mean else F.col(c)
        items.append(x / F.lit(float(s)) if s != 0 else F.lit(0.0))
    return rows.select("run_id", F.array(*items).alias("features"))


def airfoil_standardize(spark: SparkSession, tables_dir: str, means=None, stds=None) -> DataFrame:
    """Standardise with fitted statistics, or with supplied ``means``/``stds``."""
    rows = usable_runs(spark, tables_dir)
    if means is None or stds is None:
        means, stds = scaler_statistics(rows)
        means = [m or 0.0 for m in means]  # NULL only when no row is usable, and then no row comes out
    return standardized_features(rows, means, stds, with_mean=True)


def airfoil_scale_only(spark: SparkSession, tables_dir: str, stds=None) -> DataFrame:
    rows = usable_runs(spark, tables_dir)
    if stds is None:
        _, stds = scaler_statistics(rows)
    return standardized_features(rows, [0.0] * len(FEATURES), stds, with_mean=False)


def vector_assemble(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = complete_rows(noise_runs(spark, tables_dir), FEATURES)
    return rows.select("run_id", F.array(*[F.col(c) for c in FEATURES]).alias("features"))


def unpack(packed: DataFrame, packed_col: str = "packed") -> DataFrame:
    """Split packed arrays whose last element is the label into features and label."""
    p = F.col(packed_col)
    return packed.select(
        "run_id",
        F.slice(p, 1, F.size(p) - 1).alias("features"),
        F.element_at(p, -1).alias("label"),
    )


def packed_row_unpack(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = usable_runs(spark, tables_dir)
    packed = rows.select("run_id", F.array(*[F.col(c) for c in MEASURED]).alias("packed"))
    return unpack(packed)


# ------------------------------------------------------------------ clipped descent

def _weight_rows(spark: SparkSession, fits: dict[str, np.ndarray]) -> DataFrame:
    data = [(pen, j, float(w)) for pen, ws in fits.items() for j, w in enumerate(ws)]
    return spark.createDataFrame(data, "penalty string, position int, weight double")


def clipped_mse_fits(rows: DataFrame, steps: int = CLIPPED_STEPS, penalties=PENALTIES,
                     normalize: bool = True) -> dict[str, np.ndarray]:
    """Clipped squared-loss descent per penalty (one aggregate in total), on column-normalised rows by default."""
    stats = gram_stats(rows, FEATURES, LABEL)
    if normalize:
        stats = stats.normalized()
    return {
        pen: clipped_descent(stats, pen, CLIPPED_RATE, steps, PENALTY_COEFF, CLIPPED_START).weights
        for pen in penalties
    }


def clipped_mse_fit(spark: SparkSession, tables_dir: str, steps: int = CLIPPED_STEPS) -> DataFrame:
    return _weight_rows(spark, clipped_mse_fits(usable_runs(spark, tables_dir), steps))


def raw_feature_clipped_fit(spark: SparkSession, tables_dir: str, steps: int = CLIPPED_STEPS) -> DataFrame:
    """The same trainer on features as measured, to see what normalisation contributes. No usable rows give no weights."""
    rows = usable_runs(spark, tables_dir)
    return _weight_rows(spark, {} if rows.isEmpty() else clipped_mse_fits(rows, steps, normalize=False))


def penalty_cross_validation_job(spark: SparkSession, tables_dir: str, folds: int = 5) -> DataFrame:
    """Held-out error of the penalised noise-level regression for each penalty and fold; repeats of a run share a fold."""
    fold = F.floor(F.lit(folds) * seeded_unit(SPLIT_SEED, F.col("run_id"))).cast("int")
    return cross_validate(usable_runs(spark, tables_dir), FEATURES, LABEL, fold, PENALTY_COEFF)


def clipped_mae_fits(rows: DataFrame, steps: int = CLIPPED_STEPS, penalties=PENALTIES,
                     normalize: bool = True) -> dict[str, np.ndarray]:
    """Clipped absolute-loss descent for every penalty; each step is one pass over the cached rows,
    normalised by default, that serves all penalties."""
    columns = scaled_columns(FEATURES, column_norms(rows, FEATURES)) if normalize else FEATURES
    scaled = rows.select(*columns, LABEL).persist()
    try:
        return descent_per_pass_multi(scaled, FEATURES, LABEL, list(penalties), "mae", CLIPPED_RATE, steps,
                                      PENALTY_COEFF, CLIPPED_START)
    finally:
        scaled.unpersist()


def clipped_mae_fit(spark: SparkSession, tables_dir: str, steps: int = CLIPPED_STEPS) -> DataFrame:
    """Absolute-loss fits per penalty after ``steps`` steps, each a full pass over the rows."""
    return _weight_rows(spark, clipped_mae_fits(usable_runs(spark, tables_dir), steps))


def history_rows(spark: SparkSession, history) -> DataFrame:
    return spark.createDataFrame([(int(s), float(l), r) for s, l, r in history], "step int, loss double, r2 double")


def training_history(spark: SparkSession, tables_dir: str, steps: int = CLIPPED_STEPS) -> DataFrame:
    """Objective before and training R^2 after every 10th step of the clipped L1 fit."""
    stats = gram_stats(usable_runs(spark, tables_dir), FEATURES, LABEL).normalized()
    fit = clipped_descent(stats, "l1", CLIPPED_RATE, steps, PENALTY_COEFF, CLIPPED_START,
                          history_every=HISTORY_EVERY)
    return history_rows(spark, fit.history)


def with_split(runs: DataFrame, seed: int = SPLIT_SEED, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Tag every run ``train`` or ``test`` by a keyed draw; repeats of a run land on the same side."""
    return runs.withColumn("split", split_label(seed, F.col("run_id"), fraction, "train", "test"))


def normalized_predict(spark: SparkSession, tables_dir: str, steps: int = CLIPPED_STEPS) -> DataFrame:
    """Test predictions of the L1 fit, normalising by training norms and by the test batch's own norms."""
    rows = with_split(usable_runs(spark, tables_dir))
    train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    stats = gram_stats(train, FEATURES, LABEL)
    w = clipped_descent(stats.normalized(), "l1", CLIPPED_RATE, steps, PENALTY_COEFF, CLIPPED_START).weights
    by_train = test.select("run_id", F.lit("train").alias("mode"), *scaled_columns(FEATURES, stats.norms()))
    by_batch = test.select("run_id", F.lit("batch").alias("mode"),
                           *scaled_columns(FEATURES, column_norms(test, FEATURES)))
    both = by_train.unionByName(by_batch)
    return predict(both, FEATURES, w.tolist()).select("run_id", "mode", "prediction")


# ------------------------------------------------------------------ whole jobs

def split_runs_job(spark: SparkSession, tsv_path: str, out_path: str) -> DataFrame:
    """Read headerless tab-separated runs under fixed names, split 80/20 by run id, write train and test CSV.

    Returns ``(run_id, split)`` for every input row.
    """
    runs = with_split(tsv_named_scan(spark, tsv_path, RUN_SCHEMA)).persist()
    try:
        for side in ("train", "test"):
            write_csv_with_header(runs.where(F.col("split") == side).drop("split"), f"{out_path}/{side}")
        return spark.read.csv(f"{out_path}/train", header=True, schema=RUN_SCHEMA).select(
            "run_id", F.lit("train").alias("split")
        ).unionByName(
            spark.read.csv(f"{out_path}/test", header=True, schema=RUN_SCHEMA).select(
                "run_id", F.lit("test").alias("split")
            )
        )
    finally:
        runs.unpersist()


def l1_regression_job(spark: SparkSession, train_path: str, test_path: str, out_path: str,
                      steps: int = CLIPPED_STEPS) -> DataFrame:
    """Fit clipped L1 squared-loss descent on normalised training runs; predict the test runs.

    Test columns are normalised by the test batch's own norms.  Writes the
    predictions (``run_id,prediction``), the test R^2 and the training history
    (every 10th step) under ``out_path``; returns ``(run_id, label, prediction)``.
    """
    train = complete_rows(read_csv_with_header(spark, train_path, RUN_SCHEMA), MEASURED)
    test = complete_rows(read_csv_with_header(spark, test_path, RUN_SCHEMA), MEASURED)
    stats = gram_stats(train, FEATURES, LABEL).normalized()
    fit = clipped_descent(stats, "l1", CLIPPED_RATE, steps, PENALTY_COEFF, CLIPPED_START,
                          history_every=HISTORY_EVERY)
    scaled = test.select("run_id", *scaled_columns(FEATURES, column_norms(test, FEATURES)), LABEL)
    preds = predict(scaled, FEATURES, fit.weights.tolist()).select(
        "run_id", F.col(LABEL).alias("label"), "prediction"
    )
    preds.write.parquet(f"{out_path}/table")
    stored = spark.read.parquet(f"{out_path}/table")
    write_predictions(stored, f"{out_path}/predictions", "run_id")
    write_tsv_result(r2_at(stored, "label", "prediction"), f"{out_path}/r2", single_file=True)
    history_rows(spark, fit.history).write.parquet(f"{out_path}/history")
    return stored


def scaler_regression_chain() -> Pipeline:
    """Standardise the assembled features, then fit descent regression (1000 steps, rate 0.1)."""
    return Pipeline(stages=[
        VectorStandardScaler(inputCol="features", outputCol="features"),
        GDLinearRegression(featuresCol="features", labelCol=LABEL, predictionCol="prediction",
                           maxIter=1000, stepSize=0.1),
    ])


def assembled_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = usable_runs(spark, tables_dir)
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows).select(
        "run_id", "features", LABEL
    )


def scaler_regression_fit_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the standardise-then-regress chain and predict every usable run (no saving)."""
    data = assembled_runs(spark, tables_dir)
    return scaler_regression_chain().fit(data).transform(data).select("run_id", "prediction")


def scaler_model_save_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the vector scaler, save it, reload it and standardise every usable run with the copy."""
    data = assembled_runs(spark, tables_dir)
    path = fresh_path(spark, "scaler-model")
    VectorStandardScaler(inputCol="features", outputCol="scaled").fit(data).save(path)
    model = VectorStandardScalerModel.load(path)
    return model.transform(data).select("run_id", vector_to_array("scaled").alias("features"))


def scaler_regression_model_save_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save and reload the unfitted chain, fit it, save and reload the fitted chain, predict with the copy."""
    data = assembled_runs(spark, tables_dir)
    out = fresh_path(spark, "scaler-regression")
    scaler_regression_chain().save(f"{out}/unfitted")
    chain = Pipeline.load(f"{out}/unfitted")
    model = chain.fit(data)
    model.save(f"{out}/fitted")
    reloaded = PipelineModel.load(f"{out}/fitted")
    return reloaded.transform(data).select("run_id", "prediction")


# ------------------------------------------------------------------ equivalent SQL

_USABLE = "SELECT * FROM noise_runs WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in MEASURED)
_DOT = " + ".join(f"({w}) * {c}" for w, c in zip(DEFAULT_WEIGHTS, FEATURES))

FIXED_WEIGHT_PREDICT_SQL = (
    f"SELECT run_id, {_DOT} AS prediction FROM noise_runs WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in FEATURES)
)

MSE_AT_WEIGHTS_SQL = f"SELECT count(*) AS n, avg(pow({_DOT} - {LABEL}, 2)) AS mse FROM ({_USABLE})"
MAE_AT_WEIGHTS_SQL = f"SELECT count(*) AS n, avg(abs({_DOT} - {LABEL})) AS mae FROM ({_USABLE})"

MSE_GRADIENT_SQL = " UNION ALL ".join(
    f"SELECT {j} AS position, 2 * avg(({_DOT} - {LABEL}) * {c}) AS gradient FROM ({_USABLE})"
    for j, c in enumerate(FEATURES)
)
MAE_GRADIENT_SQL = " UNION ALL ".join(
    f"SELECT {j} AS position, avg(sign({_DOT} - {LABEL}) * {c}) AS gradient FROM ({_USABLE})"
    for j, c in enumerate(FEATURES)
)

R2_SCORE_SQL = (
    f"SELECT count(*) AS n, 1 - sum(pow({LABEL} - ({_DOT}), 2)) / nullif(count(*) * var_pop({LABEL}), 0) AS r2 "
    f"FROM ({_USABLE})"
)

COLUMN_L2_NORMALIZE_SQL = "SELECT run_id, " + ", ".join(
    f"coalesce({c} / nullif(sqrt(sum({c} * {c}) OVER ()), 0), 0.0) AS {c}" for c in FEATURES
) + f" FROM ({_USABLE})"

AIRFOIL_SCALER_FIT_SQL = " UNION ALL ".join(
    f"SELECT CAST({j} AS INTEGER) AS position, '{c}' AS feature, avg({c}) AS mean, "
    f"CASE WHEN count(*) = 1 THEN 0.0 ELSE stddev_samp({c}) END AS std FROM ({_USABLE})"
    for j, c in enumerate(FEATURES)
)

AIRFOIL_STANDARDIZE_SQL = "SELECT run_id, [" + ", ".join(
    f"coalesce(({c} - avg({c}) OVER ()) / nullif(stddev_samp({c}) OVER (), 0), 0.0)" for c in FEATURES
) + f"] AS features FROM ({_USABLE})"

AIRFOIL_SCALE_ONLY_SQL = "SELECT run_id, [" + ", ".join(
    f"coalesce({c} / nullif(stddev_samp({c}) OVER (), 0), 0.0)" for c in FEATURES
) + f"] AS features FROM ({_USABLE})"

VECTOR_ASSEMBLE_SQL = (
    "SELECT run_id, [" + ", ".join(FEATURES) + "] AS features FROM noise_runs WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in FEATURES)
)

PACKED_ROW_UNPACK_SQL = f"SELECT run_id, [" + ", ".join(FEATURES) + f"] AS features, {LABEL} AS label FROM ({_USABLE})"

_PEN = {
    "l1": ("sum |w|", lambda w: sum(abs(v) for v in w), lambda v: (v > 0) - (v < 0)),
    "l2": ("sum w^2", lambda w: sum(v * v for v in w), lambda v: 2 * v),
    "no_reg": ("0", lambda w: 0.0, lambda v: 0.0),
}


def _objective_sql() -> str:
    parts = []
    for loss, lexpr, gexpr in (
        ("mse", f"avg(pow({_DOT} - {LABEL}, 2))", "2 * avg(({dot} - {label}) * {c})"),
        ("mae", f"avg(abs({_DOT} - {LABEL}))", "avg(sign({dot} - {label}) * {c})"),
    ):
        for pen, (_, pv, pg) in _PEN.items():
            for j, c in enumerate(FEATURES):
                g = gexpr.format(dot=_DOT, label=LABEL, c=c)
                parts.append(
                    f"SELECT '{loss}' AS loss, '{pen}' AS penalty, {j} AS position, "
                    f"{lexpr} + {PENALTY_COEFF * pv(DEFAULT_WEIGHTS)!r} AS objective, "
                    f"{g} + {PENALTY_COEFF * pg(DEFAULT_WEIGHTS[j])!r} AS gradient FROM ({_USABLE})"
                )
    return " UNION ALL ".join(parts)


REGULARIZED_OBJECTIVE_SQL = _objective_sql()

AIRFOIL_SPLIT_SQL = (
    "SELECT run_id, CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(run_id AS VARCHAR)), 1, 8)) AS UBIGINT)"
    " / 4294967296.0 < 0.8 THEN 'train' ELSE 'test' END AS split FROM noise_runs"
)
