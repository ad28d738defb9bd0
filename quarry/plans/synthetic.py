"""Synthetic linear-regression rows and the descent-versus-least-squares demo.

Rows are generated one per distinct run id of the noise-run table, so the
workload grows with that table.  Each feature is a keyed MD5 draw in [0, 1)
(seed, id and feature index), identical on every run and under any
partitioning; the label is the noiseless ``x.w`` for weights (1.5, 0.3, -0.7).
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.draws import seeded_unit
from quarry.functions.vectors import dot
from quarry.operators.regression import gram_stats, plain_descent
from quarry.operators.stages import GDLinearRegression
from quarry.session import fresh_path
from quarry.sources.tables import read_table

TRUE_WEIGHTS = (1.5, 0.3, -0.7)
SEED = 42
GD_STEPS = 1000
GD_RATE = 0.1
X_COLS = ["x1", "x2", "x3"]


def generate_rows(ids: DataFrame, id_col: str, weights=TRUE_WEIGHTS, seed: int = SEED) -> DataFrame:
    """One row per distinct id: ``id``, uniform features ``x1..xd`` and ``y = x.w``."""
    distinct = ids.select(F.col(id_col).alias("id")).distinct()
    xs = [seeded_unit(seed, F.col("id"), str(j + 1)).alias(f"x{j + 1}") for j in range(len(weights))]
    rows = distinct.select("id", *xs)
    names = [f"x{j + 1}" for j in range(len(weights))]
    return rows.withColumn("y", dot(names, weights))


def synthetic_linear_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return generate_rows(read_table(spark, tables_dir, "noise_runs").select("run_id"), "run_id")


def gd_weights(rows: DataFrame, steps: int = GD_STEPS, lr: float = GD_RATE):
    return plain_descent(gram_stats(rows, X_COLS, "y"), lr=lr, steps=steps)


def gd_regression_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descent from zeros, 1000 steps at rate 0.1, no intercept: weights per position."""
    w = gd_weights(synthetic_linear_rows(spark, tables_dir))
    return spark.createDataFrame([(j, float(v)) for j, v in enumerate(w)], "position int, weight double")


def least_squares(rows: DataFrame):
    """Spark's least-squares regression with an intercept, solved exactly (normal equations)."""
    assembled = VectorAssembler(inputCols=X_COLS, outputCol="features").transform(rows)
    model = LinearRegression(featuresCol="features", labelCol="y", regParam=0.0, elasticNetParam=0.0,
                             fitIntercept=True, solver="normal", standardization=False).fit(assembled)
    return list(model.coefficients), float(model.intercept)


def ols_baseline_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = synthetic_linear_rows(spark, tables_dir).persist()
    try:
        gd = gd_weights(rows)
        coef, intercept = least_squares(rows)
    finally:
        rows.unpersist()
    data = [(j, float(gd[j]), float(coef[j])) for j in range(len(X_COLS))] + [(-1, None, intercept)]
    return spark.createDataFrame(data, "position int, gd_weight double, ols_weight double")


def synthetic_regression_demo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generate rows, assemble features, fit the descent stage and the stock model, predict.

    Custom and stock weights are written side by side under the job's folder.
    """
    rows = synthetic_linear_rows(spark, tables_dir)
    data = VectorAssembler(inputCols=X_COLS, outputCol="features").transform(rows).persist()
    try:
        model = GDLinearRegression(featuresCol="features", labelCol="y", maxIter=GD_STEPS,
                                   stepSize=GD_RATE).fit(data)
        coef, intercept = least_squares(rows)
    finally:
        data.unpersist()
    report = [(j, float(model.coefficients[j]), float(coef[j])) for j in range(len(X_COLS))]
    report.append((-1, None, intercept))
    spark.createDataFrame(report, "position int, gd_weight double, ols_weight double").write.parquet(
        fresh_path(spark, "regression-demo-weights")
    )
    return model.transform(data).select("id", "y", "prediction")


SYNTHETIC_LINEAR_ROWS_SQL = """
SELECT id, x1, x2, x3, 1.5 * x1 + 0.3 * x2 - 0.7 * x3 AS y FROM (
  SELECT id,
    CAST(('0x' || substr(md5('42:' || CAST(id AS VARCHAR) || ':1'), 1, 8)) AS UBIGINT) / 4294967296.0 AS x1,
    CAST(('0x' || substr(md5('42:' || CAST(id AS VARCHAR) || ':2'), 1, 8)) AS UBIGINT) / 4294967296.0 AS x2,
    CAST(('0x' || substr(md5('42:' || CAST(id AS VARCHAR) || ':3'), 1, 8)) AS UBIGINT) / 4294967296.0 AS x3
  FROM (SELECT DISTINCT run_id AS id FROM noise_runs))
"""
