"""``pyspark.ml`` stages: a vector standard scaler and a gradient-descent linear regression.

Both are ordinary Estimators/Models that chain in a ``Pipeline``, copy with
changed Params, and save/load through ``DefaultParamsWritable``: fitted
statistics and weights are list-valued Params, so a reloaded model computes
bit-for-bit the same output.  Fitting runs one distributed aggregate; the
models transform with literal-valued column expressions (no UDF).

Both check that their input column holds ML vectors.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasInputCol,
    HasLabelCol,
    HasMaxIter,
    HasOutputCol,
    HasPredictionCol,
    HasStepSize,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.regression import gram_aggregates, gram_from_row, plain_descent


def require_vector(df: DataFrame, col: str) -> None:
    """Raise ``TypeError`` unless ``col`` is an ML vector column."""
    if col not in df.columns:
        raise ValueError(f"column {col!r} not found")
    dtype = df.schema[col].dataType
    if not isinstance(dtype, VectorUDT):
        raise TypeError(f"column {col!r} must hold ML vectors, found {dtype.simpleString()}")


def vector_width(df: DataFrame, col: str) -> int:
    """Width of a vector column, from ML attribute metadata or else the first row."""
    meta = df.schema[col].metadata.get("ml_attr", {})
    if "num_attrs" in meta:
        return int(meta["num_attrs"])
    row = df.select(F.size(vector_to_array(F.col(col))).alias("d")).first()
    if row is None:
        raise ValueError(f"cannot fit on an empty column {col!r}")
    return int(row["d"])


class _ScalerParams(HasInputCol, HasOutputCol):
    withMean = Param(Params._dummy(), "withMean", "centre before scaling", typeConverter=TypeConverters.toBoolean)
    withStd = Param(Params._dummy(), "withStd", "divide by the sample deviation", typeConverter=TypeConverters.toBoolean)

    def __init__(self):
        super().__init__()
        self._setDefault(withMean=True, withStd=True, inputCol="features", outputCol="features")


class VectorStandardScaler(Estimator, _ScalerParams, DefaultParamsWritable, DefaultParamsReadable):
    """Fits per-dimension mean and sample standard deviation (n - 1) of a vector column.

    Centres by default.  A zero deviation (a constant dimension, or one row)
    scales to 0.0.  The output column may be the input column.
    """

    def __init__(self, inputCol: str = "features", outputCol: str = "features", withMean: bool = True,
                 withStd: bool = True):
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol, withMean=withMean, withStd=withStd)

    def _fit(self, dataset: DataFrame) -> "VectorStandardScalerModel":
        col = self.getInputCol()
        require_vector(dataset, col)
        d = vector_width(dataset, col)
        arr = vector_to_array(F.col(col))
        aggs = []
        for i in range(d):
            aggs += [F.avg(arr[i]).alias(f"m{i}"), F.stddev_samp(arr[i]).alias(f"s{i}")]
        row = dataset.agg(*aggs).first()
        mean = [float(row[f"m{i}"]) if row[f"m{i}"] is not None else 0.0 for i in range(d)]
        std = [float(row[f"s{i}"]) if row[f"s{i}"] is not None else 0.0 for i in range(d)]
        model = VectorStandardScalerModel(mean=mean, std=std)
        return self._copyValues(model)


class VectorStandardScalerModel(Model, _ScalerParams, DefaultParamsWritable, DefaultParamsReadable):
    """Applies ``(x - mean) / std`` (or ``x / std`` without centring) with fitted or supplied statistics."""

    mean = Param(Params._dummy(), "mean", "per-dimension means", typeConverter=TypeConverters.toListFloat)
    std = Param(Params._dummy(), "std", "per-dimension sample deviations", typeConverter=TypeConverters.toListFloat)

    def __init__(self, mean: list[float] | None = None, std: list[float] | None = None):
        super().__init__()
        if mean is not None:
            self._set(mean=list(mean))
        if std is not None:
            self._set(std=list(std))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        col = self.getInputCol()
        require_vector(dataset, col)
        arr = vector_to_array(F.col(col))
        std = self.getOrDefault(self.std)
        mean = self.getOrDefault(self.mean) if self.getOrDefault(self.withMean) else [0.0] * len(std)
        scale = self.getOrDefault(self.withStd)
        items = []
        for i, (m, s) in enumerate(zip(mean, std)):
            x = arr[i] - F.lit(m) if m != 0.0 else arr[i]
            if scale:
                x = x / F.lit(s) if s != 0.0 else F.lit(0.0)
            items.append(x)
        scaled = dataset.withColumn(self.getOutputCol(), array_to_vector(F.array(*items)))
        # The width spares later stages a job that looks at the first row, and lets them take empty input.
        return scaled.withMetadata(self.getOutputCol(), {"ml_attr": {"num_attrs": len(items)}})


class _GDParams(HasFeaturesCol, HasLabelCol, HasPredictionCol, HasMaxIter, HasStepSize):
    def __init__(self):
        super().__init__()
        self._setDefault(featuresCol="features", labelCol="label", predictionCol="prediction",
                         maxIter=1000, stepSize=0.1)


class GDLinearRegression(Estimator, _GDParams, DefaultParamsWritable, DefaultParamsReadable):
    """Linear regression without intercept by full-batch gradient descent on squared loss, from zeros.

    One distributed aggregate computes ``X'X/n`` and ``X'y/n``; the
    ``maxIter`` steps of size ``stepSize`` then run on the d x d statistics,
    equal to rescanning the rows at every step.
    """

    def __init__(self, featuresCol: str = "features", labelCol: str = "label",
                 predictionCol: str = "prediction", maxIter: int = 1000, stepSize: float = 0.1):
        super().__init__()
        self._set(featuresCol=featuresCol, labelCol=labelCol, predictionCol=predictionCol,
                  maxIter=maxIter, stepSize=stepSize)

    def _fit(self, dataset: DataFrame) -> "GDLinearRegressionModel":
        col = self.getFeaturesCol()
        require_vector(dataset, col)
        d = vector_width(dataset, col)
        arr = vector_to_array(F.col(col))
        row = dataset.agg(*gram_aggregates([arr[i] for i in range(d)], F.col(self.getLabelCol()))).first()
        stats = gram_from_row(row, d)
        w = plain_descent(stats, lr=self.getStepSize(), steps=self.getMaxIter())
        return self._copyValues(GDLinearRegressionModel(weights=[float(v) for v in w]))


class GDLinearRegressionModel(Model, _GDParams, DefaultParamsWritable, DefaultParamsReadable):
    """Predicts the double ``x.w`` from a vector column."""

    weights = Param(Params._dummy(), "weights", "fitted weights", typeConverter=TypeConverters.toListFloat)

    def __init__(self, weights: list[float] | None = None):
        super().__init__()
        if weights is not None:
            self._set(weights=list(weights))

    @property
    def coefficients(self) -> np.ndarray:
        return np.array(self.getOrDefault(self.weights))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        col = self.getFeaturesCol()
        require_vector(dataset, col)
        arr = vector_to_array(F.col(col))
        w = self.getOrDefault(self.weights)
        pred = None
        for i, wi in enumerate(w):
            term = arr[i] * F.lit(float(wi))
            pred = term if pred is None else pred + term
        return dataset.withColumn(self.getPredictionCol(), pred if pred is not None else F.lit(0.0))
