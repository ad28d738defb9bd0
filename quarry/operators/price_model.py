"""Ridge regression on numbers and categories, for tables with any number of categories."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_category_names(rows: DataFrame, categories: Sequence[str]) -> DataFrame:
    """``rows`` with a column ``<category>_name`` that is never NULL, as NULL is a category too."""
    return rows.withColumns({f"{c}_name": F.coalesce(F.concat(F.lit("="), c), F.lit("NULL")) for c in categories})


@dataclass
class RidgeModel:
    """An intercept, a weight for each number, and for each category column a table of its categories' weights."""

    intercept: float
    numbers: dict[str, float]
    categories: dict[str, pa.Table]

    def transform(self, rows: DataFrame) -> DataFrame:
        """``rows`` with their ``prediction``; categories without a weight add nothing."""
        prediction = F.lit(self.intercept)
        for name, weight in self.numbers.items():
            prediction += F.col(name) * F.lit(weight)
        for name, weights in self.categories.items():
            rows = rows.join(rows.sparkSession.createDataFrame(weights), name, "left")
            prediction += F.coalesce(f"{name}_weight", F.lit(0.0))
        return rows.withColumn("prediction", prediction).drop(*[f"{name}_weight" for name in self.categories])


def solved(product: Callable[[np.ndarray], np.ndarray], right: np.ndarray, tol: float = 1e-13, steps: int = 1000) -> np.ndarray:
    """``x`` with ``product(x) = right`` by conjugate gradients, for a symmetric positive definite matrix."""
    x, rest = np.zeros_like(right), right.copy()
    direction, size = rest, rest @ rest
    enough = tol**2 * size
    for _ in range(steps):
        if size <= enough:
            break
        image = product(direction)
        step = size / (direction @ image)
        x, rest = x + step * direction, rest - step * image
        size, before = rest @ rest, size
        direction = rest + size / before * direction
    return x


def fit_ridge(train: DataFrame, numbers: Sequence[str], categories: Sequence[str], label: str, coeff: float) -> RidgeModel:
    """The model that minimises ``mean(r^2) + coeff * sum(w^2)`` over ``train``, with a free intercept.

    Weights belong to features standardised by their sample deviations in ``train``. Each category found there
    is a 0/1 feature; others have none. ``train`` comes from :func:`with_category_names`.

    ``train`` is read once: the minimum depends only on the means and covariances within each combination of
    categories. The driver gets one row for each combination. No rows, or an infinite label, are an error.
    """
    names, columns = [f"{c}_name" for c in categories], [*numbers, label]
    pairs = [(i, j) for i in range(len(numbers)) for j in range(i, len(columns))]
    means = [F.avg(c).alias(f"mean_{i}") for i, c in enumerate(columns)]
    covariances = [F.covar_pop(columns[i], columns[j]).alias(f"covariance_{i}_{j}") for i, j in pairs]
    groups = train.groupBy(*names).agg(F.count("*").alias("n"), *means, *covariances).toArrow()
    share = groups["n"].to_numpy().astype(float)
    n = share.sum()
    x = np.column_stack([groups[f"mean_{i}"].to_numpy() for i in range(len(columns))])
    if not n or not np.isfinite(x).all():
        raise ValueError("the training rows must not be empty or hold infinite values")
    share /= n
    mean = share @ x
    x, y = (x - mean)[:, :-1], (x - mean)[:, -1]
    inner = np.zeros((len(columns), len(columns)))  # covariance within the groups
    for i, j in pairs:
        inner[i, j] = inner[j, i] = share @ groups[f"covariance_{i}_{j}"].to_numpy()
    inner, inner_label = inner[:-1, :-1], inner[:-1, -1]

    found = [groups[name].combine_chunks().dictionary_encode() for name in names]
    codes = [f.indices.to_numpy() for f in found]
    shares = [np.bincount(code, share) for code in codes]
    ends = np.cumsum([len(numbers), *map(len, shares)])
    variance = np.concatenate([share @ x**2 + np.diag(inner), *(p * (1 - p) for p in shares)])
    # Rounding leaves constant features a little variance.
    varies = variance > 1e-26 * np.concatenate([mean[:-1] ** 2, *map(np.ones_like, shares)]) if n > 1 else np.zeros(len(variance), bool)
    scale = np.divide(1, np.sqrt(variance * n / max(n - 1, 1)), out=np.zeros_like(variance), where=varies)

    def products(values: np.ndarray, within: np.ndarray) -> np.ndarray:
        """Covariances of all standardised features with ``values`` of the groups, and ``within`` them for the numbers."""
        values = share * (values - share @ values)
        return scale * np.concatenate([values @ x + within, *(np.bincount(code, values) for code in codes)])

    def curvature(weights: np.ndarray) -> np.ndarray:
        first, *others = np.split(scale * weights, ends[:-1])
        return products(x @ first + sum(w[code] for w, code in zip(others, codes)), inner @ first) + coeff * weights

    first, *others = np.split(scale * solved(curvature, products(y, inner_label)), ends[:-1])
    intercept = mean[-1] - mean[:-1] @ first - sum(p @ w for p, w in zip(shares, others))
    tables = {name: pa.table({name: f.dictionary, f"{name}_weight": w}) for name, f, w in zip(names, found, others)}
    return RidgeModel(float(intercept), dict(zip(numbers, first.tolist())), tables)
