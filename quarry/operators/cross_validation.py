"""Cross-validation of penalised linear regression from one pass over the rows.

Squared error depends on the rows only through counts, means and covariances. These are computed once for
each fold. A training set's are merged from those of its folds, the model is fitted on them, and the
held-out fold's give its error, so no number of folds or penalties needs another pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.regression import PENALTIES, check_penalty


@dataclass(frozen=True)
class Moments:
    """Row count, means and population covariances of the features and, last, the label."""

    n: int
    means: np.ndarray
    covariance: np.ndarray


def fold_moments(rows: DataFrame, features: Sequence[str], label: str, fold: Column) -> dict[int, Moments]:
    """Moments of each fold that has rows. ``rows`` has no nulls in these columns."""
    columns = [*features, label]
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    means = [F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)]
    both = [F.covar_pop(columns[i], columns[j]).alias(f"c{i}_{j}") for i, j in pairs]
    out = {}
    for row in rows.groupBy(fold.alias("fold")).agg(F.count("*").alias("n"), *means, *both).collect():
        covariance = np.zeros((len(columns), len(columns)))
        for i, j in pairs:
            covariance[i, j] = covariance[j, i] = row[f"c{i}_{j}"]
        out[row["fold"]] = Moments(row["n"], np.array([row[f"m{i}"] for i in range(len(columns))]), covariance)
    return out


def merged(parts: Iterable[Moments]) -> Moments:
    """Moments of all rows of the (not empty) parts together."""
    parts = list(parts)
    n = sum(p.n for p in parts)
    means = sum(p.n * p.means for p in parts) / n
    return Moments(n, means, sum(p.n * (p.covariance + np.outer(p.means - means, p.means - means)) for p in parts) / n)


def _least_absolute(g: np.ndarray, b: np.ndarray, coeff: float) -> np.ndarray:
    """The ``w`` that minimises ``w'gw - 2w'b + coeff * sum |w|``.

    Weights are set to their best values in turn until they rest. The weights that aren't zero then
    solve a linear system, whose solution takes their place.
    """
    w, usable = np.zeros(len(b)), np.flatnonzero(np.diag(g) > 0)
    for _ in range(100_000):
        before = w.copy()
        for j in usable:
            pull = b[j] - g[j] @ w + g[j, j] * w[j]
            w[j] = np.sign(pull) * max(abs(pull) - coeff / 2, 0.0) / g[j, j]
        if np.abs(w - before).max(initial=0.0) <= 1e-13 * np.abs(w).max(initial=0.0):
            break
    active = np.flatnonzero(w)
    exact = np.linalg.lstsq(g[np.ix_(active, active)], b[active] - coeff / 2 * np.sign(w[active]), rcond=None)[0]
    if np.all(np.sign(exact) == np.sign(w[active])):
        w[active] = exact
    return w


def penalised_fit(rows: Moments, penalty: str, coeff: float) -> tuple[float, np.ndarray]:
    """Intercept and weights, for features as measured, that minimise ``mean(r^2) + coeff * penalty``.

    The penalty holds for weights of features standardised by their mean and sample deviation. A feature
    without deviation has weight 0, and the intercept is free.
    """
    check_penalty(penalty)
    deviation = np.sqrt(np.diag(rows.covariance)[:-1] * rows.n / max(rows.n - 1, 1))
    scale = np.divide(1.0, deviation, out=np.zeros_like(deviation), where=deviation > 0)
    g, b = rows.covariance[:-1, :-1] * np.outer(scale, scale), rows.covariance[:-1, -1] * scale
    if penalty == "l1":
        w = _least_absolute(g, b, coeff)
    else:
        w = np.linalg.lstsq(g + (coeff if penalty == "l2" else 0.0) * np.eye(len(b)), b, rcond=None)[0]
    w = w * scale
    return float(rows.means[-1] - w @ rows.means[:-1]), w


def held_out_error(rows: Moments, intercept: float, w: np.ndarray) -> tuple[float, float | None]:
    """Mean squared error on ``rows`` and its R^2, which a constant label doesn't have."""
    residual = np.r_[w, -1.0]
    mse = float((residual @ rows.means + intercept) ** 2 + max(residual @ rows.covariance @ residual, 0.0))
    variance = float(rows.covariance[-1, -1])
    return mse, 1 - mse / variance if variance > 0 else None


def cross_validate(rows: DataFrame, features: Sequence[str], label: str, fold: Column, coeff: float, penalties: Sequence[str] = PENALTIES) -> DataFrame:
    """``penalty``, ``fold``, ``test_rows``, ``mse`` and ``r2`` of each fold when the model is fitted on all others.

    A fold without any others has neither error.
    """
    folds, out = fold_moments(rows, features, label, fold), []
    for k, held_out in sorted(folds.items()):
        others = [m for other, m in folds.items() if other != k]
        training = merged(others) if others else None
        for penalty in penalties:
            error = held_out_error(held_out, *penalised_fit(training, penalty, coeff)) if training else (None, None)
            out.append((penalty, int(k), held_out.n, *error))
    return rows.sparkSession.createDataFrame(out, "penalty string, fold int, test_rows long, mse double, r2 double")
