"""Linear-regression losses, gradients and gradient-descent trainers.

Residuals are ``r = x.w - y`` with no intercept.  Losses: mean squared (``mse``)
and mean absolute (``mae``); penalties: ``l1`` (sum |w|, gradient sign(w)),
``l2`` (sum w^2, gradient 2w) and ``no_reg``.

Squared loss has a sufficient statistic: with ``G = X'X/n``, ``b = X'y/n`` and
``c = mean(y^2)``, the gradient is ``2(Gw - b)`` and the loss
``w'Gw - 2w'b + c``.  :func:`gram_stats` computes them in ONE distributed
aggregate, after which thousands of descent steps run on a d x d matrix on the
driver; no step rescans the data.  Column normalisation by Euclidean norms is
applied to the statistics (``s_j = sqrt(n G_jj)``).  Absolute loss has no such
summary, so :func:`descent_per_pass` runs one aggregate per step.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.vectors import dot

LOSSES = ("mse", "mae")
PENALTIES = ("l1", "l2", "no_reg")


def check_loss(loss: str) -> None:
    if loss not in LOSSES:
        raise ValueError(f"unknown loss {loss!r}; expected one of {', '.join(LOSSES)}")


def check_penalty(penalty: str) -> None:
    if penalty not in PENALTIES:
        raise ValueError(f"unknown penalty {penalty!r}; expected one of {', '.join(PENALTIES)}")


def penalty_value(penalty: str, w: np.ndarray) -> float:
    check_penalty(penalty)
    if penalty == "l1":
        return float(np.abs(w).sum())
    if penalty == "l2":
        return float((w * w).sum())
    return 0.0


def penalty_gradient(penalty: str, w: np.ndarray) -> np.ndarray:
    check_penalty(penalty)
    if penalty == "l1":
        return np.sign(w)
    if penalty == "l2":
        return 2.0 * w
    return np.zeros_like(w)


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with no NULL in ``cols`` (repeats kept)."""
    cond = None
    for c in cols:
        t = F.col(c).isNotNull()
        cond = t if cond is None else cond & t
    return df.where(cond) if cond is not None else df


def _check_weights(features: Sequence[str], weights: Sequence[float]) -> None:
    if len(weights) != len(features):
        raise ValueError(f"expected {len(features)} weights, got {len(weights)}")


def predict(df: DataFrame, features: Sequence[str], weights: Sequence[float], out: str = "prediction") -> DataFrame:
    """Append ``x.w`` (unrolled, literal weights)."""
    _check_weights(features, weights)
    return df.withColumn(out, dot(features, weights))


def residual(features: Sequence[str], weights: Sequence[float], label: str) -> Column:
    return dot(features, weights) - F.col(label)


def loss_at(df: DataFrame, features: Sequence[str], label: str, weights: Sequence[float]) -> DataFrame:
    """One row: ``n``, ``mse``, ``mae``, and per feature j ``g_mse_j = 2 mean(r x_j)``, ``g_mae_j = mean(sign(r) x_j)``.

    Everything comes from a single aggregate over the rows.
    """
    _check_weights(features, weights)
    r = residual(features, weights, label)
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(r * r).alias("mse"), F.avg(F.abs(r)).alias("mae")]
    for j, c in enumerate(features):
        aggs.append((F.avg(r * F.col(c)) * 2.0).alias(f"g_mse_{j}"))
        aggs.append(F.avg(F.signum(r) * F.col(c)).alias(f"g_mae_{j}"))
    return df.agg(*aggs)


def gradient_rows(stats: DataFrame, loss: str, width: int) -> DataFrame:
    """Per-position gradient rows ``(position, gradient)`` from :func:`loss_at`'s row."""
    check_loss(loss)
    items = [F.struct(F.lit(j).alias("position"), F.col(f"g_{loss}_{j}").alias("gradient")) for j in range(width)]
    return stats.select(F.explode(F.array(*items)).alias("g")).select("g.position", "g.gradient")


def objective_rows(stats: DataFrame, weights: Sequence[float], coeff: float,
                   losses: Sequence[str] = LOSSES, penalties: Sequence[str] = PENALTIES) -> DataFrame:
    """``(loss, penalty, position, objective, gradient)`` for every loss and penalty, from one stats row."""
    w = np.asarray(weights, dtype=float)
    items = []
    for loss in losses:
        check_loss(loss)
        for pen in penalties:
            pv = penalty_value(pen, w)
            pg = penalty_gradient(pen, w)
            for j in range(len(w)):
                items.append(
                    F.struct(
                        F.lit(loss).alias("loss"),
                        F.lit(pen).alias("penalty"),
                        F.lit(j).alias("position"),
                        (F.col(loss) + F.lit(coeff * pv)).alias("objective"),
                        (F.col(f"g_{loss}_{j}") + F.lit(float(coeff * pg[j]))).alias("gradient"),
                    )
                )
    return stats.select(F.explode(F.array(*items)).alias("o")).select("o.*")


def r2_at(df: DataFrame, label: str, prediction: Column | str) -> DataFrame:
    """One row ``(n, r2)``: ``1 - SSR/SST``; NULL when n = 0 or the label is constant."""
    p = F.col(prediction) if isinstance(prediction, str) else prediction
    e = F.col(label) - p
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        (F.lit(1.0) - F.try_divide(F.sum(e * e), F.count(F.lit(1)) * F.var_pop(label))).alias("r2"),
    )


# ------------------------------------------------------------------ sufficient statistics

@dataclass
class GramStats:
    """``G = X'X/n``, ``b = X'y/n``, ``c = mean(y^2)``, ``var_y`` (population), ``n``."""

    n: int
    G: np.ndarray
    b: np.ndarray
    c: float
    var_y: float

    def norms(self) -> np.ndarray:
        """Euclidean norm of every feature column over the rows."""
        return np.sqrt(np.maximum(self.n * np.diag(self.G), 0.0))

    def normalized(self, norms: np.ndarray | None = None) -> GramStats:
        """Statistics of the columns divided by ``norms`` (their own norms by default); zero norm gives zeros."""
        s = self.norms() if norms is None else np.asarray(norms, dtype=float)
        inv = np.divide(1.0, s, out=np.zeros_like(s), where=s != 0)
        return GramStats(self.n, self.G * np.outer(inv, inv), self.b * inv, self.c, self.var_y)

    def mse(self, w: np.ndarray) -> float:
        return max(float(w @ self.G @ w - 2.0 * w @ self.b + self.c), 0.0)

    def mse_gradient(self, w: np.ndarray) -> np.ndarray:
        return 2.0 * (self.G @ w - self.b)

    def r2(self, w: np.ndarray) -> float | None:
        if self.n == 0 or self.var_y == 0:
            return None
        return 1.0 - self.mse(w) / self.var_y


def gram_aggregates(x: Sequence[Column], y: Column) -> list[Column]:
    d = len(x)
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(y * y).alias("c"), F.var_pop(y).alias("var_y")]
    for i in range(d):
        aggs.append(F.avg(x[i] * y).alias(f"b{i}"))
        for j in range(i, d):
            aggs.append(F.avg(x[i] * x[j]).alias(f"g{i}_{j}"))
    return aggs


def gram_from_row(row, d: int) -> GramStats:
    n = int(row["n"])
    G = np.zeros((d, d))
    b = np.zeros(d)
    if n:
        for i in range(d):
            b[i] = row[f"b{i}"]
            for j in range(i, d):
                G[i, j] = G[j, i] = row[f"g{i}_{j}"]
    return GramStats(n, G, b, float(row["c"] or 0.0), float(row["var_y"] or 0.0))


def gram_stats(df: DataFrame, features: Sequence[str | Column], label: str | Column) -> GramStats:
    """All squared-loss statistics in one aggregate (d(d+1)/2 + d + 3 numbers to the driver)."""
    x = [F.col(c) if isinstance(c, str) else c for c in features]
    y = F.col(label) if isinstance(label, str) else label
    row = df.agg(*gram_aggregates(x, y)).first()
    return gram_from_row(row, len(x))


# ------------------------------------------------------------------ trainers

@dataclass
class Fit:
    weights: np.ndarray
    history: list[tuple[int, float, float | None]]


def clipped_descent(stats: GramStats, penalty: str = "no_reg", lr: float = 0.05, steps: int = 22000,
                    coeff: float = 0.05, start: float = 1.0, clip: bool = True,
                    history_every: int = 0) -> Fit:
    """Full-batch squared-loss descent on precomputed statistics.

    Each step: ``g = 2(Gw - b) + coeff * penalty'(w)``; with ``clip`` the
    gradient is rescaled to norm 1 when longer; ``w -= lr * g``.  With
    ``history_every = k``, every k-th step records the objective before the
    update and R^2 after it.
    """
    check_penalty(penalty)
    d = stats.G.shape[0]
    w = np.full(d, float(start))
    hist: list[tuple[int, float, float | None]] = []
    G, b = stats.G, stats.b
    for step in range(1, steps + 1):
        g = 2.0 * (G @ w - b)
        if penalty == "l1":
            g = g + coeff * np.sign(w)
        elif penalty == "l2":
            g = g + coeff * 2.0 * w
        if clip:
            norm = float(np.sqrt(g @ g))
            if norm > 1.0:
                g = g / norm
        record = history_every and step % history_every == 0
        if record:
            before = stats.mse(w) + coeff * penalty_value(penalty, w)
        w = w - lr * g
        if record:
            hist.append((step, before, stats.r2(w)))
    return Fit(w, hist)


def plain_descent(stats: GramStats, lr: float = 0.1, steps: int = 1000) -> np.ndarray:
    """Full-batch squared-loss descent from zeros, no penalty or clipping."""
    return clipped_descent(stats, "no_reg", lr=lr, steps=steps, coeff=0.0, start=0.0, clip=False).weights


def descent_per_pass(df: DataFrame, features: Sequence[str], label: str, loss: str = "mae",
                     penalty: str = "no_reg", lr: float = 0.05, steps: int = 22000, coeff: float = 0.05,
                     start: float = 1.0, clip: bool = True) -> np.ndarray:
    """Descent that needs a pass over the rows at every step (absolute loss).

    ``df`` should be cached by the caller; each step is one aggregate job that
    returns d numbers.
    """
    check_loss(loss)
    check_penalty(penalty)
    w = np.full(len(features), float(start))
    for _ in range(steps):
        row = loss_at(df, features, label, w.tolist()).first()
        g = np.array([row[f"g_{loss}_{j}"] or 0.0 for j in range(len(features))])
        g = g + coeff * penalty_gradient(penalty, w)
        if clip:
            norm = float(np.sqrt(g @ g))
            if norm > 1.0:
                g = g / norm
        w = w - lr * g
    return w


def descent_per_pass_multi(df: DataFrame, features: Sequence[str], label: str, penalties: Sequence[str],
                           loss: str = "mae", lr: float = 0.05, steps: int = 22000, coeff: float = 0.05,
                           start: float = 1.0, clip: bool = True) -> dict[str, np.ndarray]:
    """:func:`descent_per_pass` for several penalties at once: every step is ONE aggregate.

    The weight vectors of all penalties are literals of the same aggregate, so
    each step reads the rows once however many penalties are fitted.
    """
    check_loss(loss)
    for pen in penalties:
        check_penalty(pen)
    d = len(features)
    ws = {pen: np.full(d, float(start)) for pen in penalties}
    x = [F.col(c) for c in features]
    for _ in range(steps):
        aggs = []
        for k, pen in enumerate(penalties):
            r = dot(features, ws[pen].tolist()) - F.col(label)
            factor = F.signum(r) if loss == "mae" else r * 2.0
            aggs += [F.avg(factor * x[j]).alias(f"g{k}_{j}") for j in range(d)]
        row = df.agg(*aggs).first()
        for k, pen in enumerate(penalties):
            g = np.array([row[f"g{k}_{j}"] or 0.0 for j in range(d)])
            g = g + coeff * penalty_gradient(pen, ws[pen])
            if clip:
                norm = float(np.sqrt(g @ g))
                if norm > 1.0:
                    g = g / norm
            ws[pen] = ws[pen] - lr * g
    return ws


def scaled_columns(features: Sequence[str], norms: Sequence[float]) -> list[Column]:
    """Each feature divided by its norm (0.0 for a zero norm), keeping its name."""
    out = []
    for c, s in zip(features, norms):
        s = float(s)
        out.append((F.col(c) / F.lit(s) if s != 0 else F.lit(0.0)).alias(c))
    return out


def column_norms(df: DataFrame, features: Sequence[str]) -> np.ndarray:
    """Euclidean norm of every column, one aggregate."""
    row = df.agg(*[F.sqrt(F.sum(F.col(c) * F.col(c))).alias(c) for c in features]).first()
    return np.array([float(row[c] or 0.0) for c in features])
