"""Count, mean and population variance, directly or as mergeable summaries.

A summary ``(n, mean, variance)`` of one chunk (an export file, a day, a host)
merges with others without revisiting rows:

    N = sum n,  M = sum n*mean / N,  V = sum n*(variance + (mean - M)^2) / N

Spark's own ``avg``/``var_pop`` aggregates merge per-task partial states the
same way, so every aggregation here is partial-then-final: a hot key (one host
holding a third of all rows) is reduced inside each map task before the
shuffle and never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.prices import is_valid_price, price_value


def with_price_value(df: DataFrame, price_col: str = "price", out: str = "price_value") -> DataFrame:
    """Append the price's numeric value (NULL unless the text is a plain integer)."""
    return df.withColumn(out, price_value(price_col))


def valid_prices(df: DataFrame, price_col: str = "price", out: str = "price_value") -> DataFrame:
    """Rows whose price is one or more ASCII digits only, with the value as a double."""
    return df.where(is_valid_price(price_col)).withColumn(out, F.col(price_col).try_cast("double"))


def price_rejects(df: DataFrame, price_col: str = "price") -> DataFrame:
    """Rows whose price is not a plain integer string (NULL included): the complement of :func:`valid_prices`."""
    return df.where(~is_valid_price(price_col))


def _moments(value: Column) -> list[Column]:
    return [
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        F.var_pop(value).alias("variance"),
    ]


def count_mean(df: DataFrame, value_col: str) -> DataFrame:
    """One row ``(n, mean)`` over the non-NULL values; mean is NULL when n = 0."""
    v = F.col(value_col)
    return df.agg(F.count(v).alias("n"), F.avg(v).alias("mean"))


def count_mean_variance(df: DataFrame, value_col: str) -> DataFrame:
    """One row ``(n, mean, variance)``; the variance divides by n (population form)."""
    return df.agg(*_moments(F.col(value_col)))


def partial_moments(df: DataFrame, value_col: str, by: str | list[str]) -> DataFrame:
    """One mergeable ``(n, mean, variance)`` summary per key.

    Rows whose value is NULL still create their key's group, so a chunk with no
    valid value gives ``n = 0`` with NULL mean and variance.
    """
    keys = [by] if isinstance(by, str) else list(by)
    return df.groupBy(*keys).agg(*_moments(F.col(value_col)))


def merge_means(partials: DataFrame, n_col: str = "n", mean_col: str = "mean") -> DataFrame:
    """Merge ``(n, mean)`` summaries: ``M = sum n*mean / sum n``; empty summaries add nothing."""
    p = partials.where(F.col(n_col) > 0)
    total = F.sum(F.col(n_col))
    return p.agg(
        F.coalesce(total, F.lit(0)).cast("bigint").alias("n"),
        F.try_divide(F.sum(F.col(n_col) * F.col(mean_col)), total).alias("mean"),
    )


def merge_moments(partials: DataFrame, n_col: str = "n", mean_col: str = "mean",
                  var_col: str = "variance") -> DataFrame:
    """Merge ``(n, mean, variance)`` summaries into one population variance.

    The grand mean is a scalar subquery over the summaries, evaluated once and
    inlined, so the merge is two small aggregates and no join.
    """
    p = partials.where(F.col(n_col) > 0)
    n, mean, var = F.col(n_col), F.col(mean_col), F.col(var_col)
    grand_mean = p.agg(F.try_divide(F.sum(n * mean), F.sum(n))).scalar()
    total = F.sum(n)
    return p.agg(
        F.coalesce(total, F.lit(0)).cast("bigint").alias("n"),
        F.try_divide(F.sum(n * mean), total).alias("mean"),
        F.try_divide(F.sum(n * (var + F.pow(mean - grand_mean, 2))), total).alias("variance"),
    )
