"""Keeping the newest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def newest_per_key(df: DataFrame, key: str, order_col: str, columns: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row with the largest ``order_col``.

    ``max_by`` is an ordinary aggregate with a map-side partial step, so a key
    repeated in a third of the rows is reduced inside each task instead of
    being sorted in one.
    """
    payload = F.struct(*[F.col(c) for c in columns if c != key], F.col(order_col).alias("_order"))
    best = df.groupBy(key).agg(F.max_by(payload, F.col(order_col)).alias("_best"))
    return best.select(key, *[F.col(f"_best.{c}").alias(c) for c in columns if c != key],
                       F.col("_best._order").alias(order_col))
