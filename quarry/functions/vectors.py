"""Arithmetic on narrow numeric columns.

Dot products and element-wise scaling are unrolled into plain column
arithmetic when the width is known, so they stay inside whole-stage codegen
(array lambdas such as ``zip_with`` are interpreted).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dot(cols: Sequence[str | Column], weights: Sequence[float]) -> Column:
    """``sum_j w_j * x_j`` over columns, with the weights as literals."""
    if len(cols) != len(weights):
        raise ValueError(f"expected {len(cols)} weights, got {len(weights)}")
    total = None
    for c, w in zip(cols, weights):
        term = as_col(c) * F.lit(float(w))
        total = term if total is None else total + term
    return total if total is not None else F.lit(0.0)


def array_items(arr: str | Column, width: int) -> list[Column]:
    """The first ``width`` items of an array column as separate columns."""
    a = as_col(arr)
    return [a.getItem(i) for i in range(width)]


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den``, or 0.0 when the denominator is zero (a constant or all-zero column)."""
    return F.when(den == F.lit(0.0), F.lit(0.0)).otherwise(num / den)
