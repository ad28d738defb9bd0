"""Medians around map cells, from coordinates as text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hundredths(text: str) -> tuple[Column, Column]:
    """The decimal number in column ``text`` times 100, rounded down and rounded up, exact for any number of digits."""
    whole = F.regexp_extract(text, r"\A-?([0-9]+)", 1).try_cast("long")
    digits = F.regexp_extract(text, r"[.]([0-9]+)\z", 1)
    size = F.try_add(F.try_multiply(whole, F.lit(100)), F.rpad(F.substring(digits, 1, 2), 2, "0").cast("long"))
    more = F.substring(digits, 3, 1 << 30).rlike("[1-9]").cast("long")
    negative = F.col(text).startswith("-")
    return F.when(negative, -size - more).otherwise(size), F.when(negative, -size).otherwise(F.try_add(size, more))


def area_medians(rows: DataFrame, x: str, y: str, group: str, value: str) -> DataFrame:
    """Per occupied cell and group: its own ``listings``, ``area_listings`` and the exact median ``value`` of its area.

    The area is the cell and its eight neighbours. Equal values of a cell are counted before they are handed to
    the neighbours, so a crowded cell costs one row for each different value, not for each row.
    """
    cell = [x, y, group]
    counts = rows.groupBy(*cell, value).agg(F.count("*").alias("n"))
    steps = F.explode(F.array(*[F.struct(F.lit(i).alias("dx"), F.lit(j).alias("dy")) for i in (-1, 0, 1) for j in (-1, 0, 1)]))
    spread = counts.select("*", steps.alias("step"))
    own = F.when((F.col("step.dx") == 0) & (F.col("step.dy") == 0), F.col("n")).otherwise(0)
    spread = spread.select((F.col(x) + F.col("step.dx")).alias(x), (F.col(y) + F.col("step.dy")).alias(y), group, value, "n", own.alias("own"))
    values = spread.groupBy(*cell, value).agg(F.sum("n").alias("n"), F.sum("own").alias("own"))
    area = Window.partitionBy(*cell)
    upto = F.sum("n").over(area.orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    placed = values.select("*", upto.alias("upto"), F.sum("n").over(area).alias("all"))
    # The middle places, counted from 1, are the same place if the number of rows is odd.
    holds = lambda place: F.when((place <= F.col("upto")) & (place > F.col("upto") - F.col("n")), F.col(value)).otherwise(0.0)
    middle = holds(F.floor((F.col("all") + 1) / 2)) + holds(F.floor(F.col("all") / 2) + 1)
    found = placed.groupBy(*cell).agg(F.sum("own").alias("listings"), F.sum("n").alias("area_listings"), (F.sum(middle) / 2).alias("median_price"))
    return found.where("listings > 0")
