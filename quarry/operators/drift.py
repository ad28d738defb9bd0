"""How differently a value is distributed in one group than in all others.

The measure is the largest gap between two cumulative shares: that of the group's rows up to a value and
that of all other rows. Between two of the group's own values only the others' share grows, so the gap is
largest at an own value or at the last value before one. Nothing else is looked at, however many values
the other groups have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import fresh_path, materialize

#: Width of the value ranges that are summed in one task each.
BIN_WIDTH = 1024.0


def running_counts(counts: DataFrame, by: list[str], value: str = "value", n: str = "n", width: float = BIN_WIDTH) -> DataFrame:
    """``counts`` (one row per group and value) with ``upto``, the rows of the group with this value or a smaller one,
    and ``before``, the group's next smaller value.

    Ranges of values are summed first and then added to the sums within each range, so no task gets a whole group.
    """
    binned = counts.withColumn("_bin", F.floor(F.col(value) / width))
    earlier = Window.partitionBy(*by).orderBy("_bin")
    bins = binned.groupBy(*by, "_bin").agg(F.sum(n).alias("_n"), F.max(value).alias("_last"))
    below = F.coalesce(F.sum("_n").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    bins = bins.select(*by, "_bin", below.alias("_below"), F.lag("_last").over(earlier).alias("_last"))
    inside = Window.partitionBy(*by, "_bin").orderBy(value)
    own = binned.withColumn("_own", F.sum(n).over(inside)).withColumn("_previous", F.lag(value).over(inside))
    found = own.join(bins, [*by, "_bin"])
    return found.select(*counts.columns, (F.col("_own") + F.col("_below")).alias("upto"), F.coalesce("_previous", "_last").alias("before"))


def distribution_gaps(rows: DataFrame, group: str, value: str) -> DataFrame:
    """``group``, ``n`` (its values that aren't NULL), ``gap`` and ``at_value``, the smallest value where the gap is reached.

    ``group`` is never NULL. Shares are compared as whole numbers, so ties are exact. The gap is NULL for a
    group without values or without others.
    """
    spark = rows.sparkSession
    groups = rows.groupBy(F.col(group).alias("_group")).agg(F.count(value).alias("n"))
    counts = rows.where(F.col(value).isNotNull()).groupBy(F.col(group).alias("_group"), F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    counts = materialize(counts, fresh_path(spark, "value-counts"))
    everything = counts.agg(F.sum("n")).first()[0] or 0

    overall = counts.groupBy("value").agg(F.sum("n").alias("n")).withColumn("_all", F.lit(0))
    overall = running_counts(overall, ["_all"]).select("value", F.col("upto").alias("all_upto"), (F.col("upto") - F.col("n")).alias("all_below"), F.col("before").alias("all_before"))
    own = running_counts(counts, ["_group"]).select("_group", "value", "upto", (F.col("upto") - F.col("n")).alias("below"))
    sizes = groups.select("_group", F.col("n").alias("size")).where(F.col("size").between(1, everything - 1))
    both = own.join(overall, "value").join(sizes, "_group")

    places = F.array(
        F.struct(F.col("value").alias("at"), F.col("upto").alias("own"), F.col("all_upto").alias("all")),
        F.struct(F.col("all_before").alias("at"), F.col("below").alias("own"), F.col("all_below").alias("all")),
    )
    whole = lambda c: c.cast("decimal(19, 0)")
    size, others = F.col("size"), F.lit(everything) - F.col("size")
    apart = F.abs(whole(F.col("own")) * whole(others) - whole(F.col("all") - F.col("own")) * whole(size))
    found = both.select("_group", "size", F.inline(places)).where(F.col("at").isNotNull()).withColumn("apart", apart)
    widest = found.groupBy("_group", "size").agg(F.max(F.struct("apart", (-F.col("at")).alias("less"))).alias("widest"))
    gap = F.col("widest.apart").cast("double") / (size.cast("double") * others)
    gaps = widest.select("_group", gap.alias("gap"), (-F.col("widest.less")).alias("at_value"))
    return groups.join(gaps, "_group", "left").select(F.col("_group").alias(group), "n", "gap", "at_value")
