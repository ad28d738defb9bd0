"""Commonest pairs of tags on one row, and tags that are typical of a group.

A row with many tags has very many pairs. But a pair can't be commoner than its rarer tag, so tags rarer
than the pairs already found leave before any pair is built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.tags import trim_spaces
from quarry.session import fresh_path, materialize

#: Commonest tags whose pairs give a first bound.
PROBED_TAGS = 64


def row_tags(df: DataFrame, tags_col: str) -> DataFrame:
    """The different trimmed tags of each row (``tags``) that has two or more; NULL items are ignored."""
    own = F.array_distinct(F.filter(F.transform(tags_col, trim_spaces), lambda tag: tag.isNotNull()))
    return df.select(own.alias("tags")).where(F.size("tags") > 1)


def pair_counts(rows: DataFrame) -> DataFrame:
    """``tag_a`` < ``tag_b`` and ``pair_count``, the rows whose ``tags`` hold both."""
    firsts = rows.select("tags", F.explode("tags").alias("tag_a"))
    pairs = firsts.select("tag_a", F.explode(F.filter("tags", lambda tag: tag > F.col("tag_a"))).alias("tag_b"))
    return pairs.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("pair_count"))


def with_common_tags(rows: DataFrame, common: DataFrame) -> DataFrame:
    """``rows`` with only the tags that are in ``common`` (``tag``), where two or more are left.

    The tags are looked up one by one and gathered again by row, so ``common`` may have any size.
    """
    single = rows.withColumn("row", F.monotonically_increasing_id()).select("row", F.explode("tags").alias("tag"))
    left = single.join(common.select("tag"), "tag", "left_semi").groupBy("row").agg(F.collect_list("tag").alias("tags"))
    return left.where(F.size("tags") > 1).select("tags")


def top_pairs(df: DataFrame, tags_col: str, k: int = 10, probed: int = PROBED_TAGS) -> DataFrame:
    """The ``k`` commonest pairs of different tags: ``tag_a``, ``tag_b``, ``pair_count``.

    Ties go to the smallest ``tag_a``, then the smallest ``tag_b``. Repeated rows each count.
    """
    rows = row_tags(df, tags_col)
    order = [F.desc("pair_count"), F.asc("tag_a"), F.asc("tag_b")]
    counts = rows.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("rows"))
    counts = materialize(counts, fresh_path(df.sparkSession, "tag-rows"))
    commonest = [r["tag"] for r in counts.orderBy(F.desc("rows"), "tag").limit(probed).collect()]
    among = rows.select(F.array_intersect("tags", F.lit(commonest).cast("array<string>")).alias("tags"))
    found = pair_counts(among).orderBy(*order).limit(k).collect()
    # The k-th pair of all is at least as common as the k-th of these.
    bound = found[-1]["pair_count"] if len(found) == k else 1
    return pair_counts(with_common_tags(rows, counts.where(F.col("rows") >= bound))).orderBy(*order).limit(k)


def signature_tags(tag_rows: DataFrame, group_col: str, k: int = 10) -> DataFrame:
    """Per group, the ``k`` tags that exceed most what the group's size and the tag's popularity explain.

    ``tag_rows`` holds one row per occurrence (``group_col``, ``tag``); NULL groups are one group. With a
    tag's count c in a group of n occurrences, and g of all T occurrences being this tag, the excess is
    c - n * g / T. It is compared as the whole number c * T - n * g, so ties are exact and go to the smallest
    tag. Returns ``group_col``, ``position``, ``tag``, ``tag_count`` and ``expected`` for positive excess.
    """
    spark = tag_rows.sparkSession
    counts = tag_rows.where(F.col("tag").isNotNull()).groupBy(group_col, "tag").agg(F.count(F.lit(1)).alias("tag_count"))
    counts = materialize(counts.withColumnRenamed(group_col, "_group"), fresh_path(spark, "group-tag-counts"))
    total = lambda *by: counts.groupBy(*by).agg(F.sum("tag_count").alias("total"))
    of_tag = total("tag").withColumnRenamed("total", "of_tag")
    of_group = total("_group").select(F.col("_group").alias("_of"), F.col("total").alias("of_group"))
    everything = total().first()["total"] or 0
    found = counts.join(of_tag, "tag").join(of_group, F.col("_group").eqNullSafe(F.col("_of")))
    whole = lambda c: c.cast("decimal(19, 0)")
    excess = whole(F.col("tag_count")) * whole(F.lit(everything)) - whole(F.col("of_group")) * whole(F.col("of_tag"))
    # Each task keeps only its own first k tags of a group before groups are brought together.
    position = F.row_number().over(Window.partitionBy("_group").orderBy(F.desc("excess"), F.asc("tag")))
    ranked = found.withColumn("excess", excess).where("excess > 0").withColumn("position", position).where(F.col("position") <= k)
    expected = F.col("of_group").cast("double") * F.col("of_tag") / F.lit(float(everything or 1))
    return ranked.select(F.col("_group").alias(group_col), "position", "tag", "tag_count", expected.alias("expected"))
