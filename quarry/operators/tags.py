"""Tag analytics over an array column of an artist table.

A tag occurrence is one array item with leading and trailing U+0020 spaces
removed (tabs stay); case matters, repeated items and repeated rows each
count, and a NULL item gives a NULL tag.

Skew: tag popularity is Zipf-like, so one tag may hold a third of all
occurrences.  Counting is partial-then-final (hot tags are reduced map-side);
rankings work on per-(tag, value) counts instead of sorting a hot tag's rows
in one task; top-k lists have a fixed size bound and are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only."""
    return F.trim(c, F.lit(" "))


def has_tag(tags_col: str, value: str) -> Column:
    """True when some trimmed item equals ``value`` (lets a filter run before any explode)."""
    return F.exists(F.col(tags_col), lambda x: trim_spaces(x) == F.lit(value))


def count_tag(tags_col: str, value: str) -> Column:
    """Number of trimmed items equal to ``value`` in the row's array (0 for NULL arrays)."""
    return F.coalesce(F.size(F.filter(F.col(tags_col), lambda x: trim_spaces(x) == F.lit(value))), F.lit(0))


def explode_tags(df: DataFrame, tags_col: str = "tags_lastfm", keep: Sequence[str] = ()) -> DataFrame:
    """One row per array item: ``keep`` columns plus the trimmed ``tag``; NULL or [] arrays give no row."""
    items = df.select(*keep, F.explode(F.col(tags_col)).alias("_item"))
    return items.select(*keep, trim_spaces(F.col("_item")).alias("tag"))


def tag_counts(tag_rows: DataFrame, tag_col: str = "tag") -> DataFrame:
    """Occurrences per tag (a NULL tag is its own group)."""
    return tag_rows.groupBy(tag_col).agg(F.count(F.lit(1)).alias("tag_count"))


def top_tags(counts: DataFrame, k: int = 10, tag_col: str = "tag") -> DataFrame:
    """The k commonest non-NULL tags, count descending then tag ascending, with 1-based ``rank``.

    ``orderBy().limit()`` plans as a per-partition top-k merged on one task,
    which holds at most k rows per partition.
    """
    top = counts.where(F.col(tag_col).isNotNull()).orderBy(F.desc("tag_count"), F.asc(tag_col)).limit(k)
    order = Window.orderBy(F.desc("tag_count"), F.asc(tag_col))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), tag_col, "tag_count")


def rows_in_top_tags(tag_rows: DataFrame, top: DataFrame, tag_col: str = "tag") -> DataFrame:
    """Keep rows whose tag is in ``top`` (at most k rows, so broadcast)."""
    return tag_rows.join(F.broadcast(top.select(tag_col)), on=tag_col, how="left_semi").select(*tag_rows.columns)


#: Width of the value bins that split one group's distinct values across tasks.
RANK_BIN_WIDTH = 1024


def value_ranks(rows: DataFrame, group_col: str, metric: str, bin_width: int = RANK_BIN_WIDTH) -> DataFrame:
    """Rank of every distinct ``(group, metric)`` value: 1 + rows of the group with a strictly greater metric.

    NULL metrics rank after all numbers and tie with each other.  The rank is
    a suffix sum of per-value row counts, computed in two exact levels so no
    task holds a whole hot group: values fall into bins of ``bin_width``; one
    window sums whole bins above a value's bin (one row per bin), another sums
    the values above it inside its own bin (at most ``bin_width`` values per
    task).
    """
    per_value = rows.groupBy(group_col, metric).agg(F.count(F.lit(1)).alias("_rows")).withColumn(
        "_bin", F.floor(F.col(metric) / F.lit(bin_width))
    )
    above = Window.unboundedPreceding, -1
    bins = per_value.groupBy(group_col, "_bin").agg(F.sum("_rows").alias("_bin_rows"))
    bins = bins.select(
        group_col,
        "_bin",
        F.coalesce(
            F.sum("_bin_rows").over(
                Window.partitionBy(group_col).orderBy(F.desc_nulls_last("_bin")).rowsBetween(*above)
            ),
            F.lit(0),
        ).alias("_before_bin"),
    )
    within = per_value.select(
        group_col,
        metric,
        "_bin",
        F.coalesce(
            F.sum("_rows").over(
                Window.partitionBy(group_col, "_bin").orderBy(F.desc_nulls_last(metric)).rowsBetween(*above)
            ),
            F.lit(0),
        ).alias("_before_in_bin"),
    )
    keys = [within[group_col].eqNullSafe(bins[group_col]), within["_bin"].eqNullSafe(bins["_bin"])]
    return within.join(bins, on=keys, how="inner").select(
        within[group_col].alias(group_col),
        within[metric].alias(metric),
        (within["_before_in_bin"] + bins["_before_bin"] + 1).cast("bigint").alias("rank"),
    )


def rank_within_tag(tag_rows: DataFrame, metric: str, tag_col: str = "tag") -> DataFrame:
    """Every row with its rank by descending ``metric`` within its tag; ties share a rank and leave gaps."""
    ranks = value_ranks(tag_rows, tag_col, metric).select(
        F.col(tag_col).alias("_r_tag"), F.col(metric).alias("_r_metric"), "rank"
    )
    cond = [F.col(tag_col).eqNullSafe(F.col("_r_tag")), F.col(metric).eqNullSafe(F.col("_r_metric"))]
    return tag_rows.join(ranks, on=cond, how="inner").select(*tag_rows.columns, "rank")


def top_tag_leaders(tag_rows: DataFrame, metric: str, name_col: str, k: int = 10, limit: int = 10,
                    tag_col: str = "tag") -> DataFrame:
    """Rank rows of the k commonest tags by ``metric`` and keep the ``limit`` best-ranked rows.

    There is no ``rank = 1`` filter, so tied leaders of one tag may crowd out
    other tags.  A row of rank r is preceded by r - 1 better rows of its own
    tag, so only ranks up to ``limit`` can reach the output; Spark cuts each
    tag's rows to those before they are shuffled.
    """
    top = top_tags(tag_counts(tag_rows, tag_col), k, tag_col)
    kept = rows_in_top_tags(tag_rows, top, tag_col)
    by_metric = Window.partitionBy(tag_col).orderBy(F.desc_nulls_last(metric))
    ranked = kept.select(tag_col, name_col, metric, F.rank().over(by_metric).cast("bigint").alias("rank")).where(F.col("rank") <= limit)
    return ranked.orderBy(
        F.asc("rank"), F.desc_nulls_last(metric), F.asc(tag_col), F.asc_nulls_first(name_col)
    ).limit(limit)


def ids_with_tag(df: DataFrame, id_col: str, tags_col: str, value: str) -> DataFrame:
    """Distinct ids having a row with a trimmed tag equal to ``value``."""
    return df.where(has_tag(tags_col, value)).select(id_col).distinct()


def tag_pair_occurrences(df: DataFrame, id_col: str, tags_col: str, first: str, second: str) -> DataFrame:
    """Per id carrying ``first``: the number of ``second`` occurrences over all its rows (``matches``).

    Occurrences are pre-aggregated per id before the join, so repeated rows of
    one id are reduced map-side.
    """
    ids_a = ids_with_tag(df, id_col, tags_col, first)
    occ_b = (
        df.where(has_tag(tags_col, second))
        .groupBy(id_col)
        .agg(F.sum(count_tag(tags_col, second)).cast("bigint").alias("matches"))
    )
    return occ_b.join(ids_a, on=id_col, how="left_semi")


def tag_pair_group_counts(df: DataFrame, id_col: str, tags_col: str, first: str, second: str,
                          by: str, count_col: str = "country_count") -> DataFrame:
    """Per group value, the number of (``second`` occurrence, row of the same id) matches for ids carrying ``first``.

    Each row brings its id's occurrences of ``second``, which are counted per id
    before the join, so no row is repeated; groups are summed map-side.
    """
    occ = tag_pair_occurrences(df, id_col, tags_col, first, second)
    joined = df.select(id_col, by).join(occ, on=id_col, how="inner")
    return joined.groupBy(by).agg(F.sum("matches").cast("bigint").alias(count_col))


def tag_pair_matches(df: DataFrame, id_col: str, tags_col: str, first: str, second: str,
                     out_cols: Sequence[str]) -> DataFrame:
    """The matched rows themselves: every row of an id repeated once per ``second`` occurrence of the id."""
    occ = tag_pair_occurrences(df, id_col, tags_col, first, second)
    joined = df.select(id_col, *[c for c in out_cols if c != id_col]).join(occ, on=id_col, how="inner")
    return joined.select(
        id_col, *[c for c in out_cols if c != id_col], F.explode(F.array_repeat(F.lit(1), F.col("matches").cast("int"))).alias("_m")
    ).drop("_m")
