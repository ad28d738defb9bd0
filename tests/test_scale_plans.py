"""Plan shapes that keep hot keys and large sides off a single task."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators.moments import count_mean_variance, partial_moments
from quarry.operators.tags import rank_within_tag, tag_pair_group_counts, top_tag_leaders
from quarry.operators.upsert import newest_per_key


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def skewed(spark):
    # one key ("hot") holds a third of all rows
    return spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 97).cast("string"))).alias("key"),
        (F.col("id") % 50).cast("int").alias("metric"),
        (F.col("id") * 1.5).alias("value"),
    )


def test_grouped_moments_combine_before_the_shuffle(spark, skewed):
    df = partial_moments(skewed, "value", "key")
    plan = _plan(df)
    assert plan.index("Exchange hashpartitioning(key") < plan.index("partial_var_pop")
    hot = df.where(F.col("key") == "hot").first()
    direct = count_mean_variance(skewed.where(F.col("key") == "hot"), "value").first()
    assert hot["n"] == 1000 and hot["variance"] == pytest.approx(direct["variance"])


def test_rank_sorts_distinct_values_not_rows(spark, skewed):
    rows = skewed.select(F.col("key").alias("tag"), "metric")
    plan = _plan(rank_within_tag(rows, "metric"))
    window_at = plan.index("Window [")
    # the window's input is the per-(tag, value) aggregate
    assert "HashAggregate(keys=[tag" in plan[window_at:]
    ranks = {(r["tag"], r["metric"]): r["rank"] for r in rank_within_tag(rows, "metric").collect()}
    assert ranks[("hot", 48)] == 1 + 20  # 20 hot rows have metric 49 (ids 147, 297, ...)


def test_leaders_broadcast_a_bounded_value_list(spark, skewed):
    rows = skewed.select(F.col("key").alias("tag"), F.col("key").alias("name"), "metric")
    plan = _plan(top_tag_leaders(rows, "metric", "name", k=10, limit=10))
    assert "TakeOrderedAndProject(limit=10" in plan
    assert "BroadcastExchange" in plan


def test_pair_counts_aggregate_before_joining(spark):
    rows = [(f"id{i % 4}", "c" if i % 2 else "", ["composer", "Classical"] if i % 4 else ["x"]) for i in range(40)]
    df = spark.createDataFrame(rows, "mdid string, country_mb string, tags_lastfm array<string>")
    out = tag_pair_group_counts(df, "mdid", "tags_lastfm", "composer", "Classical", "country_mb")
    plan = _plan(out)
    join_at = min(i for i in (plan.find("SortMergeJoin"), plan.find("BroadcastHashJoin")) if i >= 0)
    assert "HashAggregate(keys=[mdid" in plan[join_at:]
    got = {r["country_mb"]: r["country_count"] for r in out.collect()}
    # ids 1..3 carry both tags, each with 10 rows and 10 Classical occurrences;
    # ids 1 and 3 are all in country "c", id 2 all in ""
    assert got == {"c": 2 * 10 * 10, "": 10 * 10}


def test_newest_per_key_is_a_partial_aggregate(spark, skewed):
    df = skewed.withColumn("line_id", F.col("value").cast("long"))
    out = newest_per_key(df, "key", "line_id", ["key", "metric", "value"])
    assert "partial_max_by" in _plan(out)
    assert out.where(F.col("key") == "hot").first()["line_id"] == int(2997 * 1.5)
