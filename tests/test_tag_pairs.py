from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from duck_rows import assert_same_rows, duck_for
from quarry.operators.tag_pairs import pair_counts, row_tags, signature_tags, top_pairs, with_common_tags
from quarry.plans import artists as A


def _common_pairs(rows, k):
    counts = Counter()
    for (tags,) in rows:
        own = sorted({t.strip(" ") for t in tags or [] if t is not None})
        counts.update(combinations(own, 2))
    return [(a, b, n) for (a, b), n in sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:k]]


@pytest.mark.parametrize("probed", [2, 5, 64])
def test_top_pairs_equal_counting_all_pairs(spark, probed):
    rng = random.Random(1)
    tags = ["rock", " rock", "Rock", "", "pop ", "\tpop", "jazz", None, "日本"] + [f"t{i}" for i in range(60)]
    rows = [([rng.choice(tags[: rng.choice([6, 69])]) for _ in range(rng.randrange(9))],) for _ in range(300)]
    rows += [(None,), ([],), ([None],), (["solo", " solo "],)] + [(["tie b", "tie a"],)] * 3
    df = spark.createDataFrame(rows, "tags array<string>").repartition(5)
    assert [tuple(r) for r in top_pairs(df, "tags", 10, probed).collect()] == _common_pairs(rows, 10)


def test_fewer_pairs_than_asked_and_none(spark):
    df = spark.createDataFrame([(["a", "b"],), (["b", "a", "c"],)], "tags array<string>")
    assert [tuple(r) for r in top_pairs(df, "tags", 10).collect()] == [("a", "b", 2), ("a", "c", 1), ("b", "c", 1)]
    assert top_pairs(df.where("false"), "tags", 10).collect() == []


def test_rare_tags_leave_before_pairs_are_built(spark):
    rows = spark.createDataFrame([([f"rare{i}-{j}" for j in range(40)] + ["rock", "pop"],) for i in range(20)], "tags array<string>")
    common = spark.createDataFrame([("rock",), ("pop",)], "tag string")
    left = with_common_tags(row_tags(rows, "tags"), common)
    assert [tuple(r) for r in pair_counts(left).collect()] == [("pop", "rock", 20)]
    assert left.agg(F.max(F.size("tags"))).first()[0] == 2  # two of 42 tags reach the pairs


def test_signature_ties_are_exact(spark):
    # "x" and "y" exceed what is expected in "a" by exactly as much; "z" is as common as expected everywhere.
    rows = [("a", "y")] * 3 + [("a", "x")] * 3 + [("a", "z")] * 2 + [(None, "w")] * 6 + [(None, "z")] * 2 + [("", "z"), ("", None)]
    found = {(r["country"], r["position"]): (r["tag"], r["tag_count"]) for r in signature_tags(spark.createDataFrame(rows, "country string, tag string"), "country", 2).collect()}
    assert found == {("a", 1): ("x", 3), ("a", 2): ("y", 3), (None, 1): ("w", 6), ("", 1): ("z", 1)}


@pytest.mark.parametrize("query, sql", [(A.tag_cooccurrence_top_pairs, A.TAG_COOCCURRENCE_TOP_PAIRS_SQL), (A.country_signature_tags, A.COUNTRY_SIGNATURE_TAGS_SQL)])
def test_queries_equal_sql(spark, small_dir, odd_dir, query, sql):
    for tables in (small_dir, odd_dir):
        assert_same_rows(query(spark, tables), duck_for(tables), sql)


def test_approximate_tags_ignore_null_items(spark, tmp_path):
    rows = [(["a", None, None, None],)] * 50 + [(["b"],)] * 20
    spark.createDataFrame(rows, "tags_lastfm array<string>").write.parquet(f"{tmp_path}/artists.parquet")
    assert sorted(tuple(r) for r in A.approx_top_tags(spark, str(tmp_path)).collect()) == [("a", 50), ("b", 20)]
