from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quarry.plans import artists as A
from quarry.sources.artist_lines import ARTIST_COLUMNS
from quarry.sources.results import read_result, result_lines, save_result, superseded_versions


def test_a_saved_result_replaces_the_earlier_one(spark, tmp_path):
    root = str(tmp_path)
    rows = lambda *values: spark.createDataFrame([(v, None) for v in values], "value string, other array<int>")
    save_result(rows("neighbour"), root, "other")
    save_result(rows("b", "a", "c"), root, "name", [F.asc("value")])
    current = save_result(rows("x", "z", "", "y"), root, "name", [F.desc("value")])
    assert [r["value"] for r in current.collect()] == ["z", "y", "x", ""]
    assert [r["value"] for r in result_lines(spark, root, "name").collect()] == ["z\t\\N", "y\t\\N", "x\t\\N", "\t\\N"]
    assert [r["value"] for r in read_result(spark, root, "other").collect()] == ["neighbour"]
    assert len(superseded_versions(spark, root, "name")) == 1 and superseded_versions(spark, root, "other") == []


def test_a_failed_write_keeps_the_earlier_result(spark, tmp_path):
    root = str(tmp_path)
    save_result(spark.createDataFrame([(1,)], "value int"), root, "name")
    broken = spark.range(5).select(F.when(F.col("id") == 3, F.raise_error(F.lit("broken"))).otherwise(F.lit("x")).alias("value"))
    with pytest.raises(PySparkException):
        save_result(broken, root, "name")
    assert [r["value"] for r in read_result(spark, root, "name").collect()] == [1]
    save_result(spark.createDataFrame([(2,)], "value int"), root, "name")
    assert [r["value"] for r in read_result(spark, root, "name").collect()] == [2]


def test_reading_an_unknown_result_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="unknown"):
        read_result(spark, str(tmp_path), "unknown")


def test_refreshed_answers_are_those_over_all_rows(spark, tmp_path, small_dir):
    root = str(tmp_path)
    spark.sql(f"CREATE DATABASE refresh_test LOCATION '{root}/db'")
    A.artists(spark, small_dir).select(*ARTIST_COLUMNS).write.saveAsTable("refresh_test.artists")
    name = "new-id,New,New Artist,Nowhere,,,rock;new tag,2000000000,2000000001,false"
    lines = spark.createDataFrame([("header", True), (name, False), (name, False)], "line string, is_header boolean")
    found = A.refresh_answers(spark, lines, "refresh_test", "artists", f"{root}/results").collect()
    assert [(r["item"], r["value"]) for r in found if r["result"] == "most_scrobbled_artist"] == [("new-id", 2000000001)]
    leaders = [(r["item"], r["value"]) for r in found if r["result"] == "top_tag_listener_leaders"]
    assert len(leaders) == 10 and leaders[:2] == [("New Artist", 2000000000)] * 2
    for query in A.ANSWERS:
        before = read_result(spark, f"{root}/results", query).collect()
        assert A.save_answer(spark.table("refresh_test.artists"), query, f"{root}/results").collect() == before
        assert len(superseded_versions(spark, f"{root}/results", query)) == 2
