from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from duck_rows import assert_same_rows, duck_for
from quarry.operators.moments import (
    count_mean,
    count_mean_variance,
    merge_means,
    merge_moments,
    partial_moments,
    price_rejects,
    valid_prices,
    with_price_value,
)
from quarry.plans import listings as L
from quarry.sources.results import result_lines

# Prices that must be rejected: header text, signs, decimals, padding, currency,
# separators, full-width digits, a trailing newline, blanks and NULL.
REJECTED = ["price", "-5", "12.5", " 41", "41 ", "$71", "1,250", "１２", "41\n", "", None, "1e3"]
ACCEPTED = ["0", "007", "41", "1250", "99999999999999999999"]


def _prices(spark, values, chunks=None):
    rows = [(chunks[i] if chunks else "f", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "src_file string, price string")


def test_valid_and_rejected_prices_partition_rows(spark):
    df = _prices(spark, REJECTED + ACCEPTED)
    valid = valid_prices(df).collect()
    assert sorted(r["price"] for r in valid) == sorted(ACCEPTED)
    assert {r["price"]: r["price_value"] for r in valid}["007"] == 7.0
    rejected = price_rejects(df).collect()
    assert sorted(repr(r["price"]) for r in rejected) == sorted(repr(v) for v in REJECTED)


def test_empty_and_single_row_moments(spark):
    empty = valid_prices(_prices(spark, ["x"]))
    row = count_mean_variance(empty, "price_value").first()
    assert (row["n"], row["mean"], row["variance"]) == (0, None, None)
    one = valid_prices(_prices(spark, ["5"]))
    row = count_mean_variance(one, "price_value").first()
    assert (row["n"], row["mean"], row["variance"]) == (1, 5.0, 0.0)
    assert count_mean(empty, "price_value").first()["mean"] is None


def test_merged_moments_equal_direct_moments(spark):
    values = ["3", "9", "bad", "10", "0", "7", "-1", "100", "41", "2"]
    chunks = ["a", "a", "a", "b", "b", "c", "c", "c", "d", "d"]
    df = with_price_value(_prices(spark, values, chunks))
    # chunk "e" holds no valid price: a summary with n = 0
    df = df.unionByName(with_price_value(_prices(spark, ["zz"], ["e"])))
    parts = partial_moments(df, "price_value", "src_file")
    assert parts.where(F.col("src_file") == "e").first()["n"] == 0
    merged = merge_moments(parts).first()
    direct = count_mean_variance(df, "price_value").first()
    assert merged["n"] == direct["n"] == 8
    assert merged["mean"] == pytest.approx(direct["mean"], rel=1e-12)
    assert merged["variance"] == pytest.approx(direct["variance"], rel=1e-12)
    means = merge_means(parts).first()
    assert means["mean"] == pytest.approx(direct["mean"], rel=1e-12)


def test_merge_ignores_order_and_partitioning(spark):
    df = with_price_value(_prices(spark, [str(i * 7 % 13) for i in range(40)], [f"k{i % 5}" for i in range(40)]))
    a = merge_moments(partial_moments(df.repartition(7), "price_value", "src_file")).first()
    b = merge_moments(partial_moments(df.orderBy(F.desc("price")).coalesce(1), "price_value", "src_file")).first()
    assert a["n"] == b["n"]
    assert a["mean"] == pytest.approx(b["mean"], rel=1e-12)
    assert a["variance"] == pytest.approx(b["variance"], rel=1e-12)


@pytest.mark.parametrize("name", [
    "valid_listing_prices", "price_count_mean", "price_count_mean_variance", "price_moments_by_file",
    "merged_price_moments", "price_moments_by_district", "price_moments_by_host", "listing_reject_reasons",
    "price_moments_by_month", "listing_duplicate_records",
])
def test_listing_queries_match_sql(spark, odd_dir, name):
    sql = {
        "valid_listing_prices": L.VALID_PRICES_SQL,
        "price_count_mean": L.PRICE_COUNT_MEAN_SQL,
        "price_count_mean_variance": L.PRICE_COUNT_MEAN_VARIANCE_SQL,
        "price_moments_by_file": L.PRICE_MOMENTS_BY_FILE_SQL,
        "merged_price_moments": L.MERGED_PRICE_MOMENTS_SQL,
        "price_moments_by_district": L.PRICE_MOMENTS_BY_DISTRICT_SQL,
        "price_moments_by_host": L.PRICE_MOMENTS_BY_HOST_SQL,
        "listing_reject_reasons": L.LISTING_REJECT_REASONS_SQL,
        "price_moments_by_month": L.PRICE_MOMENTS_BY_MONTH_SQL,
        "listing_duplicate_records": L.LISTING_DUPLICATE_RECORDS_SQL,
    }[name]
    assert_same_rows(getattr(L, name)(spark, odd_dir), duck_for(odd_dir), sql)


def test_rejects_are_quarantined_and_complement_valid_rows(spark, odd_dir):
    rejects = L.listing_price_rejects(spark, odd_dir)
    assert_same_rows(rejects, duck_for(odd_dir), L.PRICE_REJECTS_SQL)
    total = L.listings(spark, odd_dir).count()
    assert rejects.count() + L.valid_listing_prices(spark, odd_dir).count() == total


def test_quantiles_are_actual_values_within_rank_tolerance(spark, odd_dir):
    values = sorted(r[0] for r in L.valid_listing_prices(spark, odd_dir).select("price_value").collect())
    n = len(values)
    got = {r["p"]: r["value"] for r in L.approx_price_quantiles(spark, odd_dir).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for p, v in got.items():
        assert v in values
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert min(abs(r - p * n) for r in ranks) <= 0.001 * n + 1


def test_review_month_groups_unusable_dates(spark):
    # review dates made up for the test: well-formed, malformed and out of span
    rows = [("2019-12-31",), ("31/12/2019",), ("2019/12/31",), ("2031-02-30",), ("1970-01-01",),
            (" 2019-01-01",), (None,), ("2015-01-01",)]
    df = spark.createDataFrame(rows, "last_review string")
    got = [r[0] for r in df.select(L.review_month()).collect()]
    assert got == ["2019-12", "invalid", "invalid", "invalid", "out_of_span", "invalid", "missing", "2015-01"]


def test_quantiles_of_no_valid_price_are_null(spark, tmp_path):
    df = spark.createDataFrame([("f", "1", "x")], "src_file string, id string, price string")
    df.write.parquet(str(tmp_path / "listings.parquet"))
    got = sorted((r["p"], r["value"]) for r in L.approx_price_quantiles(spark, str(tmp_path)).collect())
    assert got == [(0.5, None), (0.9, None), (0.99, None)]


def test_price_mean_job_writes_one_result_line(spark, odd_dir, tmp_path):
    exports = L.listings(spark, odd_dir).select(*L.LISTING_FIELDS, "src_file")
    out = str(tmp_path / "job")
    result = L.price_variance_job(exports, out, "src_file").first()
    direct = L.price_count_mean_variance(spark, odd_dir).first()
    assert result["n"] == direct["n"]
    assert result["variance"] == pytest.approx(direct["variance"], rel=1e-9)
    lines = result_lines(spark, out, "listing_price_variance").collect()
    assert len(lines) == 1 and lines[0][0].split("\t")[0] == str(direct["n"])


def test_upsert_replaces_file_summaries(spark, odd_dir, tmp_path):
    table = L.listings(spark, odd_dir)
    files = sorted(r[0] for r in table.select("src_file").distinct().collect())
    store = str(tmp_path / "store")
    for batch in [files[::-1], files[:1], files[:1], files]:
        L.upsert_file_summaries(table.where(F.col("src_file").isin(batch)), store)
    got = L.stored_totals(spark, store).first()
    direct = L.price_count_mean_variance(spark, odd_dir).first()
    assert got["n"] == direct["n"]
    assert got["mean"] == pytest.approx(direct["mean"], rel=1e-12)
    assert got["variance"] == pytest.approx(direct["variance"], rel=1e-9)
