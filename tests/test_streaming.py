from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.plans import listings as L
from quarry.sources.csv import write_quoted_csv
from quarry.streaming.price_moments import running_price_moments
from quarry.streaming.tag_counts import running_tag_counts


def test_price_stream_resumes_without_loss_or_double_counting(spark, odd_dir, tmp_path):
    table = L.listings(spark, odd_dir)
    files = sorted(r[0] for r in table.select("src_file").distinct().collect())
    root = str(tmp_path)
    waves = [files[:1], files[1:]]
    seen = []
    for i, wave in enumerate(waves):
        part = table.where(F.col("src_file").isin(wave)).select(*L.LISTING_FIELDS)
        write_quoted_csv(part.coalesce(1), f"{root}/in/w{i}")
        got = running_price_moments(spark, f"{root}/in/*/*.csv", f"{root}/ck", f"{root}/out").first()
        seen += wave
        direct = L.price_count_mean_variance(spark, odd_dir)
        expected = L.count_mean_variance(L.valid_prices(table.where(F.col("src_file").isin(seen))), "price_value").first()
        assert got["n"] == expected["n"]
        assert got["mean"] == pytest.approx(expected["mean"], rel=1e-12)
        assert got["variance"] == pytest.approx(expected["variance"], rel=1e-9)
    # a run with no new files changes nothing
    again = running_price_moments(spark, f"{root}/in/*/*.csv", f"{root}/ck", f"{root}/out").first()
    assert again["n"] == direct.first()["n"]


def test_tag_stream_counts_equal_batch_counts(spark, odd_dir, tmp_path):
    from quarry.operators.tags import explode_tags, tag_counts
    from quarry.sources.artist_lines import dump_lines, parse_export_lines

    dump = spark.read.parquet(f"{odd_dir}/artist_dump.parquet")
    names = sorted(r[0] for r in dump.select("file_name").distinct().collect())
    root = str(tmp_path)
    for i, wave in enumerate([names[:1], names[1:]]):
        dump.where(F.col("file_name").isin(wave)).coalesce(1).write.parquet(f"{root}/in/w{i}")
        got = running_tag_counts(spark, f"{root}/in/*/*.parquet", f"{root}/ck", f"{root}/out")
    batch = tag_counts(explode_tags(parse_export_lines(dump_lines(dump)), "tags_lastfm").where(F.col("tag").isNotNull()))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, batch.collect()))


def test_scoring_stream_scores_every_row_once_across_a_restart(spark, small_dir, tmp_path):
    from pyspark.ml import PipelineModel

    from quarry.plans import comments as C
    from quarry.streaming.comment_scoring import stream_scores

    table = C.user_comments(spark, small_dir)
    root = str(tmp_path)
    C.train_scoring_model(table, f"{root}/model")
    wave = F.pmod(F.hash("comment_id"), F.lit(2))
    first, second = table.where(wave == 0), table.where(wave == 1)
    first.write.parquet(f"{root}/in/w0")
    stream_scores(spark, f"{root}/model", f"{root}/in/*/*.parquet", f"{root}/ck", f"{root}/out")
    second.write.parquet(f"{root}/in/w1")
    out = stream_scores(spark, f"{root}/model", f"{root}/in/*/*.parquet", f"{root}/ck", f"{root}/out")
    again = stream_scores(spark, f"{root}/model", f"{root}/in/*/*.parquet", f"{root}/ck", f"{root}/out")
    batch = C.score_with_model(PipelineModel.load(f"{root}/model"), table)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, batch.collect()))
    assert again.count() == table.count()
