from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from duck_rows import assert_same_rows, duck_for
from quarry.operators.classify import LABELS, THRESHOLDS, threshold_curves
from quarry.plans import comments as C
from quarry.sources.csv import write_quoted_csv

LABEL_SCHEMA = ", ".join(f"{l} int" for l in LABELS)


def _comments(spark, rows):
    """Rows of id, text and toxic flag; the other labels are 0."""
    return spark.createDataFrame([(i, t, x, 0, 0, 0, 0, 0) for i, t, x in rows], f"comment_id string, comment_text string, {LABEL_SCHEMA}")


def test_length_bands_are_right_at_powers_of_two(spark, tmp_path):
    lengths = [0, *(n + d for n in (2, 4, 64, 1024, 4096) for d in (-1, 0, 1))]
    rows = [(f"id{i}", "Word, " * n if n else None, i % 2) for i, n in enumerate(lengths)] + [("blank", " 12 ?", 1)]
    _comments(spark, rows).write.parquet(f"{tmp_path}/user_comments.parquet")
    found = {r["min_words"]: r for r in C.comment_length_bands(spark, str(tmp_path)).where("label = 'toxic'").collect()}
    expected: dict[int, list] = {0: [1]}
    for i, n in enumerate(lengths):
        expected.setdefault(2 ** (n.bit_length() - 1) if n else 0, []).append(i % 2)
    assert {k: (r["rows"], r["positives"]) for k, r in found.items()} == {k: (len(v), sum(v)) for k, v in expected.items()}
    assert sum(r["words"] for r in found.values()) == sum(lengths)


def test_length_bands_equal_sql_and_add_up(spark, small_dir, odd_dir):
    for tables in (small_dir, odd_dir):
        bands = C.comment_length_bands(spark, tables)
        assert_same_rows(bands, duck_for(tables), C.COMMENT_LENGTH_BANDS_SQL)
        totals = {r["label"]: (r["rows"], r["positives"]) for r in C.comment_label_prevalence(spark, tables).collect()}
        summed = bands.groupBy("label").agg(F.sum("rows"), F.sum("positives")).collect()
        assert {r[0]: (r[1], r[2]) for r in summed} == totals


def test_threshold_curves_equal_direct_counts(spark):
    rng = np.random.default_rng(1)
    rows = [(int(rng.random() < p), float(p)) for p in rng.random(300)] + [(1, t / 100) for t in THRESHOLDS] + [(0, 0.0), (1, 1.0)]
    scored = spark.createDataFrame([(y, p, 0, 0.01) for y, p in rows], "a int, a_probability double, b int, b_probability double")
    found = {(r["label"], r["threshold_pct"]): r for r in threshold_curves(scored, ["a", "b"]).collect()}
    assert len(found) == 38
    for t in THRESHOLDS:
        predicted, hits = sum(p >= t / 100 for _, p in rows), sum(y for y, p in rows if p >= t / 100)
        positives = sum(y for y, _ in rows)
        assert tuple(found["a", t]) == ("a", t, positives, predicted, hits, hits / predicted, hits / positives)
        assert tuple(found["b", t]) == ("b", t, 0, 0, 0, None, None)
    assert {r["predicted"] for r in threshold_curves(scored.where("false"), ["a"]).collect()} == {0}


@pytest.mark.parametrize("files", [1, 20])
def test_csv_report_depends_on_records_alone(spark, tmp_path, files):
    rows = [(f"{i:x}-id", ['a "quoted", text\nwith, commas', None, "", " ", "1"][i % 5], i % 2) for i in range(100)]
    path = f"{tmp_path}/csv"
    write_quoted_csv(_comments(spark, rows).repartition(files), path, header=True)
    found = [tuple(r) for r in C.csv_column_report(spark, path).orderBy("position").collect()]
    assert found == [(0, "comment_id", "string", 100), (1, "comment_text", "string", 60)] + [(i + 2, l, "int", 100) for i, l in enumerate(LABELS)]


def test_word_vectors_do_not_depend_on_files_or_order(spark, tmp_path):
    words = ["alpha", "beta", "gamma", "delta", "omega", "sigma", "kappa"]
    rows = [(f"id{i}", " ".join(words[(i * j + j) % 7] for j in range(1, 9)), i % 2) for i in range(200)]
    found = []
    for name, files, order in (("one", 1, "comment_id"), ("many", 7, "comment_text")):
        _comments(spark, rows).repartition(files).sortWithinPartitions(order).write.parquet(f"{tmp_path}/{name}/user_comments.parquet")
        vectors = C.word2vec_document_vectors(spark, f"{tmp_path}/{name}").collect()
        found.append({r["comment_id"]: r["vector"] for r in vectors})
    assert found[0] == found[1] and any(any(v) for v in found[0].values())
