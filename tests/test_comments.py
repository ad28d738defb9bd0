from __future__ import annotations

import hashlib
import math
from collections import Counter

import pytest
from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.sql import functions as F

from duck_rows import assert_same_rows, duck_for
from quarry.operators import classify
from quarry.operators.classify import evaluate, hard_auc
from quarry.operators.text import with_clean_text, with_tokens, with_words
from quarry.plans import comments as C

LABEL_COLS = ", ".join(f"{l} int" for l in C.LABELS)

# Comment texts made up for the test, covering the cleaning rules.
TEXTS = [
    ("c1", "Don't STOP me now!!"),
    ("c2", "café naïve 123 ok"),
    ("c3", None),
    ("c4", "...!!!"),
    ("c5", "  tabs\tand\nnew\r\nlines  "),
    ("c6", "Привет мир it's fine 😀"),
    ("c7", ""),
]


def _comments(spark, rows):
    return spark.createDataFrame(rows, "comment_id string, comment_text string")


def test_clean_text_rules(spark):
    got = {r["comment_id"]: r["clean_text"] for r in with_clean_text(_comments(spark, TEXTS)).collect()}
    assert got == {
        "c1": "don't stop me now",
        "c2": "caf na ve ok",
        "c3": "",
        "c4": "",
        "c5": "tabs and new lines",
        "c6": "it's fine",
        "c7": "",
    }


def test_tokens_of_empty_text_is_one_empty_token(spark):
    got = {r["comment_id"]: r["tokens"] for r in with_tokens(_comments(spark, TEXTS)).collect()}
    assert got["c3"] == [""] and got["c4"] == [""]
    assert got["c1"] == ["don't", "stop", "me", "now"]


def test_stop_words_keep_order_repeats_and_empty_token(spark):
    rows = [("a", "The cat and THE cat, don't you"), ("b", None)]
    got = {r["comment_id"]: r["words"] for r in with_words(_comments(spark, rows)).collect()}
    stop = set(StopWordsRemover.loadDefaultStopWords("english"))
    assert len(stop) == 181 and "don't" in stop
    assert got["a"] == ["cat", "cat"]
    assert got["b"] == [""]


def _indexer(num_features):
    tf = HashingTF(numFeatures=num_features)
    seen = {}

    def index(word):
        if word not in seen:
            seen[word] = tf.indexOf(word)
        return seen[word]

    return index


def test_hashed_counts_match_hashing_tf(spark, small_dir):
    counts = C.hashed_term_counts(spark, small_dir, num_features=64).collect()
    words = {r["comment_id"]: r["words"] for r in with_words(C.distinct_comments(C.user_comments(spark, small_dir))).collect()}
    index = _indexer(64)
    expected = Counter()
    for cid, ws in words.items():
        for w in ws:
            expected[(cid, index(w))] += 1
    got = Counter({(r["comment_id"], r["bucket"]): r["count"] for r in counts})
    assert got == expected
    per_doc = Counter()
    for (cid, _), c in got.items():
        per_doc[cid] += c
    assert all(per_doc[cid] == len(ws) for cid, ws in words.items())


def test_split_rule_is_md5_of_seeded_id(spark, small_dir):
    rows = C.comment_train_eval_split(spark, small_dir).collect()
    for r in rows[:200]:
        u = int(hashlib.md5(f"42:{r['comment_id']}".encode()).hexdigest()[:8], 16) / 2**32
        assert r["split"] == ("train" if u < 0.8 else "eval")
    assert_same_rows(C.comment_train_eval_split(spark, small_dir), duck_for(small_dir), C.COMMENT_TRAIN_EVAL_SPLIT_SQL)


def test_tfidf_idf_uses_training_rows_only(spark, small_dir):
    out = C.tfidf_features(spark, small_dir, num_features=32).collect()
    docs = with_words(C.with_comment_split(C.user_comments(spark, small_dir))).collect()
    index = _indexer(32)
    train = [d for d in docs if d["split"] == "train"]
    m = len(train)
    df_b = Counter()
    for d in train:
        for b in {index(w) for w in d["words"]}:
            df_b[b] += 1
    words_of = {d["comment_id"]: d["words"] for d in docs}
    assert len(out) > 0
    for r in out:
        count = sum(1 for w in words_of[r["comment_id"]] if index(w) == r["bucket"])
        assert r["weight"] == pytest.approx(count * math.log((m + 1) / (df_b[r["bucket"]] + 1)), rel=1e-9)


@pytest.mark.parametrize("name,sql", [
    ("clean_comment_text", C.CLEAN_COMMENT_TEXT_SQL),
    ("tokenize_comments", C.TOKENIZE_COMMENTS_SQL),
    ("comment_label_prevalence", C.COMMENT_LABEL_PREVALENCE_SQL),
    ("roc_auc_per_label", C.ROC_AUC_PER_LABEL_SQL),
])
def test_comment_queries_match_sql(spark, odd_dir, name, sql):
    assert_same_rows(getattr(C, name)(spark, odd_dir), duck_for(odd_dir), sql)


def test_hard_auc_is_balanced_accuracy_and_null_for_one_class(spark):
    rows = [(1, 1), (1, 0), (0, 0), (0, 0), (0, 1)]
    df = spark.createDataFrame(rows, "y int, s int")
    got = df.agg(hard_auc("y", "s").alias("a")).first()["a"]
    assert got == pytest.approx((1 / 2 + 2 / 3) / 2)
    one = spark.createDataFrame([(0, 1), (0, 0)], "y int, s int")
    assert one.agg(hard_auc("y", "s").alias("a")).first()["a"] is None


def test_evaluate_reports_both_areas(spark):
    rows = [(1, 1.0, 0.9), (1, 0.0, 0.4), (0, 0.0, 0.3), (0, 1.0, 0.6), (0, 0.0, 0.1)]
    df = spark.createDataFrame(rows, "y int, y_prediction double, y_probability double")
    [(label, hard, soft)] = evaluate(df, ["y"])
    assert hard == pytest.approx((0.5 + 2 / 3) / 2)
    # pairs (pos, neg): 0.9 beats all 3; 0.4 beats 0.3 and 0.1 -> 5 of 6
    assert soft == pytest.approx(5 / 6)


def test_short_sweep_rows_in_unit_interval(spark, small_dir):
    comments = C.user_comments(spark, small_dir)
    out = C.tfidf_sweep(comments, sizes=[16]).collect()
    assert len(out) == len(C.LABELS)
    for r in out:
        for v in (r["auc_hard"], r["auc"]):
            assert v is None or 0.0 <= v <= 1.0


def test_word2vec_vocabulary_counts_training_words(spark, small_dir):
    vocab = {r["word"]: r["occurrences"] for r in C.word2vec_vocabulary(spark, small_dir).collect()}
    docs = with_words(C.with_comment_split(C.user_comments(spark, small_dir))).where(F.col("split") == "train").collect()
    counts = Counter(w for d in docs for w in d["words"])
    assert vocab == {w: c for w, c in counts.items() if c >= 5}


def test_pipeline_preparation_equals_column_preparation(spark):
    from pyspark.ml import Pipeline

    from quarry.operators.text import prep_stages

    df = _comments(spark, TEXTS + [("c8", "It's   the BEST, isn't it?")])
    model = Pipeline(stages=prep_stages("comment_text", "words")).fit(df)
    via_stages = {r["comment_id"]: r["words"] for r in model.transform(df).collect()}
    via_columns = {r["comment_id"]: r["words"] for r in with_words(df).collect()}
    assert via_stages == via_columns


def test_probability_of_one_half_predicts_one(spark):
    """A model without coefficients gives every row probability 0.5."""
    from pyspark.ml.linalg import Vectors

    from quarry.operators.classify import fit_per_label, predict_per_label

    rows = spark.createDataFrame([(Vectors.dense([0.0]), 0), (Vectors.dense([0.0]), 1)], ["features", "toxic"])
    scored = predict_per_label(fit_per_label(rows, ["toxic"]), rows).collect()
    assert [(r.toxic_probability, r.toxic_prediction) for r in scored] == [(0.5, 1.0)] * 2


def test_word_vector_partitions_depend_on_rows_alone(spark):
    rows = spark.range(25_000)
    assert C.word2vec_partitions(rows.repartition(2)) == C.word2vec_partitions(rows.repartition(9)) == 3


def test_fits_start_few_tasks_for_each_pass(spark, monkeypatch):
    """Rows may come in many small partitions, or in one large one."""
    seen = []

    def fit(train, labels):
        seen.append(train.rdd.getNumPartitions())
        return {}

    monkeypatch.setattr(classify, "fit_per_label", fit)
    monkeypatch.setattr(classify, "evaluate", lambda scored, labels: [("toxic", None, None)])
    rows = spark.range(400).selectExpr("array('a', 'b') as words", "int(id % 2) as toxic").repartition(40)
    classify.sweep(spark, rows, rows, ["toxic"], [4], C.tfidf_stages)
    assert seen == [1]
    cores = spark.sparkContext.defaultParallelism
    assert classify.evenly_spread(spark.range(0, 20_000, 1, 1)).rdd.getNumPartitions() == min(cores, 4)
    assert classify.fitting_partitions(spark, 500_000 * cores + 1) == cores + 1


def test_fits_of_few_features_run_at_once_and_share_the_cores(spark):
    rows = spark.createDataFrame([(["a", "b"],)], "words array<string>")
    counted = lambda size: C.hashed_counts(size).transform(rows)
    assert classify.fits_at_once(counted(64), C.LABELS, "tf") == len(C.LABELS)
    assert classify.fits_at_once(counted(262144), C.LABELS, "tf") == classify.PARALLEL_FITS
    cores = spark.sparkContext.defaultParallelism
    assert classify.fitting_partitions(spark, 400_000, len(C.LABELS)) == -(-cores // 3)
    assert classify.fitting_partitions(spark, 500_000 * cores + 1, len(C.LABELS)) == cores + 1
