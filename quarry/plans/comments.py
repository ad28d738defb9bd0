"""Labelled comment text: preparation, features and per-label classifiers.

Comments carry six binary labels.  Text is cleaned to lower-case letters and
apostrophes, split into tokens and stripped of English stop words.  Rows that
share a comment id are identical copies; features of a comment are computed
once, while training statistics count every copy.

The train/eval split is a keyed MD5 draw on the comment id (seed 42, 80%
train), so it is reproducible, partition-independent, and puts all copies of
a comment on the same side.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.draws import seeded_unit, split_label
from quarry.functions.text import clean_text
from quarry.operators.classify import (
    LABELS,
    PREDICT_AT,
    cache_for_fitting,
    evenly_spread,
    fit_per_label,
    hard_auc,
    long_predictions,
    predict_per_label,
    sweep,
    threshold_curves,
)
from quarry.operators.held_out import contradicted_labels, select_penalties
from quarry.operators.label_words import label_words
from quarry.operators.text import (
    bucket_rows,
    hashed_counts,
    prep_stages,
    with_clean_text,
    with_tokens,
    with_words,
    word2vec,
    word_counts,
)
from quarry.session import fresh_path, materialize
from quarry.sources.csv import read_quoted_csv
from quarry.sources.tables import read_table

SPLIT_SEED = 42
TRAIN_FRACTION = 0.8
DEFAULT_BUCKETS = 1024
#: Feature sizes of the sweeps: hashed buckets and word-vector sizes.
TFIDF_SIZES = [4, 64, 1024, 16384, 262144]
WORD2VEC_SIZES = [10, 20, 30, 40, 50]
DOC_VECTOR_SIZE = 10
#: Training rows in a partition of the word vectors' fit.
WORD2VEC_PARTITION_ROWS = 10_000
#: Equal parts of the range of the split's draw that serve as folds; the last one is the evaluation split.
FOLDS = 5
#: Penalty on squared weights of the classifiers that audit labels.
AUDIT_PENALTY = 0.005
COMMENT_SCHEMA = (
    "comment_id string, comment_text string, "
    + ", ".join(f"{l} int" for l in LABELS)
)


def user_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_comments")


def with_comment_split(df: DataFrame) -> DataFrame:
    return df.withColumn("split", split_label(SPLIT_SEED, F.col("comment_id"), TRAIN_FRACTION, "train", "eval"))


def distinct_comments(df: DataFrame) -> DataFrame:
    """One row per comment with its number of copies.

    Copies are identical rows, so grouping on (id, text) gives one row per id;
    it is a hash aggregate (text as a key, a count as the buffer) reduced
    map-side, so a comment repeated in a third of the rows costs one row per task.
    """
    return df.groupBy("comment_id", "comment_text").agg(F.count(F.lit(1)).alias("copies"))


# ------------------------------------------------------------------ preparation

def clean_comment_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_clean_text(user_comments(spark, tables_dir)).select("comment_id", "clean_text")


def tokenize_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_tokens(user_comments(spark, tables_dir)).select("comment_id", "tokens")


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_words(user_comments(spark, tables_dir)).select("comment_id", "words")


def comment_train_eval_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_comment_split(user_comments(spark, tables_dir)).select("comment_id", "split")


def comment_label_prevalence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, positives and positive rate per label, from one aggregate."""
    df = user_comments(spark, tables_dir)
    aggs = [F.count(F.lit(1)).alias("rows")] + [F.sum(F.col(l)).alias(l) for l in LABELS]
    stats = df.agg(*aggs)
    items = [
        F.struct(F.lit(l).alias("label"), F.col("rows").alias("rows"),
                 F.coalesce(F.col(l), F.lit(0)).cast("bigint").alias("positives"),
                 F.try_divide(F.col(l).cast("double"), F.col("rows")).alias("rate"))
        for l in LABELS
    ]
    return stats.select(F.explode(F.array(*items)).alias("s")).select("s.*")


def comment_length_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label prevalence by length in words; bands double in width and are named by their smallest length."""
    text = clean_text("comment_text")
    words = F.when(text == "", 0).otherwise(F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) + 1).cast("long")
    df = user_comments(spark, tables_dir).select(words.alias("words"), *LABELS)
    # A length's binary digits give its band without rounding.
    band = F.when(F.col("words") == 0, F.lit(0)).otherwise(F.expr("shiftleft(1L, length(bin(words)) - 1)")).cast("long")
    positives = [F.sum(l).cast("long").alias(l) for l in LABELS]
    stats = df.groupBy(band.alias("min_words")).agg(F.count(F.lit(1)).alias("rows"), F.sum("words").alias("words"), *positives)
    labels = F.explode(F.array(*[F.struct(F.lit(l).alias("label"), F.col(l).alias("positives")) for l in LABELS]))
    found = stats.select("min_words", labels.alias("l"), "rows", "words")
    return found.select("min_words", "l.label", "rows", "words", "l.positives", (F.col("l.positives") / F.col("rows")).alias("rate"))


def toxic_label_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty words of each label that set its comments apart most."""
    return label_words(with_words(user_comments(spark, tables_dir)), "words", LABELS)


def roc_auc_per_label(spark: SparkSession, tables_dir: str, score: str = "toxic") -> DataFrame:
    """ROC area of each finer label when comments are scored by the 0/1 toxic flag."""
    df = user_comments(spark, tables_dir)
    labels = [l for l in LABELS if l != score]
    stats = df.agg(*[hard_auc(l, score).alias(l) for l in labels])
    items = [F.struct(F.lit(l).alias("label"), F.col(l).alias("auc")) for l in labels]
    return stats.select(F.explode(F.array(*items)).alias("a")).select("a.*")


# ------------------------------------------------------------------ hashed features

def hashed_term_counts(spark: SparkSession, tables_dir: str, num_features: int = DEFAULT_BUCKETS) -> DataFrame:
    docs = with_words(distinct_comments(user_comments(spark, tables_dir)))
    return bucket_rows(hashed_counts(num_features).transform(docs), ["comment_id"], "tf", "count")


def tfidf_features(spark: SparkSession, tables_dir: str, num_features: int = DEFAULT_BUCKETS) -> DataFrame:
    """TF-IDF per comment and bucket; document frequencies come from training rows only, copies included."""
    comments = with_comment_split(user_comments(spark, tables_dir))
    model = Pipeline(stages=tfidf_stages(num_features)).fit(with_words(comments.where(F.col("split") == "train")))
    docs = with_words(with_comment_split(distinct_comments(comments)))
    return bucket_rows(model.transform(docs), ["comment_id", "split"], "features", "weight")


def word2vec_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words seen at least five times in the training rows (what the word-vector model learns)."""
    train = with_comment_split(user_comments(spark, tables_dir)).where(F.col("split") == "train")
    return word_counts(with_words(train)).where(F.col("occurrences") >= 5)


def word2vec_document_vectors(spark: SparkSession, tables_dir: str, size: int = DOC_VECTOR_SIZE) -> DataFrame:
    """Word vectors learned on training rows, averaged per comment (unknown words count in the divisor)."""
    rows = with_words(with_comment_split(user_comments(spark, tables_dir)))
    train = rows.where(F.col("split") == "train")
    partitions = word2vec_partitions(train)
    model = word2vec(size, num_partitions=partitions).fit(in_fixed_order(train, partitions))
    return model.transform(rows).select("comment_id", "split", vector_to_array("features").alias("vector"))


# ------------------------------------------------------------------ classifiers

def tfidf_stages(num_features: int) -> list:
    return [hashed_counts(num_features), IDF(inputCol="tf", outputCol="features")]


def word2vec_partitions(rows: DataFrame) -> int:
    """Training partitions of the word vectors; they depend on the number of rows alone."""
    return max(1, -(-rows.count() // WORD2VEC_PARTITION_ROWS))


def in_fixed_order(rows: DataFrame, partitions: int) -> DataFrame:
    """``rows`` dealt out and ordered by a hash of their words, so that word vectors don't depend on files or cores.

    Learning takes the rows one after another and breaks ties between words by where they were counted.
    """
    order = F.xxhash64("words")
    return rows.repartition(partitions, order).sortWithinPartitions(order, "words")


def prepared_splits(comments: DataFrame) -> tuple[DataFrame, DataFrame]:
    rows = with_words(with_comment_split(evenly_spread(comments))).select("comment_id", "split", "words", *LABELS)
    return rows.where(F.col("split") == "train"), rows.where(F.col("split") == "eval")


def tfidf_sweep(comments: DataFrame, sizes=TFIDF_SIZES) -> DataFrame:
    train, evaluation = prepared_splits(comments)
    return sweep(comments.sparkSession, train, evaluation, LABELS, sizes, tfidf_stages)


def word2vec_sweep(comments: DataFrame, sizes=WORD2VEC_SIZES) -> DataFrame:
    train, evaluation = prepared_splits(comments)
    partitions = word2vec_partitions(train)
    return sweep(comments.sparkSession, in_fixed_order(train, partitions), evaluation, LABELS, sizes, lambda size: [word2vec(size, num_partitions=partitions)])


def read_comment_csv(spark: SparkSession, path: str) -> DataFrame:
    """Comments from multi-line quoted CSV files with a header, under a fixed schema."""
    return read_quoted_csv(spark, path, COMMENT_SCHEMA, header=True)


def csv_column_report(spark: SparkSession, path: str) -> DataFrame:
    """``position``, ``column_name``, ``data_type`` and ``filled`` values of each column of quoted CSV files with a header.

    Types are inferred from all records; one further pass counts the values of all columns that are neither
    NULL nor empty.
    """
    df = read_quoted_csv(spark, path, header=True)
    named = df.toDF(*[f"c{i}" for i in range(len(df.columns))])  # names in a file may hold dots or repeat
    filled = named.agg(*[F.count_if(F.col(c).cast("string") != "").alias(c) for c in named.columns])
    found = [F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"c{i}").alias("filled"))
             for i, f in enumerate(df.schema)]
    return filled.select(F.inline(F.array(*found)))


def tfidf_sweep_job(spark: SparkSession, csv_path: str, out_path: str, sizes=TFIDF_SIZES) -> DataFrame:
    """Read comment CSV, prepare words, split, report held-out AUC per label and bucket count."""
    result = tfidf_sweep(read_comment_csv(spark, csv_path), sizes)
    return materialize(result, out_path)


def toxic_word2vec_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = word2vec_sweep(user_comments(spark, tables_dir))
    return materialize(result, fresh_path(spark, "word2vec-sweep"))


def toxic_featurizer_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both extractors per label at equal sizes (10 to 50) and on each one's own size grid."""
    comments = user_comments(spark, tables_dir)
    sizes = sorted(set(TFIDF_SIZES) | set(WORD2VEC_SIZES))
    # the two sweeps are independent: run them side by side
    jobs = [lambda: word2vec_sweep(comments), lambda: tfidf_sweep(comments, sizes)]
    with ThreadPoolExecutor(max_workers=2) as pool:
        w2v, tfidf = pool.map(lambda job: job(), jobs)
    table = (
        w2v.withColumn("extractor", F.lit("word2vec"))
        .unionByName(tfidf.withColumn("extractor", F.lit("tfidf")))
        .select("extractor", "size", "label", "auc_hard", "auc")
    )
    return materialize(table, fresh_path(spark, "featurizer-comparison"))


def tfidf_train_eval(spark: SparkSession, tables_dir: str, num_features: int = DEFAULT_BUCKETS):
    train, evaluation = prepared_splits(user_comments(spark, tables_dir))
    model = Pipeline(stages=tfidf_stages(num_features)).fit(train)
    return model.transform(train), model.transform(evaluation)


def multilabel_logistic_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One classifier per label on TF-IDF features of the training rows: intercept and coefficients."""
    train_f, _ = tfidf_train_eval(spark, tables_dir)
    train_f = cache_for_fitting(train_f.select("features", *LABELS))
    try:
        models = fit_per_label(train_f, LABELS)
    finally:
        train_f.unpersist()
    rows = [
        (l, float(m.intercept), m.coefficients.toArray().tolist(), int(m.summary.totalIterations))
        for l, m in models.items()
    ]
    return spark.createDataFrame(rows, "label string, intercept double, coefficients array<double>, iterations int")


def multilabel_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluation comments scored by every label's classifier: probability of 1 and the 0/1 prediction."""
    train_f, eval_f = tfidf_train_eval(spark, tables_dir)
    train_f = cache_for_fitting(train_f.select("features", *LABELS))
    try:
        models = fit_per_label(train_f, LABELS)
    finally:
        train_f.unpersist()
    return long_predictions(predict_per_label(models, eval_f), LABELS, "comment_id")


def toxic_threshold_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out precision and recall of every label's classifier over decision thresholds, written as a table."""
    train, evaluation = (cache_for_fitting(rows.select("features", *LABELS)) for rows in tfidf_train_eval(spark, tables_dir))
    try:
        curves = threshold_curves(predict_per_label(fit_per_label(train, LABELS), evaluation), LABELS)
        return materialize(curves, fresh_path(spark, "threshold-curves"))
    finally:
        train.unpersist()
        evaluation.unpersist()


def folded_term_counts(comments: DataFrame, num_features: int = DEFAULT_BUCKETS) -> DataFrame:
    """Comments with hashed term counts ``tf`` and a ``fold`` from 0 to 4; all copies of a comment share a fold."""
    fold = F.floor(seeded_unit(SPLIT_SEED, F.col("comment_id")) * FOLDS).cast("int")
    counts = hashed_counts(num_features).transform(with_words(evenly_spread(comments)))
    return counts.select("comment_id", "comment_text", fold.alias("fold"), "tf", *LABELS)


def toxic_model_selection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Choose each label's penalty by cross-validation on the training split, refit, and write the held-out areas."""
    rows = cache_for_fitting(folded_term_counts(user_comments(spark, tables_dir)).drop("comment_text"))
    try:
        last = F.col("fold") == FOLDS - 1
        report = select_penalties(rows.where(~last), rows.where(last), LABELS, FOLDS - 1)
        return materialize(report, fresh_path(spark, "penalty-selection"))
    finally:
        rows.unpersist()


def comment_relabel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments whose labels contradict classifiers that never saw them, written with the largest doubt first."""
    rows = cache_for_fitting(folded_term_counts(user_comments(spark, tables_dir)))
    try:
        found = contradicted_labels(rows, LABELS, FOLDS, AUDIT_PENALTY, ["comment_id", "comment_text"])
    finally:
        rows.unpersist()
    found = found.select("comment_id", "label", "comment_text", "given", "doubt")
    return materialize(found.orderBy(F.desc("doubt"), "comment_id", "label"), fresh_path(spark, "doubtful-labels"))


def featurizing_pipeline(num_features: int = DEFAULT_BUCKETS) -> Pipeline:
    """Text preparation and TF-IDF as one pipeline."""
    return Pipeline(stages=prep_stages("comment_text", "words") + tfidf_stages(num_features))


def train_scoring_model(comments: DataFrame, path: str, num_features: int = DEFAULT_BUCKETS) -> PipelineModel:
    """Fit text preparation, TF-IDF and one classifier per label on the training split; save one model.

    The featurised training set is cached once and the per-label classifiers
    are fitted concurrently; the saved ``PipelineModel`` chains all stages, so
    it scores raw comment rows, in batches or streams.
    """
    train = with_comment_split(evenly_spread(comments)).where(F.col("split") == "train")
    featurizer = featurizing_pipeline(num_features).fit(train)
    featurized = cache_for_fitting(featurizer.transform(train).select("features", *LABELS))
    try:
        models = fit_per_label(featurized, LABELS)
    finally:
        featurized.unpersist()
    model = PipelineModel(stages=list(featurizer.stages) + [models[l] for l in LABELS])
    model.save(path)
    return model


def score_with_model(model: PipelineModel, comments: DataFrame) -> DataFrame:
    """``comment_id`` plus ``<label>_probability`` and ``<label>_prediction`` for every label (batch or stream)."""
    scored = model.transform(comments)
    cols = [F.col("comment_id")]
    for l in LABELS:
        probability = vector_to_array(F.col(f"{l}_probability_vec"))[1]
        cols += [probability.alias(f"{l}_probability"), (probability >= PREDICT_AT).cast("int").alias(f"{l}_prediction")]
    return scored.select(*cols)


def comment_scoring_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save the per-label classifiers, reload them and score every comment."""
    comments = user_comments(spark, tables_dir)
    out = fresh_path(spark, "comment-scoring")
    train_scoring_model(comments, f"{out}/model")
    scored = score_with_model(PipelineModel.load(f"{out}/model"), comments)
    return materialize(scored, f"{out}/scores")


# ------------------------------------------------------------------ equivalent SQL

_CLEAN = "trim(regexp_replace(lower(coalesce(comment_text, '')), '[^a-z'']+', ' ', 'g'))"
_SPLIT = (
    "CASE WHEN CAST(('0x' || substr(md5('42:' || comment_id), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.8 "
    "THEN 'train' ELSE 'eval' END"
)

CLEAN_COMMENT_TEXT_SQL = f"SELECT comment_id, {_CLEAN} AS clean_text FROM user_comments"
TOKENIZE_COMMENTS_SQL = f"SELECT comment_id, string_split({_CLEAN}, ' ') AS tokens FROM user_comments"
COMMENT_TRAIN_EVAL_SPLIT_SQL = f"SELECT comment_id, {_SPLIT} AS split FROM user_comments"

COMMENT_LABEL_PREVALENCE_SQL = " UNION ALL ".join(
    f"SELECT '{l}' AS label, count(*) AS rows, CAST(sum({l}) AS BIGINT) AS positives, "
    f"sum({l}) / count(*) AS rate FROM user_comments"
    for l in LABELS
)

ROC_AUC_PER_LABEL_SQL = " UNION ALL ".join(
    f"SELECT '{l}' AS label, CASE WHEN sum({l}) > 0 AND sum(1 - {l}) > 0 THEN "
    f"(sum({l} * toxic) / sum({l}) + sum((1 - {l}) * (1 - toxic)) / sum(1 - {l})) / 2 END AS auc "
    f"FROM user_comments"
    for l in LABELS if l != "toxic"
)

COMMENT_LENGTH_BANDS_SQL = f"""
WITH t AS (SELECT {_CLEAN} AS clean, * FROM user_comments),
w AS (SELECT CASE WHEN clean = '' THEN 0 ELSE len(string_split(clean, ' ')) END AS n, * FROM t),
b AS (SELECT CASE WHEN n = 0 THEN 0 ELSE 1::BIGINT << (length(format('{{:b}}', n)) - 1)::INTEGER END AS min_words, * FROM w)
""" + " UNION ALL ".join(
    f"SELECT min_words, '{l}' AS label, count(*) AS rows, CAST(sum(n) AS BIGINT) AS words, "
    f"CAST(sum({l}) AS BIGINT) AS positives, sum({l}) / count(*) AS rate FROM b GROUP BY min_words"
    for l in LABELS
)
