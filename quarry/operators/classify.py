"""Multi-label classification: one independent logistic classifier per label.

Each label gets an unpenalised ``LogisticRegression`` (intercept, at most 100
iterations); predictions are 1 at probability >= 0.5.  Evaluation reports two
areas under the ROC curve on held-out rows:

* ``auc_hard`` scores rows by the 0/1 prediction, which equals
  ``(TPR + TNR) / 2``;
* ``auc`` scores rows by the predicted probability.

Both are NULL when the evaluation rows hold a single class.  Sweeps cache the
featurised sets once per feature size and fit all labels on them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Label columns of the comment table, in table order.
LABELS = ["toxic", "severe_toxic", "obscene", "threat", "insult", "identity_hate"]
MAX_ITER = 100


def logistic(label: str, features_col: str = "features", prefix: str | None = None, penalty: float = 0.0) -> LogisticRegression:
    """A classifier that minimises mean log loss plus ``penalty`` times the sum of its squared weights."""
    p = prefix if prefix is not None else f"{label}_"
    return LogisticRegression(
        featuresCol=features_col, labelCol=label, maxIter=MAX_ITER, regParam=2 * penalty, elasticNetParam=0.0,
        standardization=penalty == 0, fitIntercept=True, threshold=0.5, predictionCol=f"{p}prediction",
        probabilityCol=f"{p}probability_vec", rawPredictionCol=f"{p}raw",
    )


#: Logistic fits that run at once. Each keeps its optimiser state, some 500 bytes a feature, on the driver.
PARALLEL_FITS = 3
#: Features up to which that state is small, so that all labels are fitted at once.
FEW_FEATURES = 20_000
#: Probability from which the prediction is 1.
PREDICT_AT = 0.5


#: Rows in a task of an optimiser pass: at least so many before another core joins in, and at most.
LEAST_TASK_ROWS = 5_000
MOST_TASK_ROWS = 500_000


def fitting_partitions(spark: SparkSession, rows: int, fits: int = 1) -> int:
    """Partitions of ``rows`` training rows: one a core, but fewer for few rows and more for very many.

    A fit passes over its rows up to a hundred times, and each pass starts a task, whose result goes to the
    driver, for every partition. Several ``fits`` at once share the cores, with two tasks for each core in all,
    as some fits end early.
    """
    cores = spark.sparkContext.defaultParallelism
    share = cores if fits == 1 else -(-2 * cores // fits)
    return max(1, min(cores, share, -(-rows // LEAST_TASK_ROWS)), -(-rows // MOST_TASK_ROWS))


def fits_at_once(train: DataFrame, labels: Sequence[str], features_col: str = "features") -> int:
    """How many labels' classifiers are fitted at once: all if the features are known to be few."""
    features = train.schema[features_col].metadata.get("ml_attr", {}).get("num_attrs")
    return len(labels) if features and features <= FEW_FEATURES else min(PARALLEL_FITS, len(labels))


def evenly_spread(rows: DataFrame) -> DataFrame:
    """``rows`` dealt out for fitting, however few or many files and row groups they were read from."""
    return rows.repartition(fitting_partitions(rows.sparkSession, rows.count()))


def cache_for_fitting(df: DataFrame) -> DataFrame:
    """Cache a set that every optimiser pass reads."""
    return df.persist()


def fit_per_label(train: DataFrame, labels: Sequence[str] = LABELS, features_col: str = "features",
                  parallelism: int | None = None, penalty: float = 0.0) -> dict[str, LogisticRegressionModel]:
    """One fitted classifier per label column.

    The fits are independent, so several are submitted from threads at once:
    each optimiser iteration is a short job, and concurrent jobs keep the
    executors busy.  ``parallelism`` is how many run at once, by default
    as many as :func:`fits_at_once` says.
    """
    labels = list(labels)
    workers = max(1, min(parallelism or fits_at_once(train, labels, features_col), len(labels)))

    def fit(label: str) -> LogisticRegressionModel:
        return logistic(label, features_col, penalty=penalty).fit(train)

    with ThreadPoolExecutor(max_workers=workers) as pool:
        models = list(pool.map(fit, labels))
    return dict(zip(labels, models))


def predict_per_label(models: dict[str, LogisticRegressionModel], df: DataFrame) -> DataFrame:
    """Append ``<label>_probability`` (of class 1) and ``<label>_prediction`` for every label."""
    out = df
    for label, model in models.items():
        out = model.transform(out)
        out = out.withColumn(f"{label}_probability", vector_to_array(F.col(f"{label}_probability_vec"))[1]).drop(
            f"{label}_probability_vec", f"{label}_raw"
        )
        # Spark's own threshold is strict
        out = out.withColumn(f"{label}_prediction", (F.col(f"{label}_probability") >= PREDICT_AT).cast("double"))
    return out


def long_predictions(scored: DataFrame, labels: Sequence[str], id_col: str) -> DataFrame:
    """``(id, label, probability, prediction)`` rows from per-label columns."""
    items = [
        F.struct(F.lit(l).alias("label"), F.col(f"{l}_probability").alias("probability"),
                 F.col(f"{l}_prediction").cast("int").alias("prediction"))
        for l in labels
    ]
    return scored.select(id_col, F.explode(F.array(*items)).alias("p")).select(id_col, "p.*")


def hard_auc(label: str, score: str) -> F.Column:
    """``(TPR + TNR) / 2`` of a 0/1 score as an aggregate; NULL for a one-class set."""
    y = F.col(label).cast("double")
    s = F.col(score).cast("double")
    pos = F.sum(y)
    neg = F.count(F.lit(1)) - pos
    tpr = F.try_divide(F.sum(y * s), pos)
    tnr = F.try_divide(F.sum((1 - y) * (1 - s)), neg)
    return F.when((pos > 0) & (neg > 0), (tpr + tnr) / 2.0)


def evaluate(scored: DataFrame, labels: Sequence[str]) -> list[tuple[str, float | None, float | None]]:
    """``(label, auc_hard, auc)`` per label: one aggregate for the hard scores and class counts,
    then an exact (unbinned) ROC area per two-class label, the labels evaluated concurrently."""
    labels = list(labels)
    aggs = []
    for l in labels:
        aggs += [hard_auc(l, f"{l}_prediction").alias(f"h_{l}"), F.sum(F.col(l)).alias(f"p_{l}")]
    aggs.append(F.count(F.lit(1)).alias("n"))
    row = scored.agg(*aggs).first()

    def soft_auc(label: str) -> float | None:
        pos = row[f"p_{label}"] or 0
        if not 0 < pos < row["n"]:
            return None
        ev = BinaryClassificationEvaluator(rawPredictionCol=f"{label}_probability", labelCol=label,
                                           metricName="areaUnderROC", numBins=0)
        return float(ev.evaluate(scored.select(F.col(label).cast("double").alias(label), f"{label}_probability")))

    with ThreadPoolExecutor(max_workers=max(1, len(labels))) as pool:
        softs = list(pool.map(soft_auc, labels))
    out = []
    for l, soft in zip(labels, softs):
        hard = row[f"h_{l}"]
        out.append((l, None if hard is None else float(hard), soft))
    return out


def sweep(spark: SparkSession, train: DataFrame, evaluation: DataFrame, labels: Sequence[str],
          sizes: Sequence[int], stages_for: Callable[[int], list], sizes_at_once: int = 1) -> DataFrame:
    """Held-out ``(size, label, auc_hard, auc)`` for every feature size and label.

    ``stages_for`` gives the ``pyspark.ml`` stages that turn words into
    features of a size; they are fitted on the training rows.  The prepared
    rows are cached for the whole sweep, and the featurised sets while the
    labels' classifiers of their size are fitted.  ``sizes_at_once > 1`` overlaps sizes too,
    at the cost of caching several featurised sets together.
    """
    labels = list(labels)

    def one_size(size: int) -> list[tuple[int, str, float | None, float | None]]:
        featurizer = Pipeline(stages=stages_for(size)).fit(train)
        train_f, eval_f = (featurizer.transform(rows).select("features", *labels) for rows in (train, evaluation))
        train_f = cache_for_fitting(train_f.coalesce(fitting_partitions(spark, train_rows, fits_at_once(train_f, labels))))
        eval_f = cache_for_fitting(eval_f.coalesce(fitting_partitions(spark, train_rows)))
        try:
            models = fit_per_label(train_f, labels)
            scored = predict_per_label(models, eval_f).persist()
            try:
                return [(int(size), l, h, s) for l, h, s in evaluate(scored, labels)]
            finally:
                scored.unpersist()
        finally:
            train_f.unpersist()
            eval_f.unpersist()

    # every size featurises the same prepared rows: prepare them once
    train = train.persist()
    evaluation = evaluation.persist()
    try:
        train_rows = train.count()
        if sizes_at_once <= 1:
            results = [one_size(size) for size in sizes]
        else:
            with ThreadPoolExecutor(max_workers=min(sizes_at_once, len(sizes))) as pool:
                results = list(pool.map(one_size, list(sizes)))
    finally:
        train.unpersist()
        evaluation.unpersist()
    rows = [row for part in results for row in part]
    return spark.createDataFrame(rows, "size int, label string, auc_hard double, auc double")


#: Percent of probability from which a row may be predicted positive.
THRESHOLDS = range(5, 100, 5)


def threshold_curves(scored: DataFrame, labels: Sequence[str], percents: Sequence[int] = THRESHOLDS) -> DataFrame:
    """Per label and threshold: ``positives``, ``predicted``, ``hits``, ``precision`` and ``recall``.

    ``scored`` holds ``<label>`` and ``<label>_probability``. A row is predicted positive at a probability
    equal to or above the threshold. Rows are counted once, by how many thresholds they reach; a threshold's
    figures are the sums of the counts that reach it.
    """
    percents = sorted(percents)
    reached = lambda c: sum(((F.col(c) >= p / 100).cast("int") for p in percents), F.lit(0))
    rows = [F.struct(F.lit(l).alias("label"), reached(f"{l}_probability").alias("reached"), F.col(l).cast("long").alias("positive")) for l in labels]
    counts = scored.select(F.inline(F.array(*rows))).groupBy("label", "reached").agg(F.count(F.lit(1)).alias("rows"), F.sum("positive").alias("positive"))
    # Labels without rows have a curve too.
    none = scored.sparkSession.createDataFrame([(l, 0, 0, 0) for l in labels], counts.schema)
    places = F.posexplode(F.lit(percents)).alias("place", "threshold_pct")
    reaches = F.col("place") < F.col("reached")
    curves = counts.unionByName(none).select("*", places).groupBy("label", "threshold_pct").agg(
        F.sum("positive").alias("positives"),
        F.sum(F.when(reaches, F.col("rows")).otherwise(0)).alias("predicted"),
        F.sum(F.when(reaches, F.col("positive")).otherwise(0)).alias("hits"),
    )
    return curves.withColumn("precision", F.try_divide("hits", "predicted")).withColumn("recall", F.try_divide("hits", "positives"))
