"""Classifiers that are judged on, or judge, rows they were not fitted on.

Rows come with hashed term counts (``tf``), a 0/1 column for each label and a ``fold``. Inverse document
frequencies are learned from the fitting rows alone, so nothing of a held-out row reaches its own score.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.ml.feature import IDF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.classify import cache_for_fitting, evaluate, fit_per_label, predict_per_label
from quarry.session import fresh_path, materialize

#: Weights of the squared-weights penalty to choose from.
PENALTIES = (0.0005, 0.005, 0.05)


@contextmanager
def _weighted_features(fitting: DataFrame, held_out: DataFrame, labels: Sequence[str]) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Both sets with TF-IDF ``features`` learned from ``fitting``, which is cached within the block."""
    weights = IDF(inputCol="tf", outputCol="features").fit(fitting)
    cached = cache_for_fitting(weights.transform(fitting).select("features", *labels))
    try:
        yield cached, weights.transform(held_out)
    finally:
        cached.unpersist()


def _areas(models: dict, rows: DataFrame, labels: Sequence[str]) -> dict[str, float | None]:
    """ROC area of each label's scores on ``rows``; None for labels of one class."""
    scored = predict_per_label(models, rows).select(*labels, *[f"{l}_{c}" for l in labels for c in ("probability", "prediction")]).persist()
    try:
        return {label: area for label, _, area in evaluate(scored, labels)}
    finally:
        scored.unpersist()


def select_penalties(train: DataFrame, evaluation: DataFrame, labels: Sequence[str], folds: int, penalties: Sequence[float] = PENALTIES) -> DataFrame:
    """``label``, ``penalty``, ``cv_auc``, ``chosen`` and ``eval_auc`` for every label and penalty.

    ``cv_auc`` is the mean area over the folds of ``train`` that hold both classes. Each label's penalty with
    the largest is chosen, the stronger one of equals, and only its refitted classifier sees ``evaluation``.
    """
    found = defaultdict(list)
    for k in range(folds):
        with _weighted_features(train.where(F.col("fold") != k), train.where(F.col("fold") == k), labels) as (fitting, held_out):
            for penalty in penalties:
                for label, area in _areas(fit_per_label(fitting, labels, penalty=penalty), held_out, labels).items():
                    found[label, penalty] += [] if area is None else [area]
    means = {key: sum(areas) / len(areas) if areas else None for key, areas in found.items()}
    chosen = {l: max(penalties, key=lambda p: (means[l, p] or 0.0, p)) for l in labels}
    with _weighted_features(train, evaluation, labels) as (fitting, held_out):
        models = {}
        for penalty in set(chosen.values()):
            models |= fit_per_label(fitting, [l for l in labels if chosen[l] == penalty], penalty=penalty)
        final = _areas(models, held_out, labels)
    rows = [(l, p, means[l, p], chosen[l] == p, final[l] if chosen[l] == p else None) for l in labels for p in penalties]
    return train.sparkSession.createDataFrame(rows, "label string, penalty double, cv_auc double, chosen boolean, eval_auc double")


def contradicted_labels(rows: DataFrame, labels: Sequence[str], folds: int, penalty: float, keep: Sequence[str]) -> DataFrame:
    """Stored labels that classifiers fitted on the other folds contradict: ``keep``, ``label``, ``given``, ``doubt``.

    ``doubt`` is how far the probability of label 1 lies from the stored label; rows above one half are
    returned, repeated ones once.
    """
    doubts = []
    for k in range(folds):
        with _weighted_features(rows.where(F.col("fold") != k), rows.where(F.col("fold") == k), labels) as (fitting, held_out):
            scored = predict_per_label(fit_per_label(fitting, labels, penalty=penalty), held_out)
            judged = [F.struct(F.lit(l).alias("label"), F.col(l).alias("given"), F.abs(F.col(l) - F.col(f"{l}_probability")).alias("doubt")) for l in labels]
            doubtful = scored.select(*keep, F.inline(F.array(*judged))).where(F.col("doubt") > 0.5).distinct()
            doubts.append(materialize(doubtful, fresh_path(rows.sparkSession, "doubtful-labels")))
    return reduce(DataFrame.unionByName, doubts)
