"""Document quality by regularised quadratic discriminant analysis.

Each text becomes a short vector of transformed statistics (lengths, letter cases, symbols, repeated
words). Each class is a Gaussian whose covariance is shrunk towards the pooled covariance and towards
a multiple of the identity. A text's score is the logistic function of the difference of the two log
densities; their Mahalanobis distances use Cholesky factors that are computed once, at the fit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from quarry.llm.text_arrays import document_runs, text_bytes, word_hashes
from quarry.session import fresh_path, materialize

_BYTES = np.arange(256)
_CLASSES = {
    "upper": (_BYTES >= 65) & (_BYTES <= 90),
    "digit": (_BYTES >= 48) & (_BYTES <= 57),
    "symbol": np.isin(_BYTES, [ord(c) for c in "!\"#$%&()*+/:;<=>?@[\\]^_`{|}~"]),
    "stop": np.isin(_BYTES, [ord(c) for c in ".,'-"]),
    "line": _BYTES == 10,
}
N_STATISTICS = 5 + len(_CLASSES)


def _run_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    words, starts, ends, bounds = word_hashes(data, offsets)
    size, n = np.diff(offsets), np.diff(bounds)
    rate = lambda count, of: np.log((count + 0.5) / (of + 10.0))
    total = lambda marks, at: np.diff(np.r_[0, np.cumsum(marks)][at])
    repeats = np.r_[False, words[1:] == words[:-1]]
    repeats[bounds[:-1][n > 0]] = False
    distinct = np.array([len(set(words[a:b].tolist())) for a, b in zip(bounds[:-1], bounds[1:], strict=True)], float)
    lengths = (ends - starts).astype(float)
    mean = total(lengths, bounds) / np.maximum(n, 1)
    spread = np.sqrt(np.maximum(total(lengths**2, bounds) / np.maximum(n, 1) - mean**2, 0))
    columns = [np.log1p(n), np.log1p(mean), np.log1p(spread), rate(total(repeats, bounds), n), np.log((distinct + 1) / (n + 1.0))]
    return np.column_stack(columns + [rate(total(marks[data], offsets), size) for marks in _CLASSES.values()])


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``N_STATISTICS`` numbers per text; nulls count as empty texts."""
    data, offsets = text_bytes(texts)
    parts = [_run_statistics(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in document_runs(offsets)]
    return np.vstack(parts) if parts else np.zeros((0, N_STATISTICS))


@F.arrow_udf(ArrayType(DoubleType()))
def statistics_column(texts: pa.Array) -> pa.Array:
    rows = text_statistics(texts)
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * N_STATISTICS, pa.array(rows.ravel()))


@dataclass(frozen=True)
class QualityModel:
    """Class means, inverse Cholesky factors and log normalisers, for class 0 and class 1."""

    means: np.ndarray
    whiteners: np.ndarray
    constants: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        density = [c - 0.5 * (((x - m) @ w.T) ** 2).sum(axis=1) for m, w, c in zip(self.means, self.whiteners, self.constants, strict=True)]
        return density[1] - density[0]

    def score(self, text: str | Column) -> Column:
        """Probability that the text is of good quality; null and empty texts are scored as empty."""

        def score(texts: pa.Array) -> pa.Array:
            return pa.array(1 / (1 + np.exp(-np.clip(self.log_odds(text_statistics(texts)), -500, 500))))

        return F.arrow_udf(score, DoubleType())(text)


def _class_sums(x: np.ndarray, good: np.ndarray) -> np.ndarray:
    """For each class, the sums of the products of (1, statistics) with themselves."""
    x = np.column_stack([np.ones(len(x)), x])
    return np.array([own.T @ own for own in (x[~good], x[good])])


def _task_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = np.zeros((2, N_STATISTICS + 1, N_STATISTICS + 1))
    for batch in batches:
        x = np.array(batch["x"].flatten()).reshape(-1, N_STATISTICS)
        sums += _class_sums(x, np.array(batch["good"], dtype=bool))
    yield pa.RecordBatch.from_arrays([pa.array([0, 1]), pa.array(sums.reshape(2, -1).tolist(), pa.list_(pa.float64()))], ["class", "sums"])


def _mean_and_covariance(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    moments = sums / max(sums[0, 0], 1.0)
    return moments[0, 1:], moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])


def discriminant(x: np.ndarray, y: np.ndarray, to_pooled: float = 0.1, to_identity: float = 0.01) -> QualityModel:
    """Fit the two Gaussians to rows ``x`` of classes ``y``."""
    return discriminant_of_sums(_class_sums(x, y.astype(bool)), to_pooled, to_identity)


def discriminant_of_sums(sums: np.ndarray, to_pooled: float = 0.1, to_identity: float = 0.01) -> QualityModel:
    """Fit the two Gaussians. A class without rows takes the pooled moments, so its prior alone decides."""
    centre, pooled = _mean_and_covariance(sums.sum(axis=0))
    means, whiteners, constants = [], [], []
    for own in sums:
        n = own[0, 0]
        mean, cov = _mean_and_covariance(own)
        cov = (1 - to_pooled) * (cov if n > 1 else pooled) + to_pooled * pooled
        scale = max(np.trace(cov) / len(cov), 1e-6)
        factor = np.linalg.cholesky((1 - to_identity) * cov + to_identity * scale * np.eye(len(cov)))
        means.append(mean if n else centre)
        whiteners.append(np.linalg.inv(factor))
        constants.append(np.log((n + 1) / (sums[:, 0, 0].sum() + 2)) - np.log(np.diag(factor)).sum())
    return QualityModel(np.array(means), np.array(whiteners), np.array(constants))


def _labelled_statistics(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics ``x`` of each labelled text and whether it is ``good``.

    The statistics are stored first: a task with two Python steps takes two workers, and these stay, with
    their memory, for all later stages.
    """
    known = labels.filter("quality is not null and doc_id is not null").select("doc_id", (F.col("quality") > 0).alias("good"))
    texts = docs.filter("text is not null").select("doc_id", statistics_column("text").alias("x"))
    return materialize(texts, fresh_path(docs.sparkSession, "text-statistics")).join(known, "doc_id").select("x", "good")


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on all documents of ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Null labels, null ids and null texts are left out. The statistics are computed and summed on the
    executors; only the sums reach the driver. Without labelled rows every text scores 0.5.
    """
    parts = _labelled_statistics(docs, labels).mapInArrow(_task_sums, "class long, sums array<double>")
    places = parts.select("class", F.posexplode("sums").alias("place", "value"))
    found = places.groupBy("class", "place").agg(F.sum("value").alias("value")).toPandas()
    sums = np.zeros((2, (N_STATISTICS + 1) ** 2))
    sums[found["class"].to_numpy(int), found["place"].to_numpy(int)] = found["value"]
    return discriminant_of_sums(sums.reshape(2, N_STATISTICS + 1, N_STATISTICS + 1))
