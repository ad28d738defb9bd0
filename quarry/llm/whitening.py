"""Whitening of embeddings: uncorrelated components of unit variance, from the singular values of all rows.

Vectors are put on an integer grid, so that sums over any number of rows are exact. The centred rows are
reduced by QR in blocks, block results again by QR in groups, until one small triangular matrix is left
that has the singular values of the whole table. Only that matrix and sums per dimension reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.bidiagonal import largest_singular
from quarry.session import fresh_path, materialize

#: Grid cells per unit, and what is added to their numbers.
GRID, ORIGIN = 64, 1_000_000
COMPONENTS = 16
#: So many triangular factors are reduced to one at a time.
FACTORS_AT_ONCE = 32
_ROWS = 4096


def on_grid(vector: str | Column) -> Column:
    """Cell numbers of a vector's entries."""
    return F.transform(vector, lambda c: F.floor(F.lit(float(GRID)) * c.cast("double")) + ORIGIN)


def usable(vector: str | Column) -> Column:
    """Whether the vector has entries, all of them finite and not beyond any grid cell's number."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < 2.0**56, F.lit(False))), F.lit(False))


def _matrices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Parts of the batches with the vectors of ``column`` as a matrix."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS):
            part = batch.slice(start, _ROWS)
            yield part, part[column].flatten().to_numpy().reshape(len(part), -1)


def _sums(rows: DataFrame, column: str, value: str) -> list:
    """Exact sums of a decimal or double array column, place by place."""
    places = rows.select(F.posexplode(column).alias("place", "value")).groupBy("place").agg(F.sum(value).alias("total"))
    return [r["total"] for r in sorted(places.collect())]


def _factor(rows: np.ndarray) -> np.ndarray:
    """Triangular factor of the rows, filled up with zeros to a square."""
    r = np.linalg.qr(rows, mode="r")
    return np.vstack([r, np.zeros((rows.shape[1] - len(r), rows.shape[1]))])


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening. ``directions`` holds a unit eigenvector of the covariance in each column."""

    n: int
    sums: tuple[int, ...]
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Distances from the means. The nearest integer goes first, so nothing is lost of large cell numbers."""
        near = np.array([(2 * s + self.n) // (2 * self.n) for s in self.sums], np.int64)
        rest = np.array([(s - int(m) * self.n) / self.n for s, m in zip(self.sums, near)])
        return (x - near).astype(float) - rest

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.directions / np.sqrt(self.variances)

    def deviation(self, x: np.ndarray) -> pa.Array:
        """Sum of ``(n * x - sums) ** 2``; null where that doesn't fit into 64 bits."""
        wrapped = np.array([s % 2**64 for s in self.sums], np.uint64)
        apart = x.astype(np.uint64) * np.uint64(self.n % 2**64) - wrapped  # exact if the true sum fits, as all terms are positive
        about = ((self.centred(x) * self.n) ** 2).sum(axis=1)
        return pa.array((apart * apart).sum(axis=1, dtype=np.uint64).view(np.int64), mask=about >= 2.0**63)

    def apply(self, vectors: DataFrame) -> DataFrame:
        """``vec_id``, ``component`` (from 1), ``deviation`` and ``whitened`` for each row (``vec_id``, ``x``) and component."""

        def components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part, x in _matrices(batches, "x"):
                values = self.whitened(x)
                row = pa.array(np.repeat(np.arange(len(x)), values.shape[1]))
                number = pa.array(np.tile(np.arange(1, values.shape[1] + 1, dtype=np.int32), len(x)))
                columns = [part["vec_id"].take(row), number, self.deviation(x).take(row), pa.array(values.ravel())]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "deviation", "whitened"])

        return vectors.select("vec_id", "x").mapInArrow(components, "vec_id long, component int, deviation long, whitened double")

    def identity_error(self, fitted: DataFrame) -> float:
        """Largest entry of the difference between the covariance of the whitened ``fitted`` rows and the identity."""
        k = len(self.variances)

        def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((k, k + 1))
            for _, x in _matrices(batches, "x"):
                values = self.whitened(x)
                total += np.c_[values.T @ values, values.sum(axis=0)]
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()], pa.list_(pa.float64()))], ["total"])

        total = np.array(_sums(fitted.select("x").mapInArrow(products, "total array<double>"), "total", "value")).reshape(k, k + 1) / self.n
        return float(np.abs(total[:, :k] - np.outer(total[:, k], total[:, k]) - np.eye(k)).max())


def fit_whitening(fitted: DataFrame, most: int = COMPONENTS) -> Whitening | None:
    """Fit on all rows of ``fitted``, a stored table with arrays ``x`` of one length; nothing for an empty table.

    Components are numbered by falling variance. Directions without variance have none.
    """
    # Halves of 32 bits, whose sums over a task can't overflow.
    def halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _matrices(batches, "x"):
            high = x >> 32
            sums = np.r_[high.sum(axis=0), (x - (high << 32)).sum(axis=0), len(part)]
            yield pa.RecordBatch.from_arrays([pa.array([sums.tolist()], pa.list_(pa.int64()))], ["total"])

    *sums, n = _sums(fitted.select("x").mapInArrow(halves, "total array<long>"), "total", F.col("value").cast("decimal(38, 0)")) or [0]
    if not n:
        return None
    width = len(sums) // 2
    start = Whitening(int(n), tuple((int(h) << 32) + int(l) for h, l in zip(sums[:width], sums[width:])), np.zeros((width, 0)), np.zeros(0), 0.0)

    def factors(batches: Iterator[pa.RecordBatch], rows: str) -> Iterator[pa.RecordBatch]:
        held = None
        for _, x in _matrices(batches, rows):
            x = start.centred(x) if rows == "x" else x.reshape(-1, width)
            held = _factor(x if held is None else np.vstack([held, x]))
        if held is not None:
            yield pa.RecordBatch.from_arrays([pa.array([held.ravel().tolist()], pa.list_(pa.float64()))], ["factor"])

    reduced = fitted.select("x").mapInArrow(lambda batches: factors(batches, "x"), "factor array<double>")
    parts = fitted.rdd.getNumPartitions()
    while parts > 1:
        parts = -(-parts // FACTORS_AT_ONCE)
        reduced = reduced.repartition(parts).mapInArrow(lambda batches: factors(batches, "factor"), "factor array<double>")
    triangle = np.vstack([np.reshape(r["factor"], (width, width)) for r in reduced.collect()])
    squares, directions = largest_singular(_factor(triangle), most)
    return Whitening(start.n, start.sums, directions, squares / start.n, float((triangle**2).sum()) / start.n)


def whitened_components(vectors: DataFrame, most: int = COMPONENTS) -> DataFrame:
    """Whitened components of every usable row of ``vectors`` (``vec_id``, ``embedding``).

    Returns ``vec_id``, ``component``, ``n`` (different vectors fitted on), ``deviation``, ``whitened``,
    ``explained`` (share of the total variance) and ``identity_error``. Each different vector counts once in
    the fit, however many rows have it. Rows are left out if their vector is null or empty, if it has null,
    not finite or immensely large (2**56) entries, or if it is not as long as most vectors. Tables without
    usable rows or variance give no rows. Null and repeated ids are kept; other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding")).filter(usable("embedding"))
    width = rows.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    rows = rows.filter(F.size("embedding") == (width["width"] if width else 0)).select("vec_id", on_grid("embedding").alias("x"))
    fitted = materialize(rows.select("x").distinct(), fresh_path(spark, "different-vectors"))
    model = fit_whitening(fitted, most)
    names = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    if model is None or not len(model.variances):
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    shares = F.array(*[F.lit(float(v)) for v in model.variances / model.total_variance])
    found = model.apply(rows).withColumn("n", F.lit(model.n).cast("long")).withColumn("explained", F.element_at(shares, F.col("component")))
    return found.withColumn("identity_error", F.lit(model.identity_error(fitted))).select(names)
