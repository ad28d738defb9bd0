"""Labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str | Column, folds: int) -> Column:
    """The document's fold: crc32 of its id as text, modulo ``folds``; null ids are in fold 0."""
    c = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(c.cast("string").cast("binary")) % folds, F.lit(0))


def bounded_sample(rows: DataFrame, max_rows: int) -> DataFrame:
    """All ``rows``, or about ``max_rows`` of them chosen by a hash of ``doc_id`` if there are more.

    Each id has the same chance and the choice doesn't depend on the partitioning.
    """
    total = rows.count()
    if total <= max_rows:
        return rows
    slots = 1 << 30
    return rows.filter(F.pmod(F.xxhash64("doc_id"), F.lit(slots)) < int(slots * max_rows / total))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """``text`` and ``label`` of a bounded sample of the documents in ``labels``.

    Null labels, null ids and null texts are left out. The sampled labels are broadcast: ``max_rows`` bounds them.
    """
    known = labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).alias("label"))
    texts = docs.select("doc_id", "text").filter(F.col("text").isNotNull())
    return texts.join(F.broadcast(bounded_sample(known, max_rows)), "doc_id").select("text", "label")
