"""Removal of passages that occur earlier in the corpus, by bucket-pointer refinement of suffixes.

A suffix starts at every byte. Suffixes that begin alike share a bucket, whose identifier comes from that
beginning alone, so all tasks agree on it. Buckets begin with the first 8 bytes and are refined by the
identifiers of later offsets: a suffix's bucket for 16 bytes follows from its own and that of the suffix 8
bytes on, and so on up to the length of a passage. Each round reuses the identifiers of the one before.

Few suffixes have to leave their task. Each passage is represented by the suffix in it whose bucket for
``Q`` bytes has the smallest identifier; equal passages have equal representatives. Neighbouring passages
mostly share theirs, and move as one range. Only where a representative's bucket holds ranges that differ
are single passages compared.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.text_arrays import document_runs, gathered, mixed, text_bytes
from quarry.session import fresh_path, materialize

#: Bytes that must be equal for a passage to count as repeated.
PASSAGE_BYTES = 100
#: Bytes by which representatives are chosen. More bytes mean more ranges, but fewer that must be compared in detail.
Q = 50
#: Texts are walked in runs of so many bytes, which keeps the working arrays in the processor's cache.
RUN_BYTES = 1 << 18

_NO_DOC = -(2**63)


def refined(buckets: np.ndarray, later: int, salt: int = 0) -> np.ndarray:
    """Bucket identifiers for longer beginnings: each suffix's own with that of the suffix ``later`` bytes on."""
    return mixed(buckets[:-later] * np.uint64(0x9E3779B97F4A7C15 + 2 * salt) + buckets[later:])


def suffix_buckets(data: np.ndarray, lengths: tuple[int, ...], salt: int = 0) -> list[np.ndarray]:
    """For each of the rising ``lengths`` (8 at least), the bucket identifiers of all suffixes that are so long."""
    known, out = 8, []
    buckets = np.zeros(max(len(data) - 7, 0), np.uint64)
    for i in range(8):
        buckets |= data[i : i + len(buckets)].astype(np.uint64) << np.uint64(8 * i)
    for length in lengths:
        while known < length and len(buckets):
            step = min(known, length - known)
            buckets, known = refined(buckets, step, salt) if len(buckets) > step else buckets[:0], known + step
        out.append(buckets)
    return out


def _smallest_places(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the smallest of every ``width`` neighbours, the leftmost of equal ones."""
    places, least, size = np.arange(len(values)), values, 1
    while size < width:
        step = min(size, width - size)
        right = least[step:] < least[:-step]
        places, least = np.where(right, places[step:], places[:-step]), np.where(right, least[step:], least[:-step])
        size += step
    return places


def _ranges(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Ranges of passages with one representative: its bucket, an identifier of the range, first and last start.

    The starts are places in ``data``; passages never cross from one text to the next.
    """
    if len(data) < PASSAGE_BYTES:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    short, whole = suffix_buckets(data, (Q, PASSAGE_BYTES))
    places = _smallest_places(short, PASSAGE_BYTES - Q + 1)
    long = np.diff(offsets) >= PASSAGE_BYTES
    inside = np.zeros(len(data) + 1, np.int64)
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - PASSAGE_BYTES + 1, -1)
    inside = np.cumsum(inside)[: len(places)] > 0
    new = np.r_[True, (places[1:] != places[:-1]) | ~inside[:-1]]
    first = np.flatnonzero(inside & new)
    last = np.flatnonzero(inside & np.r_[new[1:] | ~inside[1:], True])
    shape = ((places[first] - first) << 8 | last - first).astype(np.uint64)
    return short[places[first]], mixed(whole[first] + mixed(whole[last] + mixed(shape))), first, last


def _packed(text: np.ndarray, start: np.ndarray, width: np.ndarray) -> np.ndarray:
    """Places in a text as one integer: a mark of the text (ids may repeat), first start, passages after the first."""
    return (zlib.crc32(text) & 0x7FFFFF) << 40 | start << 8 | width << 1


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of a batch's texts: the first text's row, the bytes, and the texts' offsets in them."""
    data, offsets = text_bytes(batch["text"])
    for a, b in document_runs(offsets, RUN_BYTES):
        yield a, data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]


def _firsts_of_task(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Of rows (bucket, name, document, place) with equal bucket and name the first, so that copies don't add up.

    Within a bucket 40 bits of the name tell contents apart.
    """
    bucket, name, doc_id, at = map(np.concatenate, zip(*found))
    name = name >> np.uint64(24)
    order = np.lexsort((at, doc_id, name, bucket))
    bucket, name, doc_id, at = (x[order] for x in (bucket, name, doc_id, at))
    new = np.r_[True, (bucket[1:] != bucket[:-1]) | (name[1:] != name[:-1])][: len(bucket)]
    return pa.RecordBatch.from_arrays([pa.array(x[new].view(np.int64)) for x in (bucket, name, doc_id, at)], ["bucket", "name", "doc_id", "at"])


def _suffix_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per range of passages."""
    for batch in batches:
        ids, found = batch["doc_id"].to_numpy(), []
        for row, data, offsets in _texts(batch):
            bucket, name, first, last = _ranges(data, offsets)
            text = np.searchsorted(offsets, first, "right") - 1
            bounds = np.searchsorted(text, np.arange(len(offsets)))
            at = [_packed(data[offsets[i] : offsets[i + 1]], first[j:k] - offsets[i], last[j:k] - first[j:k]) for i, (j, k) in enumerate(zip(bounds, bounds[1:])) if k > j]
            found.append((bucket, name, ids[row + text], np.concatenate([np.zeros(0, np.int64), *at])))
        if found:
            yield _firsts_of_task(found)


def _own_places(text: np.ndarray, places: pa.Scalar) -> np.ndarray:
    """Those of a document's packed places that belong to this text."""
    places = places.values.to_numpy() if places.is_valid else np.zeros(0, np.int64)
    return places[places >> 40 == zlib.crc32(text) & 0x7FFFFF]


def _spread(places: np.ndarray) -> np.ndarray:
    """The starts of all passages in packed ranges."""
    sizes = (places >> 1 & 0x7F) + 1
    return np.repeat((places >> 8 & 0xFFFFFFFF) - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _single_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per passage in the ranges that must be compared in detail, with two identifiers of its bucket."""
    for batch in batches:
        data, offsets = text_bytes(batch["text"])
        found = []
        for row, doc_id in enumerate(batch["doc_id"].to_pylist()):
            text = data[offsets[row] : offsets[row + 1]]
            places = _own_places(text, batch["ranges"][row])
            if not len(places):
                continue
            start, size = places >> 8 & 0xFFFFFFFF, (places >> 1 & 0x7F) + PASSAGE_BYTES
            # Only the ranges' own bytes, one range after another.
            pieces, ends = gathered(text, np.r_[np.c_[start, start + size].ravel(), 0], np.arange(0, 2 * len(start), 2))
            passages = _spread(ends[:-1] << 8 | (places & 0xFE))
            one, two = (suffix_buckets(pieces, (PASSAGE_BYTES,), salt)[0][passages] for salt in (0, 1))
            found.append((one, two, np.full(len(one), doc_id), _packed(text, _spread(places), np.int64(0))))
        if found:
            yield _firsts_of_task(found)


def _without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the bytes of passages that are not the first of their kind."""
    for batch in batches:
        data, offsets = text_bytes(batch["text"])
        rows = []
        for row in range(len(batch)):
            text = data[offsets[row] : offsets[row + 1]]
            covered = np.zeros(len(text) + 1, np.int64)
            if len(text) >= PASSAGE_BYTES:
                repeated = np.ones(len(text) - PASSAGE_BYTES + 1, np.int64)
                ranges = _own_places(text, batch["ranges"][row])
                repeated[_spread(ranges[ranges & 1 == 0])] = 0
                repeated[_spread(_own_places(text, batch["singles"][row]))] = 0
                covered[: len(repeated)] = repeated
                covered[PASSAGE_BYTES:] -= repeated
            gone = np.cumsum(covered)[:-1] > 0
            kept = text[~gone].tobytes()
            rows.append((len(text), int(gone.sum()), int((gone & ~np.r_[False, gone[:-1]]).sum()) if len(gone) else 0, kept))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else ([],) * 4, (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)]
        digests = pa.array([hashlib.sha256(r[3]).hexdigest() for r in rows], pa.string())
        ids = pa.array(np.where(batch["doc_id"].to_numpy() == _NO_DOC, 0, batch["doc_id"].to_numpy()), mask=batch["doc_id"].to_numpy() == _NO_DOC)
        yield pa.RecordBatch.from_arrays([ids, *columns, digests], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """Each row's text without the bytes of any passage of 100 bytes that also starts earlier.

    Earlier means in a document with a smaller ``doc_id`` or further to the front of the same one. Passages
    are judged on the texts as given and may overlap. Returns ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (runs of removed bytes), ``kept`` (binary, as a cut may split a character) and
    ``kept_sha256``. Null texts are empty. Null ids come before all others. Rows that repeat id and text
    are one document, and each gets its result; of different texts with one id either may count as the
    earlier. Other columns are ignored, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_DOC)).alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = "bucket long, name long, doc_id long, at long"
    # Dealt by bucket alone, as buckets are looked at whole next. Each task has sent only one row for equal ranges.
    first = lambda rows: rows.repartition("bucket").groupBy("bucket", "name").agg(F.min_by("at", "doc_id").alias("at"), F.min("doc_id").alias("doc_id"))

    ranges = first(texts.mapInArrow(_suffix_ranges, found))
    in_bucket = Window.partitionBy("bucket").orderBy("name")
    alone = F.lag("name").over(in_bucket).isNull() & F.lead("name").over(in_bucket).isNull()
    ranges = ranges.select("doc_id", (F.col("at") + F.when(alone, 0).otherwise(1)).alias("at"))
    ranges = materialize(ranges.groupBy("doc_id").agg(F.collect_list("at").alias("ranges")), fresh_path(spark, "suffix-ranges"))

    open_ranges = ranges.select("doc_id", F.filter("ranges", lambda at: at % 2 == 1).alias("ranges")).filter(F.size("ranges") > 0)
    singles = first(texts.join(open_ranges, "doc_id").select("doc_id", "text", "ranges").mapInArrow(_single_passages, found))
    singles = materialize(singles.groupBy("doc_id").agg(F.collect_list("at").alias("singles")), fresh_path(spark, "first-passages"))

    both = texts.join(ranges.join(singles, "doc_id", "left"), "doc_id", "left").select("doc_id", "text", "ranges", "singles")
    return both.mapInArrow(_without_repeats, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
