"""SimHash fingerprints of documents, and search for all fingerprints within a Hamming radius.

Each three-word shingle is a term; its hash votes on every bit, as often as the term occurs. To search,
fingerprints are cut into blocks of 16 bits, each with a table of the fingerprints by the block's value.
Two fingerprints within the radius differ little in at least one block, so looking up all values that
differ in a few bits finds every one; what is found is compared in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from quarry.llm.text_arrays import document_runs, mixed, shingle_hashes, text_bytes, word_hashes

BITS = 128
TERM_WORDS = 3
#: Bits of a block.
BLOCK_BITS = 16
#: Different fingerprints that one task searches at a time, and how many it looks up in them.
SEARCHED_ROWS, ASKED_ROWS = 1 << 19, 1 << 16


def fingerprints(texts: pa.Array) -> np.ndarray:
    """One row of ``BITS / 8`` bytes per text. Texts without words have an empty vote and all bits 0."""
    data, offsets = text_bytes(texts)
    out = np.zeros((len(texts), BITS // 8), np.uint8)
    for a, b in document_runs(offsets):
        words, _, _, bounds = word_hashes(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
        terms, bounds = shingle_hashes(words, bounds, TERM_WORDS)
        full = np.flatnonzero(np.diff(bounds))
        if not len(full):
            continue
        both = np.column_stack([terms, mixed(terms + np.uint64(0x9E3779B97F4A7C15))])
        votes = np.add.reduceat(np.unpackbits(both.view(np.uint8), axis=1), bounds[full], axis=0, dtype=np.int32)
        out[a + full] = np.packbits(2 * votes > np.diff(bounds)[full][:, None], axis=1)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal bits."""
    return 1 - np.unpackbits(a ^ b, axis=1).sum(axis=1) / BITS


def _in_descending_runs(docs: DataFrame) -> DataFrame:
    """``docs`` dealt into ranges of ``doc_id``, each sorted from the largest id down and followed by a guest.

    The guest is the first document of the next lower range (for the lowest, of the highest), so every
    document stands before the next one. Only the ranges' limits, a few per task, reach the driver.
    """
    spark = docs.sparkSession
    parts = 3 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    limits = docs.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)], 100 * parts)).first()[0] or []
    edges = np.unique(np.array(limits, np.int64))

    @F.arrow_udf(LongType())
    def range_of(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(edges, ids.to_numpy(zero_copy_only=False), "right"))

    ranged = docs.withColumn("range", range_of(F.coalesce("doc_id", F.lit(-(2**63)))))
    firsts = ranged.groupBy("range").agg(F.max("doc_id").alias("first")).orderBy(F.desc("range")).collect()
    guests = [(after["first"], before["range"]) for before, after in zip(firsts, firsts[1:] + firsts[:1])]
    hosts = spark.createDataFrame(guests, "doc_id long, host long")
    # One row for each range: a guest is looked up by its id.
    own = F.struct("range", F.lit(False).alias("guest"))
    visit = F.when(F.col("host").isNotNull(), F.array(own, F.struct(F.col("host").alias("range"), F.lit(True).alias("guest")))).otherwise(F.array(own))
    hosted = ranged.join(F.broadcast(hosts), ranged["doc_id"].eqNullSafe(hosts["doc_id"]), "left").select(ranged["doc_id"], "text", F.explode(visit).alias("visit"))
    flat = hosted.select("doc_id", "text", "visit.range", "visit.guest").repartition("range")
    return flat.sortWithinPartitions("range", "guest", F.desc_nulls_last("doc_id"), "text")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and an edited copy whose last third is taken from the next document.

    The next document is the one with the next smaller ``doc_id``, after the last the first; null ids come
    last, and equal ids are ordered by text. The last ``n_chars // 3`` code points are replaced by the
    first as many of the next text, or all of it. Null texts are empty; other columns are ignored.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.table(batch.columns, names=batch.schema.names)  # all columns nullable, as in the rows held
            table = pa.concat_tables([held, table] if held else [table]).combine_chunks()
            held = table.slice(len(table) - 1)
            texts = table["text"].to_pylist()
            ranges, guest, ids = table["range"].to_numpy(), np.array(table["guest"].to_pylist()), table["doc_id"]
            rows = np.flatnonzero((ranges[:-1] == ranges[1:]) & ~guest[:-1])
            if not len(rows):
                continue
            edited = [texts[i][: len(texts[i]) - len(texts[i]) // 3] + texts[i + 1][: len(texts[i]) // 3] for i in rows]
            marks, changed = fingerprints(table["text"].combine_chunks()), fingerprints(pa.array(edited, pa.string()))
            yield pa.RecordBatch.from_arrays(
                [
                    ids.take(pa.array(rows)).combine_chunks(),
                    pa.array([len(texts[i]) for i in rows], pa.int64()),
                    pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
                    pa.array([marks[i].tobytes().hex() for i in rows]),
                    pa.array([m.tobytes().hex() for m in changed]),
                    pa.array(likeness(marks[rows], changed)),
                    pa.array(likeness(marks[rows], marks[rows + 1])),
                ],
                names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return _in_descending_runs(texts).mapInArrow(compare, schema)


def _lookups(radius: int) -> np.ndarray:
    """What to flip in a fingerprint's blocks to find all others within ``radius``; the block's number stands above its bits.

    The bits by which each block may differ, plus one each, add up to ``radius + 1``: fingerprints that
    differ by more than that in every block lie outside the radius.
    """
    blocks = BITS // BLOCK_BITS
    ones = np.bitwise_count(np.arange(1 << BLOCK_BITS))
    shares = [(radius + 1 + i) // blocks for i in range(blocks)]
    return np.concatenate([np.flatnonzero(ones < share) + (i << BLOCK_BITS) for i, share in enumerate(shares)])


def neighbours(marks: np.ndarray, asked: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each row of ``asked``, the places of all rows of ``marks`` within ``radius`` bits, and their distances."""
    blocks = BITS // BLOCK_BITS
    numbered = lambda x: x.view(np.uint16).astype(np.int64) + (np.arange(blocks) << BLOCK_BITS)
    values = numbered(marks).T.ravel()
    places = np.argsort(values, kind="stable") % max(len(marks), 1)
    bounds = np.r_[0, np.cumsum(np.bincount(values, minlength=blocks << BLOCK_BITS))]
    flips = _lookups(radius)
    block, flips = flips >> BLOCK_BITS, flips & ((1 << BLOCK_BITS) - 1)
    words = marks.view(np.uint64)
    for own, row in zip(asked.view(np.uint64), numbered(asked), strict=True):
        wanted = row[block] ^ flips
        starts, sizes = bounds[wanted], bounds[wanted + 1] - bounds[wanted]
        found = places[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
        near = np.unique(found[np.bitwise_count(words[found] ^ own).sum(axis=1) <= radius])
        yield near, np.bitwise_count(words[near] ^ own).sum(axis=1, dtype=np.int64)


def _search(marks: DataFrame, queries: DataFrame, answer: Callable[[pa.Table, pa.Table, np.ndarray, np.ndarray], pa.Table], schema: str) -> DataFrame:
    """``answer`` for each part of the different fingerprints of ``marks`` with each part of those of ``queries``.

    Equal fingerprints are counted first, so large groups of copies are single rows. Parts are dealt by
    hash and have a bounded size, however many fingerprints there are.
    """
    parts, slices = -(-marks.count() // SEARCHED_ROWS) or 1, -(-queries.count() // ASKED_ROWS) or 1
    dealt = lambda n: F.pmod(F.xxhash64("fingerprint"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    table = marks.filter("fingerprint is not null").groupBy("fingerprint").agg(F.count("*").alias("n"))
    table = table.select("fingerprint", "n", dealt(parts).alias("part"), every(slices).alias("slice"))
    asked = queries.filter("fingerprint is not null").select("fingerprint").distinct()
    asked = asked.select("fingerprint", every(parts).alias("part"), dealt(slices).alias("slice"))
    bits = lambda t: np.frombuffer(bytes.fromhex("".join(t["fingerprint"].to_pylist())), np.uint8).reshape(-1, BITS // 8)

    def search(table: pa.Table, asked: pa.Table) -> pa.Table:
        return answer(table, asked, bits(table), bits(asked))

    return table.groupBy("part", "slice").cogroup(asked.groupBy("part", "slice")).applyInArrow(search, schema)


def within_radius(marks: DataFrame, queries: DataFrame, radius: int = 3) -> DataFrame:
    """For each different ``fingerprint`` of ``queries``, all of ``marks`` that differ in at most ``radius`` bits.

    Returns ``fingerprint``, ``near`` (a fingerprint of ``marks``), ``distance`` and ``n`` (how many rows of
    ``marks`` have it).
    """

    def pairs(table: pa.Table, asked: pa.Table, marks: np.ndarray, wanted: np.ndarray) -> pa.Table:
        found = list(neighbours(marks, wanted, radius))
        near = pa.array(np.concatenate([np.zeros(0, np.int64), *[places for places, _ in found]]))
        own = pa.array(np.repeat(np.arange(len(found)), [len(places) for places, _ in found]))
        distance = pa.array(np.concatenate([np.zeros(0, np.int64), *[d for _, d in found]]))
        columns = [asked["fingerprint"].take(own), table["fingerprint"].take(near), distance, table["n"].take(near)]
        return pa.table(columns, names=["fingerprint", "near", "distance", "n"])

    return _search(marks, queries, pairs, "fingerprint string, near string, distance long, n long")


def count_within_radius(marks: DataFrame, queries: DataFrame, radius: int) -> DataFrame:
    """For each different ``fingerprint`` of ``queries``, the number ``n`` of rows of ``marks`` within ``radius`` bits.

    Pairs are counted where they are found, so large groups of similar documents make no more rows.
    """

    def counts(table: pa.Table, asked: pa.Table, marks: np.ndarray, wanted: np.ndarray) -> pa.Table:
        rows = table["n"].to_numpy()
        found = pa.array([int(rows[places].sum()) for places, _ in neighbours(marks, wanted, radius)], pa.int64())
        return pa.table([asked["fingerprint"], found], names=["fingerprint", "n"])

    return _search(marks, queries, counts, "fingerprint string, n long").groupBy("fingerprint").agg(F.sum("n").alias("n"))
