"""Groups of near-duplicate documents: an exact similarity join on sets of word shingles.

Two documents are linked when their sets' Jaccard similarity is at least ``4 / 5``. The join is size-aware.
Sets up to a boundary are light: each lists all its subsets of the size that a link to a set of each
possible size needs, and sets that list the same subset are linked. Larger sets are heavy: they scan the
inverted lists of the rarest shingles, at least one of which any linked set must share. The boundary is
where listing subsets would cost more than scanning.

Most documents never come that far. A set with enough shingles that no other document has can't be
linked with any, and a fixed third of all possible shingles is enough to see that for most.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.text_arrays import document_runs, mixed, shingle_hashes, text_bytes, word_hashes
from quarry.session import fresh_path, materialize

SHINGLE_WORDS = 5
#: One in so many possible shingles is counted to clear documents.
COUNTED = 3
#: Before the inverted lists are compared in full, each set is compared with so many neighbours, in so many orders.
NEIGHBOURS, NEIGHBOUR_ORDERS = 3, 2
#: 64-bit words in a set's parity bits: enough to tell sets of up to about a thousand shingles apart.
PARITY_WORDS = 8


def needed_overlap(a: int, b: int) -> int:
    """Least intersection of sets of these sizes with ``100 * intersection >= 80 * union``."""
    return -(-4 * (a + b) // 9)


def _parity_bits(shingles: np.ndarray) -> np.ndarray:
    """For each bit, whether the set has an odd number of shingles that hash to it.

    Each shingle that only one of two sets has changes one bit, so the sets differ in at least as many
    shingles as their parities differ in bits.
    """
    counts = np.bincount((mixed(shingles) % np.uint64(64 * PARITY_WORDS)).astype(np.int64), minlength=64 * PARITY_WORDS)
    return np.packbits(counts & 1).view(np.int64)


def _with_parity(sets: DataFrame) -> DataFrame:
    """``sets`` with the column ``parity``."""

    def parities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [_parity_bits(s.values.to_numpy().view(np.uint64)) for s in batch["shingles"]]
            ends = np.arange(len(own) + 1, dtype=np.int32) * PARITY_WORDS
            parity = pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.zeros(0, np.int64), *own])))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("doc_id", "n", "shingles")), parity], ["doc_id", "n", "shingles", "parity"])

    return sets.select("doc_id", "n", "shingles").mapInArrow(parities, "doc_id long, n long, shingles array<long>, parity array<long>")


def _sets(docs: DataFrame, every: int = 1) -> DataFrame:
    """``doc_id``, set size ``n``, the sorted different shingle hashes (one in ``every`` possible) and 128 bits that name the whole set."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"], lower=True)
            for a, b in document_runs(offsets):
                words, _, _, bounds = word_hashes(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                hashes, bounds = shingle_hashes(words, bounds, SHINGLE_WORDS)
                own = [np.unique(hashes[i:j]) for i, j in zip(bounds[:-1], bounds[1:], strict=True)]
                whole = [mixed(s).sum(dtype=np.uint64).tobytes() + mixed(~s).sum(dtype=np.uint64).tobytes() for s in own]
                part = own if every == 1 else [s[s % np.uint64(every) == 0] for s in own]
                ends = np.cumsum([0, *map(len, part)]).astype(np.int32)
                flat = pa.array(np.concatenate([np.zeros(0, np.uint64), *part]).view(np.int64))
                sizes = pa.array([len(s) for s in own], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(a, b - a), sizes, pa.array(whole, pa.binary()), pa.ListArray.from_arrays(ends, flat)], ["doc_id", "n", "whole", "shingles"]
                )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(sets, "doc_id long, n long, whole binary, shingles array<long>")


def _distinctive(n: Column) -> Column:
    """With so many shingles that no other set has, a set of size ``n`` can't be linked; also the length of its prefix."""
    return n - F.ceil(4 * n / 5) + 1


def _cleared_documents(docs: DataFrame) -> DataFrame:
    """Ids of documents that have enough counted shingles to themselves to be linked with none."""
    spark = docs.sparkSession
    counted = _sets(docs.filter("doc_id is not null"), COUNTED).select("doc_id", "n", F.explode("shingles").alias("shingle"))
    once = counted.groupBy("shingle").agg(F.count("*").alias("docs"), F.min("doc_id").alias("doc_id"), F.min("n").alias("n")).filter("docs = 1")
    own = once.groupBy("doc_id").agg(F.count("*").alias("own"), F.min("n").alias("n"))
    return materialize(own.filter(F.col("own") >= _distinctive(F.col("n"))).select("doc_id"), fresh_path(spark, "cleared-documents"))


def _boundary(sizes: dict[int, int]) -> int:
    """Largest size up to which listing subsets costs no more than scanning, for this histogram of sizes.

    A scan counts, joins and sorts each shingle: about eight rows for each.
    """
    listed = scanned = best = 0
    for n in range(1, 31):
        listed += sizes.get(n, 0) * sum(comb(n, needed_overlap(n, m)) for m in range(-(-4 * n // 5), 5 * n // 4 + 1))
        scanned += sizes.get(n, 0) * 8 * n
        if listed <= scanned:
            best = n
    return best


def _light_links(sets: DataFrame, boundary: int) -> DataFrame:
    """Links among sets of up to ``boundary`` shingles. Sets that list the same subset are linked through its first ones."""

    def subsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple[int, int, bool]] = []
            for doc_id, shingles in zip(batch["doc_id"].to_pylist(), batch["shingles"].to_pylist(), strict=True):
                n = len(shingles)
                for m in range(-(-4 * n // 5), min(5 * n // 4, boundary) + 1):
                    small, large = sorted((n, m))
                    sides = {n == small, n != large}  # a set of equal size stands on both sides
                    rows += [(hash((small, large, chosen)), doc_id, side) for chosen in combinations(shingles, needed_overlap(n, m)) for side in sides]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else ([], [], []), (pa.int64(), pa.int64(), pa.bool_()), strict=True)], ["subset", "doc_id", "small"])

    listed = sets.filter(F.col("n").between(1, boundary)).select("doc_id", "shingles").mapInArrow(subsets, "subset long, doc_id long, small boolean")
    listed = materialize(listed, fresh_path(sets.sparkSession, "listed-subsets"))
    # Sets are linked with those on the other side only: two large sets that share a small subset need not be alike.
    first = lambda small: F.min(F.when(F.col("small") == small, F.col("doc_id")))
    firsts = listed.groupBy("subset").agg(first(True).alias("first_small"), first(False).alias("first_large"), F.count("*").alias("n")).filter("n > 1")
    firsts = materialize(firsts, fresh_path(sets.sparkSession, "subset-firsts"))
    return listed.join(firsts, "subset").select(F.col("doc_id").alias("a"), F.when(F.col("small"), F.col("first_large")).otherwise(F.col("first_small")).alias("b")).filter("b is not null")


def _prefixes(sets: DataFrame) -> DataFrame:
    """Sets that share one of their rarest shingles: ``doc_id``, ``n``, ``parity``, ``shared`` shingles (rarest first), ``scanned``.

    A set's shingles that no other set has come first in its prefix; ``scanned`` is how many of ``shared`` follow.
    """
    spark = sets.sparkSession
    rows = sets.select("doc_id", "n", F.explode("shingles").alias("shingle"))
    often = materialize(rows.groupBy("shingle").agg(F.count("*").alias("sets")).filter("sets > 1"), fresh_path(spark, "shared-shingles"))
    shared = F.sort_array(F.collect_list(F.struct("sets", "shingle")))
    found = rows.join(often, "shingle").groupBy("doc_id", "n").agg(shared.alias("shared"))
    found = found.select("doc_id", "n", F.transform("shared", lambda s: s["shingle"]).alias("shared"))
    found = found.withColumn("scanned", (_distinctive(F.col("n")) - (F.col("n") - F.size("shared"))).cast("int"))
    parity = _with_parity(sets).select("doc_id", "parity")
    return materialize(found.filter("scanned > 0").join(parity, "doc_id"), fresh_path(spark, "prefixes"))


def _verified(pairs: DataFrame, prefixes: DataFrame) -> DataFrame:
    """The pairs ``a < b`` whose sets are similar enough, stored."""
    side = lambda c: prefixes.select(F.col("doc_id").alias(c), F.col("n").alias(f"n_{c}"), F.col("shared").alias(f"shared_{c}"))
    both = pairs.distinct().join(side("a"), "a").join(side("b"), "b")
    overlap = F.size(F.array_intersect("shared_a", "shared_b"))
    return materialize(both.filter(180 * overlap >= 80 * (F.col("n_a") + F.col("n_b"))).select("a", "b"), fresh_path(pairs.sparkSession, "verified-links"))


def _neighbour_pairs(scanned: DataFrame, turn: int) -> DataFrame:
    """Pairs of near neighbours in the inverted lists, in an order that changes with ``turn``.

    The lists are dealt out by ranges, so a long list is spread over tasks.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle, doc, n = (batch[c].to_numpy() for c in ("shingle", "doc_id", "n"))
            parity = batch["parity"].flatten().to_numpy().view(np.uint64).reshape(-1, PARITY_WORDS)
            for step in range(1, NEIGHBOURS + 1):
                differ = np.bitwise_count(parity[step:] ^ parity[:-step]).sum(axis=1, dtype=np.int64)
                near = (shingle[step:] == shingle[:-step]) & (9 * differ <= n[step:] + n[:-step])
                x, y = doc[step:][near], doc[:-step][near]
                found = pa.table({"a": np.minimum(x, y), "b": np.maximum(x, y)}).group_by(["a", "b"]).aggregate([])
                yield from found.to_batches()

    order = F.xxhash64("doc_id", F.lit(turn))
    dealt = scanned.drop("left").withColumn("turn", order).repartitionByRange("shingle", "turn").sortWithinPartitions("shingle", "turn")
    return dealt.mapInArrow(pairs, "a long, b long")


def _heavy_links(sets: DataFrame) -> DataFrame:
    """Enough links among ``sets`` to connect all that are connected.

    Neighbours in the inverted lists are compared first, in several orders. That joins most of each group,
    however large. Then every set is compared with all sets of its lists that aren't in its group yet, but
    the sets of a list's largest group not with each other: what is left is exact.
    """
    spark = sets.sparkSession
    prefixes = _prefixes(sets)
    scanned = prefixes.select("doc_id", "n", "parity", (F.col("n") - F.size("shared")).alias("own"), F.posexplode(F.slice("shared", F.lit(1), F.col("scanned"))).alias("place", "shingle"))
    # The shingle and those after it, rarest first: no more can be common to two sets if it is the first that is.
    scanned = scanned.withColumn("left", F.col("n") - F.col("own") - F.col("place")).drop("own", "place")
    near = reduce(DataFrame.union, [_neighbour_pairs(scanned, turn) for turn in range(NEIGHBOUR_ORDERS)])
    groups = materialize(connected_components(_verified(near, prefixes)), fresh_path(spark, "list-groups"))

    labelled = scanned.join(groups, scanned["doc_id"] == groups["node"], "left").select("shingle", "doc_id", "n", "left", "parity", F.coalesce("component", "doc_id").alias("label"))
    postings = materialize(labelled, fresh_path(spark, "postings"))
    sizes = postings.groupBy("shingle", "label").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("shingle").agg(F.max_by("label", F.struct("n", "label")).alias("largest"), F.count("*").alias("labels")).filter("labels > 1")
    largest = materialize(largest.select("shingle", "largest"), fresh_path(spark, "largest-groups"))
    rest = materialize(postings.join(largest, "shingle").filter("label <> largest").drop("largest"), fresh_path(spark, "other-postings"))
    x, y = rest.alias("x"), postings.alias("y")
    differ = " + ".join(f"bit_count(x.parity[{i}] ^ y.parity[{i}])" for i in range(PARITY_WORDS))
    alike = F.expr(f"x.shingle = y.shingle and x.label <> y.label and 9 * least(x.left, y.left) >= 4 * (x.n + y.n) and 9 * ({differ}) <= x.n + y.n")
    pairs = x.join(y, alike).select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))
    return groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(_verified(pairs, prefixes))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Words are separated by white space, A-Z is lower-cased, and a set holds the different five-word
    shingles, or a shorter text's whole word sequence. Null and empty texts have no shingles and are linked
    with nothing. ``component_id`` is the smallest id that links lead to. Rows with the same id are one
    document. Rows without an id are compared with nothing and have no component. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sizes = materialize(_sets(docs, 1 << 62).select("doc_id", "n", "whole"), fresh_path(spark, "set-sizes"))
    # Equal sets are linked with their first document, which alone goes on.
    firsts = sizes.filter("doc_id is not null and n > 0").groupBy("n", "whole").agg(F.min("doc_id").alias("first"), F.count("*").alias("sets"))
    firsts = materialize(firsts, fresh_path(spark, "equal-sets"))
    equal = sizes.join(firsts.filter("sets > 1"), ["n", "whole"]).select(F.col("doc_id").alias("a"), F.col("first").alias("b")).filter("a is not null")
    open_ids = firsts.select(F.col("first").alias("doc_id")).distinct().join(_cleared_documents(docs), "doc_id", "left_anti")
    open_ids = materialize(open_ids, fresh_path(spark, "open-documents"))
    different = materialize(_sets(docs.join(open_ids, "doc_id", "left_semi")).filter("n > 0").select("doc_id", "n", "shingles"), fresh_path(spark, "different-sets"))

    small = {r["n"]: r["count"] for r in different.filter("n <= 30").groupBy("n").count().collect()}
    boundary = _boundary(small)
    heavy = different.filter(5 * F.col("n") >= 4 * (boundary + 1))  # the smallest that a heavy set can be linked with
    links = equal.union(_light_links(different, boundary)).union(_heavy_links(heavy))
    groups = materialize(connected_components(links), fresh_path(spark, "near-duplicates"))
    found = sizes.join(groups, sizes["doc_id"] == groups["node"], "left")
    return found.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest ``doc_id``. Rows without an id stay."""
    gone = near_duplicates(docs).filter("component_id <> doc_id").select(F.col("doc_id").alias("gone_id")).distinct()
    gone = materialize(gone, fresh_path(docs.sparkSession, "near-copies"))
    return docs.join(gone, docs["doc_id"] == gone["gone_id"], "left_anti")
