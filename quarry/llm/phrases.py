"""Collocations: phrases whose words occur together far more often than their parts explain.

Only phrases above a frequency threshold count, but most of a corpus's n-grams occur once or twice. So
frequent ones are first found among hashes: n-grams are dealt out by hash, and each share keeps a
Misra-Gries summary, whose losses stay below the threshold, so no frequent n-gram is missed. These hashes
have 32 bits: n-grams that share one only add up, and fewer bytes are shuffled. Longer
n-grams are looked at only where all their shorter ones may be frequent. A last pass counts exactly what is
left, by its text.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.text_arrays import document_runs, gathered, mixed, same_slices, text_bytes, word_hashes
from quarry.session import fresh_path, materialize, shuffles_freed

LONGEST = 5
#: Occurrences from which a phrase is a candidate.
THRESHOLD = 100
#: Phrases returned for each language.
TOP = 2000
#: N-grams that a summary holds, at least.
CAPACITY = 1 << 20
#: Frequent n-grams are remembered as bits by hash. A larger corpus lets more others pass, which are then counted in vain.
FILTER_BITS = 1 << 26
#: Single words are parts of very many phrases, so each stands in so many places when phrases look up their parts.
WORD_COPIES = 32
#: Tasks for each core that count phrases by their text.
TASKS_PER_CORE = 2

_BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_BETWEEN = _BREAKS | np.isin(np.arange(256), list(b" \t"))
_FILTER_ROW = 1 << 15


def frequent(hashes: np.ndarray, counts: np.ndarray, lost: int, capacity: int, threshold: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Misra-Gries summary of weighted items (repeats allowed): items, counts, and what each count may lack.

    To get down to ``capacity`` items, all counts fall by the largest that has to go. That happens only while
    ``lost`` stays below ``threshold``. It always does if the capacity exceeds the items' mass divided by the
    threshold; a summary that is too small for its mass grows instead.
    """
    hashes, which = np.unique(hashes, return_inverse=True)
    counts = np.bincount(which, counts, len(hashes)).astype(np.int64)
    if len(hashes) > capacity:
        cut = int(np.partition(counts, len(counts) - capacity - 1)[len(counts) - capacity - 1])
        if lost + cut < threshold:
            stay = counts > cut
            return hashes[stay], counts[stay] - cut, lost + cut
    return hashes, counts, lost


def _summaries(ngrams: DataFrame, mass: int, capacity: int, threshold: int) -> DataFrame:
    """``hash`` of all n-grams (``hash``, ``n``) that may occur ``threshold`` times, of all in all ``mass`` occurrences."""

    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, lost, waiting, rows = (np.zeros(0, np.int32), np.zeros(0, np.int64)), 0, [], 0
        for batch in batches:
            waiting.append((batch["hash"].to_numpy(), batch["n"].to_numpy()))
            rows += len(batch)
            if rows > capacity:
                *held, lost = frequent(*map(np.concatenate, zip(held, *waiting)), lost, capacity, threshold)
                waiting, rows = [], 0
        hashes, counts, lost = frequent(*map(np.concatenate, zip(held, *waiting)), lost, capacity, threshold)
        yield pa.RecordBatch.from_arrays([pa.array(hashes[counts + lost >= threshold])], ["hash"])

    # Twice the shares that the mass asks for, as hashes don't deal it out evenly.
    shares = max(int(ngrams.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-2 * mass // (capacity * threshold)))
    return ngrams.repartition(shares, "hash").mapInArrow(summary, "hash int")


def _filter_of(hashes: DataFrame) -> np.ndarray:
    """For each of ``FILTER_BITS`` places, whether a hash falls there."""
    place = F.pmod("hash", F.lit(FILTER_BITS))
    with shuffles_freed(hashes.sparkSession):
        rows = hashes.groupBy(F.floor(place / _FILTER_ROW).alias("row")).agg(F.bitmap_construct_agg(place % _FILTER_ROW).alias("bits")).collect()
    out = np.zeros((FILTER_BITS // _FILTER_ROW, _FILTER_ROW // 8), np.uint8)
    for r in rows:
        out[r["row"]] = np.frombuffer(r["bits"], np.uint8)
    return out.ravel()


def _passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes % np.uint64(FILTER_BITS)
    return bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1


def _words(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
    """For runs of a batch's texts: bytes, word hashes, starts, ends, numbers of the words' pieces, and rows."""
    data, offsets = text_bytes(batch["text"], lower=True)
    for a, b in document_runs(offsets):
        run, own = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        hashes, starts, ends, bounds = word_hashes(run, own, _BETWEEN)
        row = np.repeat(np.arange(a, b), np.diff(bounds))
        yield run, hashes, starts, ends, np.cumsum(_BREAKS[run])[starts] + row, row


def _language_numbers(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Each row's language as a number within the batch, a hash for each number, and the languages."""
    found = batch["lang"].dictionary_encode()
    names = found.dictionary.to_pylist()
    sums = [int.from_bytes(blake2b(name.encode(), digest_size=8).digest()) for name in names]
    return found.indices.to_numpy(), np.array(sums, np.uint64), names


def _longer(hashes: np.ndarray, words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of n-grams of ``size`` words from those of one word less and the words'."""
    return mixed(hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[size - 1 :])


def _ngram_counts(docs: DataFrame, sizes: range, known: Broadcast | None) -> DataFrame:
    """``hash`` and ``n`` of n-grams, counted within each task, whose n-grams of one and two words may all be frequent.

    ``hash`` is the lower half of the n-gram's hash, which holds its place among the ``FILTER_BITS``.
    """

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting, rows = (np.zeros(0, np.uint32), np.zeros(0, np.int64)), [], 0

        def emptied() -> tuple[np.ndarray, np.ndarray]:
            hashes, which = np.unique(np.concatenate([held[0], *(w[0] for w in waiting)]), return_inverse=True)
            return hashes, np.bincount(which, np.concatenate([held[1], *(w[1] for w in waiting)]), len(hashes)).astype(np.int64)

        out = lambda pair: pa.RecordBatch.from_arrays([pa.array(pair[0].view(np.int32)), pa.array(pair[1])], ["hash", "n"])
        for batch in batches:
            number, language, _ = _language_numbers(batch)
            for _, words, _, _, piece, row in _words(batch):
                hashes = mixed(words + language[number[row]]) if len(words) else words
                fits = np.ones(len(words), bool)
                for size in range(1, sizes.stop):
                    if size > 1:
                        hashes = _longer(hashes, words, size)
                        fits = fits[:-1] & fits[1:] & (piece[size - 1 :] == piece[: len(piece) - size + 1])
                    if size in sizes:
                        same = np.unique(hashes[fits].astype(np.uint32), return_counts=True)
                        waiting.append(same)
                        rows += len(same[0])
                    elif len(fits):
                        fits &= _passes(known.value, hashes)
                    if len(hashes) < 2:
                        break
            if rows > 1 << 21:
                held, waiting, rows = emptied(), [], 0
                if len(held[0]) > 1 << 21:
                    yield out(held)
                    held = held[0][:0], held[1][:0]
        yield out(emptied())

    return docs.mapInArrow(counts, "hash int, n long")


def _phrase_counts(docs: DataFrame, known: Broadcast) -> DataFrame:
    """``lang``, ``words``, ``phrase`` and ``n`` of what may be frequent, and all words of a language as a phrase of none.

    Counted within each task. Nearly every task meets nearly every frequent phrase, so a few tasks for each
    core read all texts: with one for each part of the input, the rows would grow with parts times phrases.
    """

    def joined(tables: list[pa.Table]) -> pa.Table:
        summed = pa.concat_tables(tables).group_by(["lang", "words", "phrase"]).aggregate([("n", "sum")])
        return summed.rename_columns({"n_sum": "n"}).select(["lang", "words", "phrase", "n"])

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: list[pa.Table] = []
        for batch in batches:
            number, language, names = _language_numbers(batch)
            names = pa.array(names, pa.string())
            for data, words, starts, ends, piece, row in _words(batch):
                if not len(words):
                    continue
                # Words one after another, each followed by a space; so any phrase is one slice.
                flat, bounds = gathered(np.r_[data, np.uint8(32)], np.r_[np.c_[starts, ends + 1].ravel(), 0], np.arange(0, 2 * len(starts), 2))
                flat[bounds[1:] - 1] = 32
                word, _ = same_slices(flat, bounds)
                total = np.bincount(number[row], minlength=len(names))
                tables.append(pa.table({"lang": names, "words": pa.array(np.zeros(len(names), np.int32)), "phrase": pa.array([""] * len(names)), "n": pa.array(total)}))
                hashes, fits = mixed(words + language[number[row]]), np.ones(len(words), bool)
                same = number[row].astype(np.int64)
                for size in range(1, LONGEST + 1):
                    if size > 1:
                        hashes = _longer(hashes, words, size)
                        fits = fits[:-1] & fits[1:] & (piece[size - 1 :] == piece[: len(piece) - size + 1])
                        same = same[:-1]
                    fits &= _passes(known.value, hashes)
                    at = np.flatnonzero(fits)
                    if not len(at):
                        break
                    # Numbers of the phrases without their last word, and of that word: equal pairs are equal phrases.
                    codes, _ = pd.factorize(same[at] * (word.max() + 1) + word[at + size - 1])
                    same = np.zeros(len(fits), np.int64)
                    same[at] = codes
                    first = np.zeros(codes.max() + 1, np.int64)
                    first[codes[::-1]] = at[::-1]
                    text, offsets = gathered(flat, np.r_[np.c_[bounds[first], bounds[first + size] - 1].ravel(), 0], np.arange(0, 2 * len(first), 2))
                    phrase = pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(text))
                    lang = names.take(pa.array(number[row[first]]))
                    tables.append(pa.table({"lang": lang, "words": pa.array(np.full(len(first), size, np.int32)), "phrase": phrase, "n": pa.array(np.bincount(codes))}))
                    if len(fits) < 2:
                        break
                if sum(map(len, tables)) > 1 << 20:
                    tables = [joined(tables)]
                    if len(tables[0]) > 1 << 19:
                        yield from tables.pop().to_batches()
        if tables:
            yield from joined(tables).to_batches()

    tasks = TASKS_PER_CORE * docs.sparkSession.sparkContext.defaultParallelism
    return docs.coalesce(tasks).mapInArrow(counts, "lang string, words int, phrase string, n long")


def frequent_phrases(docs: DataFrame, threshold: int = THRESHOLD, capacity: int = CAPACITY) -> DataFrame:
    """Exact counts of all phrases of one to five words that occur at least ``threshold`` times in their language.

    Returns ``lang``, ``words``, ``phrase`` and ``n``, and for each language a row with no words and the count of all.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    most_words = (docs.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0) // 2
    bits, known = np.zeros(FILTER_BITS // 8, np.uint8), None
    for sizes in (range(1, 2), range(2, 3), range(3, LONGEST + 1)):
        found = _summaries(_ngram_counts(docs, sizes, known), most_words * len(sizes), capacity, threshold)
        bits = bits | _filter_of(found)
        known = spark.sparkContext.broadcast(bits)
    phrases = _phrase_counts(docs, known).groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))
    return materialize(phrases.filter((F.col("words") == 0) | (F.col("n") >= threshold)), fresh_path(spark, "frequent-phrases"))


def collocations(docs: DataFrame, threshold: int = THRESHOLD, top: int = TOP, capacity: int = CAPACITY) -> DataFrame:
    """The ``top`` phrases of two to five words in each language that stick together most.

    Texts are lower-cased (A-Z) and split at punctuation and line ends into pieces, and these at spaces and
    tabs into words. A phrase counts where it stands within a piece. It is cut in two where its parts
    explain it best: ``score`` is how many thousandths of the chance frequency it has there, ``l`` and ``r``
    are the parts' counts, ``a`` its own and ``n`` all words of the language. A phrase that never occurs
    outside a longer one is left out. Null texts are empty and null languages ``und``. Ids and other columns
    are ignored, so repeated rows count again. An empty table gives no rows.
    """
    spark = docs.sparkSession
    counts = frequent_phrases(docs, threshold, capacity)
    # At most one row for each language.
    totals = counts.filter("words = 0").select("lang", F.col("n").alias("all_words"))
    found = counts.filter("words > 1").withColumn("parts", F.split("phrase", " "))
    text = lambda start, length: F.array_join(F.slice("parts", start, length), " ")

    inner = F.explode(F.array(text(F.lit(1), F.col("words") - 1), text(F.lit(2), F.col("words") - 1)))
    covered = found.filter("words > 2").select("lang", inner.alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    free = found.join(covered, ["lang", "phrase"], "left").filter("longer is null or longer < n").drop("longer")

    copies = F.when(F.col("words") == 1, F.sequence(F.lit(0), F.lit(WORD_COPIES - 1))).otherwise(F.array(F.lit(0)))
    parts = counts.filter(f"words between 1 and {LONGEST - 1}").select("lang", F.col("phrase").alias("part"), F.col("n").alias("part_n"), F.explode(copies).alias("copy"))
    cuts = free.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    for side, part, size in (("l", text(F.lit(1), F.col("cut")), F.col("cut")), ("r", text(F.col("cut") + 1, F.col("words") - F.col("cut")), F.col("words") - F.col("cut"))):
        copy = F.when(size == 1, F.pmod(F.hash("phrase"), F.lit(WORD_COPIES))).otherwise(0)
        cuts = cuts.withColumn("part", part).withColumn("copy", copy).join(parts, ["lang", "part", "copy"]).withColumnRenamed("part_n", side).drop("part", "copy")
    cuts = cuts.join(F.broadcast(totals), "lang")
    score = F.expr("cast(cast(1000 as decimal(4, 0)) * n as decimal(38, 0)) * cast(all_words as decimal(20, 0)) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    best = cuts.withColumn("score", score).groupBy("lang", "phrase", "n", "all_words").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    best = best.select("lang", "phrase", F.col("n").alias("a"), "best.l", "best.r", F.col("all_words").alias("n"), "best.score")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First within shares of a language, so that none is ranked whole in one task.
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    share = best.withColumn("share", F.pmod(F.hash("phrase"), F.lit(shares)))
    share = share.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))).filter(F.col("rank") <= top)
    ranked = share.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).filter(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
