from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from quarry.llm.phrases import FILTER_BITS, TASKS_PER_CORE, _filter_of, _ngram_counts, _passes, _phrase_counts, collocations, frequent
from quarry.sources.tables import read_table

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_counting(rows: list[tuple[str | None, str | None]], threshold: int, top: int) -> list[tuple]:
    """The same result from counts of all phrases in memory."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if len(p) > 1 and a >= threshold}
        inside = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= found[p[i:j]]}
        ranked = []
        for p, a in often.items():
            if p not in inside:
                score, _, l, r = min((1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


@pytest.mark.parametrize("capacity", [1 << 20, 1000])
def test_collocations_equal_counting_all_phrases(spark, capacity):
    rng = random.Random(2)
    word = lambda: rng.choice(["Of", "the", "ünit", "ÉTÉ", "a-b", "日本", "x" * 300, "new", "york", "city", "<b>", str(rng.randrange(900))])
    text = lambda n: "".join(word() + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", " ", "; "]) for _ in range(n))
    rows = [(rng.choice(["en", "en", "en", "fr", None]), text(rng.randrange(60)) + rng.choice(["New York City hall ", ""])) for _ in range(400)]
    rows += [("en", None), ("en", ""), ("de", " \t.,"), ("", "one two one two one two one two one two one two"), ("fr", text(9000))]
    docs = spark.createDataFrame([(*r, 1, "a") for r in rows], "lang string, text string, n int, phrase string").repartition(4)
    assert sorted(map(tuple, collocations(docs, 6, 40, capacity).collect())) == by_counting(rows, 6, 40)
    assert collocations(docs.filter("false")).collect() == []


def test_collocations_of_a_table_equal_counting_all_phrases(spark, tables_dir):
    docs = read_table(spark, tables_dir, "documents")
    assert sorted(map(tuple, collocations(docs).collect())) == by_counting([tuple(r) for r in docs.select("lang", "text").collect()], 100, 2000)


def test_phrase_counts_do_not_grow_with_the_parts_of_the_input(spark):
    docs = spark.createDataFrame([("en", "alpha beta")] * 400, "lang string, text string").repartition(40)
    everything = spark.sparkContext.broadcast(np.full(FILTER_BITS // 8, 255, np.uint8))
    rows = _phrase_counts(docs, everything).filter("words = 2").collect()
    assert sum(r["n"] for r in rows) == 400
    assert len(rows) <= TASKS_PER_CORE * spark.sparkContext.defaultParallelism


def test_short_hashes_lead_to_the_places_of_the_whole_ones(spark):
    words = [f"w{i}" for i in range(500)]
    found = _ngram_counts(spark.createDataFrame([("en", " ".join(words))] * 3, "lang string, text string").repartition(2), range(1, 2), None)
    assert found.schema["hash"].dataType.simpleString() == "int"
    assert sum(r["n"] for r in found.collect()) == 3 * len(words)
    known = spark.sparkContext.broadcast(_filter_of(found))
    counted = {r["phrase"]: 0 for r in _phrase_counts(spark.createDataFrame([("en", ". ".join(words))], "lang string, text string"), known).filter("words = 1").collect()}
    assert counted.keys() == set(words)
    assert _passes(known.value, np.arange(FILTER_BITS, dtype=np.uint64)).sum() <= len(words)


def test_summary_keeps_all_frequent_items():
    rng = np.random.default_rng(5)
    items = np.r_[rng.integers(0, 5000, 20000), np.repeat(np.arange(10000, 10020), 60)]
    rng.shuffle(items)
    capacity = len(items) // 50 + 1
    hashes, counts, lost = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
    for part in np.array_split(items, 40):
        hashes, counts, lost = frequent(np.r_[hashes, part], np.r_[counts, np.ones(len(part), np.int64)], lost, capacity, 50)
        assert len(hashes) <= capacity
    assert 0 < lost < 50 and set(range(10000, 10020)) <= set(hashes.tolist())
