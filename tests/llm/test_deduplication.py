from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np

from quarry.llm import queries, shingle_join
from quarry.llm.block_names import exact_copies, without_copies
from quarry.llm.components import connected_components
from quarry.llm.shingle_join import near_duplicates, needed_overlap, without_near_duplicates

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_copies(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").translate(LOWER)].append(doc_id)
    return sorted(
        (str(i), str(max((x for x in ids if x is not None), default=None)), len(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    )


def found_copies(frame):
    return sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in frame.collect())


def test_exact_copies_equal_grouping_by_text(odd_docs):
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    for block_bytes, hash_bits in ((4096, 64), (5, 64), (7, 2)):  # two bits make different blocks share hashes
        found = exact_copies(odd_docs, block_bytes, hash_bits)
        assert found_copies(found) == plain_copies(rows)
        assert found.filter("kept").count() == len({(t or "").translate(LOWER) for _, t in rows})


def test_exact_copies_on_the_documents(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    assert found_copies(queries.document_copies(spark, tables_dir)) == plain_copies([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])


def test_without_copies_keeps_columns_and_one_row_for_each_text(odd_docs, no_docs):
    kept = without_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    texts = [(r.text or "").translate(LOWER) for r in kept.collect()]
    assert len(texts) == len(set(texts)) == len({(r.text or "").translate(LOWER) for r in odd_docs.collect()})
    assert without_copies(no_docs).count() == 0


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def plain_components(rows):
    sets = [(i, shingles(t)) for i, t in rows if i is not None]
    parent = {i: i for i, _ in sets}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                x, y = find(i), find(j)
                parent[max(x, y)] = min(x, y)
    return sorted((i, len(s), find(i)) for i, s in sets)


def found_components(frame):
    return sorted((r.doc_id, r.n_shingles, r.component_id) for r in frame.collect() if r.doc_id is not None)


def test_near_duplicates_of_odd_texts(odd_docs, no_docs):
    assert found_components(near_duplicates(odd_docs)) == plain_components([(r.doc_id, r.text) for r in odd_docs.collect()])
    assert near_duplicates(no_docs).count() == 0


def test_near_duplicates_equal_comparing_all_pairs(spark):
    """Groups of edited copies around the limit, of all sizes, so that light, heavy and mixed pairs occur."""
    pick, rows = random.Random(5), []
    for _ in range(25):
        words = [f"w{pick.randrange(10**6)}" for _ in range(pick.choice([3, 6, 9, 12, 14, 17, 20, 40, 120]))]
        for _ in range(pick.randrange(1, 14)):
            copy = list(words)
            for _ in range(pick.randrange(0, 2 + len(words) // 30)):
                copy[pick.randrange(len(copy))] = f"e{pick.randrange(50)}"
            rows.append((len(rows), " ".join(copy + ["end"] * pick.randrange(2))))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = plain_components(rows)
    assert len({c for _, _, c in expected}) < len(rows)
    assert found_components(near_duplicates(docs)) == expected
    assert without_near_duplicates(docs).count() == len({c for _, _, c in expected})


def test_near_duplicates_with_scattered_ids(spark):
    """Ids spread over all 64 bits, as hashes are, with many texts that share one passage."""
    passage = " ".join(f"p{i}" for i in range(30))
    pick = random.Random(8)
    texts = [f"{passage} " + " ".join(f"o{pick.randrange(10**6)}" for _ in range(pick.choice([1, 3, 5, 8, 40]))) for _ in range(300)]
    rows = [(pick.randrange(-(2**63), 2**63), t) for t in texts + texts[:20]]
    found = found_components(near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")))
    assert found == plain_components(rows) and 1 < len({c for _, _, c in found}) < 300


def test_needed_overlap_is_the_least_that_reaches_the_limit():
    for a in range(1, 40):
        for b in range(1, 40):
            o = needed_overlap(a, b)
            assert 100 * o >= 80 * (a + b - o) and 100 * (o - 1) < 80 * (a + b - o + 1)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 200 + i) for i in range(50)] + [(7, 7)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in [100, *range(200, 250)]}


def test_parity_bits_never_differ_in_more_places_than_the_sets():
    draw = np.random.default_rng(3)
    for size in (0, 1, 40, 900):
        for changed in (0, 1, size // 10, size):
            one = draw.integers(0, 1 << 63, size + changed, dtype=np.uint64)
            a, b = (shingle_join._parity_bits(s).view(np.uint64) for s in (one[:size], one[changed:]))
            assert np.bitwise_count(a ^ b).sum() <= len(np.setxor1d(one[:size], one[changed:]))
