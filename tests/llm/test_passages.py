from __future__ import annotations

import hashlib
import random

from quarry.llm.suffixes import PASSAGE_BYTES, without_repeated_passages
from quarry.sources.tables import read_table


def by_comparison(docs: list[tuple[int, str | None]]) -> list[tuple]:
    """The same result from a set of all passages seen so far."""
    seen, out = set(), []
    for doc_id, text in sorted(docs, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - PASSAGE_BYTES + 1):
            passage = data[i : i + PASSAGE_BYTES]
            if passage in seen:
                gone[i : i + PASSAGE_BYTES] = [True] * PASSAGE_BYTES
            seen.add(passage)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        out.append((doc_id, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


def found(docs) -> list[tuple]:
    rows = without_repeated_passages(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    return sorted((tuple(r) for r in rows), key=lambda r: (r[0] is not None, r))


def test_repeated_passages_equal_comparing_all(spark):
    rng = random.Random(4)
    words = lambda n: " ".join(rng.choice(["ab", "the", "Ünder", "x", "of 日本"]) + str(rng.randrange(300)) for _ in range(n))
    shared = [words(40) for _ in range(4)] + ["z" * 150, "ab" * 90, "q" * 99, "r" * 100]
    docs = [(i, words(rng.randrange(30)) + rng.choice(shared)[rng.randrange(9) :] + words(rng.randrange(9)) + rng.choice(shared)) for i in range(150)]
    docs += [(200, docs[3][1]), (-5, docs[3][1]), (201, None), (202, ""), (203, "s" * 5000), (204, "s" * 99), (205, shared[0] + shared[0])]
    assert found(spark.createDataFrame(docs, "doc_id long, text string").repartition(5)) == by_comparison(docs)


def test_repeated_passages_of_a_table_equal_comparing_all(spark, tables_dir):
    docs = read_table(spark, tables_dir, "documents")
    assert found(docs) == by_comparison([(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()])


def test_odd_rows_have_a_result_each(spark, odd_docs, no_docs):
    rows = found(odd_docs)
    assert len(rows) == odd_docs.count() and rows[0][0] is None
    first = {r[0]: r for r in rows}
    assert first[12][1:4] == (30000, 29990, 1)  # "long text " over and over: its first turn stays
    assert first[13][1:4] == (9000, 8999, 1)
    assert found(no_docs) == []
