from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import sentencepiece
from tokenizers import Tokenizer

from quarry.llm import packing, pieces, queries
from quarry.llm.text_arrays import RUN_BYTES


def test_pieces_equal_the_library(odd_docs, no_docs, tokenizer_dir):
    model = queries.tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = odd_docs.select("text", pieces.encoded("text", model).alias("ids"))
    rows = ids.select("text", "ids", pieces.decoded("ids", model).alias("back")).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        assert r.ids == library.encode(r.text or "") and r.back == library.decode(r.ids)
    assert no_docs.select(pieces.encoded("text", model)).count() == 0


def test_pieces_of_random_texts_equal_the_library(tokenizer_dir):
    model = queries.tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    library, own, pick = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.PieceVocabulary(model), random.Random(2)
    texts = ["".join(pick.choice("aeinorst  \n.é1▁ñ語") for _ in range(pick.randrange(60))) for _ in range(3000)] + ["a" * 500, " " * 90]
    ids, ends = own.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:])] == library.encode(texts)


def check_packing(rows, texts, tokenizer_dir, limit):
    """Pieces hold each document's ids in order, and sequences are gapless."""
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    expected = Counter()
    for doc_id, text in texts:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        starts = [0, *range(len(ids) % limit or limit, len(ids), limit)]
        expected.update((doc_id, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])))
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == expected
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= limit
    return len(sequences), -(-sum(r.length for r in rows) // limit)


def test_packing_of_odd_texts(odd_docs, no_docs, tokenizer_dir):
    ranks = queries.tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    texts = [(r.doc_id, r.text) for r in odd_docs.collect()]
    for limit in (16, 2048):
        rows = packing.pack_documents(odd_docs.repartition(3), ranks, queries.SPECIAL_TOKENS, limit).collect()
        used, least = check_packing(rows, texts, tokenizer_dir, limit)
        assert used <= least + 1
    assert packing.pack_documents(no_docs, ranks).count() == 0


def test_packing_of_the_documents(spark, tables_dir, tokenizer_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text").collect()
    used, least = check_packing(queries.packed_documents(spark, tables_dir).collect(), docs, tokenizer_dir, 2048)
    assert used <= 1.01 * least + 1


def test_tokenizer_gets_texts_in_small_batches(spark, tokenizer_dir, monkeypatch):
    """However many rows a partition holds; the session's own setting is back afterwards."""
    setting, seen = "spark.sql.execution.arrow.maxRecordsPerBatch", []
    before, store = spark.conf.get(setting), packing.materialize

    def stored(pieces, path):
        sizes = spark.range(0, 5000, 1, 1).mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"n": [len(b)]}) for b in batches), "n long")
        seen.extend(r.n for r in sizes.collect())
        return store(pieces, path)

    monkeypatch.setattr(packing, "materialize", stored)
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert packing.pack_documents(docs, queries.tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)).count() == 1
    assert sum(seen) == 5000 and max(seen) <= packing.ROWS_AT_ONCE
    assert spark.conf.get(setting) == before


def test_the_plan_reaches_spark_without_python_workers(spark, tokenizer_dir, capsys):
    """Workers that only read the table of slots would take memory beside those that tokenise."""
    docs = spark.createDataFrame([(1, "some text"), (2, "another")], "doc_id long, text string")
    packing.pack_documents(docs, queries.tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)).explain()
    plan = capsys.readouterr().out
    assert "LocalTableScan" in plan and "ExistingRDD" not in plan


def test_plan_covers_every_piece_once():
    pick = random.Random(3)
    counts = {n: pick.randrange(1, 50) for n in pick.sample(range(1, 101), 40)}
    ranks = defaultdict(list)
    for length, rank, n, _, _ in packing.plan_sequences(counts, 100):
        ranks[length] += range(rank, rank + n)
    assert {k: sorted(v) for k, v in ranks.items()} == {k: list(range(n)) for k, n in counts.items()}


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_piece_digests(spark, tables_dir, tokenizer_dir):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(tokenizer_dir, "piece_bpe_32k.model"))
    texts = dict(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text").collect())
    for r in queries.document_pieces(spark, tables_dir).collect():
        ids = library.encode(texts[r.doc_id] or "")
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids)))


def test_texts_are_encoded_once(spark, tables_dir, tokenizer_dir, capsys):
    queries.document_pieces(spark, tables_dir).explain()
    assert capsys.readouterr().out.count("encoded(text") == 1


def test_fragments_of_several_runs_are_encoded_once(tokenizer_dir, monkeypatch):
    model = queries.tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    library, own, pick = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.PieceVocabulary(model), random.Random(3)
    words = ["the", "rivers", "ñandú", "日本語", "👍🏽", "▁", "x" * 40, "unbelievable\n", ""]
    texts = [None, *(" ".join(pick.choices(words, k=2000)) for _ in range(60)), "", "x" * RUN_BYTES, None, ""]
    assert sum(len((t or "").encode()) for t in texts) > 3 * RUN_BYTES
    encode, sizes = own._encode_fragments, []
    monkeypatch.setattr(own, "_encode_fragments", lambda codes, n: sizes.append(len(n)) or encode(codes, n))
    ids, ends = own.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:])] == [library.encode(t or "") for t in texts]
    once = len(own.encode(pa.array(texts[:8]))[0]) and sizes[-1]
    assert sum(sizes[:-1]) < 2 * once
    for empty in ([], [None, ""]):
        ids, ends = own.encode(pa.array(empty, pa.string()))
        assert len(ids) == 0 and ends.tolist() == [0] * (len(empty) + 1)
