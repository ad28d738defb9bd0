from __future__ import annotations

from tokenizers import Tokenizer

import corpus_pipeline
from quarry.sources.tables import read_table


def _run(spark, tables_dir, path, docs):
    docs.write.parquet(f"{path}/documents.parquet")
    read_table(spark, tables_dir, "labels").write.parquet(f"{path}/labels.parquet")
    return corpus_pipeline.run(spark, str(path))


def test_documents_come_out_as_packed_tokens(spark, tables_dir, tokenizer_dir, tmp_path):
    docs = read_table(spark, tables_dir, "documents")
    rows = _run(spark, tables_dir, tmp_path, docs).orderBy("doc_id", "piece").collect()
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    ids: dict[int, list[int]] = {}
    for r in rows:
        assert r["length"] == len(r["ids"]) <= 2048
        ids.setdefault(r["doc_id"], []).extend(r["ids"])
    assert len(set(texts)) / 2 < len(ids) < len(texts)
    assert len({texts[i] for i in ids}) == len(ids)
    for doc_id, own in ids.items():
        assert own == tokenizer.encode(texts[doc_id], add_special_tokens=False).ids + [0]
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 2048


def test_odd_and_no_documents(spark, tables_dir, odd_docs, no_docs, tmp_path):
    texts = {r["text"] for r in odd_docs.collect()}
    assert 0 < _run(spark, tables_dir, tmp_path / "odd", odd_docs).select("doc_id").distinct().count() < len(texts)
    assert _run(spark, tables_dir, tmp_path / "none", no_docs).collect() == []
