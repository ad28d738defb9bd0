"""The training-data operators over a folder of tables, with the parameters used in production.

Each function has the form ``name(spark, tables_dir) -> DataFrame``. Tokenizer files are read from the
folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import block_names, labels, language, packing, pieces, quality, toxicity, url_rules, warc
from quarry.llm.phrases import collocations
from quarry.llm.shingle_join import near_duplicates
from quarry.llm.simhash import compare_with_edits, count_within_radius
from quarry.llm.suffixes import without_repeated_passages
from quarry.llm.whitening import whitened_components
from quarry.session import fresh_path, materialize
from quarry.sources.tables import read_table

#: Sites with a fixed verdict.
SITE_RULES = (
    url_rules.site_rule("allow", "com/"),
    url_rules.site_rule("block", "example.com/en/"),
    url_rules.site_rule("allow", "www.example.com/en/"),
    url_rules.site_rule("block", "net/es/"),
    url_rules.site_rule("block", "net/fr/"),
)
#: A score from which a classifier predicts 1.
PREDICT_AT = 0.7
#: The byte-level tokenizer's end-of-text marker, which keeps its id where it occurs in a text.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
#: Bits by which fingerprints of edited copies differ at most. Of the different texts whose five-word shingles
#: have a Jaccard similarity of 0.8 or more, 99.8% lie within it (median 13); unrelated texts hardly ever do.
NEAR_BITS = 23


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def _digest(c: Column) -> Column:
    return F.sha2(c.cast("binary"), 256)


def page_archive_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and index the captures; copies of a payload are revisits."""
    index = warc.archive_pages(read_table(spark, tables_dir, "pages"))
    first = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return index.select(*first, *[c for c in index.columns if c not in first])


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out to measure it."""
    docs, marks = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = lambda: labels.fold("doc_id", 3) == 1
    model = toxicity.fit_toxicity(docs, marks.filter(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= PREDICT_AT).cast("int"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the labels is held out to measure it."""
    docs, marks = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = lambda: labels.fold("doc_id", 4) == 2
    model = quality.fit_quality(docs, marks.filter(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= PREDICT_AT).cast("int"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a fifth of the documents is held out to measure it."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = lambda: labels.fold("doc_id", 5) == 0
    model = language.fit_languages(docs.filter(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), model.identify("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as tokens, packed into sequences of 2048."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"), SPECIAL_TOKENS)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_rules.judge_urls(read_table(spark, tables_dir, "pages"), SITE_RULES + url_rules.UNWANTED)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    model = tokenizer_file("piece_bpe_32k.model")
    found = pieces.decoded(pieces.encoded("text", model), model, with_ids=True)
    return read_table(spark, tables_dir, "documents").select("doc_id", found.alias("found")).select(
        "doc_id",
        F.size("found.ids").cast("long").alias("n_tokens"),
        _digest(F.array_join(F.col("found.ids").cast("array<string>"), ",")).alias("ids_sha256"),
        _digest(F.col("found.text")).alias("decoded_sha256"),
    )


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the one that stays for its text."""
    return block_names.exact_copies(read_table(spark, tables_dir, "documents"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies.

    For every fiftieth id, ``near_documents`` is the number of documents within ``NEAR_BITS``, itself included.
    """
    found = compare_with_edits(read_table(spark, tables_dir, "documents"))
    marks = materialize(found, fresh_path(spark, "fingerprints"))
    asked = F.col("doc_id") % 50 == 0
    near = count_within_radius(marks, marks.filter(asked), NEAR_BITS).withColumnRenamed("n", "near_documents")
    near = materialize(near, fresh_path(spark, "near-fingerprints"))
    return marks.join(near, "fingerprint", "left").select(*marks.columns, F.when(asked, F.col("near_documents")).alias("near_documents"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that occur earlier in the corpus."""
    found = without_repeated_passages(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first sixteen whitened components of every embedding."""
    return whitened_components(read_table(spark, tables_dir, "embeddings"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language that stick together most."""
    return collocations(read_table(spark, tables_dir, "documents"))
