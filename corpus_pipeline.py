"""From raw documents to packed training sequences, in stages that are each written and read again.

Every stage takes ``(spark, docs, tables_dir)`` and works on what the one before it kept. All but the last
return rows of ``docs`` with its columns.

Null texts count as empty and empty texts have no letters, so both go in the language stage. Of rows that
repeat a text one stays, whatever their ids. An empty table gives no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm import language, quality
from quarry.llm.block_names import without_copies
from quarry.llm.packing import pack_documents
from quarry.llm.queries import SPECIAL_TOKENS, tokenizer_file
from quarry.llm.shingle_join import without_near_duplicates
from quarry.session import fresh_path, materialize
from quarry.sources.tables import read_table

#: Documents less likely to be of good quality than this go. Doubtful ones stay.
LEAST_QUALITY = 0.1


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labelled ones, doesn't reject."""
    model = quality.fit_quality(docs, read_table(spark, tables_dir, "labels"))
    return docs.filter(model.score("text") >= LEAST_QUALITY)


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in one of the languages that the profiles know."""
    return docs.filter(language.fit_known_languages(docs).include("text"))


def different_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return without_copies(docs)


def different_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents as token ids (``ids``), with their places in sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"), SPECIAL_TOKENS, keep_ids=True)


STAGES = [
    ("quality classifier", good_quality),
    ("language", known_language),
    ("exact copies", different_texts),
    ("near-duplicates", different_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored before the next stage reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), fresh_path(spark, "pipeline-stage"))
    return docs
