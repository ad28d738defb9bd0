"""Exact deduplication by deterministic block naming.

Texts are cut into blocks of a fixed size. Equal blocks get the same integer name and different blocks
different ones; then neighbouring names are named in pairs, again and again, until each document has one
name. A name is a hash and the content's place among the sorted different contents with that hash. So it
is free of collisions, whatever the hash, and only blocks that do collide are ever looked up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import fresh_path, materialize

BLOCK_BYTES = 4096


def ascii_lower(text: str | Column) -> Column:
    """The text with A-Z, and nothing else, in lower case; null becomes empty."""
    return F.coalesce(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def _named(rows: DataFrame, hash_bits: int) -> DataFrame:
    """Replace ``content`` by its ``name``; equal contents, and only they, have equal names.

    Contents are collected by hash with map-side sets, so copies don't add up in a task. The sorted sets
    are needed only where different contents share a hash; that table is almost always empty.
    """
    hashed = rows.withColumn("hash", F.shiftright(F.xxhash64("content"), 64 - hash_bits))
    shared = hashed.groupBy("hash").agg(F.sort_array(F.collect_set("content")).alias("contents")).filter(F.size("contents") > 1)
    shared = materialize(shared, fresh_path(rows.sparkSession, "shared-hashes"))
    place = F.coalesce(F.array_position("contents", F.col("content")) - 1, F.lit(0))
    return hashed.join(shared, "hash", "left").withColumn("name", F.struct("hash", place.alias("place"))).drop("hash", "content", "contents")


def document_names(docs: DataFrame, block_bytes: int = BLOCK_BYTES, hash_bits: int = 64) -> DataFrame:
    """One row per row of ``docs``: ``row``, ``doc_id``, ``text_sha256``, ``n_bytes`` and its ``level`` and ``name``.

    Two rows have the same level and name exactly if their texts are equal but for the case of A-Z.
    """
    spark = docs.sparkSession
    text = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", ascii_lower(F.col("text").cast("string")).cast("binary").alias("bytes"))
    size = F.octet_length("bytes")
    starts = F.sequence(F.lit(1), F.greatest(size, F.lit(1)), F.lit(block_bytes))
    cut = F.transform(starts, lambda at: F.substring(F.col("bytes"), at, F.lit(block_bytes)))
    whole = text.select("row", "doc_id", F.sha2("bytes", 256).alias("text_sha256"), size.alias("n_bytes"), F.posexplode(cut).alias("place", "content"))
    rows = materialize(_named(whole, hash_bits), fresh_path(spark, "block-names"))
    keys, level, finished = ["row", "doc_id", "text_sha256", "n_bytes"], 0, []
    longest = rows.agg(F.max("place")).first()[0] or 0
    while True:
        blocks = F.ceil(F.greatest(F.col("n_bytes"), F.lit(1)) / (block_bytes << level))
        finished.append(rows.filter(blocks == 1).select(*keys, F.lit(level).alias("level"), "name"))
        if longest >> level == 0:
            break
        side = lambda odd: F.max(F.when(F.col("place") % 2 == odd, F.col("name")))
        pairs = rows.filter(blocks > 1).groupBy(*keys, F.floor(F.col("place") / 2).alias("half")).agg(side(0).alias("left"), side(1).alias("right"))
        pairs = pairs.select(*keys, F.col("half").alias("place"), F.struct("left", "right").alias("content"))
        level += 1
        rows = materialize(_named(pairs, hash_bits), fresh_path(spark, "pair-names"))
    out = finished[0]
    for more in finished[1:]:
        out = out.unionByName(more)
    return out


def exact_copies(docs: DataFrame, block_bytes: int = BLOCK_BYTES, hash_bits: int = 64) -> DataFrame:
    """For each row of ``docs`` the row that stays for its text: the one with the largest ``doc_id``.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. Null texts are empty
    texts. Null ids come before all others. Of repeated rows with the same id and text one is kept. Other
    columns of ``docs`` are ignored, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    names = materialize(document_names(docs, block_bytes, hash_bits), fresh_path(spark, "document-names"))
    last = F.max(F.struct("doc_id", "row")).alias("last")
    # Stored, so that a text with very many copies can be split over tasks in the join.
    groups = materialize(names.groupBy("level", "name").agg(last, F.count("*").alias("group_size")), fresh_path(spark, "copy-groups"))
    found = names.join(groups, ["level", "name"])
    return found.select("doc_id", F.col("last.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("last.row")).alias("kept"), "text_sha256")


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`exact_copies` keeps, with all their columns."""
    own = docs.columns
    kept = exact_copies(docs).filter("kept").select(F.col("doc_id").alias("_kept_id"), F.col("text_sha256").alias("_kept_digest"))
    kept = materialize(kept, fresh_path(docs.sparkSession, "kept-documents"))
    keyed = docs.withColumn("_digest", F.sha2(ascii_lower(F.col("text").cast("string")).cast("binary"), 256))
    found = keyed.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept_id")) & (F.col("_digest") == F.col("_kept_digest")), "left_semi")
    # Rows with the same id and text are rare; only they are compared with each other.
    again = materialize(found.groupBy("doc_id", "_digest").count().filter("count > 1").select(F.col("doc_id").alias("_kept_id"), F.col("_digest").alias("_kept_digest")), fresh_path(docs.sparkSession, "repeated-rows"))
    same = F.col("doc_id").eqNullSafe(F.col("_kept_id")) & (F.col("_digest") == F.col("_kept_digest"))
    if again.isEmpty():
        return found.select(*own)
    return found.join(again, same, "left_anti").unionByName(found.join(again, same, "left_semi").dropDuplicates(["doc_id", "_digest"])).select(*own)
