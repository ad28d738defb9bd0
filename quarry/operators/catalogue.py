"""One clean record per artist from repeated and conflicting rows.

Everything is aggregated before it is joined, so an artist or a tag that holds a large part of all rows
reaches each join as one row per task at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.tags import trim_spaces
from quarry.session import fresh_path, materialize

#: Common tags are looked up for very many artists, so each stands in so many places.
TAG_COPIES = 16


def _filled(c: str | Column) -> Column:
    """Text without spaces around it; NULL if nothing is left."""
    return F.nullif(trim_spaces(F.col(c) if isinstance(c, str) else c), F.lit(""))


def _filled_items(c: str) -> Column:
    return F.filter(F.transform(c, _filled), lambda item: item.isNotNull())


def united_tags(versions: DataFrame) -> DataFrame:
    """``mdid`` and its ``tags``, sorted, each in the spelling that occurs most in all rows (ties: the smallest).

    ``versions`` holds the different rows and their number in ``copies``. Tags that differ only by case are one.
    """
    items = versions.select("mdid", "copies", F.explode(_filled_items("tags_lastfm")).alias("tag"))
    spellings = items.groupBy(F.lower("tag").alias("key"), "tag").agg(F.sum("copies").alias("n"))
    # The first of the order: most occurrences, then the smallest text.
    best = spellings.groupBy("key").agg(F.min(F.struct((-F.col("n")).alias("less"), "tag")).alias("best"))
    best = best.select("key", F.col("best.tag").alias("spelling"), F.explode(F.sequence(F.lit(0), F.lit(TAG_COPIES - 1))).alias("copy"))
    own = items.select("mdid", F.lower("tag").alias("key")).distinct().withColumn("copy", F.pmod(F.hash("mdid"), F.lit(TAG_COPIES)))
    return own.join(best, ["key", "copy"]).groupBy("mdid").agg(F.sort_array(F.collect_list("spelling")).alias("tags"))


def clean_catalogue(artists: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(records, conflicts)``: one record per ``mdid``, and the original rows of artists with several versions.

    A name or country is the smallest among the artist's rows, counts are the largest. Each catalogue's field is
    preferred over the other's: ``artist_mb`` before ``artist_lastfm``, ``country_mb`` before the first country in
    ``country_lastfm``. ``rows`` and ``versions`` say how many rows and different rows there were.
    """
    spark = artists.sparkSession
    versions = artists.groupBy(*artists.columns).agg(F.count(F.lit(1)).alias("copies"))
    versions = materialize(versions, fresh_path(spark, "artist-versions"))
    records = versions.groupBy("mdid").agg(
        F.coalesce(F.min(_filled("artist_mb")), F.min(_filled("artist_lastfm"))).alias("name"),
        F.coalesce(F.min(_filled("country_mb")), F.min(F.get(_filled_items("country_lastfm"), F.lit(0)))).alias("country"),
        F.max("listeners_lastfm").alias("listeners"),
        F.max("scrobbles_lastfm").alias("scrobbles"),
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
    )
    tagged = records.join(united_tags(versions), "mdid", "left").withColumn("tags", F.coalesce("tags", F.array().cast("array<string>")))
    several = records.where("versions > 1").select("mdid")
    repeated = F.explode(F.sequence(F.lit(1), F.col("copies")))
    conflicts = versions.join(several, "mdid", "left_semi").select(*artists.columns, repeated.alias("_copy")).drop("_copy")
    return tagged.select("mdid", "name", "country", "listeners", "scrobbles", "tags", "rows", "versions"), conflicts
