"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import fresh_path, materialize


def _large_star(links: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest node among its neighbours and itself."""
    around = links.union(links.select("b", "a"))
    # Stored, so that a node with very many neighbours can be split over tasks in the join.
    least = around.groupBy("a").agg(F.min("b").alias("least"))
    least = materialize(least.withColumn("least", F.least("a", "least")), fresh_path(links.sparkSession, "least-neighbours"))
    return around.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them. After a large star these are few."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    tied = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least)
    return tied.filter("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches, for every node in ``links`` (``a``, ``b``).

    Alternates the large-star and small-star steps until the links form stars around the smallest nodes.
    Every step is a join and an aggregate over links; nothing is gathered in one task or on the driver.
    """
    spark = links.sparkSession
    store = lambda found: materialize(found, fresh_path(spark, "component-links"))
    links = store(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct())
    while True:
        # Stars: each node has one link, and none leads on from where it ends. A link always ends at the smaller node.
        ends = links.groupBy("a").agg(F.count("*").alias("links")).join(links.select(F.col("b").alias("a")).distinct().withColumn("end", F.lit(1)), "a", "left")
        if ends.filter("links > 1 or end = 1").isEmpty():
            break
        links = store(_small_star(store(_large_star(links))))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
