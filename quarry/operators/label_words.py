"""Words that set the comments of a label apart from all others."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def label_words(rows: DataFrame, words_col: str, labels: Sequence[str], k: int = 20) -> DataFrame:
    """Per label, the ``k`` words whose share of the positive rows exceeds most their share of the negative ones.

    A row holds a word once, however often it repeats it; the empty word doesn't count. Returns ``label``,
    ``position``, ``word``, ``positives``, ``negatives`` and ``excess`` (above 0). Shares are compared as whole
    numbers, so ties are exact and go to the smallest word. A label with one class only has no words.

    Words are counted once for all labels. Each task ranks its own words before labels are brought together.
    """
    totals = rows.agg(F.count(F.lit(1)).alias("rows"), *[F.sum(l).cast("long").alias(l) for l in labels]).first()
    two_classes = [l for l in labels if 0 < (totals[l] or 0) < totals["rows"]]
    held = rows.select(F.explode(F.array_distinct(words_col)).alias("word"), *two_classes).where("word <> ''")
    counts = held.groupBy("word").agg(F.count(F.lit(1)).alias("held"), *[F.sum(l).cast("long").alias(l) for l in two_classes])

    whole = lambda c: c.cast("decimal(19, 0)")
    none = F.lit(0).cast("long")
    items = [F.struct(F.lit(l).alias("label"), F.col(l).alias("positives"), (F.col("held") - F.col(l)).alias("negatives"),
                      F.lit(totals[l]).cast("long").alias("of_positives"), F.lit(totals["rows"] - totals[l]).cast("long").alias("of_negatives")) for l in two_classes]
    items = items or [F.struct(F.lit("").alias("label"), *[none.alias(c) for c in ("positives", "negatives", "of_positives", "of_negatives")])]
    found = counts.select("word", F.inline(F.array(*items)))
    apart = whole(F.col("positives")) * whole(F.col("of_negatives")) - whole(F.col("negatives")) * whole(F.col("of_positives"))
    position = F.row_number().over(Window.partitionBy("label").orderBy(F.desc("apart"), F.asc("word")))
    ranked = found.withColumn("apart", apart).where("apart > 0").withColumn("position", position).where(F.col("position") <= k)
    excess = F.col("positives") / F.col("of_positives") - F.col("negatives") / F.col("of_negatives")
    return ranked.select("label", "position", "word", "positives", "negatives", excess.alias("excess"))
