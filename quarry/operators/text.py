"""Comment text features.

Preparation is ``clean -> tokens -> stop-word removal`` (all JVM-side).
Features are hashed term counts (``HashingTF`` buckets), TF-IDF with document
frequencies learned on training rows only, or averaged word vectors.

The preparation is also available as ``pyspark.ml`` stages
(:func:`prep_stages`), so a saved scoring model carries its own text rules and
can score batches and streams alike.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, SQLTransformer, StopWordsRemover, Word2Vec
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import NON_WORD_RUN, clean_text, tokens


def with_clean_text(df: DataFrame, text_col: str = "comment_text", out: str = "clean_text") -> DataFrame:
    return df.withColumn(out, clean_text(text_col))


def with_tokens(df: DataFrame, text_col: str = "comment_text", out: str = "tokens") -> DataFrame:
    return df.withColumn(out, tokens(clean_text(text_col)))


def stop_word_remover(input_col: str = "tokens", output_col: str = "words") -> StopWordsRemover:
    """Default English stop words, matched ignoring case; order and repeats of other tokens kept."""
    return StopWordsRemover(inputCol=input_col, outputCol=output_col, caseSensitive=False)


def with_words(df: DataFrame, text_col: str = "comment_text", out: str = "words") -> DataFrame:
    """Cleaned, tokenised text without stop words (the empty token survives)."""
    return stop_word_remover("_tokens", out).transform(with_tokens(df, text_col, "_tokens")).drop("_tokens")


def prep_stages(text_col: str = "comment_text", words_col: str = "words") -> list:
    """The preparation as ``pyspark.ml`` stages: a SQL cleaning/tokenising step and stop-word removal."""
    pattern = NON_WORD_RUN.replace("'", "\\'")
    statement = (
        "SELECT *, split(trim(regexp_replace(lower(coalesce(" + text_col + ", '')), '" + pattern
        + "', ' ')), ' ', -1) AS _tokens FROM __THIS__"
    )
    return [SQLTransformer(statement=statement), stop_word_remover("_tokens", words_col)]


def hashed_counts(num_features: int, words_col: str = "words", out: str = "tf") -> HashingTF:
    return HashingTF(inputCol=words_col, outputCol=out, numFeatures=num_features)


def bucket_rows(df: DataFrame, id_cols: list[str], vector_col: str, value: str) -> DataFrame:
    """``(id_cols..., bucket, value)`` for every stored entry of a sparse vector column."""
    sparse = F.unwrap_udt(vector_col)
    return df.select(*id_cols, F.explode(F.map_from_arrays(sparse["indices"], sparse["values"])).alias("bucket", value))


def word_counts(df: DataFrame, words_col: str = "words") -> DataFrame:
    """Occurrences of every word (partial aggregation, so frequent words are reduced map-side)."""
    return df.select(F.explode(F.col(words_col)).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("occurrences")
    )


def word2vec(vector_size: int, seed: int = 42, num_partitions: int = 1, words_col: str = "words",
             output_col: str = "features") -> Word2Vec:
    """Skip-gram word vectors: words seen at least 5 times, window 5, one pass, fixed seed.

    Documents are averaged with unknown words counted in the divisor.  More
    partitions train in parallel (and change the vectors).
    """
    return Word2Vec(vectorSize=vector_size, minCount=5, windowSize=5, maxIter=1, seed=seed,
                    numPartitions=num_partitions, inputCol=words_col, outputCol=output_col)
