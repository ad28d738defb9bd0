"""Running count, mean and population variance of valid listing prices over arriving export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.moments import count_mean_variance, valid_prices
from quarry.plans.listings import LISTING_FIELDS
from quarry.sources.csv import EXACT_CSV_OPTIONS, string_schema


def running_price_moments(spark: SparkSession, source: str, checkpoint: str, sink: str,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Process the export files that have arrived under ``source`` and return the latest totals.

    The global aggregate keeps its partial state (count, mean, M2) in the
    state store; every micro-batch writes the totals so far, keyed by batch id
    (re-running a batch after a failure overwrites the same partition).
    """
    reader = spark.readStream.options(**EXACT_CSV_OPTIONS).option("multiLine", "true").option("header", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.schema(string_schema(LISTING_FIELDS)).csv(source)
    totals = count_mean_variance(valid_prices(stream.select("price")), "price_value")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(sink)
        )

    query = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return latest_totals(spark, sink)


def latest_totals(spark: SparkSession, sink: str) -> DataFrame:
    """The totals written by the most recent micro-batch."""
    history = spark.read.parquet(sink)
    last = history.agg(F.max("batch_id")).scalar()
    return history.where(F.col("batch_id") == last).select("n", "mean", "variance")
