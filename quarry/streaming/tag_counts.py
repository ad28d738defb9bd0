"""Running listener-tag counts over arriving artist export lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.tags import explode_tags, tag_counts
from quarry.sources.artist_lines import dump_lines, parse_export_lines

LINE_SCHEMA = "line_id bigint, file_name string, line_no int, line string"


def running_tag_counts(spark: SparkSession, source: str, checkpoint: str, sink: str,
                       files_per_trigger: int | None = None) -> DataFrame:
    """Count tag occurrences of the export lines that have arrived under ``source``.

    Lines arrive as Parquet files of ``(line_id, file_name, line_no, line)``;
    each file's line 1 is its header.  The per-tag counts live in the state
    store; each micro-batch writes only the tags whose counts changed (update
    mode) under its own batch id, so storage grows with changes, not with the
    number of tags times batches, and a re-run batch rewrites only itself.
    """
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(source)
    tags = explode_tags(parse_export_lines(dump_lines(stream)), "tags_lastfm").where(F.col("tag").isNotNull())
    counts = tag_counts(tags)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return latest_counts(spark, sink)


def latest_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Every tag's count as of the last batch that changed it."""
    history = spark.read.parquet(sink)
    return history.groupBy("tag").agg(F.max_by("tag_count", "batch").alias("tag_count"))
