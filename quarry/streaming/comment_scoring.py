"""Scoring comments as they arrive with saved per-label classifiers."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from quarry.plans.comments import COMMENT_SCHEMA, score_with_model


def stream_scores(spark: SparkSession, model_path: str, source: str, checkpoint: str, sink: str,
                  files_per_trigger: int | None = None) -> DataFrame:
    """Score the comment files (Parquet) that have arrived under ``source`` into ``sink``.

    The file sink commits each micro-batch in its own log, so with the
    checkpoint a restart resumes where it stopped and readers of ``sink`` never
    see a batch twice.
    """
    model = PipelineModel.load(model_path)
    reader = spark.readStream.schema(COMMENT_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(source)
    query = (
        score_with_model(model, stream)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(sink)
