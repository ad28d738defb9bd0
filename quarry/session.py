"""Session settings and shared folders.

Jobs never pick a machine-local folder on a cluster: durable intermediate
output (checkpoints, staged tables, saved models, result files) goes under the
folder the cluster names in ``spark.checkpoint.dir``.  When that setting is
absent, a folder in the session's warehouse, which all executors share too,
takes its place.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Settings recommended for large tables.  AQE re-plans joins and coalesces
#: shuffle partitions at run time; skew-join splitting handles hot keys.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    # Broadcast only sides that are small at run time; planned broadcasts of
    # bounded sides (top-k lists, per-bucket tables) are hinted explicitly.
    "spark.sql.autoBroadcastJoinThreshold": "32m",
}


def builder(master: str | None = None, app_name: str = "quarry", shuffle_partitions: int | None = None):
    """Return a ``SparkSession.Builder`` with :data:`SCALE_SETTINGS` applied."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in SCALE_SETTINGS.items():
        b = b.config(k, v)
    b = b.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, or one in the warehouse if that is unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/quarry-checkpoints"
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def work_root(spark: SparkSession) -> str:
    """Folder under the checkpoint root that holds staged tables and job output."""
    return checkpoint_root(spark).rstrip("/") + "/quarry-work"


def results_root(spark: SparkSession) -> str:
    """Folder for named results whose caller names no other."""
    return work_root(spark) + "/results"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of a job called ``name``."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query in the block as soon as it has ended.

    For queries whose result is stored or small, as nothing reads their shuffles again.  Spark otherwise
    keeps the files as long as the driver may refer to them.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


@contextmanager
def small_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Send at most ``rows`` rows at once to the Python workers of queries that run in the block.

    For long texts: a batch takes memory in Spark and in the worker at the same time.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and return the table read back.

    Cuts lineage so a result that is both written and returned is computed once,
    and survives the loss of executors that held cached blocks.
    """
    with shuffles_freed(df.sparkSession):
        df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
