"""Named results that a job replaces as a whole.

A result has a name and a folder that the caller chooses. Every save writes a new version beside the
earlier ones and then marks it complete; the newest complete version is the result. So readers never see
half a result, a failed write leaves the earlier result in place, and results with other names are not
touched. Nothing is deleted: :func:`superseded_versions` lists what whoever looks after the storage may remove.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import materialize
from quarry.sources.sinks import write_tsv_result

_COMPLETE = "_COMPLETE"
_POSITION = "_position"


def _path(spark: SparkSession, path: str):
    """The file system of ``path``, which may be any that Spark reads, and the path in its form."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _versions(spark: SparkSession, root: str, name: str) -> dict[int, tuple[str, bool]]:
    """Each version's folder and whether it is complete."""
    files, folder = _path(spark, f"{root.rstrip('/')}/{name}")
    if not files.exists(folder):
        return {}
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    found = {int(n.removeprefix("version-")): f"{root.rstrip('/')}/{name}/{n}" for n in names if n.startswith("version-")}
    return {number: (path, files.exists(_path(spark, f"{path}/{_COMPLETE}")[1])) for number, path in found.items()}


def save_result(result: DataFrame, root: str, name: str, order: Sequence[Column] = ()) -> DataFrame:
    """Make ``result``, in ``order``, the result ``name`` under ``root``, and return it as stored.

    It is stored as a table and, for results that people read, as one file of tab-separated lines. Two
    writers that save the same name at once don't mix: one of them fails.
    """
    spark = result.sparkSession
    path = f"{root.rstrip('/')}/{name}/version-{max(_versions(spark, root, name), default=0) + 1:06d}"
    ordered = result.orderBy(*order) if order else result
    rows = materialize(ordered.withColumn(_POSITION, F.monotonically_increasing_id()), f"{path}/rows")
    write_tsv_result(rows.orderBy(_POSITION).drop(_POSITION), f"{path}/lines", single_file=True)
    files, mark = _path(spark, f"{path}/{_COMPLETE}")
    files.create(mark, False).close()
    return read_result(spark, root, name)


def _current(spark: SparkSession, root: str, name: str) -> str:
    complete = {number: path for number, (path, done) in _versions(spark, root, name).items() if done}
    if not complete:
        raise FileNotFoundError(f"no result {name!r} under {root}")
    return complete[max(complete)]


def read_result(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The rows of the result ``name`` under ``root``, in their order."""
    return spark.read.parquet(f"{_current(spark, root, name)}/rows").orderBy(_POSITION).drop(_POSITION)


def result_lines(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The same result as tab-separated lines."""
    return spark.read.text(f"{_current(spark, root, name)}/lines")


def superseded_versions(spark: SparkSession, root: str, name: str) -> list[str]:
    """Folders of versions older than the current result. Jobs that still read one may be running."""
    current = _current(spark, root, name)
    return sorted(path for path, _ in _versions(spark, root, name).values() if path < current)
