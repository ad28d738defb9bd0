"""Quote-aware CSV and tab-separated readers and writers.

Writers double embedded quotes (``escape='"'``) and never trim white space, so
text survives a round trip exactly; readers parse quoted fields that hold
commas, quotes and newlines (``multiLine``).  A multi-line CSV file cannot be
split between tasks, so large inputs should come as many files.  Readers take
an explicit schema, which avoids an inference pass over the data; only
:func:`read_quoted_csv` can do without one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: Options that make CSV text round-trip exactly.
EXACT_CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def string_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


def write_quoted_csv(df: DataFrame, path: str, header: bool = False, partition_by: str | None = None) -> None:
    """Write ``df`` as standard double-quoted CSV; ``partition_by`` gives one folder per key value."""
    w = df.write.mode("errorifexists").options(**EXACT_CSV_OPTIONS).option("header", str(header).lower())
    if partition_by:
        w = w.partitionBy(partition_by)
    w.csv(path)


def read_quoted_csv(spark: SparkSession, path: str, schema: StructType | str | None = None, header: bool = False) -> DataFrame:
    """Read quote-aware, multi-line CSV under a fixed schema, or infer the types in an extra pass if it is None."""
    reader = (
        spark.read.options(**EXACT_CSV_OPTIONS)
        .option("multiLine", "true")
        .option("header", str(header).lower())
        .option("mode", "PERMISSIVE")
    )
    reader = reader.option("inferSchema", "true") if schema is None else reader.schema(schema)
    return reader.csv(path)


def csv_field_scan(spark: SparkSession, path: str, width: int, fields: dict[str, int]) -> DataFrame:
    """Read headerless CSV records of ``width`` fields and pick fields by zero-based position.

    The header line of each file is an ordinary record.  Missing trailing
    fields of a short record are NULL.  ``fields`` maps output names to
    positions; the file's name is kept as ``file_name``.
    """
    raw = read_quoted_csv(spark, path, string_schema([f"_c{i}" for i in range(width)]))
    cols = [F.col(f"_c{pos}").alias(name) for name, pos in fields.items()]
    return raw.select(F.col("_metadata.file_name").alias("file_name"), *cols)


def tsv_named_scan(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read headerless tab-separated text under the given names and types."""
    return spark.read.option("sep", "\t").option("header", "false").schema(schema).csv(path)


def write_csv_with_header(df: DataFrame, path: str) -> None:
    """Write CSV with a header row and no index column."""
    df.write.mode("errorifexists").options(**EXACT_CSV_OPTIONS).option("header", "true").csv(path)


def read_csv_with_header(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    return spark.read.options(**EXACT_CSV_OPTIONS).option("header", "true").schema(schema).csv(path)
