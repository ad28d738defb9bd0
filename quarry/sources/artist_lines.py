"""Delimited artist export lines: reading the files and parsing the fields.

Format of an export line (no quoting at all): fields split on every ``,``,
array items on ``;``, and a field or item that is exactly ``\\N`` is NULL.
Field order is the artist table's.  Parsing rules per type:

* strings are kept verbatim (``''`` stays ``''``);
* arrays: ``''`` gives ``[]``, otherwise items verbatim (leading spaces kept);
* ints: optional ``-`` and digits, optionally ``.`` and digits with the
  fraction dropped; anything else or out of 32-bit range is NULL;
* booleans: ``true``/``false`` in any case, anything else NULL;
* missing trailing fields are NULL, extra fields are ignored; an empty line
  gives mdid ``''`` and NULLs.  A trailing carriage return stays in the text.

Each export file starts with one header line, which is skipped.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from quarry.functions import ship_by_value

ship_by_value(sys.modules[__name__])

#: The artist table, in field order.
ARTIST_SCHEMA = StructType(
    [
        StructField("mdid", StringType()),
        StructField("artist_mb", StringType()),
        StructField("artist_lastfm", StringType()),
        StructField("country_mb", StringType()),
        StructField("country_lastfm", ArrayType(StringType())),
        StructField("tags_mb", ArrayType(StringType())),
        StructField("tags_lastfm", ArrayType(StringType())),
        StructField("listeners_lastfm", IntegerType()),
        StructField("scrobbles_lastfm", IntegerType()),
        StructField("ambigous_artist", BooleanType()),
    ]
)
ARTIST_COLUMNS = [f.name for f in ARTIST_SCHEMA.fields]

NULL_TOKEN = "\\N"
INT_TEXT = r"\A(-?[0-9]+)(?:\.[0-9]+)?\z"


def _field(fields: Column, i: int) -> Column:
    f = F.get(fields, i)
    return F.when(f != F.lit(NULL_TOKEN), f)


def _array(f: Column) -> Column:
    items = F.transform(F.split(f, ";", -1), lambda x: F.when(x != F.lit(NULL_TOKEN), x))
    return F.when(f == F.lit(""), F.array().cast("array<string>")).otherwise(items)


def _int(f: Column) -> Column:
    return F.when(f.rlike(INT_TEXT), F.regexp_extract(f, INT_TEXT, 1).try_cast("int"))


def _bool(f: Column) -> Column:
    low = F.lower(f)
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def parse_artist_line(line: str | Column) -> list[Column]:
    """The ten typed artist columns parsed from one export line."""
    text = F.col(line) if isinstance(line, str) else line
    fields = F.split(text, ",", -1)
    out = []
    for i, field in enumerate(ARTIST_SCHEMA.fields):
        raw = _field(fields, i)
        dtype = field.dataType
        if isinstance(dtype, ArrayType):
            val = _array(raw)
        elif isinstance(dtype, IntegerType):
            val = _int(raw)
        elif isinstance(dtype, BooleanType):
            val = _bool(raw)
        else:
            val = raw
        out.append(val.cast(dtype).alias(field.name))
    return out


def parse_export_lines(lines: DataFrame, line_col: str = "line", header_col: str = "is_header",
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse every non-header line into the artist columns (plus ``keep`` columns first)."""
    body = lines.where(~F.col(header_col))
    return body.select(*keep, *parse_artist_line(line_col))


def dump_lines(dump: DataFrame) -> DataFrame:
    """An export-line table ``(line_id, file_name, line_no, line)`` with its header flag (line 1)."""
    return dump.withColumn("is_header", F.col("line_no") == 1)


def _flag_first_lines(batches):
    """Mark the first line of every file: the first row of a split that starts at byte 0."""
    prev = None
    for pdf in batches:
        seg = pdf["file_path"].astype(str) + "\x00" + pdf["block_start"].astype(str)
        before = seg.shift(1)
        if len(seg):
            before.iloc[0] = prev
            prev = seg.iloc[-1]
        first = (seg != before) & (pdf["block_start"] == 0)
        yield pd.DataFrame({"file_name": pdf["file_name"], "line": pdf["line"], "is_header": first})


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read export text files as lines ``(file_name, line, is_header)``.

    Lines end at ``\\n`` only, so a trailing ``\\r`` and empty lines are kept.
    The header flag is set partition-locally (no shuffle): within a task, rows
    of one file split arrive contiguously and in file order, and only the split
    at byte 0 holds the header.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line"),
    )
    return raw.mapInPandas(_flag_first_lines, "file_name string, line string, is_header boolean")
