"""Result sinks: tab-separated result lines and per-row prediction files.

Sinks never delete: they write to a new folder and refuse an existing one.
Jobs give every run its own output folder, so a re-run's result supersedes
the earlier one without removing anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType


def _as_text(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (ArrayType, MapType, StructType)):
        text = F.to_json(c)
    else:
        text = c.cast("string")
    # concat_ws skips NULLs, which would shift later fields; write them as \N.
    return F.coalesce(text, F.lit("\\N"))


def tsv_lines(df: DataFrame) -> DataFrame:
    """One ``value`` string per row: fields joined by tabs, arrays as JSON, NULL as ``\\N``."""
    return df.select(F.concat_ws("\t", *[_as_text(df, n) for n in df.columns]).alias("value"))


def write_tsv_result(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as tab-separated text into the new folder ``path``.

    ``single_file`` coalesces to one task; use it only for results of bounded
    size (one summary row, a top-k list, a per-group table).
    """
    lines = tsv_lines(df)
    if single_file:
        lines = lines.coalesce(1)
    lines.write.mode("errorifexists").text(path)


def write_predictions(df: DataFrame, path: str, id_col: str, prediction_col: str = "prediction") -> None:
    """One ``id,prediction`` line per row, no header, into the new folder ``path``."""
    df.select(id_col, prediction_col).write.mode("errorifexists").option("header", "false").csv(path)
