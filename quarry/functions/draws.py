"""Reproducible uniform draws from keys.

``u = int(first 8 hex digits of md5(text), 16) / 2**32`` lies in [0, 1).  The
draw depends only on the key and the seed, never on partitioning or task
order, so a split or a generated column is identical on every run and on any
cluster size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def md5_unit(text: Column) -> Column:
    """Uniform value in [0, 1) from the MD5 of ``text`` (UTF-8)."""
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("bigint").cast("double") / F.lit(TWO_POW_32)


def seeded_unit(seed: int, key: Column, suffix: str | None = None) -> Column:
    """Draw for ``'<seed>:<key>'`` (optionally ``':<suffix>'`` appended)."""
    parts = [F.lit(f"{seed}:"), key.cast("string")]
    if suffix is not None:
        parts.append(F.lit(f":{suffix}"))
    return md5_unit(F.concat(*parts))


def split_label(seed: int, key: Column, fraction: float, first: str, second: str) -> Column:
    """``first`` when the key's draw is below ``fraction``, else ``second``."""
    return F.when(seeded_unit(seed, key) < F.lit(fraction), F.lit(first)).otherwise(F.lit(second))
