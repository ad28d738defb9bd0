"""Valid-price test for listing exports.

A price is valid when the field is one or more ASCII digits and nothing else.
Signs, decimal points, padding, currency marks, thousands separators and
non-ASCII digits are all rejected.  ``\\A`` and ``\\z`` anchor the whole string;
``$`` would also accept a trailing newline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Pattern of a valid price: ASCII digits only, anchored at both ends.
VALID_PRICE_PATTERN = r"\A[0-9]+\z"


def is_valid_price(col: str | Column) -> Column:
    """True when the text is a plain non-negative integer; NULL text gives false."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(VALID_PRICE_PATTERN), F.lit(False))


def price_value(col: str | Column) -> Column:
    """The numeric value of a valid price as a double, NULL for any other text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(is_valid_price(c), c.try_cast("double"))
