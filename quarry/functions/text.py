"""Text normalisation for comment classification.

Cleaning keeps ASCII letters and the apostrophe only: the text is lower-cased
by Unicode rules, every maximal run of other characters becomes one space, and
the ends are trimmed.  NULL text counts as the empty string.  Everything here
is a built-in string function, so it runs inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters removed by cleaning: everything except ASCII a-z and the apostrophe.
NON_WORD_RUN = "[^a-z']+"


def clean_text(col: str | Column) -> Column:
    """Lower-case letters and apostrophes separated by single spaces."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(F.regexp_replace(F.lower(F.coalesce(c, F.lit(""))), NON_WORD_RUN, " "))


def tokens(clean: str | Column) -> Column:
    """Split cleaned text on single spaces; empty text gives the one-token array ``['']``."""
    c = F.col(clean) if isinstance(clean, str) else clean
    return F.split(c, " ", -1)
