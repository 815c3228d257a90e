"""Words of a text as Spark expressions.

A word is a run of characters other than the space and the control characters
from tab to carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = r"\x20\x09-\x0D"
WORD = rf"[^{SPACES}]+"


def words(text: Column) -> Column:
    """The words of ``text`` in order; null text has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), 0)


def word_count(text: Column) -> Column:
    """How many words ``text`` has, as a long; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
