"""Column expressions that turn raw text fields into typed values.

Everything here is a plain ``Column`` built from Spark built-ins, so it runs
inside whole-stage codegen on the executors and works the same on batch and
streaming DataFrames.

The integer rule matches ``Integer.parseInt`` in Java: an optional ``+`` or
``-`` followed by one or more decimal digits of any script (full-width,
Arabic-Indic, ...), nothing else -- no spaces, no carriage return -- and the
value must fit in 32 bits. Spark's own cast trims whitespace and reads only
ASCII digits, so the rule is spelled out explicitly.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anchored with \A and \z: Java's "$" would also match before a final "\r".
ASCII_INT_PATTERN = r"\A[+-]?[0-9]+\z"


@lru_cache(maxsize=1)
def decimal_digit_table() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit (category Nd) and its ASCII twin.

    Built from the Unicode database rather than listed by hand: about 670
    code points in scripts from Arabic-Indic to mathematical bold.
    """
    source, target = [], []
    for code_point in range(sys.maxunicode + 1):
        ch = chr(code_point)
        if unicodedata.category(ch) == "Nd" and not "0" <= ch <= "9":
            source.append(ch)
            target.append(str(unicodedata.decimal(ch)))
    return "".join(source), "".join(target)


def ascii_digits(text: Column) -> Column:
    """Rewrite decimal digits of any script as ASCII ``0``-``9``."""
    source, target = decimal_digit_table()
    return F.translate(text, source, target)


def int32_or_null(text: Column) -> Column:
    """The 32-bit int spelled by ``text``, or null when it is not a valid int."""
    normal = ascii_digits(text)
    return F.when(normal.rlike(ASCII_INT_PATTERN), normal.try_cast("int"))


def day_month_year_or_null(text: Column) -> Column:
    """The date spelled ``dd-MM-yyyy`` in ASCII digits, or null when there is no such day."""
    iso = F.regexp_replace(text, r"\A([0-9]{2})-([0-9]{2})-([0-9]{4})\z", "$3-$2-$1")
    return F.when(text.rlike(r"\A[0-9]{2}-[0-9]{2}-[0-9]{4}\z"), iso.try_cast("date"))


def java_split_fields(line: Column, sep: str = ",") -> Column:
    """Split at ``sep`` and drop trailing empty fields, like Java's ``String.split``.

    ``"1,a,,"`` gives ``["1", "a"]``; ``"1,,x"`` keeps its middle empty field.
    """
    trailing = "(?:" + _quote(sep) + r")+\z"
    return F.split(F.regexp_replace(line, trailing, ""), _quote(sep), -1)


def starts_with_prefix(text: Column, prefix: str) -> Column:
    """Exact, case-sensitive, untrimmed prefix test on code points.

    A null line never matches; an empty prefix matches every non-null line.
    """
    return text.isNotNull() & text.startswith(prefix)


def _quote(sep: str) -> str:
    return "".join("\\" + c if c in r"\.^$|?*+()[]{}" else c for c in sep)
