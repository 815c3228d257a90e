"""Counts of names across their spellings."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lineflow.sources.tables import read_table


def merged_form(line: str) -> str:
    """A name without regard to case, padding and Unicode form; accents and look-alike letters stay."""
    plain = unicodedata.normalize("NFKC", line.replace("\u200b", ""))
    return re.sub(r"[ \t\r\n]+", " ", plain).strip(" ").lower().replace("ς", "σ")


@F.pandas_udf(StringType())
def merged_forms(lines: pd.Series) -> pd.Series:
    return lines.map(merged_form)


def merged_name_counts(lines: DataFrame) -> DataFrame:
    """``name, cnt, spellings, top_spelling`` of the whole lines; null lines and those without a name are left out.

    Lines are counted as delivered first, so that each spelling is normalized
    once. Of equally frequent spellings, the first in code point order is on top.
    """
    spelled = lines.where("line IS NOT NULL").groupBy("line").agg(F.count("*").alias("n"))
    named = spelled.select(merged_forms("line").alias("name"), "line", "n").where("name <> ''")
    return named.groupBy("name").agg(
        F.sum("n").alias("cnt"),
        F.count("*").alias("spellings"),
        F.min(F.struct((-F.col("n")).alias("n"), "line"))["line"].alias("top_spelling"),
    )


def merged_name_count_over(spark: SparkSession, folder: str) -> DataFrame:
    """Names of word_lines across their spellings."""
    return merged_name_counts(read_table(spark, folder, "word_lines"))
