"""Grouped aggregates that give one final row per key.

All of them are declarative ``groupBy().agg()`` calls, which Spark plans as a
partial aggregate before the shuffle and a final one after it. A key that
holds a third of all rows therefore costs one pre-aggregated row per map task
in the exchange, never a third of the data in one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineflow.operators.records import prefix_filter


def group_sum(df: DataFrame, keys: list[str] | tuple[str, ...], value: str, name: str) -> DataFrame:
    """Exact 64-bit sum of ``value`` per key (``groupBy(keys).sum(value)``)."""
    return df.groupBy(*keys).agg(F.sum(F.col(value).cast("bigint")).alias(name))


def prefix_word_count(lines: DataFrame, prefix: str = "N", column: str = "line") -> DataFrame:
    """Count the lines that start with ``prefix``, one row per distinct whole line.

    The line is never split: ``"Nola Tam"`` is one word. Output ``word, cnt``.
    """
    return (
        prefix_filter(lines, prefix, column)
        .groupBy(F.col(column).alias("word"))
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def key_summary(sales: DataFrame, key: str = "month", order: str = "seq") -> DataFrame:
    """One final row per key of valid sales records.

    ``profit_sum`` and ``cnt`` are exact 64-bit totals, ``avg_profit`` their
    unrounded quotient, ``first_*`` come from the lowest ``order`` value and
    ``last_category`` from the highest. Rows sharing an ``order`` value are
    identical redeliveries, so ties cannot change the picked values.
    """
    first = F.min_by(F.struct("category", "product"), F.col(order))
    return (
        sales.groupBy(key)
        .agg(
            F.sum(F.col("profit").cast("bigint")).alias("profit_sum"),
            F.count(F.lit(1)).alias("cnt"),
            first.alias("_first"),
            F.max_by(F.col("category"), F.col(order)).alias("last_category"),
        )
        .select(
            key,
            "profit_sum",
            "cnt",
            (F.col("profit_sum") / F.col("cnt")).alias("avg_profit"),
            F.col("_first.category").alias("first_category"),
            F.col("_first.product").alias("first_product"),
            "last_category",
        )
    )
