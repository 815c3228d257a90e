"""Connected components of a table of links, as repeated joins.

Each round hangs every node under the smallest node seen next to it, first
from its larger neighbours and then from its smaller ones, so a chain of n
links becomes a star in about log(n) rounds. Links stay in tables; nothing is
gathered on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineflow.llm.stored import stored


def _hang_larger(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    lowest = both.groupBy("high").agg(F.min("low").alias("_least"))
    return (
        both.join(lowest, "high")
        .where("low > high")
        .select(F.col("low").alias("high"), F.least("_least", "high").alias("low"))
    )


def _hang_smaller(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("high").agg(F.min("low").alias("_least"))
    moved = links.join(lowest, "high").select(F.col("low").alias("high"), F.col("_least").alias("low")).where("high <> low")
    return moved.unionByName(lowest.select("high", F.col("_least").alias("low")))


def component_roots(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node but the roots; a root is its component's smallest node.

    ``links`` has two long columns ``a`` and ``b``. Order, direction, repeats
    and self-links don't matter; rows with a null are ignored. No links give
    an empty table.
    """
    stars = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "links"
    )
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return stars.select(F.col("high").alias("node"), F.col("low").alias("root"))
        seen = state
        stars = stored(_hang_smaller(_hang_larger(stars).distinct()).distinct(), "stars")
