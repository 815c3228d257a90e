"""Join inputs stored once, and measured while they are written.

Parsing a side of a join costs more than joining it, so it is done once: the
parsed rows go to a new folder under the session's shared one. The same pass
counts them, adds up their bytes and sketches which keys are frequent; sketches
of all tasks merge into one, so nothing has to be grouped or read again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField

from lineflow.workspace import run_folder

#: Keys that the sketch reports and follows. One that it misses has under a ten-thousandth of the rows.
REPORTED, FOLLOWED = 10_000, 100_000
#: A key with fewer rows is never worth splitting.
FEWEST_HOT_ROWS = 5_000


def value_bytes(field: StructField) -> Column:
    """About how much memory a value takes; nested ones are measured by their text."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, StringType | BinaryType):
        size = F.octet_length(value)
    elif field.dataType.simpleString().startswith(("struct", "array", "map")):
        size = F.octet_length(F.to_json(F.struct(value)))
    else:
        return F.lit(8)
    return F.coalesce(size, F.lit(0)) + 8


@dataclass(frozen=True)
class Side:
    """Stored rows, their number and bytes, and the number of rows of frequent keys."""

    rows: DataFrame
    count: int
    size: int
    frequent: dict

    def fits(self, max_rows: int, max_bytes: int) -> bool:
        return self.count <= max_rows and self.size <= max_bytes

    def hot_keys(self, partitions: int) -> set:
        """Keys with more rows than two of ``partitions`` even parts."""
        least = max(FEWEST_HOT_ROWS, 2 * self.count / partitions)
        return {key for key, rows in self.frequent.items() if rows > least}


def measured_side(df: DataFrame, key: str) -> Side:
    """Store ``df`` and measure it in the same pass. Rows with a null ``key`` count, but a null is never frequent."""
    folder, seen = run_folder(df.sparkSession, "join-side"), Observation()
    size = sum((value_bytes(field) for field in df.schema.fields), F.lit(16)).cast("long")
    top = F.expr(f"approx_top_k(`{key}`, {REPORTED}, {FOLLOWED})")
    df.observe(seen, F.count(F.lit(1)).alias("count"), F.sum(size).alias("size"), top.alias("top")).write.parquet(folder)
    found = seen.get
    frequent = {item["item"]: item["count"] for item in found["top"] or [] if item["item"] is not None}
    return Side(df.sparkSession.read.schema(df.schema).parquet(folder), found["count"], found["size"] or 0, frequent)
