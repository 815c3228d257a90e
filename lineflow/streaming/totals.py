"""Keyed totals on a stream, kept as a table with one row per key.

The table is stored in ``bucket=<number>`` folders by the hash of its keys. A
micro-batch is totalled on its own, combined with the rows of the buckets that
it touches, and only those buckets are replaced. Their new content is stored
beside the checkpoint first: a batch that is replayed after a stop, even one in
the middle of replacing buckets, puts the stored content in place again and so
adds nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineflow.sources.tables import is_written
from lineflow.streaming.runner import batch_folder

BUCKETS = 64


@dataclass(frozen=True)
class TotalsTable:
    """A table of totals at ``path``; ``combine`` turns several rows of a key into one.

    ``checkpoint`` is the folder of the stream that feeds it. The first
    micro-batch of a checkpoint replaces an older table at ``path``.
    """

    path: str
    checkpoint: str
    keys: tuple[str, ...]
    combine: Callable[[DataFrame], DataFrame]
    buckets: int = BUCKETS

    def staged(self, batch_id: int) -> str:
        """Where the buckets that a micro-batch changed are stored first."""
        return batch_folder(self.checkpoint.rstrip("/") + "/totals", batch_id)

    def holds(self, spark: SparkSession, batch_id: int) -> bool:
        """Whether a micro-batch has been added."""
        return is_written(spark, self.staged(batch_id))

    def add(self, rows: DataFrame, batch_id: int, anew: bool | None = None) -> None:
        """Add the rows of one micro-batch, each of them a total of its own.

        With ``anew``, which by default holds for the first batch, they replace the table.
        """
        anew = batch_id == 0 if anew is None else anew
        new = self.in_buckets(self.combine(rows))
        if not self.holds(rows.sparkSession, batch_id):
            new.persist()
            try:
                self.write(new if anew else self.with_earlier(new), self.staged(batch_id))
            finally:
                new.unpersist()
        content = rows.sparkSession.read.schema(new.schema).parquet(self.staged(batch_id))
        self.write(content, self.path, "static" if anew else "dynamic")

    def with_earlier(self, new: DataFrame) -> DataFrame:
        """``new`` combined with the table's rows in the buckets that it touches."""
        touched = [r.bucket for r in new.select("bucket").distinct().collect()]
        earlier = new.sparkSession.read.schema(new.schema).parquet(self.path).where(F.col("bucket").isin(touched))
        return self.in_buckets(self.combine(earlier.unionByName(new).drop("bucket")))

    def in_buckets(self, totals: DataFrame) -> DataFrame:
        return totals.withColumn("bucket", F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int"))

    def write(self, totals: DataFrame, path: str, replaced: str = "static") -> None:
        """Store ``totals``, replacing all buckets (``static``) or those that it holds (``dynamic``)."""
        writer = totals.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", replaced)
        writer.partitionBy("bucket").parquet(path)


def read_totals(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table's current rows; ``schema`` names the wanted columns, also for a table without rows."""
    return spark.read.schema(schema).parquet(path).drop("bucket")
