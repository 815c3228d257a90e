"""Running values per key on a stream, in the order of ``seq`` whatever order the files land in.

Every micro-batch stores its parsed rows as ``<state>/rows/batch=<id>``. Running
values are then computed from the stored rows with the same two-phase prefix
sums as the table form (:func:`lineflow.operators.running.running_totals`):

* a stream that ends computes them once, after its last micro-batch;
* an open-ended feed computes them in each micro-batch, for the keys in it. It
  keeps one row of totals per key, so only the rows since the block of ``seq``
  in which a key changed are read again, however long its history is.

A row that arrives late changes the values of its key from its ``seq`` on.
Those rows are written again with the batch, so the output holds each ``seq``
under the batch that last changed it, and :func:`read_running` takes that one.
What has been written is noted in ``<state>/published``; a job that stops in
between goes on from there.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineflow.operators.running import DEFAULT_BLOCK, block_of, running_totals
from lineflow.streaming.runner import batch_folder, foreach_batch
from lineflow.streaming.totals import TotalsTable


@dataclass(frozen=True)
class RunningRows:
    """What runs per ``key``: sums, a count and first values, as in ``running_totals``."""

    state: str
    key: str
    order: str = "seq"
    sums: dict[str, str] = field(default_factory=dict)
    count: str = "cnt"
    firsts: dict[str, str] = field(default_factory=dict)
    block: int = DEFAULT_BLOCK
    init_sums: dict[str, int] = field(default_factory=dict)
    init_count: int = 0

    def store(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(batch_folder(f"{self.state}/rows", batch_id))

    def stored_until(self, spark: SparkSession) -> int:
        """The last stored batch, or -1; raises an error if the rows of an earlier one are missing."""
        found = batches_in(spark, f"{self.state}/rows")
        missing = sorted(set(range(max(found, default=-1) + 1)) - found)
        if missing:
            raise RuntimeError(f"rows of micro-batches {missing[:10]} are missing in {self.state}/rows")
        return max(found, default=-1)

    def changed(self, spark: SparkSession, since: int, until: int) -> DataFrame:
        """Running rows of batches up to ``until`` that are new or changed after batch ``since``."""
        rows = spark.read.parquet(f"{self.state}/rows").where(F.col("batch") <= until)
        settings = (self.key, self.order, self.sums, self.count, self.firsts, self.block, self.init_sums, self.init_count)
        if since < 0:
            return running_totals(rows.drop("batch"), *settings, one_shuffle=True)
        new = rows.where(F.col("batch") > since).groupBy(self.key).agg(F.min(self.order).alias("_from"))
        running = running_totals(rows.join(new, self.key).drop("batch"), *settings)
        return running.where(F.col(self.order) >= F.col("_from")).drop("_from")

    # --- an open feed: totals per key, and the rows since its first change ------------------

    @property
    def totals(self) -> TotalsTable:
        """One row per key: its sums, its count and its first row."""

        def combine(rows: DataFrame) -> DataFrame:
            added = [F.sum(name).alias(name) for name in [*self.sums, self.count]]
            return rows.groupBy(self.key).agg(*added, F.min("_first").alias("_first"))

        return TotalsTable(f"{self.state}/totals-table", self.state, (self.key,), combine)

    def add_totals(self, spark: SparkSession, since: int, until: int) -> DataFrame:
        """Bring the totals up to batch ``until`` and read them. Without those of ``since``, they are taken from all rows."""
        known = since >= 0 and self.totals.holds(spark, since)
        rows = spark.read.parquet(f"{self.state}/rows").where(F.col("batch") <= until)
        first = F.struct(F.col(self.order), *[F.col(column).alias(name) for name, column in self.firsts.items()])
        each = (rows.where(F.col("batch") > since) if known else rows).select(
            self.key,
            *[F.col(column).cast("bigint").alias(name) for name, column in self.sums.items()],
            F.lit(1).cast("bigint").alias(self.count),
            first.alias("_first"),
        )
        self.totals.add(each, until, anew=not known)
        schema = self.totals.in_buckets(self.totals.combine(each)).schema
        return spark.read.schema(schema).parquet(self.totals.path).drop("bucket")

    def since_first_change(self, spark: SparkSession, since: int, until: int) -> DataFrame:
        """Rows of the keys in batches after ``since``, each from the block of its first new row on; ``_from`` is that row's place."""
        rows = spark.read.parquet(f"{self.state}/rows").where(F.col("batch") <= until)
        block = block_of(self.order, self.block)
        new = rows.where(F.col("batch") > since).groupBy(self.key).agg(F.min(self.order).alias("_from"))
        new = new.withColumn("_from_block", F.expr(f"_from div {self.block}"))
        first = new.agg(F.min("_from_block")).first()[0]
        if first is None:
            return rows.where("false").withColumn("_from", F.col(self.order)).drop("batch")
        # A range of the order column, so that files of older rows are skipped by their statistics.
        recent = rows.where(F.col(self.order) >= (first - 1) * self.block).join(new, self.key)
        own = [c for c in rows.columns if c != "batch"]
        return recent.where(block >= F.col("_from_block")).select(*own, "_from")

    def changed_on_feed(self, spark: SparkSession, since: int, until: int) -> DataFrame:
        """The same rows as :meth:`changed`, from the totals and the rows since each key's first change."""
        totals = self.add_totals(spark, since, until)
        recent = self.since_first_change(spark, since, until)
        names = [*self.sums, self.count]
        seen = recent.groupBy(self.key).agg(
            *[F.sum(F.col(column).cast("bigint")).alias(f"_s_{name}") for name, column in self.sums.items()],
            F.count(F.lit(1)).alias(f"_s_{self.count}"),
        )
        before = totals.join(seen, self.key).select(
            self.key, *[(F.col(name) - F.col(f"_s_{name}")).alias(name) for name in names], *[F.col(f"_first.{name}") for name in self.firsts]
        )
        running = running_totals(
            recent, self.key, self.order, self.sums, self.count, self.firsts, self.block, self.init_sums, self.init_count,
            base=before.where(F.col(self.count) > 0),
        )
        return running.where(F.col(self.order) >= F.col("_from")).drop("_from")

    def publish(self, spark: SparkSession, routes: dict[str, Callable[[DataFrame, int], None]], open_feed: bool = False) -> None:
        """Hand all running rows that aren't published yet to every route."""
        until = self.stored_until(spark)
        since = max(batches_in(spark, f"{self.state}/published"), default=-1)
        if until <= since:
            return
        rows = (self.changed_on_feed if open_feed else self.changed)(spark, since, until).persist()
        try:
            for route in routes.values():
                route(rows, until)
        finally:
            rows.unpersist()
        spark.range(1).write.mode("overwrite").parquet(batch_folder(f"{self.state}/published", until))


def batches_in(spark: SparkSession, folder: str) -> set[int]:
    """Numbers of the batches that have files in ``folder``."""
    try:
        files = spark.read.parquet(folder).inputFiles()
    except AnalysisException as missing:
        if missing.getCondition() == "PATH_NOT_FOUND":
            return set()
        raise
    return {int(found[1]) for file in files if (found := re.search(r"/batch=(\d+)/", file))}


def running_job(
    lines: DataFrame,
    running: RunningRows,
    prepare: Callable[[DataFrame], DataFrame],
    routes: dict[str, Callable[[DataFrame, int], None]],
    checkpoint: str,
    until_done: bool,
    line_routes: dict[str, Callable[[DataFrame, int], None]] | None = None,
):
    """Store ``prepare(lines)`` batch by batch and hand its running rows to ``routes``.

    ``line_routes`` get the lines of each micro-batch as they came. Every route
    must write idempotently for its batch id.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        if line_routes:
            batch.persist()
        try:
            running.store(prepare(batch), batch_id)
            for route in (line_routes or {}).values():
                route(batch, batch_id)
        finally:
            if line_routes:
                batch.unpersist()
        if not until_done:
            running.publish(batch.sparkSession, routes, open_feed=True)

    query = foreach_batch(lines, run, checkpoint, until_done)
    if until_done:
        running.publish(lines.sparkSession, routes)
    return query


def current_text_route(table: str, path: str, text: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A route writing the running rows stored in ``table`` as text lines, without those that a later batch has changed.

    ``text`` gives a row's line as ``value``. The route comes after the one that
    stores ``table``. It writes the new batch, and again those earlier ones that
    the new rows take a line from.
    """

    def write(rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        changed = {batch_id}
        if len(batches_in(spark, table)) > 1:
            earlier = spark.read.parquet(table).where(F.col("batch") < batch_id)
            found = earlier.join(rows.select("seq").distinct(), "seq", "left_semi").select("batch").distinct()
            changed |= {row[0] for row in found.collect()}
            last = F.max("batch").over(Window.partitionBy("seq"))
            rows = spark.read.parquet(table).withColumn("_last", last).where("batch = _last").drop("_last")
        for batch in sorted(changed):
            own = rows.where(F.col("batch") == batch) if "batch" in rows.columns else rows
            text(own).write.mode("overwrite").text(batch_folder(path, batch))

    return write


def read_running(spark: SparkSession, path: str, schema: str, order: str = "seq") -> DataFrame:
    """The current running rows of an output: each ``order`` value as its last batch left it."""
    batches = batches_in(spark, path)
    if not batches:
        return spark.createDataFrame([], schema)
    rows = spark.read.parquet(path)
    if len(batches) == 1:
        return rows.drop("batch")
    last = Window.partitionBy(order)
    return rows.withColumn("_last", F.max("batch").over(last)).where("batch = _last").drop("batch", "_last")
