"""Running streaming queries to the end of their input, and routing outputs.

``drain`` runs a query with ``trigger(availableNow=True)``: it processes
everything present at start (bounded by the source's per-trigger limits) in
as many micro-batches as needed and stops. Run again with the same checkpoint
it picks up only what arrived since, which is how a stopped job resumes.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineflow.sources.tables import holds_files


def drain(writer_query) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure."""
    writer_query.awaitTermination()
    failure = writer_query.exception()
    if failure is not None:
        raise RuntimeError(f"streaming query failed: {failure}")


def print_rows(df: DataFrame, text: F.Column | None = None) -> None:
    """Print every row on the executors' standard output, one line per row.

    Rows are rendered to text in the JVM and printed an Arrow batch at a time
    by the task that holds them, so nothing is gathered on the driver.
    """
    rendered = df.select((text if text is not None else F.concat_ws(",", *[F.col(c).cast("string") for c in df.columns])).alias("v"))

    def emit(batches):
        import sys

        import pyarrow as pa

        for batch in batches:
            values = ["null" if v is None else v for v in batch.column(0).to_pylist()]
            if values:
                sys.stdout.write("\n".join(values) + "\n")
                sys.stdout.flush()
            yield pa.RecordBatch.from_pylist([], schema=pa.schema([("v", pa.string())]))

    rendered.mapInArrow(emit, "v string").write.format("noop").mode("overwrite").save()


def routed_batches(
    routes: dict[str, Callable[[DataFrame, int], None]],
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function feeding one micro-batch to several outputs.

    The batch is persisted once so every route reads it without recomputing
    the source; each route must write idempotently for its batch id (for
    example overwrite ``<output>/batch=<id>``), because a failed batch is
    replayed with the same id.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for route in routes.values():
                route(batch, batch_id)
        finally:
            batch.unpersist()

    return run


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch={batch_id}"


def start(writer, until_done: bool):
    """Start a query; with ``until_done`` run it to the end of its input and stop."""
    if until_done:
        drain(writer.trigger(availableNow=True).start())
        return None
    return writer.start()


def foreach_batch(stream: DataFrame, run, checkpoint: str, until_done: bool):
    """Run ``run(batch, batch_id)`` on every micro-batch of ``stream``."""
    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return start(writer, until_done)


def side_by_side(spark: SparkSession, branches: dict[str, Callable[[], object]]) -> dict[str, object]:
    """Run streaming jobs at the same time, each with a checkpoint of its own, and return what they return.

    A branch that fails doesn't stop the others: its error is raised when all
    have ended. Run again, it resumes from its checkpoint and the others find
    nothing new. A branch can just as well be stopped and run by itself.
    """
    with ThreadPoolExecutor(len(branches)) as pool:
        running = {name: pool.submit(inheritable_thread_target(spark)(branch)) for name, branch in branches.items()}
    failed = {name: job.exception() for name, job in running.items() if job.exception()}
    if failed:
        raise RuntimeError(f"failed branches: {', '.join(failed)}") from next(iter(failed.values()))
    return {name: job.result() for name, job in running.items()}


def write_batch(rows: DataFrame, path: str, batch_id: int, kind: str) -> None:
    """Write a micro-batch to ``<path>/batch=<id>``.

    The first one of a new checkpoint has number 0 and replaces whatever an
    earlier stream has left in ``path``.
    """
    if batch_id == 0 and holds_files(rows.sparkSession, path):
        nothing = rows.limit(0).withColumn("batch", F.lit(0)).write.mode("overwrite")
        nothing.option("partitionOverwriteMode", "static").partitionBy("batch").format(kind).save(path)
    rows.write.mode("overwrite").format(kind).save(batch_folder(path, batch_id))


def parquet_route(path: str, columns: list[str] | None = None):
    """A route writing a batch (or some of its columns) to ``<path>/batch=<id>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch if columns is None else batch.select(*columns), path, batch_id, "parquet")

    return write


def text_route(path: str, text):
    """A route writing one text line per row to ``<path>/batch=<id>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(text.alias("value")), path, batch_id, "text")

    return write


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows written by a routed output, or an empty table if none were."""
    try:
        return spark.read.parquet(path).drop("batch")
    except AnalysisException as missing:
        if missing.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return spark.createDataFrame([], schema)
        raise
