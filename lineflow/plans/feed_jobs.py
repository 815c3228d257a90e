"""Streaming jobs for live feeds, text sinks and the console.

A live feed is read as a landing folder of files with a checkpoint, so a
restarted job resumes exactly where it stopped; the text sink commits each
micro-batch with the checkpoint, so no line is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineflow.operators import records
from lineflow.plans.sql_rules import sql_ints
from lineflow.plans.stream_jobs import store_route, word_counts, words_of
from lineflow.sources import sinks
from lineflow.sources.tables import read_table, stream_parquet_folder, stream_table
from lineflow.streaming.runner import foreach_batch, parquet_route, print_rows, read_batches, routed_batches, start
from lineflow.streaming.running_rows import read_running, running_job
from lineflow.workspace import run_folder

# --- text sink and console -------------------------------------------------------


def int_text_sink_job(lines: DataFrame, output: str, checkpoint: str, until_done: bool = True):
    """Write every valid int line as its plain decimal text, appending per batch."""
    ints = records.parse_int_lines(lines).where("valid")
    return start(sinks.stream_text_sink(ints, output, checkpoint, F.col("n").cast("string")), until_done)


def stream_text_sink_over(spark: SparkSession, folder: str) -> DataFrame:
    """Valid number_lines written as text by a streaming file sink, read back."""
    work = run_folder(spark, "text-sink")
    int_text_sink_job(stream_table(spark, folder, "number_lines"), work + "/out", work + "/checkpoint")
    return sinks.read_lines(spark, work + "/out")


def console_job(lines: DataFrame, record: str, checkpoint: str, until_done: bool = True):
    """Print every record of a stream; keep what was printed in ``record``."""
    routes = {
        "console": lambda b, i: print_rows(b, F.concat_ws(" ", F.col("seq").cast("string"), F.col("line"))),
        "record": parquet_route(record, ["seq", "line"]),
    }
    return foreach_batch(lines.select("seq", "line"), routed_batches(routes), checkpoint, until_done)


def stream_console_sink_over(spark: SparkSession, folder: str) -> DataFrame:
    """Print feed_lines as a stream; returns the printed ``seq, line`` rows."""
    work = run_folder(spark, "console")
    console_job(stream_table(spark, folder, "feed_lines"), work + "/printed", work + "/checkpoint")
    return read_batches(spark, work + "/printed", "seq long, line string")


# --- live feed -----------------------------------------------------------------


def live_lines_job(feed: DataFrame, output: str, checkpoint: str, until_done: bool = True):
    """Store every received ``seq, line`` of a feed once, resuming from the checkpoint."""
    writer = feed.select("seq", "line").writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return start(writer.option("path", output), until_done)


def stream_live_lines_over(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest feed_lines as a live feed: ``seq, line``.

    The lines arrive in ``seq`` order in four chunks while the stream runs; it
    is stopped after two of them and resumes from its checkpoint.
    """
    work = run_folder(spark, "live-lines")
    landing = work + "/landing"
    lines = read_table(spark, folder, "feed_lines").select("seq", "line")
    borders = lines.agg(F.percentile_approx("seq", [0.25, 0.5, 0.75])).first()[0] or []
    chunk = sum((F.coalesce(F.col("seq") > border, F.lit(False)).cast("int") for border in borders), F.lit(0))
    lines.limit(0).write.parquet(landing)
    for numbers in ((0, 1), (2, 3)):
        feed = stream_parquet_folder(spark, landing, lines.schema, None)
        query = live_lines_job(feed, work + "/out", work + "/checkpoint", until_done=False)
        try:
            for number in numbers:
                lines.where(chunk == number).write.mode("append").parquet(landing)
                query.processAllAvailable()
        finally:
            query.stop()
    return spark.read.parquet(work + "/out")


def live_prefix_running_count_job(
    feed: DataFrame, output: str, checkpoint: str, prefix: str = "N", console: bool = True, until_done: bool = True
):
    """For every feed line starting with ``prefix``: its running count, printed and stored."""

    def matching(batch: DataFrame) -> DataFrame:
        return words_of(records.prefix_filter(batch, prefix))

    routes = {"store": store_route(output, lambda r: r)}
    if console:
        routes["console"] = lambda rows, i: print_rows(
            rows, F.concat(F.lit("("), F.col("word"), F.lit(","), F.col("cnt").cast("string"), F.lit(")"))
        )
    return running_job(feed.select("seq", "line"), word_counts(checkpoint), matching, routes, checkpoint, until_done)


def live_prefix_running_count_over(spark: SparkSession, folder: str) -> DataFrame:
    """Running prefix word counts of feed_lines read as a stream."""
    work = run_folder(spark, "live-count")
    live_prefix_running_count_job(stream_table(spark, folder, "feed_lines"), work + "/out", work + "/checkpoint")
    return read_running(spark, work + "/out", "seq long, word string, cnt long")


def text_lines_job(lines: DataFrame, output: str, checkpoint: str, until_done: bool = True):
    """Store every line of a text stream as ``value`` rows.

    A stopped job resumes with the same ``lines``; making the stream anew lists
    all of its files once more.
    """
    writer = lines.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", output)
    return start(writer, until_done)



# --- the same results in DuckDB SQL ------------------------------------------------

_INTS = sql_ints()

INT_TEXT_SQL = f"SELECT CAST(n AS VARCHAR) AS line FROM {_INTS} WHERE valid"

LIVE_LINES_SQL = "SELECT seq, line FROM feed_lines"

LIVE_RUNNING_COUNT_SQL = """
SELECT seq, line AS word,
       count(*) OVER (PARTITION BY line ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS cnt
FROM feed_lines WHERE line IS NOT NULL AND starts_with(line, 'N')
"""
