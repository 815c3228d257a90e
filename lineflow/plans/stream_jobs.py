"""Streaming jobs that keep per-key running values and totals.

Running counts, sums, reductions, folds and averages per key, the monthly
average job with its quarantine and console output, the running-sum fan-out
job, and up-to-date totals. Routing jobs live in
:mod:`lineflow.plans.routing_jobs`, feed, sink and console jobs in
:mod:`lineflow.plans.feed_jobs`.

Every job takes its input stream, its output folders and a checkpoint
folder. Run with ``until_done=True`` a job processes what has landed and
stops (``availableNow``); run again on the same checkpoint it resumes after
the last committed micro-batch, so nothing is lost or counted twice. Jobs
with several outputs route each micro-batch with ``foreachBatch`` and write
every route to ``<output>/batch=<id>``, which a replayed batch overwrites.

The ``*_over`` functions run a job on the tables of one data folder, each in
a fresh run folder, and return its result table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineflow.operators import records
from lineflow.operators.aggregates import prefix_word_count
from lineflow.operators.running import DEFAULT_BLOCK, SALES_FORMS, as_running_sum
from lineflow.plans.sql_rules import sql_sales
from lineflow.sources import sinks
from lineflow.sources.tables import read_table, stream_table
from lineflow.streaming.runner import batch_folder, foreach_batch, parquet_route, print_rows, routed_batches
from lineflow.streaming.running_rows import RunningRows, current_text_route, read_running, running_job
from lineflow.streaming.totals import TotalsTable, read_totals
from lineflow.workspace import run_folder

# --- running aggregates as streams --------------------------------------------


def running_state(checkpoint: str) -> str:
    """Where a job keeps its parsed rows: beside the checkpoint, tied to its batch ids."""
    return checkpoint.rstrip("/") + "/running"


def word_counts(checkpoint: str, block: int = DEFAULT_BLOCK) -> RunningRows:
    return RunningRows(running_state(checkpoint), "word", block=block)


def month_totals(checkpoint: str, block: int = DEFAULT_BLOCK, init_sum: int = 0, init_count: int = 0) -> RunningRows:
    return RunningRows(
        running_state(checkpoint),
        "month",
        sums={"profit_sum": "profit"},
        firsts={"first_category": "category", "first_product": "product"},
        block=block,
        init_sums={"profit_sum": init_sum},
        init_count=init_count,
    )


def words_of(batch: DataFrame) -> DataFrame:
    return records.pair_with_one(batch).select("seq", "word")


def sales_of(batch: DataFrame) -> DataFrame:
    return records.valid_sales(batch)


def store_route(path: str, project: Callable[[DataFrame], DataFrame]):
    def route(rows: DataFrame, batch_id: int) -> None:
        project(rows).write.mode("overwrite").parquet(batch_folder(path, batch_id))

    return route


def running_count_job(words: DataFrame, output: str, checkpoint: str, until_done: bool = True, block: int = DEFAULT_BLOCK):
    """Store ``seq, word, cnt`` for every non-null line of a stream of lines."""
    routes = {"store": store_route(output, lambda r: r)}
    return running_job(words.select("seq", "line"), word_counts(checkpoint, block), words_of, routes, checkpoint, until_done)


def running_sales_job(
    lines: DataFrame,
    form: str,
    output: str,
    checkpoint: str,
    until_done: bool = True,
    block: int = DEFAULT_BLOCK,
    init_sum: int = 0,
    init_count: int = 0,
):
    """Store the running monthly ``form`` (sum, reduce, fold, avg) of a stream of sales lines.

    A fold starts from ``init_sum`` and ``init_count``; the other forms start from their first record.
    """
    if form != "fold" and (init_sum or init_count):
        raise ValueError("only a fold takes a start value")
    routes = {"store": store_route(output, SALES_FORMS[form])}
    totals = month_totals(checkpoint, block, init_sum, init_count)
    return running_job(lines.select("seq", "line"), totals, sales_of, routes, checkpoint, until_done)


RUNNING_SCHEMAS = {
    "sum": "seq long, month string, category string, product string, profit_sum long",
    "reduce": "seq long, month string, category string, product string, profit_sum long, cnt long",
    "fold": "seq long, month string, category string, profit_sum long, cnt long",
    "avg": "seq long, month string, cnt long, avg_profit double",
}


def _running_over(spark: SparkSession, folder: str, form: str) -> DataFrame:
    work = run_folder(spark, f"running-{form}")
    running_sales_job(stream_table(spark, folder, "profit_lines"), form, work + "/out", work + "/checkpoint")
    return read_running(spark, work + "/out", RUNNING_SCHEMAS[form])


def stream_running_sum_over(spark: SparkSession, folder: str) -> DataFrame:
    """Running monthly profit sum of profit_lines read as a stream."""
    return _running_over(spark, folder, "sum")


def stream_reduce_over(spark: SparkSession, folder: str) -> DataFrame:
    """Running monthly reduction (sum, count, first category and product) as a stream."""
    return _running_over(spark, folder, "reduce")


def stream_fold_over(spark: SparkSession, folder: str) -> DataFrame:
    """Running monthly fold from zero (sum, count, latest category) as a stream."""
    return _running_over(spark, folder, "fold")


def stream_running_avg_over(spark: SparkSession, folder: str) -> DataFrame:
    """Running monthly average profit as a stream."""
    return _running_over(spark, folder, "avg")


def stream_running_count_over(spark: SparkSession, folder: str) -> DataFrame:
    """Running count per exact line of word_lines read as a stream."""
    work = run_folder(spark, "running-count")
    running_count_job(stream_table(spark, folder, "word_lines"), work + "/out", work + "/checkpoint")
    return read_running(spark, work + "/out", "seq long, word string, cnt long")


# --- average profit jobs with quarantine and console ----------------------------


def monthly_avg_profit_job(
    lines: DataFrame,
    output: str,
    quarantine: str,
    checkpoint: str,
    carry: str = "reduce",
    console: bool = True,
    until_done: bool = True,
):
    """Running monthly average profit of a stream of sales lines.

    Valid lines emit ``seq, month, avg_profit``, which is printed and stored;
    invalid lines are stored in ``quarantine`` with their seq. The average
    comes from the running reduction (seeded by the month's first row) or from
    a running fold that starts from a zero sum and count, as ``carry`` says.
    """
    if carry not in ("reduce", "fold"):
        raise ValueError(f"carry must be 'reduce' or 'fold', not {carry!r}")

    def averages(rows: DataFrame) -> DataFrame:
        return SALES_FORMS[carry](rows).select("seq", "month", (F.col("profit_sum") / F.col("cnt")).alias("avg_profit"))

    routes = {"store": store_route(output, averages)}
    if console:
        text = F.concat(F.lit("("), F.col("month"), F.lit(","), F.col("avg_profit").cast("string"), F.lit(")"))
        routes["console"] = lambda rows, i: print_rows(averages(rows), text)
    return running_job(
        lines.select("seq", "line"), month_totals(checkpoint), sales_of, routes, checkpoint, until_done, invalid_route(quarantine)
    )


def invalid_route(quarantine: str):
    """Stores the invalid sales lines of each micro-batch with their seq."""
    return {
        "quarantine": lambda batch, i: parquet_route(quarantine, ["seq", "line"])(
            records.parse_sales(batch, keep=("seq", "line")).where(~F.col("valid")), i
        )
    }


def _avg_over(spark: SparkSession, folder: str, carry: str) -> DataFrame:
    work = run_folder(spark, f"avg-{carry}")
    monthly_avg_profit_job(
        stream_table(spark, folder, "profit_lines"), work + "/out", work + "/quarantine", work + "/checkpoint", carry
    )
    return read_running(spark, work + "/out", "seq long, month string, avg_profit double")


def monthly_avg_profit_reduce_over(spark: SparkSession, folder: str) -> DataFrame:
    """Running monthly average profit carried by reduction."""
    return _avg_over(spark, folder, "reduce")


def monthly_avg_profit_fold_over(spark: SparkSession, folder: str) -> DataFrame:
    """Running monthly average profit carried by a fold from zero."""
    return _avg_over(spark, folder, "fold")


# --- fan-out: raw lines to the console, running sums to text -----------------


def monthly_profit_sum_fanout_job(
    lines: DataFrame,
    text_output: str,
    table_output: str,
    quarantine: str,
    checkpoint: str,
    console: bool = True,
    until_done: bool = True,
):
    """One read of sales lines feeding two branches and a quarantine.

    Branch one prints every raw line. Branch two writes each valid line's
    running monthly sum as ``(month,category,product,profit_sum)`` text
    (first category and product of the month), and stores the same rows with
    their seq in ``table_output``. A late line changes later sums of its month;
    their text lines are replaced. Invalid lines go to ``quarantine``.
    """

    def sum_lines(rows: DataFrame) -> DataFrame:
        sums = rows.select("month", "category", "product", "profit_sum")
        return sums.select(sinks.tuple_text(sums).alias("value"))

    store = store_route(table_output, as_running_sum)
    text = current_text_route(table_output, text_output, sum_lines)
    routes = {"table": store, "text": lambda rows, i: text(as_running_sum(rows), i)}
    line_routes = invalid_route(quarantine)
    if console:
        line_routes["console"] = lambda batch, i: print_rows(batch, F.col("line"))
    return running_job(lines.select("seq", "line"), month_totals(checkpoint), sales_of, routes, checkpoint, until_done, line_routes)


def monthly_profit_sum_fanout_over(spark: SparkSession, folder: str) -> DataFrame:
    """Fan-out job over profit_lines; returns the rows of the sum branch."""
    work = run_folder(spark, "sum-fanout")
    monthly_profit_sum_fanout_job(
        stream_table(spark, folder, "profit_lines"),
        work + "/text",
        work + "/table",
        work + "/quarantine",
        work + "/checkpoint",
    )
    return read_running(
        spark, work + "/table", "seq long, month string, category string, product string, profit_sum long"
    )


# --- running totals that go on from saved ones ------------------------------------


def monthly_profit_continue_job(
    lines: DataFrame, start: DataFrame, output: str, quarantine: str, checkpoint: str, until_done: bool = True
):
    """Running monthly profit, count and average on top of the totals that an earlier run saved.

    ``start`` holds ``month, profit_sum, cnt``, one row per month; a month
    without a row starts from zero. A resumed run must be given the same
    totals. Stores ``seq, month, category, profit_sum, cnt, avg_profit`` for
    every valid line; invalid lines go to ``quarantine`` with their seq.
    """
    saved = start.select("month", F.col("profit_sum").alias("_sum"), F.col("cnt").alias("_cnt"))

    def continued(rows: DataFrame) -> DataFrame:
        profit_sum = F.col("profit_sum") + F.coalesce("_sum", F.lit(0))
        cnt = F.col("cnt") + F.coalesce("_cnt", F.lit(0))
        return (
            SALES_FORMS["fold"](rows)
            .join(saved, "month", "left")
            .select("seq", "month", "category", profit_sum.alias("profit_sum"), cnt.alias("cnt"))
            .withColumn("avg_profit", F.col("profit_sum") / F.col("cnt"))
        )

    routes = {"store": store_route(output, continued)}
    return running_job(
        lines.select("seq", "line"), month_totals(checkpoint), sales_of, routes, checkpoint, until_done, invalid_route(quarantine)
    )


def monthly_profit_continue_over(spark: SparkSession, folder: str, since: str = "2026-01-01 00:00:00") -> DataFrame:
    """Monthly totals of the sales that landed before ``since``, continued by a stream of the later ones."""
    work = run_folder(spark, "monthly-continue")
    landed_later = F.coalesce(F.col("landed_at") >= F.lit(since), F.lit(False))
    earlier = records.valid_sales(read_table(spark, folder, "profit_lines").where(~landed_later))
    earlier.groupBy("month").agg(F.sum("profit").alias("profit_sum"), F.count("*").alias("cnt")).write.parquet(work + "/start")
    monthly_profit_continue_job(
        stream_table(spark, folder, "profit_lines").where(landed_later),
        spark.read.parquet(work + "/start"),
        work + "/out",
        work + "/quarantine",
        work + "/checkpoint",
    )
    return read_running(
        spark, work + "/out", "seq long, month string, category string, profit_sum long, cnt long, avg_profit double"
    )


# --- up-to-date totals -------------------------------------------------------------


def count_totals(output: str, checkpoint: str, *keys: str) -> TotalsTable:
    """A table of ``cnt`` per ``keys``."""
    return TotalsTable(output, checkpoint, keys, lambda rows: rows.groupBy(*keys).agg(F.sum("cnt").alias("cnt")))


def prefix_totals_job(lines: DataFrame, output: str, checkpoint: str, prefix: str = "N", until_done: bool = True):
    """One up-to-date ``word, cnt`` row per distinct line starting with ``prefix``."""
    totals = count_totals(output, checkpoint, "word")
    return foreach_batch(
        lines.select("line"), lambda batch, i: totals.add(prefix_word_count(batch, prefix), i), checkpoint, until_done
    )


def _prefix_totals_over(spark: SparkSession, folder: str, table: str) -> DataFrame:
    work = run_folder(spark, "word-totals")
    prefix_totals_job(stream_table(spark, folder, table), work + "/out", work + "/checkpoint")
    return read_totals(spark, work + "/out", "word string, cnt long")


def prefix_word_totals_stream_over(spark: SparkSession, folder: str) -> DataFrame:
    """Prefix word totals of word_lines as files land."""
    return _prefix_totals_over(spark, folder, "word_lines")


def live_prefix_word_totals_over(spark: SparkSession, folder: str) -> DataFrame:
    """Prefix word totals of the feed_lines stream."""
    return _prefix_totals_over(spark, folder, "feed_lines")


def names_per_day(lines: DataFrame) -> DataFrame:
    """``day, name, cnt``: how often each name was received on each day.

    Names are the pieces of a line between spaces, tabs, carriage returns and line feeds.
    """
    names = lines.select(F.to_date("recv_ts").alias("day"), F.explode(F.split("line", r"[ \t\r\n]+")).alias("name"))
    return names.where("name <> ''").groupBy("day", "name").agg(F.count("*").alias("cnt"))


def feed_names_per_day_job(lines: DataFrame, output: str, checkpoint: str, until_done: bool = True):
    """One up-to-date ``day, name, cnt`` row per name and day of receipt, however late a line arrives."""
    totals = count_totals(output, checkpoint, "day", "name")
    return foreach_batch(
        lines.select("recv_ts", "line"), lambda batch, i: totals.add(names_per_day(batch), i), checkpoint, until_done
    )


def feed_names_per_day_over(spark: SparkSession, folder: str) -> DataFrame:
    """Names received per day on the feed_lines stream: ``day, name, cnt``."""
    work = run_folder(spark, "names-per-day")
    feed_names_per_day_job(stream_table(spark, folder, "feed_lines"), work + "/out", work + "/checkpoint")
    return read_totals(spark, work + "/out", "day date, name string, cnt long")


MONTH_SUMMARY = (
    "month string, profit_sum long, cnt long, avg_profit double, "
    "first_category string, first_product string, last_category string"
)


def month_summary(rows: DataFrame) -> DataFrame:
    """One row per month from rows that each sum up some of its sales.

    Sums and counts add; the first category and product come from the lowest
    ``first_seq``, the last category from the highest ``last_seq``, so the
    summary is the same in whatever order the sales arrive.
    """
    return (
        rows.groupBy("month")
        .agg(
            F.sum("profit_sum").alias("profit_sum"),
            F.sum("cnt").alias("cnt"),
            F.min_by(F.struct("first_category", "first_product"), "first_seq").alias("_first"),
            F.max_by("last_category", "last_seq").alias("last_category"),
            F.min("first_seq").alias("first_seq"),
            F.max("last_seq").alias("last_seq"),
        )
        .withColumn("avg_profit", F.col("profit_sum") / F.col("cnt"))
        .select("*", "_first.first_category", "_first.first_product")
        .drop("_first")
    )


def one_sale_summaries(sales: DataFrame) -> DataFrame:
    """Every sale as the summary of itself."""
    return sales.select(
        "month",
        F.col("profit").alias("profit_sum"),
        F.lit(1).cast("bigint").alias("cnt"),
        F.col("seq").alias("first_seq"),
        F.col("category").alias("first_category"),
        F.col("product").alias("first_product"),
        F.col("seq").alias("last_seq"),
        F.col("category").alias("last_category"),
    )


def monthly_profit_latest_job(
    lines: DataFrame, output: str, quarantine: str, checkpoint: str, until_done: bool = True
):
    """One up-to-date row per month of valid sales, and invalid lines set aside in ``quarantine``."""
    totals = TotalsTable(output, checkpoint, ("month",), month_summary)
    routes = invalid_route(quarantine) | {"totals": lambda batch, i: totals.add(one_sale_summaries(sales_of(batch)), i)}
    return foreach_batch(lines.select("seq", "line"), routed_batches(routes), checkpoint, until_done)


def monthly_profit_latest_over(spark: SparkSession, folder: str) -> DataFrame:
    """Up-to-date monthly summary of profit_lines read as a stream."""
    work = run_folder(spark, "monthly-latest")
    monthly_profit_latest_job(stream_table(spark, folder, "profit_lines"), work + "/out", work + "/quarantine", work + "/checkpoint")
    return read_totals(spark, work + "/out", MONTH_SUMMARY)


FEED_PREFIX_TOTALS_SQL = (
    "SELECT line AS word, count(*)::BIGINT AS cnt FROM feed_lines "
    "WHERE line IS NOT NULL AND starts_with(line, 'N') GROUP BY line"
)

FEED_NAMES_PER_DAY_SQL = r"""
SELECT CAST(recv_ts AS DATE) AS day, name, count(*)::BIGINT AS cnt
FROM (SELECT recv_ts, unnest(regexp_split_to_array(line, '[ \t\r\n]+')) AS name FROM feed_lines)
WHERE name <> '' GROUP BY ALL
"""

MONTHLY_PROFIT_CONTINUE_SQL = f"""
WITH sales AS (
  SELECT s.*, coalesce(landed_at >= TIMESTAMP '2026-01-01', false) AS later
  FROM {sql_sales(keep='seq, landed_at')} s WHERE valid
), start AS (
  SELECT month, sum(profit) AS profit_sum, count(*) AS cnt FROM sales WHERE NOT later GROUP BY month
), running AS (
  SELECT seq, month, category, sum(profit) OVER w AS profit_sum, count(*) OVER w AS cnt FROM sales WHERE later
  WINDOW w AS (PARTITION BY month ORDER BY seq ROWS UNBOUNDED PRECEDING)
)
SELECT seq, month, category, (r.profit_sum + coalesce(s.profit_sum, 0))::BIGINT AS profit_sum,
       (r.cnt + coalesce(s.cnt, 0))::BIGINT AS cnt,
       (r.profit_sum + coalesce(s.profit_sum, 0)) / (r.cnt + coalesce(s.cnt, 0)) AS avg_profit
FROM running r LEFT JOIN start s USING (month)
"""
