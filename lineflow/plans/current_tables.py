"""Streaming jobs that keep a table of current facts: a row per person, per category and day, per session.

Each micro-batch is summed up on its own and combined with the rows that it
touches, so the tables are the same in whatever order and batches lines arrive.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineflow.operators import records
from lineflow.plans.sql_rules import sql_dated_sales, sql_id_values
from lineflow.sources.tables import stream_table
from lineflow.streaming.runner import foreach_batch, parquet_route, routed_batches
from lineflow.streaming.totals import TotalsTable, read_totals
from lineflow.workspace import run_folder

# --- latest name and location of each id ---------------------------------------------


def latest_facts(rows: DataFrame) -> DataFrame:
    """One row per id with the name and the location of the highest ``seq``; one that is unknown is the text NULL."""
    facts = []
    for fact in ("name", "location"):
        latest = F.coalesce(F.max_by(fact, f"{fact}_seq"), F.lit("NULL"))
        facts += [latest.alias(fact), F.max(f"{fact}_seq").alias(f"{fact}_seq")]
    return rows.groupBy("id").agg(*facts)


def person_directory_job(persons: DataFrame, locations: DataFrame, output: str, quarantine: str, checkpoint: str, until_done: bool = True):
    """Keep ``id, name, location`` up to date from two streams of ``id,value`` lines.

    Invalid lines go to ``quarantine`` with their ``source`` and ``seq``.
    """
    tagged = [lines.select(F.lit(source).alias("source"), "seq", "line") for source, lines in (("person", persons), ("location", locations))]
    parsed = records.parse_id_value(tagged[0].unionByName(tagged[1]), "value", keep=("source", "seq", "line"))
    table = TotalsTable(output, checkpoint, ("id",), latest_facts)

    def facts_of(batch: DataFrame) -> DataFrame:
        sides = {"name": F.col("source") == "person", "location": F.col("source") == "location"}
        values = [F.when(side, F.col("value")).alias(fact) for fact, side in sides.items()]
        return batch.where("valid").select("id", *values, *[F.when(side, F.col("seq")).alias(f"{fact}_seq") for fact, side in sides.items()])

    routes = {
        "invalid": lambda batch, i: parquet_route(quarantine, ["source", "seq", "line"])(batch.where("NOT valid"), i),
        "directory": lambda batch, i: table.add(facts_of(batch), i),
    }
    return foreach_batch(parsed, routed_batches(routes), checkpoint, until_done)


def person_directory_over(spark: SparkSession, folder: str) -> DataFrame:
    """Latest name and location of every id in person_lines and location_lines."""
    work = run_folder(spark, "person-directory")
    streams = [stream_table(spark, folder, name) for name in ("person_lines", "location_lines")]
    person_directory_job(*streams, work + "/out", work + "/quarantine", work + "/checkpoint")
    return read_totals(spark, work + "/out", "id int, name string, location string")


# --- profit of the last days ------------------------------------------------------------


def trailing_sums(rows: DataFrame) -> DataFrame:
    """Add up what sales give to each category and day; ``sales`` counts those of the day itself."""
    sums = [F.sum(c).alias(c) for c in ("profit_sum", "cnt", "sales")]
    return rows.groupBy("category", "sale_date").agg(*sums).withColumn("avg_profit", F.col("profit_sum") / F.col("cnt"))


def trailing_profit_job(lines: DataFrame, output: str, quarantine: str, checkpoint: str, days: int = 7, until_done: bool = True):
    """Keep each category's profit over the last ``days`` up to date for every sale day.

    A sale counts for its own day and for the days after it that still look back
    on it. The table has rows for all of these; see :func:`read_trailing_profit`.
    """
    parsed = records.parse_dated_sales(lines, keep=("seq", "line"))
    table = TotalsTable(output, checkpoint, ("category", "sale_date"), trailing_sums)

    def given(batch: DataFrame) -> DataFrame:
        daily = batch.where("valid").groupBy("category", "sale_date").agg(F.sum(F.col("profit").cast("long")).alias("profit_sum"), F.count("*").alias("cnt"))
        spread = daily.select("*", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_later"))
        own = F.when(F.col("_later") == 0, F.col("cnt")).otherwise(0)
        return spread.select("category", F.date_add("sale_date", F.col("_later")).alias("sale_date"), "profit_sum", "cnt", own.alias("sales"))

    routes = {
        "invalid": lambda batch, i: parquet_route(quarantine, ["seq", "line"])(batch.where("NOT valid"), i),
        "profit": lambda batch, i: table.add(given(batch), i),
    }
    return foreach_batch(parsed, routed_batches(routes), checkpoint, until_done)


def read_trailing_profit(spark: SparkSession, path: str) -> DataFrame:
    """``category, sale_date, profit_sum, cnt, avg_profit`` of the days with a sale."""
    rows = read_totals(spark, path, "category string, sale_date date, profit_sum long, cnt long, avg_profit double, sales long")
    return rows.where("sales > 0").drop("sales")


def trailing_week_profit_over(spark: SparkSession, folder: str) -> DataFrame:
    """Average profit over seven days per category and sale day of profit_lines."""
    work = run_folder(spark, "trailing-week")
    trailing_profit_job(stream_table(spark, folder, "profit_lines"), work + "/out", work + "/quarantine", work + "/checkpoint")
    return read_trailing_profit(spark, work + "/out")


# --- sessions of a connection -------------------------------------------------------------


def joined_sessions(rows: DataFrame, pause: timedelta) -> DataFrame:
    """Join the sessions of a connection that are at most ``pause`` apart."""
    order = Window.partitionBy("conn_id").orderBy("session_start", "session_end")
    reached = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("session_start") > reached + F.lit(pause), F.lit(True)).cast("long")
    numbered = rows.withColumn("_begins", begins).withColumn("_session", F.sum("_begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("conn_id", "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("cnt").alias("cnt")
    ).drop("_session")


def short_sessions(lines: DataFrame, pause: timedelta) -> DataFrame:
    """Lines received in the same stretch of the length of ``pause``: always one session, and few rows to a busy connection."""
    seconds = F.date_diff(F.to_date("recv_ts"), F.lit("1970-01-01").cast("date")).cast("long") * 86400
    seconds += F.hour("recv_ts") * 3600 + F.minute("recv_ts") * 60 + F.second("recv_ts")
    stretch = F.floor(seconds / pause.total_seconds()).alias("_stretch")
    return lines.groupBy("conn_id", stretch).agg(
        F.min("recv_ts").alias("session_start"), F.max("recv_ts").alias("session_end"), F.count("*").alias("cnt")
    ).drop("_stretch")


def feed_sessions_job(lines: DataFrame, output: str, checkpoint: str, pause: timedelta = timedelta(minutes=5), until_done: bool = True):
    """Keep ``conn_id, session_start, session_end, cnt`` of each connection's sessions, which end with a longer ``pause``.

    A late line starts, extends or joins sessions like any other.
    """
    table = TotalsTable(output, checkpoint, ("conn_id",), lambda rows: joined_sessions(rows, pause))
    return foreach_batch(lines.select("conn_id", "recv_ts"), lambda batch, i: table.add(short_sessions(batch, pause), i), checkpoint, until_done)


def feed_sessions_over(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of the connections in feed_lines."""
    work, lines = run_folder(spark, "feed-sessions"), stream_table(spark, folder, "feed_lines")
    feed_sessions_job(lines, work + "/out", work + "/checkpoint")
    moment = lines.schema["recv_ts"].dataType.simpleString()
    return read_totals(spark, work + "/out", f"conn_id long, session_start {moment}, session_end {moment}, cnt long")


PERSON_DIRECTORY_SQL = f"""
SELECT id, coalesce(p.name, 'NULL') AS name, coalesce(l.location, 'NULL') AS location
FROM (SELECT id, arg_max(name, seq) AS name FROM {sql_id_values('person_lines', 'name')} WHERE valid GROUP BY id) p
FULL JOIN (SELECT id, arg_max(location, seq) AS location FROM {sql_id_values('location_lines', 'location')} WHERE valid GROUP BY id) l
USING (id)
"""

TRAILING_WEEK_PROFIT_SQL = f"""
WITH days AS (
  SELECT category, sale_date, sum(profit) AS profit, count(*) AS n FROM {sql_dated_sales('profit_lines', 'seq')} GROUP BY ALL
)
SELECT category, sale_date, (sum(profit) OVER w)::BIGINT AS profit_sum, (sum(n) OVER w)::BIGINT AS cnt,
       (sum(profit) OVER w)::DOUBLE / (sum(n) OVER w) AS avg_profit
FROM days WINDOW w AS (PARTITION BY category ORDER BY sale_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

FEED_SESSIONS_SQL = """
SELECT conn_id, min(recv_ts) AS session_start, max(recv_ts) AS session_end, count(*)::BIGINT AS cnt
FROM (
  SELECT conn_id, recv_ts, sum(begins) OVER (PARTITION BY conn_id ORDER BY recv_ts) AS session
  FROM (SELECT conn_id, recv_ts, (recv_ts > coalesce(lag(recv_ts) OVER (PARTITION BY conn_id ORDER BY recv_ts), TIMESTAMP '0001-01-01')
               + INTERVAL 5 MINUTES)::INTEGER AS begins FROM feed_lines)
) GROUP BY conn_id, session
"""
