"""Streaming jobs that route one read of a stream to several outputs.

Each micro-batch is persisted once and every route writes its own
``<output>/batch=<id>`` folder, which a replayed batch overwrites, so the
routes stay consistent with each other and with the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineflow.operators import records
from lineflow.plans.sql_rules import sql_ints, sql_sales
from lineflow.sources.tables import stream_table
from lineflow.streaming.runner import foreach_batch, parquet_route, print_rows, read_batches, routed_batches, side_by_side, text_route
from lineflow.workspace import run_folder

# --- odd/even routing ----------------------------------------------------------


def routed_numbers(lines: DataFrame) -> DataFrame:
    """Every valid int line as two rows: ``main`` and ``even`` or ``odd``.

    ``text`` is the even value's plain decimal (``"008"`` gives ``"8"``); it
    is null on the other routes. Invalid lines give one ``invalid`` row.
    """
    parsed = records.parse_int_lines(lines, keep=("seq", "line"))
    n = F.col("n")
    main = F.struct(F.lit("main").alias("route"), n.alias("n"), F.lit(None).cast("string").alias("text"))
    side = F.struct(
        records.parity(n).alias("route"), n.alias("n"), F.when(n % 2 == 0, n.cast("string")).alias("text")
    )
    bad = F.struct(F.lit("invalid").alias("route"), F.lit(None).cast("int").alias("n"), F.col("line").alias("text"))
    routes = F.when(F.col("valid"), F.array(main, side)).otherwise(F.array(bad))
    return parsed.select("seq", F.explode(routes).alias("r")).select("seq", "r.route", "r.n", "r.text")


def split_outputs_job(
    lines: DataFrame, main: str, even: str, odd: str, checkpoint: str, quarantine: str | None = None, until_done: bool = True
):
    """Route one pass over int lines to three typed outputs.

    ``main`` stores ``seq, n INT``, ``even`` stores ``seq, text STRING`` and
    ``odd`` stores ``seq, n INT``; invalid lines go to ``quarantine``.
    """
    routes = {
        "main": lambda b, i: parquet_route(main, ["seq", "n"])(b.where("route = 'main'"), i),
        "even": lambda b, i: parquet_route(even, ["seq", "text"])(b.where("route = 'even'"), i),
        "odd": lambda b, i: parquet_route(odd, ["seq", "n"])(b.where("route = 'odd'"), i),
    }
    if quarantine:
        routes["quarantine"] = lambda b, i: parquet_route(quarantine, ["seq", F.col("text").alias("line")])(
            b.where("route = 'invalid'"), i
        )
    return foreach_batch(routed_numbers(lines), routed_batches(routes), checkpoint, until_done)


def stream_split_outputs_over(spark: SparkSession, folder: str) -> DataFrame:
    """Split number_lines into main, even and odd outputs; returns all routed rows."""
    work = run_folder(spark, "split")
    split_outputs_job(stream_table(spark, folder, "number_lines"), work + "/main", work + "/even", work + "/odd", work + "/checkpoint")
    main = read_batches(spark, work + "/main", "seq long, n int")
    even = read_batches(spark, work + "/even", "seq long, text string")
    odd = read_batches(spark, work + "/odd", "seq long, n int")
    none_text = F.lit(None).cast("string")
    return (
        main.select("seq", F.lit("main").alias("route"), "n", none_text.alias("text"))
        .unionByName(even.select("seq", F.lit("even").alias("route"), F.col("text").cast("int").alias("n"), "text"))
        .unionByName(odd.select("seq", F.lit("odd").alias("route"), "n", none_text.alias("text")))
    )


def odd_even_split_job(
    lines: DataFrame,
    even: str,
    odd: str,
    routed: str,
    quarantine: str,
    checkpoint: str,
    console: bool = True,
    until_done: bool = True,
):
    """Parse int lines once: print main values, write evens and odds as text.

    Each micro-batch's evens (plain decimal text) and odds (decimal int
    lines) are written as text under their folders; every routed row is also
    stored as ``seq, route, n`` in ``routed``; invalid lines go to
    ``quarantine``.
    """
    routes = {
        "even": lambda b, i: text_route(even, F.col("text"))(b.where("route = 'even'"), i),
        "odd": lambda b, i: text_route(odd, F.col("n").cast("string"))(b.where("route = 'odd'"), i),
        "routed": lambda b, i: parquet_route(routed, ["seq", "route", "n"])(b.where("route <> 'invalid'"), i),
        "quarantine": lambda b, i: parquet_route(quarantine, ["seq", F.col("text").alias("line")])(
            b.where("route = 'invalid'"), i
        ),
    }
    if console:
        routes["console"] = lambda b, i: print_rows(b.where("route = 'main'"), F.col("n").cast("string"))
    return foreach_batch(routed_numbers(lines), routed_batches(routes), checkpoint, until_done)


def odd_even_split_over(spark: SparkSession, folder: str) -> DataFrame:
    """Odd/even routing job over number_lines; returns ``seq, route, n``."""
    work = run_folder(spark, "odd-even")
    odd_even_split_job(
        stream_table(spark, folder, "number_lines"),
        work + "/even", work + "/odd", work + "/routed", work + "/quarantine", work + "/checkpoint",
    )
    return read_batches(spark, work + "/routed", "seq long, route string, n int")


# --- fan-out to independent sinks ------------------------------------


def sales_fan_out_job(lines: DataFrame, raw: str, valid: str, quarantine: str, checkpoint: str, until_done: bool = True):
    """One read of sales lines feeding three sinks in one job.

    ``raw`` archives every line with its seq, ``valid`` stores the parsed
    valid records, ``quarantine`` the rejected lines. Each micro-batch is read
    once and persisted while the three writers consume it.
    """
    parsed = records.parse_sales(lines, keep=("seq", "line"))
    routes = {
        "raw": parquet_route(raw, ["seq", "line"]),
        "valid": lambda b, i: parquet_route(valid, ["seq", "month", "category", "product", "profit"])(b.where("valid"), i),
        "quarantine": lambda b, i: parquet_route(quarantine, ["seq", "line"])(b.where(~F.col("valid")), i),
    }
    return foreach_batch(parsed, routed_batches(routes), checkpoint, until_done)


def stream_fan_out_over(spark: SparkSession, folder: str) -> DataFrame:
    """Fan profit_lines and number_lines out to their sinks; returns ``branch, rows`` written per sink."""
    work = run_folder(spark, "fan-out")
    sinks = {name: f"{work}/{name}" for name in ("raw", "valid", "invalid", "main", "even", "odd", "not_int")}
    sales, numbers = (stream_table(spark, folder, name) for name in ("profit_lines", "number_lines"))
    side_by_side(spark, {
        "sales": lambda: sales_fan_out_job(sales, sinks["raw"], sinks["valid"], sinks["invalid"], work + "/sales-checkpoint"),
        "numbers": lambda: split_outputs_job(
            numbers, sinks["main"], sinks["even"], sinks["odd"], work + "/numbers-checkpoint", sinks["not_int"]
        ),
    })
    written = [read_batches(spark, path, "seq long").select(F.lit(branch).alias("branch")) for branch, path in sinks.items()]
    rows = written[0]
    for more in written[1:]:
        rows = rows.unionByName(more)
    return rows.groupBy("branch").agg(F.count(F.lit(1)).alias("rows"))


# --- the same results in DuckDB SQL ------------------------------------------------

_INTS = sql_ints()

ODD_EVEN_ROUTED_SQL = f"""
SELECT seq, 'main' AS route, n FROM {_INTS} WHERE valid
UNION ALL
SELECT seq, CASE WHEN n % 2 = 0 THEN 'even' ELSE 'odd' END AS route, n FROM {_INTS} WHERE valid
"""

SPLIT_OUTPUTS_SQL = f"""
SELECT seq, 'main' AS route, n, NULL::VARCHAR AS text FROM {_INTS} WHERE valid
UNION ALL
SELECT seq, CASE WHEN n % 2 = 0 THEN 'even' ELSE 'odd' END AS route, n,
       CASE WHEN n % 2 = 0 THEN CAST(n AS VARCHAR) END AS text
FROM {_INTS} WHERE valid
"""

FAN_OUT_SQL = f"""
SELECT 'raw' AS branch, count(*)::BIGINT AS rows FROM profit_lines
UNION ALL SELECT 'valid', count(*)::BIGINT FROM {sql_sales()} WHERE valid
UNION ALL SELECT 'invalid', count(*)::BIGINT FROM {sql_sales()} WHERE NOT valid
UNION ALL SELECT 'main', count(*)::BIGINT FROM {_INTS} WHERE valid
UNION ALL SELECT CASE WHEN n % 2 = 0 THEN 'even' ELSE 'odd' END, count(*)::BIGINT FROM {_INTS} WHERE valid GROUP BY 1
UNION ALL SELECT 'not_int', count(*)::BIGINT FROM {_INTS} WHERE NOT valid
"""
