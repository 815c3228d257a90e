"""Queries built from caller-supplied functions, over the line tables.

They show each extension point on real data with the logic of the classic
jobs written as caller code: the line tokenizer as a row map, the prefix test
as a pandas predicate, the odd/even splitter as a multi-row processor, a join
projection that reports which side matched, and the monthly profit reduce and
fold as caller-defined running aggregates. Each has a built-in twin, and the
tests check that both give the same rows.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineflow.operators import records, user_aggregates, user_functions
from lineflow.plans.sql_rules import sql_ints, sql_locations, sql_persons
from lineflow.plans.table_queries import locations, persons, sales
from lineflow.sources.tables import read_table, stream_table
from lineflow.streaming.runner import foreach_batch, parquet_route, read_batches
from lineflow.workspace import run_folder

# --- caller code --------------------------------------------------------------


def month_of(batch: pd.DataFrame) -> pd.DataFrame:
    """The second field of a sales line with a count of one (null where there is none)."""
    return pd.DataFrame({"seq": batch["seq"], "word": batch["line"].str.split(",").str.get(1), "cnt": 1})


def tokenize(batch: pd.DataFrame) -> pd.DataFrame:
    """The line as one unsplit word with a count of one (nulls stay null)."""
    return pd.DataFrame({"seq": batch["seq"], "word": batch["line"], "cnt": 1})


def starts_with_n(batch: pd.DataFrame) -> pd.Series:
    """Whether the line starts with ``N``, exactly as written."""
    return batch["line"].str.startswith("N")


def split_odd_even(batch: pd.DataFrame) -> pd.DataFrame:
    """Each number to ``main``, plus ``even`` (with its text) or ``odd``."""
    n = batch["n"].astype("int64")
    even = n % 2 == 0
    main = pd.DataFrame({"seq": batch["seq"], "route": "main", "n": n, "text": None})
    side = pd.DataFrame(
        {
            "seq": batch["seq"],
            "route": even.map({True: "even", False: "odd"}),
            "n": n,
            "text": n.astype(str).where(even, None),
        }
    )
    return pd.concat([main, side], ignore_index=True)


def describe_match(batch: pd.DataFrame) -> pd.DataFrame:
    """A joined row as ``id, name, location, matched`` with ``NULL`` for a missing side."""
    both = batch["l_present"] & batch["r_present"]
    matched = both.map({True: "both", False: None})
    matched = matched.where(both, batch["l_present"].map({True: "left", False: "right"}))
    return pd.DataFrame(
        {
            "id": batch["id"],
            "name": batch["l_name"].where(batch["l_present"], "NULL"),
            "location": batch["r_location"].where(batch["r_present"], "NULL"),
            "matched": matched,
        }
    )


def keep_first_add_totals(acc: dict, row: dict) -> dict:
    """Profit and count add up; month, category and product stay the first row's."""
    return {
        "month": acc["month"],
        "category": acc["category"],
        "product": acc["product"],
        "profit_sum": acc["profit_sum"] + row["profit_sum"],
        "cnt": acc["cnt"] + row["cnt"],
    }


FOLD_START = {"category": "", "profit_sum": 0, "cnt": 0}


def fold_latest_category(acc: dict, row: dict) -> dict:
    """Add the row's profit and one to the count; keep the row's category."""
    return {"category": row["category"], "profit_sum": acc["profit_sum"] + row["profit"], "cnt": acc["cnt"] + 1}


def combine_latest_category(a: dict | None, b: dict | None) -> dict | None:
    """Join two fold states of consecutive runs of rows."""
    if a is None or b is None:
        return b if a is None else a
    return {
        "category": b["category"] if b["cnt"] > 0 else a["category"],
        "profit_sum": a["profit_sum"] + b["profit_sum"],
        "cnt": a["cnt"] + b["cnt"],
    }


# --- queries --------------------------------------------------------------------


def udf_map_over(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of two tables through the caller's functions: ``kind, seq, word, cnt``.

    Name lines (kind ``name``) count for their whole text, sales lines (kind
    ``sale``) for their month field, null where there is none.
    """
    schema = "seq long, word string, cnt int"
    names = user_functions.map_rows(read_table(spark, folder, "word_lines").select("seq", "line"), tokenize, schema)
    sales = user_functions.map_rows(read_table(spark, folder, "profit_lines").select("seq", "line"), month_of, schema)
    return names.select(F.lit("name").alias("kind"), "*").unionByName(sales.select(F.lit("sale").alias("kind"), "*"))


UDF_MAP_SQL = """
SELECT 'name' AS kind, seq, line AS word, 1::INTEGER AS cnt FROM word_lines
UNION ALL
SELECT 'sale' AS kind, seq, string_split(line, ',')[2] AS word, 1::INTEGER AS cnt FROM profit_lines
"""


def udf_filter_over(spark: SparkSession, folder: str) -> DataFrame:
    """word_lines kept by the caller's pandas predicate: ``seq, line``."""
    lines = read_table(spark, folder, "word_lines").select("seq", "line")
    return user_functions.filter_rows(lines, starts_with_n, ["line"])


def udtf_process_over(spark: SparkSession, folder: str) -> DataFrame:
    """Valid number_lines through the caller's odd/even splitter."""
    numbers = records.parse_int_lines(read_table(spark, folder, "number_lines")).where("valid").select("seq", "n")
    return user_functions.process_rows(numbers, split_odd_even, "seq long, route string, n int, text string")


UDTF_PROCESS_SQL = f"""
SELECT seq, 'main' AS route, n, NULL::VARCHAR AS text FROM {sql_ints()} WHERE valid
UNION ALL
SELECT seq, CASE WHEN n % 2 = 0 THEN 'even' ELSE 'odd' END AS route, n,
       CASE WHEN n % 2 = 0 THEN CAST(n AS VARCHAR) END AS text
FROM {sql_ints()} WHERE valid
"""


def udf_join_project_over(spark: SparkSession, folder: str) -> DataFrame:
    """Full join of persons and locations projected by the caller's function."""
    return user_functions.join_project_rows(
        persons(spark, folder),
        locations(spark, folder),
        "id",
        "full",
        describe_match,
        "id int, name string, location string, matched string",
    )


UDF_JOIN_PROJECT_SQL = f"""
SELECT coalesce(p.id, l.id) AS id, coalesce(p.name, 'NULL') AS name, coalesce(l.location, 'NULL') AS location,
       CASE WHEN p.id IS NOT NULL AND l.id IS NOT NULL THEN 'both' WHEN p.id IS NOT NULL THEN 'left' ELSE 'right' END AS matched
FROM {sql_persons()} p FULL JOIN {sql_locations()} l ON p.id = l.id
"""


def _reduced_by_month(valid_sales: DataFrame) -> DataFrame:
    rows = valid_sales.select(
        "seq", "month", "category", "product", F.col("profit").alias("profit_sum"), F.lit(1).cast("bigint").alias("cnt")
    )
    return user_aggregates.running_reduce_rows(
        rows,
        "month",
        "seq",
        keep_first_add_totals,
        "month string, category string, product string, profit_sum bigint, cnt bigint",
        keep=["seq"],
    )


def udaf_reduce_over(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly running reduce of valid sales with the caller's reducer."""
    return _reduced_by_month(sales(spark, folder))


def _folded_by_month(valid_sales: DataFrame) -> DataFrame:
    return user_aggregates.running_fold_rows(
        valid_sales.select("seq", "month", "category", "profit"),
        "month",
        "seq",
        fold_latest_category,
        combine_latest_category,
        "category string, profit_sum bigint, cnt bigint",
        zero=FOLD_START,
        init=FOLD_START,
        keep=["seq", "month"],
    )


def udaf_fold_over(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly running fold of valid sales from a zero start with the caller's step."""
    return _folded_by_month(sales(spark, folder))


# --- the same caller code on a stream ---------------------------------------------


def _streamed_sales(spark: SparkSession, folder: str, job: str) -> DataFrame:
    """The valid sales of profit_lines, read as a stream to its end and stored batch by batch.

    Files may land in any order, so running values are only computed once all rows are there.
    """
    work = run_folder(spark, job)
    rows = records.valid_sales(stream_table(spark, folder, "profit_lines")).select("seq", "month", "category", "product", "profit")
    foreach_batch(rows, parquet_route(work + "/rows"), work + "/checkpoint", until_done=True)
    return read_batches(spark, work + "/rows", rows.schema)


def stream_udaf_reduce_over(spark: SparkSession, folder: str) -> DataFrame:
    """profit_lines read as a stream, reduced per month by the caller's reducer."""
    return _reduced_by_month(_streamed_sales(spark, folder, "stream-reduce-udaf"))


def stream_udaf_fold_over(spark: SparkSession, folder: str) -> DataFrame:
    """profit_lines read as a stream, folded per month from a zero start by the caller's step."""
    return _folded_by_month(_streamed_sales(spark, folder, "stream-fold-udaf"))
