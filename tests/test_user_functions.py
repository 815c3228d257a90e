"""Caller-supplied functions against SQL twins and brute-force versions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lineflow.operators import running, user_aggregates, user_functions
from lineflow.plans import table_queries as q
from lineflow.plans import user_function_queries as u
from tests.oracle import assert_same_rows, bag

CASES = [
    (u.udf_map_over, u.UDF_MAP_SQL),
    (u.udf_filter_over, q.PREFIX_FILTER_SQL),
    (u.udtf_process_over, u.UDTF_PROCESS_SQL),
    (u.udf_join_project_over, u.UDF_JOIN_PROJECT_SQL),
    (u.udaf_reduce_over, q.RUNNING_REDUCE_SQL),
    (u.udaf_fold_over, q.RUNNING_FOLD_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_user_function_queries(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), sf001, sql)


def sales_rows(spark):
    # Small made-up sales: two months, a repeated seq (a redelivery), a negative
    # profit and a category change within a month.
    rows = [
        (1, "June", "C1", "Bat", 12), (2, "June", "C2", "Ball", 10), (3, "July", "C1", "TV", 50),
        (3, "July", "C1", "TV", 50), (5, "June", "C3", "Bat", -4), (8, "July", "C9", "PC", 2147483647),
        (9, "July", "C2", "PC", 1), (13, "June", "C4", "Net", 7), (21, "June", "C1", "Bat", 0),
        (34, "July", "C5", "TV", 3),
    ]
    return spark.createDataFrame(rows, "seq long, month string, category string, product string, profit long")


@pytest.mark.parametrize("block", [1, 2, 4, 1 << 20])
def test_blocked_scans_match_plain_windows(spark, block):
    df = sales_rows(spark)
    want = bag(running.running_reduce(df, block=1 << 30).collect())
    assert bag(running.running_reduce(df, block=block).collect()) == want
    reduced = user_aggregates.running_reduce_rows(
        df.select("seq", "month", "category", "product", F.col("profit").alias("profit_sum"), F.lit(1).cast("bigint").alias("cnt")),
        "month", "seq", u.keep_first_add_totals,
        "month string, category string, product string, profit_sum bigint, cnt bigint",
        keep=["seq"], block=block,
    )
    assert bag(reduced.collect()) == want
    folded = user_aggregates.running_fold_rows(
        df, "month", "seq", u.fold_latest_category, u.combine_latest_category,
        "category string, profit_sum bigint, cnt bigint", zero=u.FOLD_START, init=u.FOLD_START,
        keep=["seq", "month"], block=block,
    )
    assert bag(folded.collect()) == bag(running.running_fold(df, block=block).collect())
    sums = {r["seq"]: r["profit_sum"] for r in folded.collect()}
    assert sums[8] == 2147483647 + 100


def test_fold_from_nonzero_start(spark):
    df = sales_rows(spark)
    start = {"category": "", "profit_sum": 100, "cnt": 10}
    folded = user_aggregates.running_fold_rows(
        df, "month", "seq", u.fold_latest_category, u.combine_latest_category,
        "category string, profit_sum bigint, cnt bigint", zero=u.FOLD_START, init=start, keep=["seq", "month"], block=2,
    )
    builtin = running.running_fold(df, init_sum=100, init_count=10, block=2)
    assert bag(folded.collect()) == bag(builtin.collect())


def test_map_filter_and_tagged_rows_columns_first(spark):
    df = spark.createDataFrame([(1, "Nora"), (2, None), (3, " Nora"), (4, "nora")], "seq long, line string")
    mapped = user_functions.map_rows(df, lambda d: [d.seq, F.length(d.line).alias("n")])
    assert sorted(tuple(r) for r in mapped.collect()) == [(1, 4), (2, None), (3, 5), (4, 4)]
    kept = user_functions.filter_rows(df, F.col("line").startswith("N"))
    assert [r.seq for r in kept.collect()] == [1]
    kept_py = user_functions.filter_rows(df, lambda b: b["line"].str.startswith("N"), ["line"])
    assert [r.seq for r in kept_py.collect()] == [1]
    nums = spark.createDataFrame([(1, 0), (2, -3), (3, 8)], "seq long, n int")
    tagged = user_functions.tagged_rows(
        nums,
        [("main", None, {"n": F.col("n"), "text": F.lit(None).cast("string")}),
         ("even", F.col("n") % 2 == 0, {"n": F.col("n"), "text": F.col("n").cast("string")}),
         ("odd", F.col("n") % 2 != 0, {"n": F.col("n"), "text": F.lit(None).cast("string")})],
        keep=("seq",),
    )
    assert sorted(tuple(r) for r in tagged.collect()) == sorted(
        [(1, "main", 0, None), (1, "even", 0, "0"), (2, "main", -3, None), (2, "odd", -3, None),
         (3, "main", 8, None), (3, "even", 8, "8")]
    )


def test_stream_queries_follow_seq_over_many_files_landing_newest_first(spark, scratch):
    import os

    from lineflow.operators import records
    from tests.test_streaming import LINE_SCHEMA, land

    # Made-up sales, more files than one micro-batch takes.
    rows = [(i, f"01-06-2025,{('June', 'July')[i % 2]},C{i % 5},Bat,{i}") for i in range(40)]
    land(os.path.join(scratch, "profit_lines.parquet"), rows[::-1], 40)
    table = records.valid_sales(spark.createDataFrame(rows, LINE_SCHEMA))
    assert bag(u.stream_udaf_reduce_over(spark, scratch).collect()) == bag(running.running_reduce(table).collect())
    assert bag(u.stream_udaf_fold_over(spark, scratch).collect()) == bag(running.running_fold(table).collect())


def test_reduce_is_exact_beyond_doubles(spark):
    rows = spark.createDataFrame([(i, "June", 2**53 + 1 if i == 0 else 1) for i in range(12)], "seq long, month string, total long")
    found = user_aggregates.running_reduce_rows(
        rows, "month", "seq", lambda a, b: {"total": a["total"] + b["total"]}, "total bigint", keep=["seq"], block=4
    )
    assert sorted(tuple(r) for r in found.collect()) == [(i, 2**53 + 1 + i) for i in range(12)]


@pytest.mark.parametrize("start", [None, {"category": "", "profit_sum": 100, "cnt": 10}])
def test_no_group_holds_all_block_totals_of_a_key(spark, monkeypatch, start):
    monkeypatch.setattr(user_aggregates, "FANOUT", 3)
    # Made-up sales of a hot month and a rare one, in blocks of two numbers each: several levels of totals.
    rows = [(4 * i + i % 3, "June" if i % 9 else "July", f"C{i % 5}", "Bat", i - 20) for i in range(120)]
    sales = spark.createDataFrame(rows, "seq long, month string, category string, product string, profit long")
    sizes = spark.sparkContext.accumulator(0)

    def combine(a, b):
        sizes.add(1)
        return u.combine_latest_category(a, b)

    folded = user_aggregates.running_fold_rows(
        sales, "month", "seq", u.fold_latest_category, combine, "category string, profit_sum bigint, cnt bigint",
        zero=u.FOLD_START, init=start or u.FOLD_START, keep=["seq", "month"], block=2,
    )
    want = running.running_fold(sales, init_sum=100 if start else 0, init_count=10 if start else 0, block=2)
    assert bag(folded.collect()) == bag(want.collect()) and sizes.value > 100


class OddEven:
    """The odd/even splitter as a table function: the number itself, and its route."""

    def eval(self, n: int):
        if n is None:
            return
        yield "main", None
        yield ("odd", None) if n % 2 else ("even", str(n))


def test_a_table_function_joined_laterally_gives_the_processor_rows(spark):
    numbers = spark.createDataFrame([(i, i - 5) for i in range(40)] + [(3, -2), (50, None)], "seq long, n int")
    found = user_functions.lateral_rows(numbers, OddEven, "route string, text string", ["n"])
    want = user_functions.process_rows(numbers.where("n IS NOT NULL"), u.split_odd_even, "seq long, route string, n int, text string")
    assert found.columns == ["seq", "n", "route", "text"]
    assert bag(found.select(want.columns).collect()) == bag(want.collect())
