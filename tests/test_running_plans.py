"""Running values and their sales are worked out once, and odd rows stay as they were."""

from __future__ import annotations

from lineflow.operators import records, running
from lineflow.plans import stream_jobs
from lineflow.streaming.running_rows import read_running

SALES = "seq long, month string, category string, product string, profit long"
# Made-up sales: repeated, without a month, without a place in the order.
ROWS = [
    (1, "June", "a", "x", 10),
    (2, "June", "b", "y", 5),
    (2, "June", "b", "y", 5),
    (3, None, "c", "z", 7),
    (None, "June", "d", "w", 100),
    (9, "June", None, None, -1),
    (9, "", "e", "v", 4),
]


def stored_sales(spark, folder):
    spark.createDataFrame(ROWS, SALES).write.parquet(folder)
    return spark.read.parquet(folder)


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]


def test_running_average_works_out_its_rows_once(spark, scratch):
    plan = executed_plan(running.running_average(stored_sales(spark, scratch + "/sales"), block=2))
    assert plan.count("FileScan") == 1
    assert "ReusedExchange" in plan


def test_running_average_of_odd_rows(spark, scratch):
    rows = running.running_average(stored_sales(spark, scratch + "/sales"), block=2).collect()
    # A row without a place in the order counts before all others, and has no row of its own.
    want = [(1, "June", 2, 55.0), (2, "June", 3, 115 / 3), (2, "June", 4, 30.0), (9, "June", 5, 119 / 5), (9, "", 1, 4.0)]
    assert sorted(map(tuple, rows)) == sorted(want)


def test_stream_that_ends_reads_its_stored_rows_once(spark, scratch):
    totals = stream_jobs.month_totals(scratch, block=2)
    totals.store(spark.createDataFrame(ROWS, SALES), 0)
    found = totals.changed(spark, since=-1, until=0)
    plan = executed_plan(found)
    assert plan.count("FileScan") == 1
    assert "ReusedExchange" in plan
    sums = sorted((r.seq, r.month, r.profit_sum, r.cnt) for r in found.collect())
    assert sums == [(1, "June", 110, 2), (2, "June", 115, 3), (2, "June", 120, 4), (9, "", 4, 1), (9, "June", 119, 5)]


def test_output_of_one_batch_is_read_without_a_shuffle(spark, scratch):
    rows = spark.createDataFrame(ROWS, SALES)
    rows.write.parquet(scratch + "/out/batch=0")
    found = read_running(spark, scratch + "/out", SALES)
    assert "Exchange" not in executed_plan(found)
    assert sorted(map(str, found.collect())) == sorted(map(str, rows.collect()))


def test_valid_sales_are_checked_once(spark, scratch):
    # Made-up lines: valid, with too few fields, with a wrong profit, with more fields, empty and missing.
    lines = ["d,June,a,x,10", "d,June,a,10", "d,June,a,x,1x", "d,,,,７,more", ",,,,5", "d,June,a,x,,", "", ",,,,", "June", None]
    spark.createDataFrame(list(enumerate(lines)), "seq long, line string").write.parquet(scratch + "/lines")
    table = spark.read.parquet(scratch + "/lines")
    found = records.valid_sales(table)
    assert sorted(map(tuple, found.collect())) == [(0, "June", "a", "x", 10), (3, "", "", "", 7), (4, "", "", "", 5)]
    assert [r.seq for r in records.parse_sales(table).where("valid").orderBy("seq").collect()] == [0, 3, 4]
    condition = next(line for line in executed_plan(found.where("month is not null")).splitlines() if " Filter " in line)
    # Two for the profit and one for the month.
    assert condition.count("split(") <= 3
