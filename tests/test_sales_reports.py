"""What the sales reports set aside, on small made-up tables."""

from __future__ import annotations

import os
from datetime import datetime

from lineflow.operators import records
from lineflow.plans import sales_reports
from lineflow.sources.tables import read_table

LANDED = datetime(2025, 6, 20)
SCHEMA = "seq long, src string, line_no int, landed_at timestamp_ntz, line string"


def lines(spark, rows):
    return spark.createDataFrame([(seq, "a.txt", no, landed, line) for seq, no, landed, line in rows], SCHEMA)


def test_late_mistyped_and_invalid_rows_are_listed(spark, scratch):
    rows = [
        (1, 1, LANDED, "19-06-2025,June,C,P,5"),
        (2, 2, LANDED, "06-06-2025,June,C,P,6"),
        (3, 3, LANDED, "21-06-2025,June,C,P,7"),
        (4, 4, None, "21-06-2052,June,C,P,8"),
        (5, 5, None, "01-01-2020,June,C,P,9"),
        (6, 6, LANDED, "31-06-2025,June,C,P,1"),
        (7, 7, LANDED, None),
    ]
    issues = os.path.join(scratch, "issues")
    months = sales_reports.monthly_profit_by_sale_month_job(lines(spark, rows), issues).collect()
    assert sorted(tuple(r) for r in months) == [("2020-01", 9, 1, 0, 0), ("2025-06", 18, 3, 1, 1), ("2052-06", 8, 1, 0, 1)]
    listed = {(r.seq, r.issue) for r in spark.read.parquet(issues).collect()}
    assert listed == {(2, "late"), (3, "mistyped"), (4, "mistyped"), (6, "invalid"), (7, "invalid")}


def test_a_line_is_loaded_once_and_set_aside_once(spark, scratch):
    rows = [(4, 1, None, "bad"), (2, 1, None, "19-06-2025,June,,P,5"), (3, 2, None, "bad"), (9, 2, None, "19-06-2025,June,C,P,5")]
    good, bad = os.path.join(scratch, "sales"), os.path.join(scratch, "bad")
    sales_reports.sales_table_load_job(lines(spark, rows), good, bad)
    assert [(r.line_no, r.seq, r.category, r.profit) for r in spark.read.parquet(good).collect()] == [(1, 2, "", 5)]
    assert [(r.line_no, r.seq) for r in spark.read.parquet(bad).collect()] == [(2, 3)]


def test_products_with_equal_profit_share_a_place(spark):
    rows = [(i, i, None, f"x,June,C,P{i},{profit}") for i, profit in enumerate([9, 7, 7, 5])]
    top = sales_reports.top_products(records.valid_sales(lines(spark, rows)), places=3)
    assert sorted((r.place, r["product"]) for r in top.collect()) == [(1, "P0"), (2, "P1"), (2, "P2")]
    assert "WindowGroupLimit" in top._jdf.queryExecution().executedPlan().toString()


def test_sale_months_parse_each_line_once(spark, sf001, scratch):
    lines = read_table(spark, sf001, "profit_lines")
    report = sales_reports.monthly_profit_by_sale_month_job(lines, scratch + "/issues")
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "translate" not in plan and "split(" not in plan  # the report reads what was parsed and stored
