"""Batch queries against their DuckDB twins on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import os

import pytest

from lineflow.plans import delivery_audit
from lineflow.plans import sales_reports as reports
from lineflow.plans import table_queries as q
from tests.oracle import assert_same_rows

CASES = [
    (q.prefix_filter, q.PREFIX_FILTER_SQL),
    (q.pair_with_one, q.PAIR_WITH_ONE_SQL),
    (q.parse_id_value, q.PARSE_ID_VALUE_SQL),
    (q.parse_sales, q.PARSE_SALES_SQL),
    (q.parse_int_lines, q.PARSE_INT_LINES_SQL),
    (q.parity_filter, q.PARITY_FILTER_SQL),
    (q.invalid_line_report, q.INVALID_LINE_REPORT_SQL),
    (q.group_sum, q.GROUP_SUM_SQL),
    (q.group_sum_multi_key, q.GROUP_SUM_MULTI_KEY_SQL),
    (q.monthly_profit_final_batch, q.MONTHLY_PROFIT_FINAL_SQL),
    (q.join_inner, q.JOIN_INNER_SQL),
    (q.join_left_outer, q.JOIN_LEFT_OUTER_SQL),
    (q.join_right_outer, q.JOIN_RIGHT_OUTER_SQL),
    (q.join_full_outer, q.JOIN_FULL_OUTER_SQL),
    (q.join_hinted, q.JOIN_INNER_SQL),
    (q.running_count_batch, q.RUNNING_COUNT_SQL),
    (q.running_sum_batch, q.RUNNING_SUM_SQL),
    (q.running_reduce_batch, q.RUNNING_REDUCE_SQL),
    (q.running_fold_batch, q.RUNNING_FOLD_SQL),
    (q.running_avg_batch, q.RUNNING_AVG_SQL),
    (q.join_key_profile, q.JOIN_KEY_PROFILE_SQL),
    (reports.monthly_profit_by_sale_month_over, reports.PROFIT_BY_SALE_MONTH_SQL),
    (reports.monthly_top_products_over, reports.TOP_PRODUCTS_SQL),
    (reports.sales_table_load_over, reports.SALES_TABLE_SQL),
    (reports.profit_outliers_over, reports.PROFIT_OUTLIERS_SQL),
    (delivery_audit.file_delivery_audit_over, delivery_audit.FILE_DELIVERY_AUDIT_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder_name, query, sql):
    folder = os.path.join(data_root, folder_name)
    assert_same_rows(query(spark, folder), folder, sql)
