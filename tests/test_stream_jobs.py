"""Streaming jobs over whole tables against the DuckDB twins of their results."""

from __future__ import annotations

import pytest

from lineflow.plans import batch_jobs
from lineflow.plans import current_tables as c
from lineflow.plans import feed_jobs as fj
from lineflow.plans import routing_jobs as r
from lineflow.plans import stream_jobs as s
from lineflow.plans import table_queries as q
from tests.oracle import assert_same_rows

CASES = [
    (s.stream_running_count_over, q.RUNNING_COUNT_SQL),
    (s.stream_running_sum_over, q.RUNNING_SUM_SQL),
    (s.stream_reduce_over, q.RUNNING_REDUCE_SQL),
    (s.stream_fold_over, q.RUNNING_FOLD_SQL),
    (s.stream_running_avg_over, q.RUNNING_AVG_SQL),
    (s.monthly_avg_profit_reduce_over, q.MONTHLY_AVG_SQL),
    (s.monthly_avg_profit_fold_over, q.MONTHLY_AVG_SQL),
    (s.monthly_profit_sum_fanout_over, q.RUNNING_SUM_SQL),
    (r.odd_even_split_over, r.ODD_EVEN_ROUTED_SQL),
    (r.stream_split_outputs_over, r.SPLIT_OUTPUTS_SQL),
    (r.stream_fan_out_over, r.FAN_OUT_SQL),
    (fj.stream_text_sink_over, fj.INT_TEXT_SQL),
    (fj.stream_live_lines_over, fj.LIVE_LINES_SQL),
    (fj.stream_console_sink_over, fj.LIVE_LINES_SQL),
    (fj.live_prefix_running_count_over, fj.LIVE_RUNNING_COUNT_SQL),
    (s.prefix_word_totals_stream_over, batch_jobs.PREFIX_WORD_COUNT_SQL),
    (s.live_prefix_word_totals_over, s.FEED_PREFIX_TOTALS_SQL),
    (s.monthly_profit_latest_over, q.MONTHLY_PROFIT_FINAL_SQL),
    (s.feed_names_per_day_over, s.FEED_NAMES_PER_DAY_SQL),
    (s.monthly_profit_continue_over, s.MONTHLY_PROFIT_CONTINUE_SQL),
    (c.person_directory_over, c.PERSON_DIRECTORY_SQL),
    (c.trailing_week_profit_over, c.TRAILING_WEEK_PROFIT_SQL),
    (c.feed_sessions_over, c.FEED_SESSIONS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[case[0].__name__ for case in CASES])
def test_stream_matches_sql(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), sf001, sql)
