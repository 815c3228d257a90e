"""Batch jobs: written outputs, file counts, overwrite rules and quarantine."""

from __future__ import annotations

import glob
import os

import pytest

from lineflow.plans import batch_jobs as jobs
from lineflow.plans import table_queries as q
from tests.oracle import assert_same_rows


def part_files(path):
    return sorted(glob.glob(os.path.join(path, "part-*")))


def test_word_count_job_matches_sql_and_refuses_existing_folder(spark, sf001, scratch):
    out = os.path.join(scratch, "wc")
    rows = jobs.prefix_word_count_job(spark, os.path.join(sf001, "word_lines.parquet"), out)
    assert_same_rows(rows, sf001, jobs.PREFIX_WORD_COUNT_SQL)
    before = part_files(out)
    with pytest.raises(Exception):
        jobs.prefix_word_count_job(spark, os.path.join(sf001, "word_lines.parquet"), out)
    assert part_files(out) == before


def test_word_count_job_without_output_runs_nothing(spark, sf001):
    assert jobs.prefix_word_count_job(spark, os.path.join(sf001, "word_lines.parquet"), None) is None


def test_fixed_path_job_replaces_with_one_file(spark, sf001, scratch):
    target = os.path.join(scratch, "fixed")
    spark.conf.set(jobs.FIXED_OUTPUT_SETTING, target)
    try:
        for _ in range(2):
            rows = jobs.prefix_word_count_fixed_over(spark, sf001)
            assert len(part_files(target)) == 1
        assert_same_rows(rows, sf001, jobs.PREFIX_WORD_COUNT_SQL)
    finally:
        spark.conf.unset(jobs.FIXED_OUTPUT_SETTING)


def test_optional_sink_job(spark, sf001, scratch):
    path = os.path.join(sf001, "word_lines.parquet")
    assert_same_rows(jobs.prefix_word_count_optional_sink_job(spark, path), sf001, jobs.PREFIX_WORD_COUNT_SQL)
    out = os.path.join(scratch, "opt")
    rows = jobs.prefix_word_count_optional_sink_job(spark, path, out)
    assert_same_rows(rows, sf001, jobs.PREFIX_WORD_COUNT_SQL)
    assert len(part_files(out)) == 1


@pytest.mark.parametrize(
    "how,sql",
    [("inner", q.JOIN_INNER_SQL), ("left", q.JOIN_LEFT_OUTER_SQL), ("right", q.JOIN_RIGHT_OUTER_SQL), ("full", q.JOIN_FULL_OUTER_SQL)],
)
def test_join_job_writes_one_file_and_quarantine(spark, sf001, scratch, how, sql):
    out = os.path.join(scratch, "joined")
    quarantine = os.path.join(scratch, "bad")
    rows = jobs.join_job(
        spark, os.path.join(sf001, "person_lines.parquet"), os.path.join(sf001, "location_lines.parquet"),
        out, how, quarantine_path=quarantine,
    )
    assert_same_rows(rows, sf001, sql)
    assert len(part_files(out)) == 1
    lines = spark.read.option("lineSep", "\n").text(out).count()
    assert lines == rows.count()
    bad = spark.read.parquet(quarantine)
    assert bad.columns == ["source", "seq", "line"]
    assert bad.count() > 0


def test_delimited_sinks(spark, sf001):
    assert_same_rows(jobs.delimited_sink_over(spark, sf001), sf001, jobs.DELIMITED_PERSONS_SQL)
    assert_same_rows(jobs.delimited_sink_single_over(spark, sf001), sf001, jobs.DELIMITED_PERSONS_SQL)
