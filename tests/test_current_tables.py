"""Tables of current facts, fed by lines that arrive late, in any order and over restarts."""

from __future__ import annotations

import os
import random
import subprocess
import sys
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from lineflow.plans import current_tables
from lineflow.sources.tables import stream_table
from lineflow.streaming.runner import side_by_side
from lineflow.streaming.totals import read_totals


def landed(spark, folder: str, name: str, rows: list[tuple], schema: str):
    """Add one file to the landing folder of a table and read it as a stream, a file a batch."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))
    return stream_table(spark, folder, name, files_per_trigger=1)


def test_late_lines_join_sessions(spark, scratch):
    draw, start = random.Random(3), datetime(2026, 3, 29, 0, 0)
    rows = [(conn, start + timedelta(seconds=30 * draw.randint(0, 900))) for conn in (1, 2) for _ in range(150)]
    rows += [(3, start), (3, start + timedelta(minutes=5)), (3, start + timedelta(minutes=10, microseconds=1))]
    draw.shuffle(rows)
    for part in (rows[:100], rows[100:220], rows[220:]):
        lines = landed(spark, scratch, "feed", part, "conn_id long, recv_ts timestamp_ntz")
        current_tables.feed_sessions_job(lines, scratch + "/out", scratch + "/checkpoint")
    expected = defaultdict(list)
    for conn, moment in sorted(rows):
        sessions = expected[conn]
        if not sessions or moment - sessions[-1][-1] > timedelta(minutes=5):
            sessions.append([])
        sessions[-1].append(moment)
    found = read_totals(spark, scratch + "/out", "conn_id long, session_start timestamp_ntz, session_end timestamp_ntz, cnt long")
    assert {tuple(r) for r in found.collect()} == {(c, s[0], s[-1], len(s)) for c, own in expected.items() for s in own}


def test_the_latest_line_of_an_id_counts_whenever_it_lands(spark, scratch):
    persons = [[(5, "1,Nora"), (6, "2,Nils"), (7, "x,No")], [(2, "1,Old"), (9, "2,")], [(8, "2,Nola,x"), (10, "3")]]
    places = [[(1, "4,Rome")], [(3, "1,Oslo"), (4, "1,Bonn")], [(2, "1,Kiel")]]
    for person, place in zip(persons, places):
        streams = [landed(spark, scratch, name, rows, "seq long, line string") for name, rows in (("persons", person), ("places", place))]
        current_tables.person_directory_job(*streams, scratch + "/out", scratch + "/invalid", scratch + "/checkpoint")
    found = read_totals(spark, scratch + "/out", "id int, name string, location string")
    assert {tuple(r) for r in found.collect()} == {(1, "Nora", "Bonn"), (2, "Nola", "NULL"), (4, "NULL", "Rome")}
    assert {tuple(r) for r in spark.read.parquet(scratch + "/invalid").select("source", "seq").collect()} == {("person", 7), ("person", 9), ("person", 10)}


def test_a_late_sale_counts_on_the_days_after_it(spark, scratch):
    parts = [["08-06-2025,June,C,TV,10", "14-06-2025,June,C,TV,1"], ["07-06-2025,June,C,TV,100", "32-06-2025,June,C,TV,1"]]
    for i, part in enumerate(parts):
        lines = landed(spark, scratch, "sales", [(i, line) for line in part], "seq long, line string")
        current_tables.trailing_profit_job(lines, scratch + "/out", scratch + "/invalid", scratch + "/checkpoint")
    found = current_tables.read_trailing_profit(spark, scratch + "/out").collect()
    assert {(r.sale_date.day, r.profit_sum, r.cnt, r.avg_profit) for r in found} == {(7, 100, 1, 100.0), (8, 110, 2, 55.0), (14, 11, 2, 5.5)}


def test_a_failed_branch_leaves_the_others_and_resumes(spark, scratch):
    schema, rows = "conn_id long, recv_ts timestamp_ntz", [(1, datetime(2026, 1, 1)), (2, datetime(2026, 1, 2))]
    lines = landed(spark, scratch, "feed", rows, schema)
    started = []

    def broken() -> None:
        started.append("broken")
        raise ValueError("made up for the test")

    def branch(name: str):
        return lambda: current_tables.feed_sessions_job(lines, f"{scratch}/{name}", f"{scratch}/{name}-checkpoint")

    def rows_of(name: str) -> int:
        return read_totals(spark, f"{scratch}/{name}", "conn_id long, cnt long").selectExpr("sum(cnt)").first()[0]

    with pytest.raises(RuntimeError, match="failed branches: b"):
        side_by_side(spark, {"a": branch("a"), "b": broken})
    assert rows_of("a") == 2 and started == ["broken"]
    side_by_side(spark, {"a": branch("a"), "b": branch("b")})
    assert (rows_of("a"), rows_of("b")) == (2, 2)


PRINTING = """
from pyspark.sql import SparkSession
from lineflow.streaming.runner import print_rows
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
print_rows(spark.createDataFrame([(1, "Nora"), (2, None)], "n int, name string"))
print_rows(spark.createDataFrame([("only",), (None,)], "name string").select("name"), __import__("pyspark").sql.functions.col("name"))
"""


def test_printed_rows_appear_on_standard_output():
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    ran = subprocess.run([sys.executable, "-c", PRINTING], capture_output=True, text=True, cwd=root, timeout=120, check=True)
    printed = (ran.stdout + ran.stderr).splitlines()
    assert [line for line in printed if line in ("1,Nora", "2", "only", "null")] == ["1,Nora", "2", "only", "null"]
