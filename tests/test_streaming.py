"""Streams equal their batch forms however input is cut into micro-batches and across restarts."""

from __future__ import annotations

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lineflow.operators import records, running
from lineflow.plans import feed_jobs, routing_jobs, stream_jobs
from lineflow.sources.sinks import read_lines
from lineflow.sources.tables import stream_parquet_folder
from lineflow.streaming.running_rows import read_running
from lineflow.streaming.totals import TotalsTable, read_totals
from tests.oracle import bag

LINE_SCHEMA = "seq long, line string"

# Made-up sales lines: dirty months, a category change, an exact redelivery
# (seq 4 twice), profits near the 32-bit limit and malformed lines.
SALES = [
    (1, "01-06-2025,June,C5,Bat,12"),
    (2, "02-06-2025,June,C4,Ball,10"),
    (3, "03-07-2025,July,C1,TV,2147483647"),
    (4, "03-07-2025,July,C2,TV,1"),
    (4, "03-07-2025,July,C2,TV,1"),
    (5, "04-06-2025,june,C1,Bat,5"),
    (6, "04-06-2025, June,C1,Bat,5"),
    (7, "05-06-2025,June,C3,Bat,-40"),
    (8, "bad line"),
    (9, "05-06-2025,June,C3,Bat,1.5"),
    (10, "05-06-2025,June,C3,Bat,2147483648"),
    (11, "05-06-2025,June,C9,Net,７"),
    (12, "05-06-2025,June,C9,Net,8,extra"),
    (13, "05-06-2025,June,C9,Net,9,,"),
    (14, "05-06-2025,June,C9,Net, 9"),
    (15, "05-08-2025,August,C1,PC,3\r"),
    (16, "05-08-2025,August,C1,PC,4"),
    (17, ""),
    (18, "05-07-2025,July,C7,TV,2147483647"),
]


def land(folder: str, rows: list[tuple], chunks: int, start: int = 0) -> None:
    """Write rows in seq order as ``chunks`` Parquet files with increasing times."""
    os.makedirs(folder, exist_ok=True)
    size = max(1, -(-len(rows) // chunks))
    stamp = time.time() - 1000 + start * 10
    for i in range(0, len(rows), size):
        part = rows[i : i + size]
        table = pa.table({"seq": pa.array([r[0] for r in part], pa.int64()), "line": pa.array([r[1] for r in part], pa.string())})
        path = os.path.join(folder, f"part-{start + i:05d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (stamp, stamp))
        stamp += 1


def batch_of(spark, rows):
    return spark.createDataFrame(rows, LINE_SCHEMA)


@pytest.mark.parametrize("form", ["sum", "reduce", "fold", "avg"])
@pytest.mark.parametrize("chunks", [1, 3, 7])
def test_running_sales_stream_equals_batch(spark, scratch, form, chunks):
    first, second = SALES[:9], SALES[9:]
    landing = os.path.join(scratch, "landing")
    land(landing, first, chunks)
    out, chk = os.path.join(scratch, "out"), os.path.join(scratch, "chk")
    stream = lambda: stream_parquet_folder(spark, landing, LINE_SCHEMA, 1)
    stream_jobs.running_sales_job(stream(), form, out, chk, block=4)
    land(landing, second, chunks, start=100)
    stream_jobs.running_sales_job(stream(), form, out, chk, block=4)

    sales = records.valid_sales(batch_of(spark, SALES))
    batch = {
        "sum": running.running_sum,
        "reduce": running.running_reduce,
        "fold": running.running_fold,
        "avg": running.running_average,
    }[form](sales, block=2)
    got = read_running(spark, out, stream_jobs.RUNNING_SCHEMAS[form])
    assert got.columns == batch.columns
    assert bag(got.collect()) == bag(batch.collect())


def test_running_sum_does_not_wrap(spark):
    rows = [(1, "d,July,C,P,2147483647"), (2, "d,July,C,P,1")]
    out = running.running_sum(records.valid_sales(batch_of(spark, rows)))
    assert sorted(r.profit_sum for r in out.collect()) == [2147483647, 2147483648]


def test_category_first_versus_latest(spark):
    sales = records.valid_sales(batch_of(spark, [(1, "d,June,C5,Bat,1"), (2, "d,June,C4,Ball,2")]))
    reduced = {r.seq: r.category for r in running.running_reduce(sales).collect()}
    folded = {r.seq: r.category for r in running.running_fold(sales).collect()}
    assert reduced == {1: "C5", 2: "C5"}
    assert folded == {1: "C5", 2: "C4"}


# Made-up name lines with deliberate dirt: a trailing carriage return, a null,
# a leading space, lower case, a redelivered seq and two names on one line.
WORDS = [(1, "Nora"), (2, "Nora\r"), (3, None), (4, " Nora"), (5, "Nora"), (5, "Nora"), (6, "nora"), (7, "Nola Tam"), (8, "Nora")]


@pytest.mark.parametrize("chunks", [1, 4])
def test_running_count_stream_equals_batch(spark, scratch, chunks):
    landing = os.path.join(scratch, "landing")
    land(landing, WORDS[:4], chunks)
    out, chk = os.path.join(scratch, "out"), os.path.join(scratch, "chk")
    stream_jobs.running_count_job(stream_parquet_folder(spark, landing, LINE_SCHEMA, 1), out, chk, block=2)
    land(landing, WORDS[4:], chunks, start=100)
    stream_jobs.running_count_job(stream_parquet_folder(spark, landing, LINE_SCHEMA, 1), out, chk, block=2)
    batch = running.running_count(records.pair_with_one(batch_of(spark, WORDS)), block=2)
    got = read_running(spark, out, "seq long, word string, cnt long")
    assert bag(got.collect()) == bag(batch.collect())
    nora = sorted(r.cnt for r in got.collect() if r.word == "Nora")
    assert nora == [1, 2, 3, 4]


# Made-up number lines, some deliberately malformed.
NUMBERS = [(1, "454"), (2, "565"), (3, "45654"), (4, "0"), (5, "-3"), (6, "008"), (7, "+7"), (8, "-0"),
           (9, " 12"), (10, "1.5"), (11, "2147483648"), (12, "１２"), (12, "１２"), (13, "abc"), (14, "")]


def test_split_outputs_restart_and_laws(spark, scratch):
    landing = os.path.join(scratch, "landing")
    land(landing, NUMBERS[:6], 2)
    paths = {k: os.path.join(scratch, k) for k in ("main", "even", "odd", "chk", "bad")}
    run = lambda: routing_jobs.split_outputs_job(
        stream_parquet_folder(spark, landing, LINE_SCHEMA, 1), paths["main"], paths["even"], paths["odd"], paths["chk"], paths["bad"]
    )
    run()
    land(landing, NUMBERS[6:], 2, start=100)
    run()
    main = sorted(tuple(r) for r in spark.read.parquet(paths["main"]).select("seq", "n").collect())
    even = sorted(tuple(r) for r in spark.read.parquet(paths["even"]).select("seq", "text").collect())
    odd = sorted(tuple(r) for r in spark.read.parquet(paths["odd"]).select("seq", "n").collect())
    assert main == [(1, 454), (2, 565), (3, 45654), (4, 0), (5, -3), (6, 8), (7, 7), (8, 0), (12, 12), (12, 12)]
    assert even == [(1, "454"), (3, "45654"), (4, "0"), (6, "8"), (8, "0"), (12, "12"), (12, "12")]
    assert odd == [(2, 565), (5, -3), (7, 7)]
    assert sorted([s for s, _ in even] + [s for s, _ in odd]) == sorted(s for s, _ in main)
    assert spark.read.parquet(paths["bad"]).count() == 5


def test_text_sink_restart_neither_loses_nor_repeats(spark, scratch):
    landing = os.path.join(scratch, "landing")
    out, chk = os.path.join(scratch, "out"), os.path.join(scratch, "chk")
    land(landing, NUMBERS[:7], 3)
    feed_jobs.int_text_sink_job(stream_parquet_folder(spark, landing, LINE_SCHEMA, 1), out, chk)
    feed_jobs.int_text_sink_job(stream_parquet_folder(spark, landing, LINE_SCHEMA, 1), out, chk)
    land(landing, NUMBERS[7:], 3, start=100)
    feed_jobs.int_text_sink_job(stream_parquet_folder(spark, landing, LINE_SCHEMA, 1), out, chk)
    lines = sorted(r.line for r in read_lines(spark, out).collect())
    assert lines == sorted(["454", "565", "45654", "0", "-3", "8", "7", "0", "12", "12"])


def test_totals_are_updated_in_place(spark, scratch):
    landing = os.path.join(scratch, "landing")
    out, chk = os.path.join(scratch, "out"), os.path.join(scratch, "chk")
    land(landing, WORDS[:5], 2)
    stream_jobs.prefix_totals_job(stream_parquet_folder(spark, landing, LINE_SCHEMA, 1), out, chk)
    land(landing, WORDS[5:], 2, start=100)
    stream_jobs.prefix_totals_job(stream_parquet_folder(spark, landing, LINE_SCHEMA, 1), out, chk)
    totals = sorted(tuple(r) for r in spark.read.parquet(out).drop("bucket").collect())
    assert totals == [("Nola Tam", 1), ("Nora", 4), ("Nora\r", 1)]


def test_a_replayed_batch_counts_once(spark, scratch):
    totals = stream_jobs.count_totals(os.path.join(scratch, "out"), os.path.join(scratch, "chk"), "word")
    batches = [[("Nora", 2), ("Nola", 1)], [("Nora", 3)], [("Nils", 1)]]
    for number in (0, 1, 1, 2, 2):
        totals.add(spark.createDataFrame(batches[number], "word string, cnt long"), number)
    stored = spark.read.parquet(totals.path).select("word", "cnt")
    assert sorted(tuple(r) for r in stored.collect()) == [("Nils", 1), ("Nola", 1), ("Nora", 5)]


def test_a_stop_while_buckets_are_replaced_loses_nothing(spark, scratch, monkeypatch):
    totals = stream_jobs.count_totals(os.path.join(scratch, "out"), os.path.join(scratch, "chk"), "word")
    totals.add(spark.createDataFrame([("Nora", 2)], "word string, cnt long"), 0)
    more = spark.createDataFrame([("Nora", 3)], "word string, cnt long")
    write = TotalsTable.write

    def stop_at_the_table(self, rows, path, replaced="static"):
        if path == self.path:
            write(self, rows.where("false"), path)  # all buckets gone, none written yet
            raise KeyboardInterrupt
        write(self, rows, path, replaced)

    monkeypatch.setattr(TotalsTable, "write", stop_at_the_table)
    with pytest.raises(KeyboardInterrupt):
        totals.add(more, 1)
    monkeypatch.undo()
    totals.add(more, 1)
    assert [tuple(r) for r in read_totals(spark, totals.path, "word string, cnt long").collect()] == [("Nora", 5)]


def test_monthly_latest_equals_final_batch(spark, scratch):
    from lineflow.operators.aggregates import key_summary

    landing = os.path.join(scratch, "landing")
    out, bad, chk = (os.path.join(scratch, k) for k in ("out", "bad", "chk"))
    land(landing, SALES[:10], 3)
    stream_jobs.monthly_profit_latest_job(stream_parquet_folder(spark, landing, LINE_SCHEMA, 1), out, bad, chk)
    land(landing, SALES[10:], 3, start=100)
    stream_jobs.monthly_profit_latest_job(stream_parquet_folder(spark, landing, LINE_SCHEMA, 1), out, bad, chk)
    want = key_summary(records.valid_sales(batch_of(spark, SALES)))
    got = read_totals(spark, out, stream_jobs.MONTH_SUMMARY)
    assert bag(got.collect()) == bag(want.collect())
    assert spark.read.parquet(bad).count() == 6


def test_fanout_writes_tuple_text_and_quarantine(spark, scratch):
    landing = os.path.join(scratch, "landing")
    land(landing, SALES, 3)
    text, table, bad, chk = (os.path.join(scratch, k) for k in ("text", "table", "bad", "chk"))
    stream_jobs.monthly_profit_sum_fanout_job(
        stream_parquet_folder(spark, landing, LINE_SCHEMA, 1), text, table, bad, chk, console=False
    )
    sums = running.running_sum(records.valid_sales(batch_of(spark, SALES))).collect()
    want = sorted(f"({r.month},{r.category},{r.product},{r.profit_sum})" for r in sums)
    assert sorted(r.line for r in read_lines(spark, text).collect()) == want
    assert spark.read.parquet(bad).count() == 6


@pytest.mark.parametrize("form", ["sum", "reduce", "fold", "avg"])
def test_running_values_follow_seq_when_files_land_newest_first(spark, scratch, form):
    landing, out, chk = (os.path.join(scratch, k) for k in ("landing", "out", "chk"))
    rows = [(i, f"01-06-2025,June,C{i % 7},P{i},{i}") for i in range(40)]
    stream = lambda: stream_parquet_folder(spark, landing, LINE_SCHEMA, 8)
    land(landing, rows[:19:-1], 20)
    stream_jobs.running_sales_job(stream(), form, out, chk, block=8)
    land(landing, rows[19::-1], 20, start=100)
    stream_jobs.running_sales_job(stream(), form, out, chk, block=8)
    table = {"sum": running.running_sum, "reduce": running.running_reduce, "fold": running.running_fold, "avg": running.running_average}
    want = table[form](records.valid_sales(batch_of(spark, rows)))
    assert bag(read_running(spark, out, stream_jobs.RUNNING_SCHEMAS[form]).collect()) == bag(want.collect())


def test_open_feed_corrects_earlier_counts_for_a_late_row(spark, scratch):
    landing, out, chk = (os.path.join(scratch, k) for k in ("landing", "out", "chk"))
    land(landing, [(5, "Nora"), (9, "Nora"), (6, "Nola")], 1)
    query = stream_jobs.running_count_job(stream_parquet_folder(spark, landing, LINE_SCHEMA, 1), out, chk, until_done=False)
    try:
        query.processAllAvailable()
        land(landing, [(7, "Nora")], 1, start=100)
        query.processAllAvailable()
    finally:
        query.stop()
    got = sorted(tuple(r) for r in read_running(spark, out, "seq long, word string, cnt long").collect())
    assert got == [(5, "Nora", 1), (6, "Nola", 1), (7, "Nora", 2), (9, "Nora", 3)]


def test_open_feed_reads_only_the_rows_since_a_key_changed(spark, scratch):
    import random

    from lineflow.streaming.running_rows import RunningRows

    # Made-up sales in blocks of ten, mostly in order; a hot month, and late rows in the sixth and the last batch.
    draw = random.Random(1)
    rows = [(i, "June" if i % 4 else f"m{i % 3}", f"C{i % 7}", draw.randint(-9, 9)) for i in range(200)]
    late = {5: [rows[3], rows[8]], 9: [rows[41]]}
    held = {r for part in late.values() for r in part}
    schema = "seq long, month string, category string, profit long"
    running_rows = RunningRows(
        os.path.join(scratch, "state"), "month", sums={"total": "profit"}, firsts={"first": "category"}, block=10, init_sums={"total": 5}
    )
    out = os.path.join(scratch, "out")
    routes = {"store": stream_jobs.store_route(out, lambda rows: rows)}
    read = {}
    for batch in range(10):
        part = [r for r in rows[20 * batch : 20 * batch + 20] if r not in held] + late.get(batch, [])
        running_rows.store(spark.createDataFrame(part, schema), batch)
        read[batch] = running_rows.since_first_change(spark, batch - 1, batch).count()
        running_rows.publish(spark, routes, open_feed=batch != 2)  # one batch is published by a run that ends
    assert all(read[batch] <= 20 for batch in read if batch not in late) and read[5] > 100
    got = read_running(spark, out, schema + ", total long, cnt long, first string")
    want = running.running_totals(
        spark.createDataFrame(rows, schema), "month", sums={"total": "profit"}, firsts={"first": "category"}, init_sums={"total": 5}
    )
    assert bag(got.select(want.columns).collect()) == bag(want.collect())


def test_a_late_line_replaces_outdated_text(spark, scratch):
    landing, text, table, bad, chk = (os.path.join(scratch, k) for k in ("landing", "text", "table", "bad", "chk"))
    # Made-up sales; the second file brings an earlier one of the same month.
    for start, rows in enumerate([[(5, "d,June,C5,Bat,10"), (6, "d,July,C1,Net,1")], [(2, "d,June,C4,Ball,7")]]):
        land(landing, rows, 1, start=100 * start)
        stream = stream_parquet_folder(spark, landing, LINE_SCHEMA, 1)
        stream_jobs.monthly_profit_sum_fanout_job(stream, text, table, bad, chk, console=False)
    assert sorted(r.line for r in read_lines(spark, text).collect()) == ["(July,C1,Net,1)", "(June,C4,Ball,17)", "(June,C4,Ball,7)"]


def test_a_fresh_start_replaces_earlier_output(spark, scratch):
    outputs = [os.path.join(scratch, k) for k in ("even", "odd", "routed", "bad")]
    for run, rows in enumerate([[(1, "4"), (2, "7"), (3, "x")], [(4, "8")]]):
        landing = os.path.join(scratch, f"landing{run}")
        land(landing, rows, len(rows))
        stream = stream_parquet_folder(spark, landing, LINE_SCHEMA, 1)
        routing_jobs.odd_even_split_job(stream, *outputs, os.path.join(scratch, f"chk{run}"), console=False)
    even, odd = ([r.line for r in read_lines(spark, path).collect()] for path in outputs[:2])
    assert (even, odd) == (["8"], [])
    assert [tuple(r) for r in spark.read.parquet(outputs[2]).select("seq", "route").orderBy("route").collect()] == [(4, "even"), (4, "main")]


def test_text_sink_refuses_a_used_folder(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    land(landing, NUMBERS, 1)
    stream = stream_parquet_folder(spark, landing, LINE_SCHEMA, 1)
    feed_jobs.int_text_sink_job(stream, out, os.path.join(scratch, "chk"))
    with pytest.raises(ValueError, match="in use"):
        feed_jobs.int_text_sink_job(stream, out, os.path.join(scratch, "new"))


def test_lost_rows_are_an_error(spark, scratch):
    from lineflow.streaming.running_rows import RunningRows

    totals = RunningRows(os.path.join(scratch, "state"), "word")
    for batch in (0, 2):
        totals.store(spark.createDataFrame([(batch, "Nora")], "seq long, word string"), batch)
    with pytest.raises(RuntimeError, match="missing"):
        totals.stored_until(spark)


@pytest.mark.parametrize("prefix", ["", "file://"])
def test_stream_reads_a_folder_table(spark, scratch, prefix):
    land(os.path.join(scratch, "word_lines.parquet"), WORDS, 3)
    got = stream_jobs.stream_running_count_over(spark, prefix + scratch)
    want = running.running_count(records.pair_with_one(batch_of(spark, WORDS)))
    assert bag(got.collect()) == bag(want.collect())


def test_live_feed_keeps_reading_until_stopped(spark, scratch):
    landing = os.path.join(scratch, "landing")
    out, chk = os.path.join(scratch, "out"), os.path.join(scratch, "chk")
    land(landing, WORDS[:3], 1)
    query = feed_jobs.live_lines_job(stream_parquet_folder(spark, landing, LINE_SCHEMA, 1), out, chk, until_done=False)
    try:
        query.processAllAvailable()
        assert spark.read.parquet(out).count() == 3
        land(landing, WORDS[3:], 2, start=100)
        query.processAllAvailable()
    finally:
        query.stop()
    got = sorted((r.seq, r.line) for r in spark.read.parquet(out).collect())
    assert got == sorted(WORDS, key=lambda r: (r[0], r[1] or ""))


def test_live_lines_arrive_in_seq_order_over_several_batches(spark, scratch, monkeypatch):
    # Made-up lines in one file that isn't in seq order.
    rows = [(i * 7 % 40, f"line {i}") for i in range(40)]
    land(os.path.join(scratch, "feed_lines.parquet"), rows, 1)
    monkeypatch.setattr(feed_jobs, "run_folder", lambda spark, job: os.path.join(scratch, job))
    found = feed_jobs.stream_live_lines_over(spark, scratch)
    assert sorted(tuple(r) for r in found.collect()) == sorted(rows)
    files = found.select("seq", F.input_file_name().alias("file")).groupBy("file").agg(F.min("seq"), F.max("seq")).collect()
    spans = sorted((r[1], r[2], os.path.getmtime(r.file.removeprefix("file://"))) for r in files)
    assert len(spans) == 4 and [x[2] for x in spans] == sorted(x[2] for x in spans)
    assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_live_prefix_running_count_resumes(spark, scratch):
    landing = os.path.join(scratch, "landing")
    out, chk = os.path.join(scratch, "out"), os.path.join(scratch, "chk")
    feed = lambda: stream_parquet_folder(spark, landing, LINE_SCHEMA, 1)
    land(landing, WORDS[:5], 2)
    feed_jobs.live_prefix_running_count_job(feed(), out, chk, console=False)
    land(landing, WORDS[5:], 2, start=100)
    feed_jobs.live_prefix_running_count_job(feed(), out, chk, console=False)
    got = sorted(tuple(r) for r in read_running(spark, out, "seq long, word string, cnt long").collect())
    assert got == [(1, "Nora", 1), (2, "Nora\r", 1), (5, "Nora", 2), (5, "Nora", 3), (7, "Nola Tam", 1), (8, "Nora", 4)]


def test_monthly_latest_is_exact_by_seq_when_batches_arrive_out_of_order(spark, scratch):
    from lineflow.operators.aggregates import key_summary

    landing = os.path.join(scratch, "landing")
    out, bad, chk = (os.path.join(scratch, k) for k in ("out", "bad", "chk"))
    land(landing, SALES[10:], 2)
    stream_jobs.monthly_profit_latest_job(stream_parquet_folder(spark, landing, LINE_SCHEMA, 1), out, bad, chk)
    land(landing, SALES[:10], 2, start=100)
    stream_jobs.monthly_profit_latest_job(stream_parquet_folder(spark, landing, LINE_SCHEMA, 1), out, bad, chk)
    want = key_summary(records.valid_sales(batch_of(spark, SALES)))
    got = read_totals(spark, out, stream_jobs.MONTH_SUMMARY)
    assert bag(got.collect()) == bag(want.collect())
