"""Text files as input of the batch jobs, on files written by the tests."""

from __future__ import annotations

import os

from lineflow.plans import batch_jobs
from lineflow.sources.text import load_text_lines, numbered_lines


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as file:
        file.write(text)


def test_lines_are_numbered_across_blocks_of_a_file(spark, scratch):
    files = {"a.txt": [f"line {i}" for i in range(500)], "b.txt": ["", "x\r", "", "last"]}
    for name, lines in files.items():
        write(scratch + "/in", name, "\n".join(lines) + "\n")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    rows = load_text_lines(session, scratch + "/in", scratch + "/out", "words").orderBy("seq").collect()
    assert [r.seq for r in rows] == list(range(504))
    for name, lines in files.items():
        loaded = [(r.line_no, r.line) for r in rows if r.src.endswith(name)]
        assert loaded == [(i + 1, line.removesuffix("\r")) for i, line in enumerate(lines)]


def test_numbering_leaves_lines_unsorted_and_paths_behind(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [("a", "f", 0, 5, "x"), ("a", "f", 0, 6, "y"), ("a", "f", 9, 2, "z"), ("b", "g", 0, 7, "x")]
    numbered = numbered_lines(session.createDataFrame(rows, "src string, file string, block long, row long, line string"), "t")
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    assert sorted(tuple(r) for r in numbered.collect()) == [("t", "a", 1, "x", 0), ("t", "a", 2, "y", 1), ("t", "a", 3, "z", 2), ("t", "b", 1, "x", 3)]


def test_jobs_take_text_folders(spark, scratch):
    write(scratch + "/words", "a.txt", "Nora\nOla\nNora\r\nNils")
    counts = batch_jobs.prefix_word_count_job(spark, scratch + "/words", scratch + "/counts", text=True)
    assert sorted(tuple(r) for r in counts.collect()) == [("Nils", 1), ("Nora", 2)]

    write(scratch + "/persons", "a.txt", "1,Nora\nx,Ola\n2,Nils\n")
    write(scratch + "/places", "a.txt", "1,Oslo\n")
    joined = batch_jobs.join_job(
        spark, scratch + "/persons", scratch + "/places", scratch + "/joined", "left", quarantine_path=scratch + "/bad", text=True
    )
    assert sorted(tuple(r) for r in joined.collect()) == [(1, "Nora", "Oslo"), (2, "Nils", "NULL")]
    assert [tuple(r) for r in spark.read.parquet(scratch + "/bad").collect()] == [("person_lines", 1, "x,Ola")]


def test_an_empty_file_gives_an_empty_table(spark, scratch):
    write(scratch + "/in", "a.txt", "")
    assert load_text_lines(spark, scratch + "/in", scratch + "/out", "words").collect() == []
