"""Names across their spellings and the audit of delivered files, on small made-up tables."""

from __future__ import annotations

import os
import unicodedata
from collections import Counter, defaultdict

import pytest

from lineflow.plans import delivery_audit, name_reports, sales_reports
from lineflow.sources.tables import read_table


def test_spellings_of_a_name_count_together(spark):
    lines = ["Nora", "nora ", "NORA", "nora ", "Ｎｏｒａ", "No\u200bra", "Nóra", "Σας", "ΣΑΣ", "σας", "  ", "", "\u200b", None, "A\t\r\n b", "İz"]
    found = name_reports.merged_name_counts(spark.createDataFrame([(x,) for x in lines], "line string")).collect()
    assert {tuple(r) for r in found} == {
        ("nora", 6, 5, "nora "), ("nóra", 1, 1, "Nóra"), ("σασ", 3, 3, "ΣΑΣ"), ("a b", 1, 1, "A\t\r\n b"), ("i̇z", 1, 1, "İz"),
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_name_counts_equal_plain_python(spark, data_root, folder):
    lines = read_table(spark, os.path.join(data_root, folder), "word_lines")
    spelled = defaultdict(Counter)
    for (line,) in lines.select("line").where("line IS NOT NULL").collect():
        words = unicodedata.normalize("NFKC", line.replace("\u200b", "")).replace("\t", " ").replace("\r", " ").replace("\n", " ").split(" ")
        spelled[" ".join(filter(None, words)).lower().replace("ς", "σ")][line] += 1
    spelled.pop("", None)
    expected = {(n, c.total(), len(c), min(c, key=lambda line: (-c[line], line))) for n, c in spelled.items()}
    assert {tuple(r) for r in name_reports.merged_name_counts(lines).collect()} == expected


def test_missing_and_conflicting_lines_are_listed(spark, scratch, monkeypatch):
    monkeypatch.setattr(delivery_audit, "STEP", 3)
    rows = [("t", "a", n, "x") for n in (1, 2, 9, 9, 10)] + [("t", "a", 10, None), ("t", "b", 0, ""), ("t", "b", -2, ""), ("u", "a", 1, "x"), ("u", "a", 1, "x ")]
    audit = delivery_audit.file_delivery_audit_job(spark.createDataFrame(rows, "source string, src string, line_no int, line string"), scratch + "/issues")
    assert {tuple(r) for r in audit.collect()} == {("t", "a", 6, 4, 10, 6, 2, 1), ("t", "b", 2, 2, 0, 0, 0, 0), ("u", "a", 2, 1, 1, 0, 1, 1)}
    issues = {tuple(r) for r in spark.read.parquet(scratch + "/issues").select("issue", "source", "src", "line_no").collect()}
    assert issues == {("missing", "t", "a", n) for n in range(3, 9)} | {("conflicting", "t", "a", 10), ("conflicting", "u", "a", 1)}


def test_delivered_lines_travel_once(spark):
    rows = [("t", "a", 1, None), ("t", "a", 1, None), ("t", "a", 2, ""), ("t", "a", 2, None), ("t", "a", 5000, "x"), ("t", None, None, "x"), ("t", None, None, "X")]
    lines = delivery_audit.delivered_lines(spark.createDataFrame(rows, "source string, src string, line_no int, line string"))
    assert lines._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert {tuple(r) for r in lines.collect()} == {("t", "a", 1, 2, False), ("t", "a", 2, 2, True), ("t", "a", 5000, 1, False), ("t", None, None, 2, True)}


def test_an_even_number_of_profits_has_its_median_between(spark):
    sales = spark.createDataFrame([(i, "p", x) for i, x in enumerate([1, 2, 2, 3, 60, -48])] + [(9, "q", 7)], "seq long, product string, profit long")
    assert [tuple(r) for r in sales_reports.profit_outliers(sales, 50).collect()] == [(4, "p", 60, 2.0, 1.0)]
    counts = spark.createDataFrame([("p", 1, 2), ("p", 4, 2)], "k string, v long, n long")
    assert [tuple(r) for r in sales_reports.exact_medians(counts, "k", "v", "m").collect()] == [("p", 2.5)]
