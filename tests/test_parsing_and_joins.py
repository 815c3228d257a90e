"""Edge cases of the parsing rules, the joins and the query plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lineflow.functions.parsing import decimal_digit_table, int32_or_null, java_split_fields
from lineflow.operators import aggregates, joins, records, sides
from lineflow.plans import table_queries
from lineflow.sources.tables import read_table


def one_col(spark, values, name="line"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"seq long, {name} string")


# Made-up int spellings, valid and deliberately malformed, with the expected value.
INTS = {
    "+7": 7, "007": 7, "-3": -3, "-0": 0, "０": 0, "１２": 12, "٣٤": 34, "2147483647": 2147483647,
    "-2147483648": -2147483648, "0000000000000000012": 12,
    " 12": None, "12 ": None, "12\r": None, "1.5": None, "1e3": None, "2147483648": None, "-2147483649": None,
    "-": None, "+": None, "": None, "0x1F": None, "1 000": None, "NaN": None, "abc": None, None: None,
}


def test_int_rule(spark):
    df = one_col(spark, list(INTS))
    got = {r.line: r.n for r in df.select("line", int32_or_null(F.col("line")).alias("n")).collect()}
    assert got == INTS


def test_digit_table_is_built_from_unicode():
    source, target = decimal_digit_table()
    assert len(source) == len(target) > 600
    assert set(target) == set("0123456789")
    assert "１" in source and "٣" in source and "1" not in source


@pytest.mark.parametrize(
    "line,fields",
    [("1,a,b", ["1", "a", "b"]), ("1,,x", ["1", "", "x"]), ("1,a,,", ["1", "a"]), ("1,", ["1"]), ("", [""])],
)
def test_field_split_drops_trailing_empties(spark, line, fields):
    got = one_col(spark, [line]).select(java_split_fields(F.col("line")).alias("f")).first().f
    assert got == fields


def test_id_value_cases(spark):
    # Made-up id,value lines, several deliberately malformed.
    lines = ["1,a,b", "1,,x", "+7,a", "007,a", "1", "1,", "x,a", " 1,a", "", "1,a\r", "12 ,x", "9999999999,a"]
    got = {r.seq: (r.valid, r.id, r.value) for r in records.parse_id_value(one_col(spark, lines)).collect()}
    assert got == {
        0: (True, 1, "a"), 1: (True, 1, ""), 2: (True, 7, "a"), 3: (True, 7, "a"), 4: (False, None, None),
        5: (False, None, None), 6: (False, None, None), 7: (False, None, None), 8: (False, None, None),
        9: (True, 1, "a\r"), 10: (False, None, None), 11: (False, None, None),
    }


def test_prefix_filter_is_exact(spark):
    lines = ["nora", " Nora", "", "New York", "Нора", "Ｎora", "Nora\r", None, "N"]
    kept = [r.line for r in records.prefix_filter(one_col(spark, lines), "N").orderBy("seq").collect()]
    assert kept == ["New York", "Nora\r", "N"]
    everything = records.prefix_filter(one_col(spark, lines), "").count()
    assert everything == len(lines) - 1
    counts = {r.word: r.cnt for r in aggregates.prefix_word_count(one_col(spark, lines + ["New York"])).collect()}
    assert counts == {"New York": 2, "Nora\r": 1, "N": 1}


def pairs(spark, rows, value):
    return spark.createDataFrame(rows, f"id int, {value} string")


def test_duplicate_keys_give_every_pairing(spark):
    left = pairs(spark, [(1, "a"), (1, "b"), (2, "c")], "name")
    right = pairs(spark, [(1, "x"), (1, "y"), (1, "z"), (3, "w")], "location")
    assert joins.equi_join(left, right, "inner").count() == 6
    assert joins.equi_join(left, right, "left").count() == 7
    assert joins.equi_join(left, right, "right").count() == 7
    full = sorted(tuple(r) for r in joins.equi_join(left, right, "full").collect())
    assert (2, "c", "NULL") in full and (3, "NULL", "w") in full and len(full) == 8


def test_empty_right_side(spark):
    left = pairs(spark, [(1, "a"), (2, "b")], "name")
    right = pairs(spark, [], "location")
    assert joins.equi_join(left, right, "inner").count() == 0
    assert joins.equi_join(left, right, "right").count() == 0
    assert sorted(tuple(r) for r in joins.equi_join(left, right, "left").collect()) == [(1, "a", "NULL"), (2, "b", "NULL")]
    assert joins.equi_join(left, right, "full").count() == 2


def test_real_nulls_can_be_kept(spark):
    left = pairs(spark, [(1, "a")], "name")
    right = pairs(spark, [(2, "x")], "location")
    rows = sorted(tuple(r) for r in joins.equi_join(left, right, "full", missing=None).collect())
    assert rows == [(1, "a", None), (2, None, "x")]


@pytest.mark.parametrize(
    "hint,operator",
    [("broadcast", "BroadcastHashJoin"), ("shuffle_hash", "ShuffledHashJoin"), ("merge", "SortMergeJoin")],
)
def test_hint_reaches_the_plan(spark, sf001, hint, operator):
    df = table_queries.join_hinted(spark, sf001, hint)
    df.write.format("noop").mode("overwrite").save()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert operator in text


def test_unknown_hint_is_rejected(spark):
    left = pairs(spark, [(1, "a")], "name")
    with pytest.raises(ValueError):
        joins.equi_join(left, left.withColumnRenamed("name", "location"), "inner", hint="nested_loop")


def test_oversized_side_is_not_broadcast(spark):
    big = sides.measured_side(spark.range(0, 50).selectExpr("cast(id as int) as id", "repeat('x', 100) as name"), "id")
    assert big.count == 50 and 5000 < big.size < 10_000
    assert big.fits(100, 10_000) and not big.fits(10, 10_000) and not big.fits(100, 1000)


def test_text_counts_in_the_size_of_a_hinted_side(spark):
    # Ten rows with 100 MB of text between them, and their ids with short texts.
    heavy = spark.range(10).selectExpr("cast(id as int) as id", "repeat('x', 10000000) as name")
    light = spark.range(10).selectExpr("cast(id as int) as id", "'y' as location")
    heavy_side, light_side = sides.measured_side(heavy, "id"), sides.measured_side(light, "id")
    assert heavy_side.size > 100_000_000
    assert joins.broadcast_side(heavy_side, light_side, "inner") == "right"
    assert joins.broadcast_side(heavy_side, light_side, "right") is None
    assert joins.broadcast_side(heavy_side, heavy_side, "inner") is None
    nested = sides.measured_side(heavy.selectExpr("id", "struct(name) as packed"), "id")
    assert nested.size > 100_000_000


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["left", "right", "full"])
def test_outer_joins_read_and_shuffle_each_side_once(spark, sf001, how):
    persons = records.valid_id_values(read_table(spark, sf001, "person_lines"), "name")
    locations = records.valid_id_values(read_table(spark, sf001, "location_lines"), "location")
    plan = plan_of(joins.equi_join(persons, locations, how, hint="merge"))
    assert plan.count("FileScan") == plan.count("Exchange hashpartitioning") == 2
    assert "regexp_replace" not in plan  # stored rows are read, no lines are parsed


def test_null_keys_match_nothing(spark):
    left = pairs(spark, [(None, "a"), (1, "b")], "name")
    right = pairs(spark, [(None, "x"), (1, "y")], "location")
    found = sorted((tuple(r) for r in joins.equi_join(left, right, "full").collect()), key=str)
    assert found == [(1, "b", "y"), (None, "NULL", "x"), (None, "a", "NULL")]


@pytest.mark.parametrize(
    "query",
    [table_queries.parse_sales, table_queries.join_full_outer, table_queries.running_reduce_batch,
     table_queries.invalid_line_report, table_queries.monthly_profit_final_batch],
)
def test_built_in_paths_stay_in_the_jvm(spark, sf001, query):
    text = query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in text


def test_scan_reads_only_needed_columns_and_pushes_prefix(spark, sf001):
    df = table_queries.prefix_filter(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(line,N)" in text
    assert "ReadSchema: struct<seq:bigint,line:string>" in text


@pytest.mark.parametrize("hint", ["none", "broadcast", "shuffle_hash", "merge"])
def test_every_hint_gives_the_same_rows(spark, sf001, hint):
    from tests.oracle import assert_same_rows

    assert_same_rows(table_queries.join_hinted(spark, sf001, hint), sf001, table_queries.JOIN_INNER_SQL)
