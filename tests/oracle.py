"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ("word_lines", "feed_lines", "person_lines", "location_lines", "profit_lines", "number_lines")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    return value


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(df, folder: str, sql: str) -> None:
    """Same column names and the same rows as a bag."""
    names, expected = duckdb_rows(folder, sql)
    assert list(df.columns) == names, (df.columns, names)
    got = [tuple(r) for r in df.collect()]
    want_bag, got_bag = bag(expected), bag(got)
    if want_bag != got_bag:
        missing = list((want_bag - got_bag).items())[:5]
        extra = list((got_bag - want_bag).items())[:5]
        raise AssertionError(f"rows differ: {len(expected)} expected, {len(got)} got; missing {missing}; extra {extra}")
