"""Caller-supplied logic: maps, filters, multi-row processors and join projections.

Each operator accepts ``Column`` expressions first; those run in the JVM
inside whole-stage codegen. Python callables are the fallback and always run
vectorized over Arrow batches (``mapInPandas`` / ``pandas_udf``), never row
by row through the driver. All of them are narrow (no shuffle) and work on
batch and streaming DataFrames alike.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from lineflow.operators.joins import packed_join


def map_rows(df: DataFrame, fn: Callable, schema: str | None = None) -> DataFrame:
    """One output row per input row.

    With ``schema`` None, ``fn(df)`` returns a list of Columns, applied with
    ``select``. Otherwise ``fn`` maps a pandas DataFrame to one with the same
    number of rows and the given ``schema``; it runs over Arrow batches.
    """
    if schema is None:
        return df.select(*fn(df))

    def each_batch(batches):
        for batch in batches:
            out = fn(batch)
            if len(out) != len(batch):
                raise ValueError("a row map must return exactly one row per input row")
            yield out

    return df.mapInPandas(each_batch, schema)


def filter_rows(df: DataFrame, predicate: Column | Callable[[pd.DataFrame], pd.Series], columns: list[str] | None = None) -> DataFrame:
    """Keep the rows for which ``predicate`` holds (a null result drops the row).

    ``predicate`` is a boolean Column, or a function of a pandas DataFrame of
    ``columns`` (default: all) returning a boolean Series, run as a
    ``pandas_udf``.
    """
    if isinstance(predicate, Column):
        return df.where(predicate)
    names = list(columns or df.columns)

    @F.pandas_udf(BooleanType())
    def keep(*series: pd.Series) -> pd.Series:
        frame = pd.concat(series, axis=1, keys=names) if series else pd.DataFrame()
        return predicate(frame).astype("boolean")

    return df.where(keep(*[F.col(c) for c in names]))


def tagged_rows(df: DataFrame, routes: list[tuple[str, Column | None, dict[str, Column]]], keep: tuple[str, ...] = ()) -> DataFrame:
    """Several tagged output rows per input row, from Column expressions.

    ``routes`` lists ``(tag, condition, fields)``: an input row yields one row
    per route whose condition holds (``None`` means always), with ``tag`` and
    the route's fields. Every route must give the same field names and types.
    """
    structs = []
    for tag, condition, fields in routes:
        value = F.struct(F.lit(tag).alias("tag"), *[c.alias(n) for n, c in fields.items()])
        structs.append(value if condition is None else F.when(condition, value))
    exploded = df.select(*keep, F.explode(F.filter(F.array(*structs), lambda s: s.isNotNull())).alias("_t"))
    return exploded.select(*keep, "_t.*")


def process_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Run a caller function that emits any number of rows per input row.

    ``fn`` maps a pandas batch of input rows to a pandas DataFrame of output
    rows with ``schema``. It keeps no state between batches and sets no timers.
    """

    def each_batch(batches):
        for batch in batches:
            yield fn(batch)

    return df.mapInPandas(each_batch, schema)


def lateral_rows(df: DataFrame, handler: type, schema: str, arguments: list[str]) -> DataFrame:
    """``df``'s columns beside every row that a caller's table function gives for them.

    ``handler`` is a class with an ``eval`` method that takes the ``arguments``
    columns of one row and yields tuples with ``schema``. It is joined laterally,
    so a row for which it yields nothing is left out, and rows travel to Python
    and back in Arrow batches. Its column names must differ from those of ``df``.
    """
    function = F.udtf(handler, returnType=schema, useArrow=True)
    return df.lateralJoin(function(*[F.col(name).outer() for name in arguments]))


def join_project_rows(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str,
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
    hint: str | None = None,
) -> DataFrame:
    """Build join output rows with a caller's pandas function of both sides.

    ``fn`` receives batches with the key, the left columns prefixed ``l_``, the
    right columns prefixed ``r_``, and booleans ``l_present`` / ``r_present``
    marking which side exists, and returns rows with ``schema``. The join
    itself is :func:`lineflow.operators.joins.packed_join`, so hot keys are
    handled the same way as in the built-in joins.
    """
    joined = packed_join(left, right, key, how, hint)
    l_cols = [c for c in left.columns if c != key]
    r_cols = [c for c in right.columns if c != key]
    flat = joined.select(
        key,
        *[F.col(f"_l.{c}").alias(f"l_{c}") for c in l_cols],
        *[F.col(f"_r.{c}").alias(f"r_{c}") for c in r_cols],
        F.col("_l").isNotNull().alias("l_present"),
        F.col("_r").isNotNull().alias("r_present"),
    )
    return process_rows(flat, fn, schema)
