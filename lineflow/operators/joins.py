"""Equi-joins (inner, left, right, full) with an optional strategy hint.

Skew: a single id may hold a large share of one side. Spark's adaptive skew
handling can split a skewed partition of either side of an *inner* join, but
never the non-preserved side of an outer join. So an outer join first stores
both parsed sides, which also finds their frequent ids (see
:mod:`lineflow.operators.sides`). Without any, it is Spark's own outer join.
Otherwise the frequent ids are taken out of it:

* those on both sides have no unmatched rows, so an inner join takes them;
* those on one side only have no matches, so their rows pass without a shuffle.

Each side is parsed once, and each of its rows shuffled at most once. The result
equals the plain outer join row for row.

A missing side is the text ``NULL`` in the filled outputs, as in the
space-separated files these jobs write; ``join_project`` gives callers the
raw structs instead, with a null struct marking the missing side.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineflow.operators.sides import Side, measured_side

JOIN_KINDS = ("inner", "left", "right", "full")
JOIN_HINTS = ("none", "broadcast", "shuffle_hash", "merge")

# Upper bounds for a hinted broadcast side, checked before the hint is applied.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def broadcast_side(left: Side, right: Side, how: str) -> str | None:
    """``left`` or ``right``, whichever is smaller among those that fit and that ``how`` can broadcast."""
    able = {"inner": ("left", "right"), "left": ("right",), "right": ("left",), "full": ()}[how]
    sides = {"left": left, "right": right}
    fitting = [name for name in able if sides[name].fits(BROADCAST_MAX_ROWS, BROADCAST_MAX_BYTES)]
    return min(fitting, key=lambda name: sides[name].size, default=None)


def _packed(df: DataFrame, key: str, name: str) -> DataFrame:
    rest = [c for c in df.columns if c != key]
    return df.select(F.col(key), F.struct(*rest).alias(name))


def packed_join(left: DataFrame, right: DataFrame, key: str, how: str = "inner", hint: str | None = None) -> DataFrame:
    """Equi-join on ``key`` giving ``key, _l, _r``: each side packed in a struct.

    A null ``_l`` or ``_r`` marks the missing side of an outer-join row. A null
    key matches nothing. Outer joins and the ``broadcast`` hint store both sides
    first. That hint is followed for a side whose measured size is small, and
    else left to the planner.
    """
    hint = (hint or "none").lower()
    if how not in JOIN_KINDS:
        raise ValueError(f"unknown join kind {how!r}; expected one of {JOIN_KINDS}")
    if hint not in JOIN_HINTS:
        raise ValueError(f"unknown join hint {hint!r}; expected one of {JOIN_HINTS}")
    sides = None
    if how != "inner" or hint == "broadcast":
        sides = measured_side(left, key), measured_side(right, key)
        left, right = (side.rows for side in sides)
    lp, rp = _packed(left, key, "_l"), _packed(right, key, "_r")
    small = broadcast_side(*sides, how) if hint == "broadcast" else None

    def joined(a: DataFrame, b: DataFrame, kind: str) -> DataFrame:
        if hint in ("shuffle_hash", "merge"):
            a = a.hint(hint)
        a, b = (F.broadcast(a) if small == "left" else a), (F.broadcast(b) if small == "right" else b)
        return a.join(b, key, kind).select(key, "_l", "_r")

    if how == "inner":
        return joined(lp, rp, how)
    partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot = sorted(set().union(*[side.hot_keys(partitions) for side in sides]))
    if not hot:
        return joined(lp, rp, how)
    return reduce(DataFrame.unionByName, _split_parts(lp, rp, key, how, hot, joined))


def _split_parts(lp: DataFrame, rp: DataFrame, key: str, how: str, hot: list, joined: Callable) -> list[DataFrame]:
    """The parts of an outer join: ids that are not ``hot``, those that are on both sides, and rows that match nothing."""
    is_hot = F.col(key).isin(hot)
    common = {row[0] for row in lp.where(is_hot).select(key).distinct().intersect(rp.where(is_hot).select(key)).collect()}
    both, alone = F.col(key).isin(sorted(common)), F.col(key).isNull() | F.col(key).isin([k for k in hot if k not in common])
    parts = [joined(lp.where(~is_hot), rp.where(~is_hot), how)]
    if common:
        parts.append(joined(lp.where(both), rp.where(both), "inner"))
    missing = {name: F.lit(None).cast(df.schema[name].dataType).alias(name) for name, df in (("_l", lp), ("_r", rp))}
    if how in ("left", "full"):
        parts.append(lp.where(alone).select(key, "_l", missing["_r"]))
    if how in ("right", "full"):
        parts.append(rp.where(alone).select(key, missing["_l"], "_r"))
    return parts


def join_project(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str,
    project: Callable[[Column, Column, Column], list[Column]],
    hint: str | None = None,
) -> DataFrame:
    """Build each output row from ``project(key, left_struct, right_struct)``.

    ``project`` returns a list of columns; it sees a null struct for the
    missing side of an outer-join row, so it can choose its own fill.
    """
    joined = packed_join(left, right, key, how, hint)
    return joined.select(*project(F.col(key), F.col("_l"), F.col("_r")))


def equi_join(
    left: DataFrame,
    right: DataFrame,
    how: str = "inner",
    hint: str | None = None,
    key: str = "id",
    missing: str | None = "NULL",
) -> DataFrame:
    """Join two ``(key, value)`` tables, filling a missing side with ``missing``.

    Output columns are the key, then the left value, then the right value.
    Duplicate keys give every pairing. ``missing=None`` keeps real nulls.
    """
    (l_value,) = [c for c in left.columns if c != key]
    (r_value,) = [c for c in right.columns if c != key]

    def fill(c: Column) -> Column:
        return c if missing is None else F.coalesce(c, F.lit(missing))

    def project(k: Column, lv: Column, rv: Column) -> list[Column]:
        return [k.alias(key), fill(lv[l_value]).alias(l_value), fill(rv[r_value]).alias(r_value)]

    return join_project(left, right, key, how, project, hint)
