"""Caller-defined running aggregates: a reduce or a fold per key, one result per row.

A reduce ``fn(acc, row) -> acc`` is seeded by a key's first row; a fold
``step(acc, row) -> acc`` starts from a caller's initial state of its own
type. Both emit the state after every row, in ``order`` within each key.

On tables they run as a parallel prefix scan, so no key -- however hot -- is
ever gathered into one task:

1. rows are cut into ``(key, block)`` groups of consecutive ``order`` values
   and each group is folded on its own, from the identity ``zero``, to one
   total per group;
2. block totals are combined into totals of ``FANOUT`` blocks, those into totals
   of as many again, and so on up to one per key; on the way back down, each
   gives its parts the state in front of them. No step sees more than
   ``FANOUT`` totals of a key at once;
3. each group is scanned again starting from its offset, emitting the state
   after every row.

This is exact when ``combine`` is associative with identity ``zero`` and
``step(combine(a, b), row) == combine(a, step(b, row))``. A reduce with an
associative ``fn`` satisfies it with ``combine = fn``. A fold whose state
cannot be combined has to see a key's rows one after the other and isn't offered.

States and rows are passed to caller functions as dicts keyed by column name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lineflow.operators.running import DEFAULT_BLOCK, block_of
from lineflow.workspace import stored

State = dict | None
#: Totals of a key that are combined at once.
FANOUT = 1024


def _schema(df: DataFrame, ddl: str) -> StructType:
    return df.sparkSession.createDataFrame([], ddl).schema


def _ddl(fields) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)


def running_fold_rows(
    df: DataFrame,
    key: str,
    order: str,
    step: Callable[[State, dict], dict],
    combine: Callable[[State, State], State],
    state_schema: str,
    zero: State = None,
    init: State = None,
    keep: list[str] | None = None,
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """``keep`` columns plus the state after every row, per ``key`` in ``order``."""
    keep = list(keep or df.columns)
    state_type = _schema(df, state_schema)
    names = state_type.names
    blk = "_blk"
    staged = df.withColumn(blk, block_of(order, block))
    key_type = df.schema[key].dataType.simpleString()

    def fold_group(rows):
        import pandas as pd

        rows = rows.sort_values(order, kind="stable")
        acc = None if zero is None else dict(zero)
        for record in rows.to_dict("records"):
            acc = step(acc, record)
        total = {key: rows[key].iloc[0], blk: rows[blk].iloc[0]}
        total.update({"_s_" + n: acc[n] for n in names})
        return pd.DataFrame([total], columns=[key, blk] + ["_s_" + n for n in names])

    totals_ddl = ", ".join(
        [f"`{key}` {key_type}", f"`{blk}` bigint", _ddl([StructField("_s_" + f.name, f.dataType) for f in state_type.fields])]
    )
    totals = staged.groupBy(key, blk).applyInPandas(fold_group, totals_ddl)
    first, last = df.agg(F.min(block_of(order, block)), F.max(block_of(order, block))).first()
    offsets = _block_offsets(totals, key, names, state_type, combine, init, 0 if first is None else last - first)

    def scan_from_offset(rows):
        import pandas as pd

        rows = rows.sort_values(order, kind="stable").reset_index(drop=True)
        first = rows.iloc[0]
        acc = {n: first["_o_" + n] for n in names} if first["_has_off"] else (None if zero is None else dict(zero))
        states = []
        for record in rows.to_dict("records"):
            acc = step(acc, record)
            states.append(acc)
        out = rows[keep].copy()
        for name in names:
            out[name] = [state[name] for state in states]
        return out

    out_ddl = ", ".join([_ddl([df.schema[c] for c in keep]), _ddl(state_type.fields)])
    with_offsets = staged.join(offsets, [key, blk], "inner")
    return with_offsets.groupBy(key, blk).applyInPandas(scan_from_offset, out_ddl)


def _block_offsets(
    totals: DataFrame, key: str, names: list[str], state_type: StructType, combine: Callable, init: State, span: int
) -> DataFrame:
    """``key, _blk, _has_off, _o_*``: the state in front of each block, from ``key, _blk, _s_*`` totals over ``span`` block numbers."""
    blk, up = "_blk", "_up"
    key_ddl = _ddl([totals.schema[key]]) + ", `_blk` bigint"
    offsets_ddl = f"{key_ddl}, `_has_off` boolean, " + _ddl([StructField("_o_" + f.name, f.dataType) for f in state_type.fields])

    def state_of(record: dict, prefix: str) -> dict:
        return {name: record[prefix + name] for name in names}

    def scan(blocks):
        """The state in front of each of a key's blocks, from the one in front of them all."""
        import pandas as pd

        acc, out = None if init is None else dict(init), []
        for at, record in enumerate(blocks.sort_values(blk, kind="stable").to_dict("records")):
            if at == 0 and "_has_off" in record:
                acc = state_of(record, "_o_") if record["_has_off"] else None
            offset = dict.fromkeys(names) if acc is None else acc
            out.append({key: record[key], blk: record[blk], "_has_off": acc is not None, **{"_o_" + n: offset[n] for n in names}})
            acc = combine(acc, state_of(record, "_s_"))
        # As objects: a first block without an offset would turn whole numbers into floats.
        return pd.DataFrame(out, columns=[key, blk, "_has_off"] + ["_o_" + n for n in names], dtype=object)

    def joined(blocks):
        import pandas as pd

        acc = None
        records = blocks.sort_values(blk, kind="stable").to_dict("records")
        for at, record in enumerate(records):
            acc = combine(acc, state_of(record, "_s_")) if at else state_of(record, "_s_")
        total = {key: records[0][key], blk: records[0][up], **{"_s_" + n: acc[n] for n in names}}
        return pd.DataFrame([total], columns=[key, blk] + ["_s_" + n for n in names], dtype=object)

    if span < FANOUT:
        return totals.groupBy(key).applyInPandas(scan, offsets_ddl)
    nested = stored(totals, "block-totals").withColumn(up, F.expr(f"{blk} div {FANOUT}"))
    totals_ddl = f"{key_ddl}, " + _ddl([f for f in totals.schema.fields if f.name.startswith("_s_")])
    above = nested.groupBy(key, up).applyInPandas(joined, totals_ddl)
    starts = _block_offsets(above, key, names, state_type, combine, init, span // FANOUT + 1)
    placed = nested.join(starts.withColumnRenamed(blk, up), [key, up])
    return placed.groupBy(key, up).applyInPandas(scan, offsets_ddl)


def running_reduce_rows(
    df: DataFrame,
    key: str,
    order: str,
    fn: Callable[[dict, dict], dict],
    state_schema: str,
    keep: list[str] | None = None,
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Running reduce per key seeded by the key's first row; ``fn`` must be associative.

    The state has the fields of ``state_schema``, taken from each row by name.
    """
    names = _schema(df, state_schema).names

    def lift(row: dict) -> dict:
        return {n: row[n] for n in names}

    def step(acc: State, row: dict) -> dict:
        return lift(row) if acc is None else fn(acc, lift(row))

    def combine(a: State, b: State) -> State:
        if a is None:
            return b
        if b is None:
            return a
        return fn(a, b)

    return running_fold_rows(df, key, order, step, combine, state_schema, None, None, keep, block)
