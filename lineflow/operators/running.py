"""Per-key running aggregates that emit one result row for every input row.

A keyed stream that updates an accumulator and emits it after every record
becomes, on a table, a window aggregate per key ordered by arrival (``seq``).
A plain ``Window.partitionBy(key)`` would put all rows of a key into one task:
with a month key, a dozen tasks would carry the whole table, and one hot key
holding a third of the rows would serialize a third of the job.

So the prefix sums are computed in two phases:

1. Rows are cut into blocks of ``block`` consecutive ``seq`` values. Each
   ``(key, block)`` group is small and is scanned by an ordinary window.
2. Per key, the totals of earlier blocks (one row per block) are summed by a
   second, tiny window and joined back on ``(key, block)``. The big side is
   already hash-partitioned and sorted on exactly those columns by phase 1, so
   only the small offsets table moves.

Rows that share a ``seq`` are identical redeliveries; a ``ROWS`` frame counts
each of them, and their relative order cannot change any output value.
Keys must be non-null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 16

_BLK = "_blk"


# The block of rows without an order value: before all others, as nulls sort first.
_UNORDERED = -(1 << 63)


def block_of(order: str, block: int) -> Column:
    """Block number of an order value; monotone in ``order``."""
    return F.expr(f"`{order}` div {int(block)}")


def running_totals(
    df: DataFrame,
    key: str,
    order: str = "seq",
    sums: dict[str, str] | None = None,
    count: str | None = "cnt",
    firsts: dict[str, str] | None = None,
    block: int = DEFAULT_BLOCK,
    init_sums: dict[str, int] | None = None,
    init_count: int = 0,
    base: DataFrame | None = None,
    one_shuffle: bool = False,
) -> DataFrame:
    """Add running sums, a running count and first-row values per ``key``.

    ``sums`` maps output name to input column (summed as 64-bit ints);
    ``count`` names the running row count; ``firsts`` maps output name to an
    input column whose value is taken from the key's lowest ``order`` row.
    ``init_sums`` and ``init_count`` seed the accumulators (a fold that does
    not start from zero). All input columns are kept.

    ``base`` continues earlier totals: one row per key with the output names
    of ``sums``, ``count`` and ``firsts``. Its values are added before every
    row of the key and its first-row values win.

    With ``one_shuffle``, both phases read the rows from one shuffle, so that
    ``df`` is worked out once. This is for a ``df`` of no more columns than are
    named here, when the caller uses them all: if the phases need different
    columns, Spark shuffles the rows for each.
    """
    sums = dict(sums or {})
    firsts = dict(firsts or {})
    init_sums = dict(init_sums or {})
    count_name = count or "_cnt"
    cols = df.columns

    staged = df.withColumn(_BLK, F.coalesce(block_of(order, block), F.lit(_UNORDERED)))
    if one_shuffle:
        staged = staged.repartition(key, _BLK)
    w_row = Window.partitionBy(key, _BLK).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local_exprs = [F.sum(F.col(src).cast("bigint")).over(w_row).alias(f"_ls_{out}") for out, src in sums.items()]
    local_exprs.append(F.count(F.lit(1)).over(w_row).alias("_lc"))
    local = staged.select(*cols, _BLK, *local_exprs)

    # Without a shuffle in common, block totals come straight from the input
    # with a map-side partial aggregate, so only one row per (key, block) and
    # map task is shuffled for them; the full rows are shuffled once, for the
    # window above. Blocks follow each other by their first row.
    block_exprs = [F.min(order).alias("_start")]
    block_exprs += [F.sum(F.col(src).cast("bigint")).alias(f"_bs_{out}") for out, src in sums.items()]
    block_exprs.append(F.count(F.lit(1)).alias("_bc"))
    if firsts:
        block_exprs.append(F.min_by(F.struct(*[F.col(src).alias(out) for out, src in firsts.items()]), F.col(order)).alias("_bf"))
    blocks = staged.groupBy(key, _BLK).agg(*block_exprs)

    w_before = Window.partitionBy(key).orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    w_upto = Window.partitionBy(key).orderBy("_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offset_exprs = [
        (F.coalesce(F.sum(f"_bs_{out}").over(w_before), F.lit(0)) + F.lit(int(init_sums.get(out, 0)))).alias(f"_os_{out}")
        for out in sums
    ]
    offset_exprs.append((F.coalesce(F.sum("_bc").over(w_before), F.lit(0)) + F.lit(int(init_count))).alias("_oc"))
    if firsts:
        offset_exprs.append(F.first("_bf").over(w_upto).alias("_first"))
    offsets = blocks.select(key, _BLK, *offset_exprs)
    if base is not None:
        # Earlier totals: one row per key, joined to one row per (key, block).
        prior = base.select(
            F.col(key),
            *[F.col(o).alias(f"_p_{o}") for o in sums],
            F.col(count_name).alias("_p_cnt"),
            *([F.struct(*[F.col(o) for o in firsts]).alias("_p_first")] if firsts else []),
        )
        offsets = offsets.join(prior, key, "left").select(
            key,
            _BLK,
            *[(F.col(f"_os_{o}") + F.coalesce(F.col(f"_p_{o}"), F.lit(0))).alias(f"_os_{o}") for o in sums],
            (F.col("_oc") + F.coalesce(F.col("_p_cnt"), F.lit(0))).alias("_oc"),
            *([F.coalesce(F.col("_p_first"), F.col("_first")).alias("_first")] if firsts else []),
        )

    joined = local.join(offsets, [key, _BLK], "inner").where(F.col(order).isNotNull())
    out_exprs = [(F.col(f"_ls_{o}") + F.col(f"_os_{o}")).alias(o) for o in sums]
    if count:
        out_exprs.append((F.col("_lc") + F.col("_oc")).alias(count))
    out_exprs += [F.col(f"_first.{o}").alias(o) for o in firsts]
    return joined.select(*cols, *out_exprs)


def running_count(words: DataFrame, key: str = "word", order: str = "seq", block: int = DEFAULT_BLOCK) -> DataFrame:
    """``seq, word, cnt``: the running number of rows with exactly this word."""
    return running_totals(words.select(order, key), key, order, count="cnt", block=block).select(order, key, "cnt")


def running_reduce(sales: DataFrame, key: str = "month", order: str = "seq", block: int = DEFAULT_BLOCK) -> DataFrame:
    """Running profit sum and count per key, carrying the key's first category and product."""
    out = running_totals(
        sales.select(order, key, "profit", "category", "product"),
        key,
        order,
        sums={"profit_sum": "profit"},
        count="cnt",
        firsts={"first_category": "category", "first_product": "product"},
        block=block,
    )
    return out.select(
        order,
        key,
        F.col("first_category").alias("category"),
        F.col("first_product").alias("product"),
        "profit_sum",
        "cnt",
    )


def running_sum(sales: DataFrame, key: str = "month", order: str = "seq", block: int = DEFAULT_BLOCK) -> DataFrame:
    """Running profit sum per key with the key's first category and product."""
    return running_reduce(sales, key, order, block).drop("cnt")


def running_fold(
    sales: DataFrame,
    key: str = "month",
    order: str = "seq",
    init_sum: int = 0,
    init_count: int = 0,
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Running fold from ``(init_sum, init_count)``: profit sum and count, the row's own (latest) category."""
    out = running_totals(
        sales.select(order, key, "category", "profit"),
        key,
        order,
        sums={"profit_sum": "profit"},
        count="cnt",
        block=block,
        init_sums={"profit_sum": init_sum},
        init_count=init_count,
    )
    return out.select(order, key, "category", "profit_sum", "cnt")


def running_average(sales: DataFrame, key: str = "month", order: str = "seq", block: int = DEFAULT_BLOCK) -> DataFrame:
    """Running average profit per key: ``seq, key, cnt, avg_profit`` (unrounded double)."""
    out = running_totals(
        sales.select(order, key, "profit"), key, order, sums={"profit_sum": "profit"}, count="cnt", block=block, one_shuffle=True
    )
    return out.select(order, key, "cnt", (F.col("profit_sum") / F.col("cnt")).alias("avg_profit"))


# Projections of running sales rows (``seq, month, category, first_category,
# first_product, profit_sum, cnt``) onto the reduce, sum, fold and average forms.


def as_running_sum(rows: DataFrame) -> DataFrame:
    return rows.select("seq", "month", F.col("first_category").alias("category"), F.col("first_product").alias("product"), "profit_sum")


def as_running_reduce(rows: DataFrame) -> DataFrame:
    return rows.select(
        "seq", "month", F.col("first_category").alias("category"), F.col("first_product").alias("product"), "profit_sum", "cnt"
    )


def as_running_fold(rows: DataFrame) -> DataFrame:
    return rows.select("seq", "month", "category", "profit_sum", "cnt")


def as_running_average(rows: DataFrame) -> DataFrame:
    return rows.select("seq", "month", "cnt", (F.col("profit_sum") / F.col("cnt")).alias("avg_profit"))


SALES_FORMS = {"sum": as_running_sum, "reduce": as_running_reduce, "fold": as_running_fold, "avg": as_running_average}
