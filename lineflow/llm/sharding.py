"""Shards of nearly equal size that never split a group.

Groups are ordered by a hash of their key and cut into contiguous shards. The
largest shard is made as small as it can be: a capacity is feasible if filling
one shard after the other needs no more shards than there are, and binary
search finds the smallest feasible one. Within it, cuts go where the shards
come out even.

The ordered list that is cut has at most ``BINS`` entries at any input size:
groups with the same leading hash bits form one entry. A group too large for
an even share gets a shard of its own.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineflow.llm.stored import stored

BIN_BITS = 16
BINS = 1 << BIN_BITS
#: Blocks in which rows are numbered: at least this many for a large table.
BLOCKS = 4096


def shards_needed(ends: Sequence[int], capacity: int, most: int) -> int:
    """Shards that filling them in order takes, or ``most + 1`` if it takes more. ``ends`` are running totals from 0."""
    at, used = 0, 0
    while at < len(ends) - 1 and used <= most:
        at = bisect_right(ends, ends[at] + capacity) - 1
        used += 1
    return used


def smallest_capacity(sizes: Sequence[int], shards: int) -> int:
    """The least capacity with which contiguous filling of ``sizes`` needs at most ``shards`` shards."""
    ends = list(accumulate(sizes, initial=0))
    low, high = max([-(-ends[-1] // shards), *sizes]), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if shards_needed(ends, middle, shards) <= shards:
            high = middle
        else:
            low = middle + 1
    return low


def even_cuts(sizes: Sequence[int], shards: int) -> list[int]:
    """Where shards 1, 2, ... start: no shard is above the smallest capacity, and each is as near an even share as that allows."""
    ends = list(accumulate(sizes, initial=0))
    capacity = smallest_capacity(sizes, shards)
    first = [len(sizes)]
    for _ in range(shards - 1):
        first.append(bisect_left(ends, ends[first[-1]] - capacity))
    cuts, at = [], 0
    for left in range(shards - 1, 0, -1):
        share = ends[at] + (ends[-1] - ends[at]) / (left + 1)
        near = bisect_left(ends, share)
        near -= near > at and share - ends[near - 1] < ends[near] - share
        at = min(max(near, first[left], at), bisect_right(ends, ends[at] + capacity) - 1)
        cuts.append(at)
    return cuts


def own_shards(sizes: Sequence[int], shards: int) -> list[int]:
    """Positions of the entries that are above an even share of what the larger ones leave."""
    large, total = [], sum(sizes)
    for at in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        if len(large) == shards - 1 or sizes[at] * (shards - len(large)) <= total:
            break
        large.append(at)
        total -= sizes[at]
    return large


def shard_of_bin(found: Column, totals: list[tuple[int, int]], shards: int) -> Column:
    """The shard of a bin, as an expression with at most one term for each shard; ``totals`` are bins with sizes, in order."""
    sizes = [size for _, size in totals]
    large = own_shards(sizes, shards)
    rest = [i for i in range(len(totals)) if i not in set(large)]
    cuts = even_cuts([sizes[i] for i in rest], shards - len(large)) if rest else []
    shard = F.lit(len(large))
    for cut in cuts:
        if cut < len(rest):
            shard = shard + (found >= totals[rest[cut]][0]).cast("int")
        else:
            shard = shard + F.lit(0)
    for number, at in enumerate(large):
        shard = F.when(found == totals[at][0], number).otherwise(shard)
    return shard.cast("int")


def balanced_shards(rows: DataFrame, group: str, size: str, order: Sequence[str], shards: int = 16) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, its place inside the shard from 0 without gaps.

    Rows with equal ``group`` share a shard; nulls form one group. Slots follow
    hash and then ``order``, so that a rerun gives equal rows equal places.
    Null sizes count as zero. Columns named ``shard`` or ``slot`` are replaced.
    ``rows`` is read three times; an empty table gives an empty one.
    """
    own = [c for c in rows.columns if c not in ("shard", "slot")]
    binned = rows.select(*own, F.shiftrightunsigned(F.xxhash64(group), 64 - BIN_BITS).cast("int").alias("_bin"))
    bins = stored(
        binned.groupBy("_bin").agg(F.coalesce(F.sum(size), F.lit(0)).cast("long").alias("_size"), F.count("*").alias("_rows")),
        "shard-bins",
    )
    totals = sorted((r["_bin"], r["_size"]) for r in bins.select("_bin", "_size").collect())  # at most BINS rows
    count = bins.agg(F.coalesce(F.sum("_rows"), F.lit(0))).first()[0]
    parts = F.ceil(F.col("_rows") / max(1.0, count / BLOCKS)).cast("int").alias("_parts")
    placed = binned.join(F.broadcast(bins.select("_bin", parts)), "_bin").select(
        *own,
        "_bin",
        F.pmod(F.xxhash64(*order), F.col("_parts")).alias("_part"),
        shard_of_bin(F.col("_bin"), totals, shards).alias("shard"),
    )
    before = Window.partitionBy("shard").orderBy("_bin", "_part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy("shard", "_bin", "_part").agg(F.count("*").alias("_rows"))  # at most BINS + BLOCKS rows
    starts = blocks.select("_bin", "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("_bin", "_part").orderBy(*order)
    numbered = placed.withColumn("_place", F.row_number().over(inside) - 1)
    slot = (F.col("_start") + F.col("_place")).cast("long").alias("slot")
    return numbered.join(F.broadcast(starts), ["_bin", "_part"]).select(*own, "shard", slot)
