"""A training order that mixes sources by weights that change over time.

Each source has a weight for every phase of the training. The integral of its
weight over time gives the source's share of all words, bounded by how often
its documents may repeat. Inside the source, documents follow each other in a
fixed shuffled order, and start again from the first when the share is larger
than the source. The words taken so far are the source's cumulative demand;
inverting that demand turns a document's place among them into the moment of
training at which it is read. Sorting by that moment gives the order.

Documents are taken whole. Long ones get their part of the share first, and
the others what these leave of it. A last gap is filled with smaller documents
of the source, read at the end of its demand.

A source may hold any part of the rows: its running word count is taken in
blocks, whose totals are added up first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Blocks that the documents of a source are dealt to by hash.
BLOCKS = 2048

#: A document is long if so many of its size exceed its source's share.
SHARES = 20


def phase_areas(weights: Column, ends: Sequence[float]) -> list[Column]:
    """Integral of the weight over each phase; ``ends`` are the phases' last moments, the final one 1."""
    lengths = [end - start for start, end in zip([0.0, *ends], ends)]
    return [F.coalesce(F.get(weights, F.lit(i)), F.lit(0.0)) * length for i, length in enumerate(lengths)]


def source_targets(sizes: DataFrame, ends: Sequence[float], max_repeats: int) -> DataFrame:
    """Add ``target``: each source's share of all words by weight, at most ``max_repeats`` times its own.

    What a bounded source leaves over goes to the others by weight. ``sizes``
    has one row for each source: ``source_size`` and ``weights``. Sources are
    ordered by the share at which they reach their bound: from the first that
    doesn't, all take the same multiple of their weight.
    """
    area = sum(phase_areas(F.col("weights"), ends))
    bounded = sizes.select("*", area.alias("_area"), (F.col("source_size") * float(max_repeats)).alias("_bound"))
    bounded = bounded.withColumn("_full_at", F.when(F.col("_area") > 0, F.col("_bound") / F.col("_area")))
    order = Window.orderBy(F.col("_full_at").asc_nulls_last(), "_source")
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_bound").over(before), F.lit(0.0))
    levels = bounded.withColumn("_level", left / F.nullif(F.sum("_area").over(after), F.lit(0.0)))
    level = F.max(F.when(F.col("_full_at") >= F.col("_level"), F.col("_level"))).over(everything)
    target = F.least(F.col("_bound"), F.coalesce(level * F.col("_area"), F.col("_bound")))
    return levels.select("*", F.when(F.col("_area") > 0, target).otherwise(0.0).alias("target")).drop("_area", "_bound", "_full_at", "_level")


def moment_of(place: Column, target: Column, weights: Column, ends: Sequence[float]) -> Column:
    """The moment at which a source's cumulative demand reaches ``place`` words.

    Each phase adds the part of its length in which its share of the demand is met.
    """
    areas = phase_areas(weights, ends)
    reached = place / F.nullif(target, F.lit(0.0)) * sum(areas)
    moment, before = F.lit(0.0), F.lit(0.0)
    for start, end, area in zip([0.0, *ends], ends, areas):
        part = F.when(area > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), (reached - before) / area)))
        moment = moment + (end - start) * part.otherwise((reached > before).cast("double"))
        before = before + area
    return moment


def times_taken(max_repeats: int) -> Column:
    """How often a document lies whole within ``_aim``, what its part of the source is to give."""
    ends = [F.col("_end") + F.lit(turn) * F.col("_part_size") for turn in range(max_repeats)]
    return sum((end <= F.col("_aim")).cast("int") for end in ends)


def gap_fillers(placed: DataFrame, max_repeats: int) -> DataFrame:
    """``_source, _fillers``: documents that fill what whole documents in order leave of each target.

    One document for each power of two of the size is enough: from large to
    small, each is taken as often as it fits and may still repeat. The smallest
    may exceed the gap by half its size.
    """
    power = F.floor(F.log2(F.nullif("size", F.lit(0))))
    counted = placed.select("*", times_taken(max_repeats).alias("_taken"), power.alias("_power"))
    free = F.when((F.col("_taken") < max_repeats) & (F.col("size") > 0), F.col("_end"))
    powers = counted.groupBy("_source", "target", "_long", "_power").agg(
        F.sum(F.col("size") * F.col("_taken")).alias("_words"),
        F.max(free).alias("end"),
        F.max_by("size", free).alias("size"),
        (max_repeats - F.max_by("_taken", free)).alias("room"),
    )
    one = F.when(F.col("end").isNotNull(), F.struct("size", F.col("_long").alias("long"), "end", "room"))
    sources = powers.groupBy("_source", "target").agg(
        (F.col("target") - F.sum("_words")).alias("_gap"), F.sort_array(F.collect_list(one), asc=False).alias("_found")
    )

    def fill(state: Column, x: Column) -> Column:
        spare = F.when(x == F.element_at("_found", -1), 0.5).otherwise(1e-6)
        times = F.greatest(F.lit(0), F.least(x["room"], F.floor(state["gap"] / x["size"] + spare))).cast("int")
        start = F.col("target") - state["gap"]
        filler = F.struct(x["long"].alias("long"), x["end"].alias("end"), times.alias("times"), start.alias("start"))
        return F.struct((state["gap"] - times * x["size"]).alias("gap"), F.concat(state["fillers"], F.array(filler)).alias("fillers"))

    none = F.array().cast("array<struct<long:boolean,end:bigint,times:int,start:double>>")
    filled = F.aggregate("_found", F.struct(F.col("_gap").cast("double").alias("gap"), none.alias("fillers")), fill)
    return sources.select("_source", F.filter(filled["fillers"], lambda x: x["times"] > 0).alias("_fillers"))


def part_starts(parted: DataFrame) -> DataFrame:
    """Where each block begins among the long or the other documents of its source, and the size of all of these."""
    blocks = parted.groupBy("_source", "_block", "_long", "source_size", "target").agg(F.sum("size").alias("_block_size"))
    part = Window.partitionBy("_source", "_long")
    earlier = part.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("_block_size").over(earlier), F.lit(0))
    return blocks.select("_source", "_block", "_long", "source_size", "target", start.alias("_start"), F.sum("_block_size").over(part).alias("_part_size"))


def mix(docs: DataFrame, schedule: DataFrame, ends: Sequence[float], max_repeats: int = 3) -> DataFrame:
    """``docs`` with ``source_size, target`` and ``moments``, when in [0, 1] each document is read.

    ``docs`` has ``doc_id, source, size`` (a long) and any further columns but
    those added here. ``schedule`` has one row for each source: ``source`` and
    ``weights``, an array with a weight for each phase; sources without a row
    are left out of the mix. A document is taken whole, up to ``max_repeats``
    times or not at all. A null source is a source; null sizes count as zero;
    documents of size zero are taken with their neighbours. Repeated rows take
    places of their own. The order depends on ids and sizes alone, so a rerun
    gives the same. An empty table gives an empty one.
    """
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    shuffled = F.xxhash64("doc_id", "size")
    keyed = docs.withColumn("size", F.coalesce("size", F.lit(0)).cast("long"))
    keyed = keyed.select("*", key.alias("_source"), shuffled.alias("_shuffled"), F.pmod(shuffled, F.lit(BLOCKS)).alias("_block"))
    blocks = keyed.groupBy("_source", "_block").agg(F.sum("size").alias("_block_size"))
    sizes = blocks.groupBy("_source").agg(F.sum("_block_size").alias("source_size"))
    weights = schedule.select(key.alias("_source"), "weights")
    targets = source_targets(sizes.join(weights, "_source", "left"), ends, max_repeats)
    size, target = F.col("size"), F.col("target")
    parted = keyed.join(blocks.select("_source", "_block").join(targets, "_source"), ["_source", "_block"])
    parted = parted.withColumn("_long", size * SHARES > target)
    starts = part_starts(parted)

    inside = Window.partitionBy("_source", "_block", "_long").orderBy("_shuffled", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    in_block = parted.withColumn("_in_block", F.sum("size").over(inside)).drop("source_size", "target")

    def placed(starts: DataFrame) -> DataFrame:
        return in_block.join(starts, ["_source", "_block", "_long"]).withColumn("_end", F.col("_start") + F.col("_in_block"))

    share = F.coalesce(target * F.col("_part_size") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    long = placed(starts.where("_long").withColumn("_aim", share))
    given = long.groupBy("_source").agg(F.sum(size * times_taken(max_repeats)).alias("_given"))
    left = target - F.coalesce("_given", F.lit(0))
    starts = starts.join(given, "_source", "left").withColumn("_aim", F.when(F.col("_long"), share).otherwise(left)).drop("_given")
    whole = placed(starts.join(gap_fillers(placed(starts), max_repeats), "_source"))

    turns = F.filter(F.array(*map(F.lit, range(max_repeats))), lambda turn: turn < times_taken(max_repeats))
    scale = target / F.nullif("_aim", F.lit(0.0))
    in_order = F.transform(turns, lambda turn: (F.col("_end") - size / 2 + turn * F.col("_part_size")) * scale)
    own = F.filter("_fillers", lambda x: (x["long"] == F.col("_long")) & (x["end"] == F.col("_end")) & (size > 0))
    added = F.flatten(F.transform(own, lambda x: F.transform(F.sequence(F.lit(1), x["times"]), lambda i: x["start"] + (i - 0.5) * size)))
    moments = F.transform(F.concat(in_order, added), lambda place: moment_of(place, target, F.col("weights"), ends))
    return whole.select(*docs.columns, "source_size", "target", F.coalesce(moments, F.array().cast("array<double>")).alias("moments"))


def training_order(mixed: DataFrame) -> DataFrame:
    """One row for each time that a document is read, sorted by ``moment``."""
    return mixed.withColumn("moment", F.explode("moments")).drop("moments").orderBy("moment", "doc_id")


def repeating_weights(sources: DataFrame, weights: Sequence[float] = (1, 2, 3), shift: float = 0.5) -> DataFrame:
    """A schedule of two phases: ``weights`` dealt to the sources by code point, null last, again and again.

    Over the whole time a source's weight is the one dealt. Light sources weigh
    more in the first half and heavy ones in the second, by ``shift`` of what
    lies between their weight and the middle one.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    dealt = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(order) - 1) % len(weights))
    middle = (max(weights) + min(weights)) / 2
    ranked = sources.select("source").distinct().withColumn("_weight", dealt)
    tilt = shift * (F.col("_weight") - middle)
    return ranked.select("source", F.array(F.col("_weight") - tilt, F.col("_weight") + tilt).alias("weights"))
