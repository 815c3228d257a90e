"""Fingerprints of texts from closed syncmers.

Every run of five words is looked at by itself. Of the four pairs of
neighbouring words inside it, the one with the least hash decides: the run is
an anchor if that pair is its first or its last. Nothing outside the run
matters, so a passage has the same anchors wherever it stands, and a change
moves no anchor that it doesn't touch. About half of the runs are anchors, and
of any three runs in a row one nearly always is.

The text start counts as four words before the first one, whose pairs come
before all others; so short texts have anchors too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineflow.llm.words import words

RUN_WORDS = 5
#: Less than every pair's hash.
AT_START = -(2**63)


def with_anchors(rows: DataFrame, text: str, anchors: str) -> DataFrame:
    """``rows`` with the column ``anchors``: for each anchor in order, ``position`` (its last word, from 0) and ``code``.

    Null and blank texts have none; any other text has at least one. Columns
    that start with ``_syncmer`` are used on the way.
    """
    pad = RUN_WORDS - 1
    start = F.array(*[F.lit(None).cast("long")] * pad)
    hashes = rows.withColumn("_syncmer_words", F.concat(start, F.transform(words(F.col(text)), lambda word: F.xxhash64(word))))

    def word(i: Column) -> Column:
        return F.get("_syncmer_words", i)

    def pair(i: Column) -> Column:
        return F.get("_syncmer_pairs", i)

    joined = F.transform("_syncmer_words", lambda h, i: F.when(h.isNull(), F.lit(AT_START)).otherwise(F.xxhash64(h, word(i + 1))))
    pairs = hashes.withColumn("_syncmer_pairs", joined)

    def anchor(first: Column, i: Column) -> Column:
        closed = F.least(first, pair(i + 3)) <= F.least(pair(i + 1), pair(i + 2))
        code = F.xxhash64(*[word(i + k) for k in range(RUN_WORDS)]).bitwiseAND(F.lit(2**31 - 1)).cast("int")
        return F.when(closed & (i < F.size("_syncmer_words") - pad), F.struct(i.alias("position"), code.alias("code")))

    found = F.array_compact(F.transform("_syncmer_pairs", anchor))
    return pairs.withColumn(anchors, found).drop("_syncmer_words", "_syncmer_pairs")


def as_text(anchors: Column) -> Column:
    """The anchor codes in order, eight hex digits each."""
    return F.array_join(F.transform(anchors["code"], lambda code: F.lower(F.lpad(F.hex(code), 8, "0"))), "")


def likeness(a: Column, b: Column) -> Column:
    """Anchors that two texts share, from 0 (none) to 1 (all); texts without anchors are alike."""
    own, other = F.array_distinct(a["code"]), F.array_distinct(b["code"])
    total = F.size(own) + F.size(other)
    return F.when(total == 0, 1.0).otherwise(2 * F.size(F.array_intersect(own, other)) / total)


def aligned_passages(pairs: DataFrame, key: str, a: str, b: str) -> DataFrame:
    """For each pair of texts, how far apart its shared anchors stand.

    ``pairs`` has a unique ``key`` and the anchor columns ``a`` and ``b``. Each
    result row ``<key>, offset, anchors, first, last`` is a shift at which
    anchors match: ``offset`` words from the place in ``b`` to the place in
    ``a``, and the first and last matching place in ``a``. Anchors that repeat
    inside a text say nothing about places and are left out.
    """

    def places(side: str) -> DataFrame:
        found = pairs.select(key, F.explode(side).alias("_at")).select(key, "_at.code", F.col("_at.position").alias(f"_{side}"))
        once = Window.partitionBy(key, "code")
        return found.withColumn("_times", F.count("*").over(once)).where("_times = 1").drop("_times")

    matched = places(a).join(places(b), [key, "code"])
    place = F.col(f"_{a}")
    return matched.groupBy(key, (place - F.col(f"_{b}")).alias("offset")).agg(
        F.count("*").alias("anchors"), F.min(place).alias("first"), F.max(place).alias("last")
    )
