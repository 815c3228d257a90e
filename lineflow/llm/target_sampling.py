"""Draws the documents that look most like a target set, by importance resampling.

Word runs of all documents and of the target set are counted in buckets by hash.
A bucket's gain is the logarithm of how much more common it is in the target set;
a document weighs the mean gain of its word runs. Adding Gumbel noise to the
weights and taking the highest scores draws documents without replacement, each
with a chance in proportion to its importance.

The cutoff is found without sorting the scores. A quantile sketch gives a narrow
bracket around it, one count of the scores outside proves or widens the bracket,
and only what lies inside is sorted.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineflow.llm.piece_transducer import id_lists, slices
from lineflow.llm.stored import stored

BUCKETS = 10_000
#: Characters that are no part of a word: ASCII but for digits and letters. Capital A to Z are lowered first.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
#: Words whose bucket a worker keeps, and their longest length.
KEPT_WORDS, LONGEST_KEPT = 500_000, 100
#: How far around the wanted rank the first bracket reaches, as a share of all rows, and the sketch's accuracy.
BRACKET, ACCURACY = 0.001, 10_000
#: A bracket with more rows is narrowed once more before it is sorted.
MOST_SORTED = 1_000_000


# --- counts ------------------------------------------------------------------------------


class WordRuns(dict):
    """The bucket of each word run."""

    def __missing__(self, run: str) -> int:
        bucket = zlib.crc32(run.encode("utf-8", "surrogatepass")) % BUCKETS
        if len(run) <= LONGEST_KEPT:
            self[run] = bucket
        return bucket

    def of(self, text: str | None, longest: int) -> tuple[int, np.ndarray]:
        """The number of words in a text, and the buckets of all its runs of one to ``longest`` words."""
        words = WORD.findall(text.translate(LOWER)) if text else []
        runs = [" ".join(words[i : i + n]) for n in range(2, longest + 1) for i in range(len(words) - n + 1)]
        found = np.fromiter(map(self.__getitem__, [*words, *runs]), np.int32, len(words) + len(runs))
        if len(self) > KEPT_WORDS:
            self.clear()
        return len(words), found


def word_run_buckets(docs: DataFrame, longest: int = 1) -> DataFrame:
    """``doc_id, n_words, buckets`` of ``doc_id, text``: the buckets of each text's runs of one to ``longest`` words."""
    names = ["doc_id", "n_words", "buckets"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = WordRuns()
        for part in chain.from_iterable(slices(batch, 1) for batch in batches):
            found = [runs.of(text, longest) for text in part.column(1).to_pylist()]
            columns = [part.column(0), pa.array([n for n, _ in found], pa.int64()), id_lists([x for _, x in found])]
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_words long, buckets array<int>")


def bucket_counts(runs: DataFrame) -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    parts = runs.select("buckets").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    for bucket, n in parts.collect():  # at most BUCKETS rows
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket, how much more common it is in the target set, in thousandths of a natural logarithm."""
    all_corpus, all_target = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    ratios = [(t + 1) * all_corpus / ((s + 1) * all_target) for s, t in zip(corpus.tolist(), target.tolist())]
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def with_weights(runs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id, n_words, n_features, weight``: the mean gain of each document's word runs, rounded down; without any, 0."""
    names = ["doc_id", "n_words", "n_features", "weight"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            sums = np.r_[0, np.cumsum(gains[lists.flatten().to_numpy()])]
            ends = np.r_[0, np.cumsum(pc.list_value_length(lists).to_numpy())]
            sizes = np.diff(ends)
            weights = (sums[ends[1:]] - sums[ends[:-1]]) // np.maximum(sizes, 1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(sizes), pa.array(weights)], names)

    return runs.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


# --- drawing -------------------------------------------------------------------------------


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, drawn by hash; a null id counts as an empty one."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def nth_highest(rows: DataFrame, value: Column, n: int) -> tuple[int, int]:
    """The ``n``-th highest of the rows' values, and how many are above it.

    ``n`` is at least 1 and at most the number of rows; ``value`` is a long and never null.
    """
    inside, above, reach = rows.select(value.alias("_value")), 0, BRACKET
    size = inside.count()
    while reach < 1:
        middle = 1 - (n - above - 0.5) / size
        ends = [max(0.0, middle - reach), min(1.0, middle + reach)]
        low, high = inside.agg(F.percentile_approx("_value", ends, ACCURACY)).first()[0]
        more, between = inside.agg(F.count_if(F.col("_value") > high), F.count_if(F.col("_value").between(low, high))).first()
        if not above + more < n <= above + more + between:
            reach *= 10
            continue
        inside, above, narrowed, size = inside.where(F.col("_value").between(low, high)), above + more, between < size, between
        if low == high:
            return low, above
        if size <= MOST_SORTED or not narrowed:
            break
    found = inside.orderBy(F.desc("_value")).offset(n - above - 1).limit(1).first()[0]
    return found, above + inside.where(F.col("_value") > found).count()


def with_ranks(scored: DataFrame, allowed: Column, n: int) -> DataFrame:
    """``scored`` with ``rank``, 1 to ``n`` by falling ``score`` and rising ``doc_id`` among the ``allowed`` rows, null for all others."""
    none = F.lit(None).cast("long").alias("rank")
    if n < 1:
        return scored.select("*", none)
    rows = scored.where(allowed)
    last, above = nth_highest(rows, F.col("score"), n)
    # Bitwise negation turns the order of ids around; a null id comes last.
    place = F.bitwise_not(F.coalesce("doc_id", F.lit((1 << 63) - 1)))
    last_place, _ = nth_highest(rows.where(F.col("score") == last), place, n - above)
    drawn = F.coalesce(allowed & ((F.col("score") > last) | ((F.col("score") == last) & (place >= last_place))), F.lit(False))
    # Scores are whole numbers within a narrow range, so their counts make a short table.
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    counts = scored.where(drawn).groupBy("score").agg(F.count("*").alias("_n"))
    starts = counts.select("score", F.coalesce(F.sum("_n").over(higher), F.lit(0)).alias("_start"))
    ranked = scored.where(drawn).join(starts, "score")
    rank = F.col("_start") + F.row_number().over(Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last()))
    ranked = ranked.select(*scored.columns, F.when(rank <= n, rank).alias("rank"))
    return ranked.unionByName(scored.where(~drawn).select("*", none))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, least_words: int = 20, seed: int = 2024
) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score, rank`` of every document.

    ``docs`` has ``doc_id, text`` and ``target`` has ``text``; further columns
    are left out. Word runs have one to ``longest`` words. ``rank`` numbers the
    drawn documents: ``percent`` percent of those with at least ``least_words``
    words, by score, equal scores by id. Null and empty texts have no words and
    weigh 0. Repeated rows score alike and are drawn one by one. An empty
    ``target`` makes rare words count; an empty ``docs`` gives an empty table.
    """
    runs = stored(word_run_buckets(docs, longest), "word-runs")
    wanted = word_run_buckets(target.select(F.lit(0).alias("doc_id"), "text"), longest)
    weighed = with_weights(runs, bucket_gains(bucket_counts(runs), bucket_counts(wanted)))
    scored = stored(weighed.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)), "importance-scores")
    long_enough = F.col("n_words") >= least_words
    return with_ranks(scored, long_enough, percent * scored.where(long_enough).count() // 100)
