"""How long encoded documents are, and what each context limit would cut.

Documents are counted by exact token count. Sums over the longer lengths then
answer every question about a limit without another look at the texts: how
many documents it would cut, how many tokens stay, and which limit covers a
given share of the documents. For a limit ``c`` between two lengths, the kept
tokens are those of the documents up to ``c`` plus ``c`` for each longer one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineflow.llm.word_encoder import RankedBytes


def token_counts(docs: DataFrame, rank_file: str, text: str = "text") -> DataFrame:
    """``n_tokens`` of every row; zero for null and empty texts. ``rank_file`` must be readable on the executors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = RankedBytes(rank_file)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([tokenizer.count(x.as_py()) for x in batch.column(0)], pa.int64())], ["n_tokens"])

    return docs.select(text).mapInArrow(run, "n_tokens long")


def length_histogram(counts: DataFrame) -> DataFrame:
    """One row for each length in ``n_tokens``, with sums over all longer documents.

    ``n_tokens, docs, tokens, longer_docs, longer_tokens``; ``kept_tokens`` and
    ``cut_tokens`` of the whole table if texts were truncated to this length;
    ``share_of_docs`` up to this length. Null counts are left out; an empty
    table gives an empty histogram.
    """
    lengths = counts.where("n_tokens IS NOT NULL").groupBy("n_tokens").agg(F.count("*").alias("docs"))
    lengths = lengths.withColumn("tokens", F.col("n_tokens") * F.col("docs"))
    longer = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sums = lengths.select(
        "*",
        F.coalesce(F.sum("docs").over(longer), F.lit(0)).alias("longer_docs"),
        F.coalesce(F.sum("tokens").over(longer), F.lit(0)).alias("longer_tokens"),
        F.sum("docs").over(everything).alias("_docs"),
        F.sum("tokens").over(everything).alias("_tokens"),
    )
    cut = F.col("longer_tokens") - F.col("longer_docs") * F.col("n_tokens")
    return sums.select(
        "n_tokens",
        "docs",
        "tokens",
        "longer_docs",
        "longer_tokens",
        (F.col("_tokens") - cut).alias("kept_tokens"),
        cut.alias("cut_tokens"),
        (1 - F.col("longer_docs") / F.col("_docs")).alias("share_of_docs"),
    )


def at_limits(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """``context_limit, cut_docs, kept_tokens, cut_tokens`` for any limits, from the histogram alone."""
    limit = F.col("context_limit")
    rows = histogram.withColumn("context_limit", F.explode(F.array(*[F.lit(int(x)).cast("long") for x in limits])))
    over = F.greatest(F.col("n_tokens") - limit, F.lit(0)) * F.col("docs")
    return rows.groupBy("context_limit").agg(
        F.sum(F.when(F.col("n_tokens") > limit, F.col("docs")).otherwise(0)).alias("cut_docs"),
        F.sum(F.col("tokens") - over).alias("kept_tokens"),
        F.sum(over).alias("cut_tokens"),
    )


def covering_lengths(histogram: DataFrame, shares: Sequence[float]) -> DataFrame:
    """``share, n_tokens``: the least length that covers each share of the documents."""
    rows = histogram.withColumn("share", F.explode(F.array(*[F.lit(float(x)) for x in shares])))
    return rows.where("share_of_docs >= share").groupBy("share").agg(F.min("n_tokens").alias("n_tokens"))
