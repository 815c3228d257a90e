"""Token ids in ORC files, sorted by document id.

ORC stores integers run-length encoded, in stripes that are read in parallel.
Each stripe keeps minima, maxima and a Bloom filter of the document ids for
every few rows, so a reader that looks for some documents skips the rest.

Each file covers a range of ids. A row knows how many tokens its file holds
before it (``file_start``), and the start among all tokens follows from the
totals of the files before.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineflow.llm.piece_transducer import id_lists
from lineflow.llm.word_encoder import lower_case_words

COLUMNS = "doc_id long, file_number int, file_start long, n_tokens long, token_ids array<int>"
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.create.index": "true",
    "orc.row.index.stride": "2000",
    "orc.stripe.size": str(64 * 1024 * 1024),
}


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode ``doc_id, text`` into a new folder ``path``, in ascending order of ids, null first.

    Each document ends with ``end_id``; null and empty texts hold nothing else.
    Rows of one id follow each other by text. An empty table gives files
    without rows. ``tokenizer_file`` must be readable on the executors.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, start = lower_case_words(tokenizer_file), 0
        number = TaskContext.get().partitionId()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids = tokenizer.encode(part.column(1).to_pylist(), [end_id])
                ends = start + np.cumsum([len(x) for x in ids], dtype=np.int64)
                sizes = np.diff(ends, prepend=start)
                numbers = pa.array(np.full(len(ids), number, np.int32))
                columns = [part.column(0), numbers, pa.array(ends - sizes), pa.array(sizes), id_lists(ids)]
                start = int(ends[-1])
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "file_number", "file_start", "n_tokens", "token_ids"])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, COLUMNS).write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The written rows, in the columns of ``COLUMNS``."""
    return spark.read.schema(COLUMNS).orc(path)


def with_starts(rows: DataFrame, files: DataFrame) -> DataFrame:
    """``rows`` with ``start``, the number of tokens in all documents before.

    ``files`` are the written rows; only their sizes are read. ``rows`` may hold
    any of the written columns with ``file_number`` and ``file_start`` among
    them: without the ids, far less is moved.
    """
    totals = files.groupBy("file_number").agg(F.sum("n_tokens").alias("_tokens"))
    before = Window.orderBy("file_number").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("file_number", F.coalesce(F.sum("_tokens").over(before), F.lit(0)).alias("_start"))
    return rows.join(starts, "file_number").withColumn("start", F.col("_start") + F.col("file_start")).drop("_start")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """The written rows with ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit integers, in place of the ids."""
    names = ["doc_id", "file_number", "file_start", "n_tokens", "ids_crc32"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(4)
            values, ends = ids.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False), ids.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(sums, pa.int64())], names)

    return tokens.select(*names[:4], "token_ids").mapInArrow(
        run, "doc_id long, file_number int, file_start long, n_tokens long, ids_crc32 long"
    )
