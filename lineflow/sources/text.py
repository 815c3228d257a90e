"""Headerless text files as tables and streams, one row per line.

Spark's text source splits on ``\\n``, ``\\r\\n`` and a lone ``\\r`` and strips
the terminator, so Windows line ends disappear. It reads files in parallel
splits, never assumes a header and never interprets quotes or commas: the
``value`` column is the line exactly as written otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineflow.workspace import run_folder


def text_scan(spark: SparkSession, paths: str | list[str], recursive: bool = True) -> DataFrame:
    """Read files or folders of text as ``value STRING``, one row per line."""
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower())
    return reader.text(paths)


def stream_text_scan(
    spark: SparkSession,
    folder: str,
    files_per_trigger: int | None = None,
    glob: str | None = None,
) -> DataFrame:
    """Read text files as they land in ``folder`` as a stream of ``value`` rows.

    Each file is read once; the checkpoint of the query that consumes this
    stream records which files were seen, so a restart resumes after them.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.text(folder)


def load_text_lines(spark: SparkSession, folder: str, output: str, source: str, src_folders: bool = False) -> DataFrame:
    """Load text files into the line table ``output``: ``source, src, line_no, line, seq``.

    ``src`` is the file's path or, with ``src_folders``, the name in the
    ``src=<name>`` folder that holds the file. ``line_no`` counts the file's
    lines from 1; ``seq`` counts on through all files. Lines end at a line feed;
    one carriage return before it is dropped.

    Large files are read in blocks by many tasks. The blocks are stored with the
    rows' order in their task, then numbered from the line counts of the blocks
    before them, so that no task needs a whole file.
    """
    reader = spark.read.option("lineSep", "\n")
    if src_folders:
        reader = reader.schema("value string, src string")
    path = F.col("_metadata.file_path")
    blocks = run_folder(spark, "text-blocks")
    reader.text(folder).select(
        F.col("src") if src_folders else path.alias("src"),
        path.alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    ).write.parquet(blocks)
    numbered = numbered_lines(spark.read.schema("src string, file string, block long, row long, line string").parquet(blocks), source)
    numbered.write.mode("overwrite").parquet(output)
    return spark.read.schema(numbered.schema).parquet(output)


def numbered_lines(rows: DataFrame, source: str) -> DataFrame:
    """``source, src, line_no, line, seq`` of the stored blocks' ``src, file, block, row, line``.

    Lines meet the place of their block by a hash of its path and start, so
    that they travel without the long path and wait unsorted. The rows of a
    block follow each other, which tells blocks of one hash apart.
    """
    before = Window.orderBy("src", "file", "block").rowsBetween(Window.unboundedPreceding, -1)
    counted = rows.groupBy("src", "file", "block").agg(F.min("row").alias("first"), F.max("row").alias("last"), F.count("*").alias("lines"))
    placed = counted.withColumn("start", F.coalesce(F.sum("lines").over(before), F.lit(0)))
    placed = placed.withColumn("file_start", F.min("start").over(Window.partitionBy("file")))

    key = F.xxhash64("file", "block").alias("key")
    places = placed.select(key, "src", "first", "last", "start", "file_start").hint("shuffle_hash")
    found = rows.select(key, "row", "line").join(places, "key").where(F.col("row").between(F.col("first"), F.col("last")))
    seq = F.col("start") + F.col("row") - F.col("first")
    return found.select(
        F.lit(source).alias("source"), "src", (seq - F.col("file_start") + 1).cast("int").alias("line_no"), "line", seq.alias("seq")
    )
