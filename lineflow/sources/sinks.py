"""Space-separated text sinks for tables and streams.

Rows are rendered as ``f1 f2 ...`` with one space and no header, quotes or
escaping (``concat_ws`` over string casts) and written with the text writer;
the CSV writer would quote and trim. Nulls are rendered by the caller first
(``concat_ws`` would skip them).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lineflow.sources.tables import holds_files


def space_separated(df: DataFrame, sep: str = " ") -> Column:
    """One text line per row: every column as text, joined by ``sep``."""
    return F.concat_ws(sep, *[F.col(c).cast("string") for c in df.columns])


def tuple_text(df: DataFrame) -> Column:
    """``(a,b,c)`` rendering of a row, as a tuple prints."""
    return F.concat(F.lit("("), F.concat_ws(",", *[F.col(c).cast("string") for c in df.columns]), F.lit(")"))


def delimited_sink(df: DataFrame, path: str, sep: str = " ") -> None:
    """Write rows as text lines in parallel into a new folder.

    Fails before writing anything when ``path`` exists (``errorifexists``).
    """
    df.select(space_separated(df, sep).alias("value")).write.mode("errorifexists").text(path)


def delimited_sink_single(df: DataFrame, path: str, sep: str = " ") -> None:
    """Write rows as text lines as exactly one part file, replacing ``path``.

    ``repartition(1)`` adds a shuffle into one writer task but keeps the
    stages before it parallel (``coalesce(1)`` would run them in one task).
    One file is the requirement; its writer is the only serial step.
    """
    lines = df.select(space_separated(df, sep).alias("value"))
    lines.repartition(1).write.mode("overwrite").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read written lines back as ``line``, splitting on line feeds only.

    Values may end in a carriage return, which the default reader would take
    for a line end.
    """
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


def stream_text_sink(df: DataFrame, path: str, checkpoint: str, text: Column | None = None) -> DataStreamWriter:
    """A writer appending every record of a stream as one text line under ``path``.

    The file sink commits each micro-batch to its metadata log together with
    the checkpoint, so a restart neither loses nor repeats a line. A fresh
    ``checkpoint`` needs a fresh ``path``: with a used one, the sink would take
    new batches for old ones and drop them, so this is an error.
    """
    spark = df.sparkSession
    if holds_files(spark, path) and not holds_files(spark, checkpoint):
        raise ValueError(f"{path} is in use, but {checkpoint} is new; give both of the same stream, or a new folder")
    rendered = df.select((text if text is not None else space_separated(df)).alias("value"))
    return (
        rendered.writeStream.format("text")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", path)
    )
