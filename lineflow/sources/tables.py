"""Reading the line tables, as batch DataFrames or as streams.

Each table is a Parquet dataset ``<folder>/<name>.parquet`` (a file or a
folder of part files). Batch reads let Spark prune columns and push filters
into the scan. Stream reads use the file source on the table's folder with a
glob filter, because a file stream needs a directory, and take the schema
from the data so nothing is inferred per micro-batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of table ``name`` in ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def file_system(spark: SparkSession, path: str):
    """``path`` and its own file system, shared storage included."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder; a missing path is an error."""
    found, files = file_system(spark, path)
    return files.getFileStatus(found).isDirectory()


def holds_files(spark: SparkSession, path: str) -> bool:
    """Whether the folder ``path`` exists and has something in it."""
    found, files = file_system(spark, path)
    return files.exists(found) and len(files.listStatus(found)) > 0


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a write to the folder ``path`` has finished."""
    marker, files = file_system(spark, path.rstrip("/") + "/_SUCCESS")
    return files.exists(marker)


# Files one micro-batch takes from a landing folder by default. It bounds the
# rows a micro-batch brings.
FILES_PER_TRIGGER = 32


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    files_per_trigger: int | None = FILES_PER_TRIGGER,
) -> DataFrame:
    """Stream read of table ``name``: every Parquet file that lands for it, once.

    With a single file this is one micro-batch; a landing folder of many files
    is consumed in file order, ``files_per_trigger`` files per micro-batch,
    which also bounds how many rows one key can bring into one batch.
    """
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(folder)


def stream_parquet_folder(
    spark: SparkSession, folder: str, schema, files_per_trigger: int | None = 1
) -> DataFrame:
    """Stream every Parquet file that lands in ``folder``, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    return reader.parquet(folder)
