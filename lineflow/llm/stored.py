"""Intermediate tables in the session's shared folder.

A table written there cuts lineage like ``checkpoint()``: after an executor is
lost, later steps reread files instead of recomputing texts, and every step
sees the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from lineflow.workspace import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a new shared folder and read it back."""
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
