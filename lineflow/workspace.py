"""Where jobs put their outputs, checkpoints and lineage-cutting tables.

On a cluster the shared folder is the one the session names as its
checkpoint directory (``spark.checkpoint.dir`` or
``SparkContext.setCheckpointDir``). Every run takes a new sub-folder of it, so
nothing a job writes ever overlaps an earlier run and nothing needs deleting.
Only a local-mode session without a checkpoint directory gets a fresh one in
the machine's temporary folder; any other session must name one.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint directory, setting one up only in local mode."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lineflow-"))
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    base = shared_folder(spark)
    return _join(base, "lineflow-runs", f"{job}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a new run folder and read it back, so that it is worked out once."""
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _join(base: str, *parts: str) -> str:
    if "://" in base or base.startswith("file:"):
        return "/".join([base.rstrip("/"), *parts])
    return os.path.join(base, *parts)
