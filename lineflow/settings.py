"""Session settings sized to the input, for running the jobs at scale.

The operators never change session settings themselves; a job's driver code
applies these once before it starts. Shuffle partitions are sized so that a
partition of the largest shuffle (the rows of a running aggregate or a join
side) stays near ``partition_bytes``; adaptive execution then merges small
partitions and splits skewed ones at run time, so the figure is an upper
starting point rather than a fixed fan-out.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

MIB = 1024 * 1024

# Spark lists folders and files in up to 10,000 tasks, which take longer to start, and
# report more to the driver, than the listing itself.
FEW_LISTING_TASKS = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "64"}


def scale_settings(input_bytes: int, partition_bytes: int = 256 * MIB, min_partitions: int = 200) -> dict[str, str]:
    """Settings for jobs reading about ``input_bytes`` of line tables."""
    partitions = max(min_partitions, -(-int(input_bytes) // int(partition_bytes)))
    return {
        # Scan splits and shuffle partitions of about the same size.
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        # Adaptive execution: merge small shuffle partitions, split skewed ones.
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
        # Keyed stream state (word totals, caller-defined folds) off the JVM heap.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Set every entry on the session (runtime SQL settings only)."""
    for name, value in settings.items():
        spark.conf.set(name, value)


@contextmanager
def temporary_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Set every entry on the session for the duration of a ``with`` block."""
    before = {name: spark.conf.get(name, None) for name in settings}
    apply_settings(spark, settings)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
