"""A key holding a third of one side is split by adaptive execution in every join part."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lineflow.operators import joins, sides

SKEW_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture()
def skew_settings(spark):
    before = {k: spark.conf.get(k, None) for k in SKEW_SETTINGS}
    for k, v in SKEW_SETTINGS.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
def test_hot_location_id_is_split(spark, skew_settings, how):
    # Made-up data: a third of all locations carry id 42; persons hold it three times.
    locations = spark.range(0, 30000, numPartitions=8).select(
        F.when(F.col("id") % 3 == 0, F.lit(42)).otherwise(F.col("id")).cast("int").alias("id"),
        F.concat(F.lit("loc-"), F.col("id").cast("string")).alias("location"),
    )
    persons = spark.range(0, 3000, numPartitions=4).select(
        (F.col("id") * 7).cast("int").alias("id"), F.lit("p").alias("name")
    ).unionByName(spark.createDataFrame([(42, "hot"), (42, "hot2")], "id int, name string"))
    df = joins.equi_join(persons, locations, how)
    rows = df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in plan and "skew=true" in plan
    assert len(rows) == persons.join(locations, "id", how).count()
    assert df.where(F.col("id") == 42).count() == 3 * 10000


@pytest.mark.parametrize("how", ["left", "right", "full"])
def test_frequent_ids_and_nulls_keep_every_row(spark, monkeypatch, how):
    monkeypatch.setattr(sides, "FEWEST_HOT_ROWS", 10)
    # Made-up data: ids 1 to 3 are frequent on both sides, on the left only and on the right only.
    ids = {"name": [1] * 600 + [2] * 600 + [None] * 50 + list(range(10, 200)), "location": [1] * 40 + [3] * 600 + [None] * 50 + list(range(100, 300))}
    left, right = (spark.createDataFrame([(k, f"{name}{i}") for i, k in enumerate(ids[name])], f"id int, {name} string") for name in ids)
    assert sides.measured_side(left, "id").hot_keys(8) == {1, 2}
    found = joins.equi_join(left, right, how, missing=None)
    assert found.exceptAll(left.join(right, "id", how)).count() == 0 == left.join(right, "id", how).exceptAll(found).count()
