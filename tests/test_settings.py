"""Scale settings apply to a session and jobs run under them."""

from __future__ import annotations

import os

import pytest

from lineflow.plans import stream_jobs
from lineflow.settings import FEW_LISTING_TASKS, MIB, apply_settings, scale_settings, temporary_settings
from lineflow.sources.tables import stream_parquet_folder
from tests.test_streaming import LINE_SCHEMA, WORDS, land


def test_partitions_follow_input_size():
    assert scale_settings(0)["spark.sql.shuffle.partitions"] == "200"
    big = scale_settings(100 * 1024**4, partition_bytes=256 * MIB)
    assert big["spark.sql.shuffle.partitions"] == str(100 * 1024**4 // (256 * MIB))


def test_jobs_run_under_scale_settings(spark, scratch):
    session = spark.newSession()
    settings = scale_settings(10 * MIB, partition_bytes=MIB, min_partitions=4)
    apply_settings(session, settings)
    landing = os.path.join(scratch, "landing")
    land(landing, WORDS, 2)
    out, chk = os.path.join(scratch, "out"), os.path.join(scratch, "chk")
    stream_jobs.prefix_totals_job(stream_parquet_folder(session, landing, LINE_SCHEMA, 1), out, chk)
    assert sorted(tuple(r) for r in session.read.parquet(out).drop("bucket").collect()) == [("Nola Tam", 1), ("Nora", 4), ("Nora\r", 1)]


def test_temporary_settings_end_with_their_block(spark):
    (name, value), = FEW_LISTING_TASKS.items()
    session = spark.newSession()
    default = session.conf.get(name)
    with temporary_settings(session, FEW_LISTING_TASKS):
        assert session.conf.get(name) == value != default
    assert session.conf.get(name) == default
    session.conf.set(name, "7")
    with pytest.raises(ValueError), temporary_settings(session, FEW_LISTING_TASKS):
        raise ValueError
    assert session.conf.get(name) == "7"
