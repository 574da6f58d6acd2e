"""Odd prices and times, logs without a valid row, broken layers and merges that were stopped."""

import os
import subprocess
import sys
import uuid

import pytest
from pyspark.sql import functions as F

from shoplake.functions.measures import money_sum
from shoplake.functions.times import parse_event_time
from shoplake.operators.quality import QualityGateError, assert_gate, silver_quality_gate
from shoplake.plans import incremental, jobs
from shoplake.schema import RAW_SCHEMA
from shoplake.session import checkpoint_root
from shoplake.streaming import jobs as streams
from rows import raw_frame

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture
def scratch(spark):
    return f"{checkpoint_root(spark)}/test/{uuid.uuid4().hex}"


def event(time, kind="view", price=5.0, user=1):
    return (time, kind, 10, 20, "home.lamp", "acme", price, user, "s1")


def test_money_of_any_size(spark):
    total = lambda *prices: spark.createDataFrame([(p,) for p in prices], "p double").agg(money_sum("p")).first()[0]
    assert total(4e-7, 4e-7) == pytest.approx(8e-7)
    assert total(1e23, 1.0) == pytest.approx(1e23)
    assert total(*[0.1] * 10) == 1.0 and total(None) == 0.0


def test_time_with_a_line_break_is_no_time(spark):
    times = spark.createDataFrame([("2024-10-01 10:00:00\n",), ("2024-10-01 10:00:00",)], "t string")
    assert [r[0] is None for r in times.select(parse_event_time("t")).collect()] == [True, False]


def test_log_without_valid_rows(spark, scratch):
    spark.createDataFrame([event("N/A"), event(None)], RAW_SCHEMA).write.parquet(f"{scratch}/shop_events.parquet")
    spark.createDataFrame([event("N/A")], RAW_SCHEMA).write.parquet(f"{scratch}/log_increment.parquet")
    for job in (
        streams.streaming_silver_events, streams.streaming_hourly_activity, streams.streaming_session_summary,
        jobs.gold_daily_incremental_refresh, jobs.silver_incremental_merge,
    ):
        assert job(spark, scratch).count() == 0, job.__name__
    rows = {r.layer: r.row_count for r in jobs.clickstream_batch_run(spark, scratch).collect()}
    assert rows["bronze"] == 2 and rows["silver"] == 0


def test_gate_sees_the_layer_as_written(spark, scratch):
    incremental.merge_delivery(spark, f"{scratch}/silver", raw_frame(spark, [event("2024-10-01 10:00:00")]), f"{scratch}/stage")
    good = incremental.read_as_written(spark, f"{scratch}/silver")
    assert_gate(silver_quality_gate(good))
    local = good.withColumn("event_time", F.col("event_time").cast("timestamp_ntz"))
    for name, broken in {"column": good.drop("category_level_3"), "type": local}.items():
        broken.write.partitionBy("event_date").parquet(f"{scratch}/{name}")
        with pytest.raises(QualityGateError):
            assert_gate(silver_quality_gate(incremental.read_as_written(spark, f"{scratch}/{name}")))


def test_delivery_after_a_stopped_merge_is_not_lost(spark, scratch):
    silver, stage = f"{scratch}/silver", f"{scratch}/stage"
    incremental.merge_delivery(spark, silver, raw_frame(spark, [event("2024-10-01 10:00:00")]), stage)
    # As a stop leaves it: the second delivery is staged and not applied.
    incremental.merge_delivery(spark, f"{scratch}/other", raw_frame(spark, [event("2024-10-02 10:00:00")]), f"{scratch}/second")
    incremental.write_silver(incremental.read_silver(spark, f"{scratch}/other"), stage)
    incremental.merge_delivery(spark, silver, raw_frame(spark, [event("2024-10-03 10:00:00")]), stage)
    days = [r[0].day for r in incremental.read_silver(spark, silver).select("event_date").orderBy("event_date").collect()]
    assert days == [1, 2, 3]


def test_a_later_session_finds_the_same_folder(spark):
    code = (
        "from pyspark.sql import SparkSession; from shoplake.session import checkpoint_root;"
        "s = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false')"
        f".config('spark.checkpoint.dir', {checkpoint_root(spark)!r}).getOrCreate(); print('ROOT', checkpoint_root(s))"
    )
    done = subprocess.run([sys.executable, "-c", code], cwd=ROOT, capture_output=True, text=True, timeout=120)
    assert f"ROOT {checkpoint_root(spark)}" in done.stdout
