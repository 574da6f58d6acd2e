"""Upserting later deliveries into Silver and refreshing the daily table."""

import tempfile

from rows import DIRTY_ROWS, JOURNEY_ROWS, raw_frame, write_raw
from shoplake.operators import clean, gold
from shoplake.plans import batch, incremental
from shoplake.schema import SILVER_DATA_COLUMNS
from shoplake.sources import fs

# A later delivery: a re-sent row with a lower price, one with a higher price,
# and new events, one of them days late.  Made up for the tests.
DELIVERY = [
    ("2024-01-07 10:00:00", "view", 1, 10, "home.kitchen", "acme", 90.00, 1, "s1"),
    ("2024-01-07 10:05:00", "view", 1, 10, "home.kitchen", "acme", 150.00, 1, "s1"),
    ("2024-01-16 08:00:00", "purchase", 2, 13, "toys", "zed", 20.00, 2, "s6"),
    ("2024-01-02 08:00:00", "view", 3, 13, "toys", "nova", 5.00, 3, "s7"),
]


def _data(df):
    return sorted(df.select(SILVER_DATA_COLUMNS).collect())


def _setup(spark):
    scratch = tempfile.mkdtemp()
    write_raw(spark, JOURNEY_ROWS + DIRTY_ROWS, f"{scratch}/log.parquet")
    batch.build_silver(spark.read.parquet(f"{scratch}/log.parquet"), f"{scratch}/silver")
    return scratch


def test_merge_equals_clean_build_and_is_idempotent(spark):
    scratch = _setup(spark)
    delivery = raw_frame(spark, DELIVERY)
    dates = incremental.merge_delivery(spark, f"{scratch}/silver", delivery, f"{scratch}/stage/1")
    assert len(dates) == 3
    expected = clean.silver_events(raw_frame(spark, JOURNEY_ROWS + DIRTY_ROWS + DELIVERY))
    merged = incremental.read_silver(spark, f"{scratch}/silver")
    assert _data(merged) == _data(expected)
    incremental.merge_delivery(spark, f"{scratch}/silver", delivery, f"{scratch}/stage/2")
    assert _data(incremental.read_silver(spark, f"{scratch}/silver")) == _data(expected)


def test_resume_applies_a_committed_staging_folder(spark):
    scratch = _setup(spark)
    delivery = raw_frame(spark, DELIVERY)
    incremental.merge_delivery(spark, f"{scratch}/silver", delivery, f"{scratch}/stage/1")
    expected = _data(incremental.read_silver(spark, f"{scratch}/silver"))
    # A stop after staging but before the partitions were replaced: the staging
    # folder is committed but not marked as applied, and Silver is old.
    scratch2 = _setup(spark)
    staged = incremental.read_silver(spark, f"{scratch}/stage/1")
    incremental.write_silver(staged, f"{scratch2}/stage/1")
    incremental.merge_delivery(spark, f"{scratch2}/silver", delivery, f"{scratch2}/stage/1")
    assert _data(incremental.read_silver(spark, f"{scratch2}/silver")) == expected
    assert fs.exists(spark, f"{scratch2}/stage/1/_APPLIED")


def test_daily_refresh_equals_full_rebuild(spark):
    scratch = _setup(spark)
    daily_path = f"{scratch}/daily"
    incremental.write_daily(gold.gold_daily_sales_trend(incremental.read_silver(spark, f"{scratch}/silver")), daily_path)
    changed = incremental.merge_delivery(spark, f"{scratch}/silver", raw_frame(spark, DELIVERY), f"{scratch}/stage/1")
    incremental.refresh_daily(spark, f"{scratch}/silver", daily_path, changed)
    incremental.refresh_daily(spark, f"{scratch}/silver", daily_path, changed)
    full = gold.gold_daily_sales_trend(clean.silver_events(raw_frame(spark, JOURNEY_ROWS + DIRTY_ROWS + DELIVERY)))
    assert sorted(incremental.read_daily(spark, daily_path).collect()) == sorted(full.collect())
