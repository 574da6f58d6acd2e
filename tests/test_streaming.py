"""Streams resume from their checkpoints and end with the batch results."""

import tempfile

from rows import DIRTY_ROWS, JOURNEY_ROWS, raw_frame
from shoplake.operators import clean, gold
from shoplake.schema import RAW_COLUMNS, SILVER_DATA_COLUMNS
from shoplake.streaming import jobs as streams


def _deliver(spark, rows, folder, name):
    """Add one delivery file to the landing folder."""
    assert name
    raw_frame(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def test_streams_resume_and_match_batch(spark):
    scratch = tempfile.mkdtemp()
    incoming = f"{scratch}/incoming"
    first, second = JOURNEY_ROWS[:6] + DIRTY_ROWS[:4], JOURNEY_ROWS[6:] + DIRTY_ROWS[4:] + DIRTY_ROWS[:2]
    _deliver(spark, first, incoming, "d1")
    streams.stream_bronze(spark, incoming, f"{scratch}/bronze", f"{scratch}/bronze_ckpt")
    silver_path = streams.stream_silver(spark, incoming, f"{scratch}/silver")
    streams.stream_funnel(spark, incoming, f"{scratch}/funnel")
    _deliver(spark, second, incoming, "d2")
    streams.stream_bronze(spark, incoming, f"{scratch}/bronze", f"{scratch}/bronze_ckpt")
    streams.stream_silver(spark, incoming, f"{scratch}/silver")
    counts = streams.stream_funnel(spark, incoming, f"{scratch}/funnel")
    # Running again with nothing new changes nothing.
    streams.stream_bronze(spark, incoming, f"{scratch}/bronze", f"{scratch}/bronze_ckpt")
    streams.stream_silver(spark, incoming, f"{scratch}/silver")

    every = first + second
    bronze = spark.read.parquet(f"{scratch}/bronze").select(RAW_COLUMNS)
    assert sorted(map(tuple, bronze.collect()), key=str) == sorted(
        map(tuple, raw_frame(spark, every).collect()), key=str
    )
    batch_silver = clean.silver_events(raw_frame(spark, every))
    from shoplake.plans.incremental import read_silver

    assert sorted(read_silver(spark, silver_path).select(SILVER_DATA_COLUMNS).collect()) == sorted(
        batch_silver.select(SILVER_DATA_COLUMNS).collect()
    )
    assert streams.funnel_from_counts(spark.read.parquet(counts)).collect() == gold.gold_event_funnel(
        batch_silver
    ).collect()


def test_session_and_hourly_tables_follow_late_rows(spark):
    scratch = tempfile.mkdtemp()
    incoming = f"{scratch}/incoming"
    late = [r for r in JOURNEY_ROWS if r[8] == "s5"]
    _deliver(spark, [r for r in JOURNEY_ROWS if r[8] != "s5"] + late[1:], incoming, "d1")
    maintain = {"sessions": streams.session_partials, "hourly": streams.hourly_partials}
    streams.stream_silver(spark, incoming, f"{scratch}/s", maintain)
    _deliver(spark, late[:1], incoming, "d2")
    streams.stream_silver(spark, incoming, f"{scratch}/s", maintain)
    summary = streams.sessions_from_partials(spark.read.parquet(f"{scratch}/s/sessions"))
    expected = gold.gold_session_summary(clean.silver_events(raw_frame(spark, JOURNEY_ROWS)))
    assert sorted(summary.collect()) == sorted(expected.collect())
    hourly = spark.read.parquet(f"{scratch}/s/hourly")
    assert hourly.groupBy().sum("views").first()[0] == 4
