"""Cleaning rules on hand-built dirty rows."""

import datetime as dt

from pyspark.sql import functions as F

from rows import DIRTY_ROWS, ODD_INVALID_ROWS, raw_frame
from shoplake.operators import clean, profile, quality
from shoplake.schema import SILVER_COLUMNS


def _silver_rows(spark, rows):
    out = clean.silver_events(raw_frame(spark, rows))
    assert out.columns == SILVER_COLUMNS
    return sorted(
        (r["event_type"], r["brand"], r["price"], r["category_level_1"], r["category_level_2"],
         r["category_level_3"], r["user_session"])
        for r in out.collect()
    )


def test_dirty_rows_keep_four(spark):
    assert _silver_rows(spark, DIRTY_ROWS) == sorted(
        [
            ("view", "acme", 20.0, "home", "kitchen", "kettle", "s1"),
            ("cart", "unknown", 5.0, "unknown", None, None, "s1"),
            ("purchase", "unknown", 7.5, "a", "", "c", "s1"),
            ("view", "zed", 1.0, "toys", None, None, "null"),
        ]
    )


def test_odd_rows_are_all_dropped(spark):
    assert _silver_rows(spark, ODD_INVALID_ROWS) == []


def test_event_time_and_date_are_utc(spark):
    out = clean.silver_events(raw_frame(spark, DIRTY_ROWS[:1])).first()
    assert out["event_time"] == dt.datetime(2024, 1, 1, 10, 0, 0)
    assert out["event_date"] == dt.date(2024, 1, 1)


def test_cleaning_is_idempotent(spark):
    once = clean.silver_events(raw_frame(spark, DIRTY_ROWS))
    again = clean.silver_events(
        once.select(
            F.date_format("event_time", "yyyy-MM-dd HH:mm:ss").alias("event_time"),
            "event_type", "product_id", "category_id", "category_code", "brand", "price", "user_id", "user_session",
        )
    )
    cols = ["event_time", "event_type", "product_id", "category_code", "brand", "price", "user_session"]
    assert sorted(once.select(cols).collect()) == sorted(again.select(cols).collect())


def test_cleaning_does_not_depend_on_partitioning(spark):
    one = clean.silver_events(raw_frame(spark, DIRTY_ROWS).coalesce(1)).drop("ingestion_time")
    many = clean.silver_events(raw_frame(spark, DIRTY_ROWS).repartition(7)).drop("ingestion_time")
    assert sorted(one.collect()) == sorted(many.collect())


def test_raw_profile_of_dirty_rows(spark):
    raw = raw_frame(spark, DIRTY_ROWS)
    dup = profile.duplicate_report(raw).first()
    assert (dup["total_rows"], dup["distinct_keys"], dup["duplicate_rows"]) == (16, 15, 1)
    prices = profile.invalid_price_counts(raw).first()
    assert (prices["null_price_rows"], prices["non_positive_price_rows"]) == (1, 2)
    missing = {r["column_name"]: r["missing_count"] for r in profile.missing_counts(raw).collect()}
    assert missing["brand"] == 3
    assert missing["user_session"] == 2


def test_null_session_text_is_reported_but_passes_the_gate(spark):
    silver = clean.silver_events(raw_frame(spark, DIRTY_ROWS))
    missing = {r["column_name"]: r["missing_count"] for r in quality.silver_missing_report(silver).collect()}
    assert missing["user_session"] == 1
    gate = {r["check"]: r["passed"] for r in quality.silver_quality_gate(silver).collect()}
    assert all(gate.values())


def test_empty_input_gives_zero_counts_and_null_ratios(spark):
    from shoplake.operators import gold

    silver = clean.silver_events(raw_frame(spark, []))
    funnel = gold.gold_event_funnel(silver).first()
    assert (funnel["views"], funnel["carts"], funnel["purchases"]) == (0, 0, 0)
    assert funnel["view_to_cart_rate"] is None
    stats = profile.duplicate_report(raw_frame(spark, [])).first()
    assert stats["total_rows"] == 0 and stats["duplicate_percentage"] is None


def test_hot_group_of_copies_keeps_the_same_survivor(spark):
    """Thousands of copies of one event, spread over many partitions, with ties left
    to lineage (some of it null): both deduplication plans keep the row a
    brute-force ranking keeps."""
    import random

    rng = random.Random(7)
    base = ("2024-10-05 12:00:00", "view", 1, 10, "a.b", "acme", 9.0, 100, "s1")
    rows = []
    for i in range(3000):
        price = rng.choice([9.0, 8.5, 8.5, 12.0])
        source = rng.choice([None, f"f{rng.randint(1, 50):02d}"])
        rows.append((*base[:6], price, *base[7:], source))
    others = [("2024-10-05 12:00:01", "cart", 2, 11, "x", "zed", 3.0, 101, "s2", "f99")]
    schema = "event_time string, event_type string, product_id bigint, category_id bigint, category_code string, " \
             "brand string, price double, user_id bigint, user_session string, source_file string"
    df = spark.createDataFrame(rows + others, schema).repartition(16)
    df = df.withColumn("ingestion_time", F.lit(None).cast("timestamp"))
    cleaned = clean.clean_events(df)

    def key_of(r):
        return (r[6], r[9] is None, r[9] or "")

    expected = min(rows, key=key_of)
    for by_time in (False, True):
        got = sorted(clean.dedup_events(cleaned, by_time=by_time).collect(), key=lambda r: r["product_id"])
        assert len(got) == 2
        hot = got[0]
        assert (hot["price"], hot["source_file"]) == (expected[6], expected[9]), by_time


def test_distinct_events_are_grouped_once_after_one_shuffle(spark):
    """Grouping distinct events before the shuffle as well would hold whole input splits in memory."""
    for by_time in (False, True):
        events = clean.clean_events(raw_frame(spark, [])).withColumn("source_file", F.lit("f"))
        plan = clean.dedup_events(events, by_time=by_time)._jdf.queryExecution().sparkPlan().toString()
        before_shuffle = plan[plan.index("Exchange") if "Exchange" in plan else plan.index("Repartition") :]
        assert "Aggregate" not in before_shuffle


def test_a_flooded_event_is_reduced_before_the_shuffle(spark):
    copies = spark.range(500).selectExpr("id % 2 * 0 AS event", "id AS price")
    others = spark.range(1, 50).selectExpr("id AS event", "id AS price")
    found = clean.flooded_events(copies.union(others), ["event"], share=1.0, seen=200)
    assert found == [r[0] for r in spark.sql("SELECT xxhash64(0L)").collect()]
    assert clean.flooded_events(others, ["event"], share=1.0, seen=200) == []


def test_large_inputs_are_sorted_once_in_parts_that_fit_into_memory(spark, monkeypatch):
    events = clean.clean_events(raw_frame(spark, [])).withColumn("source_file", F.lit("f"))
    monkeypatch.setattr(clean, "sampled_events", lambda df, key: (300_000_000, []))
    for by_time in (False, True):
        plan = clean.dedup_events(events, by_time=by_time)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("RepartitionByExpression") == 1 and ", 300" in plan
    monkeypatch.undo()
    stored = spark.createDataFrame([("2024-10-01 10:00:00", i) for i in range(9)], "event_time string, product_id bigint")
    typed = clean.parse_times(stored)
    written = clean.dedup_events(typed, ["event_time", "product_id"], [], by_time=True).sortWithinPartitions("event_date", "event_time")
    assert written._jdf.queryExecution().executedPlan().toString().count("Sort [") <= 1


def test_sampled_events_tell_the_number_of_rows(spark):
    assert clean.sampled_events(spark.range(70).selectExpr("id AS event"), ["event"], share=1.0) == (70, [])
    assert clean.sampled_events(spark.range(0).selectExpr("id AS event"), ["event"], share=1.0) == (0, [])
