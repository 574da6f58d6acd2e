"""Each quality check fails on Silver that breaks it."""

import pytest
from pyspark.sql import functions as F

from rows import JOURNEY_ROWS, raw_frame
from shoplake.operators import clean, quality


@pytest.fixture(scope="module")
def good(spark):
    return clean.silver_events(raw_frame(spark, JOURNEY_ROWS)).cache()


def _violations(df):
    return {r["check"]: (r["violations"], r["passed"]) for r in quality.silver_quality_gate(df).collect()}


def test_good_silver_passes(good):
    assert all(passed for _, passed in _violations(good).values())
    quality.assert_gate(quality.silver_quality_gate(good))


@pytest.mark.parametrize(
    "name, breaks, check, count",
    [
        ("absent column", lambda d: d.drop("category_level_3"), "columns", 1),
        ("string event_time", lambda d: d.withColumn("event_time", F.col("event_time").cast("string")), "types", 1),
        ("string event_date", lambda d: d.withColumn("event_date", F.col("event_date").cast("string")), "types", 1),
        ("ntz event_time", lambda d: d.withColumn("event_time", F.col("event_time").cast("timestamp_ntz")), "types", 1),
        ("invalid type", lambda d: d.withColumn("event_type", F.when(F.col("user_id") == 3, "wishlist").otherwise(F.col("event_type"))), "event_type", 2),
        ("zero price", lambda d: d.withColumn("price", F.when(F.col("user_id") == 3, 0.0).otherwise(F.col("price"))), "price", 2),
        ("repeated key", lambda d: d.unionByName(d.where(F.col("user_id") == 2)), "unique_key", 3),
    ],
)
def test_each_check_fails(good, name, breaks, check, count):
    v = _violations(breaks(good))
    assert v[check] == (count, False), name
    assert v["gate"][1] is False
    with pytest.raises(quality.QualityGateError):
        quality.assert_gate(quality.silver_quality_gate(breaks(good)))


STANDALONE = {
    "event_type": quality.check_event_types,
    "price": quality.check_prices,
    "unique_key": quality.check_unique_key,
}


@pytest.mark.parametrize(
    "check, breaks, count",
    [
        ("event_type", lambda d: d.withColumn("event_type", F.when(F.col("user_id") == 3, None).otherwise(F.col("event_type"))), 2),
        ("price", lambda d: d.withColumn("price", F.when(F.col("user_id") == 3, -1.0).otherwise(F.col("price"))), 2),
        ("unique_key", lambda d: d.unionByName(d.where(F.col("user_id") == 2)), 3),
    ],
)
def test_standalone_checks_agree_with_gate(good, check, breaks, count):
    assert STANDALONE[check](good).first()["passed"] is True
    bad = breaks(good)
    row = STANDALONE[check](bad).first()
    assert (row["check"], row["violations"], row["passed"]) == (check, count, False)
    assert _violations(bad)[check] == (count, False)


def test_price_check_reports_range(good):
    row = quality.check_prices(good).first()
    assert (row["min_price"], row["max_price"]) == (5.0, 100.0)


def test_unique_key_counts_null_parts_as_equal(good):
    with_null = good.withColumn("user_session", F.lit(None).cast("string")).where(F.col("user_id") == 2)
    row = quality.check_unique_key(with_null.unionByName(with_null)).first()
    assert (row["rows"], row["distinct_keys"], row["violations"]) == (6, 3, 3)


def test_column_and_type_reports(good):
    present = {r["column_name"]: r["present"] for r in quality.check_columns(good.drop("brand")).collect()}
    assert len(present) == 15 and present["brand"] is False and present["event_time"] is True
    types = {r["column_name"]: r for r in quality.check_types(good).collect()}
    assert types["event_time"]["passed"] and types["event_date"]["passed"]
    ntz = good.withColumn("event_time", F.col("event_time").cast("timestamp_ntz")).drop("event_date")
    types = {r["column_name"]: r for r in quality.check_types(ntz).collect()}
    assert types["event_time"]["actual_type"] == "timestamp_ntz" and not types["event_time"]["passed"]
    assert types["event_date"]["actual_type"] is None and not types["event_date"]["passed"]


def test_validity_rules_one_by_one(spark):
    from rows import DIRTY_ROWS

    typed = clean.parse_times(clean.fill_missing(clean.normalize_text(raw_frame(spark, DIRTY_ROWS))))
    stepwise = clean.filter_event_types(clean.filter_positive_price(clean.drop_null_required(typed)))
    assert sorted(map(tuple, stepwise.collect())) == sorted(map(tuple, clean.filter_valid(typed).collect()))
    assert clean.drop_null_required(typed).count() == len(DIRTY_ROWS) - 7


def test_keys_that_share_a_short_hash_are_told_apart(good, monkeypatch):
    digest = quality.key_digest
    monkeypatch.setattr(quality, "key_digest", lambda *parts: [F.lit(1), digest(*parts)[1]])
    assert _violations(good)["unique_key"] == (0, True)
    assert _violations(good.unionByName(good.where(F.col("user_id") == 2)))["unique_key"] == (3, False)


def test_the_gate_shuffles_one_hash_per_event(good, monkeypatch):
    counted = []
    count_distinct = F.count_distinct
    monkeypatch.setattr(quality.F, "count_distinct", lambda *cols: counted.append(len(cols)) or count_distinct(*cols))
    assert _violations(good)["unique_key"] == (0, True)
    assert counted == [1]


def test_the_gate_checks_small_parts_of_a_large_layer(good, spark, monkeypatch):
    limits = []
    first = type(good).first
    monkeypatch.setattr(type(good), "first", lambda df: limits.append(spark.conf.get("spark.sql.files.maxPartitionBytes")) or first(df))
    assert _violations(good.unionByName(good.where(F.col("user_id") == 2)))["unique_key"] == (3, False)
    assert limits == ["32m", "32m"]
