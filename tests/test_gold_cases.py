"""Gold semantics on clean, hand-built journeys."""

import datetime as dt

import pytest

from rows import JOURNEY_ROWS, raw_frame
from shoplake.operators import asof, clean, customers, gold, sessions


@pytest.fixture(scope="module")
def silver(spark):
    return clean.silver_events(raw_frame(spark, JOURNEY_ROWS)).cache()


def test_funnel(silver):
    r = gold.gold_event_funnel(silver).first()
    assert (r["views"], r["carts"], r["purchases"]) == (4, 3, 4)
    assert r["view_to_cart_rate"] == pytest.approx(0.75)
    assert r["cart_to_purchase_rate"] == pytest.approx(4 / 3)
    assert r["view_to_purchase_rate"] == pytest.approx(1.0)


def test_brand_revenue(silver):
    rows = {r["brand"]: r for r in gold.gold_brand_performance(silver).collect()}
    assert rows["acme"]["revenue"] == 200.0
    assert rows["zed"]["revenue"] == 40.0
    assert rows["nova"]["revenue"] == 0.0
    assert rows["nova"]["average_purchase_price"] is None
    assert sum(r["revenue_share"] for r in rows.values()) == pytest.approx(1.0)


def test_session_minutes_and_purchase_rate(silver):
    s = gold.gold_session_summary(silver)
    minutes = {r["user_session"]: r["session_duration_minutes"] for r in s.collect()}
    assert minutes == {"s1": 30.0, "s2": 0.0, "s3": 0.0, "s4": 2.0, "s5": 20.0}
    assert sessions.purchase_session_rate(s).first()["purchase_session_rate"] == pytest.approx(0.8)


def test_cohort_retention(silver):
    rows = sorted(gold.gold_cohort_retention(silver).collect(), key=lambda r: r["weeks_after"])
    assert [r["cohort_week"] for r in rows] == [dt.date(2024, 1, 1)] * 3
    assert [r["cohort_size"] for r in rows] == [2, 2, 2]
    assert [r["retention_rate"] for r in rows] == [1.0, 0.5, 0.0]


def test_rfm_inputs(silver):
    rows = {r["user_id"]: r for r in gold.gold_rfm_segments(silver).collect()}
    assert set(rows) == {1, 2}
    assert (rows[1]["recency_days"], rows[1]["frequency"], rows[1]["monetary"]) == (1, 3, 220.0)
    assert (rows[2]["recency_days"], rows[2]["frequency"], rows[2]["monetary"]) == (13, 1, 20.0)


def test_lags_in_session(silver):
    rows = {r["user_session"]: r for r in asof.purchase_lag_in_session(silver).collect()}
    assert (rows["s1"]["first_view_lag_seconds"], rows["s1"]["last_cart_lag_seconds"]) == (1800, 1200)
    assert (rows["s4"]["first_view_lag_seconds"], rows["s4"]["last_cart_lag_seconds"]) == (120, 60)
    assert rows["s2"]["first_view_lag_seconds"] is None and rows["s3"]["last_cart_lag_seconds"] is None


def test_revenue_per_purchasing_user(silver):
    assert customers.revenue_per_purchasing_user(silver).first()["revenue_per_purchasing_user"] == 120.0


def test_revenue_reconciles_across_tables(silver):
    total = customers.revenue_per_purchasing_user(silver).first()["revenue"]
    for table in (gold.gold_daily_sales_trend, gold.gold_hourly_behavior, gold.gold_brand_performance,
                  gold.gold_category_performance, gold.gold_product_performance):
        assert sum(r["revenue"] for r in table(silver).collect()) == pytest.approx(total)
    assert sum(r["session_revenue"] for r in gold.gold_session_summary(silver).collect()) == pytest.approx(total)
    assert sum(r["monetary"] for r in gold.gold_rfm_segments(silver).collect()) == pytest.approx(total)


def test_last_cart_uses_the_later_of_two_and_ignores_same_instant(spark):
    rows = [
        ("2024-02-01 10:00:00", "cart", 7, 1, "x", "b", 3.0, 9, "a"),
        ("2024-02-02 10:00:00", "cart", 7, 1, "x", "b", 3.0, 9, "b"),
        ("2024-02-03 09:00:00", "cart", 7, 1, "x", "b", 3.0, 9, "c"),
        ("2024-02-03 09:00:00", "purchase", 7, 1, "x", "b", 3.0, 9, "c"),
        ("2024-02-03 09:00:00", "view", 7, 1, "x", "b", 3.0, 9, "c"),
    ]
    silver = clean.silver_events(raw_frame(spark, rows))
    cart = asof.last_cart_lag(silver).first()
    assert cart["last_cart_time"] == dt.datetime(2024, 2, 2, 10, 0, 0)
    assert cart["last_cart_lag_seconds"] == 23 * 3600
    view = asof.first_view_lag(silver).first()
    assert view["first_view_time"] is None and view["first_view_lag_seconds"] is None
