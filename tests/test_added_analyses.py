"""Purchase-export reconciliation, brand drilldown, the session funnel by start hour and
weekday-by-hour activity, on hand-built journeys whose results are worked out by hand."""

import datetime as dt

import pytest

from rows import JOURNEY_ROWS, raw_frame
from shoplake.operators import clean, gold, market, reconcile, sessions
from shoplake.schema import PURCHASE_EXPORT_SCHEMA

# Export rows in the export's own column order.  Made up for the tests: two
# purchases that the log also holds (one of them repeated, one at other
# prices), one purchase the log lacks, and two rows the cleaning drops.
EXPORT_ROWS = [
    (1, "2024-01-07 10:30:00", 1, 10, "home.kitchen", "acme", 100.00, "s1"),
    (1, "2024-01-07 10:30:00", 1, 10, "home.kitchen", "acme", 100.00, "s1"),
    (2, "2024-01-03 12:02:00", 2, 13, "toys", " Zed ", 25.00, "s4"),
    (2, "2024-01-03 12:02:00", 2, 13, "toys", "zed", 18.00, "s4"),
    (9, "2024-01-07 11:00:00", 5, 14, "toys", "zed", 7.50, "s9"),
    (9, "N/A", 5, 14, "toys", "zed", 7.50, "s9"),
    (9, "2024-01-07 11:05:00", 5, 14, "toys", "zed", 0.00, "s9"),
]


@pytest.fixture(scope="module")
def silver(spark):
    return clean.silver_events(raw_frame(spark, JOURNEY_ROWS)).cache()


def test_reconciliation_per_day(spark, silver):
    export = spark.createDataFrame(EXPORT_ROWS, PURCHASE_EXPORT_SCHEMA)
    got = {r["event_date"]: r.asDict() for r in reconcile.purchase_export_reconciliation(silver, export).collect()}
    assert sorted(got) == [dt.date(2024, 1, 3), dt.date(2024, 1, 7), dt.date(2024, 1, 8), dt.date(2024, 1, 15)]

    def counts(day):
        r = got[day]
        return (
            r["export_purchases"], r["log_purchases"], r["matched_purchases"],
            r["export_only_purchases"], r["log_only_purchases"], r["price_mismatches"],
            r["export_only_revenue"], r["log_only_revenue"],
        )

    # The repeated export row counts once; its lowest price (18) differs from the log's 20.
    assert counts(dt.date(2024, 1, 3)) == (1, 1, 1, 0, 0, 1, 0.0, 0.0)
    assert counts(dt.date(2024, 1, 7)) == (2, 1, 1, 1, 0, 0, 7.5, 0.0)
    assert counts(dt.date(2024, 1, 8)) == (0, 1, 0, 0, 1, 0, 0.0, 20.0)
    assert counts(dt.date(2024, 1, 15)) == (0, 1, 0, 0, 1, 0, 0.0, 100.0)


def test_reconciliation_without_export_rows(spark, silver):
    export = spark.createDataFrame([], PURCHASE_EXPORT_SCHEMA)
    rows = reconcile.purchase_export_reconciliation(silver, export).collect()
    assert sum(r["log_only_purchases"] for r in rows) == 4
    assert sum(r["export_purchases"] + r["matched_purchases"] for r in rows) == 0


def test_brand_drilldown_shares(silver):
    rows = {(r["brand"], r["level"], r["category"]): r for r in market.brand_drilldown(silver).collect()}
    assert rows[("acme", 1, "home")]["revenue"] == 200.0
    assert rows[("acme", 1, "home")]["category_revenue_share"] == pytest.approx(1.0)
    assert rows[("zed", 1, "toys")]["category_revenue"] == 40.0
    assert rows[("nova", 1, "toys")]["category_revenue_share"] == 0.0
    assert rows[("nova", 1, "toys")]["carts"] == 1
    # Absent third levels form one category, matched null-safely to its total.
    assert rows[("acme", 3, None)]["category_revenue"] == 240.0
    assert rows[("acme", 3, None)]["category_revenue_share"] == pytest.approx(200 / 240)
    by_category = {}
    for (brand, level, category), r in rows.items():
        by_category.setdefault((level, category), 0.0)
        by_category[(level, category)] += r["category_revenue_share"] or 0.0
    assert all(v == pytest.approx(1.0) for v in by_category.values())


def test_brand_drilldown_without_revenue(spark):
    only_views = [r for r in JOURNEY_ROWS if r[1] == "view"]
    rows = market.brand_drilldown(clean.silver_events(raw_frame(spark, only_views))).collect()
    assert rows and all(r["category_revenue_share"] is None and r["revenue"] == 0.0 for r in rows)


def test_session_funnel_by_start_hour(silver):
    rows = {r["start_hour"]: r for r in sessions.session_funnel_by_hour(gold.gold_session_summary(silver)).collect()}
    assert sorted(rows) == [9, 10, 12, 23]
    nine = rows[9]
    assert (nine["sessions"], nine["cart_sessions"], nine["purchase_sessions"]) == (2, 0, 2)
    assert nine["purchase_session_rate"] == 1.0
    assert nine["cart_to_purchase_session_rate"] is None
    late = rows[23]
    assert (late["sessions"], late["cart_sessions"], late["purchase_sessions"]) == (1, 1, 0)
    assert late["cart_to_purchase_session_rate"] == 0.0
    assert rows[10]["cart_to_purchase_session_rate"] == 1.0
