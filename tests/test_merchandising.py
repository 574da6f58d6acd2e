"""Carts, baskets, price bands, crawlers and purchase intervals on rows with known results."""

import datetime as dt

from rows import raw_frame
from shoplake.operators import customers, merchandising, traffic
from shoplake.operators.clean import silver_events


def events(spark, rows):
    """Silver of (time, type, product, price, user) rows made up for the test."""
    return silver_events(
        raw_frame(spark, [(t, kind, product, 1, "toys", "b", price, user, "s") for t, kind, product, price, user in rows])
    )


def test_cart_is_abandoned_unless_bought_at_or_after_its_last_addition(spark):
    silver = events(spark, [
        ("2024-01-01 10:00:00", "cart", 1, 5.0, 1), ("2024-01-01 10:00:00", "purchase", 1, 5.0, 1),
        ("2024-01-01 09:00:00", "purchase", 2, 5.0, 1), ("2024-01-01 10:00:00", "cart", 2, 6.0, 1),
        ("2024-01-01 09:59:00", "cart", 2, 1.0, 1), ("2024-01-01 10:00:00", "purchase", 3, 6.0, 1),
    ])
    assert [tuple(r) for r in merchandising.abandoned_carts(silver).collect()] == [
        (1, 2, dt.datetime(2024, 1, 1, 10), 6.0)
    ]


def test_product_pairs_do_not_depend_on_the_basket_blocks(spark):
    silver = events(spark, [
        (f"2024-01-01 10:00:{p:02d}", "purchase", p, 1.0, user) for user in range(4) for p in range(12) if p % (user + 1) == 0
    ])
    whole = {tuple(r) for r in merchandising.also_bought_products(silver).collect()}
    dealt = [tuple(r) for r in merchandising.also_bought_products(silver, block=2).collect()]
    assert len(dealt) == len(whole) == 66 and set(dealt) == whole
    # All four users bought product 0, three of them product 6.
    assert (0, 6, 3, 4, 3, 1.0) in whole


def test_product_pairs_are_not_shuffled(spark):
    silver = events(spark, [(f"2024-01-01 10:{p // 60:02d}:{p % 60:02d}", "purchase", p, 1.0, 1) for p in range(300)])
    pairs = merchandising.also_bought_products(silver, block=50)
    assert pairs.count() == 300 * 299 // 2
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    # Above the shuffle into cells there is no other: what forms and counts pairs lies above it.
    assert "Exchange" not in plan[: plan.index("Generate explode")]
    assert plan[plan.index("Generate explode") :].count("REPARTITION_BY_NUM") == 1


def test_crawler_funnel_has_three_rows_even_without_events(spark):
    rows = {r["population"]: r for r in traffic.crawler_adjusted_funnel(events(spark, [])).collect()}
    assert set(rows) == {"all", "automated", "not_automated"}
    assert all(r["views"] == 0 and r["view_share"] is None for r in rows.values())
    busy = [(f"2024-01-01 10:00:{i:02d}", "view", 1, 1.0, 1) for i in range(7)]
    calm = [(f"2024-01-01 10:00:{i:02d}", "view", 1, 1.0, 2) for i in range(6)]
    rows = {r["population"]: r for r in traffic.crawler_adjusted_funnel(events(spark, busy + calm)).collect()}
    assert (rows["automated"]["views"], rows["not_automated"]["views"]) == (7, 6)


def test_intervals_of_a_cohort(spark):
    days = {1: (1, 3, 3, 10), 2: (2,), 3: (9,)}
    silver = events(spark, [
        (f"2024-01-{day:02d} 10:00:{i:02d}", "purchase", 1, 1.0, user) for user, of in days.items() for i, day in enumerate(of)
    ])
    rows = [tuple(r) for r in customers.repeat_purchase_interval(silver).orderBy("cohort_week").collect()]
    assert rows == [
        (dt.date(2024, 1, 1), 2, 1, 2, 4.5, 2, 2, 7, 7),
        (dt.date(2024, 1, 8), 1, 0, 0, None, None, None, None, None),
    ]
