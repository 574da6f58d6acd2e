"""Journeys, paths, sketches, shifts and predictions against brute force.  All rows are made up for the tests."""

import datetime as dt
import itertools
import math
import random
from collections import defaultdict

import numpy as np

from rows import raw_frame
from shoplake.operators import engagement, journeys, paths, prediction, shifts
from shoplake.operators.clean import silver_events
from shoplake.streaming import alerts

DAY = dt.datetime(2024, 1, 1)


def event(seconds, kind, product=1, user=1, session="s", category="toys", brand="b", price=2.0):
    return (str(DAY + dt.timedelta(seconds=seconds)), kind, product, 7, category, brand, price, user, session)


def made_up_events(seed, count=600):
    draw = random.Random(seed)
    kinds = ["view"] * 6 + ["cart"] * 3 + ["purchase"]
    return [
        event(
            draw.randrange(0, 86_400 * 3, 900), draw.choice(kinds), draw.randint(1, 3), draw.randint(1, 3),
            draw.choice(["s1", "s2", "s3", "", "null"] + [f"x{i}" for i in range(40)]), draw.choice("abcd"),
        )
        for _ in range(count)
    ]


def test_steps_count_only_in_order_and_strictly_later(spark):
    rows = [
        event(5, "cart"), event(9, "view"), event(9, "cart"), event(9, "purchase"),  # nothing after the view
        event(1, "view", session="t"), event(2, "cart", session="t"), event(2, "purchase", session="t"),
        event(1, "view", 2, session="t"), event(2, "cart", 2, session="t"), event(3, "purchase", 2, session="t"),
        event(1, "purchase", 3, session="u"),
    ]
    got = {r.product_id: tuple(r)[1:4] for r in journeys.ordered_session_funnel(silver_events(raw_frame(spark, rows))).collect()}
    assert got == {1: (2, 1, 0), 2: (1, 1, 1), 3: (0, 0, 0), None: (2, 1, 1)}


def test_path_values_equal_the_solved_chain(spark):
    silver = silver_events(raw_frame(spark, made_up_events(1)))
    sessions = defaultdict(list)
    for r in silver.collect():
        order = (r.event_time, ["view", "cart", "purchase"].index(r.event_type), r.product_id, r.user_id)
        sessions[r.user_session].append((order, r.category_code))
    moves = defaultdict(int)
    for rows in sessions.values():
        rows.sort()
        path = list(itertools.takewhile(lambda x: x[0][1] < 2, rows))
        ends = ["purchase"] if len(path) < len(rows) else ["exit"]
        for (_, here), there in zip(path, [c for _, c in path[1:]] + ends):
            moves[here, there] += 1
    names = sorted({here for here, _ in moves})
    total = {x: sum(n for (here, _), n in moves.items() if here == x) for x in names}
    chain = np.array([[moves[x, y] / total[x] for y in names] for x in names])
    direct = np.array([moves[x, "purchase"] / total[x] for x in names])
    solved = np.linalg.solve(np.eye(len(names)) - chain, direct)
    got = {r.category_code: r for r in paths.purchase_path_value(silver).collect()}
    assert set(got) == set(names)
    for name, chance in zip(names, solved):
        assert (got[name].moves, got[name].direct_purchases) == (total[name], moves[name, "purchase"])
        assert math.isclose(got[name].purchase_probability, chance, rel_tol=1e-8)


def test_buyers_of_any_range(spark):
    rows = [event(86_400 * (i % 40), "purchase" if i % 3 else "view", user=i % 1900) for i in range(6000)]
    silver = silver_events(raw_frame(spark, rows))
    sketches = engagement.daily_buyer_sketches(silver)
    days = defaultdict(set)
    for r in silver.where("event_type = 'purchase'").collect():
        days[r.event_date].add(r.user_id)
    ranges = engagement.trailing_ranges(sketches).union(spark.sql("SELECT DATE'2020-01-01', DATE'2020-02-01'"))
    got = engagement.active_buyers(sketches, ranges.union(ranges)).collect()
    assert len(got) == 3 * 40 + 1
    for r in got:
        exact = len(set().union(*(users for day, users in days.items() if r.range_start <= day <= r.range_end)))
        assert abs(r.active_buyers - exact) <= 0.05 * exact


def test_cheapest_periods_equal_a_search_of_all_splits():
    draw = np.random.default_rng(4)
    for _ in range(60):
        days = int(draw.integers(1, 9))
        views = draw.integers(1, 60, days)
        purchases = draw.binomial(views, draw.choice([0.0, 0.05, 0.9], days))

        def cost(split):
            total = 0.0
            for a, b in split:
                v, p = views[a : b + 1].sum(), purchases[a : b + 1].sum()
                total += 4 - (p * math.log(p / v) if p else 0)
            return total

        splits = []
        for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, days), k) for k in range(days)):
            edges = [0, *cuts, days]
            splits.append([(a, b - 1) for a, b in zip(edges, edges[1:])])
        least = min(map(cost, splits))
        best = min((s for s in splits if cost(s) <= least + 1e-9), key=lambda s: [b for _, b in s])
        assert shifts.cheapest_periods(views, purchases, 4.0) == best


def test_a_shift_is_found_and_days_without_views_are_skipped(spark):
    rows = [event(86_400 * day + i, "view", i) for day in range(8) if day != 5 for i in range(40)]
    rows += [event(86_400 * day + 100 + i, "purchase", i) for day in (4, 5, 6, 7) for i in range(30)]
    rows += [event(0, "purchase", brand="never viewed")]
    got = shifts.conversion_change_points(silver_events(raw_frame(spark, rows))).orderBy("period_start").collect()
    date = lambda day: (DAY + dt.timedelta(days=day)).date()
    assert [tuple(r)[1:5] for r in got] == [(date(0), date(3), 160, 0), (date(4), date(7), 120, 90)]


def test_buyers_are_predicted_from_the_past_alone(spark):
    draw = random.Random(3)
    rows = []
    for user in range(300):
        rate = 0.3 if user % 3 == 0 else 0.01
        for day in range(35):
            if draw.random() < 0.5:
                rows.append(event(86_400 * day + user, "view", user=user))
            if draw.random() < rate:
                rows.append(event(86_400 * day + user, "purchase", user=user))
    score = lambda rows: {r.user_id: r for r in prediction.next_week_buyers(silver_events(raw_frame(spark, rows))).collect()}
    got = score(rows)
    yes = [r.purchase_probability for r in got.values() if r.purchased]
    no = [r.purchase_probability for r in got.values() if not r.purchased]
    assert sum((a > b) + (a == b) / 2 for a in yes for b in no) > 0.7 * len(yes) * len(no)
    # Another last week, as long, changes no score.
    last = str(DAY + dt.timedelta(days=28))
    other = score([r for r in rows if r[0] < last] + [event(86_400 * 34, "view", user=1)])
    assert {u: round(r.purchase_probability, 9) for u, r in other.items()} == {u: round(r.purchase_probability, 9) for u, r in got.items()}
    assert not any(r.purchased for r in other.values())
    assert [r.purchase_probability for r in score([event(0, "view"), event(86_400 * 9, "view")]).values()] == [0.0]
    assert score([]) == {}


def test_late_purchases_withdraw_alerts(spark, tmp_path):
    day = 86_400
    deliver = lambda rows: raw_frame(spark, rows).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
    run = lambda: sorted(
        (r.product_id, str(r.cart_time), r.cart_price) for r in alerts.stream_cart_alerts(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()
    )
    deliver([event(0, "cart"), event(0, "cart", 2, price=3.0), event(0, "cart", 2, price=1.0, session="t"), event(day, "view", 9)])
    assert run() == []
    deliver([event(day + 1, "view", 9), event(day + 1, "purchase", 2)])
    assert run() == [(1, str(DAY), 2.0), (2, str(DAY), 1.0)]
    deliver([event(day, "purchase"), event(0, "cart", 2, price=1.0, session="t")])
    assert run() == [(2, str(DAY), 1.0)]
