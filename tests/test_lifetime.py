"""Expected customer value against direct integration over all buyers the model allows.  All rows are made up for the tests."""

import datetime as dt

import numpy as np
import pytest

from rows import raw_frame
from shoplake.operators import lifetime
from shoplake.operators.clean import silver_events

DAY = dt.datetime(2024, 1, 1)


def bought(user, day, price=2.0, second=0, kind="purchase"):
    return (str(DAY + dt.timedelta(days=day, seconds=second)), kind, 1, 7, "toys", "b", price, user, "s")


def integrated(x, recency, age, r, alpha, a, b, days):
    """Density of the return dates, chance of being active and returns to come, summed over a grid of rates and leaving chances."""
    rate = (np.arange(4000) + 0.5)[:, None] / 4000 * 30 * (r + 1) / alpha
    leave = (np.arange(1500) + 0.5)[None, :] / 1500
    prior = rate ** (r - 1) * np.exp(-alpha * rate), leave ** (a - 1) * (1 - leave) ** (b - 1)
    weight = prior[0] / prior[0].sum() * (prior[1] / prior[1].sum())
    stays = weight * rate**x * np.exp(-rate * age) * (1 - leave) ** x
    left = weight * rate**x * np.exp(-rate * recency) * leave * (1 - leave) ** (x - 1) if x else np.zeros(1)
    total = stays.sum() + left.sum()
    return total, stays.sum() / total, (stays * -np.expm1(-rate * leave * days) / leave).sum() / total


@pytest.mark.parametrize("values", [(2.5, 10.0, 2.0, 3.0), (3.0, 4.0, 1.5, 1.7)])
def test_figures_equal_direct_integration(values):
    x, recency, age = np.array([0, 0, 1, 4, 9]), np.array([0, 0, 3, 20, 50]), np.array([0, 25, 40, 22, 51])
    density = np.exp(lifetime.log_likelihood(x, recency, age, *values))
    active = 1 / (1 + lifetime.leaving_odds(x, recency, age, *values))
    returns = active * lifetime.expected_returns(x, age, *values, 28)
    for i, figures in enumerate(zip(x, recency, age)):
        assert (density[i], active[i], returns[i]) == pytest.approx(integrated(*figures, *values, 28), rel=1e-3)


@pytest.mark.parametrize("values", [(0.05, 0.05, 0.3, 0.5), (1.0, 1e-3, 0.5, 0.5), (1e5, 1e5, 1e-5, 1e5)])
def test_integral_has_enough_points(monkeypatch, values):
    x, age = np.array([0, 0, 2]), np.array([0, 9, 9])
    found = lifetime.expected_returns(x, age, *values)
    fewer = lifetime.beta_points
    monkeypatch.setattr(lifetime, "beta_points", lambda a, b, points: fewer(a, b, 2 * points))
    assert found == pytest.approx(lifetime.expected_returns(x, age, *values), rel=1e-4)


def test_fit_is_as_likely_as_any_other(spark):
    draw = np.random.default_rng(5)
    rows = []
    for user in range(400):
        rate, leave, day = draw.gamma(0.8, 1 / 6), draw.beta(1.0, 2.5), draw.uniform(0, 50)
        while day < 60:
            rows.append(bought(user, int(day)))
            if len(rows) > 1 and rows[-2][-2] == user and draw.random() < leave:
                break
            day += draw.exponential(1 / rate)
    rows.append(bought(0, 60, kind="view"))
    got = lifetime.expected_customer_value(silver_events(raw_frame(spark, rows))).toPandas()
    assert len(got) == 400 and len(got[lifetime.PARAMETERS].drop_duplicates()) == 1
    figures = [got[c].to_numpy() for c in ("repeat_dates", "recency_days", "age_days")]
    likely = lambda values: lifetime.log_likelihood(*figures, *values).sum()
    best = start = got.loc[0, lifetime.PARAMETERS].to_numpy(float)
    for width in np.repeat([1.0, 0.1, 0.01], 700):
        other = best * np.exp(draw.normal(0, width, 4))
        best = max(best, other, key=likely)
    assert likely(start) >= likely(best) - 1e-6 * abs(likely(best))


def test_history_counts_dates_and_odd_inputs_have_results(spark):
    rows = [
        bought(1, 0, 3.0), bought(1, 0, 5.0, second=9), bought(1, 4, 4.0), bought(1, 7, kind="view"),
        bought(2, 3, 1.0), bought(3, 3, kind="cart"), bought(4, 10, kind="view"),
    ]
    value = lambda rows: lifetime.expected_customer_value(silver_events(raw_frame(spark, rows))).collect()
    got = {r.user_id: r for r in value(rows)}
    assert {u: tuple(r)[1:5] for u, r in got.items()} == {1: (1, 4, 10, 6.0), 2: (0, 0, 7, 1.0)}
    assert got[2].active_probability == 1.0
    assert all(r.expected_value == pytest.approx(r.expected_dates * r.spend_per_date) for r in got.values())
    # Nobody returned, everybody bought on the last date, and no purchase at all.
    assert [0 <= r.expected_dates < 0.1 for r in value([bought(1, 0), bought(2, 0), bought(3, 30, kind="view")])] == [True, True]
    assert np.isfinite([r.expected_value for r in value([bought(1, 0)])]).all()
    assert value([bought(1, 0, kind="view")]) == value([]) == []
