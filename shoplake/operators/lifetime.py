"""What each buyer will still spend, and whether they are still active.

Buying is modelled as BG/NBD: while active, a buyer returns at a constant rate a day, and
after each return leaves forever with a constant probability.  Rates are gamma distributed
over buyers (shape r, rate alpha), probabilities beta distributed (a, b).

Buyers with the same returns, last return and age are equally likely under any parameters,
so the fit runs on the counts of such buyers, a table that the calendar bounds.  Each step
has Spark add up the log-likelihood of several parameter sets in one pass over it.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions import money_sum
from shoplake.session import materialize

HORIZON_DAYS = 28

PARAMETERS = ["r", "alpha", "a", "b"]

# Logarithms of parameters stay within these bounds; at the upper ones buyers are as good as alike.
# Dates cannot tell a smaller alpha (days) from a minute.
LEAST, MOST = [-14.0, -7.0, -14.0, -14.0], 14.0

# Half the distance, in logarithms, over which slopes and curvatures are taken.
STEP = 1e-3

# The fit ends when a step gains less than this share of the log-likelihood.
GAIN = 1e-9


def buyer_history(silver: DataFrame) -> DataFrame:
    """user_id, repeat_dates, recency_days, age_days and spend_per_date of every buyer of ``silver``."""
    latest = silver.agg(F.max("event_date")).first()[0]
    # One row for each date first, so that a buyer of very many purchases reaches the second grouping as few rows.
    dates = silver.where(F.col("event_type") == "purchase").groupBy("user_id", "event_date").agg(money_sum("price").alias("spent"))
    first, last = F.min("event_date"), F.max("event_date")
    return dates.groupBy("user_id").agg(
        (F.count("*") - 1).alias("repeat_dates"),
        F.date_diff(last, first).alias("recency_days"),
        F.date_diff(F.lit(latest), first).alias("age_days"),
        (money_sum("spent") / F.count("*")).alias("spend_per_date"),
    )


def leaving_odds(x, recency, age, r, alpha, a, b) -> np.ndarray:
    """Odds that a buyer left at the last of ``x`` returns, against having stayed; 0 without a return."""
    log_odds = np.log(a) - np.log(b + np.maximum(x, 1) - 1) + (r + x) * np.log1p((age - recency) / (alpha + recency))
    return np.where(x > 0, np.exp(np.minimum(log_odds, 700)), 0.0)


def log_likelihood(x, recency, age, r, alpha, a, b) -> np.ndarray:
    """Log-density of each buyer's return dates up to ``age``."""
    k = np.arange(x.max(initial=0))
    returns = np.append(0.0, np.cumsum(np.log(r + k) + np.log(b + k) - np.log(a + b + k)))
    stayed = returns[x] - r * np.log1p(age / alpha) - x * np.log(alpha + age)
    return stayed + np.log1p(leaving_odds(x, recency, age, r, alpha, a, b))


def total_likelihood(groups: DataFrame, points: np.ndarray) -> np.ndarray:
    """Log-likelihood of all buyers for each row of ``points`` (logarithms of the parameters), in one pass."""

    def add_up(batches):
        total = np.zeros(len(points))
        for batch in batches:
            x, recency, age, buyers = (batch[c].to_numpy() for c in ("repeat_dates", "recency_days", "age_days", "buyers"))
            total += [buyers @ log_likelihood(x, recency, age, *np.exp(p)) for p in points]
        yield pd.DataFrame({"point": np.arange(len(points)), "total": total})

    sums = groups.mapInPandas(add_up, "point int, total double").groupBy("point").agg(F.sum("total"))
    found = np.zeros(len(points))
    for point, total in sums.collect():
        found[point] = total
    return found


def slopes(groups: DataFrame, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient and second derivatives of the log-likelihood at ``at``."""
    n, unit = len(at), np.eye(len(at)) * STEP
    pairs = list(combinations(range(n), 2))
    f = total_likelihood(groups, at + np.vstack([np.zeros(n), unit, -unit, *(unit[i] + unit[j] for i, j in pairs)]))
    up, down = f[1 : n + 1], f[n + 1 : 2 * n + 1]
    second = np.diag(up + down - 2 * f[0])
    for (i, j), both in zip(pairs, f[2 * n + 1 :]):
        second[i, j] = second[j, i] = both - up[i] - up[j] + f[0]
    return (up - down) / (2 * STEP), second / STEP**2


def fit(groups: DataFrame) -> list[float]:
    """r, alpha, a and b of the greatest likelihood; ``groups`` counts ``buyers`` by their three figures.

    Newton steps of several lengths are tried together.  Without any buyer all four are 1.
    """
    starts = np.log(np.array(list(product([0.1, 1.0, 10.0], [1.0, 10.0, 100.0], [0.1, 1.0, 10.0], [1.0, 10.0]))))
    found = total_likelihood(groups, starts)
    at, best = starts[found.argmax()], found.max()
    if not found.any():
        return [1.0] * len(PARAMETERS)
    while True:
        slope, second = slopes(groups, at)
        curve, axes = np.linalg.eigh(second)
        curve = np.abs(curve)
        # The more is added to the curvature, the shorter the step and the closer to the steepest way up.
        damped = [axes @ ((axes.T @ slope) / (curve + curve.max() * d + 1e-12)) for d in (0, 1e-6, 1e-4, 1e-3, 1e-2, 0.1, 1, 10, 100)]
        steps = np.array([s * min(1.0, 3 / np.linalg.norm(s).clip(1e-12)) for s in damped])
        tried = np.clip(at + steps, LEAST, MOST)
        found = total_likelihood(groups, tried)
        gain = found.max() - best
        if gain > 0:
            at, best = tried[found.argmax()], found.max()
        if gain <= GAIN * abs(best):
            return np.exp(at).tolist()


@lru_cache(maxsize=4096)
def beta_points(a: float, b: float, points: int) -> tuple[np.ndarray, np.ndarray]:
    """Points and weights that average smooth functions over a beta distribution (Gauss-Jacobi quadrature)."""
    p, q, n = b - 1, a - 1, np.arange(1, points)
    s = 2 * n + p + q
    middle = np.append((q - p) / (p + q + 2), (q - p) * (q + p) / (s * (s + 2)))
    # The general term can be 0 / 0 for n = 1, where it comes down to the first one here.
    n, s = n[1:], s[1:]
    side = np.append(4 * a * b / ((a + b) ** 2 * (a + b + 1)), 4 * n * (n + p) * (n + q) * (n + p + q) / (s**2 * (s + 1) * (s - 1)))
    at, axes = np.linalg.eigh(np.diag(middle) + np.diag(np.sqrt(side), 1) + np.diag(np.sqrt(side), -1))
    return np.clip((1 + at) / 2, 1e-12, 1.0), axes[0] ** 2


def expected_returns(x, age, r, alpha, a, b, days: int = HORIZON_DAYS) -> np.ndarray:
    """Returns expected within ``days`` of a buyer who is active at ``age``."""
    found = np.empty(len(x))
    for count in np.unique(x):
        rows = x == count
        ages, back = np.unique(age[rows], return_inverse=True)
        # The younger a buyer can be, the more steeply the returns fall with the chance of leaving.
        points = 32 + int(6 * np.sqrt(days / (alpha + count)))
        leave, weight = beta_points(a, b + float(count), points)
        # Over all rates, the chance of having left by then; each leaver returns 1 / leave times on average.
        left = -np.expm1(-(r + count) * np.log1p(np.outer(days / (alpha + ages), leave)))
        found[rows] = ((left / leave) @ weight)[back]
    return found


def expected_customer_value(silver: DataFrame, days: int = HORIZON_DAYS) -> DataFrame:
    """One row per buyer: history, the fitted parameters, active_probability, expected_dates and expected_value.

    ``expected_dates`` are the purchase dates expected in the ``days`` after the latest date of
    ``silver``; the value is that many times what the buyer spent on a date so far.
    """
    buyers = materialize(buyer_history(silver))
    figures = ["repeat_dates", "recency_days", "age_days"]
    values = fit(materialize(buyers.groupBy(*figures).agg(F.count("*").alias("buyers"))))

    @F.pandas_udf("active_probability double, expected_dates double")
    def outlook(x: pd.Series, recency: pd.Series, age: pd.Series) -> pd.DataFrame:
        x, recency, age = x.to_numpy(), recency.to_numpy(), age.to_numpy()
        active = 1 / (1 + leaving_odds(x, recency, age, *values))
        return pd.DataFrame({"active_probability": active, "expected_dates": active * expected_returns(x, age, *values, days)})

    return (
        buyers.withColumns({name: F.lit(value) for name, value in zip(PARAMETERS, values)})
        .withColumn("outlook", outlook(*figures))
        .select("user_id", *figures, "spend_per_date", *PARAMETERS, "outlook.*")
        .withColumn("expected_value", F.col("expected_dates") * F.col("spend_per_date"))
    )
