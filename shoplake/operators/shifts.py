"""Dates on which conversion shifted, by the cheapest split of a daily series."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions import count_type

# What a further period costs, in units of log-likelihood; it keeps chance swings from making periods.
PERIOD_COST = 4.0

PERIODS = "brand string, period_start date, period_end date, views long, purchases long, view_to_purchase_rate double"


def cheapest_periods(views: np.ndarray, purchases: np.ndarray, period_cost: float) -> list[tuple[int, int]]:
    """First and last day of each period of the cheapest split; of equal ones, that whose first periods end earlier.

    ``best[i]`` is the least cost of the days from i on, found from the last day backwards.
    """
    days = len(views)
    all_views, all_purchases = np.append(0.0, np.cumsum(views)), np.append(0.0, np.cumsum(purchases))
    best, until = np.zeros(days + 1), np.zeros(days, int)
    for i in range(days - 1, -1, -1):
        v, p = all_views[i + 1 :] - all_views[i], all_purchases[i + 1 :] - all_purchases[i]
        cost = period_cost - p * np.log(np.where(p > 0, p, 1) / v) * (p > 0) + best[i + 1 :]
        # Equal costs can differ in their last digits.
        until[i] = i + 1 + int(np.argmax(cost <= cost.min() + 1e-9 * max(1.0, abs(cost.min()))))
        best[i] = cost[until[i] - i - 1]
    found, at = [], 0
    while at < days:
        found.append((at, until[at] - 1))
        at = until[at]
    return found


def conversion_change_points(silver: DataFrame, period_cost: float = PERIOD_COST) -> DataFrame:
    """Per brand, the periods within which its conversion from views to purchases held.

    Spark reduces all events to one row per brand and date with a view; a brand's series,
    which the calendar bounds, is then split in one task.
    """
    daily = (
        silver.groupBy("brand", "event_date")
        .agg(count_type("view").alias("views"), count_type("purchase").alias("purchases"))
        .where(F.col("views") > 0)
    )

    def split(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("event_date", ignore_index=True)
        rows = []
        for first, last in cheapest_periods(series["views"].to_numpy(), series["purchases"].to_numpy(), period_cost):
            days = series.iloc[first : last + 1]
            views, purchases = int(days["views"].sum()), int(days["purchases"].sum())
            rows.append((days["brand"].iloc[0], days["event_date"].iloc[0], days["event_date"].iloc[-1], views, purchases, purchases / views))
        return pd.DataFrame(rows, columns=[x.split()[0] for x in PERIODS.split(", ")])

    return daily.groupBy("brand").applyInPandas(split, PERIODS)
