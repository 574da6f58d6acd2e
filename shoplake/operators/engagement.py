"""Distinct buyers over any range of dates, from one stored sketch per date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Registers as a power of two: the standard error is 0.6 %, so 5 % is eight of them.
SKETCH_BITS = 14

RANGE_DAYS = [1, 7, 28]


def daily_buyer_sketches(silver: DataFrame) -> DataFrame:
    """Per event_date of Silver, a mergeable sketch of its buyers; null on a date without purchases.

    Store this small table; every later range is answered from it alone.
    """
    buyer = F.when(F.col("event_type") == "purchase", F.col("user_id"))
    sketch = F.when(F.count(buyer) > 0, F.hll_sketch_agg(buyer, SKETCH_BITS))
    return silver.groupBy("event_date").agg(sketch.alias("buyers"))


def trailing_ranges(dates: DataFrame, days: list[int] = RANGE_DAYS) -> DataFrame:
    """For each event_date, the ranges of so many calendar days that end on it."""
    length = F.explode(F.array(*map(F.lit, days)))
    ranges = dates.select(F.col("event_date").alias("range_end"), length.alias("days"))
    return ranges.select(F.date_sub("range_end", F.col("days") - 1).alias("range_start"), "range_end")


def active_buyers(sketches: DataFrame, ranges: DataFrame) -> DataFrame:
    """range_start, range_end (both inclusive) and estimated distinct buyers of each distinct range.

    The error exceeds 5 % practically never.  Both inputs are bounded by the calendar.
    """
    ranges = ranges.select("range_start", "range_end").distinct()
    inside = F.col("event_date").between(F.col("range_start"), F.col("range_end"))
    met = ranges.join(F.broadcast(sketches.where(F.col("buyers").isNotNull())), inside, "left")
    merged = F.hll_sketch_estimate(F.hll_union_agg("buyers")).cast("double")
    return met.groupBy("range_start", "range_end").agg(
        F.when(F.count("buyers") > 0, merged).otherwise(F.lit(0.0)).alias("active_buyers")
    )
