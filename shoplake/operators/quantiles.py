"""Exact percentiles without gathering all values in one task.

Spark's ``percentile_disc`` and ``percentile`` merge every distinct value of a
group in a single task.  For buyer spend or session length that set grows with
the data, so the exact percentiles here are computed in stages that stay
distributed:

1. a histogram ``(value, n)`` per measure (partial aggregation collapses hot
   values, however many rows share them);
2. the histogram's distinct values are split into buckets at approximate
   quantiles of the distinct values (a bounded sketch), so each bucket holds
   about the same number of distinct values;
3. a running count inside each bucket plus the counts of all lower buckets
   (a table with one row per bucket) gives every value its exact cumulative
   count.

The approximate variants use ``percentile_approx`` directly.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.session import materialize

DEFAULT_BUCKETS = 256
FRACTION_SCALE = 10**6


def _long_values(df: DataFrame, measures: list[str], group_cols: list[str], weight: str | None = None) -> DataFrame:
    """One row per (group, measure, non-null value), values as double; ``_weight`` rows stand behind each."""
    weights = F.lit(1) if weight is None else F.col(weight)
    casted = df.select(*group_cols, weights.alias("_weight"), *[F.col(m).cast("double").alias(m) for m in measures])
    long = casted.unpivot([*group_cols, "_weight"], measures, "measure", "value")
    return long.where(F.col("value").isNotNull())


def cumulative_histogram(
    df: DataFrame,
    measures: list[str],
    group_cols: list[str] | None = None,
    buckets: int = DEFAULT_BUCKETS,
    weight: str | None = None,
) -> DataFrame:
    """Per (group, measure, distinct value): ``n`` rows, ``cum`` rows at or below it, ``total`` rows.

    With ``weight``, each row of ``df`` stands for that many rows.
    """
    group_cols = list(group_cols or [])
    keys = group_cols + ["measure"]
    hist = materialize(
        _long_values(df, measures, group_cols, weight)
        .groupBy(*keys, "value")
        .agg(F.sum("_weight").alias("n"))
    )
    if buckets > 1:
        fractions = [i / buckets for i in range(1, buckets)]
        sketch = hist.groupBy(*keys).agg(
            F.percentile_approx("value", F.array(*[F.lit(f) for f in fractions]), 10000).alias("_edges")
        )
        # The sketch depends on the order rows reach it, so it is written once for both uses below.
        bucketed = hist.join(materialize(sketch), keys).withColumn(
            "_bucket", F.size(F.filter("_edges", lambda e: e < F.col("value")))
        ).drop("_edges")
    else:
        bucketed = hist.withColumn("_bucket", F.lit(0))
    bucket_totals = bucketed.groupBy(*keys, "_bucket").agg(F.sum("n").alias("_bucket_n"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = bucket_totals.select(
        *keys,
        "_bucket",
        F.coalesce(F.sum("_bucket_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_bucket_n").over(whole).alias("total"),
    )
    running = Window.partitionBy(*keys, "_bucket").orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        bucketed.join(offsets, keys + ["_bucket"])
        .withColumn("cum", F.col("_offset") + F.sum("n").over(running))
        .select(*keys, "value", "n", "cum", "total")
    )


def _scaled(fraction: float) -> int:
    """``fraction`` x 10^6 as an exact integer (fractions have at most six decimals)."""
    scaled = Decimal(repr(fraction)) * FRACTION_SCALE
    if scaled != scaled.to_integral_value():
        raise ValueError(f"fraction {fraction} has more than six decimals")
    return int(scaled)


def _reaches(cum: Column, total: Column, fraction: float) -> Column:
    """cum / total >= fraction, compared in whole numbers (no rounding)."""
    big = "decimal(38,0)"
    return cum.cast(big) * F.lit(FRACTION_SCALE).cast(big) >= F.lit(_scaled(fraction)).cast(big) * total.cast(big)


def discrete_percentiles(
    df: DataFrame,
    measures: list[str],
    fractions: list[float],
    group_cols: list[str] | None = None,
    buckets: int = DEFAULT_BUCKETS,
    weight: str | None = None,
) -> DataFrame:
    """Per (group, measure): ``cuts``, the discrete percentile for each fraction, in order.

    The discrete percentile is the smallest value whose cumulative share of
    rows reaches the fraction.  With ``weight``, each row of ``df`` stands for that many rows.
    """
    group_cols = list(group_cols or [])
    hist = cumulative_histogram(df, measures, group_cols, buckets, weight)
    picks = [
        F.min(F.when(_reaches(F.col("cum"), F.col("total"), f), F.col("value"))).alias(f"_p{i}")
        for i, f in enumerate(fractions)
    ]
    out = hist.groupBy(*group_cols, "measure").agg(*picks)
    return out.select(*group_cols, "measure", F.array(*[f"_p{i}" for i in range(len(fractions))]).alias("cuts"))


def continuous_percentile(
    df: DataFrame,
    measures: list[str],
    fraction: float,
    group_cols: list[str] | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Per (group, measure): ``percentile``, linearly interpolated between neighbouring ranks.

    With N values sorted ascending, position p = fraction x (N - 1) (0-based);
    the result is v[floor(p)] + (p - floor(p)) x (v[ceil(p)] - v[floor(p)]).
    For fraction 0.5 that is the middle value or the mean of the two middle values.
    """
    group_cols = list(group_cols or [])
    keys = group_cols + ["measure"]
    hist = cumulative_histogram(df, measures, group_cols, buckets)
    # position x 10^6 = fraction x 10^6 x (N - 1), exactly, in whole numbers.
    scaled_pos = f"({_scaled(fraction)} * (total - 1))"
    lo = F.expr(f"{scaled_pos} div {FRACTION_SCALE}")
    rest = F.expr(f"{scaled_pos} % {FRACTION_SCALE}")
    hi = lo + F.when(rest > 0, 1).otherwise(0)
    weight = rest / F.lit(float(FRACTION_SCALE))
    # The value at 0-based rank r is the smallest value whose cumulative count exceeds r.
    picked = hist.groupBy(*keys).agg(
        F.min(F.when(F.col("cum") > lo, F.col("value"))).alias("_lo"),
        F.min(F.when(F.col("cum") > hi, F.col("value"))).alias("_hi"),
        F.first(weight).alias("_w"),
    )
    return picked.select(
        *keys,
        (F.col("_lo") + F.col("_w") * (F.col("_hi") - F.col("_lo"))).alias("percentile"),
    )


def approx_percentiles(
    df: DataFrame,
    measures: list[str],
    fractions: list[float],
    group_cols: list[str] | None = None,
    accuracy: int = 10000,
) -> DataFrame:
    """Per (group, measure): ``cuts`` from a mergeable quantile sketch.

    Memory per group is bounded by ``accuracy``; the rank error is at most
    N / accuracy.
    """
    group_cols = list(group_cols or [])
    long = _long_values(df, measures, group_cols)
    return long.groupBy(*group_cols, "measure").agg(
        F.percentile_approx("value", F.array(*[F.lit(f) for f in fractions]), accuracy).alias("cuts")
    )


def cuts_row(cuts: DataFrame, measures: list[str]) -> DataFrame:
    """Turn one-row-per-measure cut points into a single row with a ``<measure>_cuts`` column each."""
    return cuts.agg(
        *[F.max(F.when(F.col("measure") == m, F.col("cuts"))).alias(f"{m}_cuts") for m in measures]
    )


def count_below(cuts: Column, value: Column) -> Column:
    """How many cut points lie strictly below ``value``."""
    return F.size(F.filter(cuts, lambda c: c < value.cast("double")))
