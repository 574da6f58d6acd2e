"""Analyses over the session summary Gold table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions import ratio
from shoplake.operators.clean import over_silver
from shoplake.operators.gold import GOLD_SESSION_SUMMARY_BODY
from shoplake.operators.quantiles import approx_percentiles, continuous_percentile
from shoplake.session import materialize

SESSION_MEASURES = {
    "events": "event_count",
    "duration_minutes": "session_duration_minutes",
    "views": "view_count",
    "carts": "cart_count",
}


def purchase_session_rate(sessions: DataFrame) -> DataFrame:
    """Sessions, sessions with a purchase, and their ratio."""
    counts = sessions.agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("has_purchase")).alias("purchase_sessions"),
    )
    return counts.select(
        "sessions",
        "purchase_sessions",
        ratio("purchase_sessions", "sessions").alias("purchase_session_rate"),
    )


def session_funnel_by_hour(sessions: DataFrame) -> DataFrame:
    """Per hour of day a session started (0-23, UTC, all days pooled): how many
    sessions reached a cart and a purchase, and those shares.

    A session reaches a stage when it holds at least one event of that type;
    a purchase without a cart in the same session still counts as reaching
    purchase.  The aggregate has at most 24 groups, so it is one partial
    aggregation over the session summary.
    """
    by_hour = sessions.groupBy(F.hour("session_start").alias("start_hour")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("cart_count") > 0).alias("cart_sessions"),
        F.count_if(F.col("has_purchase")).alias("purchase_sessions"),
        F.count_if((F.col("cart_count") > 0) & F.col("has_purchase")).alias("cart_and_purchase_sessions"),
    )
    return by_hour.select(
        "start_hour",
        "sessions",
        "cart_sessions",
        "purchase_sessions",
        ratio("cart_sessions", "sessions").alias("cart_session_rate"),
        ratio("purchase_sessions", "sessions").alias("purchase_session_rate"),
        ratio("cart_and_purchase_sessions", "cart_sessions").alias("cart_to_purchase_session_rate"),
    )


def session_comparison(sessions: DataFrame, approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """Purchase against non-purchase sessions: count, and mean and median of events, duration, views, carts.

    Exact medians are interpolated from a distributed cumulative histogram
    (no group is gathered in one task); ``approx`` uses quantile sketches
    whose rank error is at most sessions / ``accuracy``.
    """
    cols = list(SESSION_MEASURES.values())
    sessions = materialize(sessions)
    means = sessions.groupBy("has_purchase").agg(
        F.count(F.lit(1)).alias("sessions"),
        *[F.avg(F.col(c).cast("double")).alias(f"mean_{n}") for n, c in SESSION_MEASURES.items()],
    )
    if approx:
        med = approx_percentiles(sessions, cols, [0.5], ["has_purchase"], accuracy).select(
            "has_purchase", "measure", F.col("cuts")[0].alias("percentile")
        )
    else:
        med = continuous_percentile(sessions, cols, 0.5, ["has_purchase"])
    medians = med.groupBy("has_purchase").agg(
        *[
            F.max(F.when(F.col("measure") == c, F.col("percentile"))).alias(f"median_{n}")
            for n, c in SESSION_MEASURES.items()
        ]
    )
    out = means.join(medians, "has_purchase", "left")
    ordered = ["has_purchase", "sessions"]
    for n in SESSION_MEASURES:
        ordered += [f"mean_{n}", f"median_{n}"]
    return out.select(*ordered)


# DuckDB statements over the relation ``silver`` (see clean.over_silver).
SESSION_COMPARISON_SQL = over_silver(
    f"""
WITH s AS ({GOLD_SESSION_SUMMARY_BODY})
SELECT has_purchase, count(*) AS sessions,
  avg(event_count) AS mean_events, median(event_count) AS median_events,
  avg(session_duration_minutes) AS mean_duration_minutes,
  median(session_duration_minutes) AS median_duration_minutes,
  avg(view_count) AS mean_views, median(view_count) AS median_views,
  avg(cart_count) AS mean_carts, median(cart_count) AS median_carts
FROM s GROUP BY has_purchase
"""
)

PURCHASE_SESSION_RATE_SQL = over_silver(
    f"""
WITH s AS ({GOLD_SESSION_SUMMARY_BODY})
SELECT count(*) AS sessions, count_if(has_purchase) AS purchase_sessions,
  count_if(has_purchase) / NULLIF(count(*), 0)::DOUBLE AS purchase_session_rate
FROM s
"""
)

SESSION_FUNNEL_BY_HOUR_SQL = over_silver(
    f"""
WITH s AS ({GOLD_SESSION_SUMMARY_BODY}),
h AS (
  SELECT CAST(hour(session_start) AS INTEGER) AS start_hour,
    count(*) AS sessions,
    count_if(cart_count > 0) AS cart_sessions,
    count_if(has_purchase) AS purchase_sessions,
    count_if(cart_count > 0 AND has_purchase) AS cart_and_purchase_sessions
  FROM s GROUP BY 1)
SELECT start_hour, sessions, cart_sessions, purchase_sessions,
  cart_sessions / NULLIF(sessions, 0)::DOUBLE AS cart_session_rate,
  purchase_sessions / NULLIF(sessions, 0)::DOUBLE AS purchase_session_rate,
  cart_and_purchase_sessions / NULLIF(cart_sessions, 0)::DOUBLE AS cart_to_purchase_session_rate
FROM h
"""
)
