"""The nine Gold tables, all computed from Silver.

The funnel, daily, hourly, brand, category, product and session tables are
one hash aggregate of the base measures at different grains, so each costs a
single shuffle whose map side already pre-aggregates hot groups (the
``unknown`` brand and category, the crawler's sessions).  Shares divide by a
one-row total joined back to the grouped rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import base_measures, count_type, money_sum, ratio
from shoplake.operators.clean import over_silver
from shoplake.session import materialize
from shoplake.operators.quantiles import (
    approx_percentiles,
    count_below,
    cuts_row,
    discrete_percentiles,
)

RFM_FRACTIONS = [0.2, 0.4, 0.6, 0.8]
HIGH_VIEW_FRACTION = 0.75
LOW_RATE_FRACTION = 0.25


def gold_event_funnel(silver: DataFrame) -> DataFrame:
    """One row: views, carts, purchases and the three event-level conversion rates."""
    counts = silver.agg(
        count_type("view").alias("views"),
        count_type("cart").alias("carts"),
        count_type("purchase").alias("purchases"),
    )
    return counts.select(
        "views",
        "carts",
        "purchases",
        ratio("carts", "views").alias("view_to_cart_rate"),
        ratio("purchases", "carts").alias("cart_to_purchase_rate"),
        ratio("purchases", "views").alias("view_to_purchase_rate"),
    )


def with_previous_day(daily: DataFrame, cols: list[str], date_col: str = "event_date") -> DataFrame:
    """Add ``prev_day_<col>``: the value on the calendar day before, null when that day has no row.

    The window runs over the daily table, one row per date, so its single
    partition is bounded by the calendar, not by the events.
    """
    day = Window.orderBy(F.unix_date(F.col(date_col))).rangeBetween(-1, -1)
    return daily.withColumns({f"prev_day_{c}": F.max(c).over(day) for c in cols})


def gold_daily_sales_trend(silver: DataFrame) -> DataFrame:
    """Per event_date: base measures, conversion, average purchase price and previous-day interest."""
    daily = silver.groupBy("event_date").agg(*base_measures())
    daily = daily.select(
        "event_date",
        "views",
        "carts",
        "purchases",
        "revenue",
        ratio("purchases", "views").alias("view_to_purchase_rate"),
        ratio("purchases", "carts").alias("cart_to_purchase_rate"),
        ratio("revenue", "purchases").alias("average_purchase_price"),
    )
    out = with_previous_day(daily, ["views", "carts"])
    return out.select(
        "event_date",
        "views",
        "carts",
        "purchases",
        "revenue",
        "view_to_purchase_rate",
        "cart_to_purchase_rate",
        "average_purchase_price",
        "prev_day_views",
        "prev_day_carts",
    )


def gold_hourly_behavior(silver: DataFrame) -> DataFrame:
    """Per UTC hour of day (all dates pooled): base measures and view-to-purchase rate."""
    hourly = silver.groupBy(F.hour("event_time").alias("event_hour")).agg(*base_measures())
    return hourly.select(
        "event_hour",
        "views",
        "carts",
        "purchases",
        "revenue",
        ratio("purchases", "views").alias("view_to_purchase_rate"),
    )


def performance(silver: DataFrame, key: str | list[str], share_within: list[str] | None = None) -> DataFrame:
    """Base measures, average purchase price, conversion and revenue share per group.

    ``revenue_share`` divides by the revenue of all groups, or of all groups
    with the same ``share_within`` values.  The grouped table is written once
    (see :func:`materialize`), so the totals come from it rather than from a
    second scan and aggregation of Silver.  The totals table has one row per
    ``share_within`` value (one row without it), so it is broadcast.
    """
    keys = [key] if isinstance(key, str) else list(key)
    share_within = list(share_within or [])
    grouped = materialize(silver.groupBy(*keys).agg(*base_measures()))
    total = grouped.groupBy(*share_within).agg(money_sum("revenue").alias("_total"))
    if share_within:
        joined = grouped.join(F.broadcast(total), share_within)
    else:
        joined = grouped.crossJoin(F.broadcast(total))
    return joined.select(
        *keys,
        "views",
        "carts",
        "purchases",
        "revenue",
        ratio("revenue", "purchases").alias("average_purchase_price"),
        ratio("purchases", "views").alias("view_to_purchase_rate"),
        ratio("revenue", "_total").alias("revenue_share"),
    )


def gold_brand_performance(silver: DataFrame) -> DataFrame:
    """Per cleaned brand (``unknown`` included)."""
    return performance(silver, "brand")


def gold_category_performance(silver: DataFrame, level: str = "category_code") -> DataFrame:
    """Per category; ``level`` may be category_code, category_level_1..3 or category_id."""
    return performance(silver, level)


def high_view_low_purchase(
    perf: DataFrame,
    approx: bool = False,
    view_fraction: float = HIGH_VIEW_FRACTION,
    rate_fraction: float = LOW_RATE_FRACTION,
) -> DataFrame:
    """Add ``high_view_low_purchase`` to a performance table.

    Among groups with views, V is the discrete ``view_fraction`` percentile of
    views and R the ``rate_fraction`` percentile of view_to_purchase_rate; a
    group is flagged when views >= V and its rate <= R.  Groups without views
    are never flagged.
    """
    perf = materialize(perf)
    viewed = perf.where(F.col("views") > 0)
    if approx:
        views_cut = approx_percentiles(viewed, ["views"], [view_fraction])
        rate_cut = approx_percentiles(viewed, ["view_to_purchase_rate"], [rate_fraction])
    else:
        views_cut = discrete_percentiles(viewed, ["views"], [view_fraction])
        rate_cut = discrete_percentiles(viewed, ["view_to_purchase_rate"], [rate_fraction])
    cuts = cuts_row(views_cut.unionByName(rate_cut), ["views", "view_to_purchase_rate"])
    thresholds = cuts.select(
        F.col("views_cuts")[0].alias("_v"), F.col("view_to_purchase_rate_cuts")[0].alias("_r")
    )
    flagged = perf.crossJoin(F.broadcast(thresholds)).withColumn(
        "high_view_low_purchase",
        F.coalesce(
            (F.col("views") > 0)
            & (F.col("views") >= F.col("_v"))
            & (F.col("view_to_purchase_rate") <= F.col("_r")),
            F.lit(False),
        ),
    )
    return flagged.drop("_v", "_r")


def gold_product_performance(silver: DataFrame, approx: bool = False) -> DataFrame:
    """Per product_id, with the high-view, low-purchase flag."""
    return high_view_low_purchase(performance(silver, "product_id"), approx=approx)


def gold_session_summary(silver: DataFrame) -> DataFrame:
    """Per user_session text: start, end, duration in minutes, counts by type, purchase flag, revenue."""
    sessions = silver.groupBy("user_session").agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("event_count"),
        count_type("view").alias("view_count"),
        count_type("cart").alias("cart_count"),
        count_type("purchase").alias("purchase_count"),
        money_sum(F.when(F.col("event_type") == "purchase", F.col("price"))).alias("session_revenue"),
    )
    duration = (F.unix_micros("session_end") - F.unix_micros("session_start")) / F.lit(60_000_000.0)
    return sessions.select(
        "user_session",
        "session_start",
        "session_end",
        duration.alias("session_duration_minutes"),
        "event_count",
        "view_count",
        "cart_count",
        "purchase_count",
        (F.col("purchase_count") > 0).alias("has_purchase"),
        "session_revenue",
    )


def user_first_purchase(silver: DataFrame) -> DataFrame:
    """Per buyer: first purchase date and its cohort week (the Monday of that week)."""
    firsts = (
        silver.where(F.col("event_type") == "purchase")
        .groupBy("user_id")
        .agg(F.min("event_date").alias("first_purchase_date"))
    )
    return firsts.select(
        "user_id",
        "first_purchase_date",
        F.to_date(F.date_trunc("week", "first_purchase_date")).alias("cohort_week"),
    )


def last_event_date(silver: DataFrame) -> DataFrame:
    """One row: the last Silver event_date."""
    return silver.agg(F.max("event_date").alias("last_date"))


def gold_cohort_retention(silver: DataFrame) -> DataFrame:
    """Per cohort week and weeks_after: returning buyers, cohort size and retention rate.

    Each buyer's purchase dates are reduced to a set (bounded by the calendar)
    in one shuffle on user_id, with the set built map-side; age is whole weeks
    since the buyer's own first purchase.
    """
    buyers = (
        silver.where(F.col("event_type") == "purchase")
        .groupBy("user_id")
        .agg(F.min("event_date").alias("first_date"), F.collect_set("event_date").alias("dates"))
        .withColumn("cohort_week", F.to_date(F.date_trunc("week", "first_date")))
    )
    ages = (
        buyers.select(
            "user_id",
            "cohort_week",
            F.explode(
                F.array_distinct(
                    F.transform(
                        "dates",
                        lambda d: F.floor(F.datediff(d, F.col("first_date")) / 7).cast("int"),
                    )
                )
            ).alias("weeks_after"),
        )
        .groupBy("cohort_week", "weeks_after")
        .agg(F.count(F.lit(1)).alias("returning_users"))
    )
    ages = materialize(ages)
    # Every buyer returns at age 0, with the first purchase itself.
    sizes = ages.where("weeks_after = 0").select("cohort_week", F.col("returning_users").alias("cohort_size"))
    grid = sizes.crossJoin(F.broadcast(last_event_date(silver))).select(
        "cohort_week",
        "cohort_size",
        F.explode(
            F.sequence(F.lit(0), F.floor(F.datediff("last_date", "cohort_week") / 7).cast("int"))
        ).alias("weeks_after"),
    )
    out = grid.join(ages, ["cohort_week", "weeks_after"], "left")
    return out.select(
        "cohort_week",
        F.col("weeks_after").cast("int").alias("weeks_after"),
        F.coalesce("returning_users", F.lit(0)).alias("returning_users"),
        "cohort_size",
        ratio(F.coalesce("returning_users", F.lit(0)), "cohort_size").alias("retention_rate"),
    )


def rfm_inputs(silver: DataFrame) -> DataFrame:
    """Per buyer: last purchase date, recency in days, frequency and monetary value."""
    buyers = (
        silver.where(F.col("event_type") == "purchase")
        .groupBy("user_id")
        .agg(
            F.max("event_date").alias("last_purchase_date"),
            F.count(F.lit(1)).alias("frequency"),
            money_sum("price").alias("monetary"),
        )
    )
    analysis = last_event_date(silver).select(F.date_add("last_date", 1).alias("analysis_date"))
    return buyers.crossJoin(F.broadcast(analysis)).select(
        "user_id",
        "last_purchase_date",
        F.datediff("analysis_date", "last_purchase_date").cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )


def rfm_segment(r, f, m):
    """Rule-based segment from 1-5 scores; the first matching rule wins."""
    return (
        F.when((r >= 4) & (f >= 4) & (m >= 4), "Champions")
        .when((r >= 3) & (f >= 4), "Loyal Customers")
        .when((r >= 4) & ((f >= 3) | (m >= 3)), "Potential Loyalists")
        .when((r <= 2) & ((f >= 4) | (m >= 4)), "At Risk")
        .when((r <= 2) & (f <= 2) & (m <= 2), "Lost")
        .when((f <= 2) & (m <= 2), "Low Value")
        .otherwise("Other")
    )


def gold_rfm_segments(silver: DataFrame, approx: bool = False) -> DataFrame:
    """Per buyer: recency, frequency, monetary, quintile scores (higher is better) and segment."""
    measures = ["recency_days", "frequency", "monetary"]
    buyers = materialize(rfm_inputs(silver))
    pick = approx_percentiles if approx else discrete_percentiles
    cuts = cuts_row(pick(buyers, measures, RFM_FRACTIONS), measures)
    scored = buyers.crossJoin(F.broadcast(cuts)).select(
        "user_id",
        "last_purchase_date",
        "recency_days",
        "frequency",
        "monetary",
        (5 - count_below(F.col("recency_days_cuts"), F.col("recency_days"))).cast("int").alias("r_score"),
        (1 + count_below(F.col("frequency_cuts"), F.col("frequency"))).cast("int").alias("f_score"),
        (1 + count_below(F.col("monetary_cuts"), F.col("monetary"))).cast("int").alias("m_score"),
    )
    return scored.withColumn(
        "rfm_segment", rfm_segment(F.col("r_score"), F.col("f_score"), F.col("m_score"))
    )


GOLD_BUILDERS = {
    "gold_event_funnel": gold_event_funnel,
    "gold_daily_sales_trend": gold_daily_sales_trend,
    "gold_hourly_behavior": gold_hourly_behavior,
    "gold_brand_performance": gold_brand_performance,
    "gold_category_performance": gold_category_performance,
    "gold_product_performance": gold_product_performance,
    "gold_session_summary": gold_session_summary,
    "gold_cohort_retention": gold_cohort_retention,
    "gold_rfm_segments": gold_rfm_segments,
}


# DuckDB statements of the Gold tables over the relation ``silver`` (see
# clean.over_silver); the tests compare the Spark plans with them.
_MEASURES_SQL = """
  count_if(event_type = 'view') AS views,
  count_if(event_type = 'cart') AS carts,
  count_if(event_type = 'purchase') AS purchases,
  coalesce(sum(CASE WHEN event_type = 'purchase' THEN price END), 0) AS revenue"""

GOLD_EVENT_FUNNEL_BODY = """
SELECT views, carts, purchases,
  carts / NULLIF(views, 0)::DOUBLE AS view_to_cart_rate,
  purchases / NULLIF(carts, 0)::DOUBLE AS cart_to_purchase_rate,
  purchases / NULLIF(views, 0)::DOUBLE AS view_to_purchase_rate
FROM (SELECT count_if(event_type = 'view') AS views, count_if(event_type = 'cart') AS carts,
             count_if(event_type = 'purchase') AS purchases FROM silver)
"""

GOLD_DAILY_SALES_TREND_BODY = f"""
WITH d AS (SELECT event_date, {_MEASURES_SQL} FROM silver GROUP BY event_date)
SELECT d.event_date, d.views, d.carts, d.purchases, d.revenue,
  d.purchases / NULLIF(d.views, 0)::DOUBLE AS view_to_purchase_rate,
  d.purchases / NULLIF(d.carts, 0)::DOUBLE AS cart_to_purchase_rate,
  d.revenue / NULLIF(d.purchases, 0) AS average_purchase_price,
  p.views AS prev_day_views, p.carts AS prev_day_carts
FROM d LEFT JOIN d p ON p.event_date = d.event_date - INTERVAL 1 DAY
"""

GOLD_HOURLY_BEHAVIOR_BODY = f"""
SELECT event_hour, views, carts, purchases, revenue,
  purchases / NULLIF(views, 0)::DOUBLE AS view_to_purchase_rate
FROM (SELECT hour(event_time) AS event_hour, {_MEASURES_SQL} FROM silver GROUP BY 1)
"""


def performance_sql(key: str) -> str:
    """DuckDB statement of :func:`performance` per ``key``."""
    return f"""
WITH g AS (SELECT {key}, {_MEASURES_SQL} FROM silver GROUP BY {key})
SELECT {key}, views, carts, purchases, revenue,
  revenue / NULLIF(purchases, 0) AS average_purchase_price,
  purchases / NULLIF(views, 0)::DOUBLE AS view_to_purchase_rate,
  revenue / NULLIF((SELECT sum(revenue) FROM g), 0) AS revenue_share
FROM g
"""


def discrete_percentile_sql(table: str, col: str, fraction: float) -> str:
    """Smallest value of ``col`` whose cumulative share of rows of ``table`` reaches ``fraction``."""
    return f"""(SELECT min(v) FROM (
      SELECT {col} AS v,
             count(*) OVER (ORDER BY {col} RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c,
             count(*) OVER () AS n
      FROM {table} WHERE {col} IS NOT NULL) WHERE c * 1000000 >= {round(fraction * 1000000)} * n)"""


GOLD_BRAND_PERFORMANCE_BODY = performance_sql("brand")
GOLD_CATEGORY_PERFORMANCE_BODY = performance_sql("category_code")
GOLD_PRODUCT_PERFORMANCE_BODY = f"""
WITH p AS ({performance_sql("product_id")}),
viewed AS (SELECT * FROM p WHERE views > 0)
SELECT p.*, coalesce(views > 0
  AND views >= {discrete_percentile_sql("viewed", "views", 0.75)}
  AND view_to_purchase_rate <= {discrete_percentile_sql("viewed", "view_to_purchase_rate", 0.25)}, false)
  AS high_view_low_purchase
FROM p
"""

GOLD_SESSION_SUMMARY_BODY = """
SELECT user_session, min(event_time) AS session_start, max(event_time) AS session_end,
  (epoch(max(event_time)) - epoch(min(event_time))) / 60.0 AS session_duration_minutes,
  count(*) AS event_count,
  count_if(event_type = 'view') AS view_count,
  count_if(event_type = 'cart') AS cart_count,
  count_if(event_type = 'purchase') AS purchase_count,
  count_if(event_type = 'purchase') > 0 AS has_purchase,
  coalesce(sum(CASE WHEN event_type = 'purchase' THEN price END), 0) AS session_revenue
FROM silver GROUP BY user_session
"""

USER_FIRST_PURCHASE_BODY = """
SELECT user_id, min(event_date) AS first_purchase_date,
  CAST(date_trunc('week', min(event_date)) AS DATE) AS cohort_week
FROM silver WHERE event_type = 'purchase' GROUP BY user_id
"""

GOLD_COHORT_RETENTION_BODY = f"""
WITH f AS ({USER_FIRST_PURCHASE_BODY}),
ages AS (
  SELECT f.cohort_week, CAST(floor(datediff('day', f.first_purchase_date, s.event_date) / 7) AS INT) AS weeks_after,
         s.user_id
  FROM silver s JOIN f USING (user_id) WHERE s.event_type = 'purchase'),
ret AS (SELECT cohort_week, weeks_after, count(DISTINCT user_id) AS returning_users FROM ages GROUP BY 1, 2),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM f GROUP BY 1),
grid AS (
  SELECT cohort_week, cohort_size, CAST(w AS INT) AS weeks_after
  FROM sizes, range(0, 1000) t(w)
  WHERE cohort_week + INTERVAL (7 * w) DAY <= (SELECT max(event_date) FROM silver))
SELECT g.cohort_week, g.weeks_after, coalesce(r.returning_users, 0) AS returning_users, g.cohort_size,
  coalesce(r.returning_users, 0) / g.cohort_size::DOUBLE AS retention_rate
FROM grid g LEFT JOIN ret r USING (cohort_week, weeks_after)
"""

RFM_INPUTS_BODY = """
SELECT user_id, max(event_date) AS last_purchase_date,
  CAST(datediff('day', max(event_date), (SELECT max(event_date) FROM silver) + INTERVAL 1 DAY) AS INT) AS recency_days,
  count(*) AS frequency, sum(price) AS monetary
FROM silver WHERE event_type = 'purchase' GROUP BY user_id
"""


def _score_sql(col: str, table: str = "b") -> str:
    cuts = [discrete_percentile_sql(table, col, f) for f in RFM_FRACTIONS]
    return " + ".join(f"CASE WHEN {c} < {col} THEN 1 ELSE 0 END" for c in cuts)


GOLD_RFM_SEGMENTS_BODY = f"""
WITH b AS ({RFM_INPUTS_BODY}),
s AS (
  SELECT b.*,
    CAST(5 - ({_score_sql("recency_days")}) AS INT) AS r_score,
    CAST(1 + ({_score_sql("frequency")}) AS INT) AS f_score,
    CAST(1 + ({_score_sql("monetary")}) AS INT) AS m_score
  FROM b)
SELECT *, CASE
  WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
  WHEN r_score >= 3 AND f_score >= 4 THEN 'Loyal Customers'
  WHEN r_score >= 4 AND (f_score >= 3 OR m_score >= 3) THEN 'Potential Loyalists'
  WHEN r_score <= 2 AND (f_score >= 4 OR m_score >= 4) THEN 'At Risk'
  WHEN r_score <= 2 AND f_score <= 2 AND m_score <= 2 THEN 'Lost'
  WHEN f_score <= 2 AND m_score <= 2 THEN 'Low Value'
  ELSE 'Other' END AS rfm_segment
FROM s
"""

GOLD_EVENT_FUNNEL_SQL = over_silver(GOLD_EVENT_FUNNEL_BODY)
GOLD_DAILY_SALES_TREND_SQL = over_silver(GOLD_DAILY_SALES_TREND_BODY)
GOLD_HOURLY_BEHAVIOR_SQL = over_silver(GOLD_HOURLY_BEHAVIOR_BODY)
GOLD_BRAND_PERFORMANCE_SQL = over_silver(GOLD_BRAND_PERFORMANCE_BODY)
GOLD_CATEGORY_PERFORMANCE_SQL = over_silver(GOLD_CATEGORY_PERFORMANCE_BODY)
GOLD_PRODUCT_PERFORMANCE_SQL = over_silver(GOLD_PRODUCT_PERFORMANCE_BODY)
GOLD_SESSION_SUMMARY_SQL = over_silver(GOLD_SESSION_SUMMARY_BODY)
USER_FIRST_PURCHASE_SQL = over_silver(USER_FIRST_PURCHASE_BODY)
GOLD_COHORT_RETENTION_SQL = over_silver(GOLD_COHORT_RETENTION_BODY)
GOLD_RFM_SEGMENTS_SQL = over_silver(GOLD_RFM_SEGMENTS_BODY)
