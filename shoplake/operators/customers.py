"""Buyer analyses: cohorts, retention curve, top customers and RFM segment summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import money_sum, ratio
from shoplake.operators.clean import over_silver
from shoplake.operators.gold import GOLD_COHORT_RETENTION_BODY, GOLD_RFM_SEGMENTS_BODY

RETENTION_SEGMENTS = ["Champions", "Loyal Customers", "Potential Loyalists"]
REACTIVATION_SEGMENTS = ["At Risk", "Lost"]


def cohort_ranking(cohorts: DataFrame) -> DataFrame:
    """Rank cohorts by retention within each age; ties share a rank and the next one skips.

    The window is partitioned by age, one row per cohort in each partition.
    """
    w = Window.partitionBy("weeks_after").orderBy(F.col("retention_rate").desc())
    return cohorts.select(
        "weeks_after",
        "cohort_week",
        "retention_rate",
        F.rank().over(w).cast("int").alias("retention_rank"),
    )


def retention_curve(cohorts: DataFrame) -> DataFrame:
    """Size-weighted retention pooled over cohorts per age, with the change from the previous age."""
    pooled = cohorts.groupBy("weeks_after").agg(
        F.count(F.lit(1)).alias("cohorts"),
        F.sum("cohort_size").alias("cohort_users"),
        F.sum("returning_users").alias("returning_users"),
    )
    pooled = pooled.withColumn("weighted_retention", ratio("returning_users", "cohort_users"))
    # One row per age: the previous-age lookup is a small window over the curve itself.
    prev = Window.orderBy("weeks_after").rangeBetween(-1, -1)
    return pooled.select(
        F.col("weeks_after").cast("int"),
        "cohorts",
        "cohort_users",
        "returning_users",
        "weighted_retention",
        (F.col("weighted_retention") - F.max("weighted_retention").over(prev)).alias(
            "change_from_previous_week"
        ),
    )


def top_customers(rfm: DataFrame, k: int = 10) -> DataFrame:
    """Most recent, most frequent and highest-spending buyers, ``k`` each, ties by user_id."""
    specs = [
        ("recency", F.col("recency_days"), True),
        ("frequency", F.col("frequency"), False),
        ("monetary", F.col("monetary"), False),
    ]
    long = rfm.select(
        "user_id",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("measure"), value.cast("double").alias("value"),
                             F.lit(asc).alias("asc"))
                    for name, value, asc in specs
                ]
            )
        ).alias("m"),
    ).select("user_id", "m.measure", "m.value", "m.asc")
    order_value = F.when(F.col("asc"), F.col("value")).otherwise(-F.col("value"))
    w = Window.partitionBy("measure").orderBy(order_value.asc(), F.col("user_id").asc())
    ranked = long.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("measure", F.col("rank").cast("int"), "user_id", "value")


def revenue_per_purchasing_user(silver: DataFrame) -> DataFrame:
    """Total revenue, distinct buyers and revenue per buyer."""
    purchases = silver.where(F.col("event_type") == "purchase")
    totals = purchases.agg(
        money_sum("price").alias("revenue"),
        F.count_distinct("user_id").alias("purchasing_users"),
    )
    return totals.select(
        "revenue",
        "purchasing_users",
        ratio("revenue", "purchasing_users").alias("revenue_per_purchasing_user"),
    )


def campaign(segment) -> F.Column:
    """The campaign a segment calls for."""
    return (
        F.when(segment.isin(RETENTION_SEGMENTS), "retention")
        .when(segment.isin(REACTIVATION_SEGMENTS), "reactivation")
        .otherwise("none")
    )


def rfm_segment_summary(rfm: DataFrame) -> DataFrame:
    """Per segment: users, revenue, revenue share, revenue per user, revenue rank and campaign."""
    per_segment = rfm.groupBy("rfm_segment").agg(
        F.count(F.lit(1)).alias("users"),
        money_sum("monetary").alias("revenue"),
    )
    # At most seven segments: the whole-table window and rank are tiny.
    whole = Window.partitionBy()
    return per_segment.select(
        "rfm_segment",
        "users",
        "revenue",
        ratio("revenue", F.sum("revenue").over(whole)).alias("revenue_share"),
        ratio("revenue", "users").alias("revenue_per_user"),
        F.rank().over(Window.orderBy(F.col("revenue").desc())).cast("int").alias("revenue_rank"),
        campaign(F.col("rfm_segment")).alias("campaign"),
    )


# Share of a cohort's intervals that each percentile must reach, as a whole-number fraction.
INTERVAL_PERCENTILES = {"p25_days": (1, 4), "median_days": (1, 2), "p75_days": (3, 4), "p90_days": (9, 10)}


def repeat_purchase_interval(silver: DataFrame) -> DataFrame:
    """Per first-purchase cohort: buyers, repeat buyers, and days between consecutive purchase dates.

    Each buyer becomes a set of dates and each cohort a count per interval length, both
    bounded by the calendar, so the percentiles are exact running counts.
    """
    dates = F.array_sort(F.collect_set("event_date")).alias("dates")
    buyers = silver.where(F.col("event_type") == "purchase").groupBy("user_id").agg(dates)
    intervals = F.size("dates") - 1
    gaps = F.zip_with(
        F.slice("dates", F.lit(2), intervals), F.slice("dates", F.lit(1), intervals), lambda later, date: F.datediff(later, date)
    )
    # A buyer of one date keeps a row without interval.
    rows = buyers.select(
        F.to_date(F.date_trunc("week", F.get("dates", F.lit(0)))).alias("cohort_week"),
        F.posexplode_outer(gaps).alias("position", "days"),
    )
    lengths = rows.groupBy("cohort_week", "days").agg(
        F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("buyers"),
        F.count_if(F.col("position") == 0).alias("repeat_buyers"),
        F.count("days").alias("n"),
    )
    cohort = Window.partitionBy("cohort_week")
    running = cohort.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = lengths.withColumns({"cum": F.sum("n").over(running), "total": F.sum("n").over(cohort)})
    return counted.groupBy("cohort_week").agg(
        F.sum("buyers").alias("buyers"),
        F.sum("repeat_buyers").alias("repeat_buyers"),
        F.sum("n").alias("intervals"),
        ratio(F.sum(F.col("days") * F.col("n")), F.sum("n")).alias("mean_days"),
        *[
            F.min(F.when(F.col("cum") * whole >= F.col("total") * part, F.col("days"))).alias(name)
            for name, (part, whole) in INTERVAL_PERCENTILES.items()
        ],
    )


# DuckDB statements over the relation ``silver`` (see clean.over_silver).
COHORT_RANKING_SQL = over_silver(
    f"""
WITH c AS ({GOLD_COHORT_RETENTION_BODY})
SELECT weeks_after, cohort_week, retention_rate,
  CAST(rank() OVER (PARTITION BY weeks_after ORDER BY retention_rate DESC) AS INT) AS retention_rank
FROM c
"""
)

RETENTION_CURVE_SQL = over_silver(
    f"""
WITH c AS ({GOLD_COHORT_RETENTION_BODY}),
p AS (SELECT weeks_after, count(*) AS cohorts, sum(cohort_size)::BIGINT AS cohort_users,
             sum(returning_users)::BIGINT AS returning_users,
             sum(returning_users) / NULLIF(sum(cohort_size), 0)::DOUBLE AS weighted_retention
      FROM c GROUP BY weeks_after)
SELECT p.*, p.weighted_retention - q.weighted_retention AS change_from_previous_week
FROM p LEFT JOIN p q ON q.weeks_after = p.weeks_after - 1
"""
)

TOP_CUSTOMERS_SQL = over_silver(
    f"""
WITH r AS ({GOLD_RFM_SEGMENTS_BODY})
SELECT * FROM (
  SELECT 'recency' AS measure, CAST(row_number() OVER (ORDER BY recency_days ASC, user_id) AS INT) AS rank,
         user_id, CAST(recency_days AS DOUBLE) AS value FROM r
  UNION ALL
  SELECT 'frequency', CAST(row_number() OVER (ORDER BY frequency DESC, user_id) AS INT), user_id,
         CAST(frequency AS DOUBLE) FROM r
  UNION ALL
  SELECT 'monetary', CAST(row_number() OVER (ORDER BY monetary DESC, user_id) AS INT), user_id,
         CAST(monetary AS DOUBLE) FROM r)
WHERE rank <= 10
"""
)

RFM_SEGMENT_SUMMARY_SQL = over_silver(
    f"""
WITH r AS ({GOLD_RFM_SEGMENTS_BODY}),
s AS (SELECT rfm_segment, count(*) AS users, sum(monetary) AS revenue FROM r GROUP BY rfm_segment)
SELECT rfm_segment, users, revenue, revenue / NULLIF(sum(revenue) OVER (), 0) AS revenue_share,
  revenue / NULLIF(users, 0) AS revenue_per_user,
  CAST(rank() OVER (ORDER BY revenue DESC) AS INT) AS revenue_rank,
  CASE WHEN rfm_segment IN ('Champions', 'Loyal Customers', 'Potential Loyalists') THEN 'retention'
       WHEN rfm_segment IN ('At Risk', 'Lost') THEN 'reactivation' ELSE 'none' END AS campaign
FROM s
"""
)

REVENUE_PER_PURCHASING_USER_SQL = over_silver(
    """
SELECT coalesce(sum(price), 0) AS revenue, count(DISTINCT user_id) AS purchasing_users,
  coalesce(sum(price), 0) / NULLIF(count(DISTINCT user_id), 0) AS revenue_per_purchasing_user
FROM silver WHERE event_type = 'purchase'
"""
)

REPEAT_PURCHASE_INTERVAL_SQL = over_silver(
    """
WITH d AS (SELECT DISTINCT user_id, event_date FROM silver WHERE event_type = 'purchase'),
g AS (SELECT user_id, min(event_date) OVER w AS first_date,
        CAST(event_date - lag(event_date) OVER (PARTITION BY user_id ORDER BY event_date) AS INT) AS days
      FROM d WINDOW w AS (PARTITION BY user_id))
SELECT CAST(date_trunc('week', first_date) AS DATE) AS cohort_week, count(DISTINCT user_id) AS buyers,
  count(DISTINCT user_id) FILTER (days IS NOT NULL) AS repeat_buyers, count(days) AS intervals,
  avg(days) AS mean_days, quantile_disc(days, 0.25) AS p25_days, quantile_disc(days, 0.5) AS median_days,
  quantile_disc(days, 0.75) AS p75_days, quantile_disc(days, 0.9) AS p90_days
FROM g GROUP BY 1
"""
)
