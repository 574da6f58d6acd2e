"""Telling automated accounts from shoppers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions import count_type, ratio
from shoplake.operators.clean import over_silver

# More events than this in an account's average active minute mark it as automated.
AUTOMATED_RATE = 6


def crawler_adjusted_funnel(silver: DataFrame, rate: float = AUTOMATED_RATE) -> DataFrame:
    """The funnel of all accounts, of the automated ones and of the others, with each group's share of views.

    An account's rate is its events per distinct clock minute with any.  Events are counted
    per account and minute first, so the busiest crawler reaches its task as one row per
    minute.
    """
    counts = ["views", "carts", "purchases"]
    minutes = silver.groupBy("user_id", F.date_trunc("minute", "event_time").alias("minute")).agg(
        F.count(F.lit(1)).alias("events"),
        count_type("view").alias("views"),
        count_type("cart").alias("carts"),
        count_type("purchase").alias("purchases"),
    )
    accounts = minutes.groupBy("user_id").agg(
        (F.sum("events") > rate * F.count(F.lit(1))).alias("automated"), *[F.sum(c).alias(c) for c in counts]
    )
    groups = {"all": F.lit(True), "automated": F.col("automated"), "not_automated": ~F.col("automated")}
    # One row whatever the input, so a group without accounts is reported too.
    one = accounts.agg(
        *[
            F.struct(
                F.lit(name).alias("population"),
                F.count_if(member).alias("accounts"),
                *[F.coalesce(F.sum(F.when(member, F.col(c))), F.lit(0)).alias(c) for c in counts],
            ).alias(name)
            for name, member in groups.items()
        ]
    )
    rows = one.select(F.col("all.views").alias("_views"), F.inline(F.array(*groups)))
    return rows.select(
        "population",
        "accounts",
        *counts,
        ratio("carts", "views").alias("view_to_cart_rate"),
        ratio("purchases", "carts").alias("cart_to_purchase_rate"),
        ratio("purchases", "views").alias("view_to_purchase_rate"),
        ratio("views", "_views").alias("view_share"),
    )


# DuckDB statement over the relation ``silver`` (see clean.over_silver).
CRAWLER_ADJUSTED_FUNNEL_SQL = over_silver(
    """
WITH a AS (
  SELECT user_id, count(*) > 6 * count(DISTINCT date_trunc('minute', event_time)) AS automated,
    count_if(event_type = 'view') AS v, count_if(event_type = 'cart') AS c, count_if(event_type = 'purchase') AS p
  FROM silver GROUP BY 1
), g AS (
  SELECT population, count(user_id) AS accounts, coalesce(sum(v), 0)::BIGINT AS views,
    coalesce(sum(c), 0)::BIGINT AS carts, coalesce(sum(p), 0)::BIGINT AS purchases
  FROM (VALUES ('all', NULL), ('automated', true), ('not_automated', false)) t(population, flag)
  LEFT JOIN a ON flag IS NULL OR flag = automated GROUP BY 1
)
SELECT population, accounts, views, carts, purchases,
  carts / NULLIF(views, 0)::DOUBLE AS view_to_cart_rate,
  purchases / NULLIF(carts, 0)::DOUBLE AS cart_to_purchase_rate,
  purchases / NULLIF(views, 0)::DOUBLE AS view_to_purchase_rate,
  views / NULLIF(max(views) OVER (), 0)::DOUBLE AS view_share
FROM g
"""
)
