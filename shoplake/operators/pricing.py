"""What products cost over time, and how their sales follow their own price."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import base_measures, count_type, money_sum, ratio
from shoplake.operators.clean import over_silver

# Mean prices that differ by less than this share are the same price, rounded differently.
SAME_PRICE = 1e-9


def price_history_intervals(silver: DataFrame) -> DataFrame:
    """One row per product and unbroken stretch of one price, with what happened while it held.

    The price at an instant is the lowest one of the product's rows then.  A stretch lasts
    until the next one begins; the last has no ``valid_to``.  Rows are first reduced to one
    per product and second, so the windows of even the most popular product are bounded by
    the calendar, and stretches come from running counts over them.
    """
    in_order = Window.partitionBy("product_id").orderBy("event_time")
    instants = silver.groupBy("product_id", "event_time").agg(F.min("price").alias("price"), *base_measures())
    changed = ~F.lag("price").over(in_order).eqNullSafe(F.col("price"))
    stretches = (
        instants.withColumn("changed", changed)
        .withColumn("stretch", F.count_if("changed").over(in_order))
        .groupBy("product_id", "stretch")
        .agg(
            F.min("event_time").alias("valid_from"),
            F.min("price").alias("price"),
            *(F.sum(c).alias(c) for c in ("views", "carts", "purchases")),
            money_sum("revenue").alias("revenue"),
        )
    )
    following = F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("stretch"))
    return stretches.select("product_id", "valid_from", following.alias("valid_to"), "price", "views", "carts", "purchases", "revenue")


def price_response(silver: DataFrame) -> DataFrame:
    """Per top-level category: how a product's daily sales move with the logarithm of its own price.

    Least squares with an intercept for each product.  Every product contributes its centred
    squares and cross products, which Spark merges from partial aggregates without losing
    digits; a category's slope is the ratio of their sums.  Products whose price never
    changes contribute nothing to it.
    """
    days = silver.groupBy("category_level_1", "product_id", "event_date").agg(
        (money_sum("price") / F.count(F.lit(1))).alias("price"), count_type("purchase").alias("sales")
    )
    x, y, n = F.log("price"), F.col("sales").cast("double"), F.count(F.lit(1))
    varies = F.max("price") > F.min("price") * (1 + SAME_PRICE)
    products = days.groupBy("category_level_1", "product_id").agg(
        n.alias("days"),
        F.sum("sales").alias("sales"),
        F.when(varies, F.covar_pop(x, y) * n).alias("xy"),
        F.when(varies, F.var_pop(x) * n).alias("xx"),
    )
    categories = products.groupBy("category_level_1").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("days").alias("product_days"),
        F.sum("sales").alias("sales"),
        ratio(F.sum("xy"), F.sum("xx")).alias("sales_slope"),
    )
    mean_sales = F.col("sales") / F.col("product_days")
    return categories.select(
        "category_level_1", "products", "product_days", "sales_slope", ratio(F.col("sales_slope"), mean_sales).alias("price_elasticity")
    )


PRICE_HISTORY_INTERVALS_SQL = over_silver(
    """
WITH i AS (SELECT product_id, event_time, min(price) AS price, count_if(event_type = 'view') AS views,
             count_if(event_type = 'cart') AS carts, count_if(event_type = 'purchase') AS purchases,
             coalesce(sum(price) FILTER (event_type = 'purchase'), 0) AS revenue FROM silver GROUP BY ALL),
c AS (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY event_time) IS DISTINCT FROM price AS changed FROM i),
s AS (SELECT *, count_if(changed) OVER (PARTITION BY product_id ORDER BY event_time) AS stretch FROM c)
SELECT product_id, min(event_time) AS valid_from,
  lead(min(event_time)) OVER (PARTITION BY product_id ORDER BY stretch) AS valid_to, min(price) AS price,
  sum(views)::BIGINT AS views, sum(carts)::BIGINT AS carts, sum(purchases)::BIGINT AS purchases, sum(revenue) AS revenue
FROM s GROUP BY product_id, stretch
"""
)

PRICE_RESPONSE_SQL = over_silver(
    """
WITH d AS (SELECT category_level_1, product_id, event_date, avg(price) AS price, count_if(event_type = 'purchase') AS sales
           FROM silver GROUP BY ALL),
m AS (SELECT *, ln(price) - avg(ln(price)) OVER p AS x, sales - avg(sales) OVER p AS y,
        max(price) OVER p > min(price) OVER p * (1 + 1e-9) AS varies
      FROM d WINDOW p AS (PARTITION BY category_level_1, product_id)),
c AS (SELECT category_level_1, count(DISTINCT product_id) AS products, count(*) AS product_days,
        sum(x * y) FILTER (varies) / NULLIF(sum(x * x) FILTER (varies), 0) AS sales_slope, avg(sales) AS mean_sales FROM m GROUP BY 1)
SELECT category_level_1, products, product_days, sales_slope, sales_slope / NULLIF(mean_sales, 0) AS price_elasticity FROM c
"""
)
