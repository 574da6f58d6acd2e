"""Brand, category and product analyses built on the performance Gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import count_type, ratio
from shoplake.functions.measures import money_sum, revenue_sum
from shoplake.operators.clean import over_silver
from shoplake.operators.gold import (
    discrete_percentile_sql,
    high_view_low_purchase,
    performance,
    performance_sql,
)

MEASURES = ["views", "carts", "purchases", "revenue"]


def brand_high_view_low_purchase(brands: DataFrame, approx: bool = False) -> DataFrame:
    """Per brand: views, view_to_purchase_rate and the high-view, low-purchase flag."""
    flagged = high_view_low_purchase(brands, approx=approx)
    return flagged.select("brand", "views", "view_to_purchase_rate", "high_view_low_purchase")


def top_performers(tables: dict[str, DataFrame], k: int = 10) -> DataFrame:
    """The first ``k`` groups of each dimension by each base measure, descending.

    ``tables`` maps a dimension name (its key column) to its performance table.
    Ties go by the key ascending (numerically for numbers).  ``row_number() <= k``
    lets Spark keep only k rows per task and measure before the shuffle.
    """
    parts = []
    for dim, table in tables.items():
        long = table.select(
            F.lit(dim).alias("dimension"),
            F.col(dim).alias("_key"),
            *[F.col(m).cast("double").alias(m) for m in MEASURES],
        ).unpivot(["dimension", "_key"], MEASURES, "measure", "value")
        w = Window.partitionBy("dimension", "measure").orderBy(
            F.col("value").desc(), F.col("_key").asc_nulls_last()
        )
        ranked = long.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
        parts.append(
            ranked.select(
                "dimension",
                "measure",
                F.col("rank").cast("int"),
                F.col("_key").cast("string").alias("group_value"),
                "value",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def brand_price_volume(brands: DataFrame) -> DataFrame:
    """Whether a selling brand's revenue comes more from price or from volume, against the market."""
    selling = brands.where(F.col("purchases") > 0)
    market = selling.agg(
        ratio(F.sum("revenue"), F.sum("purchases")).alias("_market_price"),
        F.avg("purchases").alias("_mean_purchases"),
    )
    joined = selling.crossJoin(F.broadcast(market))
    price_index = ratio("average_purchase_price", "_market_price")
    volume_index = ratio("purchases", "_mean_purchases")
    out = joined.select(
        "brand",
        "revenue",
        "purchases",
        "average_purchase_price",
        price_index.alias("price_index"),
        volume_index.alias("volume_index"),
    )
    return out.select(
        "*",
        (F.col("price_index") > 1).alias("is_premium"),
        F.when(F.col("price_index") > F.col("volume_index"), "price")
        .when(F.col("price_index") < F.col("volume_index"), "volume")
        .otherwise("even")
        .alias("revenue_driver"),
    )


def clean_pick(col: str) -> F.Column:
    """A hand-typed brand name with surrounding spaces and tabs removed, lower-cased."""
    return F.lower(F.regexp_replace(F.col(col), r"^[ \t]+|[ \t]+$", ""))


def brand_comparison(brands: DataFrame, picks: DataFrame, name_col: str = "brand_name") -> DataFrame:
    """Revenue, purchases and average purchase price of the brands an analyst named.

    Each distinct cleaned name appears once; a name matching no brand gets
    zero purchases and revenue.
    """
    names = picks.select(clean_pick(name_col).alias("brand")).distinct()
    joined = names.join(brands.select("brand", "purchases", "revenue", "average_purchase_price"), "brand", "left")
    return joined.select(
        "brand",
        F.coalesce("purchases", F.lit(0)).cast("bigint").alias("purchases"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        "average_purchase_price",
    )


def cart_dropoff(silver: DataFrame, dims=("brand", "category_code")) -> DataFrame:
    """Per dimension and group: users who carted, users who never purchased there, and their share.

    The first aggregate reduces events to one row per (group, user), with
    partial aggregation absorbing heavy users and the ``unknown`` groups.
    """
    carts_or_buys = silver.where(F.col("event_type").isin("cart", "purchase"))
    stacked = carts_or_buys.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("group_value"))
                    for d in dims
                ]
            )
        ).alias("g"),
        "user_id",
        "event_type",
    ).select("g.dimension", "g.group_value", "user_id", "event_type")
    per_user = stacked.groupBy("dimension", "group_value", "user_id").agg(
        (count_type("cart") > 0).alias("carted"),
        (count_type("purchase") > 0).alias("bought"),
    )
    out = (
        per_user.where("carted")
        .groupBy("dimension", "group_value")
        .agg(
            F.count(F.lit(1)).alias("carting_users"),
            F.count_if(~F.col("bought")).alias("dropped_users"),
        )
    )
    return out.select(
        "dimension",
        "group_value",
        "carting_users",
        "dropped_users",
        ratio("dropped_users", "carting_users").alias("dropoff_share"),
    )


def category_level_performance(silver: DataFrame, levels=(1, 2, 3)) -> DataFrame:
    """Category performance at each category level in one aggregate over all levels.

    Null (absent level) and '' (empty level) are separate groups; shares at
    each level sum to 1.
    """
    stacked = silver.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("level"), F.col(f"category_level_{i}").alias("category"))
                    for i in levels
                ]
            )
        ).alias("g"),
        "event_type",
        "price",
    ).select("g.level", "g.category", "event_type", "price")
    perf = performance(stacked, ["level", "category"], share_within=["level"])
    return perf.select(
        F.col("level").cast("int"),
        "category",
        "views",
        "carts",
        "purchases",
        "revenue",
        "average_purchase_price",
        "view_to_purchase_rate",
        "revenue_share",
    )


def brand_drilldown(silver: DataFrame, levels=(1, 2, 3)) -> DataFrame:
    """Per brand and category at each category level: the brand's measures there
    and its share of that category's revenue.

    Categories at a level are the ``category_level_<n>`` values, as in
    :func:`category_level_performance`; null (absent level) and '' (empty
    level) are separate categories.  The stacked rows are partially
    aggregated before the only shuffle of Silver rows, so no brand or
    category gathers its events in one task.  The category totals are a
    window over that (brand, level, category) aggregate, so Silver is read
    once; a window group holds at most one row per brand.  Revenue is summed
    exactly and shares are null where a category has no revenue.
    """
    stacked = silver.select(
        "brand",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("level"), F.col(f"category_level_{i}").alias("category"))
                    for i in levels
                ]
            )
        ).alias("g"),
        "event_type",
        "price",
    ).select("brand", "g.level", "g.category", "event_type", "price")
    grouped = stacked.groupBy("brand", "level", "category").agg(
        count_type("view").alias("views"),
        count_type("cart").alias("carts"),
        count_type("purchase").alias("purchases"),
        revenue_sum().alias("_revenue"),
    )
    category = Window.partitionBy("level", "category")
    totals = grouped.withColumn("_category_revenue", money_sum("_revenue", category))
    return totals.select(
        "brand",
        F.col("level").cast("int").alias("level"),
        "category",
        "views",
        "carts",
        "purchases",
        F.col("_revenue").alias("revenue"),
        F.col("_category_revenue").alias("category_revenue"),
        ratio("_revenue", "_category_revenue").alias("category_revenue_share"),
    )


# DuckDB statements over the relation ``silver`` (see clean.over_silver).
BRAND_HIGH_VIEW_LOW_PURCHASE_SQL = over_silver(
    f"""
WITH p AS ({performance_sql("brand")}),
viewed AS (SELECT * FROM p WHERE views > 0)
SELECT brand, views, view_to_purchase_rate, coalesce(views > 0
  AND views >= {discrete_percentile_sql("viewed", "views", 0.75)}
  AND view_to_purchase_rate <= {discrete_percentile_sql("viewed", "view_to_purchase_rate", 0.25)}, false)
  AS high_view_low_purchase
FROM p
"""
)


def _top_sql(dim: str, key_expr: str) -> str:
    parts = []
    for m in MEASURES:
        parts.append(
            f"""SELECT '{dim}' AS dimension, '{m}' AS measure,
  CAST(row_number() OVER (ORDER BY {m} DESC, {dim} ASC) AS INT) AS rank,
  CAST({key_expr} AS VARCHAR) AS group_value, CAST({m} AS DOUBLE) AS value FROM {dim}_perf
QUALIFY rank <= 10"""
        )
    return "\nUNION ALL\n".join(parts)


TOP_PERFORMERS_SQL = over_silver(
    f"""
WITH brand_perf AS ({performance_sql("brand")}),
category_code_perf AS ({performance_sql("category_code")}),
product_id_perf AS ({performance_sql("product_id")})
{_top_sql("brand", "brand")}
UNION ALL
{_top_sql("category_code", "category_code")}
UNION ALL
{_top_sql("product_id", "product_id")}
"""
)

BRAND_PRICE_VOLUME_SQL = over_silver(
    f"""
WITH p AS ({performance_sql("brand")}),
s AS (SELECT * FROM p WHERE purchases > 0),
m AS (SELECT sum(revenue) / NULLIF(sum(purchases), 0) AS mp, avg(purchases) AS mq FROM s),
x AS (SELECT brand, revenue, purchases, average_purchase_price,
             average_purchase_price / NULLIF(mp, 0) AS price_index,
             purchases / NULLIF(mq, 0) AS volume_index FROM s, m)
SELECT *, price_index > 1 AS is_premium,
  CASE WHEN price_index > volume_index THEN 'price' WHEN price_index < volume_index THEN 'volume'
       ELSE 'even' END AS revenue_driver
FROM x
"""
)

BRAND_COMPARISON_SQL = over_silver(
    f"""
WITH p AS ({performance_sql("brand")}),
names AS (SELECT DISTINCT lower(trim(brand_name, ' ' || chr(9))) AS brand FROM brand_picks)
SELECT n.brand, coalesce(p.purchases, 0) AS purchases, coalesce(p.revenue, 0) AS revenue,
       p.average_purchase_price
FROM names n LEFT JOIN p USING (brand)
"""
)


def _dropoff_sql(dim: str) -> str:
    return f"""SELECT '{dim}' AS dimension, CAST({dim} AS VARCHAR) AS group_value,
  count(*) AS carting_users, count_if(NOT bought) AS dropped_users,
  count_if(NOT bought) / count(*)::DOUBLE AS dropoff_share
FROM (SELECT {dim}, user_id, bool_or(event_type = 'cart') AS carted, bool_or(event_type = 'purchase') AS bought
      FROM silver GROUP BY {dim}, user_id)
WHERE carted GROUP BY {dim}"""


CART_DROPOFF_SQL = over_silver(_dropoff_sql("brand") + "\nUNION ALL\n" + _dropoff_sql("category_code"))

CATEGORY_LEVEL_PERFORMANCE_SQL = over_silver(
    "\nUNION ALL\n".join(
        f"""SELECT {i} AS level, category, views, carts, purchases, revenue, average_purchase_price,
  view_to_purchase_rate, revenue_share
FROM ({performance_sql(f"category_level_{i}").replace(f"SELECT category_level_{i}, views", f"SELECT category_level_{i} AS category, views")})"""
        for i in (1, 2, 3)
    )
)

BRAND_DRILLDOWN_SQL = over_silver(
    """
WITH stacked AS (
  SELECT brand, 1 AS level, category_level_1 AS category, event_type, price FROM silver
  UNION ALL SELECT brand, 2, category_level_2, event_type, price FROM silver
  UNION ALL SELECT brand, 3, category_level_3, event_type, price FROM silver
), g AS (
  SELECT brand, level, category,
    count_if(event_type = 'view') AS views,
    count_if(event_type = 'cart') AS carts,
    count_if(event_type = 'purchase') AS purchases,
    coalesce(sum(CASE WHEN event_type = 'purchase' THEN CAST(price AS DECIMAL(28, 6)) END), 0) AS revenue
  FROM stacked GROUP BY brand, level, category
)
SELECT brand, level, category, views, carts, purchases,
  CAST(revenue AS DOUBLE) AS revenue,
  CAST(sum(revenue) OVER (PARTITION BY level, category) AS DOUBLE) AS category_revenue,
  CAST(revenue AS DOUBLE) / NULLIF(CAST(sum(revenue) OVER (PARTITION BY level, category) AS DOUBLE), 0)
    AS category_revenue_share
FROM g
"""
)
