"""Analyses for placing, pricing and remarketing products, all over Silver."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions import count_type, ratio, revenue_sum
from shoplake.operators.clean import over_silver, split_category
from shoplake.operators.quantiles import count_below, discrete_percentiles
from shoplake.schema import SILVER_COLUMNS, UNKNOWN
from shoplake.session import materialize

PRICE_BAND_FRACTIONS = [0.2, 0.4, 0.6, 0.8]

# Products of one large basket that are compared with as many others at a time: two million pairs.
BASKET_BLOCK = 1400


def abandoned_carts(silver: DataFrame) -> DataFrame:
    """Per user and product: the last cart addition that no purchase of the product followed.

    A purchase at the same instant counts as bought.  ``cart_price`` is the price at that
    addition, the lowest if several share the instant.
    """
    in_cart = F.col("event_type") == "cart"
    # The greatest (time, -price) is the latest addition and, within it, the lowest price.
    last_cart = F.max(F.when(in_cart, F.struct("event_time", (-F.col("price")).alias("minus_price"))))
    last = (
        silver.where(F.col("event_type").isin("cart", "purchase"))
        .groupBy("user_id", "product_id")
        .agg(last_cart.alias("_cart"), F.max(F.when(~in_cart, F.col("event_time"))).alias("_bought"))
    )
    left = last.where(
        F.col("_cart").isNotNull() & (F.col("_bought").isNull() | (F.col("_bought") < F.col("_cart.event_time")))
    )
    return left.select(
        "user_id",
        "product_id",
        F.col("_cart.event_time").alias("last_cart_time"),
        (-F.col("_cart.minus_price")).alias("cart_price"),
    )


def also_bought_products(silver: DataFrame, block: int = BASKET_BLOCK) -> DataFrame:
    """Per pair of products with a common buyer: common buyers, each product's buyers, and lift over chance.

    Pairs grow with the square of a basket, and buyers of very many products (resellers) have
    most of them, so the pairs themselves are never shuffled.  Products are dealt into so many
    blocks that one holds about ``block`` products of the largest baskets.  Two blocks (or one
    with itself) make a cell.  A purchase goes to each cell in which its buyer has a partner for
    it, and the pairs of a cell are formed and counted there.
    """
    bought = materialize(
        silver.where(F.col("event_type") == "purchase").select("user_id", "product_id").distinct()
    )
    n = F.col("n").cast("double")
    everyone, pairs = (
        bought.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count(F.lit(1)), F.coalesce(F.sum(n * (n - 1) / 2), F.lit(0.0)))
        .first()
    )
    blocks = max(1, math.ceil(math.sqrt(2 * pairs) / block))
    cells = blocks * (blocks + 1) // 2

    own = F.pmod(F.xxhash64("product_id"), F.lit(blocks)).cast("int")
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    partners = bought.select("user_id", own.alias("_other")).distinct()
    placed = (
        bought.join(buyers, "product_id")
        .withColumn("_own", own)
        .join(partners, "user_id")
        .select(
            (F.least("_own", "_other") * blocks + F.greatest("_own", "_other")).alias("_cell"),
            "user_id",
            F.struct("product_id", "buyers").alias("_product"),
            (F.col("_own") <= F.col("_other")).alias("_left"),
            (F.col("_own") >= F.col("_other")).alias("_right"),
        )
        .repartition(max(cells, silver.sparkSession.sparkContext.defaultParallelism), "_cell")
    )
    sides = [F.collect_list(F.when(F.col(side), F.col("_product"))).alias(side) for side in ("_left", "_right")]
    met = (
        placed.groupBy("_cell", "user_id").agg(*sides)
        .select("_cell", "_right", F.explode("_left").alias("x"))
        .select("_cell", "x", F.explode("_right").alias("y"))
        # Within one block, every two products meet twice, and each meets itself.
        .where((F.col("_cell") % (blocks + 1) != 0) | (F.col("x.product_id") < F.col("y.product_id")))
        .select("_cell", F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
    )
    sides = {f"{name}_{side}": F.col(f"{side}.{field}") for name, field in (("product", "product_id"), ("buyers", "buyers")) for side in "ab"}
    return (
        met.groupBy("_cell", *(field.alias(name) for name, field in sides.items()))
        .agg(F.count(F.lit(1)).alias("common_buyers"))
        .select(
            "product_a",
            "product_b",
            "common_buyers",
            "buyers_a",
            "buyers_b",
            (F.col("common_buyers").cast("double") * everyone / (F.col("buyers_a").cast("double") * F.col("buyers_b")))
            .alias("lift"),
        )
    )


def price_band_conversion(silver: DataFrame) -> DataFrame:
    """Per top-level category and price band: price range, events of each type and conversion.

    Bands are cut at the category's discrete price percentiles 0.2, 0.4, 0.6 and 0.8 over
    all its rows; equal prices share a band, so a band can be absent.  Silver is reduced to
    one row per category and price, from which both the cut points and the counts come.
    """
    prices = materialize(
        silver.groupBy("category_level_1", "price").agg(
            F.count(F.lit(1)).alias("events"),
            count_type("view").alias("views"),
            count_type("cart").alias("carts"),
            count_type("purchase").alias("purchases"),
        )
    )
    cuts = discrete_percentiles(prices, ["price"], PRICE_BAND_FRACTIONS, ["category_level_1"], weight="events")
    bands = (
        prices.join(cuts.drop("measure"), "category_level_1")
        .groupBy("category_level_1", (1 + count_below(F.col("cuts"), F.col("price"))).cast("int").alias("price_band"))
        .agg(
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            *[F.sum(c).alias(c) for c in ("views", "carts", "purchases")],
        )
    )
    return bands.select(
        "*",
        ratio("carts", "views").alias("view_to_cart_rate"),
        ratio("purchases", "carts").alias("cart_to_purchase_rate"),
        ratio("purchases", "views").alias("view_to_purchase_rate"),
    )


def category_code_usage(silver: DataFrame) -> DataFrame:
    """Per category id and code: events, and revenue of purchases.  Written once, as several steps read it."""
    return materialize(
        silver.groupBy("category_id", "category_code").agg(F.count(F.lit(1)).alias("events"), revenue_sum().alias("revenue"))
    )


def category_codes(usage: DataFrame) -> DataFrame:
    """Per category id: the known code most of its events carry, the lowest on ties; ``unknown`` without any."""
    known = F.when(F.col("category_code") != UNKNOWN, F.struct((-F.col("events")).alias("order"), "category_code"))
    best = usage.groupBy("category_id").agg(F.min(known).alias("_best"))
    return best.select("category_id", F.coalesce("_best.category_code", F.lit(UNKNOWN)).alias("category_code"))


def category_code_recovery(usage: DataFrame, codes: DataFrame) -> DataFrame:
    """Per category id: its code, and events that had one, gain one or stay ``unknown``."""
    missing = F.col("category_code") == UNKNOWN
    counts = usage.groupBy("category_id").agg(
        F.coalesce(F.sum(F.when(~missing, F.col("events"))), F.lit(0)).alias("known_events"),
        F.coalesce(F.sum(F.when(missing, F.col("events"))), F.lit(0)).alias("_missing"),
        F.coalesce(F.sum(F.when(missing, F.col("revenue"))), F.lit(0.0)).alias("_revenue"),
    )
    found = F.col("category_code") != UNKNOWN
    return counts.join(codes, "category_id").select(
        "category_id",
        "category_code",
        "known_events",
        F.when(found, F.col("_missing")).otherwise(0).alias("recovered_events"),
        F.when(found, 0).otherwise(F.col("_missing")).alias("unresolved_events"),
        F.when(found, F.col("_revenue")).otherwise(0.0).alias("recovered_revenue"),
    )


def with_recovered_codes(silver: DataFrame, codes: DataFrame) -> DataFrame:
    """Silver whose ``unknown`` category codes, and the levels with them, come from their category id."""
    found = codes.select("category_id", F.col("category_code").alias("_code"))
    code = F.when(F.col("category_code") == UNKNOWN, F.col("_code")).otherwise(F.col("category_code"))
    return split_category(silver.join(found, "category_id").withColumn("category_code", code)).select(*SILVER_COLUMNS)


# DuckDB statements over the relation ``silver`` (see clean.over_silver).
ABANDONED_CARTS_SQL = over_silver(
    """
WITH c AS (
  SELECT user_id, product_id, event_time, min(price) AS cart_price
  FROM silver WHERE event_type = 'cart' GROUP BY user_id, product_id, event_time
  QUALIFY row_number() OVER (PARTITION BY user_id, product_id ORDER BY event_time DESC) = 1
)
SELECT user_id, product_id, event_time AS last_cart_time, cart_price FROM c
WHERE NOT EXISTS (SELECT 1 FROM silver p WHERE p.event_type = 'purchase' AND p.user_id = c.user_id
                  AND p.product_id = c.product_id AND p.event_time >= c.event_time)
"""
)

ALSO_BOUGHT_PRODUCTS_SQL = over_silver(
    """
WITH b AS (SELECT DISTINCT user_id, product_id FROM silver WHERE event_type = 'purchase'),
n AS (SELECT product_id, count(*) AS buyers FROM b GROUP BY 1),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS common_buyers
      FROM b x JOIN b y ON x.user_id = y.user_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, common_buyers, na.buyers AS buyers_a, nb.buyers AS buyers_b,
  common_buyers::DOUBLE * (SELECT count(DISTINCT user_id) FROM b) / (na.buyers::DOUBLE * nb.buyers) AS lift
FROM p JOIN n na ON na.product_id = product_a JOIN n nb ON nb.product_id = product_b
"""
)

PRICE_BAND_CONVERSION_SQL = over_silver(
    """
WITH c AS (SELECT category_level_1, quantile_disc(price, [0.2, 0.4, 0.6, 0.8]) AS cuts FROM silver GROUP BY 1),
b AS (SELECT s.*, CAST(1 + len(list_filter(cuts, lambda x: x < price)) AS INT) AS price_band
      FROM silver s JOIN c USING (category_level_1))
SELECT category_level_1, price_band, min(price) AS min_price, max(price) AS max_price,
  count_if(event_type = 'view') AS views, count_if(event_type = 'cart') AS carts,
  count_if(event_type = 'purchase') AS purchases,
  count_if(event_type = 'cart') / NULLIF(count_if(event_type = 'view'), 0)::DOUBLE AS view_to_cart_rate,
  count_if(event_type = 'purchase') / NULLIF(count_if(event_type = 'cart'), 0)::DOUBLE AS cart_to_purchase_rate,
  count_if(event_type = 'purchase') / NULLIF(count_if(event_type = 'view'), 0)::DOUBLE AS view_to_purchase_rate
FROM b GROUP BY 1, 2
"""
)

CATEGORY_CODE_RECOVERY_SQL = over_silver(
    """
WITH k AS (
  SELECT category_id, category_code AS code FROM silver WHERE category_code <> 'unknown' GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY count(*) DESC, category_code) = 1
)
SELECT category_id, coalesce(any_value(code), 'unknown') AS category_code,
  count_if(category_code <> 'unknown') AS known_events,
  count_if(category_code = 'unknown' AND code IS NOT NULL) AS recovered_events,
  count_if(category_code = 'unknown' AND code IS NULL) AS unresolved_events,
  coalesce(sum(price) FILTER (category_code = 'unknown' AND code IS NOT NULL AND event_type = 'purchase'), 0)
    AS recovered_revenue
FROM silver LEFT JOIN k USING (category_id) GROUP BY category_id
"""
)
