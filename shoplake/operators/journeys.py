"""How far shoppers get, in what order and how fast, from view to cart to purchase.

Events are first reduced to one row per journey and second.  A journey then has no more
rows than the calendar has seconds, so even a crawler's session can be put in order by a
window that one task works through from its sorted, spillable input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import ratio
from shoplake.operators.clean import over_silver
from shoplake.session import materialize


def _happens(event_type: str) -> Column:
    return F.bool_or(F.col("event_type") == event_type)


def ordered_steps(silver: DataFrame) -> DataFrame:
    """Per user_session and product_id, whether it was viewed, then carted, then purchased, each strictly later."""
    journey = ["user_session", "product_id"]
    earlier = Window.partitionBy(*journey).orderBy("event_time").rowsBetween(Window.unboundedPreceding, -1)
    had = lambda step: F.coalesce(F.bool_or(step).over(earlier), F.lit(False))
    return (
        # Dealt by journey from the start, events are shuffled once for the grouping and the window.
        silver.repartition(*journey)
        .groupBy(*journey, "event_time")
        .agg(_happens("view").alias("viewed"), _happens("cart").alias("cart"), _happens("purchase").alias("purchase"))
        .withColumn("carted", F.col("cart") & had(F.col("viewed")))
        .withColumn("purchased", F.col("purchase") & had(F.col("carted")))
        .groupBy(*journey)
        .agg(*(F.bool_or(step).alias(step) for step in ("viewed", "carted", "purchased")))
    )


def ordered_session_funnel(silver: DataFrame) -> DataFrame:
    """Sessions that reach each step in order, per product, and for the whole shop with a null product_id.

    For the shop, a session counts once, however many products it took that far.
    """
    steps = materialize(ordered_steps(silver))
    sessions = steps.groupBy("user_session").agg(*(F.bool_or(step).alias(step) for step in ("viewed", "carted", "purchased")))
    counts = [F.count_if(step).alias(f"{step}_sessions") for step in ("viewed", "carted", "purchased")]
    products = steps.groupBy("product_id").agg(*counts)
    shop = sessions.agg(*counts).select(F.lit(None).cast("long").alias("product_id"), "*")
    return products.unionByName(shop).select(
        "*",
        ratio("carted_sessions", "viewed_sessions").alias("view_to_cart_share"),
        ratio("purchased_sessions", "carted_sessions").alias("cart_to_purchase_share"),
    )


def cart_ages(silver: DataFrame) -> DataFrame:
    """Per user and product ever carted: whole hours from the first cart to its purchase, or to the log's end.

    Purchases before the first cart do not count; ``bought`` tells which of the two it is.
    """
    cart = ["user_id", "product_id"]
    until_now = Window.partitionBy(*cart).orderBy("event_time").rowsBetween(Window.unboundedPreceding, 0)
    end = silver.agg(F.max("event_time").alias("end"))
    opened = (
        silver.where(F.col("event_type").isin("cart", "purchase"))
        .groupBy(*cart, "event_time")
        .agg(_happens("cart").alias("cart"), _happens("purchase").alias("purchase"))
        .withColumn("opened", F.min(F.when(F.col("cart"), F.col("event_time"))).over(until_now))
        .where(F.col("opened").isNotNull())
        .groupBy(*cart)
        .agg(F.min("opened").alias("opened"), F.min(F.when(F.col("purchase"), F.col("event_time"))).alias("bought_at"))
    )
    seconds = F.unix_timestamp(F.coalesce("bought_at", "end")) - F.unix_timestamp("opened")
    return opened.crossJoin(F.broadcast(end)).select(
        *cart, F.floor(seconds / 3600).alias("hours_since_cart"), F.col("bought_at").isNotNull().alias("bought")
    )


def cart_to_purchase_survival(silver: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the share of carts still unbought after each number of hours.

    Carts still open when the log ends count as long as they were watched.  The windows run
    over one row per hour of age, which the calendar bounds.
    """
    by_age = cart_ages(silver).groupBy("hours_since_cart").agg(F.count(F.lit(1)).alias("carts"), F.count_if("bought").alias("bought"))
    older = Window.orderBy(F.col("hours_since_cart").desc())
    at_risk = by_age.withColumn("at_risk", F.sum("carts").over(older)).where(F.col("bought") > 0)
    kept = F.product(1 - F.col("bought") / F.col("at_risk")).over(Window.orderBy("hours_since_cart"))
    return at_risk.select("hours_since_cart", "at_risk", "bought", kept.alias("unbought_share"))


ORDERED_SESSION_FUNNEL_SQL = over_silver(
    """
WITH v AS (SELECT user_session, product_id, min(event_time) AS t FROM silver WHERE event_type = 'view' GROUP BY ALL),
c AS (SELECT user_session, product_id, min(s.event_time) AS t FROM silver s JOIN v USING (user_session, product_id)
      WHERE event_type = 'cart' AND s.event_time > v.t GROUP BY ALL),
p AS (SELECT DISTINCT user_session, product_id FROM silver s JOIN c USING (user_session, product_id)
      WHERE event_type = 'purchase' AND s.event_time > c.t),
j AS (SELECT k.user_session, k.product_id, v.t IS NOT NULL AS v, c.t IS NOT NULL AS c, p.product_id IS NOT NULL AS p
      FROM (SELECT DISTINCT user_session, product_id FROM silver) k LEFT JOIN v USING (user_session, product_id)
      LEFT JOIN c USING (user_session, product_id) LEFT JOIN p USING (user_session, product_id)),
n AS (SELECT product_id, count_if(v) AS viewed_sessions, count_if(c) AS carted_sessions, count_if(p) AS purchased_sessions
      FROM j GROUP BY 1
      UNION ALL SELECT NULL, count(DISTINCT user_session) FILTER (v), count(DISTINCT user_session) FILTER (c),
        count(DISTINCT user_session) FILTER (p) FROM j)
SELECT *, carted_sessions / NULLIF(viewed_sessions, 0)::DOUBLE AS view_to_cart_share,
  purchased_sessions / NULLIF(carted_sessions, 0)::DOUBLE AS cart_to_purchase_share FROM n
"""
)

CART_TO_PURCHASE_SURVIVAL_SQL = over_silver(
    """
WITH o AS (SELECT user_id, product_id, min(event_time) AS t FROM silver WHERE event_type = 'cart' GROUP BY ALL),
b AS (SELECT user_id, product_id, min(s.event_time) AS t FROM silver s JOIN o USING (user_id, product_id)
      WHERE event_type = 'purchase' AND s.event_time >= o.t GROUP BY ALL),
a AS (SELECT epoch(coalesce(b.t, (SELECT max(event_time) FROM silver)) - o.t)::BIGINT // 3600 AS age, b.t IS NOT NULL AS bought
      FROM o LEFT JOIN b USING (user_id, product_id)),
h AS (SELECT age AS hours_since_cart, (SELECT count(*) FROM a x WHERE x.age >= a.age) AS at_risk, count(*) AS bought
      FROM a WHERE bought GROUP BY age)
SELECT *, product(1 - bought / at_risk::DOUBLE) OVER (ORDER BY hours_since_cart) AS unbought_share FROM h
"""
)
