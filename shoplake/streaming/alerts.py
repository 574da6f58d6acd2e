"""Alerts for carts that no purchase followed in time, kept right as events stream in late.

Each micro-batch is merged into Silver, and the carts and purchases of the dates it touched
are written anew to a small table.  Open carts therefore outlive a restart, and a purchase
that arrives days late still withdraws its alert, which a join with watermarks could not do.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.operators.clean import over_silver
from shoplake.session import use_utc, work_path
from shoplake.sources.tables import table_path
from shoplake.streaming.jobs import RAW_LOG, _maintained, stream_silver

LIMIT = dt.timedelta(hours=24)


def cart_instants(silver: DataFrame) -> DataFrame:
    """Per user, product and second with a cart addition or purchase: the lowest cart price, and whether it was bought."""
    is_cart = F.col("event_type") == "cart"
    return (
        silver.where(F.col("event_type").isin("cart", "purchase"))
        .groupBy("user_id", "product_id", "event_time", "event_date")
        .agg(F.min(F.when(is_cart, F.col("price"))).alias("cart_price"), F.bool_or(~is_cart).alias("bought"))
    )


def last_events(silver: DataFrame) -> DataFrame:
    """The latest event of each date."""
    return silver.groupBy("event_date").agg(F.max("event_time").alias("last_event"))


def unbought_carts(instants: DataFrame, last: DataFrame, limit: dt.timedelta = LIMIT) -> DataFrame:
    """Cart additions whose ``limit`` has passed without a purchase of the product by the user.

    The window runs backwards over one row per second of a user and product, which the
    calendar bounds.
    """
    from_here_on = Window.partitionBy("user_id", "product_id").orderBy(F.col("event_time").desc())
    next_purchase = F.min(F.when(F.col("bought"), F.col("event_time"))).over(from_here_on)
    carts = (
        instants.withColumn("next_purchase", next_purchase)
        .where(F.col("cart_price").isNotNull())
        .withColumn("deadline", F.col("event_time") + F.lit(limit))
        .where(F.col("next_purchase").isNull() | (F.col("next_purchase") > F.col("deadline")))
    )
    now = last.agg(F.max("last_event").alias("now"))
    return carts.crossJoin(F.broadcast(now)).where(F.col("now") > F.col("deadline")).select(
        "user_id", "product_id", F.col("event_time").alias("cart_time"), "deadline", "cart_price"
    )


def stream_cart_alerts(spark: SparkSession, raw_path: str, root: str, limit: dt.timedelta = LIMIT) -> DataFrame:
    """Take in what has arrived at ``raw_path`` since the last call, and return the alerts that stand now."""
    tables = {"carts": cart_instants, "last_events": last_events}
    stream_silver(spark, raw_path, root, tables)
    carts, last = (_maintained(spark, f"{root}/{name}", build) for name, build in tables.items())
    return unbought_carts(carts, last, limit)


def streaming_cart_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return stream_cart_alerts(spark, table_path(data_dir, RAW_LOG), work_path(spark, data_dir, "streaming", "cart_alerts"))


STREAMING_CART_ALERTS_SQL = over_silver(
    """
SELECT user_id, product_id, event_time AS cart_time, event_time + INTERVAL 24 HOUR AS deadline, min(price) AS cart_price
FROM silver c WHERE event_type = 'cart' AND event_time + INTERVAL 24 HOUR < (SELECT max(event_time) FROM silver)
  AND NOT EXISTS (SELECT 1 FROM silver p WHERE p.event_type = 'purchase' AND p.user_id = c.user_id
    AND p.product_id = c.product_id AND p.event_time BETWEEN c.event_time AND c.event_time + INTERVAL 24 HOUR)
GROUP BY 1, 2, 3
"""
)
