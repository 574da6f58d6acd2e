"""Backward as-of matching of purchases to earlier views and carts.

For each purchase, find the first earlier view or the last earlier cart by the
same user of the same product (optionally in the same session), strictly
before the purchase instant.

* The first earlier event is the key's earliest event if that lies before the
  purchase, so it needs only a per-key ``min`` (partially aggregated, however
  hot the key) joined back to the purchases.
* The last earlier event is split by hour: the last event of earlier hours
  comes from a per-(key, hour) ``max`` and a window over those hourly rows
  (at most one row per hour per key, bounded by the calendar); the same-hour
  part comes from a window over one key's events of one hour.  No task ever
  holds a key's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.clean import over_silver
from shoplake.session import materialize

USER_PRODUCT = ["user_id", "product_id"]
USER_PRODUCT_SESSION = ["user_id", "product_id", "user_session"]
PURCHASE_ID = ["event_time", "product_id", "user_id", "user_session"]


def _of_type(silver: DataFrame, event_type: str) -> DataFrame:
    return silver.where(F.col("event_type") == event_type)


def first_before(targets: DataFrame, events: DataFrame, keys: list[str], out: str) -> DataFrame:
    """Add ``out``: the earliest ``events`` time with the same keys strictly before the target's time."""
    firsts = events.groupBy(*keys).agg(F.min("event_time").alias("_first"))
    joined = targets.join(firsts, keys, "left")
    return joined.withColumn(
        out, F.when(F.col("_first") < F.col("event_time"), F.col("_first"))
    ).drop("_first")


def last_before(targets: DataFrame, events: DataFrame, keys: list[str], out: str) -> DataFrame:
    """Add ``out``: the latest ``events`` time with the same keys strictly before the target's time."""
    hour = F.floor(F.unix_seconds("event_time") / 3600)
    tagged = events.select(*keys, "event_time", F.lit(True).alias("_is_event")).unionByName(
        targets.select(*keys, "event_time", F.lit(False).alias("_is_event"))
    ).withColumn("_hour", hour)

    # Last event of every earlier hour, per key: one row per key and hour.
    hourly = tagged.groupBy(*keys, "_hour").agg(
        F.max(F.when(F.col("_is_event"), F.col("event_time"))).alias("_hour_last")
    )
    earlier_hours = Window.partitionBy(*keys).orderBy("_hour").rangeBetween(Window.unboundedPreceding, -1)
    before_hour = hourly.select(*keys, "_hour", F.max("_hour_last").over(earlier_hours).alias("_before_hour"))

    # Same hour, strictly earlier instant.
    same_hour = Window.partitionBy(*keys, "_hour").orderBy(F.unix_micros("event_time")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    within_hour = (
        tagged.withColumn(
            "_same_hour", F.max(F.when(F.col("_is_event"), F.col("event_time"))).over(same_hour)
        )
        .where(~F.col("_is_event"))
        .select(*keys, "event_time", "_hour", "_same_hour")
        .distinct()
    )
    matched = within_hour.join(before_hour, keys + ["_hour"], "left").select(
        *keys, "event_time", F.greatest("_same_hour", "_before_hour").alias(out)
    )
    return targets.join(matched, keys + ["event_time"], "left")


def _lag_seconds(later: str, earlier: str) -> F.Column:
    return F.when(
        F.col(earlier).isNotNull(),
        F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000)),
    ).cast("bigint")


def _purchases(silver: DataFrame) -> DataFrame:
    return _of_type(silver, "purchase").select(*PURCHASE_ID)


def _carts_and_purchases(silver: DataFrame) -> DataFrame:
    """The narrow rows that matching purchases to carts reads several times, written once."""
    return materialize(silver.where(F.col("event_type").isin("cart", "purchase")).select(*PURCHASE_ID, "event_type"))


def first_view_lag(silver: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per Silver purchase: the user's first earlier view of the product (any session) and the lag in seconds."""
    keys = keys or USER_PRODUCT
    views = _of_type(silver, "view").select(*keys, "event_time")
    out = first_before(_purchases(silver), views, keys, "first_view_time")
    return out.select(
        *PURCHASE_ID,
        "first_view_time",
        _lag_seconds("event_time", "first_view_time").alias("first_view_lag_seconds"),
    )


def last_cart_lag(silver: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per Silver purchase: the user's last earlier cart of the product (any session) and the lag in seconds."""
    keys = keys or USER_PRODUCT
    events = _carts_and_purchases(silver)
    carts = _of_type(events, "cart").select(*keys, "event_time")
    out = last_before(_purchases(events), carts, keys, "last_cart_time")
    return out.select(
        *PURCHASE_ID,
        "last_cart_time",
        _lag_seconds("event_time", "last_cart_time").alias("last_cart_lag_seconds"),
    )


def purchase_lag_in_session(silver: DataFrame) -> DataFrame:
    """Per Silver purchase: first-view and last-cart lags counting only events of its own session."""
    views = _of_type(silver, "view").select(*USER_PRODUCT_SESSION, "event_time")
    events = _carts_and_purchases(silver)
    carts = _of_type(events, "cart").select(*USER_PRODUCT_SESSION, "event_time")
    out = first_before(_purchases(events), views, USER_PRODUCT_SESSION, "_first_view")
    out = last_before(materialize(out), carts, USER_PRODUCT_SESSION, "_last_cart")
    return out.select(
        *PURCHASE_ID,
        _lag_seconds("event_time", "_first_view").alias("first_view_lag_seconds"),
        _lag_seconds("event_time", "_last_cart").alias("last_cart_lag_seconds"),
    )


# DuckDB statements over the relation ``silver`` (see clean.over_silver).
FIRST_VIEW_LAG_SQL = over_silver(
    """
SELECT p.event_time, p.product_id, p.user_id, p.user_session,
  min(v.event_time) AS first_view_time,
  CAST(epoch(p.event_time) - epoch(min(v.event_time)) AS BIGINT) AS first_view_lag_seconds
FROM silver p LEFT JOIN silver v
  ON v.event_type = 'view' AND v.user_id = p.user_id AND v.product_id = p.product_id
 AND v.event_time < p.event_time
WHERE p.event_type = 'purchase'
GROUP BY p.event_time, p.product_id, p.user_id, p.user_session
"""
)

LAST_CART_LAG_SQL = over_silver(
    """
SELECT p.event_time, p.product_id, p.user_id, p.user_session,
  max(c.event_time) AS last_cart_time,
  CAST(epoch(p.event_time) - epoch(max(c.event_time)) AS BIGINT) AS last_cart_lag_seconds
FROM silver p LEFT JOIN silver c
  ON c.event_type = 'cart' AND c.user_id = p.user_id AND c.product_id = p.product_id
 AND c.event_time < p.event_time
WHERE p.event_type = 'purchase'
GROUP BY p.event_time, p.product_id, p.user_id, p.user_session
"""
)

PURCHASE_LAG_IN_SESSION_SQL = over_silver(
    """
SELECT p.event_time, p.product_id, p.user_id, p.user_session,
  CAST(epoch(p.event_time) - epoch(min(CASE WHEN e.event_type = 'view' THEN e.event_time END)) AS BIGINT)
    AS first_view_lag_seconds,
  CAST(epoch(p.event_time) - epoch(max(CASE WHEN e.event_type = 'cart' THEN e.event_time END)) AS BIGINT)
    AS last_cart_lag_seconds
FROM silver p LEFT JOIN silver e
  ON e.event_type IN ('view', 'cart') AND e.user_id = p.user_id AND e.product_id = p.product_id
 AND e.user_session = p.user_session AND e.event_time < p.event_time
WHERE p.event_type = 'purchase'
GROUP BY p.event_time, p.product_id, p.user_id, p.user_session
"""
)
