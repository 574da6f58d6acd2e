"""What a delivery changes in Silver, for systems that hold copies of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.clean import SILVER_EVENTS_MERGED_SQL, SILVER_EVENTS_SQL
from shoplake.schema import EVENT_KEY, SURVIVOR_ORDER


def silver_change_feed(silver: DataFrame, delivered: DataFrame) -> DataFrame:
    """Events that ``delivered`` inserts or updates in ``silver``, with old and new values.

    Both are cleaned and hold one row per event key.  Of two copies of an event the lower one
    stays, as in Silver, so a delivered copy that loses, or that equals the stored one, changes
    nothing.  Only Silver of the delivered dates is read.
    """
    dates = F.broadcast(delivered.select("event_date").distinct())  # bounded by the calendar
    stored = silver.join(dates, "event_date", "left_semi").select(*EVENT_KEY, F.struct(*SURVIVOR_ORDER).alias("old"))
    both = delivered.select(*EVENT_KEY, F.struct(*SURVIVOR_ORDER).alias("new")).join(stored, EVENT_KEY, "left")
    changed = both.where(F.col("old").isNull() | (F.col("new") < F.col("old")))
    values = [F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in SURVIVOR_ORDER for side in ("old", "new")]
    return changed.select(*EVENT_KEY, F.when(F.col("old").isNull(), "insert").otherwise("update").alias("change"), *values)


SILVER_CHANGE_FEED_SQL = f"""
WITH old AS ({SILVER_EVENTS_SQL}), new AS ({SILVER_EVENTS_MERGED_SQL})
SELECT n.event_time, n.event_type, n.product_id, n.user_id, n.user_session,
  CASE WHEN o.price IS NULL THEN 'insert' ELSE 'update' END AS change, o.price AS old_price, n.price AS new_price,
  o.category_id AS old_category_id, n.category_id AS new_category_id, o.category_code AS old_category_code,
  n.category_code AS new_category_code, o.brand AS old_brand, n.brand AS new_brand
FROM new n LEFT JOIN old o USING (event_time, event_type, product_id, user_id, user_session)
WHERE o.price IS NULL OR (o.price, o.category_id, o.category_code, o.brand) <> (n.price, n.category_id, n.category_code, n.brand)
"""
