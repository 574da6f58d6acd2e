"""Bronze -> Silver cleaning.

The steps run in a fixed order: normalize text, fill missing brand and
category, parse the event time, drop invalid rows, keep one row per event key,
split the category path.  So ``' VIEW '`` and ``view`` are duplicates, and an
invalid row can never displace a valid one.

Only the deduplication shuffles, on the event key, which contains the event
instant, so no shopper, product or category can concentrate rows in one task;
an event with very many copies is reduced in the map tasks before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import clean_text, fill_unknown, parse_event_time
from shoplake.functions.text import clean_or_unknown
from shoplake.schema import (
    EVENT_KEY,
    LINEAGE_COLUMNS,
    RAW_COLUMNS,
    REQUIRED_COLUMNS,
    SILVER_COLUMNS,
    SILVER_DATA_COLUMNS,
    SURVIVOR_ORDER,
    VALID_EVENT_TYPES,
)

# Rows that one task sorts at a time when events are deduplicated (some 300 MB in memory).
ROWS_PER_SORT = 1_000_000


def normalize_text(df: DataFrame, cols=("event_type", "brand", "category_code")) -> DataFrame:
    """Trim spaces from and lower-case the given text columns."""
    return df.withColumns({c: clean_text(c) for c in cols})


def fill_missing(df: DataFrame, cols=("brand", "category_code")) -> DataFrame:
    """Null, blank and ``null`` texts become ``unknown``."""
    return df.withColumns({c: fill_unknown(c) for c in cols})


def parse_times(df: DataFrame) -> DataFrame:
    """Typed ``event_time`` (null when unparseable) and its UTC ``event_date``."""
    typed = df.withColumn("event_time", parse_event_time("event_time"))
    return typed.withColumn("event_date", F.to_date("event_time"))


def required_present() -> Column:
    """Every column a Silver row needs is non-null."""
    cond = F.col(REQUIRED_COLUMNS[0]).isNotNull()
    for c in REQUIRED_COLUMNS[1:]:
        cond = cond & F.col(c).isNotNull()
    return cond


def positive_finite_price() -> Column:
    """Price above 0 and finite (Spark orders NaN above every number, so it is excluded explicitly)."""
    price = F.col("price")
    return (price > 0) & ~F.isnan(price) & (price != F.lit(float("inf")))


def known_event_type() -> Column:
    """event_type is view, cart or purchase."""
    return F.col("event_type").isin(VALID_EVENT_TYPES)


def valid_event_predicate() -> Column:
    """Required columns present, price finite and positive, event type known."""
    return required_present() & positive_finite_price() & known_event_type()


def invalid_events(raw: DataFrame) -> DataFrame:
    """Raw rows that cleaning rejects as invalid, unchanged, with the names of the columns at fault.

    Rows dropped only as duplicates are valid and not listed.
    """
    absent = {c: F.col(c).isNull() for c in ("category_id", "product_id", "user_id", "user_session")}
    at_fault = absent | {
        "event_time": parse_event_time("event_time").isNull(),
        "event_type": ~F.coalesce(clean_text("event_type").isin(VALID_EVENT_TYPES), F.lit(False)),
        "price": ~F.coalesce(positive_finite_price(), F.lit(False)),
    }
    names = F.array_compact(F.array(*[F.when(at_fault[c], F.lit(c)) for c in sorted(at_fault)]))
    return raw.select(*RAW_COLUMNS, names.alias("invalid_columns")).where(F.size("invalid_columns") > 0)


def drop_null_required(df: DataFrame) -> DataFrame:
    """Drop rows missing any required column."""
    return df.where(required_present())


def filter_positive_price(df: DataFrame) -> DataFrame:
    """Keep rows with a finite price above 0."""
    return df.where(positive_finite_price())


def filter_event_types(df: DataFrame) -> DataFrame:
    """Keep view, cart and purchase rows."""
    return df.where(known_event_type())


def filter_valid(df: DataFrame) -> DataFrame:
    """Keep rows that can enter Silver."""
    return df.where(valid_event_predicate())


def sampled_events(df: DataFrame, key=EVENT_KEY, share: float = 0.001, seen: int = 200) -> tuple[int, list[int]]:
    """About how many rows there are, and hashes of the event keys with very many copies, from one sample."""
    copies = df.select(F.xxhash64(*key).alias("event")).sample(share, seed=1).groupBy("event").count()
    flooded = F.collect_list(F.when(F.col("count") >= seen, F.col("event")))
    sampled, events = copies.agg(F.coalesce(F.sum("count"), F.lit(0)), flooded).first()
    return round(sampled / share), events


def flooded_events(df: DataFrame, key=EVENT_KEY, share: float = 0.001, seen: int = 200) -> list[int]:
    """Hashes of the event keys with so many copies that one task should not receive them all.

    They are found in a sample: at the defaults, keys with some 200,000 copies or more, of
    which no log holds more than a few per million rows.
    """
    return sampled_events(df, key, share, seen)[1]


def dedup_events(df: DataFrame, key=EVENT_KEY, order=SURVIVOR_ORDER, by_time: bool = False) -> DataFrame:
    """One row per event key: the lowest (price, category_id, category_code, brand).

    Remaining ties are broken by lineage so the survivor is repeatable; in
    every ranking column a null loses to a value.

    Rows are shuffled once, by their key, and the survivor is a ``min`` over a struct that
    starts with the ranking columns.  Nearly all events are distinct, so grouping them in the
    map tasks as well would only hold, and spill, whole input splits.  Events with very many
    copies are the exception: those are reduced before the shuffle (see :func:`flooded_events`).

    With ``by_time`` the shuffle is by ranges of the key in time order.  Each task holds one
    contiguous stretch of time, sized by sampling whatever the traffic of a day, so Silver
    written partitioned by date gets about one file per task instead of one per task and date.
    Rows then come out in the order of (event_date, event_time), so writing them needs no second sort.

    A task sorts its rows to group them.  Large inputs are therefore dealt into parts of about
    ``ROWS_PER_SORT`` rows, which fit into memory; left to itself, Spark sizes the parts by their
    compressed bytes, a tenth of what the rows take once they are read.
    """
    tie_break = [c for c in ("source_file", "ingestion_time") if c in df.columns]
    ranking = list(order) + tie_break
    # The date follows from the event time, so leading with it changes the order and no group.
    groups = ["event_date", *key] if by_time and "event_date" in df.columns and "event_time" in key else list(key)
    rest = [c for c in df.columns if c not in groups and c not in ranking]
    # (is null, value) per ranking column: struct order compares field by field,
    # so a null ranks after every value, as asc_nulls_last would order it.
    fields = []
    for c in ranking:
        fields += [F.col(c).isNull().alias(f"_null_{c}"), F.col(c).alias(c)]
    survivor = F.min(F.struct(*fields, *[F.col(c) for c in rest])).alias("_survivor")

    def reduced(rows: DataFrame) -> DataFrame:
        picked = rows.groupBy(*groups).agg(survivor)
        return picked.select(*[F.col(c) if c in groups else F.col(f"_survivor.{c}").alias(c) for c in df.columns])

    rows, flooded = sampled_events(df, key)
    if flooded:
        is_flooded = F.xxhash64(*key).isin(flooded)
        df = df.where(~is_flooded).unionByName(reduced(df.where(is_flooded)))
    parts = math.ceil(rows / ROWS_PER_SORT)
    # Smaller inputs are left to Spark, which spreads them over all cores.
    dealt = [parts, *key] if parts > df.sparkSession.sparkContext.defaultParallelism else key
    return reduced(df.repartitionByRange(*dealt) if by_time else df.repartition(*dealt))


def split_category(df: DataFrame, levels: int = 3) -> DataFrame:
    """First ``levels`` dot-separated parts of category_code.

    Absent parts are null, empty parts stay empty, further parts are ignored.
    """
    parts = F.split(F.col("category_code"), r"\.", -1)
    return df.withColumns(
        {f"category_level_{i + 1}": F.get(parts, i) for i in range(levels)}
    )


def clean_events(raw: DataFrame) -> DataFrame:
    """Row-level cleaning without deduplication: normalized, filled, typed and valid rows.

    The same result as normalize_text, fill_missing, parse_times and
    filter_valid in turn, written as one projection so each column is
    normalized once per row.
    """
    out = raw.withColumns(
        {
            "event_type": clean_text("event_type"),
            "brand": clean_or_unknown("brand"),
            "category_code": clean_or_unknown("category_code"),
            "event_time": parse_event_time("event_time"),
        }
    ).withColumn("event_date", F.to_date("event_time"))
    return filter_valid(out)


def silver_events(bronze: DataFrame, by_time: bool = False) -> DataFrame:
    """The Silver layer over raw or Bronze rows, in the declared column order.

    Rows without lineage columns get null lineage, so the same cleaning serves
    raw scans, Bronze and streamed batches.  ``by_time`` shapes the
    deduplication shuffle for a write partitioned by date (see
    :func:`dedup_events`).
    """
    df = bronze
    for c in LINEAGE_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("timestamp" if c == "ingestion_time" else "string"))
    out = dedup_events(clean_events(df), by_time=by_time)
    out = split_category(out)
    return out.select(*SILVER_COLUMNS)


def silver_data(silver: DataFrame) -> DataFrame:
    """Silver without its lineage columns."""
    return silver.select(*SILVER_DATA_COLUMNS)


# DuckDB statement of the Silver build over the view ``shop_events``, used by
# the tests to check the Spark plan.  Lineage columns are left out.
SILVER_EVENTS_SQL = r"""
WITH norm AS (
  SELECT
    event_time AS event_time_text,
    lower(trim(event_type, ' ')) AS event_type,
    product_id, category_id,
    lower(trim(category_code, ' ')) AS category_code,
    lower(trim(brand, ' ')) AS brand,
    price, user_id, user_session
  FROM shop_events
), filled AS (
  SELECT * REPLACE (
    CASE WHEN brand IS NULL OR brand = '' OR brand = 'null' THEN 'unknown' ELSE brand END AS brand,
    CASE WHEN category_code IS NULL OR category_code = '' OR category_code = 'null'
         THEN 'unknown' ELSE category_code END AS category_code)
  FROM norm
), typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(event_time_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(event_time_text, '%Y-%m-%d %H:%M:%S') END AS event_time
  FROM filled
), valid AS (
  SELECT * FROM typed
  WHERE event_time IS NOT NULL AND event_type IS NOT NULL AND product_id IS NOT NULL
    AND category_id IS NOT NULL AND price IS NOT NULL AND user_id IS NOT NULL
    AND user_session IS NOT NULL AND price > 0 AND NOT isnan(price) AND isfinite(price)
    AND event_type IN ('view', 'cart', 'purchase')
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY event_time, event_type, product_id, user_id, user_session
    ORDER BY price, category_id, category_code, brand) AS rn
  FROM valid
)
SELECT event_time, event_type, product_id, category_id, category_code, brand, price,
       user_id, user_session, CAST(event_time AS DATE) AS event_date,
       string_split(category_code, '.')[1] AS category_level_1,
       CASE WHEN len(string_split(category_code, '.')) >= 2
            THEN string_split(category_code, '.')[2] END AS category_level_2,
       CASE WHEN len(string_split(category_code, '.')) >= 3
            THEN string_split(category_code, '.')[3] END AS category_level_3
FROM ranked WHERE rn = 1
"""


# DuckDB statement of the rejected rows over the view ``shop_events``.
INVALID_EVENT_QUARANTINE_SQL = r"""
SELECT * FROM (SELECT *, list_filter([
    CASE WHEN category_id IS NULL THEN 'category_id' END,
    CASE WHEN event_time IS NULL OR NOT regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              OR try_strptime(event_time, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'event_time' END,
    CASE WHEN event_type IS NULL OR lower(trim(event_type, ' ')) NOT IN ('view', 'cart', 'purchase')
         THEN 'event_type' END,
    CASE WHEN price IS NULL OR NOT isfinite(price) OR price <= 0 THEN 'price' END,
    CASE WHEN product_id IS NULL THEN 'product_id' END,
    CASE WHEN user_id IS NULL THEN 'user_id' END,
    CASE WHEN user_session IS NULL THEN 'user_session' END], lambda x: x IS NOT NULL) AS invalid_columns
  FROM shop_events) WHERE len(invalid_columns) > 0
"""


def over_silver(body: str) -> str:
    """A DuckDB statement over the relation ``silver`` built from the view ``shop_events``."""
    return f"WITH silver AS ({SILVER_EVENTS_SQL})\nSELECT * FROM ({body})"


def over_merged_silver(body: str) -> str:
    """A DuckDB statement over ``silver`` built from ``shop_events`` and ``log_increment`` together."""
    merged = SILVER_EVENTS_SQL.replace(
        "FROM shop_events",
        "FROM (SELECT * FROM shop_events UNION ALL SELECT * FROM log_increment)",
    )
    return f"WITH silver AS ({merged})\nSELECT * FROM ({body})"


SILVER_EVENTS_MERGED_SQL = over_merged_silver("SELECT * FROM silver")
