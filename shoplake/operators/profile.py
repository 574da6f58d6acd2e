"""Profiling reports over the raw log (and the same measures over Silver).

Each report is one aggregate; reports that list one row per column compute
every column's figure in the same pass and unpivot the single result row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions import is_missing_text, ratio
from shoplake.schema import EVENT_KEY
from shoplake.session import materialize, small_splits

CARDINALITY_COLUMNS = {
    "distinct_users": "user_id",
    "distinct_products": "product_id",
    "distinct_sessions": "user_session",
    "distinct_category_ids": "category_id",
    "distinct_brands": "brand",
}


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``row_count``."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def percentage(part: Column | str, whole: Column | str) -> Column:
    """100 x part / whole, null when whole is 0."""
    r = ratio(part, whole)
    return r * F.lit(100.0)


def event_type_counts(df: DataFrame) -> DataFrame:
    """Rows per event_type value, compared exactly."""
    return df.groupBy("event_type").agg(F.count(F.lit(1)).alias("event_count"))


def event_type_distribution(df: DataFrame) -> DataFrame:
    """Rows per raw event_type value (null and '' are groups) and their percentage, largest first."""
    counts = event_type_counts(df)
    total = counts.agg(F.sum("event_count").alias("_total"))
    out = counts.crossJoin(F.broadcast(total)).select(
        "event_type",
        "event_count",
        percentage("event_count", "_total").alias("percentage"),
    )
    return out.orderBy(F.col("event_count").desc(), F.col("event_type").asc_nulls_last())


def cardinality_overview(df: DataFrame, approx: bool = False, rsd: float = 0.0125) -> DataFrame:
    """Total rows and distinct non-null users, products, sessions, category ids and brands.

    Values are compared as stored.  ``approx`` uses HyperLogLog++ sketches
    (relative standard deviation ``rsd``), which need no shuffle of the values.
    The default gives 2^13 registers (a standard deviation of about 1.2%), so
    an error of 5% lies more than four standard deviations out.  A smaller
    ``rsd`` doubles the registers per step, and the aggregation buffer grows
    with them: at 0.01 generating its code costs several seconds per query
    whatever the input size.
    """
    if approx:
        distinct = [F.approx_count_distinct(c, rsd).alias(n) for n, c in CARDINALITY_COLUMNS.items()]
    else:
        distinct = [F.count_distinct(c).alias(n) for n, c in CARDINALITY_COLUMNS.items()]
    return df.agg(F.count(F.lit(1)).alias("total_rows"), *distinct)


def time_range(df: DataFrame) -> DataFrame:
    """Earliest and latest event_time and event_date."""
    return df.agg(
        F.min("event_time").alias("min_event_time"),
        F.max("event_time").alias("max_event_time"),
        F.min("event_date").alias("min_event_date"),
        F.max("event_date").alias("max_event_date"),
    )


def _valid_price() -> Column:
    price = F.col("price")
    return F.when(price.isNotNull() & ~F.isnan(price), price)


def price_stats(df: DataFrame) -> DataFrame:
    """Count, min, max, mean and sample standard deviation of non-null, non-NaN prices."""
    p = _valid_price()
    return df.agg(
        F.count(p).alias("price_count"),
        F.min(p).alias("min_price"),
        F.max(p).alias("max_price"),
        F.avg(p).alias("avg_price"),
        F.stddev_samp(p).alias("stddev_price"),
    )


def invalid_price_counts(df: DataFrame) -> DataFrame:
    """Rows with a null or NaN price, and rows with a price of 0 or below."""
    price = F.col("price")
    return df.agg(
        F.count_if(price.isNull() | F.isnan(price)).alias("null_price_rows"),
        F.count_if(price <= 0).alias("non_positive_price_rows"),
    )


def missing_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Per column: values that are null, blank or the text ``null``, as count and percentage."""
    cols = list(cols or df.columns)
    one = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(is_missing_text(c)).alias(c) for c in cols],
    )
    long = one.unpivot(["_rows"], cols, "column_name", "missing_count")
    return long.select(
        "column_name",
        "missing_count",
        percentage("missing_count", "_rows").alias("missing_percentage"),
    )


def key_digest(*parts: Column | str) -> list[Column]:
    """Two 64-bit hashes that tell keys apart as the parts do, null parts being equal.

    Counting keys by 128 bits instead of by their texts takes a fraction of the memory and
    shuffle; among a billion keys, two share a digest with a probability of about 10^-21.
    """
    parts = [F.col(p) if isinstance(p, str) else p for p in parts]
    # A hash skips nulls, so their positions are hashed as well.
    nulls = F.concat(*(F.when(p.isNull(), "1").otherwise("0") for p in parts))
    return [F.xxhash64(nulls, *parts), F.xxhash64(F.lit("second"), nulls, *parts)]


def duplicate_report(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Rows, distinct keys (null parts equal), surplus rows and their percentage."""
    key = list(key or EVENT_KEY)
    counts = df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct(*key_digest(*key)).alias("distinct_keys"),
    )
    return counts.select(
        "total_rows",
        "distinct_keys",
        (F.col("total_rows") - F.col("distinct_keys")).alias("duplicate_rows"),
        percentage(F.col("total_rows") - F.col("distinct_keys"), "total_rows").alias(
            "duplicate_percentage"
        ),
    )


def top_values(df: DataFrame, col: str, k: int = 20, nulls_last: bool = True) -> DataFrame:
    """The ``k`` most frequent values of ``col``: rank, value, event_count.

    Ties go by value ascending in binary order.  Only ``k`` rows per task
    reach the final sort.
    """
    order_value = F.col(col).asc_nulls_last() if nulls_last else F.col(col).asc_nulls_first()
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("event_count"))
    top = counts.orderBy(F.col("event_count").desc(), order_value).limit(k)
    return top.select(
        F.row_number().over(_rank_window("event_count", col)).cast("int").alias("rank"),
        col,
        "event_count",
    )


def _rank_window(count_col: str, value_col: str):
    from pyspark.sql import Window

    # Runs over at most k rows left by the limit.
    return Window.orderBy(F.col(count_col).desc(), F.col(value_col).asc_nulls_last())


def top_brands(raw: DataFrame, k: int = 20) -> DataFrame:
    """Most frequent raw brand values (null is a group)."""
    return top_values(raw, "brand", k)


def top_category_codes(raw: DataFrame, k: int = 20) -> DataFrame:
    """Most frequent raw category codes (null is a group)."""
    return top_values(raw, "category_code", k)


def top_category_level_1(silver: DataFrame, k: int = 20) -> DataFrame:
    """Most frequent top-level categories in Silver, ``unknown`` included."""
    return top_values(silver, "category_level_1", k)


def preview_rows(df: DataFrame, n: int = 5, order: list[str] | None = None) -> DataFrame:
    """First ``n`` rows in a repeatable order."""
    return df.orderBy(*(order or df.columns)).limit(n)


def raw_profile_report(raw: DataFrame, k: int = 20) -> DataFrame:
    """The whole raw profile as long rows, from two scans of the log.

    One aggregate without groups gives totals, prices, missing values and the time range.
    One grouping-sets count by each identifier (distinct counts), by event type, brand and
    category code (frequencies) and by the event key (duplicates) is written once, and the
    other sections are small aggregates over that table.

    Columns: section, item, metric, value (double), text (string value).
    """
    missing_cols = list(raw.columns)
    price = _valid_price()
    time = F.try_to_timestamp("event_time", F.lit("yyyy-MM-dd HH:mm:ss"))
    totals = raw.agg(
        F.count(F.lit(1)).alias("n"),
        F.count(price).alias("price_count"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        F.avg(price).alias("avg_price"),
        F.stddev_samp(price).alias("stddev_price"),
        F.count_if(F.col("price").isNull() | F.isnan("price")).alias("null_price_rows"),
        F.count_if(F.col("price") <= 0).alias("non_positive_price_rows"),
        F.min(time).alias("min_time"),
        F.max(time).alias("max_time"),
        *[F.count_if(is_missing_text(c)).alias(f"m_{c}") for c in missing_cols],
    )
    # Each row is grouped in eight ways at once, so a task holds many groups for every row it reads.
    with small_splits(raw.sparkSession):
        grouped = materialize(
            raw.sparkSession.sql(
                """
                SELECT grouping_id() AS gid, user_id, product_id, user_session, category_id,
                       brand, category_code, event_type, _key, count(1) AS n
                FROM {profile_input}
                GROUP BY GROUPING SETS ((user_id), (product_id), (user_session), (category_id),
                                        (brand), (category_code), (event_type), (_key))
                """,
                profile_input=raw.select("*", F.struct(*key_digest(*EVENT_KEY)).alias("_key")),
            )
        )
    gid = {}
    cols = ["user_id", "product_id", "user_session", "category_id", "brand", "category_code", "event_type", "_key"]
    # grouping_id() sets one bit per column left out of the grouping set, first column highest.
    for i, c in enumerate(cols):
        gid[c] = ((1 << len(cols)) - 1) ^ (1 << (len(cols) - 1 - i))

    def row(section, item, metric, value, text=None):
        return F.struct(
            F.lit(section).alias("section"),
            (item if isinstance(item, Column) else F.lit(item)).cast("string").alias("item"),
            F.lit(metric).alias("metric"),
            value.cast("double").alias("value"),
            (text if text is not None else F.lit(None)).cast("string").alias("text"),
        )

    total_rows = [
        row("size", None, "total_rows", F.col("n")),
        row("price", None, "price_count", F.col("price_count")),
        row("price", None, "min_price", F.col("min_price")),
        row("price", None, "max_price", F.col("max_price")),
        row("price", None, "avg_price", F.col("avg_price")),
        row("price", None, "stddev_price", F.col("stddev_price")),
        row("price", None, "null_price_rows", F.col("null_price_rows")),
        row("price", None, "non_positive_price_rows", F.col("non_positive_price_rows")),
        row("time_range", None, "min_event_time", F.lit(None), F.col("min_time")),
        row("time_range", None, "max_event_time", F.lit(None), F.col("max_time")),
    ] + [
        row("missing", c, "missing_count", F.col(f"m_{c}")) for c in missing_cols
    ] + [
        row("missing", c, "missing_percentage", percentage(f"m_{c}", "n")) for c in missing_cols
    ]
    sections = [totals.select(F.explode(F.array(*total_rows)).alias("r"))]
    for name, c in CARDINALITY_COLUMNS.items():
        part = grouped.where((F.col("gid") == gid[c]) & F.col(c).isNotNull()).agg(
            row("cardinality", None, name, F.count(F.lit(1))).alias("r")
        )
        sections.append(part)
    keys = grouped.where(F.col("gid") == gid["_key"]).agg(
        F.count(F.lit(1)).alias("distinct_keys"), F.coalesce(F.sum("n"), F.lit(0)).alias("rows")
    )
    sections.append(
        keys.select(
            F.explode(
                F.array(
                    row("duplicates", None, "distinct_keys", F.col("distinct_keys")),
                    row("duplicates", None, "duplicate_rows", F.col("rows") - F.col("distinct_keys")),
                    row(
                        "duplicates",
                        None,
                        "duplicate_percentage",
                        percentage(F.col("rows") - F.col("distinct_keys"), "rows"),
                    ),
                )
            ).alias("r")
        )
    )
    for section, c in (("event_types", "event_type"), ("top_brands", "brand"), ("top_category_codes", "category_code")):
        groups = grouped.where(F.col("gid") == gid[c]).select(c, "n")
        if section != "event_types":
            groups = groups.orderBy(F.col("n").desc(), F.col(c).asc_nulls_last()).limit(k)
        sections.append(groups.select(row(section, F.col(c), "event_count", F.col("n"), F.col(c)).alias("r")))
    out = sections[0]
    for s in sections[1:]:
        out = out.unionByName(s)
    return out.select("r.*")


# DuckDB statements of the raw profiles over the view ``shop_events``.
EVENT_TYPE_DISTRIBUTION_SQL = """
SELECT event_type, count(*) AS event_count,
  100.0 * count(*) / sum(count(*)) OVER () AS percentage
FROM shop_events GROUP BY event_type
"""

CARDINALITY_OVERVIEW_SQL = """
SELECT count(*) AS total_rows, count(DISTINCT user_id) AS distinct_users,
  count(DISTINCT product_id) AS distinct_products, count(DISTINCT user_session) AS distinct_sessions,
  count(DISTINCT category_id) AS distinct_category_ids, count(DISTINCT brand) AS distinct_brands
FROM shop_events
"""

PRICE_STATS_SQL = """
SELECT count(p) AS price_count, min(p) AS min_price, max(p) AS max_price, avg(p) AS avg_price,
  stddev_samp(p) AS stddev_price
FROM (SELECT CASE WHEN NOT isnan(price) THEN price END AS p FROM shop_events)
"""

INVALID_PRICE_COUNTS_SQL = """
SELECT count_if(price IS NULL OR isnan(price)) AS null_price_rows,
  count_if(price <= 0) AS non_positive_price_rows
FROM shop_events
"""


def missing_counts_sql(table: str, cols: list[str]) -> str:
    """DuckDB statement of :func:`missing_counts` over ``table``."""
    parts = [
        f"""SELECT '{c}' AS column_name,
  count_if({c} IS NULL OR lower(trim(CAST({c} AS VARCHAR), ' ')) IN ('', 'null')) AS missing_count,
  100.0 * count_if({c} IS NULL OR lower(trim(CAST({c} AS VARCHAR), ' ')) IN ('', 'null'))
    / NULLIF(count(*), 0) AS missing_percentage
FROM {table}"""
        for c in cols
    ]
    return "\nUNION ALL\n".join(parts)


MISSING_VALUE_REPORT_SQL = missing_counts_sql(
    "shop_events",
    ["event_time", "event_type", "product_id", "category_id", "category_code", "brand", "price", "user_id", "user_session"],
)

DUPLICATE_REPORT_SQL = """
SELECT total_rows, distinct_keys, total_rows - distinct_keys AS duplicate_rows,
  100.0 * (total_rows - distinct_keys) / NULLIF(total_rows, 0) AS duplicate_percentage
FROM (SELECT (SELECT count(*) FROM shop_events) AS total_rows,
             (SELECT count(*) FROM (SELECT DISTINCT event_time, event_type, product_id, user_id, user_session
                                    FROM shop_events)) AS distinct_keys)
"""


def top_values_sql(table: str, col: str, k: int = 20) -> str:
    """DuckDB statement of :func:`top_values`."""
    return f"""
SELECT CAST(row_number() OVER (ORDER BY event_count DESC, {col} ASC NULLS LAST) AS INT) AS rank, {col}, event_count
FROM (SELECT {col}, count(*) AS event_count FROM {table} GROUP BY {col}
      ORDER BY event_count DESC, {col} ASC NULLS LAST LIMIT {k})
"""


TOP_BRANDS_SQL = top_values_sql("shop_events", "brand")
TOP_CATEGORY_CODES_SQL = top_values_sql("shop_events", "category_code")
CLICKSTREAM_SQL_MAX_CATEGORY_SQL = "SELECT max(category_code) AS max_category_code FROM shop_events"


def sql_query(df: DataFrame, sql: str, view: str = "clickstream") -> DataFrame:
    """Run ad hoc SQL over ``df`` exposed as the temporary view ``view`` (default ``clickstream``)."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(sql)


def cleaning_summary(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Bronze rows, Silver rows, rows removed by cleaning and their percentage (0 to 100).

    Two one-row counts joined side by side; the percentage is null for an
    empty Bronze.
    """
    bronze_rows = bronze.agg(F.count(F.lit(1)).alias("bronze_rows"))
    silver_rows = silver.agg(F.count(F.lit(1)).alias("silver_rows"))
    removed = F.col("bronze_rows") - F.col("silver_rows")
    return bronze_rows.crossJoin(silver_rows).select(
        "bronze_rows",
        "silver_rows",
        removed.alias("removed_rows"),
        percentage(removed, "bronze_rows").alias("removed_percentage"),
    )
