"""Small raw-log tables built by the tests."""

from shoplake.schema import RAW_SCHEMA

# Dirty rows, one per cleaning rule, plus odd text.  Made up for the tests.
DIRTY_ROWS = [
    ("2024-01-01 10:00:00", " VIEW ", 1, 10, "Home.Kitchen.Kettle", " Acme ", 20.00, 100, "s1"),
    ("2024-01-01 10:00:00", "view", 1, 10, "home.kitchen.kettle", "acme", 25.00, 100, "s1"),
    ("2024-01-01 10:01:00", "cart", 2, 11, "", "NULL", 5.00, 100, "s1"),
    ("2024-01-01 10:02:00", "purchase", 3, 12, "a..c.d", " null ", 7.50, 100, "s1"),
    ("2024-01-01 10:02:00", "purchase", 3, 12, "a..c.d", " null ", 7.50, 100, "s1"),
    ("2024-01-01 10:03:00", "view", 4, 13, "toys", "zed", 1.00, 101, "null"),
    ("2024-01-01 10:04:00", "wishlist", 4, 13, "toys", "zed", 1.00, 101, "s2"),
    ("2024-01-01 10:05:00", None, 4, 13, "toys", "zed", 1.00, 101, "s2"),
    (None, "view", 4, 13, "toys", "zed", 1.00, 101, "s2"),
    ("2024-01-01 10:06:00", "view", None, 13, "toys", "zed", 1.00, 101, "s2"),
    ("2024-01-01 10:07:00", "view", 4, None, "toys", "zed", 1.00, 101, "s2"),
    ("2024-01-01 10:08:00", "view", 4, 13, "toys", "zed", None, 101, "s2"),
    ("2024-01-01 10:09:00", "view", 4, 13, "toys", "zed", 0.00, 101, "s2"),
    ("2024-01-01 10:10:00", "view", 4, 13, "toys", "zed", -1.00, 101, "s2"),
    ("2024-01-01 10:11:00", "view", 4, 13, "toys", "zed", 1.00, None, "s2"),
    ("2024-01-01 10:12:00", "view", 4, 13, "toys", "zed", 1.00, 101, None),
]

# Rows every one of which must be dropped: bad times, tab-padded type, bad prices.
ODD_INVALID_ROWS = [
    ("2024-11-31 08:15:00", "view", 5, 14, "toys", "zed", 1.0, 102, "s3"),
    ("N/A", "view", 5, 14, "toys", "zed", 1.0, 102, "s3"),
    ("10/05/2024 13:45", "view", 5, 14, "toys", "zed", 1.0, 102, "s3"),
    ("1730000000", "view", 5, 14, "toys", "zed", 1.0, 102, "s3"),
    ("2024-10-07T25:61:00", "view", 5, 14, "toys", "zed", 1.0, 102, "s3"),
    (" 2024-10-07 10:00:00", "view", 5, 14, "toys", "zed", 1.0, 102, "s3"),
    ("2024-10-07 10:00:00", "view\t", 5, 14, "toys", "zed", 1.0, 102, "s3"),
    ("2024-10-07 10:00:01", "view", 5, 14, "toys", "zed", float("nan"), 102, "s3"),
    ("2024-10-07 10:00:02", "view", 5, 14, "toys", "zed", float("inf"), 102, "s3"),
]

# Clean journeys with known Gold results.
JOURNEY_ROWS = [
    ("2024-01-07 10:00:00", "view", 1, 10, "home.kitchen", "acme", 100.00, 1, "s1"),
    ("2024-01-07 10:05:00", "view", 1, 10, "home.kitchen", "acme", 100.00, 1, "s1"),
    ("2024-01-07 10:10:00", "cart", 1, 10, "home.kitchen", "acme", 100.00, 1, "s1"),
    ("2024-01-07 10:30:00", "purchase", 1, 10, "home.kitchen", "acme", 100.00, 1, "s1"),
    ("2024-01-08 09:00:00", "purchase", 2, 13, "toys", "zed", 20.00, 1, "s2"),
    ("2024-01-15 09:00:00", "purchase", 1, 10, "home.kitchen", "acme", 100.00, 1, "s3"),
    ("2024-01-03 12:00:00", "view", 2, 13, "toys", "zed", 20.00, 2, "s4"),
    ("2024-01-03 12:01:00", "cart", 2, 13, "toys", "zed", 20.00, 2, "s4"),
    ("2024-01-03 12:02:00", "purchase", 2, 13, "toys", "zed", 20.00, 2, "s4"),
    ("2024-01-03 23:50:00", "view", 3, 13, "toys", "nova", 5.00, 3, "s5"),
    ("2024-01-04 00:10:00", "cart", 3, 13, "toys", "nova", 5.00, 3, "s5"),
]


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def write_raw(spark, rows, path):
    raw_frame(spark, rows).coalesce(1).write.mode("overwrite").parquet(path)
