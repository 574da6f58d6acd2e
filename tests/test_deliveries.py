"""Delivered files: headed CSV, paths with spaces, first inspection, and rejected rows."""

from collections import Counter

import pytest

from rows import DIRTY_ROWS, ODD_INVALID_ROWS, raw_frame, write_raw
from shoplake.operators.clean import clean_events, invalid_events, silver_data, silver_events
from shoplake.plans import batch, jobs
from shoplake.schema import RAW_COLUMNS
from shoplake.sources import bronze, sample
from shoplake.sources.tables import CSV_OPTIONS

# Made up for the test: text that CSV has to quote or that readers like to trim.
ODD_TEXT_ROWS = [
    ("2024-10-07 10:00:00", "view", 5, 14, 'a,"b"', "back\\slash", 0.1 + 0.2, 102, "two\nlines"),
    ("2024-10-07 10:00:00", " view\t", 5, 14, "", None, float("nan"), 102, "carriage\r\nreturn"),
    (None, "", None, None, None, "", None, None, None),
    ("  ", '"', 2**62, -1, "\\", "größe 東京", 1e23, 0, "\ttab "),
    ("x", '\\"', 1, 1, "a\rb", "null", float("inf"), 1, " "),
]


def as_counts(df):
    return Counter(tuple(repr(v) for v in r) for r in df.select(*RAW_COLUMNS).collect())


def test_csv_lands_in_bronze_with_the_values_of_parquet(spark, tmp_path):
    rows = raw_frame(spark, ODD_TEXT_ROWS + DIRTY_ROWS)
    delivered, target = f"{tmp_path}/delivered log", f"{tmp_path}/bronze"
    # Another column order than the declared one, and a column nobody asked for.
    rows.selectExpr("price AS price", "'x' AS note", *[c for c in RAW_COLUMNS if c != "price"]).write.options(
        **CSV_OPTIONS
    ).csv(delivered)
    got = bronze.bronze_ingest(spark, delivered, target, file_format="csv", multi_line=True)
    assert as_counts(got) == as_counts(rows)
    assert got.where("source_file IS NULL OR source_file NOT LIKE '%.csv'").count() == 0
    assert got.select("ingestion_time").distinct().count() == 1


def test_batch_over_csv_gives_the_silver_of_parquet(spark, tmp_path):
    raw_frame(spark, DIRTY_ROWS).write.options(**CSV_OPTIONS).csv(f"{tmp_path}/log")
    batch.run_batch(spark, f"{tmp_path}/log", f"{tmp_path}/out", file_format="csv")
    got = silver_data(spark.read.parquet(f"{tmp_path}/out/silver")).collect()
    assert sorted(map(str, got)) == sorted(map(str, silver_data(silver_events(raw_frame(spark, DIRTY_ROWS))).collect()))


def test_unknown_file_format_is_refused(spark, tmp_path):
    with pytest.raises(ValueError):
        bronze.bronze_ingest(spark, f"{tmp_path}/log", f"{tmp_path}/bronze", file_format="xml")


def test_head_sample_from_a_path_with_spaces(spark, tmp_path):
    folder = f"{tmp_path}/shop log %20"
    raw_frame(spark, DIRTY_ROWS).repartition(3).write.parquet(folder)
    got = sample.head_sample(spark, folder, f"{tmp_path}/out", 9).orderBy("row_number").collect()
    assert [r["row_number"] for r in got] == list(range(1, 10))


def test_source_inspection_and_event_type_counts(spark, data_root):
    data_dir = f"{data_root}/odd"
    rows = jobs.raw_source_inspection(spark, data_dir).collect()
    for name in ("shop_events", "purchase_export"):
        table = spark.read.parquet(f"{data_dir}/{name}.parquet")
        expected = [(i + 1, c, t, table.count()) for i, (c, t) in enumerate(table.dtypes)]
        got = sorted((r["ordinal"], r["column_name"], r["data_type"], r["row_count"]) for r in rows if r["source"] == name)
        assert got == expected
    counts = jobs.source_event_type_counts(spark, data_dir).collect()
    assert {r["source"] for r in counts} == {"shop_events", "log_increment"}
    log = Counter(r["event_type"] for r in jobs.raw(spark, data_dir).select("event_type").collect())
    assert {r["event_type"]: r["event_count"] for r in counts if r["source"] == "shop_events"} == log


def test_rejected_and_valid_rows_make_up_the_log(spark):
    raw = raw_frame(spark, DIRTY_ROWS + ODD_INVALID_ROWS + ODD_TEXT_ROWS)
    rejected = invalid_events(raw)
    assert rejected.count() + clean_events(raw).count() == raw.count()
    assert rejected.where("size(invalid_columns) = 0").count() == 0
    nothing = rejected.where("event_type = '' AND price IS NULL").first()
    assert nothing["invalid_columns"] == [
        "category_id", "event_time", "event_type", "price", "product_id", "user_id", "user_session"
    ]


def test_preview_is_the_first_rows_in_key_order(spark, tmp_path):
    write_raw(spark, DIRTY_ROWS, f"{tmp_path}/shop_events.parquet")
    got = jobs.preview_rows(spark, str(tmp_path), 2).collect()
    assert [(str(r["event_time"]), r["event_type"]) for r in got] == [
        ("2024-01-01 10:00:00", "view"), ("2024-01-01 10:01:00", "cart")
    ]
