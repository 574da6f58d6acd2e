"""Bronze keeps every delivery, and stopped merges do not outlive a rebuilt Silver.  All rows are made up for the tests."""

from collections import Counter

import pytest

from rows import JOURNEY_ROWS, raw_frame, write_raw
from shoplake.operators import clean, gold, journeys
from shoplake.plans import batch, incremental
from shoplake.schema import RAW_COLUMNS, SILVER_DATA_COLUMNS
from shoplake.sources import bronze, fs, inspect, sample
from shoplake.sources.tables import CSV_OPTIONS

LATER = [
    ("2024-01-07 10:00:00", "view", 1, 10, "home.kitchen", "acme", 90.00, 1, "s1"),
    ("2024-01-20 08:00:00", "purchase", 2, 13, "toys", "zed", 20.00, 2, "s6"),
    ("bad time", "view", 2, 13, "toys", "zed", 20.00, 2, "s6"),
    JOURNEY_ROWS[0],
]


def data(df):
    return sorted(df.select(SILVER_DATA_COLUMNS).collect())


def raw_rows(df):
    return Counter(tuple(r) for r in df.select(*RAW_COLUMNS).collect())


def test_bronze_keeps_every_delivery(spark, tmp_path):
    root = str(tmp_path)
    write_raw(spark, JOURNEY_ROWS, f"{root}/log.parquet")
    write_raw(spark, LATER, f"{root}/later.parquet")
    batch.run_batch(spark, f"{root}/log.parquet", f"{root}/lake")
    first = bronze.read_bronze(spark, f"{root}/lake/bronze").collect()
    for _ in range(2):
        batch.refresh_with_delivery(spark, f"{root}/later.parquet", f"{root}/lake")
        kept = bronze.read_bronze(spark, f"{root}/lake/bronze")
        assert raw_rows(kept) == Counter(JOURNEY_ROWS + LATER)
    rows = kept.collect()
    assert set(first) <= set(rows)
    assert max(r.ingestion_time for r in first) < max(r.ingestion_time for r in rows)
    expected = data(clean.silver_events(raw_frame(spark, JOURNEY_ROWS + LATER)))
    assert data(incremental.read_silver(spark, f"{root}/lake/silver")) == expected
    assert data(batch.rebuild_silver(spark, f"{root}/lake")) == expected
    # A new run of the batch starts from its own log alone.
    batch.run_batch(spark, f"{root}/log.parquet", f"{root}/lake")
    assert raw_rows(bronze.read_bronze(spark, f"{root}/lake/bronze")) == Counter(JOURNEY_ROWS)


def test_a_stopped_landing_is_repeated(spark, tmp_path):
    root = str(tmp_path)
    write_raw(spark, JOURNEY_ROWS, f"{root}/log.parquet")
    folder = f"{root}/bronze/delivery={fs.fingerprint(spark, f'{root}/log.parquet')}"
    # Part of the rows arrived, but the write was never committed.
    raw_frame(spark, JOURNEY_ROWS[:3]).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(folder)
    bronze.land_delivery(spark, f"{root}/log.parquet", f"{root}/bronze")
    assert raw_rows(bronze.read_bronze(spark, f"{root}/bronze")) == Counter(JOURNEY_ROWS)


def test_a_log_without_rows_lands(spark, tmp_path):
    write_raw(spark, [], f"{tmp_path}/log.parquet")
    assert bronze.land_delivery(spark, f"{tmp_path}/log.parquet", f"{tmp_path}/bronze", first=True).count() == 0


def test_a_merge_staged_before_a_rebuild_is_ignored(spark, tmp_path, monkeypatch):
    silver, stage = f"{tmp_path}/silver", f"{tmp_path}/stage"
    batch.build_silver(raw_frame(spark, JOURNEY_ROWS), silver)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(incremental, "_apply_staged", stop)
        with pytest.raises(KeyboardInterrupt):
            incremental.merge_delivery(spark, silver, raw_frame(spark, LATER), stage)
    # The corrected log has another price, and no longer the last event.
    corrected = [(*JOURNEY_ROWS[0][:6], 80.0, *JOURNEY_ROWS[0][7:]), *JOURNEY_ROWS[1:-1]]
    batch.build_silver(raw_frame(spark, corrected), silver)
    incremental.merge_delivery(spark, silver, raw_frame(spark, LATER[1:3]), stage)
    expected = clean.silver_events(raw_frame(spark, corrected + LATER[1:3]))
    assert data(incremental.read_silver(spark, silver)) == data(expected)


def test_revenue_shares_of_tiny_and_huge_prices(spark):
    for price in (4e-7, 1e33):
        event = ("2024-01-07 10:00:00", "purchase", 1, 10, "toys", "acme", price, 1, "s1")
        row = gold.gold_brand_performance(clean.silver_events(raw_frame(spark, [event]))).first()
        assert (row["revenue"], row["revenue_share"]) == (price, 1.0)


def test_head_sample_opens_only_the_first_files(spark, tmp_path):
    path = f"{tmp_path}/log"
    raw_frame(spark, JOURNEY_ROWS * 4).repartition(11).write.parquet(path)
    sizes = Counter(r[0] for r in spark.read.parquet(path).select("_metadata.file_path").collect())
    sizes = dict(sorted(sizes.items()))
    offsets = sample.file_offsets(spark, path, 13, step=1)
    expected, before = [], 0
    for file, rows in sizes.items():
        if before < 13:
            expected.append((file, before))
        before += rows
    assert offsets == expected and len(offsets) < len(sizes)
    assert sample.head_rows(spark, path, 13).count() == 13
    assert len(sample.file_offsets(spark, path, 10**6, step=2)) == len(sizes)


def test_csv_types_are_those_that_all_values_fit(spark, tmp_path):
    columns = {
        "int": ["1", "-2147483648", None, ""],
        "bigint": ["1", "2147483648", "7", None],
        "too.big": ["1", "9223372036854775808", "7", None],
        "double": ["1", "-1.5E-7", "NaN", "Infinity"],
        "float text": ["1f", "2", "3", "4"],
        "timestamp": ["2024-02-29 10:00:00", None, "", "2024-01-01 00:00:00"],
        "no `time": ["2023-02-29 10:00:00", None, "", "2024-01-01 00:00:00"],
        "nothing": [None, "", None, ""],
        "text": ["two\nlines", 'a "quoted", one', "3", "4"],
        "padded": [" 1", "2", "3", "4"],
    }
    table = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"c{i} string" for i in range(len(columns)))).toDF(*columns)
    table.repartition(3).write.options(**CSV_OPTIONS).csv(f"{tmp_path}/csv")
    found = inspect.inspect_csv(spark, "s", f"{tmp_path}/csv", multi_line=True).orderBy("ordinal").collect()
    kinds = ["int", "bigint", "double", "double", "string", "timestamp", "string", "string", "string", "string"]
    assert [tuple(r) for r in found] == [("s", i + 1, c, k, 4) for i, (c, k) in enumerate(zip(columns, kinds))]
    read = inspect.read_inferred(spark, f"{tmp_path}/csv", multi_line=True)
    assert [kind for _, kind in read.dtypes] == kinds and read.count() == 4


def test_journeys_are_shuffled_once(spark):
    events = spark.range(9).selectExpr(
        "concat('s', id % 3) AS user_session", "id AS product_id", "timestamp_seconds(id) AS event_time", "'view' AS event_type"
    )
    plan = journeys.ordered_steps(events)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
