"""Bronze landing, head samples and the batch run."""

import datetime as dt
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rows import DIRTY_ROWS, JOURNEY_ROWS, write_raw
from shoplake.operators.quality import QualityGateError
from shoplake.plans import batch
from shoplake.schema import RAW_COLUMNS, RAW_SCHEMA
from shoplake.sources import bronze, layers, sample

# Text that must survive the CSV round trip unchanged.  Made up for the tests.
ODD_TEXT_ROWS = [
    ("2024-01-01 10:00:00", " VIEW ", 1, 10, "a,b", 'say "hi"', 1.5, 1, ""),
    ("2024-01-01 10:00:01", "view\t", 2, 11, "null", "  two  spaces ", float("nan"), 2, None),
    (None, None, None, None, None, None, None, None, "multi\nline"),
    ("N/A", "", 3, 12, "NULL", "\\back\\slash", -1.0, 3, "s"),
]


def _rows(df):
    return Counter(tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in df.collect())


def test_bronze_keeps_every_row_and_adds_lineage(spark):
    scratch = tempfile.mkdtemp()
    raw_path = f"{scratch}/raw.parquet"
    write_raw(spark, DIRTY_ROWS + DIRTY_ROWS[:3], raw_path)
    start = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    bronze.bronze_ingest(spark, raw_path, f"{scratch}/bronze")
    out = bronze.bronze_ingest(spark, raw_path, f"{scratch}/bronze")
    assert out.count() == len(DIRTY_ROWS) + 3
    assert _rows(out.select(RAW_COLUMNS)) == _rows(spark.read.schema(RAW_SCHEMA).parquet(raw_path))
    lineage = out.select("ingestion_time", "source_file").distinct().collect()
    assert len(lineage) == 1
    assert lineage[0]["source_file"].startswith("file:") and lineage[0]["source_file"].endswith(".parquet")
    assert lineage[0]["ingestion_time"] >= start - dt.timedelta(seconds=5)


@pytest.mark.parametrize("n", [0, 2, 4, 100])
def test_head_sample_round_trip(spark, n):
    scratch = tempfile.mkdtemp()
    raw_path = f"{scratch}/raw.parquet"
    write_raw(spark, ODD_TEXT_ROWS, raw_path)
    out = sample.head_sample(spark, raw_path, f"{scratch}/sample", n)
    stored = pq.read_table(raw_path).to_pylist()[:n]
    got = sorted(out.collect(), key=lambda r: r["row_number"])
    assert [r["row_number"] for r in got] == list(range(1, len(stored) + 1))
    for want, have in zip(stored, got):
        for c in RAW_COLUMNS:
            w, h = want[c], have[c]
            if isinstance(w, float) and w != w:
                assert h != h
            else:
                assert h == w, (c, w, h)


def test_head_sample_follows_files_then_positions(spark):
    scratch = tempfile.mkdtemp()
    folder = f"{scratch}/log"
    spark.createDataFrame(JOURNEY_ROWS[:5], RAW_SCHEMA).coalesce(1).write.parquet(f"{folder}/part=a")
    spark.createDataFrame(JOURNEY_ROWS[5:], RAW_SCHEMA).coalesce(1).write.parquet(f"{folder}/part=b")
    out = sample.head_rows(spark, folder, 7).orderBy("row_number").collect()
    assert [r["event_time"] for r in out] == [r[0] for r in JOURNEY_ROWS[:7]]


def test_batch_run_writes_every_layer_and_reruns_identically(spark):
    scratch = tempfile.mkdtemp()
    raw_path = f"{scratch}/raw.parquet"
    write_raw(spark, JOURNEY_ROWS + DIRTY_ROWS, raw_path)
    first = {r["layer"]: r["row_count"] for r in batch.run_batch(spark, raw_path, f"{scratch}/out").collect()}
    assert first["bronze"] == len(JOURNEY_ROWS) + len(DIRTY_ROWS)
    assert first["silver"] == len(JOURNEY_ROWS) + 4
    assert first["gold_event_funnel"] == 1
    gold_rows = spark.read.parquet(f"{scratch}/out/gold/gold_brand_performance").collect()
    second = {r["layer"]: r["row_count"] for r in batch.run_batch(spark, raw_path, f"{scratch}/out").collect()}
    assert first == second
    assert sorted(gold_rows) == sorted(spark.read.parquet(f"{scratch}/out/gold/gold_brand_performance").collect())


def test_batch_run_stops_before_gold_when_the_gate_fails(spark, monkeypatch):
    scratch = tempfile.mkdtemp()
    raw_path = f"{scratch}/raw.parquet"
    write_raw(spark, JOURNEY_ROWS, raw_path)

    def broken_silver(bronze_df, **options):
        from shoplake.operators.clean import silver_events

        good = silver_events(bronze_df, **options)
        return good.unionByName(good.limit(1))

    monkeypatch.setattr(batch, "silver_events", broken_silver)
    with pytest.raises(QualityGateError):
        batch.run_batch(spark, raw_path, f"{scratch}/out")
    from shoplake.sources import fs

    assert not fs.exists(spark, f"{scratch}/out/gold")


def test_sessions_take_less_room_in_a_layer_than_as_text(spark, tmp_path):
    layers.write_layer(spark.range(20_000).select(F.expr("uuid()").alias("user_session")), str(tmp_path / "layer"))
    stored = sum(f.stat().st_size for f in (tmp_path / "layer").glob("*.parquet"))
    assert stored < 20_000 * 30  # of 36 characters each
