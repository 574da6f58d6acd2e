"""The one-pass raw profile agrees with the single-purpose profiling reports."""

import pytest

from rows import DIRTY_ROWS, raw_frame
from shoplake.operators import profile
from shoplake.plans import jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_one_pass_profile_matches_the_separate_reports(spark, data_root, folder):
    raw = jobs.raw(spark, f"{data_root}/{folder}")
    rows = profile.raw_profile_report(raw).collect()
    got = {(r["section"], r["item"], r["metric"]): r for r in rows}

    card = profile.cardinality_overview(raw).first().asDict()
    assert got[("size", None, "total_rows")]["value"] == card["total_rows"]
    for name in profile.CARDINALITY_COLUMNS:
        assert got[("cardinality", None, name)]["value"] == card[name], name

    prices = profile.price_stats(raw).first().asDict()
    prices.update(profile.invalid_price_counts(raw).first().asDict())
    for name, value in prices.items():
        assert got[("price", None, name)]["value"] == pytest.approx(value, rel=1e-9), name

    dup = profile.duplicate_report(raw).first().asDict()
    for name in ("distinct_keys", "duplicate_rows", "duplicate_percentage"):
        assert got[("duplicates", None, name)]["value"] == pytest.approx(dup[name], rel=1e-12), name

    for r in profile.missing_counts(raw).collect():
        assert got[("missing", r["column_name"], "missing_count")]["value"] == r["missing_count"]

    types = {r["event_type"]: r["event_count"] for r in profile.event_type_counts(raw).collect()}
    listed = {r["item"]: r["value"] for r in rows if r["section"] == "event_types"}
    assert listed == types

    top = [(r["brand"], r["event_count"]) for r in profile.top_brands(raw).orderBy("rank").collect()]
    listed = sorted(
        ((r["item"], r["value"]) for r in rows if r["section"] == "top_brands"),
        key=lambda x: (-x[1], x[0] is None, x[0] or ""),
    )
    assert listed == top


def test_keys_with_nulls_in_different_places_are_distinct(spark):
    rows = spark.createDataFrame([(None, 5), (5, None), (5, None), (None, None), (5, 5)], "a long, b long")
    report = profile.duplicate_report(rows, ["a", "b"]).first()
    assert (report["total_rows"], report["distinct_keys"], report["duplicate_rows"]) == (5, 4, 1)


def test_tasks_read_small_parts_of_the_log(spark, monkeypatch):
    limits, write = [], profile.materialize
    monkeypatch.setattr(profile, "materialize", lambda df: limits.append(spark.conf.get("spark.sql.files.maxPartitionBytes")) or write(df))
    profile.raw_profile_report(raw_frame(spark, DIRTY_ROWS))
    assert limits == ["32m"]
