"""Physical plans stay inside the JVM and push work into the scan."""

import contextlib
import io
import re

import pytest

from shoplake.operators import gold
from shoplake.plans import jobs


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_silver_scan_pushes_filters_and_prunes_columns(spark, data_root):
    text = plan_text(gold.gold_event_funnel(jobs.silver_plan(spark, f"{data_root}/sf0.01")))
    assert "PushedFilters: [IsNotNull(product_id), IsNotNull(category_id), IsNotNull(price)" in text
    assert "GreaterThan(price,0.0)" in text
    # The funnel never computes category levels.
    assert "category_level" not in text
    # One shuffle deduplicates on the event key; the other gathers the one-row total.
    assert len(re.findall(r"\(\d+\) Exchange\n", text)) == 2
    assert "hashpartitioning(event_time" in text
    assert "SinglePartition" in text


def test_raw_profile_reads_only_the_price_column(spark, data_root):
    text = plan_text(jobs.price_stats(spark, f"{data_root}/sf0.01"))
    assert "ReadSchema: struct<price:double>" in text


@pytest.mark.parametrize(
    "name",
    ["gold_rfm_segments", "gold_cohort_retention", "session_comparison", "top_performers",
     "last_cart_lag", "cart_dropoff", "lagged_interest_signal", "raw_profile_report"],
)
def test_no_python_evaluation(spark, data_root, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.01"))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in text, (name, python_node)


def test_top_performers_keeps_only_k_rows_per_task(spark, data_root):
    text = plan_text(jobs.top_performers(spark, f"{data_root}/sf0.01"))
    assert "WindowGroupLimit" in text


def _silver_scans(text: str) -> int:
    """Scans of Silver rows (those read event_type) in a formatted plan."""
    return len(re.findall(r"ReadSchema: struct<[^>]*event_type", text))


def test_performance_and_drilldown_read_silver_once(spark, data_root):
    from shoplake.operators import market

    silver = jobs.silver(spark, f"{data_root}/sf0.01")
    # The grouped brand table is written while the plan is built; what is left reads only that table.
    assert _silver_scans(plan_text(gold.gold_brand_performance(silver))) == 0
    assert _silver_scans(plan_text(market.brand_drilldown(silver))) == 1


def test_analyses_that_compare_days_or_events_leave_no_repeated_silver_scan(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    # The daily table, and the narrow cart and purchase rows, are written once while the plan is built.
    for job in (jobs.lagged_interest_signal, jobs.cart_purchase_divergence, jobs.revenue_growth_drivers):
        assert "category_level" not in plan_text(job(spark, data_dir))
        assert _silver_scans(plan_text(job(spark, data_dir))) == 0
    from shoplake.operators import asof

    silver = jobs.silver(spark, data_dir)
    path = silver.inputFiles()[0].rsplit("/", 1)[0].split("://")[-1].lstrip("/")
    assert path not in plan_text(asof.last_cart_lag(silver))
    assert path not in plan_text(asof.purchase_lag_in_session(silver))


def test_raw_profile_leaves_one_raw_scan_after_its_counts(spark, data_root):
    from shoplake.operators import profile

    text = plan_text(profile.raw_profile_report(jobs.raw(spark, f"{data_root}/sf0.01")))
    assert len(re.findall(r"Location: [^\n]*shop_events", text)) == 1
