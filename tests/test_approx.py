"""Approximate variants stay within their stated error of the exact answers."""

import pytest

from shoplake.operators import gold, profile, sessions
from shoplake.plans import jobs


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def test_approx_cardinality_within_five_percent(spark, data_dir):
    raw = jobs.raw(spark, data_dir)
    exact = profile.cardinality_overview(raw).first().asDict()
    approx = profile.cardinality_overview(raw, approx=True).first().asDict()
    assert approx["total_rows"] == exact["total_rows"]
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v, k


def test_approx_medians_within_one_percent_of_rank(spark, data_dir):
    s = gold.gold_session_summary(jobs.silver(spark, data_dir)).cache()
    exact = {r["has_purchase"]: r for r in sessions.session_comparison(s).collect()}
    approx = {r["has_purchase"]: r for r in sessions.session_comparison(s, approx=True).collect()}
    for flag, row in exact.items():
        group = s.where(s.has_purchase == flag)
        n = row["sessions"]
        for measure, col in sessions.SESSION_MEASURES.items():
            assert approx[flag][f"mean_{measure}"] == pytest.approx(row[f"mean_{measure}"], rel=1e-9)
            value = approx[flag][f"median_{measure}"]
            below = group.where(group[col] < value).count()
            at_or_below = group.where(group[col] <= value).count()
            middle = (n - 1) / 2
            assert below - 0.01 * n <= middle + 1 and at_or_below + 0.01 * n >= middle, measure


def test_approx_rfm_and_flags_have_the_exact_columns(spark, data_dir):
    s = jobs.silver(spark, data_dir)
    exact = gold.gold_rfm_segments(s)
    approx = gold.gold_rfm_segments(s, approx=True)
    assert approx.columns == exact.columns and approx.count() == exact.count()
    flagged = gold.gold_product_performance(s, approx=True)
    assert flagged.columns == gold.gold_product_performance(s).columns
    assert flagged.where("views = 0 AND high_view_low_purchase").count() == 0


def test_approx_rfm_scores_within_one_percent_of_rank(spark, data_dir):
    rows = gold.gold_rfm_segments(jobs.silver(spark, data_dir), approx=True).toPandas()
    # A score of s says that s - 1 cut points, at ranks 0.2, 0.4, ..., lie below the value.
    for value, score in {
        "recency_days": 6 - rows["r_score"], "frequency": rows["f_score"], "monetary": rows["m_score"]
    }.items():
        below = rows[value].rank(method="min").sub(1) / len(rows)
        up_to = rows[value].rank(method="max") / len(rows)
        assert (up_to >= (score - 1) / 5 - 0.01).all(), value
        assert ((below <= score / 5 + 0.01) | (score == 5)).all(), value


def test_approx_flags_differ_from_exact_ones_only_near_the_cut_points(spark, data_dir):
    s = jobs.silver(spark, data_dir)
    exact = gold.gold_product_performance(s).toPandas().set_index("product_id")
    approx = gold.gold_product_performance(s, approx=True).toPandas().set_index("product_id")
    other = exact["high_view_low_purchase"] != approx["high_view_low_purchase"].reindex(exact.index)
    assert exact["high_view_low_purchase"].any()
    assert other.mean() <= 0.02
