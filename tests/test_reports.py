"""Approximate statistics, sliceable measures, scorecard, report and refresh jobs."""

import decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.operators import kpis, measures, stats
from salesmart.plans import bi
from salesmart.plans.tables import StarSchema


def _within_rank(values, got, p, tol=0.01):
    xs = np.sort(np.asarray(values, dtype=float))
    n = len(xs)
    target = p * (n - 1)
    positions = np.nonzero(np.isclose(xs, got, rtol=0, atol=1e-9))[0]
    assert positions.size, got
    assert np.min(np.abs(positions - target)) <= tol * n


def test_approx_clv_within_rank_error(spark, mid_root):
    v = StarSchema(spark, mid_root).valid
    spend = [float(r.s) for r in v.groupBy("customer_id").agg(F.coalesce(F.sum("total_amount"), F.lit(0)).alias("s")).collect()]
    row = kpis.approx_clv_percentiles(v).first()
    assert row.avg_clv == pytest.approx(np.mean(spend), rel=1e-9)
    _within_rank(spend, row.median_clv, 0.5)
    _within_rank(spend, row.p90_clv, 0.9)


def test_approx_outliers_within_rank_error(spark, odd_root):
    w = StarSchema(spark, odd_root).wide
    amounts = [float(r[0]) for r in w.where(F.col("total_amount").isNotNull()).select("total_amount").collect()]
    row = stats.approx_outlier_summary(w).first()
    _within_rank(amounts, row.q1, 0.25)
    _within_rank(amounts, row.q3, 0.75)
    lo, hi = row.lower_bound, row.upper_bound
    assert row.iqr == pytest.approx(row.q3 - row.q1)
    outside = [a for a in amounts if a < lo or a > hi]
    assert row.outlier_rows == len(outside)
    assert row.outlier_pct == pytest.approx(100.0 * len(outside) / w.count())


def test_slice_measures_matches_brute_force(spark, odd_root):
    w = StarSchema(spark, odd_root).wide
    got = measures.slice_measures(
        w, ["total_revenue", "total_orders", "aov", "cancellation_rate"], ["category"], {"year": 2024, "tier": ["Gold", "Silver"]}
    )
    rows = (
        w.where((F.col("order_year") == 2024) & F.col("tier").isin("Gold", "Silver"))
        .select("category", "order_id", "qty", "unit_price", "discount_pct", "status")
        .collect()
    )
    by_cat = {}
    for r in rows:
        by_cat.setdefault(r.category, []).append(r)
    result = {r.category: r for r in got.collect()}
    assert set(result) == set(by_cat)
    for cat, rs in by_cat.items():
        rev = sum(
            (decimal.Decimal(r.qty) * r.unit_price * (100 - (r.discount_pct or 0)) / 100)
            for r in rs
            if r.qty is not None and r.unit_price is not None
        )
        orders = {r.order_id for r in rs}
        cancelled = {r.order_id for r in rs if r.status == "Cancelled"}
        assert result[cat].total_revenue == rev
        assert result[cat].total_orders == len(orders)
        assert result[cat].aov == pytest.approx(float(rev) / len(orders))
        assert result[cat].cancellation_rate == pytest.approx(len(cancelled) / len(orders))


def test_measure_laws(spark, odd_root):
    w = StarSchema(spark, odd_root).wide
    steps = {r.label: r.amount for r in bi.discount_waterfall(spark, odd_root).collect()}
    assert steps["Gross"] + steps["Discount"] == steps["Net"]
    matrix = bi.category_matrix(spark, odd_root)
    level0 = matrix.where("level = 0").groupBy("category").agg(F.sum("revenue").alias("s"))
    level1 = matrix.where("level = 1").select("category", "revenue")
    joined = level0.join(level1, level0.category.eqNullSafe(level1.category))
    assert joined.where(F.col("s") != F.col("revenue")).count() == 0
    flow = measures.customer_flow_by_month(w, StarSchema(spark, odd_root).raw("dim_date"))
    assert flow.where(F.col("new_customers") + F.col("returning_customers") != F.col("current_customers")).count() == 0
    times = measures.time_measures_by_month(w, StarSchema(spark, odd_root).raw("dim_date"))
    dec = times.where("month = 12").select("year", "revenue_ytd").collect()
    for r in dec:
        year_total = times.where(F.col("year") == r.year).agg(F.sum("revenue")).first()[0]
        assert r.revenue_ytd == year_total


def test_time_measures_slicers_apply_after_windows(spark, odd_root):
    s = StarSchema(spark, odd_root)
    cal = s.raw("dim_date")
    full = measures.time_measures(s.wide, cal, ["category"]).where(F.col("category") == "Books")
    sliced = measures.time_measures(s.wide, cal, ["category"], {"year": 2024, "category": ["Books"]})
    want = sorted(full.where("year = 2024").collect())
    assert sorted(sliced.collect()) == want
    # Prior-year values survive the year slicer.
    assert all(r.revenue_py is not None for r in want)
    overall = measures.time_measures(s.wide, cal)
    by_cat = measures.time_measures(s.wide, cal, ["category"]).groupBy("year", "month").agg(F.sum("revenue").alias("r"))
    got = {(r.year, r.month): r.r for r in by_cat.collect()}
    for r in overall.collect():
        assert got[(r.year, r.month)] == r.revenue


def test_executive_summary_against_target(spark, mid_root):
    from salesmart.operators import dashboards

    w = StarSchema(spark, mid_root).wide
    plain = dashboards.executive_summary(w, 2024).first()
    with_target = dashboards.executive_summary(w, 2024, ytd_target=1_000_000).first()
    assert with_target.ytd_vs_target == pytest.approx(float(plain.revenue) / 1_000_000)
    assert plain.revenue_trend in ("up", "down", "flat")
