"""Edge cases on a tiny star schema built by the test (all rows made up for the test)."""

import datetime as dt
from decimal import Decimal

import pytest

from salesmart.operators import analyses, kpis, measures, stats
from salesmart.plans.tables import StarSchema
from salesmart.sources.tables import SCHEMAS

D = dt.date
T = dt.datetime


@pytest.fixture(scope="module")
def tiny_root(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("tiny")
    ts = T(2024, 6, 1, 12, 0, 0)
    fact = [
        # January and March 2024 have sales, February has none.
        ("O1", "C1", "P1", D(2024, 1, 5), 2, Decimal("100.00"), Decimal("200.00"), ts),
        ("O2", "C2", "P1", D(2024, 1, 9), 1, Decimal("100.00"), Decimal("100.00"), ts),
        ("O3", "C1", "P2", D(2024, 3, 2), 1, Decimal("100.00"), Decimal("100.00"), ts),
        # A repeated order: the first stored row wins.
        ("O3", "C9", "P9", D(2024, 3, 3), 9, Decimal("1.00"), Decimal("9.00"), ts),
        # NULL key: dropped.
        (None, "C3", "P1", D(2024, 1, 1), 1, Decimal("100.00"), Decimal("100.00"), ts),
        # Invalid: flagged, not removed.
        ("O4", "C3", "P2", D(2024, 3, 20), 0, Decimal("100.00"), Decimal("0.00"), ts),
    ]
    tables = {
        "fact_sales": fact,
        "dim_customers": [("C1", " pune\t", "gold", "25-34"), ("C2", "DELHI", "Silver ", "35-44"), ("C3", None, "Diamond", None)],
        "dim_products": [("P1", "Books ", " Novels"), ("P2", "Toys", None)],
        "dim_orders": [("O1", "Online", 10, "Delivered"), ("O2", " Retail", None, "Cancelled "), ("O3", "Online", 0, "Returned")],
        "dim_date": [
            (D(2024, m, 1), m, 2024, (m - 1) // 3 + 1, 1, "Monday", False) for m in range(1, 13)
        ],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


def test_first_stored_row_wins_and_null_keys_drop(spark, tiny_root):
    fact = {r.order_id: r for r in StarSchema(spark, tiny_root).fact.collect()}
    assert set(fact) == {"O1", "O2", "O3", "O4"}
    assert fact["O3"].customer_id == "C1"
    assert fact["O4"].is_valid is False and fact["O4"].revenue_band is None


def test_cleaned_labels(spark, tiny_root):
    s = StarSchema(spark, tiny_root)
    cust = {r.customer_id: r for r in s.customers.collect()}
    assert (cust["C1"].city, cust["C1"].tier, cust["C1"].tier_rank) == ("Pune", "Gold", 3)
    assert (cust["C2"].city, cust["C2"].tier, cust["C2"].tier_rank) == ("Delhi", "Silver", 2)
    assert cust["C3"].tier_rank is None
    prod = {r.product_id: r for r in s.products.collect()}
    assert prod["P1"].product_key == "Books | Novels" and prod["P2"].product_key is None
    orders = {r.order_id: r for r in s.orders.collect()}
    assert orders["O2"].channel == "Retail" and orders["O2"].is_cancelled == 1
    assert orders["O2"].discount_tier is None and orders["O3"].discount_tier == "no_discount"


def test_previous_row_versus_previous_calendar_month(spark, tiny_root):
    s = StarSchema(spark, tiny_root)
    mom = {(r.yr, r.mo): r for r in analyses.mom_growth(s.fact).collect()}
    # The query compares March with January, the previous month that has sales.
    assert mom[(2024, 3)].prev_month_rev == Decimal("300")
    time = {(r.year, r.month): r for r in measures.time_measures_by_month(s.wide, s.raw("dim_date")).collect()}
    # The measure compares with February, which is 0, so growth is undefined.
    assert time[(2024, 2)].revenue == 0 and time[(2024, 3)].mom_growth is None
    assert time[(2024, 3)].revenue_rolling_3m == time[(2024, 1)].revenue + time[(2024, 3)].revenue


def test_empty_previous_year(spark, tiny_root):
    v = StarSchema(spark, tiny_root).valid
    row = kpis.kpi_revenue(v, 2024, 2023).first()
    assert row.revenue_cy == Decimal("400.00") and row.revenue_yoy_pct is None and row.aov_yoy_pct is None
    empty = kpis.kpi_revenue(v, 2030, 2029).first()
    assert empty.revenue_cy == 0 and empty.aov_cy is None and empty.rpc_cy is None
    assert kpis.kpi_clv(v.where("false")).first() == (None, None, None)


def test_histogram_of_constant_values(spark, tiny_root):
    w = StarSchema(spark, tiny_root).wide.where("total_amount = 100")
    rows = stats.amount_histogram(w, 4).collect()
    assert [r["count"] for r in rows] == [0, 0, 2, 0]
    assert rows[0].bin_lo == 99.5 and rows[-1].bin_hi == 100.5
    assert stats.amount_histogram(w.where("false"), 4).count() == 0


def test_correlation_with_constant_column(spark, tiny_root):
    w = StarSchema(spark, tiny_root).wide.where("unit_price = 100 and discount_pct is not null")
    r = {(x.x, x.y): x.r for x in stats.correlation_matrix(w).collect()}
    assert r[("unit_price", "unit_price")] is None and r[("qty", "unit_price")] is None


def test_cohorts_and_new_customers(spark, tiny_root):
    s = StarSchema(spark, tiny_root)
    cells = {(r.cohort_month, r.months_since_first): r.active_customers for r in analyses.cohort_retention(s.fact).collect()}
    assert cells == {("2024-01", 0): 2, ("2024-01", 2): 1, ("2024-03", 0): 1}
    nr = kpis.kpi_new_returning(s.valid, 2024).first()
    assert nr.active == nr.new_customers + nr.returning_customers


def test_profile_of_empty_column(spark, tiny_root):
    w = StarSchema(spark, tiny_root).wide.where("false")
    rows = {r.column_name: r for r in stats.column_profile(w).collect()}
    assert rows["city"].non_null == 0 and rows["city"].distinct_count is None
    assert rows["qty"].mean is None and rows["order_date"].min_value is None
