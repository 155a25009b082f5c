"""Follow-up questions on sales, with hand-worked results on rows made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.functions import money
from salesmart.operators import filter_context, measures
from salesmart.plans.tables import StarSchema

D = dt.date
FACT = "order_id string, customer_id string, product_id string, order_date date, qty int, unit_price decimal(18,2), total_amount decimal(18,2)"


def sales(spark, rows):
    """(customer, category, sub-category, date, amount, status) as wide rows, one order each."""
    rows = [(f"O{i}", c, category, sub, day, 1, Decimal(amount), Decimal(amount), status, 0) for i, (c, category, sub, day, amount, status) in enumerate(rows)]
    return spark.createDataFrame(rows, "order_id string, customer_id string, category string, sub_category string, order_date date, qty int, unit_price decimal(18,2), total_amount decimal(18,2), status string, discount_pct int")


def months(spark, years):
    return spark.createDataFrame([(y, m) for y in years for m in range(1, 13)], "year int, month int")


def test_each_measure_keeps_its_own_filters(spark):
    w = sales(spark, [
        ("C1", "Electronics", "Phones", D(2023, 3, 1), 100, "Delivered"),
        ("C1", "Electronics", "Phones", D(2024, 3, 2), 150, "Delivered"),
        ("C2", "Electronics", "Phones", D(2024, 3, 3), 50, "Cancelled"),
        ("C2", "Electronics", "Phones", D(2024, 3, 4), 100, "Delivered"),
        ("C3", "Electronics", None, D(2024, 3, 4), 400, None),
        ("C1", "Toys", "Phones", D(2024, 3, 5), 100, "Delivered"),
        ("C1", "Clothing", "Hats", None, 999, "Delivered"),
    ])
    found = filter_context.measures_in_context(w, months(spark, (2023, 2024)), [2024], ["Electronics", "Clothing"]).collect()
    assert len(found) == 3 * 12
    march = {(x.category, x.sub_category): x for x in found if x.month == 3}
    phones = march["Electronics", "Phones"]
    assert (phones.total_revenue, phones.revenue_py, phones.yoy_growth) == (300, 100, 2.0)
    assert (phones.total_orders, phones.total_customers, phones.new_customers, phones.returning_customers) == (3, 2, 1, 1)
    assert (phones.repeat_purchase_rate, phones.cancellation_rate) == (0.5, 1 / 3)
    assert (phones.revenue_share, phones.revenue_rank, phones.revenue_contribution) == (0.75, 2, 0.375)
    assert (march["Electronics", None].revenue_rank, march["Electronics", None].revenue_share) == (1, 1.0)
    hats = march["Clothing", "Hats"]
    assert (hats.total_revenue, hats.discount_leakage, hats.effective_discount, hats.revenue_share, hats.revenue_rank) == (0, 0, None, None, 1)


def test_measures_of_a_group_are_those_of_its_rows_alone(spark, small_root):
    s = StarSchema(spark, small_root)
    w, calendar = s.joined(products=True), s.raw("dim_date")
    found = filter_context.measures_in_context(w, calendar, [2024], ["Electronics"]).where("sub_category is not null").orderBy("sub_category", "month").limit(12).collect()
    group = w.where((F.col("category") == "Electronics") & (F.col("sub_category") == found[0].sub_category))
    for measure in (measures.base_measures_by_month, measures.time_measures_by_month, measures.customer_flow_by_month, measures.repeat_rate_by_month):
        expected = measure(group, calendar).where("year = 2024").orderBy("month")
        shared = [x for x in expected.columns if x in found[0].__fields__]
        assert len(shared) > 2
        assert [tuple(x[c] for c in shared) for x in found] == [tuple(x[c] for c in shared) for x in expected.collect()]


def test_change_of_means_is_rounded_once(spark):
    rows = [(100_004.99, 10_000, 100_000.00, 10_000, 0.0), (100_005.00, 10_000, 100_000.00, 10_000, 0.01), (50.0, 10, 100.0, 10, -50.0), (1.0, 1, 0.0, 1, None), (0.0, 0, 1.0, 1, None), (1.0, 1, 0.0, 0, None)]
    given = spark.createDataFrame(rows, "a double, n int, b double, m int, expected double")
    amount = lambda x: F.col(x).cast("decimal(38,2)")
    for row in given.withColumn("found", money.mean_change_pct(amount("a"), F.col("n"), amount("b"), F.col("m"))).collect():
        assert row.found == row.expected
