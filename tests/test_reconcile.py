"""Reconciliation, slicer cube and dashboard data, against plain recomputation and hand-worked rows."""

from decimal import Decimal

import pytest

from salesmart.operators import cube, measures, reconcile
from salesmart.plans.tables import StarSchema

AMOUNTS = ["etl_revenue", "repeated_loads", "repeated_dimensions", "no_order_row", "cancelled"]


@pytest.fixture(params=["small_root", "odd_root"])
def root(request):
    return request.getfixturevalue(request.param)


def test_audit_of_hand_worked_keys(spark):
    day = "date '2024-01-01'"
    fact = spark.sql(f"select * from values ('O1', 'C1', 'P1', {day}, 5.00bd), ('O2', ' c2', null, {day}, 7.00bd), ('O3', 'C9', 'P1', null, 9.00bd) t(order_id, customer_id, product_id, order_date, total_amount)")
    dimensions = {
        "dim_customers": spark.sql("select * from values ('C1', 'x'), ('C1', null), ('C2', 'y') t(customer_id, city)"),
        "dim_products": spark.sql("select * from values ('P1', cast(null as string)), ('P1', null) t(product_id, category)"),
        "dim_orders": spark.sql("select * from values ('O1', 1), ('O2', 1), ('O3', 1) t(order_id, n)"),
        "dim_date": spark.sql("select date '2023-01-01' as date"),
    }
    found = {x.dimension: tuple(x)[1:] for x in reconcile.relationship_audit(fact, dimensions).collect()}
    assert found == {
        "dim_customers": (0, 1, 2, Decimal(16), 1, 1, 1, False),
        "dim_products": (1, 2, 0, Decimal(0), 0, 1, 0, False),
        "dim_orders": (0, 3, 0, Decimal(0), 0, 0, 0, True),
        "dim_date": (1, 0, 2, Decimal(12), 0, 0, 0, True),
    }


def test_audit_joins_nothing(spark, small_root):
    s = StarSchema(spark, small_root)
    audit = reconcile.relationship_audit(s.raw("fact_sales"), {name: s.raw(name) for name in reconcile.RELATIONSHIPS})
    assert "Join" not in audit._jdf.queryExecution().optimizedPlan().toString()


def test_cube_looks_customers_up_after_summing(spark):
    columns = "order_id, customer_id, order_year, order_quarter, category, status, qty, unit_price, discount_pct"
    w = spark.sql(f"select * from values ('O1', 'C1', 2024, 1, 'x', 'Delivered', 2, 5.00bd, 0), ('O2', 'C1', 2024, 1, 'x', 'Returned', 1, 7.00bd, null), ('O3', 'C2', 2024, 2, 'x', null, 1, 9.00bd, 0) t({columns})")
    customers = spark.sql("select 'C1' as customer_id, 'Here' as city, 'Gold' as tier")
    found = {(x.slicers, x.city): (x.revenue, x.orders, x.customers, x.repeat_customers) for x in cube.slicer_cube(w, customers).where("slicers in ('', 'city')").collect()}
    assert found == {("", None): (26, 3, 2, 1), ("city", "Here"): (17, 2, 1, 1), ("city", None): (9, 1, 1, 0)}
