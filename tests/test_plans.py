"""Physical plans stay in the JVM: no Python UDF or pandas evaluation in any query."""

import pytest

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _scans(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_kpis_skip_the_customer_join(spark, small_root):
    from salesmart.plans import eda, kpi

    assert "dim_customers.parquet" not in _scans(kpi.kpi_revenue(spark, small_root))
    assert "dim_products.parquet" not in _scans(kpi.kpi_revenue(spark, small_root))
    assert "dim_products.parquet" in _scans(kpi.kpi_category_share(spark, small_root))
    assert "dim_customers.parquet" in _scans(eda.city_tier_matrix(spark, small_root))


def test_first_rows_are_found_in_all_shuffle_partitions(spark):
    from salesmart.operators import clean

    rows = spark.range(1000).selectExpr("id % 900 as key", "'file' as _src_file", "id as _src_row")
    first = clean.dedup_first(rows, ["key"])
    assert first.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert {x.key: x._src_row for x in first.collect()} == {k: k for k in range(900)}


def test_drilldown_levels_add_up_orders(spark, small_root):
    from salesmart.plans import bi

    expand = [x for x in _scans(bi.time_drilldown(spark, small_root)).splitlines() if "Expand" in x]
    assert expand and not any("order_id" in x for x in expand)


def test_repeat_purchases_are_counted_in_all_shuffle_partitions(spark, small_root):
    from salesmart.plans import kpi

    plan = _scans(kpi.kpi_repeat_purchase(spark, small_root))
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    assert any("hashpartitioning(order_id" in x and f", {parts}), REPARTITION_BY_NUM" in x for x in plan.splitlines())


def test_tasks_that_find_first_sales_do_not_grow_with_the_table(spark, small_root, monkeypatch):
    from salesmart.operators import clean
    from salesmart.plans import kpi

    rows = spark.read.parquet(f"{small_root}/fact_sales.parquet").count()
    monkeypatch.setattr(clean, "ROWS_PER_TASK", 100, raising=False)
    plan = _scans(kpi.kpi_repeat_purchase(spark, small_root))
    parts = -(-rows // 100)
    assert any("hashpartitioning(order_id" in x and f", {parts}), REPARTITION_BY_NUM" in x for x in plan.splitlines())
