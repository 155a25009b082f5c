"""KPI jobs over V, the valid rows of the wide table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import kpis
from salesmart.plans.tables import StarSchema


def _v(spark: SparkSession, root: str, products: bool = False) -> DataFrame:
    """V with the orders dimension, and products only where a KPI reads them."""
    return StarSchema(spark, root).valid_joined(products=products)


def kpi_revenue(spark: SparkSession, root: str, cy: int = 2024, py: int = 2023) -> DataFrame:
    return kpis.kpi_revenue(_v(spark, root), cy, py)


def kpi_discount_leakage(spark: SparkSession, root: str, cy: int = 2024) -> DataFrame:
    return kpis.kpi_discount_leakage(_v(spark, root), cy)


def kpi_avg_monthly_revenue(spark: SparkSession, root: str, cy: int = 2024) -> DataFrame:
    return kpis.kpi_avg_monthly_revenue(_v(spark, root), cy)


def kpi_orders(spark: SparkSession, root: str, cy: int = 2024, py: int = 2023) -> DataFrame:
    return kpis.kpi_orders(_v(spark, root), cy, py)


def kpi_status_rates(spark: SparkSession, root: str, cy: int = 2024) -> DataFrame:
    return kpis.kpi_status_rates(_v(spark, root), cy)


def kpi_channel_mix(spark: SparkSession, root: str, cy: int = 2024) -> DataFrame:
    return kpis.kpi_channel_mix(_v(spark, root), cy)


def kpi_active_customers(spark: SparkSession, root: str, cy: int = 2024, py: int = 2023) -> DataFrame:
    return kpis.kpi_active_customers(_v(spark, root), cy, py)


def kpi_new_returning(spark: SparkSession, root: str, cy: int = 2024) -> DataFrame:
    return kpis.kpi_new_returning(_v(spark, root), cy)


def kpi_clv(spark: SparkSession, root: str) -> DataFrame:
    return kpis.kpi_clv(_v(spark, root))


def approx_clv_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return kpis.approx_clv_percentiles(_v(spark, root))


def kpi_repeat_purchase(spark: SparkSession, root: str) -> DataFrame:
    return kpis.kpi_repeat_purchase(_v(spark, root))


def kpi_category_share(spark: SparkSession, root: str, cy: int = 2024) -> DataFrame:
    return kpis.kpi_category_share(_v(spark, root, products=True), cy)


def kpi_units_per_order(spark: SparkSession, root: str, cy: int = 2024) -> DataFrame:
    return kpis.kpi_units_per_order(_v(spark, root), cy)


def kpi_top_subcategories(spark: SparkSession, root: str, cy: int = 2024, k: int = 3) -> DataFrame:
    return kpis.kpi_top_subcategories(_v(spark, root, products=True), cy, k)


def kpi_discount_levels(
    spark: SparkSession, root: str, cy: int = 2024, levels: Sequence[int] = (0, 10, 20, 30)
) -> DataFrame:
    return kpis.kpi_discount_levels(_v(spark, root), cy, levels)
