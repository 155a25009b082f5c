"""BI measure and dashboard jobs over the wide table W and the calendar."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import dashboards, measures
from salesmart.plans.tables import StarSchema


def base_measures_by_month(spark: SparkSession, root: str) -> DataFrame:
    s = StarSchema(spark, root)
    return measures.base_measures_by_month(s.joined(), s.raw("dim_date"))


def time_measures_by_month(spark: SparkSession, root: str) -> DataFrame:
    s = StarSchema(spark, root)
    return measures.time_measures_by_month(s.joined(), s.raw("dim_date"))


def time_measures_by_category(spark: SparkSession, root: str, slicers: dict | None = None) -> DataFrame:
    """Time-intelligence revenue measures per product category and calendar month.

    Year and quarter slicers apply after the windows, so prior-year and YTD
    values still see the months before the slice.
    """
    s = StarSchema(spark, root)
    return measures.time_measures(s.joined(products=True), s.raw("dim_date"), ["category"], slicers)


def customer_flow_by_month(spark: SparkSession, root: str) -> DataFrame:
    s = StarSchema(spark, root)
    return measures.customer_flow_by_month(s.joined(), s.raw("dim_date"))


def repeat_rate_by_month(spark: SparkSession, root: str) -> DataFrame:
    s = StarSchema(spark, root)
    return measures.repeat_rate_by_month(s.joined(), s.raw("dim_date"))


def category_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    return measures.category_revenue_share(StarSchema(spark, root).joined(products=True))


def subcategory_rank(spark: SparkSession, root: str) -> DataFrame:
    return measures.subcategory_rank(StarSchema(spark, root).joined(products=True))


def revenue_contribution(spark: SparkSession, root: str) -> DataFrame:
    return measures.revenue_contribution(StarSchema(spark, root).joined(products=True))


def status_rate_measures(spark: SparkSession, root: str) -> DataFrame:
    return measures.status_rate_measures(StarSchema(spark, root).joined())


def discount_measures(spark: SparkSession, root: str) -> DataFrame:
    return measures.discount_measures(StarSchema(spark, root).joined(products=True))


def slice_measures(
    spark: SparkSession,
    root: str,
    measure_names: Sequence[str] = measures.MEASURES,
    by: Sequence[str] = ("order_year", "category"),
    slicers: dict | None = None,
) -> DataFrame:
    """Dashboard measures by any attributes under the year/quarter/category/city/tier slicers."""
    return measures.slice_measures(StarSchema(spark, root).wide, measure_names, by, slicers)


def executive_summary(spark: SparkSession, root: str, year: int = 2024, ytd_target: int | None = None) -> DataFrame:
    """A year's revenue, orders and average order against the year before and, if given, a revenue target."""
    return dashboards.executive_summary(StarSchema(spark, root).joined(), year, ytd_target)


def customer_table(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.customer_table(StarSchema(spark, root).joined())


def category_matrix(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.category_matrix(StarSchema(spark, root).joined(products=True))


def discount_waterfall(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.discount_waterfall(StarSchema(spark, root).joined())


def time_drilldown(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.time_drilldown(StarSchema(spark, root).joined())
