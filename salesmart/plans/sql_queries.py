"""The analytical query set over the clean fact, as jobs over a source folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import analyses
from salesmart.plans.tables import StarSchema


def sales_overview(spark: SparkSession, root: str) -> DataFrame:
    return analyses.sales_overview(StarSchema(spark, root).fact)


def revenue_by_year(spark: SparkSession, root: str) -> DataFrame:
    return analyses.revenue_by_year(StarSchema(spark, root).fact)


def top_subcategories(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    s = StarSchema(spark, root)
    return analyses.top_subcategories(s.fact, s.products, k)


def revenue_by_tier(spark: SparkSession, root: str) -> DataFrame:
    s = StarSchema(spark, root)
    return analyses.revenue_by_tier(s.fact, s.customers)


def channel_status(spark: SparkSession, root: str) -> DataFrame:
    s = StarSchema(spark, root)
    return analyses.channel_status(s.fact, s.orders)


def mom_growth(spark: SparkSession, root: str) -> DataFrame:
    return analyses.mom_growth(StarSchema(spark, root).fact)


def ytd_revenue(spark: SparkSession, root: str) -> DataFrame:
    return analyses.ytd_revenue(StarSchema(spark, root).fact)


def rfm_segments(spark: SparkSession, root: str, as_of: str = "2025-01-01") -> DataFrame:
    return analyses.rfm_segments(StarSchema(spark, root).fact, as_of)


def category_pareto(spark: SparkSession, root: str) -> DataFrame:
    s = StarSchema(spark, root)
    return analyses.category_pareto(s.fact, s.products)


def discount_impact(spark: SparkSession, root: str) -> DataFrame:
    s = StarSchema(spark, root)
    return analyses.discount_impact(s.fact, s.orders)


def category_yoy(spark: SparkSession, root: str, years: Sequence[int] = (2022, 2023, 2024)) -> DataFrame:
    s = StarSchema(spark, root)
    return analyses.category_yoy(s.fact, s.products, years)


def top_customer_per_city(spark: SparkSession, root: str) -> DataFrame:
    s = StarSchema(spark, root)
    return analyses.top_customer_per_city(s.fact, s.customers)


def cohort_retention(spark: SparkSession, root: str, horizon: int = 11) -> DataFrame:
    return analyses.cohort_retention(StarSchema(spark, root).fact, horizon)


def rolling_channel_aov(spark: SparkSession, root: str) -> DataFrame:
    s = StarSchema(spark, root)
    return analyses.rolling_channel_aov(s.fact, s.orders)


def cross_sell(
    spark: SparkSession, root: str, bought: str = "Electronics", not_bought: str = "Clothing", k: int = 20
) -> DataFrame:
    s = StarSchema(spark, root)
    return analyses.cross_sell(s.fact, s.products, bought, not_bought, k)


def declining_spend(
    spark: SparkSession, root: str, years: Sequence[int] = (2022, 2023, 2024), k: int = 20
) -> DataFrame:
    return analyses.declining_spend(StarSchema(spark, root).fact, years, k)
