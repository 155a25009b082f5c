"""Exploratory-report jobs: each chart dataset over the wide table W."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import stats
from salesmart.plans.tables import StarSchema


def _w(spark: SparkSession, root: str, customers: bool = False, products: bool = False) -> DataFrame:
    """W with the orders dimension, and customers or products only where a chart reads them."""
    return StarSchema(spark, root).joined(customers, products)


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    return stats.column_profile(StarSchema(spark, root).wide)


def amount_histogram(spark: SparkSession, root: str, bins: int = 60) -> DataFrame:
    return stats.amount_histogram(_w(spark, root), bins)


def log_amount_histogram(spark: SparkSession, root: str, bins: int = 60) -> DataFrame:
    return stats.log_amount_histogram(_w(spark, root), bins)


def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    return stats.monthly_trend(_w(spark, root))


def category_mix(spark: SparkSession, root: str) -> DataFrame:
    return stats.category_mix(_w(spark, root, products=True))


def city_tier_matrix(spark: SparkSession, root: str) -> DataFrame:
    return stats.city_tier_matrix(_w(spark, root, customers=True))


def channel_status_matrix(spark: SparkSession, root: str) -> DataFrame:
    return stats.channel_status_matrix(_w(spark, root))


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return stats.correlation_matrix(_w(spark, root))


def tier_box_stats(spark: SparkSession, root: str) -> DataFrame:
    return stats.tier_box_stats(_w(spark, root, customers=True))


def category_year_matrix(spark: SparkSession, root: str) -> DataFrame:
    return stats.category_year_matrix(_w(spark, root, products=True))


def age_group_summary(spark: SparkSession, root: str) -> DataFrame:
    return stats.age_group_summary(_w(spark, root, customers=True))


def iqr_outliers(spark: SparkSession, root: str, k: float = 1.5) -> DataFrame:
    return stats.iqr_outliers(StarSchema(spark, root).wide, k)


def outlier_summary(spark: SparkSession, root: str) -> DataFrame:
    return stats.outlier_summary(_w(spark, root))


def approx_outlier_summary(spark: SparkSession, root: str) -> DataFrame:
    return stats.approx_outlier_summary(_w(spark, root))


# The exploratory report's datasets, in report order, each over a stored W.
REPORT = (
    ("column_profile", stats.column_profile),
    ("amount_histogram", partial(stats.amount_histogram, stored=True)),
    ("log_amount_histogram", partial(stats.log_amount_histogram, stored=True)),
    ("monthly_trend", stats.monthly_trend),
    ("category_mix", stats.category_mix),
    ("city_tier_matrix", stats.city_tier_matrix),
    ("channel_status_matrix", stats.channel_status_matrix),
    ("correlation_matrix", stats.correlation_matrix),
    ("tier_box_stats", partial(stats.tier_box_stats, stored=True)),
    ("category_year_matrix", stats.category_year_matrix),
    ("age_group_summary", stats.age_group_summary),
    ("iqr_outliers", partial(stats.iqr_outliers, stored=True)),
    ("outlier_summary", partial(stats.outlier_summary, stored=True)),
)
