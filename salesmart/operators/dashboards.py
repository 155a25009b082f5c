"""Datasets behind the BI dashboard pages, over the wide table W (no validity filter).

Revenue here is the recomputed measure revenue R (see measures.revenue).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import money
from salesmart.operators.measures import R_TYPE, revenue


def _trend(growth: Column) -> Column:
    return F.when(growth > 0, "up").when(growth < 0, "down").when(growth == 0, "flat")


def executive_summary(w: DataFrame, year: int = 2024, ytd_target=None) -> DataFrame:
    """Revenue, orders and AOV of ``year`` against the year before, with growth and trend.

    With ``ytd_target`` (the caller's revenue target for the year) two columns
    are added: ``ytd_target`` and ``ytd_vs_target``, revenue over target.
    """
    rows = w.where(F.col("order_year").isin(year, year - 1))
    cur, prev = F.col("order_year") == year, F.col("order_year") == year - 1
    r = money.recomputed_revenue()
    agg = rows.agg(
        F.coalesce(F.sum(F.when(cur, r)), F.lit(0)).cast(R_TYPE).alias("revenue"),
        F.coalesce(F.sum(F.when(prev, r)), F.lit(0)).cast(R_TYPE).alias("revenue_py"),
        F.count_distinct(F.when(cur, F.col("order_id"))).alias("orders"),
        F.count_distinct(F.when(prev, F.col("order_id"))).alias("orders_py"),
    )
    c = F.col
    with_aov = agg.select(
        "*", money.ratio(c("revenue"), c("orders")).alias("aov"), money.ratio(c("revenue_py"), c("orders_py")).alias("aov_py")
    )
    out = with_aov.select(
        "*",
        money.ratio(c("revenue") - c("revenue_py"), c("revenue_py")).alias("revenue_growth"),
        money.ratio(c("orders") - c("orders_py"), c("orders_py")).alias("orders_growth"),
        money.ratio(c("aov") - c("aov_py"), c("aov_py")).alias("aov_growth"),
    )
    summary = out.select(
        "revenue",
        "revenue_py",
        "revenue_growth",
        _trend(c("revenue_growth")).alias("revenue_trend"),
        "orders",
        "orders_py",
        "orders_growth",
        _trend(c("orders_growth")).alias("orders_trend"),
        "aov",
        "aov_py",
        "aov_growth",
        _trend(c("aov_growth")).alias("aov_trend"),
    )
    if ytd_target is None:
        return summary
    target = F.lit(ytd_target).cast(R_TYPE)
    return summary.select("*", target.alias("ytd_target"), money.ratio(c("revenue"), target).alias("ytd_vs_target"))


def customer_table(w: DataFrame) -> DataFrame:
    return w.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        revenue().alias("lifetime_value"),
        F.max("order_date").alias("last_order_date"),
    )


def category_matrix(w: DataFrame) -> DataFrame:
    """R and units per (category, sub_category), per category, and in total (a rollup)."""
    agg = w.rollup("category", "sub_category").agg(
        revenue().alias("revenue"),
        F.coalesce(F.sum("qty"), F.lit(0)).cast("bigint").alias("units_sold"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("int")
    return agg.select("category", "sub_category", level.alias("level"), "revenue", "units_sold")


def discount_waterfall(w: DataFrame) -> DataFrame:
    """Gross, minus the discount, gives net recomputed revenue."""
    priced = w.where(F.col("qty").isNotNull() & F.col("unit_price").isNotNull())
    d = F.coalesce(F.col("discount_pct"), F.lit(0))
    agg = priced.agg(
        F.coalesce(F.sum(money.gross_amount()), F.lit(0)).cast(R_TYPE).alias("_gross"),
        F.coalesce(F.sum(money.discount_amount(discount=d)), F.lit(0)).cast(R_TYPE).alias("_disc"),
        revenue().alias("_net"),
    )
    steps = F.array(
        F.struct(F.lit(1).alias("step"), F.lit("Gross").alias("label"), F.col("_gross").alias("amount")),
        F.struct(F.lit(2).alias("step"), F.lit("Discount").alias("label"), (-F.col("_disc")).cast(R_TYPE).alias("amount")),
        F.struct(F.lit(3).alias("step"), F.lit("Net").alias("label"), F.col("_net").alias("amount")),
    )
    return agg.select(F.inline(steps))


def time_drilldown(w: DataFrame) -> DataFrame:
    """R, distinct orders and AOV at year, quarter, month and total level.

    A clean sale is one order with one date, so orders are told apart once and then add up.
    """
    dated = w.where(F.col("order_date").isNotNull()).select(
        F.year("order_date").alias("year"),
        F.quarter("order_date").alias("quarter"),
        F.month("order_date").alias("month"),
        "order_id",
        "qty",
        "unit_price",
        "discount_pct",
    )
    orders = dated.groupBy("order_id", "year", "quarter", "month").agg(revenue().alias("revenue"))
    agg = orders.rollup("year", "quarter", "month").agg(
        F.sum("revenue").cast(R_TYPE).alias("revenue"), F.count("*").alias("orders"), F.grouping_id().alias("_gid")
    )
    level = (
        F.when(F.col("_gid") == 0, "month")
        .when(F.col("_gid") == 1, "quarter")
        .when(F.col("_gid") == 3, "year")
        .otherwise("total")
    )
    return agg.select(
        level.alias("level"),
        "year",
        "quarter",
        "month",
        "revenue",
        "orders",
        money.ratio(F.col("revenue"), F.col("orders")).alias("aov"),
    )
