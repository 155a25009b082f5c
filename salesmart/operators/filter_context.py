"""All dashboard measures of a slice, each under its own filters.

A slicer on the year or the category doesn't filter every measure alike.  Time measures
see the months before the year, customer measures all earlier orders of the group, and
shares and ranks the groups outside the slice.  So one aggregate per month and group is
made over all rows, every measure takes the part of it that its filters leave, and the
slicers pick the result's rows at the end.

Distinct orders and customers are counted by grouping by order, then by customer: rows
shrink from step to step, where several distinct counts at once would multiply them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import money
from salesmart.operators.measures import HISTORY, R_TYPE, STATUS_RATES, dense_months, month_spine, with_history

GROUP = ("category", "sub_category")
SUMS = ("revenue", "units", "gross", "discount")
COUNTS = ("orders", *(name for name, _ in STATUS_RATES))


def monthly_groups(w: DataFrame) -> DataFrame:
    """Sums and exact distinct counts per category, sub-category and month (_mi; NULL for undated rows)."""
    month = (F.year("order_date") * 12 + F.month("order_date")).alias("_mi")
    values = money.recomputed_revenue(), F.col("qty"), money.gross_amount(), money.discount_amount()
    flags = [F.coalesce(F.max((F.col("status") == status).cast("int")), F.lit(0)).alias(name) for name, status in STATUS_RATES]
    per_order = w.groupBy(*GROUP, month, "customer_id", "order_id").agg(*[F.sum(x).alias(name) for name, x in zip(SUMS, values, strict=True)], *flags)
    per_buyer = per_order.withColumn("orders", F.lit(1)).groupBy(*GROUP, "_mi", "customer_id").agg(*[F.sum(x).alias(x) for x in (*SUMS, *COUNTS)])
    first = F.min("_mi").over(Window.partitionBy(*GROUP, "customer_id"))
    return per_buyer.withColumn("_first", first).groupBy(*GROUP, "_mi").agg(
        *[F.sum(x).alias(x) for x in (*SUMS, *COUNTS)],
        F.count("*").alias("customers"),
        F.count_if(F.col("_first") == F.col("_mi")).alias("new_customers"),
        F.count_if(F.col("orders") > 1).alias("repeat_buyers"),
    )


def measures_in_context(w: DataFrame, calendar: DataFrame, years: Sequence[int], categories: Sequence[str]) -> DataFrame:
    """Every measure for each month of ``years`` and each sub-category of ``categories``, also without sales.

    revenue_share is the group's part of its sub-category in any category, revenue_rank its
    place within its category, revenue_contribution its part of the whole month.
    """
    months = dense_months(monthly_groups(w), month_spine(calendar), GROUP)
    counted = ("units", *COUNTS, "customers", "new_customers", "repeat_buyers")
    months = months.withColumns({x: F.coalesce(x, F.lit(0)).cast(R_TYPE) for x in ("revenue", "discount")} | {x: F.coalesce(x, F.lit(0)).cast("bigint") for x in counted})
    within = lambda *keys: F.sum("revenue").over(Window.partitionBy("_mi", *keys))
    rank = F.rank().over(Window.partitionBy("_mi", "category").orderBy(F.desc("revenue")))
    months = months.withColumns({"_everywhere": within("sub_category"), "_month": within(), "revenue_rank": rank.cast("int")})
    months = with_history(months.where(F.col("category").isin([*categories])), GROUP).where(F.col("year").isin([*years]))
    c = F.col
    returning = c("customers") - c("new_customers")
    return months.select(
        "year", "month", *GROUP,
        c("revenue").alias("total_revenue"), c("orders").alias("total_orders"), c("customers").alias("total_customers"), c("units").alias("units_sold"),
        money.ratio(c("revenue"), c("orders")).alias("aov"),
        money.ratio(c("revenue"), c("customers")).alias("revenue_per_customer"),
        money.ratio(c("orders"), c("customers")).alias("orders_per_customer"),
        *HISTORY,
        "new_customers", returning.alias("returning_customers"), money.ratio(returning, c("customers")).alias("retention_rate"),
        money.ratio(c("repeat_buyers"), c("customers")).alias("repeat_purchase_rate"),
        *[money.ratio(c(name), c("orders")).alias(name) for name, _ in STATUS_RATES],
        c("discount").alias("discount_leakage"), money.ratio(c("discount"), c("gross")).alias("effective_discount"),
        money.ratio(c("revenue"), c("_everywhere")).alias("revenue_share"), "revenue_rank", money.ratio(c("revenue"), c("_month")).alias("revenue_contribution"),
    )
