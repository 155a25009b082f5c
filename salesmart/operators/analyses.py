"""Analytical queries over the clean fact F.

These include invalid and cancelled rows and use inner joins to the clean
dimensions.  Money is summed exactly and rounded half away from zero: "r0" and
"r2" mean rounded to 0 or 2 places.

Scale notes.  Queries grouped by a dimension attribute first aggregate the
fact by the dimension key (partial aggregation happens before the shuffle, so
a hot customer or product collapses to one row per task), then join the much
smaller per-key result to the dimension.  Windows run over per-month or
per-category aggregates, never over raw rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import money
from salesmart.operators import ranking



def _r(c: Column, places: int) -> Column:
    return money.money(c, places)


def sales_overview(fact: DataFrame) -> DataFrame:
    return fact.agg(
        F.count(F.lit(1)).alias("total_orders"),
        _r(F.sum(F.col("total_amount")), 2).alias("total_revenue"),
        money.exact_mean(F.sum(F.col("total_amount")), F.count(F.col("total_amount")), 2).alias("avg_order_value"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("product_id").alias("unique_products"),
    )


def revenue_by_year(fact: DataFrame) -> DataFrame:
    return (
        fact.groupBy("order_year")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            _r(F.sum(F.col("total_amount")), 0).alias("revenue"),
            money.exact_mean(F.sum(F.col("total_amount")), F.count(F.col("total_amount")), 2).alias("avg_order"),
        )
        .orderBy(F.col("order_year").asc_nulls_first())
    )


def _per_key(fact: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows, units, amount sum and amount count per key: the pre-aggregated fact."""
    return fact.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("qty").alias("_units"),
        F.sum(F.col("total_amount")).alias("_sum"),
        F.count(F.col("total_amount")).alias("_cnt"),
    )


def top_subcategories(fact: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    per_product = _per_key(fact, ["product_id"]).join(products, "product_id", "inner")
    groups = per_product.groupBy("category", "sub_category").agg(
        F.sum("_rows").alias("orders"),
        F.sum("_units").cast("bigint").alias("units_sold"),
        _r(F.sum("_sum"), 0).alias("revenue"),
    )
    return groups.orderBy(
        F.col("revenue").desc_nulls_last(),
        F.col("category").asc_nulls_first(),
        F.col("sub_category").asc_nulls_first(),
    ).limit(k)


def revenue_by_tier(fact: DataFrame, customers: DataFrame) -> DataFrame:
    per_customer = _per_key(fact, ["customer_id"]).join(customers, "customer_id", "inner")
    return (
        per_customer.groupBy("tier")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("_rows").alias("orders"),
            _r(F.sum("_sum"), 0).alias("revenue"),
            money.exact_mean(F.sum("_sum"), F.sum("_cnt"), 2).alias("avg_order"),
        )
        .orderBy(F.col("revenue").desc_nulls_last(), F.col("tier").asc_nulls_first())
    )


def channel_status(fact: DataFrame, orders: DataFrame) -> DataFrame:
    joined = fact.select("order_id", "total_amount").join(orders, "order_id", "inner")
    return (
        joined.groupBy("channel", "status")
        .agg(F.count(F.lit(1)).alias("orders"), _r(F.sum(F.col("total_amount")), 0).alias("revenue"))
        .orderBy(F.col("channel").asc_nulls_first(), F.desc("orders"), F.col("status").asc_nulls_first())
    )


def _monthly(fact: DataFrame) -> DataFrame:
    return (
        fact.where(F.col("order_date").isNotNull())
        .groupBy(F.col("order_year").alias("yr"), F.col("order_month").alias("mo"))
        .agg(F.sum(F.col("total_amount")).alias("_sum"))
    )


def mom_growth(fact: DataFrame) -> DataFrame:
    """Month-over-month change against the previous month that has sales."""
    monthly = _monthly(fact).select("yr", "mo", _r(F.col("_sum"), 0).alias("revenue"))
    # One row per month: a small, unpartitioned window.
    prev = F.lag("revenue").over(Window.orderBy("yr", "mo"))
    out = monthly.select("yr", "mo", "revenue", prev.alias("prev_month_rev"))
    growth = money.rounded_pct(F.col("revenue") - F.col("prev_month_rev"), F.col("prev_month_rev"))
    return out.select("*", growth.alias("mom_growth_pct")).orderBy("yr", "mo")


def ytd_revenue(fact: DataFrame) -> DataFrame:
    monthly = _monthly(fact)
    running = F.sum("_sum").over(
        Window.partitionBy("yr").orderBy("mo").rowsBetween(Window.unboundedPreceding, 0)
    )
    return monthly.select(
        F.col("yr").alias("order_year"),
        F.col("mo").alias("order_month"),
        _r(F.col("_sum"), 0).alias("monthly_rev"),
        _r(running, 0).alias("ytd_revenue"),
    ).orderBy("order_year", "order_month")


# RFM segment names by total score, checked in order; see rfm_segment().
RFM_SEGMENTS = (
    (13, "Champion"),
    (10, "Loyal"),
    (7, "Potential"),
)


def rfm_segment(total: Column, r_score: Column) -> Column:
    expr = None
    for threshold, name in RFM_SEGMENTS:
        expr = F.when(total >= threshold, name) if expr is None else expr.when(total >= threshold, name)
    return expr.when(r_score <= 2, "At Risk").otherwise("Needs Attention")


def rfm_segments(fact: DataFrame, as_of: dt.date | str = "2025-01-01") -> DataFrame:
    """Recency, frequency and monetary quintiles (5 is best) and a segment per customer.

    Quintiles are exact NTILE(5) over all customers, computed without a
    single-partition window (see ranking.exact_ntile).
    """
    as_of_d = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    per_customer = fact.groupBy("customer_id").agg(
        F.datediff(F.lit(as_of_d), F.max("order_date")).alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        money.round_half_away(F.sum(F.col("total_amount")), 2).alias("_m"),
    )
    cid = F.col("customer_id").asc()
    scored = ranking.exact_ntile(per_customer, [F.col("recency_days").desc_nulls_last(), cid], 5, "r_score")
    scored = ranking.exact_ntile(scored, [F.col("frequency").asc(), cid], 5, "f_score")
    scored = ranking.exact_ntile(scored, [F.col("_m").asc_nulls_first(), cid], 5, "m_score")
    total = F.col("r_score") + F.col("f_score") + F.col("m_score")
    return scored.select(
        "customer_id",
        F.col("recency_days").cast("int"),
        F.col("frequency").cast("bigint"),
        _r(F.col("_m"), 0).alias("monetary"),
        "r_score",
        "f_score",
        "m_score",
        total.cast("int").alias("total_rfm_score"),
        rfm_segment(total, F.col("r_score")).alias("rfm_segment"),
    ).orderBy(F.desc("total_rfm_score"), "customer_id")


def category_pareto(fact: DataFrame, products: DataFrame) -> DataFrame:
    per_product = _per_key(fact, ["product_id"]).join(products, "product_id", "inner")
    per_cat = per_product.groupBy("category").agg(F.sum("_sum").alias("S"))
    # One row per category: small, unpartitioned windows.
    total = F.sum("S").over(Window.partitionBy())
    order = Window.orderBy(F.col("S").desc_nulls_last(), F.col("category").asc_nulls_first())
    running = F.sum("S").over(order.rowsBetween(Window.unboundedPreceding, 0))
    out = per_cat.select(
        "category",
        _r(F.col("S"), 0).alias("revenue"),
        money.rounded_pct(F.col("S"), total).alias("revenue_share_pct"),
        money.rounded_pct(running, total).alias("cumulative_pct"),
        F.col("S"),
    )
    return out.orderBy(F.col("S").desc_nulls_last(), F.col("category").asc_nulls_first()).drop("S")


def discount_impact(fact: DataFrame, orders: DataFrame) -> DataFrame:
    joined = fact.select("order_id", "qty", "total_amount").join(
        orders.select("order_id", "discount_pct"), "order_id", "inner"
    )
    return (
        joined.groupBy("discount_pct")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            money.exact_mean(F.sum(F.col("total_amount")), F.count(F.col("total_amount")), 2).alias("avg_order_value"),
            _r(F.sum(F.col("total_amount")), 0).alias("total_revenue"),
            F.round(F.avg("qty"), 2).cast("double").alias("avg_qty"),
        )
        .orderBy(F.col("discount_pct").asc_nulls_first())
    )


def category_yoy(fact: DataFrame, products: DataFrame, years: Sequence[int] = (2022, 2023, 2024)) -> DataFrame:
    """Revenue per category for each listed year side by side; NULL for a year without rows."""
    years = list(years)
    per_product = (
        fact.groupBy("product_id", "order_year")
        .agg(F.sum(F.col("total_amount")).alias("_sum"))
        .join(products.select("product_id", "category"), "product_id", "inner")
    )
    year = F.col("order_year")
    per_cat = per_product.groupBy("category").agg(
        *[_r(F.sum(F.when(year == y, F.col("_sum"))), 0).alias(f"rev_{y}") for y in years]
    )
    first, last = F.col(f"rev_{years[0]}"), F.col(f"rev_{years[-1]}")
    growth = money.rounded_pct(last - first, first)
    return per_cat.select("category", *[f"rev_{y}" for y in years], growth.alias("growth_2yr_pct")).orderBy(
        last.desc_nulls_last(), F.col("category").asc_nulls_first()
    )


def top_customer_per_city(fact: DataFrame, customers: DataFrame) -> DataFrame:
    per_customer = (
        fact.groupBy("customer_id")
        .agg(F.sum(F.col("total_amount")).alias("S"))
        .join(customers.select("customer_id", "city"), "customer_id", "inner")
    )
    # row_number() = 1 is planned with a map-side group limit, so a large city
    # does not funnel all its customers into one task.
    w = Window.partitionBy("city").orderBy(F.col("S").desc_nulls_last(), F.col("customer_id").asc())
    best = per_customer.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    return best.select("city", "customer_id", _r(F.col("S"), 0).alias("ltv")).orderBy(
        F.col("ltv").desc_nulls_last(), F.col("city").asc_nulls_first()
    )


def cohort_retention(fact: DataFrame, horizon: int = 11) -> DataFrame:
    dated = fact.where(F.col("order_date").isNotNull())
    mi = F.col("order_year") * 12 + F.col("order_month")
    # Distinct (customer, month) pairs first: at most 12 per customer-year.
    active = dated.select("customer_id", mi.alias("_mi")).distinct()
    first = dated.groupBy("customer_id").agg(F.min("order_date").alias("_first"))
    cohorts = first.select(
        "customer_id",
        F.date_format("_first", "yyyy-MM").alias("cohort_month"),
        (F.year("_first") * 12 + F.month("_first")).alias("_cmi"),
    )
    cells = active.join(cohorts, "customer_id").select(
        "cohort_month", (F.col("_mi") - F.col("_cmi")).cast("int").alias("months_since_first")
    )
    return (
        cells.where(F.col("months_since_first").between(0, horizon))
        .groupBy("cohort_month", "months_since_first")
        .agg(F.count(F.lit(1)).alias("active_customers"))
        .orderBy("cohort_month", "months_since_first")
    )


def rolling_channel_aov(fact: DataFrame, orders: DataFrame, n: int = 3) -> DataFrame:
    joined = (
        fact.where(F.col("order_date").isNotNull())
        .select("order_id", "order_year", "order_month", "total_amount")
        .join(orders.select("order_id", "channel"), "order_id", "inner")
    )
    monthly = joined.groupBy("channel", F.col("order_year").alias("yr"), F.col("order_month").alias("mo")).agg(
        money.exact_mean(F.sum(F.col("total_amount")), F.count(F.col("total_amount")), 2).alias("avg_order")
    )
    w = Window.partitionBy("channel").orderBy("yr", "mo").rowsBetween(-(n - 1), 0)
    return monthly.select(
        "channel", "yr", "mo", "avg_order", money.money(F.avg("avg_order").over(w), 2).alias("rolling_3m_avg")
    ).orderBy(F.col("channel").asc_nulls_first(), "yr", "mo")


def cross_sell(
    fact: DataFrame,
    products: DataFrame,
    bought: str = "Electronics",
    not_bought: str = "Clothing",
    k: int = 20,
) -> DataFrame:
    pairs = fact.select("customer_id", "product_id").distinct().join(
        products.select("product_id", "category"), "product_id", "inner"
    )
    buyers = pairs.where(F.col("category") == bought).select("customer_id").distinct()
    excluded = pairs.where(F.col("category") == not_bought).select("customer_id")
    return buyers.join(excluded, "customer_id", "left_anti").orderBy("customer_id").limit(k)


def declining_spend(fact: DataFrame, years: Sequence[int] = (2022, 2023, 2024), k: int = 20) -> DataFrame:
    years = list(years)
    sums = fact.where(F.col("order_year").isin(years)).groupBy("customer_id").agg(
        *[
            F.coalesce(F.sum(F.when(F.col("order_year") == y, F.col("total_amount"))), F.lit(0)).alias(f"s_{y}")
            for y in years
        ]
    )
    s0, s1 = F.col(f"s_{years[0]}"), F.col(f"s_{years[1]}")
    change = money.rounded_pct(s1 - s0, s0)
    qualified = sums.where((s0 > 0) & (s1 > 0) & (s1 < s0)).select(
        "customer_id", *[_r(F.col(f"s_{y}"), 0).alias(f"rev_{y}") for y in years], change.alias("yoy_change_pct")
    )
    return qualified.orderBy(F.col("yoy_change_pct").asc(), F.col("customer_id").asc()).limit(k)
