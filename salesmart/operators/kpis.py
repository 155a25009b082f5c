"""Business KPIs over V, the valid rows of the wide table W.

Most KPIs compare a current year ``cy`` with the previous year ``py``; a few
run over all years.  Sums are exact, ignore NULLs and are 0 over no rows.
``YoY(a, b)`` is (a - b) / b x 100 rounded half away from zero to 2 places,
NULL when b is 0 or NULL.

Each KPI is one aggregation over V (conditional on the year), or two levels
of aggregation where a per-customer or per-order figure comes first; nothing
is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import money
from salesmart.operators import ranking
from salesmart.session import ensure_checkpoint_dir


def _amount() -> Column:
    return F.col("total_amount")


def _year(y: int) -> Column:
    return F.col("order_year") == y


def _sum0(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,2)")


def _distinct_where(v: DataFrame, key: str, conditions: dict[str, Column]) -> DataFrame:
    """Distinct non-NULL keys with a row that meets each condition: one row, a column per condition.

    Every key is grouped once for all conditions; several distinct counts side by
    side would shuffle each row once per count.
    """
    per_key = v.where(F.col(key).isNotNull()).groupBy(key).agg(*[F.bool_or(c).alias(n) for n, c in conditions.items()])
    return per_key.agg(*[F.count_if(F.col(n)).alias(n) for n in conditions])


def kpi_revenue(v: DataFrame, cy: int = 2024, py: int = 2023) -> DataFrame:
    rows = v.where(F.col("order_year").isin(cy, py))
    per_customer = rows.groupBy("customer_id").agg(
        *[F.sum(F.when(_year(y), _amount())).alias(f"_sum_{n}") for n, y in (("cy", cy), ("py", py))],
        *[F.count(F.when(_year(y), _amount())).alias(f"_n_{n}") for n, y in (("cy", cy), ("py", py))],
        *[F.bool_or(_year(y)).alias(f"_in_{n}") for n, y in (("cy", cy), ("py", py))],
    )
    known = F.col("customer_id").isNotNull()
    agg = per_customer.agg(
        _sum0(F.col("_sum_cy")).alias("revenue_cy"),
        _sum0(F.col("_sum_py")).alias("_rev_py"),
        F.try_divide(F.sum("_sum_cy").cast("double"), F.sum("_n_cy")).alias("_aov_cy"),
        F.coalesce(F.sum("_n_cy"), F.lit(0)).alias("_n_cy"),
        F.coalesce(F.sum("_n_py"), F.lit(0)).alias("_n_py"),
        F.count_if(known & F.col("_in_cy")).alias("_cust_cy"),
        F.count_if(known & F.col("_in_py")).alias("_cust_py"),
    )
    rpc_cy = money.exact_quotient(F.col("revenue_cy"), F.col("_cust_cy"))
    change = lambda n: money.mean_change_pct(F.col("revenue_cy"), F.col(f"{n}_cy"), F.col("_rev_py"), F.col(f"{n}_py"))
    return agg.select(
        "revenue_cy",
        money.yoy_pct(F.col("revenue_cy"), F.col("_rev_py")).alias("revenue_yoy_pct"),
        F.col("_aov_cy").cast("double").alias("aov_cy"),
        change("_n").alias("aov_yoy_pct"),
        rpc_cy.cast("double").alias("rpc_cy"),
        change("_cust").alias("rpc_yoy_pct"),
    )


def kpi_discount_leakage(v: DataFrame, cy: int = 2024) -> DataFrame:
    c = v.where(_year(cy))
    agg = c.agg(
        _sum0(money.gross_amount()).alias("gross_revenue"),
        _sum0(_amount()).alias("net_revenue"),
    )
    leak = (F.col("gross_revenue") - F.col("net_revenue")).cast("decimal(38,2)")
    return agg.select(
        "gross_revenue",
        "net_revenue",
        leak.alias("discount_leakage"),
        money.pct(leak, F.col("gross_revenue")).alias("leakage_pct"),
    )


def kpi_avg_monthly_revenue(v: DataFrame, cy: int = 2024) -> DataFrame:
    return v.where(_year(cy)).agg(
        (F.coalesce(F.sum(_amount()), F.lit(0)).cast("double") / 12.0).alias("avg_monthly_revenue")
    )


def kpi_orders(v: DataFrame, cy: int = 2024, py: int = 2023) -> DataFrame:
    agg = _distinct_where(
        v.where(F.col("order_year").isin(cy, py)), "order_id", {"orders_cy": _year(cy), "orders_py": _year(py)}
    )
    return agg.select("*", money.yoy_pct(F.col("orders_cy"), F.col("orders_py")).alias("orders_yoy_pct"))


def kpi_status_rates(v: DataFrame, cy: int = 2024) -> DataFrame:
    """Cancellation, return and fulfilment percent over the year's distinct orders.

    W holds one row per (fact, order row), so an order with several order rows
    counts in every status it has.
    """
    c = v.where(_year(cy))
    status = F.col("status")
    agg = _distinct_where(
        c,
        "order_id",
        {
            "orders_cy": F.lit(True),
            "_c": status == "Cancelled",
            "_r": status == "Returned",
            "_d": status == "Delivered",
        },
    )
    n = F.col("orders_cy")
    return agg.select(
        "orders_cy",
        money.pct(F.col("_c"), n).alias("cancellation_rate_pct"),
        money.pct(F.col("_r"), n).alias("return_rate_pct"),
        money.pct(F.col("_d"), n).alias("fulfilment_rate_pct"),
    )


def _share_by(v: DataFrame, cy: int, key: str, extra: Sequence[Column] = ()) -> DataFrame:
    """Revenue per key value in year cy with its percent of the whole year.

    Rows with a NULL key form no output row but stay in the denominator.
    """
    groups = v.where(_year(cy)).groupBy(key).agg(*extra, _sum0(_amount()).alias("revenue"))
    # One row per key value: a small, unpartitioned window.
    total = F.sum("revenue").over(Window.partitionBy())
    out = groups.select("*", money.pct(F.col("revenue"), total).alias("revenue_pct"))
    return out.where(F.col(key).isNotNull()).orderBy(F.desc("revenue"), key)


def kpi_channel_mix(v: DataFrame, cy: int = 2024) -> DataFrame:
    out = _share_by(v, cy, "channel", [F.count_distinct("order_id").alias("orders")])
    return out.select("channel", "orders", "revenue", "revenue_pct")


def kpi_category_share(v: DataFrame, cy: int = 2024) -> DataFrame:
    return _share_by(v, cy, "category").select("category", "revenue", "revenue_pct")


def kpi_active_customers(v: DataFrame, cy: int = 2024, py: int = 2023) -> DataFrame:
    agg = _distinct_where(
        v.where(F.col("order_year").isin(cy, py)), "customer_id", {"active_cy": _year(cy), "active_py": _year(py)}
    )
    return agg.select("*", money.yoy_pct(F.col("active_cy"), F.col("active_py")).alias("active_yoy_pct"))


def kpi_new_returning(v: DataFrame, cy: int = 2024) -> DataFrame:
    """Active customers of cy split by whether their first valid order ever falls in cy."""
    per_customer = v.groupBy("customer_id").agg(
        F.min("order_date").alias("_first"), F.bool_or(_year(cy)).alias("_active")
    )
    agg = per_customer.agg(
        F.count_if(F.col("_active")).alias("active"),
        F.count_if(F.col("_active") & (F.year("_first") == cy)).alias("new_customers"),
    )
    returning = F.col("active") - F.col("new_customers")
    return agg.select(
        "active",
        "new_customers",
        returning.alias("returning_customers"),
        money.pct(F.col("new_customers"), F.col("active")).alias("new_pct"),
        money.pct(returning, F.col("active")).alias("returning_pct"),
    )


def _customer_spend(v: DataFrame) -> DataFrame:
    return v.groupBy("customer_id").agg(F.coalesce(F.sum(_amount()), F.lit(0)).alias("s"))


def kpi_clv(v: DataFrame) -> DataFrame:
    """Mean, median and 90th percentile of spend per customer over all years (exact)."""
    ensure_checkpoint_dir(v.sparkSession)
    spend = _customer_spend(v).select("s").checkpoint()
    q = ranking.exact_quantiles(spend, "s", (0.5, 0.9), ("median_clv", "p90_clv"), materialize=False)
    return spend.agg(money.mean("s").alias("avg_clv")).select(
        "avg_clv", q.select("median_clv").scalar().alias("median_clv"), q.select("p90_clv").scalar().alias("p90_clv")
    )


def approx_clv_percentiles(v: DataFrame, accuracy: int = 10000) -> DataFrame:
    """kpi_clv with sketch percentiles: rank error at most n / accuracy."""
    spend = _customer_spend(v)
    agg = spend.agg(
        money.mean("s").alias("avg_clv"),
        F.percentile_approx(F.col("s").cast("double"), [0.5, 0.9], accuracy).alias("_p"),
    )
    return agg.select("avg_clv", F.col("_p")[0].alias("median_clv"), F.col("_p")[1].alias("p90_clv"))


def kpi_repeat_purchase(v: DataFrame) -> DataFrame:
    per_customer = v.groupBy("customer_id").agg(F.count_distinct("order_id").alias("n"))
    return per_customer.agg(
        F.try_divide(F.count_if(F.col("n") > 1) * 100.0, F.count(F.lit(1))).alias("repeat_rate_pct"),
        F.avg("n").cast("double").alias("avg_orders_per_customer"),
    )


def kpi_units_per_order(v: DataFrame, cy: int = 2024) -> DataFrame:
    per_order = v.where(_year(cy)).groupBy("order_id").agg(F.sum("qty").alias("u"))
    return per_order.agg(F.avg("u").cast("double").alias("units_per_order"))


def kpi_top_subcategories(v: DataFrame, cy: int = 2024, k: int = 3) -> DataFrame:
    groups = (
        v.where(_year(cy) & F.col("sub_category").isNotNull())
        .groupBy("sub_category")
        .agg(_sum0(_amount()).alias("revenue"))
    )
    return groups.orderBy(F.desc("revenue"), "sub_category").limit(k)


def kpi_discount_levels(v: DataFrame, cy: int = 2024, levels: Sequence[int] = (0, 10, 20, 30)) -> DataFrame:
    return (
        v.where(_year(cy) & F.col("discount_pct").isin(list(levels)))
        .groupBy("discount_pct")
        .agg(money.mean(_amount()).alias("avg_order_value"))
        .orderBy("discount_pct")
    )
