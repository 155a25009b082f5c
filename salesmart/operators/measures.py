"""Sliceable BI measures over the wide table W, as grouped aggregations.

R, the measure revenue, is recomputed from price, quantity and discount:
qty x unit_price x (100 - d) / 100 with d = discount_pct or 0, summed exactly
(decimal(38,4)); rows with NULL qty or price add nothing and R of no rows is 0.
There is no validity filter.  Ratios are unrounded fractions, NULL on a 0 or
NULL divisor.

Time measures work on a dense month spine taken from the calendar, with a
month index i = year x 12 + month, so "previous month" and "same month last
year" are calendar months (range frames on i), not previous rows.  The spine
has one row per calendar month, so its windows are small; the fact is always
aggregated to (month, ...) before it meets the spine.

Filter context.  A share or rank measure reads rows outside its own group:
groups are aggregated first, then a window over the groups supplies the
denominator, and only then are slicers on the ranked attribute applied.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import money

R_TYPE = "decimal(38,4)"


def revenue() -> Column:
    """R of the rows in the group: exact, 0 over no rows."""
    return F.coalesce(F.sum(money.recomputed_revenue()), F.lit(0)).cast(R_TYPE)


def _mi(d: str = "order_date") -> Column:
    return F.year(d) * 12 + F.month(d)


def month_spine(calendar: DataFrame) -> DataFrame:
    """One row per (year, month) of the calendar with its month index."""
    return calendar.select(
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        (F.col("year") * 12 + F.col("month")).alias("_mi"),
    ).distinct()


def _on_spine(spine: DataFrame, monthly: DataFrame) -> DataFrame:
    # The spine is a calendar (one row per month): a bounded broadcast.
    return F.broadcast(spine).join(monthly, "_mi", "left")


def base_measures_by_month(w: DataFrame, calendar: DataFrame) -> DataFrame:
    monthly = w.where(F.col("order_date").isNotNull()).groupBy(_mi().alias("_mi")).agg(
        revenue().alias("_rev"),
        F.count_distinct("order_id").alias("_orders"),
        F.count_distinct("customer_id").alias("_customers"),
        F.sum("qty").alias("_units"),
    )
    m = _on_spine(month_spine(calendar), monthly)
    rev = F.coalesce("_rev", F.lit(0)).cast(R_TYPE)
    orders = F.coalesce("_orders", F.lit(0)).cast("bigint")
    customers = F.coalesce("_customers", F.lit(0)).cast("bigint")
    return m.select(
        "year",
        "month",
        rev.alias("total_revenue"),
        orders.alias("total_orders"),
        customers.alias("total_customers"),
        F.coalesce("_units", F.lit(0)).cast("bigint").alias("units_sold"),
        money.ratio(rev, orders).alias("aov"),
        money.ratio(rev, customers).alias("revenue_per_customer"),
        money.ratio(orders, customers).alias("orders_per_customer"),
    ).orderBy("year", "month")


# Slicers on the calendar apply after the time windows.
DATE_SLICERS = ("year", "quarter")


HISTORY = ("revenue_py", "revenue_ytd", "revenue_py_ytd", "yoy_growth", "mom_growth", "revenue_rolling_3m")


def dense_months(monthly: DataFrame, spine: DataFrame, by: Sequence[str]) -> DataFrame:
    """Every calendar month for every value of ``by``, with the columns of ``monthly`` where it has the month."""
    # The months between the spine's first and last, restricted to spine months by a bounded broadcast.
    bounds = spine.agg(F.struct(F.min("_mi").alias("lo"), F.max("_mi").alias("hi"))).scalar()
    grid = monthly.select(*by).distinct().select(*by, F.explode(F.sequence(bounds.getField("lo"), bounds.getField("hi"))).alias("_mi"))
    grid = grid.join(F.broadcast(spine), "_mi")
    # NULL is a value of an attribute here, so match it null-safely.
    keys = [*by, "_mi"]
    right = monthly.withColumnsRenamed({c: f"_k_{c}" for c in keys})
    cond = [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in by] + [F.col("_mi") == F.col("_k__mi")]
    return grid.join(right, cond, "left").drop(*[f"_k_{c}" for c in keys])


def with_history(m: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add HISTORY, the measures that look at other months, to dense months with a revenue."""
    series = Window.partitionBy(*by).orderBy("_mi")
    ytd_w = Window.partitionBy(*by, "year").orderBy("_mi").rowsBetween(Window.unboundedPreceding, 0)
    r = F.col("revenue")
    out = m.withColumn("revenue_ytd", F.sum(r).over(ytd_w).cast(R_TYPE)).select(
        "*",
        F.sum("revenue").over(series.rangeBetween(-12, -12)).cast(R_TYPE).alias("revenue_py"),
        F.sum("revenue_ytd").over(series.rangeBetween(-12, -12)).cast(R_TYPE).alias("revenue_py_ytd"),
        F.sum("revenue").over(series.rangeBetween(-1, -1)).alias("_prev"),
        F.sum("revenue").over(series.rangeBetween(-2, 0)).cast(R_TYPE).alias("revenue_rolling_3m"),
    )
    growth = {"yoy_growth": money.ratio(r - F.col("revenue_py"), F.col("revenue_py")), "mom_growth": money.ratio(r - F.col("_prev"), F.col("_prev"))}
    return out.withColumns(growth).drop("_prev")


def time_measures(
    w: DataFrame,
    calendar: DataFrame,
    by: Sequence[str] = (),
    slicers: dict | None = None,
) -> DataFrame:
    """Revenue, prior year, YTD, prior-year YTD, growth and 3-month rolling sum per month.

    ``by`` adds non-time attributes (one month series per value).  Slicers on
    other attributes filter rows first; ``year`` and ``quarter`` slicers are
    applied after the windows, so prior periods stay visible to them.
    """
    by = list(by)
    slicers = dict(slicers or {})
    date_slicers = {k: slicers.pop(k) for k in DATE_SLICERS if k in slicers}
    rows = w.where(F.col("order_date").isNotNull() & slicer_filter(slicers))
    monthly = rows.groupBy(*by, _mi().alias("_mi")).agg(revenue().alias("_rev"))
    spine = month_spine(calendar)
    m = dense_months(monthly, spine, by) if by else _on_spine(spine, monthly)
    m = m.select(*by, "year", "month", "_mi", F.coalesce("_rev", F.lit(0)).cast(R_TYPE).alias("revenue"))
    out = with_history(m, by).select(*by, "year", "month", "revenue", *HISTORY)
    quarter = F.floor((F.col("month") - 1) / 3) + 1
    for name, values in date_slicers.items():
        vals = list(values) if isinstance(values, (list, tuple, set, frozenset)) else [values]
        out = out.where((F.col("year") if name == "year" else quarter).isin(vals))
    return out.orderBy(*by, "year", "month")


def time_measures_by_month(w: DataFrame, calendar: DataFrame) -> DataFrame:
    """time_measures over all rows, one row per calendar month."""
    return time_measures(w, calendar)


def customer_flow_by_month(w: DataFrame, calendar: DataFrame) -> DataFrame:
    """Current, new (first order ever in the month) and returning customers per month."""
    dated = w.where(F.col("order_date").isNotNull())
    first = dated.groupBy("customer_id").agg(F.min(_mi()).alias("_first_mi"))
    active = dated.select("customer_id", _mi().alias("_mi")).distinct()
    monthly = (
        active.join(first, "customer_id")
        .groupBy("_mi")
        .agg(
            F.count(F.lit(1)).alias("_cur"),
            F.count_if(F.col("_first_mi") == F.col("_mi")).alias("_new"),
        )
    )
    m = _on_spine(month_spine(calendar), monthly)
    cur = F.coalesce("_cur", F.lit(0)).cast("bigint")
    new = F.coalesce("_new", F.lit(0)).cast("bigint")
    return m.select(
        "year",
        "month",
        cur.alias("current_customers"),
        new.alias("new_customers"),
        (cur - new).alias("returning_customers"),
        money.ratio(cur - new, cur).alias("retention_rate"),
    ).orderBy("year", "month")


def repeat_rate_by_month(w: DataFrame, calendar: DataFrame) -> DataFrame:
    per_buyer = (
        w.where(F.col("order_date").isNotNull())
        .groupBy(_mi().alias("_mi"), "customer_id")
        .agg(F.count_distinct("order_id").alias("_n"))
    )
    monthly = per_buyer.groupBy("_mi").agg(
        F.count(F.lit(1)).alias("_buyers"), F.count_if(F.col("_n") > 1).alias("_repeat")
    )
    m = _on_spine(month_spine(calendar), monthly)
    buyers = F.coalesce("_buyers", F.lit(0)).cast("bigint")
    rep = F.coalesce("_repeat", F.lit(0)).cast("bigint")
    return m.select(
        "year", "month", buyers.alias("buyers"), rep.alias("repeat_buyers"), money.ratio(rep, buyers).alias("repeat_purchase_rate")
    ).orderBy("year", "month")


def category_revenue_share(w: DataFrame) -> DataFrame:
    groups = w.where(F.col("order_year").isNotNull()).groupBy("order_year", "category").agg(revenue().alias("revenue"))
    year_total = F.sum("revenue").over(Window.partitionBy("order_year")).cast(R_TYPE)
    return groups.select(
        "order_year", "category", "revenue", year_total.alias("year_revenue")
    ).select("*", money.ratio(F.col("revenue"), F.col("year_revenue")).alias("revenue_share"))


def subcategory_rank(w: DataFrame) -> DataFrame:
    groups = (
        w.where(F.col("order_year").isNotNull() & F.col("sub_category").isNotNull())
        .groupBy("order_year", "sub_category")
        .agg(revenue().alias("revenue"))
    )
    rank = F.rank().over(Window.partitionBy("order_year").orderBy(F.desc("revenue")))
    return groups.select("order_year", "sub_category", "revenue", rank.cast("int").alias("revenue_rank"))


def revenue_contribution(w: DataFrame) -> DataFrame:
    groups = (
        w.where(F.col("order_year").isNotNull())
        .groupBy("order_year", "category", "sub_category")
        .agg(revenue().alias("revenue"))
    )
    year_total = F.sum("revenue").over(Window.partitionBy("order_year"))
    return groups.select(
        "order_year", "category", "sub_category", "revenue", money.ratio(F.col("revenue"), year_total).alias("revenue_contribution")
    )


STATUS_RATES = (
    ("cancellation_rate", "Cancelled"),
    ("return_rate", "Returned"),
    ("fulfilment_rate", "Delivered"),
)


def status_rate_measures(w: DataFrame, by: Sequence[str] = ("channel",)) -> DataFrame:
    by = list(by)
    agg = w.groupBy(*by).agg(
        F.count_distinct("order_id").alias("total_orders"),
        *[
            F.count_distinct(F.when(F.col("status") == s, F.col("order_id"))).alias(f"_{name}")
            for name, s in STATUS_RATES
        ],
    )
    return agg.select(
        *by,
        "total_orders",
        *[money.ratio(F.col(f"_{name}"), F.col("total_orders")).alias(name) for name, _ in STATUS_RATES],
    )


def discount_measures(w: DataFrame, by: Sequence[str] = ("category",)) -> DataFrame:
    by = list(by)
    agg = w.groupBy(*by).agg(
        F.coalesce(F.sum(money.gross_amount()), F.lit(0)).cast("decimal(38,2)").alias("gross"),
        F.coalesce(F.sum(money.discount_amount()), F.lit(0)).cast(R_TYPE).alias("discount_leakage"),
    )
    return agg.select(*by, "gross", "discount_leakage", money.ratio(F.col("discount_leakage"), F.col("gross")).alias("effective_discount"))


# Measures that slice_measures can compute for any grouping, as aggregate columns
# (name -> list of aggregates) and derived ratios (name -> expression on them).
def _measure_aggs() -> dict[str, Column]:
    return {
        "total_revenue": revenue(),
        "total_orders": F.count_distinct("order_id"),
        "total_customers": F.count_distinct("customer_id"),
        "units_sold": F.coalesce(F.sum("qty"), F.lit(0)).cast("bigint"),
        "gross_revenue": F.coalesce(F.sum(money.gross_amount()), F.lit(0)).cast("decimal(38,2)"),
        "discount_leakage": F.coalesce(F.sum(money.discount_amount()), F.lit(0)).cast(R_TYPE),
        "_cancelled": F.count_distinct(F.when(F.col("status") == "Cancelled", F.col("order_id"))),
        "_returned": F.count_distinct(F.when(F.col("status") == "Returned", F.col("order_id"))),
        "_delivered": F.count_distinct(F.when(F.col("status") == "Delivered", F.col("order_id"))),
    }


def _measure_ratios() -> dict[str, tuple[Column, tuple[str, ...]]]:
    c = F.col
    return {
        "aov": (money.ratio(c("total_revenue"), c("total_orders")), ("total_revenue", "total_orders")),
        "revenue_per_customer": (
            money.ratio(c("total_revenue"), c("total_customers")),
            ("total_revenue", "total_customers"),
        ),
        "orders_per_customer": (
            money.ratio(c("total_orders"), c("total_customers")),
            ("total_orders", "total_customers"),
        ),
        "effective_discount": (
            money.ratio(c("discount_leakage"), c("gross_revenue")),
            ("discount_leakage", "gross_revenue"),
        ),
        "cancellation_rate": (money.ratio(c("_cancelled"), c("total_orders")), ("_cancelled", "total_orders")),
        "return_rate": (money.ratio(c("_returned"), c("total_orders")), ("_returned", "total_orders")),
        "fulfilment_rate": (money.ratio(c("_delivered"), c("total_orders")), ("_delivered", "total_orders")),
    }


MEASURES = (
    "total_revenue",
    "total_orders",
    "total_customers",
    "units_sold",
    "aov",
    "revenue_per_customer",
    "orders_per_customer",
    "gross_revenue",
    "discount_leakage",
    "effective_discount",
    "cancellation_rate",
    "return_rate",
    "fulfilment_rate",
)

# Slicer name -> W column it filters.
SLICERS = {
    "year": "order_year",
    "quarter": "order_quarter",
    "category": "category",
    "city": "city",
    "tier": "tier",
}


def slicer_filter(slicers: dict | None) -> Column:
    cond = F.lit(True)
    for name, values in (slicers or {}).items():
        if values is None:
            continue
        column = SLICERS.get(name, name)
        vals = list(values) if isinstance(values, (list, tuple, set, frozenset)) else [values]
        cond = cond & F.col(column).isin(vals)
    return cond


def slice_measures(
    w: DataFrame,
    measures: Sequence[str] = MEASURES,
    by: Sequence[str] = (),
    slicers: dict | None = None,
) -> DataFrame:
    """Any of MEASURES grouped by any W columns, under year/quarter/category/city/tier slicers."""
    unknown = [m for m in measures if m not in MEASURES]
    if unknown:
        raise ValueError(f"unknown measures: {unknown}")
    aggs = _measure_aggs()
    ratios = _measure_ratios()
    needed: list[str] = []
    for m in measures:
        for part in ratios[m][1] if m in ratios else (m,):
            if part not in needed:
                needed.append(part)
    grouped = w.where(slicer_filter(slicers)).groupBy(*by).agg(*[aggs[n].alias(n) for n in needed])
    out = [F.col(c) for c in by]
    for m in measures:
        out.append((ratios[m][0] if m in ratios else F.col(m)).alias(m))
    return grouped.select(*out)
