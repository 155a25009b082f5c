"""The numbers behind every visual of the sales dashboard, for each year.

A visual shows measures by up to two labels.  Order counts must not count an order twice,
though the orders table can repeat it; so each of its rows is marked as the first one of
its order, or of its order within a label.  All measures are then plain sums, and
one pass over the sales serves all visuals.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import money
from salesmart.operators.measures import revenue


class Visual(NamedTuple):
    page: int
    name: str
    labels: tuple[str, ...]
    measures: tuple[str, ...]
    orders: str = "order"
    """Which mark counts this visual's orders."""


VISUALS = (
    Visual(1, "cards", (), ("revenue", "revenue_growth", "orders", "orders_growth", "aov", "aov_growth")),
    Visual(1, "trend", ("order_month",), ("revenue", "revenue_py")),
    Visual(1, "categories", ("category",), ("revenue",)),
    Visual(1, "target", (), ("progress",)),
    Visual(2, "tiers", ("tier",), ("revenue", "orders")),
    Visual(2, "cities", ("city",), ("revenue",)),
    Visual(2, "ages", ("age_group",), ("revenue", "aov")),
    Visual(3, "matrix", ("category", "sub_category"), ("revenue", "units_sold")),
    Visual(3, "subcategories", ("sub_category",), ("revenue",)),
    Visual(3, "discounts", ("discount_pct",), ("aov", "orders"), "discount"),
    Visual(3, "yoy", ("category",), ("revenue", "revenue_py")),
    Visual(4, "rates", (), ("fulfilment_rate", "cancellation_rate", "return_rate")),
    Visual(4, "channels", ("channel",), ("orders",), "channel"),
    Visual(4, "statuses", ("channel", "status"), ("orders",), "channel_status"),
    Visual(4, "leakage", (), ("gross", "discount", "net")),
)
LOYALTY = Visual(2, "loyalty", ("order_month",), ("new_customers", "returning_customers"))
CUSTOMERS = Visual(2, "customers", ("customer_id",), ("orders", "revenue", "last_order"))

MARKS = {"order": (), "discount": ("discount_pct",), "channel": ("channel",), "channel_status": ("channel", "status"), "status": ("status",)}
RATES = {"fulfilment_rate": "Delivered", "cancellation_rate": "Cancelled", "return_rate": "Returned"}
LABELS = tuple(dict.fromkeys(label for visual in VISUALS for label in visual.labels))


def marked_sales(fact: DataFrame, customers: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """The dated rows of the wide sales table, each with its marks (1 or 0)."""
    marks = [(F.row_number().over(Window.partitionBy("order_id", *labels).orderBy("order_id")) == 1).cast("int").alias(f"first_{name}") for name, labels in MARKS.items()]
    marked = orders.select("order_id", "channel", "status", "discount_pct", *marks)
    sales = fact.where(F.col("order_year").isNotNull()).join(marked, "order_id", "left")
    sales = sales.join(customers.select("customer_id", "city", "tier", "age_group"), "customer_id", "left")
    return sales.join(products.select("product_id", "category", "sub_category"), "product_id", "left").fillna(1, [f"first_{name}" for name in MARKS])


def by_label(sales: DataFrame) -> DataFrame:
    """Sums for each year and each set of labels that a visual needs; ``labels`` names the set."""
    sets = dict.fromkeys(visual.labels for visual in VISUALS)
    rows = sales.select("order_year", *LABELS, "qty", "unit_price", F.col("discount_pct").alias("_discount"), F.col("status").alias("_status"), *[f"first_{x}" for x in MARKS])
    return rows.groupingSets([["order_year", *labels] for labels in sets], "order_year", *LABELS).agg(
        F.concat_ws(",", *[F.when(F.grouping(label) == 0, label) for label in LABELS]).alias("labels"),
        F.coalesce(F.sum(money.recomputed_revenue(discount="_discount")), F.lit(0)).cast("decimal(38,4)").alias("revenue"),
        F.coalesce(F.sum("qty"), F.lit(0)).alias("units_sold"),
        F.coalesce(F.sum(money.gross_amount()), F.lit(0)).cast("decimal(38,2)").alias("gross"),
        *[F.sum(f"first_{name}").alias(f"orders_{name}") for name in MARKS],
        *[F.sum(F.when(F.col("_status") == status, F.col("first_status")).otherwise(0)).alias(f"_{rate}") for rate, status in RATES.items()],
    )


def by_customer(sales: DataFrame) -> DataFrame:
    """Orders, revenue and last order for each customer and month, and whether it is their first month."""
    months = sales.groupBy("order_year", "order_month", "customer_id").agg(revenue().alias("revenue"), F.sum("first_order").alias("orders"), F.max("order_date").alias("last"))
    month = F.col("order_year") * 12 + F.col("order_month")
    return months.withColumn("new", month == F.min(month).over(Window.partitionBy("customer_id")))


def _long(rows: DataFrame, visual: Visual, values: dict[str, Column]) -> DataFrame:
    label, sublabel = (*(F.col(x).cast("string") for x in visual.labels), F.lit(None).cast("string"), F.lit(None).cast("string"))[:2]
    measures = F.array(*[F.struct(F.lit(x).alias("measure"), values[x].cast("double").alias("value")) for x in visual.measures])
    return rows.select(
        F.col("order_year").cast("int").alias("year"), F.lit(visual.page).alias("page"), F.lit(visual.name).alias("visual"), label.alias("label"), sublabel.alias("sublabel"), F.inline(measures)
    )


def label_visual(sums: DataFrame, visual: Visual, target: int) -> DataFrame:
    """One visual's rows from the result of by_label()."""
    c = F.col
    rows = sums.where(c("labels") == ",".join(x for x in LABELS if x in visual.labels)).withColumn("orders", c(f"orders_{visual.orders}"))
    before = Window.partitionBy(*LABELS).orderBy("order_year").rangeBetween(-1, -1)
    rows = rows.select("*", *[F.coalesce(F.sum(x).over(before), F.lit(0)).alias(f"{x}_py") for x in ("revenue", "orders")])
    rows = rows.withColumn("aov", money.ratio(c("revenue"), c("orders"))).withColumn("aov_py", money.ratio(c("revenue_py"), c("orders_py")))
    values = {x: c(x) for x in ("revenue", "revenue_py", "orders", "aov", "units_sold", "gross")}
    values |= {f"{x}_growth": money.ratio(c(x) - c(f"{x}_py"), c(f"{x}_py")) for x in ("revenue", "orders", "aov")}
    values |= {rate: money.ratio(c(f"_{rate}"), c("orders")) for rate in RATES}
    values |= {"net": c("revenue"), "discount": c("revenue") - c("gross"), "progress": money.ratio(c("revenue"), F.lit(target))}
    return _long(rows, visual, values)


def loyalty(months: DataFrame) -> DataFrame:
    """New and returning customers of each month."""
    counts = months.groupBy("order_year", "order_month").agg(F.count_if("new").alias("new"), F.count_if(~F.col("new")).alias("returning"))
    return _long(counts, LOYALTY, {"new_customers": F.col("new"), "returning_customers": F.col("returning")})


def customer_list(months: DataFrame) -> DataFrame:
    """Each customer's orders, revenue and last order (as the number yyyymmdd) in a year."""
    years = months.groupBy("order_year", "customer_id").agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"), F.max("last").alias("last"))
    return _long(years, CUSTOMERS, {"orders": F.col("orders"), "revenue": F.col("revenue"), "last_order": F.date_format("last", "yyyyMMdd")})
