"""Figures for every setting of the dashboard's slicers, with exact distinct counts.

No distinct count is left to the cube itself.  A clean sale is one order, so an order has one
year, quarter, category, city and tier, and orders add up.  A customer has one city and
tier; only year, quarter and category have to be opened while customers are still apart.
City and tier are looked up for sums by customer, so an account with very many sales is a
few rows there.
"""

from __future__ import annotations

from itertools import chain, combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import money
from salesmart.operators.measures import R_TYPE

#: Slicer: its column in the wide table.
SLICERS = {"year": "order_year", "quarter": "order_quarter", "category": "category", "city": "city", "tier": "tier"}
OF_SALE, OF_CUSTOMER = ["year", "quarter", "category"], ["city", "tier"]
STATUSES = {"cancelled_orders": "Cancelled", "returned_orders": "Returned", "delivered_orders": "Delivered"}


def subsets(names: list[str]) -> list[tuple[str, ...]]:
    return list(chain.from_iterable(combinations(names, n) for n in range(len(names) + 1)))


def slicer_cube(w: DataFrame, customers: DataFrame) -> DataFrame:
    """A row for each choice of slicers to set and each combination of their values in ``w``.

    ``w`` is the wide table, which needs no columns of the clean ``customers``.

    ``slicers`` names those set; the others' columns are NULL.
    """
    slicers = [F.col(SLICERS[name]).alias(name) for name in OF_SALE]
    flags = [F.max(F.coalesce(F.col("status") == status, F.lit(False)).cast("int")).alias(name) for name, status in STATUSES.items()]
    orders = w.groupBy("order_id", "customer_id", *slicers).agg(F.sum(money.recomputed_revenue()).alias("revenue"), F.sum("qty").alias("units"), *flags)
    sums = [F.sum(c).alias(c) for c in ("revenue", "units", *STATUSES)]

    apart = orders.groupBy("customer_id", *OF_SALE).agg(F.count("*").alias("orders"), *sums)
    # By customer, in all shuffle partitions: the settings of one customer meet in its own task.
    parts = int(w.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    apart = apart.repartition(parts, "customer_id").join(customers.select("customer_id", *OF_CUSTOMER), "customer_id", "left")
    settings = [
        F.struct(F.lit(",".join(chosen)).alias("of_sale"), *[(F.col(c) if c in chosen else F.lit(None).cast(apart.schema[c].dataType)).alias(c) for c in OF_SALE])
        for chosen in subsets(OF_SALE)
    ]
    keys = ["customer_id", *OF_CUSTOMER]
    customers = apart.select(*keys, "orders", "revenue", "units", *STATUSES, F.inline(F.array(*settings))).groupBy(*keys, "of_sale", *OF_SALE).agg(F.sum("orders").alias("orders"), *sums)
    keys = ["of_sale", *OF_SALE]
    cube = customers.groupingSets([[*keys, *chosen] for chosen in subsets(OF_CUSTOMER)], *keys, *OF_CUSTOMER).agg(
        F.concat_ws(",", F.nullif("of_sale", F.lit("")), *[F.when(F.grouping(c) == 0, c) for c in OF_CUSTOMER]).alias("slicers"),
        F.sum("orders").alias("orders"),
        F.count("*").alias("customers"),
        F.count_if(F.col("orders") > 1).alias("repeat_customers"),
        *sums,
    )
    return cube.select(
        "slicers",
        *SLICERS,
        F.coalesce("revenue", F.lit(0)).cast(R_TYPE).alias("revenue"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        "orders",
        "customers",
        "repeat_customers",
        *STATUSES,
    )
