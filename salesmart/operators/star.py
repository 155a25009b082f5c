"""The wide sales table W: clean fact left-joined to the clean dimensions.

Join strategy.  The fact is the big side.  Dimension joins are left equi-joins
on opaque keys; Spark's adaptive execution measures each dimension at run time
and broadcasts it only when it is under the broadcast threshold, otherwise it
plans a sort-merge join and splits skewed fact partitions (the house account
holds about a tenth of all rows) across several tasks.  F comes out of its
deduplication hash-partitioned on order_id, so the join with the orders
dimension only moves the orders side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

CUSTOMER_COLS = ("city", "tier", "age_group", "tier_rank")
PRODUCT_COLS = ("category", "sub_category", "product_key")
ORDER_COLS = ("channel", "discount_pct", "status", "is_cancelled", "is_returned", "discount_tier")


def star_join(
    fact: DataFrame,
    customers: DataFrame | None,
    products: DataFrame | None,
    orders: DataFrame,
) -> DataFrame:
    """W: every fact row, once per matching order row, with dimension attributes.

    Facts without a match keep one row with that dimension's columns NULL.
    Clean customers and products hold one row per key, so leaving either out
    (``None``) keeps exactly the same rows, without its shuffle; the orders
    dimension may repeat a key and is always joined.
    """
    fact_cols = list(fact.columns)
    w = fact.join(orders.select("order_id", *ORDER_COLS), "order_id", "left")
    cols = list(fact_cols)
    if customers is not None:
        w = w.join(customers.select("customer_id", *CUSTOMER_COLS), "customer_id", "left")
        cols += CUSTOMER_COLS
    if products is not None:
        w = w.join(products.select("product_id", *PRODUCT_COLS), "product_id", "left")
        cols += PRODUCT_COLS
    return w.select(*cols, *ORDER_COLS)
