"""Checks across layers: why two revenue figures differ, and whether the star's keys hold."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import text
from salesmart.operators.clean import drop_null_keys, flag_valid
from salesmart.sources.tables import ORDER_COLS

#: Dimension table: its key, and the fact's column that refers to it.
RELATIONSHIPS = {
    "dim_customers": ("customer_id", "customer_id"),
    "dim_products": ("product_id", "product_id"),
    "dim_orders": ("order_id", "order_id"),
    "dim_date": ("date", "order_date"),
}


def revenue_bridge(raw_fact: DataFrame, customers: DataFrame, products: DataFrame, staged_orders: DataFrame) -> DataFrame:
    """From the warehouse's revenue to the marts', month by month and cause by cause.

    The marts keep repeated loads of an order, and show a sale once for each matching row
    of each dimension.  How often follows from the number of rows per key, so the
    multiplied rows are never made.  ``raw_fact`` must carry the stored-order columns.
    """
    first = F.row_number().over(Window.partitionBy("order_id").orderBy(*[F.col(c).asc_nulls_last() for c in ORDER_COLS])) == 1
    sales = flag_valid(drop_null_keys(raw_fact).withColumn("_first", first)).where("is_valid")
    orders = staged_orders.groupBy("order_id").agg(F.count("*").alias("_orders"), F.sum("is_cancelled").alias("_cancelled"))
    sales = sales.join(orders, "order_id", "left")
    times = F.lit(1)
    for key, dimension in (("customer_id", customers), ("product_id", products)):
        repeated = dimension.groupBy(key).agg(F.count("*").alias(f"_{key}")).where(F.col(f"_{key}") > 1)
        sales = sales.join(repeated, key, "left")
        times = times * F.coalesce(f"_{key}", F.lit(1))

    def total(copies):
        return F.coalesce(F.sum(F.col("total_amount") * copies.cast("decimal(18,0)")), F.lit(0)).cast("decimal(38,2)")

    found, cancelled = F.coalesce("_orders", F.lit(0)), F.coalesce("_cancelled", F.lit(0))
    kept = F.col("_first").cast("int")
    return sales.groupBy((F.year("order_date") * 100 + F.month("order_date")).alias("year_month")).agg(
        total(kept).alias("etl_revenue"),
        total(1 - kept).alias("repeated_loads"),
        total(times * F.greatest(found, F.lit(1)) - 1).alias("repeated_dimensions"),
        total(F.when(found == 0, -times).otherwise(0)).alias("no_order_row"),
        total(-times * cancelled).alias("cancelled"),
        total(times * (found - cancelled)).alias("elt_revenue"),
    )


def relationship_audit(fact: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """For each dimension: sales with no key, a known key or an unknown one, and keys stored more than once.

    Sales and dimension rows are summed up together, by key and then by its plain form, so
    each is read once, nothing is joined and a key that very many share is one row.
    ``repairable_rows`` have an unknown key that is known apart from letter case and outer
    white space.  Rows of a repeated key are compared by a 64-bit hash.
    """
    none = F.lit(0).cast("bigint")
    uses = F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(column).cast("string").alias("key")) for name, (_, column) in RELATIONSHIPS.items()])
    rows = fact.select(F.inline(uses), F.lit(1).cast("bigint").alias("rows"), F.col("total_amount").alias("amount"), none.alias("copies"), F.lit(None).cast("bigint").alias("content"))
    for name, (key, _) in RELATIONSHIPS.items():
        stored = dimensions[name]
        # The hash passes over NULLs, so where they stand is hashed too.
        content = F.xxhash64(*stored.columns, *[F.col(c).isNull() for c in stored.columns])
        copies = F.col(key).isNotNull().cast("bigint")
        # A row without a key only makes sure that the dimension is listed.
        listed = fact.sparkSession.range(1).select(F.lit(name), F.lit(None).cast("string"), none, F.lit(None).cast("decimal(18,2)"), none, F.lit(None).cast("bigint"))
        rows = rows.union(stored.select(F.lit(name), F.col(key).cast("string"), none, F.lit(None).cast("decimal(18,2)"), copies, F.when(copies > 0, content))).union(listed)

    keys = rows.groupBy("dimension", "key").agg(
        F.sum("rows").alias("rows"), F.sum("amount").alias("amount"), F.sum("copies").alias("copies"), (F.min("content") != F.max("content")).alias("differ")
    )
    missing, known = F.col("key").isNull(), F.col("copies") > 0
    alike = keys.groupBy("dimension", F.lower(text.strip_ws("key")).alias("plain")).agg(
        F.sum(F.when(missing, F.col("rows"))).alias("null_rows"),
        F.sum(F.when(known, F.col("rows"))).alias("matched_rows"),
        F.sum(F.when(~missing & ~known, F.col("rows"))).alias("orphan_rows"),
        F.sum(F.when(~missing & ~known, F.col("amount"))).alias("orphan_amount"),
        F.max(known).alias("known"),
        F.count_if(F.col("copies") > 1).alias("repeated_keys"),
        F.count_if("differ").alias("conflicting_keys"),
    )

    def total(column):
        return F.coalesce(F.sum(column), F.lit(0)).cast("bigint")

    return alike.groupBy("dimension").agg(
        total("null_rows").alias("null_rows"),
        total("matched_rows").alias("matched_rows"),
        total("orphan_rows").alias("orphan_rows"),
        F.coalesce(F.sum("orphan_amount"), F.lit(0)).cast("decimal(38,2)").alias("orphan_amount"),
        total(F.when(F.col("known"), F.col("orphan_rows"))).alias("repairable_rows"),
        total("repeated_keys").alias("repeated_keys"),
        total("conflicting_keys").alias("conflicting_keys"),
        (total("repeated_keys") == 0).alias("many_to_one"),
    )
