"""Lazy access to the star schema of one folder, raw or already cleaned.

Jobs take a folder of ``<table>.parquet`` datasets.  It may hold the raw
source tables, which are cleaned on the fly, or a warehouse written by
``etl_warehouse_load``, whose stored clean tables are used as they are.  The
two are told apart by the fact's columns (a stored fact carries ``is_valid``).
Reading a warehouse skips the deduplication shuffle and lets year filters
prune the fact's ``order_year`` folders.

Each property is a lazily planned DataFrame.  Only the raw fact's rows are counted
beforehand, from the files' metadata, to size the deduplication's tasks.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import clean, star
from salesmart.sources.tables import FACT_SALES, read_table, table_path

CLEAN_FACT_COLUMNS = (*FACT_SALES.fieldNames(), *clean.FACT_DERIVED)
CLEAN_COLUMNS = {
    "dim_customers": ("customer_id", "city", "tier", "age_group", "tier_rank"),
    "dim_products": ("product_id", "category", "sub_category", "product_key"),
    "dim_orders": ("order_id", "channel", "discount_pct", "status", "is_cancelled", "is_returned", "discount_tier"),
    "dim_date": ("date", "month", "year", "quarter", "week", "day_name", "is_weekend", "date_str", "month_name", "quarter_label"),
}


class StarSchema:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def raw(self, name: str, with_order: bool = False) -> DataFrame:
        return read_table(self.spark, self.root, name, with_order)

    @cached_property
    def is_warehouse(self) -> bool:
        """True when the folder holds stored clean tables (reads only file metadata)."""
        return "is_valid" in self.spark.read.parquet(table_path(self.root, "fact_sales")).columns

    def _stored(self, name: str, columns) -> DataFrame:
        return self.spark.read.parquet(table_path(self.root, name)).select(*columns)

    @cached_property
    def fact(self) -> DataFrame:
        """F: the clean sales fact."""
        if self.is_warehouse:
            stored = self.spark.read.parquet(table_path(self.root, "fact_sales"))
            return stored.select(
                *[F.col(c).cast(t) for c, t in zip(CLEAN_FACT_COLUMNS, _FACT_TYPES)]
            )
        n_rows = self.raw("fact_sales").count()
        return clean.clean_fact(self.raw("fact_sales", with_order=True), n_rows=n_rows)

    @cached_property
    def customers(self) -> DataFrame:
        if self.is_warehouse:
            return self._stored("dim_customers", CLEAN_COLUMNS["dim_customers"])
        return clean.clean_customers(self.raw("dim_customers", with_order=True))

    @cached_property
    def products(self) -> DataFrame:
        if self.is_warehouse:
            return self._stored("dim_products", CLEAN_COLUMNS["dim_products"])
        return clean.clean_products(self.raw("dim_products", with_order=True))

    @cached_property
    def orders(self) -> DataFrame:
        if self.is_warehouse:
            return self._stored("dim_orders", CLEAN_COLUMNS["dim_orders"])
        return clean.clean_orders(self.raw("dim_orders"))

    @cached_property
    def calendar(self) -> DataFrame:
        if self.is_warehouse:
            return self._stored("dim_date", CLEAN_COLUMNS["dim_date"])
        return clean.enrich_calendar(self.raw("dim_date"))

    @cached_property
    def wide(self) -> DataFrame:
        """W: F left-joined to the clean customers, products and orders."""
        return star.star_join(self.fact, self.customers, self.products, self.orders)

    @cached_property
    def valid(self) -> DataFrame:
        """V: the valid rows of W."""
        return self.wide.where(F.col("is_valid"))

    def joined(self, customers: bool = False, products: bool = False) -> DataFrame:
        """W restricted to the dimensions a query reads: the same rows, fewer joins.

        The orders dimension is always joined (its repeated keys multiply rows);
        customer and product attributes only when asked for.
        """
        return star.star_join(
            self.fact,
            self.customers if customers else None,
            self.products if products else None,
            self.orders,
        )

    def valid_joined(self, customers: bool = False, products: bool = False) -> DataFrame:
        """V restricted to the dimensions a query reads."""
        return self.joined(customers, products).where(F.col("is_valid"))


_FACT_TYPES = (
    *[f.dataType for f in FACT_SALES.fields],
    "boolean",
    "int",
    "int",
    "int",
    "int",
    "string",
)
