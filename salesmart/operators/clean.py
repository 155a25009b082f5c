"""Load-style cleaning of the raw star schema.

The clean fact F keeps one row per order, flags (never removes) invalid rows
and adds calendar parts and a revenue band.  Dimensions are stripped and
title-cased; customers and products keep their first stored row per key,
orders keep every row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions import dates, text
from salesmart.sources.tables import ORDER_COLS

FACT_KEYS = ("order_id", "customer_id", "product_id")

# Revenue bands, right-closed: (lower, upper] per label; the last is open above.
REVENUE_BANDS = (
    ("micro", 0, 1000),
    ("small", 1000, 5000),
    ("medium", 5000, 20000),
    ("large", 20000, 50000),
    ("mega", 50000, None),
)
BAND_LABELS = tuple(label for label, _, _ in REVENUE_BANDS)

# Loyalty tiers in rank order, Bronze = 1 .. Platinum = 4.
TIERS = ("Bronze", "Silver", "Gold", "Platinum")

# Discount tiers, right-closed: (lower, upper] per label.
DISCOUNT_TIERS = (
    ("no_discount", -1, 0),
    ("low", 0, 10),
    ("medium", 10, 20),
    ("high", 20, 100),
)

FACT_DERIVED = (
    "is_valid",
    "order_year",
    "order_month",
    "order_quarter",
    "order_week",
    "revenue_band",
)


def drop_null_keys(df: DataFrame, keys=FACT_KEYS) -> DataFrame:
    """Drop rows lacking any of the keys."""
    return df.dropna(subset=list(keys))


# Rows that one task sorts in search of first rows, where the input's size is known.
ROWS_PER_TASK = 250_000


def dedup_first(df: DataFrame, keys, order_cols=ORDER_COLS, n_rows: int = 0) -> DataFrame:
    """Keep the first row per key in the given order.

    One shuffle on the key, into all of the session's shuffle partitions: left to
    itself, adaptive execution would merge them by their compressed size, and rows that
    differ only in their position compress so well that a task would hold millions.
    For a large input of ``n_rows`` there are more partitions, so that a task's memory
    doesn't grow with the table.
    Repeats are few, so rows are sorted after the shuffle only.  Unlike dropDuplicates
    the kept row is well defined.
    """
    parts = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")), -(-n_rows // ROWS_PER_TASK))
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order_cols])
    return df.repartition(parts, *keys).withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def tier_rank(tier: Column, default: Column | None = None) -> Column:
    """Rank Bronze 1, Silver 2, Gold 3, Platinum 4; anything else gives `default`."""
    expr = None
    for rank, name in enumerate(TIERS, start=1):
        expr = (F.when(tier == name, F.lit(rank)) if expr is None else expr.when(tier == name, F.lit(rank)))
    return expr.otherwise(default if default is not None else F.lit(None)).cast("int")


def flag_valid(df: DataFrame) -> DataFrame:
    """is_valid = total_amount > 0 AND qty > 0; false when either is NULL."""
    cond = (F.col("total_amount") > 0) & (F.col("qty") > 0)
    return df.withColumn("is_valid", F.coalesce(cond, F.lit(False)))


def date_parts(df: DataFrame, date_col: str = "order_date", prefix: str = "order_") -> DataFrame:
    d = F.col(date_col)
    return df.select(
        "*",
        F.year(d).alias(f"{prefix}year"),
        F.month(d).alias(f"{prefix}month"),
        F.quarter(d).alias(f"{prefix}quarter"),
        dates.iso_week(d).alias(f"{prefix}week"),
    )


def revenue_band(amount: Column) -> Column:
    expr = None
    for label, lo, hi in REVENUE_BANDS:
        cond = amount > lo if hi is None else (amount > lo) & (amount <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def derive_fact_columns(df: DataFrame) -> DataFrame:
    """Add is_valid, calendar parts and revenue_band to fact rows."""
    out = date_parts(flag_valid(df))
    return out.withColumn("revenue_band", revenue_band(F.col("total_amount")))


def clean_fact(raw_fact: DataFrame, order_cols=ORDER_COLS, n_rows: int = 0) -> DataFrame:
    """The clean fact F: non-NULL keys, first stored row per order, derived columns.

    ``raw_fact`` must carry the stored-order columns.  Null-key rows are dropped
    before deduplication so they can never win it.  ``n_rows``, if known, is its size.
    """
    base = drop_null_keys(raw_fact)
    first = dedup_first(base, ["order_id"], order_cols, n_rows)
    cols = [c for c in raw_fact.columns if c not in order_cols]
    return derive_fact_columns(first.select(*cols))


def clean_customers(raw: DataFrame, order_cols=ORDER_COLS) -> DataFrame:
    first = dedup_first(raw, ["customer_id"], order_cols)
    tier = text.strip_title("tier")
    return first.select(
        "customer_id",
        text.strip_title("city").alias("city"),
        tier.alias("tier"),
        "age_group",
        tier_rank(tier).alias("tier_rank"),
    )


def clean_products(raw: DataFrame, order_cols=ORDER_COLS) -> DataFrame:
    first = dedup_first(raw, ["product_id"], order_cols)
    cat = text.strip_ws("category")
    sub = text.strip_ws("sub_category")
    return first.select(
        "product_id",
        cat.alias("category"),
        sub.alias("sub_category"),
        F.concat(cat, F.lit(" | "), sub).alias("product_key"),
    )


def discount_tier(d: Column) -> Column:
    expr = None
    for label, lo, hi in DISCOUNT_TIERS:
        cond = (d > lo) & (d <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def clean_orders(raw: DataFrame) -> DataFrame:
    """Strip labels, flag cancelled and returned orders, tier the discount.

    Repeated order ids are kept: each stored row stays.
    """
    status = text.strip_ws("status")
    return raw.select(
        "order_id",
        text.strip_ws("channel").alias("channel"),
        "discount_pct",
        status.alias("status"),
        F.coalesce((status == "Cancelled").cast("int"), F.lit(0)).alias("is_cancelled"),
        F.coalesce((status == "Returned").cast("int"), F.lit(0)).alias("is_returned"),
        discount_tier(F.col("discount_pct")).alias("discount_tier"),
    )


def enrich_calendar(cal: DataFrame) -> DataFrame:
    d = F.col("date")
    return cal.select(
        "*",
        F.date_format(d, "yyyy-MM-dd").alias("date_str"),
        dates.month_name(d).alias("month_name"),
        F.concat(F.lit("Q"), F.col("quarter").cast("string"), F.lit(" "), F.date_format(d, "yyyy")).alias(
            "quarter_label"
        ),
    )


def calendar_spine(spark: SparkSession, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """One row per day from start to end, both included; none if end precedes start."""
    start_d = dt.date.fromisoformat(start) if isinstance(start, str) else start
    end_d = dt.date.fromisoformat(end) if isinstance(end, str) else end
    n_days = (end_d - start_d).days + 1
    days = spark.range(max(n_days, 0)).select(
        F.date_add(F.lit(start_d), F.col("id").cast("int")).alias("date")
    )
    d = F.col("date")
    return days.select(
        d,
        F.month(d).alias("month"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        dates.iso_week(d).alias("week"),
        dates.day_name(d).alias("day_name"),
        dates.is_weekend(d).alias("is_weekend"),
    )
