"""Reference SQL (DuckDB dialect) stating what the operators compute.

Tests run these over the same Parquet tables, registered as views under their
table names, and compare the results with the Spark operators.  The clean-table
definitions are CTE fragments that the per-query SQL builds on.

Stored order is the scan order of each table (``row_number() OVER ()``).
"""

from __future__ import annotations

from salesmart.functions.text import WHITESPACE_CLASS

_WS = WHITESPACE_CLASS


def strip_sql(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


def title_sql(col: str) -> str:
    return (
        "array_to_string(list_transform(regexp_extract_all("
        + col
        + r", '(\p{L}+|[^\p{L}]+)'), lambda t: upper(t[1]) || lower(t[2:])), '')"
    )


# F: non-NULL keys, first stored row per order, flags and calendar parts.
CLEAN_FACT_CTE = """
f_raw AS (SELECT *, row_number() OVER () AS _rn FROM fact_sales),
f_first AS (
  SELECT * EXCLUDE (_k, _rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _rn) AS _k FROM f_raw
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL)
  WHERE _k = 1),
f AS (
  SELECT order_id, customer_id, product_id, order_date, qty, unit_price, total_amount, ingested_at,
    coalesce(total_amount > 0 AND qty > 0, false) AS is_valid,
    CAST(year(order_date) AS INTEGER) AS order_year,
    CAST(month(order_date) AS INTEGER) AS order_month,
    CAST(quarter(order_date) AS INTEGER) AS order_quarter,
    CAST(weekofyear(order_date) AS INTEGER) AS order_week,
    CASE WHEN total_amount > 0 AND total_amount <= 1000 THEN 'micro'
         WHEN total_amount > 1000 AND total_amount <= 5000 THEN 'small'
         WHEN total_amount > 5000 AND total_amount <= 20000 THEN 'medium'
         WHEN total_amount > 20000 AND total_amount <= 50000 THEN 'large'
         WHEN total_amount > 50000 THEN 'mega' END AS revenue_band
  FROM f_first)"""

CLEAN_CUSTOMERS_CTE = f"""
c_raw AS (SELECT *, row_number() OVER () AS _rn FROM dim_customers),
c_first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY _rn) AS _k FROM c_raw)
  WHERE _k = 1),
c_clean AS (
  SELECT customer_id, {title_sql(strip_sql('city'))} AS city, {title_sql(strip_sql('tier'))} AS tier, age_group
  FROM c_first),
c AS (
  SELECT *, CAST(CASE tier WHEN 'Bronze' THEN 1 WHEN 'Silver' THEN 2 WHEN 'Gold' THEN 3
                 WHEN 'Platinum' THEN 4 END AS INTEGER) AS tier_rank
  FROM c_clean)"""

CLEAN_PRODUCTS_CTE = f"""
p_raw AS (SELECT *, row_number() OVER () AS _rn FROM dim_products),
p_first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY _rn) AS _k FROM p_raw)
  WHERE _k = 1),
p AS (
  SELECT product_id, {strip_sql('category')} AS category, {strip_sql('sub_category')} AS sub_category,
    {strip_sql('category')} || ' | ' || {strip_sql('sub_category')} AS product_key
  FROM p_first)"""

CLEAN_ORDERS_CTE = f"""
o AS (
  SELECT order_id, {strip_sql('channel')} AS channel, discount_pct, {strip_sql('status')} AS status,
    CASE WHEN {strip_sql('status')} = 'Cancelled' THEN 1 ELSE 0 END AS is_cancelled,
    CASE WHEN {strip_sql('status')} = 'Returned' THEN 1 ELSE 0 END AS is_returned,
    CASE WHEN discount_pct > -1 AND discount_pct <= 0 THEN 'no_discount'
         WHEN discount_pct > 0 AND discount_pct <= 10 THEN 'low'
         WHEN discount_pct > 10 AND discount_pct <= 20 THEN 'medium'
         WHEN discount_pct > 20 AND discount_pct <= 100 THEN 'high' END AS discount_tier
  FROM dim_orders)"""

WIDE_CTE = """
w AS (
  SELECT f.*, c.city, c.tier, c.age_group, c.tier_rank, p.category, p.sub_category, p.product_key,
    o.channel, o.discount_pct, o.status, o.is_cancelled, o.is_returned, o.discount_tier
  FROM f LEFT JOIN o ON f.order_id = o.order_id
         LEFT JOIN c ON f.customer_id = c.customer_id
         LEFT JOIN p ON f.product_id = p.product_id),
v AS (SELECT * FROM w WHERE is_valid)"""

# Exact recomputed revenue and discount in DuckDB decimals.
R_SQL = "(CAST(qty AS DECIMAL(10,0)) * unit_price * CAST(100 - coalesce(discount_pct, 0) AS DECIMAL(10,0)) * 0.01)"


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


WITH_F = with_ctes(CLEAN_FACT_CTE)
WITH_STAR = with_ctes(CLEAN_FACT_CTE, CLEAN_CUSTOMERS_CTE, CLEAN_PRODUCTS_CTE, CLEAN_ORDERS_CTE)
WITH_WIDE = with_ctes(CLEAN_FACT_CTE, CLEAN_CUSTOMERS_CTE, CLEAN_PRODUCTS_CTE, CLEAN_ORDERS_CTE, WIDE_CTE)


def round_div_sql(num: str, den: str, places: int, num_scale: int = 2, den_scale: int = 0, as_double: bool = False) -> str:
    """round_half_away(num / den, places) in exact integer arithmetic; NULL when den is 0 or NULL.

    ``num_scale`` and ``den_scale`` are the decimal places the inputs carry.
    """
    n = f"(CAST(({num}) * {10 ** num_scale} AS HUGEINT) * {10 ** (den_scale + places)})"
    d = f"(CAST(({den}) * {10 ** den_scale} AS HUGEINT) * {10 ** num_scale})"
    q = f"(sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))))"
    scaled = f"(CAST({q} AS DECIMAL(38,0)) * {1 / 10 ** places if places else 1})" if places else f"CAST({q} AS DECIMAL(38,0))"
    if places:
        scaled = f"CAST(CAST({q} AS DECIMAL(38,0)) / {10 ** places} AS DOUBLE)" if as_double else (
            f"CAST(CAST({q} AS DECIMAL(38,0)) * CAST({1 / 10 ** places} AS DECIMAL(18,{places})) AS DECIMAL(38,{places}))"
        )
    return f"CASE WHEN ({den}) <> 0 THEN {scaled} END"
