"""Reference SQL (DuckDB) for the cleaning and data-quality operators."""

from salesmart.operators.reference_sql import (
    CLEAN_CUSTOMERS_CTE,
    CLEAN_ORDERS_CTE,
    CLEAN_PRODUCTS_CTE,
    WITH_F,
    WITH_WIDE,
    with_ctes,
)

CLEAN_FACT = WITH_F + "SELECT * FROM f"

FACT_NULL_COUNTS = """
SELECT column_name, null_count FROM (
  UNPIVOT (SELECT count_if(order_id IS NULL) AS order_id, count_if(customer_id IS NULL) AS customer_id,
                  count_if(product_id IS NULL) AS product_id, count_if(order_date IS NULL) AS order_date,
                  count_if(qty IS NULL) AS qty, count_if(unit_price IS NULL) AS unit_price,
                  count_if(total_amount IS NULL) AS total_amount, count_if(ingested_at IS NULL) AS ingested_at
           FROM fact_sales)
  ON COLUMNS(*) INTO NAME column_name VALUE null_count)
WHERE null_count > 0"""

CLEAN_CUSTOMERS = with_ctes(CLEAN_CUSTOMERS_CTE) + "SELECT * FROM c"

CLEAN_PRODUCTS = with_ctes(CLEAN_PRODUCTS_CTE) + "SELECT * FROM p"

CLEAN_ORDERS = with_ctes(CLEAN_ORDERS_CTE) + "SELECT * FROM o"

ENRICH_CALENDAR = """
SELECT *, strftime(date, '%Y-%m-%d') AS date_str, strftime(date, '%B') AS month_name,
  'Q' || quarter || ' ' || strftime(date, '%Y') AS quarter_label
FROM dim_date"""

CALENDAR_SPINE = """
SELECT CAST(d AS DATE) AS date, CAST(month(d) AS INTEGER) AS month, CAST(year(d) AS INTEGER) AS year,
  CAST(quarter(d) AS INTEGER) AS quarter, CAST(weekofyear(d) AS INTEGER) AS week,
  strftime(d, '%A') AS day_name, isodow(d) >= 6 AS is_weekend
FROM range(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d)"""

DQ_REPORT = WITH_F + """
SELECT count(*) AS total_rows, count_if(is_valid) AS valid_rows, count_if(NOT is_valid) AS invalid_rows,
  CAST(coalesce(sum(total_amount) FILTER (WHERE is_valid), 0) AS DECIMAL(38,2)) AS valid_revenue,
  CAST(avg(total_amount) FILTER (WHERE is_valid) AS DOUBLE) AS valid_avg_order,
  min(order_date) AS first_date, max(order_date) AS last_date,
  count(DISTINCT customer_id) AS unique_customers, count(DISTINCT product_id) AS unique_products
FROM f"""

BAND_DISTRIBUTION = WITH_F + """,
labels(revenue_band, ord) AS (VALUES ('micro', 0), ('small', 1), ('medium', 2), ('large', 3), ('mega', 4))
SELECT l.revenue_band, CAST(count(f.order_id) AS BIGINT) AS orders
FROM labels l LEFT JOIN f ON f.revenue_band = l.revenue_band
GROUP BY l.revenue_band, l.ord ORDER BY orders DESC, l.ord"""

TOTAL_AMOUNT_AUDIT = WITH_F + """,
d AS (SELECT order_id, min(discount_pct) AS discount_pct FROM dim_orders WHERE discount_pct IS NOT NULL
      GROUP BY order_id HAVING count(DISTINCT discount_pct) = 1),
x AS (SELECT f.order_id, d.discount_pct, f.total_amount,
        CAST(round(CAST(f.qty AS DECIMAL(10,0)) * f.unit_price * CAST(100 - d.discount_pct AS DECIMAL(10,0)) * 0.01, 2) AS DECIMAL(38,2)) AS expected_amount
      FROM f JOIN d ON f.order_id = d.order_id
      WHERE f.qty IS NOT NULL AND f.unit_price IS NOT NULL AND f.total_amount IS NOT NULL)
SELECT *, CAST(total_amount - expected_amount AS DECIMAL(38,2)) AS difference FROM x
WHERE total_amount <> expected_amount"""

STAR_JOIN = WITH_WIDE + "SELECT * FROM w"
