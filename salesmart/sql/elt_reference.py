"""Reference SQL (DuckDB) for the staging views and marts, over the raw tables."""

_STG = """
stg_fact_sales AS (
  SELECT order_id, customer_id, product_id, order_date, qty, unit_price, total_amount,
    CASE WHEN total_amount > 0 AND qty > 0 THEN 1 ELSE 0 END AS is_valid
  FROM fact_sales WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL),
stg_dim_orders AS (
  SELECT order_id, trim(channel, ' ') AS channel, trim(status, ' ') AS status, discount_pct,
    CASE WHEN trim(status, ' ') = 'Cancelled' THEN 1 ELSE 0 END AS is_cancelled,
    CASE WHEN trim(status, ' ') = 'Returned' THEN 1 ELSE 0 END AS is_returned,
    CASE WHEN discount_pct = 0 THEN 'no_discount' WHEN discount_pct <= 10 THEN 'low'
         WHEN discount_pct <= 20 THEN 'medium' ELSE 'high' END AS discount_tier
  FROM dim_orders),
stg_dim_customers AS (
  SELECT customer_id, trim(city, ' ') AS city, trim(tier, ' ') AS tier, trim(age_group, ' ') AS age_group,
    CASE tier WHEN 'Bronze' THEN 1 WHEN 'Silver' THEN 2 WHEN 'Gold' THEN 3 WHEN 'Platinum' THEN 4 ELSE 0 END AS tier_rank
  FROM dim_customers),
mart_sales_enriched AS (
  SELECT f.order_id, f.order_date, strftime(f.order_date, '%Y') AS year, strftime(f.order_date, '%m') AS month,
    CAST(year(f.order_date) * 100 + month(f.order_date) AS INTEGER) AS year_month,
    f.customer_id, c.city, c.tier, c.tier_rank, c.age_group, f.product_id, p.category, p.sub_category,
    o.channel, o.status, o.discount_pct, o.discount_tier, o.is_cancelled, o.is_returned,
    f.qty, f.unit_price, f.total_amount, f.is_valid,
    CAST(f.total_amount * (1 - o.is_cancelled) AS DECIMAL(38,2)) AS net_revenue,
    CAST(f.unit_price * CAST(f.qty AS DECIMAL(10,0)) AS DECIMAL(38,2)) AS gross_revenue,
    CAST(f.total_amount AS DOUBLE) / f.qty AS avg_unit_revenue
  FROM stg_fact_sales f
  LEFT JOIN stg_dim_customers c ON f.customer_id = c.customer_id
  LEFT JOIN dim_products p ON f.product_id = p.product_id
  LEFT JOIN stg_dim_orders o ON f.order_id = o.order_id
  WHERE f.is_valid = 1)"""

_WITH = "WITH " + _STG + "\n"

STG_FACT_SALES = _WITH + "SELECT * FROM stg_fact_sales"
STG_DIM_ORDERS = _WITH + "SELECT * FROM stg_dim_orders"
STG_DIM_CUSTOMERS = _WITH + "SELECT * FROM stg_dim_customers"
MART_SALES_ENRICHED = _WITH + "SELECT * FROM mart_sales_enriched"

MART_MONTHLY_REVENUE = _WITH + """
SELECT year, month, year_month, count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
  CAST(sum(net_revenue) AS DECIMAL(38,2)) AS total_revenue, CAST(avg(total_amount) AS DOUBLE) AS avg_order_value,
  CAST(sum(qty) AS BIGINT) AS units_sold
FROM mart_sales_enriched GROUP BY year, month, year_month ORDER BY year_month NULLS FIRST"""

MART_PRODUCT_PERFORMANCE = _WITH + """
SELECT category, sub_category, count(DISTINCT order_id) AS total_orders, CAST(sum(qty) AS BIGINT) AS total_units,
  CAST(sum(net_revenue) AS DECIMAL(38,2)) AS total_revenue, CAST(avg(total_amount) AS DOUBLE) AS avg_order_value,
  count(DISTINCT customer_id) AS unique_buyers
FROM mart_sales_enriched GROUP BY category, sub_category ORDER BY total_revenue DESC"""

MART_CUSTOMER_SEGMENTS = _WITH + """
SELECT customer_id, city, tier, tier_rank, age_group, count(DISTINCT order_id) AS total_orders,
  CAST(sum(net_revenue) AS DECIMAL(38,2)) AS lifetime_value, CAST(avg(total_amount) AS DOUBLE) AS avg_order_value,
  min(order_date) AS first_order, max(order_date) AS last_order,
  CAST(max(order_date) - min(order_date) AS INTEGER) AS tenure_days
FROM mart_sales_enriched GROUP BY customer_id, city, tier, tier_rank, age_group"""

ELT_VIEW_COUNTS = _WITH + """
SELECT 'stg_fact_sales' AS view_name, count(*) AS row_count FROM stg_fact_sales
UNION ALL SELECT 'stg_dim_orders', count(*) FROM stg_dim_orders
UNION ALL SELECT 'stg_dim_customers', count(*) FROM stg_dim_customers
UNION ALL SELECT 'mart_sales_enriched', count(*) FROM mart_sales_enriched
UNION ALL SELECT 'mart_monthly_revenue', count(*) FROM (SELECT DISTINCT year, month, year_month FROM mart_sales_enriched)
UNION ALL SELECT 'mart_product_performance', count(*) FROM (SELECT DISTINCT category, sub_category FROM mart_sales_enriched)
UNION ALL SELECT 'mart_customer_segments', count(*) FROM (SELECT DISTINCT customer_id, city, tier, tier_rank, age_group FROM mart_sales_enriched)"""

LAND_RAW_TABLES = """
SELECT 'fact_sales' AS table_name, count(*) AS row_count, 8 AS column_count FROM fact_sales
UNION ALL SELECT 'dim_customers', count(*), 4 FROM dim_customers
UNION ALL SELECT 'dim_products', count(*), 3 FROM dim_products
UNION ALL SELECT 'dim_orders', count(*), 4 FROM dim_orders
UNION ALL SELECT 'dim_date', count(*), 7 FROM dim_date"""

CSV_EXPORT = """
SELECT 'fact_sales' AS table_name, count(*) AS rows_written FROM fact_sales
UNION ALL SELECT 'dim_customers', count(*) FROM dim_customers
UNION ALL SELECT 'dim_products', count(*) FROM dim_products
UNION ALL SELECT 'dim_orders', count(*) FROM dim_orders
UNION ALL SELECT 'dim_date', count(*) FROM dim_date"""
