"""Reference SQL (DuckDB) for the KPIs over V (cy = 2024, py = 2023)."""

from salesmart.operators.reference_sql import WITH_WIDE, round_div_sql


def _yoy(cur: str, prev: str, scale: int = 2) -> str:
    return round_div_sql(f"({cur} - {prev}) * 100", prev, 2, scale, scale, as_double=True)


KPI_REVENUE = WITH_WIDE + """,
a AS (SELECT CAST(coalesce(sum(total_amount) FILTER (WHERE order_year = 2024), 0) AS DECIMAL(38,2)) AS revenue_cy,
        CAST(coalesce(sum(total_amount) FILTER (WHERE order_year = 2023), 0) AS DECIMAL(38,2)) AS rev_py,
        CAST(avg(total_amount) FILTER (WHERE order_year = 2024) AS DOUBLE) AS aov_cy,
        CAST(avg(total_amount) FILTER (WHERE order_year = 2023) AS DOUBLE) AS aov_py,
        count(DISTINCT customer_id) FILTER (WHERE order_year = 2024) AS cust_cy,
        count(DISTINCT customer_id) FILTER (WHERE order_year = 2023) AS cust_py
      FROM v),
b AS (SELECT *, CASE WHEN cust_cy > 0 THEN revenue_cy / cust_cy END AS rpc_cy,
        CASE WHEN cust_py > 0 THEN rev_py / cust_py END AS rpc_py FROM a)
SELECT revenue_cy, """ + _yoy("revenue_cy", "rev_py") + """ AS revenue_yoy_pct,
  aov_cy, CASE WHEN aov_py <> 0 THEN round((aov_cy - aov_py) * 100 / aov_py, 2) END AS aov_yoy_pct,
  CAST(rpc_cy AS DOUBLE) AS rpc_cy, CASE WHEN rpc_py <> 0 THEN round((rpc_cy - rpc_py) * 100 / rpc_py, 2) END AS rpc_yoy_pct
FROM b"""

KPI_DISCOUNT_LEAKAGE = WITH_WIDE + """,
a AS (SELECT CAST(coalesce(sum(CAST(qty AS DECIMAL(10,0)) * unit_price), 0) AS DECIMAL(38,2)) AS gross_revenue,
        CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS net_revenue FROM v WHERE order_year = 2024)
SELECT gross_revenue, net_revenue, CAST(gross_revenue - net_revenue AS DECIMAL(38,2)) AS discount_leakage,
  CASE WHEN gross_revenue <> 0 THEN CAST(gross_revenue - net_revenue AS DOUBLE) * 100 / CAST(gross_revenue AS DOUBLE) END AS leakage_pct
FROM a"""

KPI_AVG_MONTHLY_REVENUE = WITH_WIDE + """
SELECT CAST(coalesce(sum(total_amount), 0) AS DOUBLE) / 12 AS avg_monthly_revenue FROM v WHERE order_year = 2024"""

KPI_ORDERS = WITH_WIDE + """,
a AS (SELECT count(DISTINCT order_id) FILTER (WHERE order_year = 2024) AS orders_cy,
        count(DISTINCT order_id) FILTER (WHERE order_year = 2023) AS orders_py FROM v)
SELECT orders_cy, orders_py, """ + _yoy("orders_cy", "orders_py", 0) + """ AS orders_yoy_pct FROM a"""

KPI_STATUS_RATES = WITH_WIDE + """,
a AS (SELECT count(DISTINCT order_id) AS orders_cy,
        count(DISTINCT order_id) FILTER (WHERE status = 'Cancelled') AS c,
        count(DISTINCT order_id) FILTER (WHERE status = 'Returned') AS r,
        count(DISTINCT order_id) FILTER (WHERE status = 'Delivered') AS d FROM v WHERE order_year = 2024)
SELECT orders_cy, CASE WHEN orders_cy > 0 THEN 100.0 * c / orders_cy END AS cancellation_rate_pct,
  CASE WHEN orders_cy > 0 THEN 100.0 * r / orders_cy END AS return_rate_pct,
  CASE WHEN orders_cy > 0 THEN 100.0 * d / orders_cy END AS fulfilment_rate_pct FROM a"""

KPI_CHANNEL_MIX = WITH_WIDE + """,
g AS (SELECT channel, count(DISTINCT order_id) AS orders, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS revenue
      FROM v WHERE order_year = 2024 GROUP BY channel),
t AS (SELECT *, sum(revenue) OVER () AS total FROM g)
SELECT channel, orders, revenue, CASE WHEN total <> 0 THEN 100.0 * CAST(revenue AS DOUBLE) / CAST(total AS DOUBLE) END AS revenue_pct
FROM t WHERE channel IS NOT NULL ORDER BY revenue DESC, channel"""

KPI_CATEGORY_SHARE = WITH_WIDE + """,
g AS (SELECT category, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS revenue FROM v WHERE order_year = 2024 GROUP BY category),
t AS (SELECT *, sum(revenue) OVER () AS total FROM g)
SELECT category, revenue, CASE WHEN total <> 0 THEN 100.0 * CAST(revenue AS DOUBLE) / CAST(total AS DOUBLE) END AS revenue_pct
FROM t WHERE category IS NOT NULL ORDER BY revenue DESC, category"""

KPI_ACTIVE_CUSTOMERS = WITH_WIDE + """,
a AS (SELECT count(DISTINCT customer_id) FILTER (WHERE order_year = 2024) AS active_cy,
        count(DISTINCT customer_id) FILTER (WHERE order_year = 2023) AS active_py FROM v)
SELECT active_cy, active_py, """ + _yoy("active_cy", "active_py", 0) + """ AS active_yoy_pct FROM a"""

KPI_NEW_RETURNING = WITH_WIDE + """,
fo AS (SELECT customer_id, min(order_date) AS first FROM v GROUP BY customer_id),
a AS (SELECT count(DISTINCT v.customer_id) AS active,
        count(DISTINCT v.customer_id) FILTER (WHERE year(fo.first) = 2024) AS new_customers
      FROM v JOIN fo USING (customer_id) WHERE v.order_year = 2024)
SELECT active, new_customers, active - new_customers AS returning_customers,
  CASE WHEN active > 0 THEN 100.0 * new_customers / active END AS new_pct,
  CASE WHEN active > 0 THEN 100.0 * (active - new_customers) / active END AS returning_pct FROM a"""

KPI_CLV = WITH_WIDE + """,
s AS (SELECT customer_id, CAST(coalesce(sum(total_amount), 0) AS DOUBLE) AS s FROM v GROUP BY customer_id)
SELECT avg(s) AS avg_clv, quantile_cont(s, 0.5) AS median_clv, quantile_cont(s, 0.9) AS p90_clv FROM s"""

KPI_REPEAT_PURCHASE = WITH_WIDE + """,
n AS (SELECT customer_id, count(DISTINCT order_id) AS n FROM v GROUP BY customer_id)
SELECT CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE n > 1) / count(*) END AS repeat_rate_pct,
  CAST(avg(n) AS DOUBLE) AS avg_orders_per_customer FROM n"""

KPI_UNITS_PER_ORDER = WITH_WIDE + """,
u AS (SELECT order_id, sum(qty) AS u FROM v WHERE order_year = 2024 GROUP BY order_id)
SELECT CAST(avg(u) AS DOUBLE) AS units_per_order FROM u"""

KPI_TOP_SUBCATEGORIES = WITH_WIDE + """
SELECT sub_category, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS revenue FROM v
WHERE order_year = 2024 AND sub_category IS NOT NULL GROUP BY sub_category ORDER BY revenue DESC, sub_category LIMIT 3"""

KPI_DISCOUNT_LEVELS = WITH_WIDE + """
SELECT discount_pct, CAST(avg(total_amount) AS DOUBLE) AS avg_order_value FROM v
WHERE order_year = 2024 AND discount_pct IN (0, 10, 20, 30) GROUP BY discount_pct ORDER BY discount_pct"""
