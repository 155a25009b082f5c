"""Reference SQL (DuckDB) for the BI measures and dashboard datasets over W."""

from salesmart.operators.reference_sql import R_SQL, WITH_WIDE

_R = f"CAST(coalesce(sum({R_SQL}), 0) AS DECIMAL(38,4))"
_SPINE = """,
spine AS (SELECT DISTINCT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, year * 12 + month AS mi FROM dim_date),
wd AS (SELECT *, year(order_date) * 12 + month(order_date) AS mi FROM w WHERE order_date IS NOT NULL)"""


def _ratio(n: str, d: str) -> str:
    return f"CASE WHEN ({d}) <> 0 THEN CAST({n} AS DOUBLE) / CAST({d} AS DOUBLE) END"


BASE_MEASURES_BY_MONTH = WITH_WIDE + _SPINE + f""",
m AS (SELECT mi, {_R} AS rev, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
        sum(qty) AS units FROM wd GROUP BY mi),
j AS (SELECT year, month, CAST(coalesce(rev, 0) AS DECIMAL(38,4)) AS total_revenue, coalesce(orders, 0) AS total_orders,
        coalesce(customers, 0) AS total_customers, CAST(coalesce(units, 0) AS BIGINT) AS units_sold
      FROM spine LEFT JOIN m USING (mi))
SELECT *, {_ratio('total_revenue', 'total_orders')} AS aov, {_ratio('total_revenue', 'total_customers')} AS revenue_per_customer,
  {_ratio('total_orders', 'total_customers')} AS orders_per_customer FROM j ORDER BY year, month"""

TIME_MEASURES_BY_MONTH = WITH_WIDE + _SPINE + f""",
m AS (SELECT mi, {_R} AS rev FROM wd GROUP BY mi),
j AS (SELECT year, month, mi, CAST(coalesce(rev, 0) AS DECIMAL(38,4)) AS revenue FROM spine LEFT JOIN m USING (mi)),
y AS (SELECT *, CAST(sum(revenue) OVER (PARTITION BY year ORDER BY mi ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,4)) AS revenue_ytd FROM j),
x AS (SELECT y.*, p.revenue AS revenue_py, p.revenue_ytd AS revenue_py_ytd, q.revenue AS prev,
        (SELECT CAST(sum(z.revenue) AS DECIMAL(38,4)) FROM j z WHERE z.mi BETWEEN y.mi - 2 AND y.mi) AS revenue_rolling_3m
      FROM y LEFT JOIN y p ON p.mi = y.mi - 12 LEFT JOIN j q ON q.mi = y.mi - 1)
SELECT year, month, revenue, revenue_py, revenue_ytd, revenue_py_ytd,
  {_ratio('revenue - revenue_py', 'revenue_py')} AS yoy_growth, {_ratio('revenue - prev', 'prev')} AS mom_growth,
  revenue_rolling_3m FROM x ORDER BY year, month"""

CUSTOMER_FLOW_BY_MONTH = WITH_WIDE + _SPINE + f""",
fo AS (SELECT customer_id, min(mi) AS first_mi FROM wd GROUP BY customer_id),
m AS (SELECT wd.mi, count(DISTINCT wd.customer_id) AS cur,
        count(DISTINCT wd.customer_id) FILTER (WHERE fo.first_mi = wd.mi) AS new
      FROM wd JOIN fo USING (customer_id) GROUP BY wd.mi),
j AS (SELECT year, month, coalesce(cur, 0) AS current_customers, coalesce(new, 0) AS new_customers FROM spine LEFT JOIN m USING (mi))
SELECT year, month, current_customers, new_customers, current_customers - new_customers AS returning_customers,
  {_ratio('current_customers - new_customers', 'current_customers')} AS retention_rate FROM j ORDER BY year, month"""

REPEAT_RATE_BY_MONTH = WITH_WIDE + _SPINE + f""",
b AS (SELECT mi, customer_id, count(DISTINCT order_id) AS n FROM wd GROUP BY mi, customer_id),
m AS (SELECT mi, count(*) AS buyers, count(*) FILTER (WHERE n > 1) AS rep FROM b GROUP BY mi),
j AS (SELECT year, month, coalesce(buyers, 0) AS buyers, coalesce(rep, 0) AS repeat_buyers FROM spine LEFT JOIN m USING (mi))
SELECT *, {_ratio('repeat_buyers', 'buyers')} AS repeat_purchase_rate FROM j ORDER BY year, month"""

CATEGORY_REVENUE_SHARE = WITH_WIDE + f""",
g AS (SELECT order_year, category, {_R} AS revenue FROM w WHERE order_year IS NOT NULL GROUP BY order_year, category),
t AS (SELECT *, CAST(sum(revenue) OVER (PARTITION BY order_year) AS DECIMAL(38,4)) AS year_revenue FROM g)
SELECT *, {_ratio('revenue', 'year_revenue')} AS revenue_share FROM t"""

SUBCATEGORY_RANK = WITH_WIDE + f""",
g AS (SELECT order_year, sub_category, {_R} AS revenue FROM w
      WHERE order_year IS NOT NULL AND sub_category IS NOT NULL GROUP BY order_year, sub_category)
SELECT *, CAST(rank() OVER (PARTITION BY order_year ORDER BY revenue DESC) AS INTEGER) AS revenue_rank FROM g"""

REVENUE_CONTRIBUTION = WITH_WIDE + f""",
g AS (SELECT order_year, category, sub_category, {_R} AS revenue FROM w WHERE order_year IS NOT NULL GROUP BY ALL)
SELECT *, {_ratio('revenue', 'sum(revenue) OVER (PARTITION BY order_year)')} AS revenue_contribution FROM g"""

STATUS_RATE_MEASURES = WITH_WIDE + f""",
g AS (SELECT channel, count(DISTINCT order_id) AS total_orders,
        count(DISTINCT order_id) FILTER (WHERE status = 'Cancelled') AS c,
        count(DISTINCT order_id) FILTER (WHERE status = 'Returned') AS r,
        count(DISTINCT order_id) FILTER (WHERE status = 'Delivered') AS d FROM w GROUP BY channel)
SELECT channel, total_orders, {_ratio('c', 'total_orders')} AS cancellation_rate, {_ratio('r', 'total_orders')} AS return_rate,
  {_ratio('d', 'total_orders')} AS fulfilment_rate FROM g"""

DISCOUNT_MEASURES = WITH_WIDE + f""",
g AS (SELECT category, CAST(coalesce(sum(CAST(qty AS DECIMAL(10,0)) * unit_price), 0) AS DECIMAL(38,2)) AS gross,
        CAST(coalesce(sum(CAST(qty AS DECIMAL(10,0)) * unit_price * CAST(discount_pct AS DECIMAL(10,0)) * 0.01), 0) AS DECIMAL(38,4)) AS discount_leakage
      FROM w GROUP BY category)
SELECT *, {_ratio('discount_leakage', 'gross')} AS effective_discount FROM g"""

EXECUTIVE_SUMMARY = WITH_WIDE + f""",
a AS (SELECT CAST(coalesce(sum({R_SQL}) FILTER (WHERE order_year = 2024), 0) AS DECIMAL(38,4)) AS revenue,
        CAST(coalesce(sum({R_SQL}) FILTER (WHERE order_year = 2023), 0) AS DECIMAL(38,4)) AS revenue_py,
        count(DISTINCT order_id) FILTER (WHERE order_year = 2024) AS orders,
        count(DISTINCT order_id) FILTER (WHERE order_year = 2023) AS orders_py FROM w),
b AS (SELECT *, {_ratio('revenue', 'orders')} AS aov, {_ratio('revenue_py', 'orders_py')} AS aov_py FROM a),
gr AS (SELECT *, {_ratio('revenue - revenue_py', 'revenue_py')} AS revenue_growth,
        {_ratio('orders - orders_py', 'orders_py')} AS orders_growth, {_ratio('aov - aov_py', 'aov_py')} AS aov_growth FROM b)
SELECT revenue, revenue_py, revenue_growth,
  CASE WHEN revenue_growth > 0 THEN 'up' WHEN revenue_growth < 0 THEN 'down' WHEN revenue_growth = 0 THEN 'flat' END AS revenue_trend,
  orders, orders_py, orders_growth,
  CASE WHEN orders_growth > 0 THEN 'up' WHEN orders_growth < 0 THEN 'down' WHEN orders_growth = 0 THEN 'flat' END AS orders_trend,
  aov, aov_py, aov_growth,
  CASE WHEN aov_growth > 0 THEN 'up' WHEN aov_growth < 0 THEN 'down' WHEN aov_growth = 0 THEN 'flat' END AS aov_trend
FROM gr"""

CUSTOMER_TABLE = WITH_WIDE + f"""
SELECT customer_id, count(DISTINCT order_id) AS orders, {_R} AS lifetime_value, max(order_date) AS last_order_date
FROM w GROUP BY customer_id"""

CATEGORY_MATRIX = WITH_WIDE + f"""
SELECT category, sub_category, CAST(CASE grouping(category, sub_category) WHEN 3 THEN 2 ELSE grouping(category, sub_category) END AS INTEGER) AS level, {_R} AS revenue,
  CAST(coalesce(sum(qty), 0) AS BIGINT) AS units_sold
FROM w GROUP BY ROLLUP (category, sub_category)"""

DISCOUNT_WATERFALL = WITH_WIDE + f""",
priced AS (SELECT * FROM w WHERE qty IS NOT NULL AND unit_price IS NOT NULL),
a AS (SELECT CAST(coalesce(sum(CAST(qty AS DECIMAL(10,0)) * unit_price), 0) AS DECIMAL(38,4)) AS g,
        CAST(coalesce(sum(CAST(qty AS DECIMAL(10,0)) * unit_price * CAST(coalesce(discount_pct, 0) AS DECIMAL(10,0)) * 0.01), 0) AS DECIMAL(38,4)) AS d,
        {_R} AS n FROM priced)
SELECT 1 AS step, 'Gross' AS label, g AS amount FROM a
UNION ALL SELECT 2, 'Discount', CAST(-d AS DECIMAL(38,4)) FROM a
UNION ALL SELECT 3, 'Net', n FROM a"""

TIME_DRILLDOWN = WITH_WIDE + f""",
d AS (SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(quarter(order_date) AS INTEGER) AS quarter,
        CAST(month(order_date) AS INTEGER) AS month, * EXCLUDE (order_year) FROM w WHERE order_date IS NOT NULL),
g AS (SELECT year, quarter, month, grouping(year, quarter, month) AS gid, {_R} AS revenue, count(DISTINCT order_id) AS orders
      FROM d GROUP BY ROLLUP (year, quarter, month))
SELECT CASE gid WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'total' END AS level,
  year, quarter, month, revenue, orders, {_ratio('revenue', 'orders')} AS aov FROM g"""
