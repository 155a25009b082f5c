"""Reference SQL (DuckDB) for the analytical queries over the clean fact.

DuckDB's ROUND on DECIMAL rounds half away from zero, like Spark's.
"""

from salesmart.operators.reference_sql import WITH_STAR, round_div_sql

SALES_OVERVIEW = WITH_STAR + """
SELECT count(*) AS total_orders, CAST(round(sum(total_amount), 2) AS DECIMAL(38,2)) AS total_revenue,
  """ + round_div_sql("sum(total_amount)", "count(total_amount)", 2) + """ AS avg_order_value,
  count(DISTINCT customer_id) AS unique_customers, count(DISTINCT product_id) AS unique_products
FROM f"""

REVENUE_BY_YEAR = WITH_STAR + """
SELECT order_year, count(*) AS orders, CAST(round(sum(total_amount), 0) AS DECIMAL(38,0)) AS revenue,
  """ + round_div_sql("sum(total_amount)", "count(total_amount)", 2) + """ AS avg_order
FROM f GROUP BY order_year ORDER BY order_year NULLS FIRST"""

TOP_SUBCATEGORIES = WITH_STAR + """
SELECT category, sub_category, count(*) AS orders, CAST(sum(qty) AS BIGINT) AS units_sold,
  CAST(round(sum(total_amount), 0) AS DECIMAL(38,0)) AS revenue
FROM f JOIN p USING (product_id) GROUP BY category, sub_category
ORDER BY revenue DESC NULLS LAST, category NULLS FIRST, sub_category NULLS FIRST LIMIT 10"""

REVENUE_BY_TIER = WITH_STAR + """
SELECT tier, count(DISTINCT customer_id) AS customers, count(*) AS orders,
  CAST(round(sum(total_amount), 0) AS DECIMAL(38,0)) AS revenue,
  """ + round_div_sql("sum(total_amount)", "count(total_amount)", 2) + """ AS avg_order
FROM f JOIN c USING (customer_id) GROUP BY tier ORDER BY revenue DESC NULLS LAST, tier NULLS FIRST"""

CHANNEL_STATUS = WITH_STAR + """
SELECT channel, status, count(*) AS orders, CAST(round(sum(total_amount), 0) AS DECIMAL(38,0)) AS revenue
FROM f JOIN o USING (order_id) GROUP BY channel, status
ORDER BY channel NULLS FIRST, orders DESC, status NULLS FIRST"""

MOM_GROWTH = WITH_STAR + """,
m AS (SELECT order_year AS yr, order_month AS mo, CAST(round(sum(total_amount), 0) AS DECIMAL(38,0)) AS revenue
      FROM f WHERE order_date IS NOT NULL GROUP BY 1, 2),
l AS (SELECT *, lag(revenue) OVER (ORDER BY yr, mo) AS prev_month_rev FROM m)
SELECT yr, mo, revenue, prev_month_rev,
  """ + round_div_sql("(revenue - prev_month_rev) * 100", "prev_month_rev", 2, 0, 0, True) + """ AS mom_growth_pct
FROM l ORDER BY yr, mo"""

YTD_REVENUE = WITH_STAR + """,
m AS (SELECT order_year, order_month, sum(total_amount) AS s FROM f WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT order_year, order_month, CAST(round(s, 0) AS DECIMAL(38,0)) AS monthly_rev,
  CAST(round(sum(s) OVER (PARTITION BY order_year ORDER BY order_month ROWS UNBOUNDED PRECEDING), 0) AS DECIMAL(38,0)) AS ytd_revenue
FROM m ORDER BY 1, 2"""

RFM_SEGMENTS = WITH_STAR + """,
base AS (SELECT customer_id, CAST(DATE '2025-01-01' - max(order_date) AS INTEGER) AS recency_days,
           count(*) AS frequency, round(sum(total_amount), 2) AS m
         FROM f GROUP BY customer_id),
s AS (SELECT *, CAST(ntile(5) OVER (ORDER BY recency_days DESC NULLS LAST, customer_id) AS INTEGER) AS r_score,
        CAST(ntile(5) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
        CAST(ntile(5) OVER (ORDER BY m NULLS FIRST, customer_id) AS INTEGER) AS m_score
      FROM base)
SELECT customer_id, recency_days, frequency, CAST(round(m, 0) AS DECIMAL(38,0)) AS monetary,
  r_score, f_score, m_score, CAST(r_score + f_score + m_score AS INTEGER) AS total_rfm_score,
  CASE WHEN r_score + f_score + m_score >= 13 THEN 'Champion'
       WHEN r_score + f_score + m_score >= 10 THEN 'Loyal'
       WHEN r_score + f_score + m_score >= 7 THEN 'Potential'
       WHEN r_score <= 2 THEN 'At Risk' ELSE 'Needs Attention' END AS rfm_segment
FROM s ORDER BY total_rfm_score DESC, customer_id"""

CATEGORY_PARETO = WITH_STAR + """,
s AS (SELECT category, sum(total_amount) AS s FROM f JOIN p USING (product_id) GROUP BY category),
t AS (SELECT *, sum(s) OVER () AS t,
        sum(s) OVER (ORDER BY s DESC NULLS LAST, category NULLS FIRST ROWS UNBOUNDED PRECEDING) AS run FROM s)
SELECT category, CAST(round(s, 0) AS DECIMAL(38,0)) AS revenue,
  """ + round_div_sql("s * 100", "t", 2, 2, 2, True) + """ AS revenue_share_pct,
  """ + round_div_sql("run * 100", "t", 2, 2, 2, True) + """ AS cumulative_pct
FROM t ORDER BY s DESC NULLS LAST, category NULLS FIRST"""

DISCOUNT_IMPACT = WITH_STAR + """
SELECT discount_pct, count(*) AS orders,
  """ + round_div_sql("sum(total_amount)", "count(total_amount)", 2) + """ AS avg_order_value,
  CAST(round(sum(total_amount), 0) AS DECIMAL(38,0)) AS total_revenue, round(avg(qty), 2) AS avg_qty
FROM f JOIN o USING (order_id) GROUP BY discount_pct ORDER BY discount_pct NULLS FIRST"""

CATEGORY_YOY = WITH_STAR + """,
y AS (SELECT category,
        CAST(round(sum(total_amount) FILTER (WHERE order_year = 2022), 0) AS DECIMAL(38,0)) AS rev_2022,
        CAST(round(sum(total_amount) FILTER (WHERE order_year = 2023), 0) AS DECIMAL(38,0)) AS rev_2023,
        CAST(round(sum(total_amount) FILTER (WHERE order_year = 2024), 0) AS DECIMAL(38,0)) AS rev_2024
      FROM f JOIN p USING (product_id) GROUP BY category)
SELECT *, """ + round_div_sql("(rev_2024 - rev_2022) * 100", "rev_2022", 2, 0, 0, True) + """ AS growth_2yr_pct
FROM y ORDER BY rev_2024 DESC NULLS LAST, category NULLS FIRST"""

TOP_CUSTOMER_PER_CITY = WITH_STAR + """,
s AS (SELECT city, customer_id, sum(total_amount) AS s FROM f JOIN c USING (customer_id) GROUP BY city, customer_id),
r AS (SELECT *, row_number() OVER (PARTITION BY city ORDER BY s DESC NULLS LAST, customer_id) AS rn FROM s)
SELECT city, customer_id, CAST(round(s, 0) AS DECIMAL(38,0)) AS ltv FROM r WHERE rn = 1
ORDER BY ltv DESC NULLS LAST, city NULLS FIRST"""

COHORT_RETENTION = WITH_STAR + """,
d AS (SELECT * FROM f WHERE order_date IS NOT NULL),
fo AS (SELECT customer_id, min(order_date) AS first FROM d GROUP BY customer_id),
x AS (SELECT strftime(fo.first, '%Y-%m') AS cohort_month,
        CAST((year(d.order_date) * 12 + month(d.order_date)) - (year(fo.first) * 12 + month(fo.first)) AS INTEGER) AS months_since_first,
        d.customer_id
      FROM d JOIN fo USING (customer_id))
SELECT cohort_month, months_since_first, count(DISTINCT customer_id) AS active_customers
FROM x WHERE months_since_first BETWEEN 0 AND 11 GROUP BY 1, 2 ORDER BY 1, 2"""

ROLLING_CHANNEL_AOV = WITH_STAR + """,
m AS (SELECT channel, order_year AS yr, order_month AS mo,
        """ + round_div_sql("sum(total_amount)", "count(total_amount)", 2) + """ AS avg_order
      FROM f JOIN o USING (order_id) WHERE order_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT channel, yr, mo, avg_order,
  CAST(round(avg(avg_order) OVER (PARTITION BY channel ORDER BY yr, mo ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 2) AS DECIMAL(38,2)) AS rolling_3m_avg
FROM m ORDER BY channel NULLS FIRST, yr, mo"""

CROSS_SELL = WITH_STAR + """,
j AS (SELECT customer_id, category FROM f JOIN p USING (product_id))
SELECT DISTINCT customer_id FROM j WHERE category = 'Electronics'
  AND customer_id NOT IN (SELECT customer_id FROM j WHERE category = 'Clothing')
ORDER BY customer_id LIMIT 20"""

DECLINING_SPEND = WITH_STAR + """,
s AS (SELECT customer_id,
        coalesce(sum(total_amount) FILTER (WHERE order_year = 2022), 0) AS s0,
        coalesce(sum(total_amount) FILTER (WHERE order_year = 2023), 0) AS s1,
        coalesce(sum(total_amount) FILTER (WHERE order_year = 2024), 0) AS s2
      FROM f GROUP BY customer_id)
SELECT customer_id, CAST(round(s0, 0) AS DECIMAL(38,0)) AS rev_2022, CAST(round(s1, 0) AS DECIMAL(38,0)) AS rev_2023,
  CAST(round(s2, 0) AS DECIMAL(38,0)) AS rev_2024,
  """ + round_div_sql("(s1 - s0) * 100", "s0", 2, 2, 2, True) + """ AS yoy_change_pct
FROM s WHERE s0 > 0 AND s1 > 0 AND s1 < s0 ORDER BY yoy_change_pct, customer_id LIMIT 20"""
