"""Reference SQL (DuckDB) for the exploratory statistics over W."""

from salesmart.operators.reference_sql import WITH_WIDE

# W's columns by how column_profile treats them.
_TEXT = (
    "order_id", "customer_id", "product_id", "is_valid", "revenue_band", "city", "tier", "age_group",
    "category", "sub_category", "product_key", "channel", "status", "discount_tier",
)
_NUMBER = (
    "qty", "unit_price", "total_amount", "order_year", "order_month", "order_quarter", "order_week",
    "tier_rank", "discount_pct", "is_cancelled", "is_returned",
)
_ORDER = (
    "order_id", "customer_id", "product_id", "order_date", "qty", "unit_price", "total_amount", "ingested_at",
    "is_valid", "order_year", "order_month", "order_quarter", "order_week", "revenue_band", "city", "tier",
    "age_group", "tier_rank", "category", "sub_category", "product_key", "channel", "discount_pct", "status",
    "is_cancelled", "is_returned", "discount_tier",
)


def _profile_row(c: str) -> str:
    n = "CAST(NULL AS DOUBLE)"
    if c in _TEXT:
        return f"SELECT '{c}' AS column_name, count({c}) AS non_null, CASE WHEN count({c}) > 0 THEN count(DISTINCT {c}) END AS distinct_count, {n} AS mean, {n} AS std, {n} AS min_value, {n} AS max_value FROM w"
    if c in _NUMBER:
        x = f"CAST({c} AS DOUBLE)"
        return f"SELECT '{c}', count({c}), CAST(NULL AS BIGINT), CAST(avg({c}) AS DOUBLE), stddev_samp({x}), CAST(min({c}) AS DOUBLE), CAST(max({c}) AS DOUBLE) FROM w"
    if c == "order_date":
        d = "CAST(order_date - DATE '1970-01-01' AS DOUBLE)"
    else:
        d = "(epoch_us(ingested_at) / 86400e6)"
    return f"SELECT '{c}', count({c}), CAST(NULL AS BIGINT), avg({d}), {n}, min({d}), max({d}) FROM w"


COLUMN_PROFILE = WITH_WIDE + "\nUNION ALL\n".join(_profile_row(c) for c in _ORDER)


def _histogram(values_sql: str, bins: int = 60) -> str:
    return WITH_WIDE + f""",
vals AS ({values_sql}),
b0 AS (SELECT min(x) AS mn, max(x) AS mx FROM vals HAVING count(*) > 0),
b AS (SELECT CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo, CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi FROM b0),
g AS (SELECT CAST(i AS INTEGER) AS bin, lo + i * ((hi - lo) / {bins}) AS bin_lo, lo + (i + 1) * ((hi - lo) / {bins}) AS bin_hi
      FROM b, range({bins}) t(i))
SELECT bin, bin_lo, bin_hi,
  (SELECT count(*) FROM vals WHERE x >= g.bin_lo AND (x < g.bin_hi OR g.bin = {bins - 1})) AS count
FROM g ORDER BY bin"""


AMOUNT_HISTOGRAM = _histogram("SELECT CAST(total_amount AS DOUBLE) AS x FROM w WHERE total_amount IS NOT NULL")

LOG_AMOUNT_HISTOGRAM = _histogram("SELECT ln(1 + CAST(total_amount AS DOUBLE)) AS x FROM w WHERE total_amount > -1")

_VARS = ("qty", "unit_price", "total_amount", "discount_pct")

CORRELATION_MATRIX = WITH_WIDE + """,
d AS (SELECT CAST(qty AS DOUBLE) AS qty, CAST(unit_price AS DOUBLE) AS unit_price,
        CAST(total_amount AS DOUBLE) AS total_amount, CAST(discount_pct AS DOUBLE) AS discount_pct
      FROM w WHERE qty IS NOT NULL AND unit_price IS NOT NULL AND total_amount IS NOT NULL AND discount_pct IS NOT NULL)
""" + "\nUNION ALL\n".join(
    (
        f"SELECT '{a}' AS x, '{b}' AS y, CASE WHEN stddev_samp({a}) > 0 THEN 1.0 END AS r FROM d"
        if a == b
        else f"SELECT '{a}', '{b}', CASE WHEN stddev_samp({a}) > 0 AND stddev_samp({b}) > 0 THEN covar_samp({a}, {b}) / (stddev_samp({a}) * stddev_samp({b})) END FROM d"
    )
    for a in _VARS
    for b in _VARS
)

TIER_BOX_STATS = WITH_WIDE + """,
t AS (SELECT tier, CAST(total_amount AS DOUBLE) AS x FROM w
      WHERE tier IN ('Bronze', 'Silver', 'Gold', 'Platinum') AND total_amount IS NOT NULL),
q AS (SELECT tier, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3 FROM t GROUP BY tier)
SELECT q.tier, q1, median, q3,
  min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_lo,
  max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_hi,
  count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS fliers
FROM t JOIN q USING (tier) GROUP BY q.tier, q1, median, q3"""

_FENCES = """,
q AS (SELECT quantile_cont(CAST(total_amount AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(total_amount AS DOUBLE), 0.75) AS q3 FROM w),
fz AS (SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound FROM q)"""

IQR_OUTLIERS = WITH_WIDE + _FENCES + """
SELECT w.* FROM w, fz WHERE CAST(total_amount AS DOUBLE) < lower_bound OR CAST(total_amount AS DOUBLE) > upper_bound"""

OUTLIER_SUMMARY = WITH_WIDE + _FENCES + """
SELECT q1, q3, iqr, lower_bound, upper_bound,
  count(*) FILTER (WHERE CAST(total_amount AS DOUBLE) < lower_bound OR CAST(total_amount AS DOUBLE) > upper_bound) AS outlier_rows,
  100.0 * count(*) FILTER (WHERE CAST(total_amount AS DOUBLE) < lower_bound OR CAST(total_amount AS DOUBLE) > upper_bound) / count(*) AS outlier_pct,
  CAST(coalesce(sum(total_amount) FILTER (WHERE CAST(total_amount AS DOUBLE) < lower_bound OR CAST(total_amount AS DOUBLE) > upper_bound), 0) AS DECIMAL(38,2)) AS outlier_revenue
FROM w, fz GROUP BY ALL"""

MONTHLY_TREND = WITH_WIDE + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS revenue
FROM w WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1"""

CATEGORY_MIX = WITH_WIDE + """,
g AS (SELECT category, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS revenue, count(order_id) AS orders
      FROM w WHERE category IS NOT NULL GROUP BY category)
SELECT *, 100.0 * orders / sum(orders) OVER () AS order_share_pct FROM g ORDER BY revenue DESC, category"""

CITY_TIER_MATRIX = WITH_WIDE + """
SELECT city,
  CAST(coalesce(sum(total_amount) FILTER (WHERE tier = 'Bronze'), 0) AS DECIMAL(38,2)) AS bronze,
  CAST(coalesce(sum(total_amount) FILTER (WHERE tier = 'Silver'), 0) AS DECIMAL(38,2)) AS silver,
  CAST(coalesce(sum(total_amount) FILTER (WHERE tier = 'Gold'), 0) AS DECIMAL(38,2)) AS gold,
  CAST(coalesce(sum(total_amount) FILTER (WHERE tier = 'Platinum'), 0) AS DECIMAL(38,2)) AS platinum
FROM w WHERE city IS NOT NULL AND tier IS NOT NULL GROUP BY city"""

CHANNEL_STATUS_MATRIX = WITH_WIDE + """,
r AS (SELECT * FROM w WHERE channel IS NOT NULL AND status IS NOT NULL),
a AS (SELECT DISTINCT channel FROM r), b AS (SELECT DISTINCT status FROM r)
SELECT a.channel, b.status, (SELECT count(order_id) FROM r WHERE r.channel = a.channel AND r.status = b.status) AS orders
FROM a, b"""

CATEGORY_YEAR_MATRIX = WITH_WIDE + """,
r AS (SELECT * FROM w WHERE category IS NOT NULL AND order_year IS NOT NULL),
a AS (SELECT DISTINCT category FROM r), b AS (SELECT DISTINCT order_year FROM r)
SELECT a.category, b.order_year,
  CAST(coalesce((SELECT sum(total_amount) FROM r WHERE r.category = a.category AND r.order_year = b.order_year), 0) AS DECIMAL(38,2)) AS revenue
FROM a, b"""

AGE_GROUP_SUMMARY = WITH_WIDE + """
SELECT age_group, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS revenue, count(order_id) AS orders,
  CAST(avg(total_amount) AS DOUBLE) AS avg_order
FROM w WHERE age_group IS NOT NULL GROUP BY age_group ORDER BY revenue DESC, age_group"""
