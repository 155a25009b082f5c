"""Statistics, KPIs, measures and dashboards against their reference SQL."""

import pytest

from salesmart.operators import kpis_reference as K
from salesmart.operators import measures_reference as M
from salesmart.operators import stats_reference as S
from salesmart.plans import bi, eda, kpi
from tests.oracle import compare, duck

CASES = [
    ("column_profile", eda.column_profile, S.COLUMN_PROFILE),
    ("amount_histogram", eda.amount_histogram, S.AMOUNT_HISTOGRAM),
    ("log_amount_histogram", eda.log_amount_histogram, S.LOG_AMOUNT_HISTOGRAM),
    ("correlation_matrix", eda.correlation_matrix, S.CORRELATION_MATRIX),
    ("tier_box_stats", eda.tier_box_stats, S.TIER_BOX_STATS),
    ("iqr_outliers", eda.iqr_outliers, S.IQR_OUTLIERS),
    ("outlier_summary", eda.outlier_summary, S.OUTLIER_SUMMARY),
    ("monthly_trend", eda.monthly_trend, S.MONTHLY_TREND),
    ("category_mix", eda.category_mix, S.CATEGORY_MIX),
    ("city_tier_matrix", eda.city_tier_matrix, S.CITY_TIER_MATRIX),
    ("channel_status_matrix", eda.channel_status_matrix, S.CHANNEL_STATUS_MATRIX),
    ("category_year_matrix", eda.category_year_matrix, S.CATEGORY_YEAR_MATRIX),
    ("age_group_summary", eda.age_group_summary, S.AGE_GROUP_SUMMARY),
    ("kpi_revenue", kpi.kpi_revenue, K.KPI_REVENUE),
    ("kpi_discount_leakage", kpi.kpi_discount_leakage, K.KPI_DISCOUNT_LEAKAGE),
    ("kpi_avg_monthly_revenue", kpi.kpi_avg_monthly_revenue, K.KPI_AVG_MONTHLY_REVENUE),
    ("kpi_orders", kpi.kpi_orders, K.KPI_ORDERS),
    ("kpi_status_rates", kpi.kpi_status_rates, K.KPI_STATUS_RATES),
    ("kpi_channel_mix", kpi.kpi_channel_mix, K.KPI_CHANNEL_MIX),
    ("kpi_category_share", kpi.kpi_category_share, K.KPI_CATEGORY_SHARE),
    ("kpi_active_customers", kpi.kpi_active_customers, K.KPI_ACTIVE_CUSTOMERS),
    ("kpi_new_returning", kpi.kpi_new_returning, K.KPI_NEW_RETURNING),
    ("kpi_clv", kpi.kpi_clv, K.KPI_CLV),
    ("kpi_repeat_purchase", kpi.kpi_repeat_purchase, K.KPI_REPEAT_PURCHASE),
    ("kpi_units_per_order", kpi.kpi_units_per_order, K.KPI_UNITS_PER_ORDER),
    ("kpi_top_subcategories", kpi.kpi_top_subcategories, K.KPI_TOP_SUBCATEGORIES),
    ("kpi_discount_levels", kpi.kpi_discount_levels, K.KPI_DISCOUNT_LEVELS),
    ("base_measures_by_month", bi.base_measures_by_month, M.BASE_MEASURES_BY_MONTH),
    ("time_measures_by_month", bi.time_measures_by_month, M.TIME_MEASURES_BY_MONTH),
    ("customer_flow_by_month", bi.customer_flow_by_month, M.CUSTOMER_FLOW_BY_MONTH),
    ("repeat_rate_by_month", bi.repeat_rate_by_month, M.REPEAT_RATE_BY_MONTH),
    ("category_revenue_share", bi.category_revenue_share, M.CATEGORY_REVENUE_SHARE),
    ("subcategory_rank", bi.subcategory_rank, M.SUBCATEGORY_RANK),
    ("revenue_contribution", bi.revenue_contribution, M.REVENUE_CONTRIBUTION),
    ("status_rate_measures", bi.status_rate_measures, M.STATUS_RATE_MEASURES),
    ("discount_measures", bi.discount_measures, M.DISCOUNT_MEASURES),
    ("executive_summary", bi.executive_summary, M.EXECUTIVE_SUMMARY),
    ("customer_table", bi.customer_table, M.CUSTOMER_TABLE),
    ("category_matrix", bi.category_matrix, M.CATEGORY_MATRIX),
    ("discount_waterfall", bi.discount_waterfall, M.DISCOUNT_WATERFALL),
    ("time_drilldown", bi.time_drilldown, M.TIME_DRILLDOWN),
]


@pytest.mark.parametrize("dataset", ["mid_root", "odd_root"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, request, dataset, name, job, sql):
    root = request.getfixturevalue(dataset)
    compare(job(spark, root), duck(root), sql)
