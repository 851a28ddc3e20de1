"""Each query against its reference SQL, run by DuckDB over the same tables."""

import pytest

from orderlens import jobs
from orderlens.operators import (
    baskets,
    distributions,
    history,
    persons,
    places,
    quality,
    reports,
    rfm,
    rhythm,
    segments,
    sellers,
)
from tests.conftest import duck_for, normalise

CASES = {
    "product_affinity": (jobs.product_affinity, baskets.PRODUCT_AFFINITY_SQL),
    "product_suggestions": (jobs.product_suggestions, baskets.PRODUCT_SUGGESTIONS_SQL),
    "seller_scorecard": (jobs.seller_scorecard, sellers.SELLER_SCORECARD_SQL),
    "customer_master": (jobs.customer_master, persons.CUSTOMER_MASTER_SQL),
    "risk_rule_backtest": (jobs.risk_rule_backtest, history.RISK_RULE_BACKTEST_SQL),
    "late_delivery_effect": (jobs.late_delivery_effect, history.LATE_DELIVERY_EFFECT_SQL),
    "repeat_purchase_survival": (jobs.repeat_purchase_survival, rhythm.REPEAT_PURCHASE_SURVIVAL_SQL),
    "order_history_features": (jobs.order_history_features, rhythm.ORDER_HISTORY_FEATURES_SQL),
    "city_spelling_groups": (jobs.city_spelling_groups, places.CITY_SPELLING_GROUPS_SQL),
    "customer_features": (jobs.customer_features_view, rfm.CUSTOMER_FEATURES_SQL),
    "rfm_base": (jobs.rfm_base, rfm.RFM_BASE_SQL),
    "rfm": (jobs.rfm_table, rfm.RFM_SQL),
    "latest_purchase": (jobs.latest_purchase, rfm.LATEST_PURCHASE_SQL),
    "value_segments": (jobs.value_segments, segments.VALUE_SEGMENTS_SQL),
    "value_segment_counts": (jobs.value_segment_counts, segments.VALUE_SEGMENT_COUNTS_SQL),
    "value_risk_crosstab": (jobs.value_risk_crosstab, segments.VALUE_RISK_CROSSTAB_SQL),
    "risk_segment_counts": (jobs.risk_segment_counts, segments.RISK_SEGMENT_COUNTS_SQL),
    "risk_segment_share": (jobs.risk_segment_share, segments.RISK_SEGMENT_SHARE_SQL),
    "revenue_by_risk": (jobs.revenue_by_risk, segments.REVENUE_BY_RISK_SQL),
    "risk_segment_profile": (jobs.risk_segment_profile, segments.RISK_SEGMENT_PROFILE_SQL),
    "loyal_customers": (jobs.loyal_customers, segments.LOYAL_CUSTOMERS_SQL),
    "top_customers": (jobs.top_customers, segments.TOP_CUSTOMERS_SQL),
    "features_preview": (jobs.features_preview, segments.FEATURES_PREVIEW_SQL),
    "features_shape": (jobs.features_shape, segments.FEATURES_SHAPE_SQL),
    "risk_segments_by_state": (jobs.risk_segments_by_state, segments.RISK_SEGMENTS_BY_STATE_SQL),
    "total_customers": (jobs.total_customers, reports.TOTAL_CUSTOMERS_SQL),
    "customer_records_by_state": (jobs.customer_records_by_state, reports.CUSTOMER_RECORDS_BY_STATE_SQL),
    "unique_customers_by_state": (jobs.unique_customers_by_state, reports.UNIQUE_CUSTOMERS_BY_STATE_SQL),
    "orders_by_status": (jobs.orders_by_status, reports.ORDERS_BY_STATUS_SQL),
    "customer_orders": (jobs.customer_orders, reports.CUSTOMER_ORDERS_SQL),
    "orders_by_state": (jobs.orders_by_state, reports.ORDERS_BY_STATE_SQL),
    "customers_vs_orders": (jobs.customers_vs_orders, reports.CUSTOMERS_VS_ORDERS_SQL),
    "orders_per_customer": (jobs.orders_per_customer, reports.ORDERS_PER_CUSTOMER_SQL),
    "total_revenue": (jobs.total_revenue, reports.TOTAL_REVENUE_SQL),
    "order_line_prices": (jobs.order_line_prices, reports.ORDER_LINE_PRICES_SQL),
    "revenue_by_state": (jobs.revenue_by_state, reports.REVENUE_BY_STATE_SQL),
    "spend_per_customer": (jobs.spend_per_customer, reports.SPEND_PER_CUSTOMER_SQL),
    "customers_without_orders": (jobs.customers_without_orders, reports.CUSTOMERS_WITHOUT_ORDERS_SQL),
    "customer_key_coverage": (jobs.customer_key_coverage, reports.CUSTOMER_KEY_COVERAGE_SQL),
    "orders_without_customer": (jobs.orders_without_customer, reports.ORDERS_WITHOUT_CUSTOMER_SQL),
    "orphan_order_lines": (jobs.orphan_order_lines, reports.ORPHAN_ORDER_LINES_SQL),
    "revenue_by_status": (jobs.revenue_by_status, reports.REVENUE_BY_STATUS_SQL),
    "monthly_revenue": (jobs.monthly_revenue, reports.MONTHLY_REVENUE_SQL),
    "cohort_retention": (jobs.cohort_retention, reports.COHORT_RETENTION_SQL),
    "table_quality_report": (jobs.table_quality_report, quality.TABLE_QUALITY_REPORT_SQL),
    "recency_histogram": (jobs.recency_histogram, distributions.RECENCY_HISTOGRAM_SQL),
    "frequency_box_stats": (jobs.frequency_box_stats, distributions.FREQUENCY_BOX_STATS_SQL),
    "frequency_monetary_density": (jobs.frequency_monetary_density, distributions.FREQUENCY_MONETARY_DENSITY_SQL),
    "recency_frequency_density": (jobs.recency_frequency_density, distributions.RECENCY_FREQUENCY_DENSITY_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, name, scale):
    folder = f"{data_dir}/{scale}" if scale != "odd" else f"{data_dir}/odd"
    job, sql = CASES[name]
    got = job(spark, folder).collect()
    expected = duck_for(folder).execute(sql).fetchall()
    assert normalise(got) == normalise(expected)


def test_ranked_revenue_is_ascending(spark, data_dir):
    rows = jobs.revenue_by_risk_ranked(spark, f"{data_dir}/sf0.01").collect()
    keys = [(r["revenue"], r["risk_segment"]) for r in rows]
    assert keys == sorted(keys)


def test_top_customers_order(spark, data_dir):
    rows = jobs.top_customers(spark, f"{data_dir}/sf0.01").collect()
    assert len(rows) == 10
    spend = [r["monetary"] for r in rows]
    assert spend == sorted(spend, reverse=True)
