"""Every query with reference SQL returns the same rows as that SQL on DuckDB."""

from __future__ import annotations

import pytest
from duck import as_bag, run_sql

from tillroll.plans import (
    annual,
    averages,
    catalog_review,
    dashboard,
    growth,
    history,
    insights,
    loads,
    prices,
    quality,
    ranking,
    shares,
    streams,
    suggestions,
    totals,
)

BATCH_CASES = [
    (shares.share_by_category, shares.SHARE_BY_CATEGORY_SQL),
    (shares.share_by_state, shares.SHARE_BY_STATE_SQL),
    (shares.share_by_state_no_total, shares.SHARE_BY_STATE_NO_TOTAL_SQL),
    (shares.share_by_month, shares.SHARE_BY_MONTH_SQL),
    (shares.share_by_month_for_year, shares.SHARE_BY_MONTH_FOR_YEAR_SQL),
    (shares.transaction_share_by_category, shares.TRANSACTION_SHARE_BY_CATEGORY_SQL),
    (shares.segment_percentage_split, shares.SEGMENT_PERCENTAGE_SPLIT_SQL),
    (shares.share_by_city, shares.SHARE_BY_CITY_SQL),
    (shares.product_penetration, shares.PRODUCT_PENETRATION_SQL),
    (shares.category_mix_by_state, shares.CATEGORY_MIX_BY_STATE_SQL),
    (shares.category_revenue_by_state, shares.CATEGORY_REVENUE_BY_STATE_SQL),
    (shares.sales_grand_totals, shares.SALES_GRAND_TOTALS_SQL),
    (shares.monthly_share_within_year, shares.MONTHLY_SHARE_WITHIN_YEAR_SQL),
    (averages.avg_revenue_by_category, averages.AVG_REVENUE_BY_CATEGORY_SQL),
    (averages.avg_revenue_by_state, averages.AVG_REVENUE_BY_STATE_SQL),
    (averages.avg_revenue_by_state_category, averages.AVG_REVENUE_BY_STATE_CATEGORY_SQL),
    (averages.segment_avg_revenue, averages.SEGMENT_AVG_REVENUE_SQL),
    (averages.order_value_summary, averages.ORDER_VALUE_SUMMARY_SQL),
    (growth.growth_view, growth.GROWTH_VIEW_SQL),
    (growth.revenue_growth_lead, growth.REVENUE_GROWTH_LEAD_SQL),
    (growth.revenue_growth_pivot, growth.REVENUE_GROWTH_PIVOT_SQL),
    (growth.order_growth_case, growth.ORDER_GROWTH_CASE_SQL),
    (growth.order_growth_correlated, growth.ORDER_GROWTH_CORRELATED_SQL),
    (growth.segment_order_growth, growth.SEGMENT_ORDER_GROWTH_SQL),
    (growth.segment_revenue_growth, growth.SEGMENT_REVENUE_GROWTH_SQL),
    (growth.product_revenue_growth, growth.PRODUCT_REVENUE_GROWTH_SQL),
    (growth.yearly_growth_series, growth.YEARLY_GROWTH_SERIES_SQL),
    (growth.revenue_by_year_month, growth.REVENUE_BY_YEAR_MONTH_SQL),
    (growth.revenue_by_state_year_pivot, growth.REVENUE_BY_STATE_YEAR_PIVOT_SQL),
    (ranking.top_product_per_category, ranking.TOP_PRODUCT_PER_CATEGORY_SQL),
    (ranking.top_products_per_category, ranking.TOP_PRODUCTS_PER_CATEGORY_SQL),
    (ranking.top_products_per_state, ranking.TOP_PRODUCTS_PER_STATE_SQL),
    (ranking.top_products_per_city, ranking.TOP_PRODUCTS_PER_CITY_SQL),
    (ranking.top_product_list_by_state, ranking.TOP_PRODUCT_LIST_BY_STATE_SQL),
    (ranking.top_products_with_subtotals, ranking.TOP_PRODUCTS_WITH_SUBTOTALS_SQL),
    (ranking.revenue_rollup_state_city, ranking.REVENUE_ROLLUP_STATE_CITY_SQL),
    (ranking.property_rank_in_state, ranking.PROPERTY_RANK_IN_STATE_SQL),
    (quality.validate_order_lines, quality.VALIDATE_ORDER_LINES_SQL),
    (quality.dedupe_order_lines, quality.DEDUPE_ORDER_LINES_SQL),
    (quality.duplicate_line_report, quality.DUPLICATE_LINE_REPORT_SQL),
    (quality.orphan_lines_report, quality.ORPHAN_LINES_REPORT_SQL),
    (quality.dimension_key_check, quality.DIMENSION_KEY_CHECK_SQL),
    (quality.category_text_variants, quality.CATEGORY_TEXT_VARIANTS_SQL),
    (quality.quantity_outlier_lines, quality.QUANTITY_OUTLIER_LINES_SQL),
    (quality.late_arrival_report, quality.LATE_ARRIVAL_REPORT_SQL),
    (quality.lines_per_order_histogram, quality.LINES_PER_ORDER_HISTOGRAM_SQL),
    (loads.load_products_csv, loads.LOAD_PRODUCTS_CSV_SQL),
    (loads.load_properties_csv, loads.LOAD_PROPERTIES_CSV_SQL),
    (loads.merge_product_catalog, loads.MERGE_PRODUCT_CATALOG_SQL),
    (loads.merge_property_catalog, loads.MERGE_PROPERTY_CATALOG_SQL),
    (loads.build_sales_table, loads.BUILD_SALES_TABLE_SQL),
    (loads.write_sales_by_year, loads.WRITE_SALES_BY_YEAR_SQL),
    (loads.append_new_sales_lines, loads.APPEND_NEW_SALES_LINES_SQL),
    (history.catalog_history, history.CATALOG_HISTORY_SQL),
    (catalog_review.catalog_change_preview, catalog_review.CATALOG_CHANGE_PREVIEW_SQL),
    (suggestions.order_sequences, suggestions.ORDER_SEQUENCES_SQL),
    (totals.incremental_sales_totals, totals.INCREMENTAL_SALES_TOTALS_SQL),
    (prices.revenue_at_listed_price, prices.REVENUE_AT_LISTED_PRICE_SQL),
    (prices.revenue_growth_drivers, prices.REVENUE_GROWTH_DRIVERS_SQL),
    (annual.annual_sales_report, annual.ANNUAL_SALES_REPORT_SQL),
    (dashboard.dashboard_sales_cube, dashboard.DASHBOARD_SALES_CUBE_SQL),
    (insights.seasonal_index_by_category, insights.SEASONAL_INDEX_BY_CATEGORY_SQL),
    (insights.forecast_category_revenue, insights.FORECAST_CATEGORY_REVENUE_SQL),
    (insights.orders_per_property_day_gap, insights.ORDERS_PER_PROPERTY_DAY_GAP_SQL),
]

STREAM_CASES = [
    (streams.stream_build_sales, streams.STREAM_BUILD_SALES_SQL),
    (streams.stream_dedupe_order_lines, streams.STREAM_DEDUPE_ORDER_LINES_SQL),
    (streams.stream_quarantine_bad_lines, streams.STREAM_QUARANTINE_BAD_LINES_SQL),
    (streams.stream_share_by_category, streams.STREAM_SHARE_BY_CATEGORY_SQL),
    (streams.stream_top_products_per_category, streams.STREAM_TOP_PRODUCTS_PER_CATEGORY_SQL),
    (streams.stream_daily_revenue_by_property, streams.STREAM_DAILY_REVENUE_BY_PROPERTY_SQL),
    (streams.stream_load_day_category_revenue, streams.STREAM_LOAD_DAY_CATEGORY_REVENUE_SQL),
    (streams.stream_late_line_monitor, streams.STREAM_LATE_LINE_MONITOR_SQL),
    (streams.stream_silent_properties, streams.STREAM_SILENT_PROPERTIES_SQL),
]


def _check(spark, base_dir, fn, sql):
    df = fn(spark, base_dir)
    rows = df.collect()
    columns, expected = run_sql(base_dir, sql)
    assert df.columns == columns
    assert as_bag(rows) == as_bag(expected)


@pytest.mark.parametrize("fn,sql", BATCH_CASES, ids=[f.__name__ for f, _ in BATCH_CASES])
def test_matches_sql_on_small_tables(spark, small_dir, fn, sql):
    _check(spark, small_dir, fn, sql)


@pytest.mark.parametrize("fn,sql", BATCH_CASES, ids=[f.__name__ for f, _ in BATCH_CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, fn, sql):
    _check(spark, odd_dir, fn, sql)


@pytest.mark.parametrize("fn,sql", STREAM_CASES, ids=[f.__name__ for f, _ in STREAM_CASES])
def test_stream_reaches_batch_result(spark, small_dir, fn, sql):
    _check(spark, small_dir, fn, sql)
