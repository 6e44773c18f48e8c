"""Every query with reference SQL returns the same rows and columns as DuckDB."""

from __future__ import annotations

import pytest

from tests.conftest import data_root, duck_connection
from tests.results import assert_same_rows, rows_of_duck, rows_of_spark
from tillsight.operators import benchmarks, cleaning, competitors, conform, geo, invoices, merchants, products, trends, waits
from tillsight.plans import exports, imports, reports, runs

CASES = {
    "import_sales_invoices": (runs.run_import_sales_invoices, imports.IMPORT_SALES_INVOICES_SQL),
    "import_product_lines": (runs.run_import_product_lines, imports.IMPORT_PRODUCT_LINES_SQL),
    "refresh_merchant_dimension": (runs.run_refresh_merchant_dimension, merchants.MERCHANTS_SQL),
    "build_merchant_history": (runs.run_build_merchant_history, merchants.MERCHANT_HISTORY_SQL),
    "load_postal_centroids": (runs.run_load_postal_centroids, geo.POSTAL_CENTROIDS_SQL),
    "validate_sales_export": (runs.run_validate_sales_export, conform.VALIDATE_SALES_EXPORT_SQL),
    "export_invoice_documents": (runs.run_export_invoice_documents, exports.INVOICE_DOCUMENTS_SQL),
    "export_product_documents": (runs.run_export_product_documents, exports.PRODUCT_DOCUMENTS_SQL),
    "export_wait_documents": (runs.run_export_wait_documents, waits.WAIT_DOCUMENTS_SQL),
    "enrich_merchants": (runs.run_enrich_merchants, geo.ENRICH_MERCHANTS_SQL),
    "geocode_invoices": (runs.run_geocode_invoices, geo.GEOCODE_INVOICES_SQL),
    "geocode_miss_reasons": (runs.run_geocode_miss_reasons, geo.GEOCODE_MISS_REASONS_SQL),
    "merchant_attribute_maps": (runs.run_merchant_attribute_maps, merchants.MERCHANT_ATTRIBUTE_MAPS_SQL),
    "postal_prefixes": (runs.run_postal_prefixes, merchants.POSTAL_PREFIXES_SQL),
    "format_locations": (runs.run_format_locations, geo.FORMAT_LOCATIONS_SQL),
    "wait_samples": (runs.run_wait_samples, waits.WAIT_SAMPLES_SQL),
    "explode_queue_entries": (runs.run_explode_queue_entries, waits.QUEUE_ENTRIES_SQL),
    "filter_time_range": (runs.run_filter_time_range, reports.FILTER_TIME_RANGE_SQL),
    "filter_term": (runs.run_filter_term, reports.FILTER_TERM_SQL),
    "filter_bounding_box": (runs.run_filter_bounding_box, geo.FILTER_BOUNDING_BOX_SQL),
    "filter_keywords": (runs.run_filter_keywords, reports.FILTER_KEYWORDS_SQL),
    "global_metric": (runs.run_global_metric, reports.GLOBAL_METRIC_SQL),
    "top_terms": (runs.run_top_terms, reports.TOP_TERMS_SQL),
    "top_array_terms": (runs.run_top_array_terms, reports.TOP_ARRAY_TERMS_SQL),
    "date_histogram": (runs.run_date_histogram, reports.DATE_HISTOGRAM_SQL),
    "top_terms_over_time": (runs.run_top_terms_over_time, reports.TOP_TERMS_OVER_TIME_SQL),
    "significant_terms": (runs.run_significant_terms, reports.SIGNIFICANT_TERMS_SQL),
    "top_k": (runs.run_top_k, reports.TOP_K_SQL),
    "band_values": (runs.run_band_values, waits.BAND_VALUES_SQL),
    "conform_sales": (runs.run_conform_sales, conform.CONFORM_SALES_SQL),
    "parse_invoice_dates": (runs.run_parse_invoice_dates, conform.PARSE_INVOICE_DATES_SQL),
    "shift_dates": (runs.run_shift_dates, conform.SHIFT_DATES_SQL),
    "rollup_invoices": (runs.run_rollup_invoices, invoices.ROLLUP_INVOICES_SQL),
    "invoice_baskets": (runs.run_invoice_baskets, invoices.INVOICE_BASKETS_SQL),
    "invoice_headers": (runs.run_invoice_headers, invoices.INVOICE_HEADERS_SQL),
    "invoice_totals": (runs.run_invoice_totals, invoices.INVOICE_TOTALS_SQL),
    "customer_order_counts": (runs.run_customer_order_counts, reports.CUSTOMER_ORDER_COUNTS_SQL),
    "customer_spending": (runs.run_customer_spending, reports.CUSTOMER_SPENDING_SQL),
    "spending_over_time": (runs.run_spending_over_time, reports.SPENDING_OVER_TIME_SQL),
    "revenue_goal": (runs.run_revenue_goal, reports.REVENUE_GOAL_SQL),
    "popular_products": (runs.run_popular_products, reports.POPULAR_PRODUCTS_SQL),
    "abnormal_product_trends": (runs.run_abnormal_product_trends, reports.ABNORMAL_PRODUCT_TRENDS_SQL),
    "popular_items_weekly": (runs.run_popular_items_weekly, reports.POPULAR_ITEMS_WEEKLY_SQL),
    "popular_descriptions_weekly": (
        runs.run_popular_descriptions_weekly, reports.POPULAR_DESCRIPTIONS_WEEKLY_SQL,
    ),
    "top_selling_products": (runs.run_top_selling_products, reports.TOP_SELLING_PRODUCTS_SQL),
    "total_revenue": (runs.run_total_revenue, reports.TOTAL_REVENUE_SQL),
    "product_total": (runs.run_product_total, reports.PRODUCT_TOTAL_SQL),
    "average_wait": (runs.run_average_wait, waits.AVERAGE_WAIT_SQL),
    "customer_pareto": (runs.run_customer_pareto, reports.CUSTOMER_PARETO_SQL),
    "product_trend_direction": (runs.run_product_trend_direction, trends.PRODUCT_TREND_DIRECTION_SQL),
    "forecast_revenue": (runs.run_forecast_revenue, reports.FORECAST_REVENUE_SQL),
    "forecast_revenue_by_country": (
        runs.run_forecast_revenue_by_country, reports.FORECAST_REVENUE_BY_COUNTRY_SQL,
    ),
    "customer_spending_by_product": (
        runs.run_customer_spending_by_product, reports.CUSTOMER_SPENDING_BY_PRODUCT_SQL,
    ),
    "revenue_in_range": (runs.run_revenue_in_range, reports.REVENUE_IN_RANGE_SQL),
    "item_revenue": (runs.run_item_revenue, reports.ITEM_REVENUE_SQL),
    "popular_products_in_range": (
        runs.run_popular_products_in_range, reports.POPULAR_PRODUCTS_IN_RANGE_SQL,
    ),
    "upsert_invoice_batches": (runs.run_upsert_invoice_batches, imports.IMPORT_SALES_INVOICES_SQL),
    "store_revenue_by_month": (runs.run_store_revenue_by_month, reports.STORE_REVENUE_BY_MONTH_SQL),
    "repeat_customers_by_month": (runs.run_repeat_customers_by_month, reports.REPEAT_CUSTOMERS_BY_MONTH_SQL),
    "return_rate_by_product": (runs.run_return_rate_by_product, reports.RETURN_RATE_BY_PRODUCT_SQL),
    "wait_by_hour_of_day": (runs.run_wait_by_hour_of_day, reports.WAIT_BY_HOUR_OF_DAY_SQL),
    "build_product_catalogue": (runs.run_build_product_catalogue, products.PRODUCT_CATALOGUE_SQL),
    "clean_sales_export": (runs.run_clean_sales_export, cleaning.CLEAN_SALES_SQL),
    "nearby_competitors": (runs.run_nearby_competitors, competitors.NEARBY_COMPETITORS_SQL),
    "benchmark_stores": (runs.run_benchmark_stores, benchmarks.BENCHMARK_STORES_SQL),
    "match_returns": (runs.run_match_returns, products.MATCH_RETURNS_SQL),
    "related_products": (runs.run_related_products, products.RELATED_PRODUCTS_SQL),
    "customer_retention_cohorts": (runs.run_customer_retention_cohorts, reports.CUSTOMER_RETENTION_COHORTS_SQL),
    "long_wait_episodes": (runs.run_long_wait_episodes, waits.LONG_WAIT_EPISODES_SQL),
    "merchant_answer_freshness": (runs.run_merchant_answer_freshness, merchants.MERCHANT_ANSWER_FRESHNESS_SQL),
}

# The small copy of the tables with nulls, repeated rows and repeated keys,
# next to the scaled ones when present.
DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, dataset):
    tables_dir = data_root() / dataset
    if not tables_dir.exists():
        pytest.skip(f"no {dataset} tables")
    run, sql = CASES[name]
    result = run(spark, str(tables_dir))
    expected = duck_connection(tables_dir).sql(sql)
    assert result.columns == expected.columns, f"{name}: columns {result.columns} vs {expected.columns}"
    assert_same_rows(rows_of_spark(result), rows_of_duck(expected), f"{name} on {dataset}")
