"""Every job and report as a callable of ``(spark, tables_dir)``.

``tables_dir`` holds the landed tables (``sales_export``,
``merchant_responses``, ``postal_codes``, ``queue_polls``) as Parquet.  Jobs
that store a table write it to a new folder under the session's checkpoint
folder and return the stored table read back; reports return their result
directly.  Report parameters are the dashboard's defaults.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import aggregations, conform, filters, geo, invoices, merchants, products, waits
from tillsight.operators.benchmarks import benchmark_stores
from tillsight.operators.competitors import nearby_competitors
from tillsight.operators.demand import forecast_demand, weekly_units
from tillsight.operators.segments import customer_activity, segment_customers
from tillsight.operators.trends import customer_pareto, product_trend_direction
from tillsight.plans import dashboard as dashboard_plan
from tillsight.plans import exports, imports, reports
from tillsight.plans.upsert import upsert_invoice_batches, upserted_invoices
from tillsight.session import ensure_utc, job_folder, store_for_reuse
from tillsight.sources.tables import Tables

# Parameters of the report instances.
HOLIDAY_START, HOLIDAY_END = "2022-11-01", "2023-01-01"
DECEMBER_START, DECEMBER_END = "2022-12-01", "2023-01-01"
NOVEMBER_START, NOVEMBER_END = "2023-11-01", "2023-12-01"
BAG_ITEM = "PAPER CARRIER BAG SMALL"
EAST_COAST_BOX = (30.0, -100.0, 45.0, -70.0)
NORTH_EAST_VIEW = (35.0, -90.0, 45.0, -70.0)


class Workspace:
    """The derived tables of one tables folder, built lazily and shared by reports."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        ensure_utc(spark)
        self.spark = spark
        self.tables = Tables(spark, tables_dir)

    @cached_property
    def raw_lines(self) -> DataFrame:
        return self.tables.sales_export()

    @cached_property
    def lines(self) -> DataFrame:
        return conform.conform_sales(self.raw_lines)

    @cached_property
    def invoices(self) -> DataFrame:
        return invoices.rollup_export_lines(self.raw_lines)

    @cached_property
    def item_sets(self) -> DataFrame:
        """The invoices with each item and stock code once, for reports on which invoices hold what."""
        return invoices.rollup_export_lines(self.raw_lines, distinct=True)

    @cached_property
    def product_lines(self) -> DataFrame:
        return invoices.product_lines(self.lines)

    @cached_property
    def merchants(self) -> DataFrame:
        return merchants.parse_merchants(self.tables.merchant_responses())

    @cached_property
    def centroids(self) -> DataFrame:
        return geo.postal_centroids(self.tables.postal_codes())

    @cached_property
    def store_locations(self) -> DataFrame:
        return geo.store_locations(self.merchants, self.centroids)

    @cached_property
    def located(self) -> DataFrame:
        return geo.locate_invoices(self.invoices, self.store_locations).select(*imports.LOCATED_INVOICE_COLUMNS)

    @cached_property
    def samples(self) -> DataFrame:
        return waits.wait_samples(self.tables.queue_polls())


# Import jobs --------------------------------------------------------------


def run_import_sales_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = job_folder(spark, "invoices")
    imports.import_sales_invoices(
        spark, t.path("sales_export"), t.path("merchant_responses"), t.path("postal_codes"), out,
        mode="overwrite",
    )
    return spark.read.parquet(out).select(*imports.LOCATED_INVOICE_COLUMNS)


def run_import_product_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = job_folder(spark, "product_lines")
    imports.import_product_lines(spark, t.path("sales_export"), out, mode="overwrite")
    return spark.read.parquet(out).drop(imports.MONTH_COLUMN)


def run_refresh_merchant_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = job_folder(spark, "merchants")
    imports.refresh_merchant_dimension(spark, t.path("merchant_responses"), out)
    return spark.read.parquet(out)


def run_build_merchant_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = job_folder(spark, "merchant_history")
    imports.build_merchant_history(spark, t.path("merchant_responses"), out)
    return spark.read.parquet(out)


def run_load_postal_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = job_folder(spark, "postal_centroids")
    imports.load_postal_centroids(spark, t.path("postal_codes"), out)
    return spark.read.parquet(out)


def run_validate_sales_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = job_folder(spark, "quarantine")
    imports.quarantine_sales_export(spark, t.path("sales_export"), out, mode="overwrite")
    return spark.read.parquet(out)


def run_upsert_invoice_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = job_folder(spark, "upserted_invoices")
    upsert_invoice_batches(
        spark, t.path("sales_export"), t.path("merchant_responses"), t.path("postal_codes"), out,
    )
    return upserted_invoices(spark, out)


# Exports ------------------------------------------------------------------


def _export(spark: SparkSession, df: DataFrame, kind: str) -> DataFrame:
    out = job_folder(spark, f"{kind}_documents")
    exports.export_documents(df, kind, out)
    return exports.read_documents(spark, kind, out)


def run_export_invoice_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _export(spark, Workspace(spark, tables_dir).located, "invoices")


def run_export_product_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _export(spark, Workspace(spark, tables_dir).product_lines, "product_lines")


def run_export_wait_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _export(spark, Workspace(spark, tables_dir).samples, "wait_samples")


# Typing and roll-up -------------------------------------------------------


def run_conform_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Workspace(spark, tables_dir).lines


def run_parse_invoice_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform.parse_invoice_dates(Workspace(spark, tables_dir).raw_lines)


def run_shift_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = conform.parse_invoice_dates(Workspace(spark, tables_dir).raw_lines)
    shifted = conform.shift_dates(lines, "invoice_ts", days=2435, sentinels=True)
    return shifted.select("line_no", "invoice_ts", "shifted_ts")


def run_rollup_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Workspace(spark, tables_dir).invoices


def run_invoice_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invoices.invoice_baskets(Workspace(spark, tables_dir).raw_lines)


def run_invoice_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invoices.invoice_headers(Workspace(spark, tables_dir).lines)


def run_invoice_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invoices.invoice_totals(Workspace(spark, tables_dir).lines)


# Merchants and geography --------------------------------------------------


def run_merchant_lookup_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return merchants.merchant_lookup_requests(t.sales_export(), t.merchant_responses())


def run_merchant_attribute_maps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merchants.merchant_attribute_maps(Workspace(spark, tables_dir).merchants)


def run_postal_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merchants.postal_prefixes(Workspace(spark, tables_dir).merchants)


def run_enrich_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = Workspace(spark, tables_dir)
    enriched = geo.enrich_merchants(ws.invoices.select("invoice_no", "store_id"), ws.merchants)
    return enriched.select("invoice_no", "store_id", "merchant")


def run_geocode_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Workspace(spark, tables_dir).located.select("invoice_no", "postal_prefix", "lat", "lon")


def run_geocode_miss_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.geocode_miss_reasons(Workspace(spark, tables_dir).located)


def run_format_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.format_locations(Workspace(spark, tables_dir).located)


def run_filter_bounding_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    located = Workspace(spark, tables_dir).located
    return geo.filter_bounding_box(located, *EAST_COAST_BOX).select(
        "invoice_no", "postal_prefix", "lat", "lon"
    )


def run_geohash_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.geohash_grid(Workspace(spark, tables_dir).located, precision=5)


def run_merchant_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.merchant_locations(Workspace(spark, tables_dir).located, precision=3)


def run_merchant_locations_in_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.merchant_locations(
        Workspace(spark, tables_dir).located, precision=3, box=NORTH_EAST_VIEW
    )


# Waits ----------------------------------------------------------------------


def run_explode_queue_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return waits.explode_queue_entries(Tables(spark, tables_dir).queue_polls())


def run_wait_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Workspace(spark, tables_dir).samples


def run_band_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return waits.band_values(Workspace(spark, tables_dir).samples)


def run_average_wait(spark: SparkSession, tables_dir: str) -> DataFrame:
    return waits.average_wait(Workspace(spark, tables_dir).samples)


# Filters and general aggregations -------------------------------------------


def run_filter_time_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    inv = Workspace(spark, tables_dir).invoices
    return filters.filter_time_range(inv, "invoice_ts", HOLIDAY_START, HOLIDAY_END)


def run_filter_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.filter_term(Workspace(spark, tables_dir).invoices, "items", [BAG_ITEM])


def run_filter_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = Workspace(spark, tables_dir).product_lines
    return filters.filter_keywords(lines, "item").select("line_no", "item")


def run_global_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregations.global_metric(Workspace(spark, tables_dir).invoices)


def run_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_countries(Workspace(spark, tables_dir).invoices)


def run_top_array_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_stock_codes(Workspace(spark, tables_dir).item_sets)


def run_date_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekly_invoices(Workspace(spark, tables_dir).invoices)


def run_top_terms_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_top_stock_codes(Workspace(spark, tables_dir).product_lines)


def run_significant_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.country_stock_codes(Workspace(spark, tables_dir).item_sets, "France")


def run_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.largest_invoices(Workspace(spark, tables_dir).invoices, 25)


# Dashboard panels -----------------------------------------------------------


def run_customer_order_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_order_counts(Workspace(spark, tables_dir).invoices)


def run_customer_spending(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_spending(Workspace(spark, tables_dir).invoices)


def run_spending_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.spending_over_time(Workspace(spark, tables_dir).invoices)


def run_revenue_goal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.revenue_goal(Workspace(spark, tables_dir).invoices, 200000)


def run_popular_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.popular_products(Workspace(spark, tables_dir).item_sets)


def run_abnormal_product_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.abnormal_product_trends(
        Workspace(spark, tables_dir).item_sets, NOVEMBER_START, NOVEMBER_END
    )


def run_popular_items_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.popular_items_weekly(Workspace(spark, tables_dir).product_lines)


def run_popular_descriptions_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.popular_descriptions_weekly(Workspace(spark, tables_dir).lines)


def run_top_selling_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_selling_products(Workspace(spark, tables_dir).item_sets)


def run_total_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.total_revenue(Workspace(spark, tables_dir).invoices)


def run_product_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.product_total(Workspace(spark, tables_dir).product_lines)


def run_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = Workspace(spark, tables_dir)
    # The invoice roll-up feeds eight panels: store it once.  Product lines
    # are a projection of the scan, cheaper to recompute than to store.
    # No panel asks for stock codes or countries, so they are not gathered.
    # Stores are looked up from the stored invoices, for the one panel that
    # needs them, so that the item lists do not go through the join.
    stored = store_for_reuse(ws.item_sets.drop("stock_codes", "country"), "dashboard_invoices")
    located = geo.locate_invoices(stored, ws.store_locations)
    return dashboard_plan.dashboard(stored, ws.product_lines, located, ws.samples)


# Further reports --------------------------------------------------------------


def run_customer_pareto(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_pareto(Workspace(spark, tables_dir).invoices, 20)


def run_product_trend_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_trend_direction(Workspace(spark, tables_dir).product_lines)


def run_forecast_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.forecast_revenue(Workspace(spark, tables_dir).invoices, 30)


def run_forecast_revenue_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.forecast_revenue_by_country(Workspace(spark, tables_dir).invoices, 30)


def run_customer_spending_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_spending_by_product(Workspace(spark, tables_dir).item_sets, BAG_ITEM)


def run_revenue_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = Workspace(spark, tables_dir)
    return reports.revenue_in_range(ws.invoices, ws.product_lines, NOVEMBER_START, NOVEMBER_END)


def run_item_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.item_revenue(Workspace(spark, tables_dir).product_lines)


def run_popular_products_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.popular_products_in_range(
        Workspace(spark, tables_dir).item_sets, DECEMBER_START, DECEMBER_END
    )


def run_repeat_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.repeat_customers_by_month(Workspace(spark, tables_dir).invoices)


def run_store_revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.store_revenue_by_month(Workspace(spark, tables_dir).located)


def run_return_rate_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.return_rate_by_product(Workspace(spark, tables_dir).product_lines)


def run_wait_by_hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.wait_by_hour_of_day(Workspace(spark, tables_dir).samples)


def run_benchmark_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return benchmark_stores(Workspace(spark, tables_dir).located)


def run_nearby_competitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = Workspace(spark, tables_dir)
    return nearby_competitors(ws.store_locations)


def run_clean_sales_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_folder(spark, "clean_sales")
    imports.clean_sales_export(spark, Tables(spark, tables_dir).path("sales_export"), out)
    return spark.read.parquet(out)


def run_build_product_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_folder(spark, "products")
    imports.build_product_catalogue(spark, Tables(spark, tables_dir).path("sales_export"), out)
    return spark.read.parquet(out)


def run_match_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.match_returns(Workspace(spark, tables_dir).lines)


def run_related_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.related_products(Workspace(spark, tables_dir).item_sets)


def run_customer_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_retention_cohorts(Workspace(spark, tables_dir).invoices)


def run_long_wait_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return waits.long_wait_episodes(Workspace(spark, tables_dir).samples)


def run_merchant_answer_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return merchants.merchant_answer_freshness(t.sales_export(), t.merchant_responses())


def run_forecast_product_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast_demand(weekly_units(Workspace(spark, tables_dir).lines))


def run_segment_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_customers(customer_activity(Workspace(spark, tables_dir).invoices))


__all__ = [name for name in dir() if name.startswith("run_")] + ["Workspace"]
