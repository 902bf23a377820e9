"""Job entry points over a warehouse folder.

Each function takes a SparkSession and a warehouse folder (see
:func:`tillroll.sources.warehouse.read_stored`; upload audits read its
``upload_lines.parquet``) and returns the result DataFrame. They are the
scheduled form of the analyses: reports run as of :data:`REPORT_DAY` and the
dashboard for :data:`DASHBOARD_YEAR` unless told otherwise.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import baskets, buyers, customers, dashboard, drivers, forecast, margins, performance, quality, reports, segments, spellings, trends
from tillroll.plans import warehouse
from tillroll.sources.warehouse import read_warehouse

# Reporting day of the scheduled customer and product reports.
REPORT_DAY = _dt.date(2025, 6, 30)
# Chosen year (CY) of the scheduled dashboard; PY is the year before.
DASHBOARD_YEAR = 2024


def _upload_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/upload_lines.parquet")


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return trends.monthly_sales(read_warehouse(spark, folder).sales)


def monthly_sales_approx_customers(spark: SparkSession, folder: str) -> DataFrame:
    return trends.monthly_sales_approx_customers(read_warehouse(spark, folder).sales)


def monthly_running_sales(spark: SparkSession, folder: str) -> DataFrame:
    return trends.monthly_running_sales(read_warehouse(spark, folder).sales)


def monthly_cumulative_sales(spark: SparkSession, folder: str) -> DataFrame:
    return trends.monthly_cumulative_sales(read_warehouse(spark, folder).sales)


def year_to_date_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return trends.year_to_date_monthly_sales(read_warehouse(spark, folder).sales)


def yearly_cumulative_sales(spark: SparkSession, folder: str) -> DataFrame:
    return trends.yearly_cumulative_sales(read_warehouse(spark, folder).sales)


def product_sales_vs_average(spark: SparkSession, folder: str) -> DataFrame:
    w = read_warehouse(spark, folder)
    return performance.product_sales_vs_average(w.sales, w.products)


def product_sales_yoy(spark: SparkSession, folder: str) -> DataFrame:
    w = read_warehouse(spark, folder)
    return performance.product_sales_yoy(w.sales, w.products)


def category_contribution(spark: SparkSession, folder: str) -> DataFrame:
    w = read_warehouse(spark, folder)
    return performance.category_contribution(w.sales, w.products)


def product_cost_bands(spark: SparkSession, folder: str) -> DataFrame:
    return segments.product_cost_bands(read_warehouse(spark, folder).products)


def product_cost_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return segments.product_cost_ranges(read_warehouse(spark, folder).products)


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    w = read_warehouse(spark, folder)
    return segments.customer_segments(w.sales, w.customers)


def customer_segment_counts(spark: SparkSession, folder: str) -> DataFrame:
    w = read_warehouse(spark, folder)
    return segments.customer_segment_counts(w.sales, w.customers)


def report_customers(spark: SparkSession, folder: str, as_of: _dt.date | str = REPORT_DAY) -> DataFrame:
    w = read_warehouse(spark, folder)
    return reports.report_customers(w.sales, w.customers, as_of)


def report_products(spark: SparkSession, folder: str, as_of: _dt.date | str = REPORT_DAY) -> DataFrame:
    w = read_warehouse(spark, folder)
    return reports.report_products(w.sales, w.products, as_of)


def customer_report_summary(spark: SparkSession, folder: str, as_of: _dt.date | str = REPORT_DAY) -> DataFrame:
    w = read_warehouse(spark, folder)
    return reports.customer_report_summary(w.sales, w.customers, as_of)


def product_report_summary(spark: SparkSession, folder: str, as_of: _dt.date | str = REPORT_DAY) -> DataFrame:
    w = read_warehouse(spark, folder)
    return reports.product_report_summary(w.sales, w.products, as_of)


def report_products_approx_counts(spark: SparkSession, folder: str) -> DataFrame:
    w = read_warehouse(spark, folder)
    return reports.report_products_approx_counts(w.sales, w.products)


def kpi_overview(spark: SparkSession, folder: str, year: int = DASHBOARD_YEAR) -> DataFrame:
    return dashboard.kpi_overview(read_warehouse(spark, folder).sales, year)


def kpi_overview_latest_year(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.kpi_overview_latest_year(read_warehouse(spark, folder).sales)


def kpi_overview_all_years(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.kpi_overview_all_years(read_warehouse(spark, folder).sales)


def kpi_extreme_months(spark: SparkSession, folder: str, year: int = DASHBOARD_YEAR) -> DataFrame:
    return dashboard.kpi_extreme_months(read_warehouse(spark, folder).sales, year)


def monthly_trend(spark: SparkSession, folder: str, year: int = DASHBOARD_YEAR) -> DataFrame:
    return dashboard.monthly_trend(read_warehouse(spark, folder).sales, year)


def subcategory_comparison(spark: SparkSession, folder: str, year: int = DASHBOARD_YEAR) -> DataFrame:
    w = read_warehouse(spark, folder)
    return dashboard.subcategory_comparison(w.sales, w.products, year)


def weekly_performance(spark: SparkSession, folder: str, year: int = DASHBOARD_YEAR) -> DataFrame:
    return dashboard.weekly_performance(read_warehouse(spark, folder).sales, year)


def sales_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    w = read_warehouse(spark, folder)
    return quality.sales_quality_profile(w.sales, w.customers, w.products)


def orphan_sales(spark: SparkSession, folder: str) -> DataFrame:
    w = read_warehouse(spark, folder)
    return quality.orphan_sales(w.sales, w.customers, w.products)


def duplicate_dimension_keys(spark: SparkSession, folder: str) -> DataFrame:
    w = read_warehouse(spark, folder)
    return quality.duplicate_dimension_keys(w.customers, w.products)


def sales_reconciliation(spark: SparkSession, folder: str, as_of: _dt.date | str = REPORT_DAY) -> DataFrame:
    w = read_warehouse(spark, folder)
    return quality.sales_reconciliation(w.sales, w.customers, w.products, as_of)


def upload_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return quality.upload_rejects(_upload_lines(spark, folder))


def upload_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.upload_file_summary(_upload_lines(spark, folder))


def report_views(spark: SparkSession, folder: str) -> DataFrame:
    """Publish ``report_customers`` and ``report_products`` as views over the
    folder's tables and read row counts and sales totals back through them."""
    return warehouse.report_views(spark, read_warehouse(spark, folder))


def report_customers_scaled(spark: SparkSession, folder: str, months: int = 36, spend: int = 10_000) -> DataFrame:
    """The customer report with segment thresholds that separate customers of a larger warehouse."""
    w = read_warehouse(spark, folder)
    return reports.report_customers(w.sales, w.customers, REPORT_DAY, months=months, spend=spend)


def report_products_scaled(spark: SparkSession, folder: str, high: int = 200_000, mid: int = 50_000) -> DataFrame:
    """The product report with segment thresholds that separate products of a larger warehouse."""
    w = read_warehouse(spark, folder)
    return reports.report_products(w.sales, w.products, REPORT_DAY, high=high, mid=mid)


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_retention(read_warehouse(spark, folder).sales)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.products_bought_together(read_warehouse(spark, folder).sales)


def sales_change_drivers(spark: SparkSession, folder: str, year: int = DASHBOARD_YEAR) -> DataFrame:
    w = read_warehouse(spark, folder)
    return drivers.sales_change_drivers(w.sales, w.products, year)


def subcategory_sales_forecast(spark: SparkSession, folder: str, year: int = DASHBOARD_YEAR) -> DataFrame:
    w = read_warehouse(spark, folder)
    return forecast.subcategory_sales_forecast(w.sales, w.products, year)


def upload_rejects_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    return quality.upload_rejects_by_reason(_upload_lines(spark, folder))


def gross_margins(spark: SparkSession, folder: str) -> DataFrame:
    w = read_warehouse(spark, folder)
    return margins.gross_margins(w.sales, w.products)


def product_name_spellings(spark: SparkSession, folder: str) -> DataFrame:
    w = read_warehouse(spark, folder)
    return spellings.product_name_spellings(w.sales, w.products)


def customer_segment_moves(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_segment_moves(read_warehouse(spark, folder).sales)


def next_year_buyers(spark: SparkSession, folder: str, year: int = DASHBOARD_YEAR) -> DataFrame:
    return buyers.next_year_buyers(read_warehouse(spark, folder).sales, year)
