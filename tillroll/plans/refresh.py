"""Jobs that compute many analyses at once and store each result as a table.

Each result is written as a new committed version of its table, so a failed
or stopped run leaves every table with either its old or its new complete
content, and a rerun produces the same tables.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import baskets, customers, dashboard, drivers, forecast, margins, performance, quality, reports, segments, spellings, trends
from tillroll.sources.tables import read_table, write_table
from tillroll.sources.warehouse import Warehouse


def dashboard_tables(tables: Warehouse, year: int | None) -> dict[str, DataFrame]:
    """The five dashboard tables for one chosen year."""
    if year is None:
        year = dashboard.latest_year(tables.sales)
    return {
        "kpi_overview": dashboard.kpi_overview(tables.sales, year),
        "kpi_extreme_months": dashboard.kpi_extreme_months(tables.sales, year),
        "monthly_trend": dashboard.monthly_trend(tables.sales, year),
        "subcategory_comparison": dashboard.subcategory_comparison(tables.sales, tables.products, year),
        "weekly_performance": dashboard.weekly_performance(tables.sales, year),
    }


def analysis_tables(
    tables: Warehouse, *, as_of: _dt.date | str | None = None, year: int | None = None
) -> dict[str, DataFrame]:
    """Every analysis, report and dashboard result over one warehouse."""
    s, c, p = tables.sales, tables.customers, tables.products
    out: dict[str, DataFrame] = {
        "monthly_sales": trends.monthly_sales(s),
        "monthly_running_sales": trends.monthly_running_sales(s),
        "monthly_cumulative_sales": trends.monthly_cumulative_sales(s),
        "year_to_date_monthly_sales": trends.year_to_date_monthly_sales(s),
        "yearly_cumulative_sales": trends.yearly_cumulative_sales(s),
        "product_sales_vs_average": performance.product_sales_vs_average(s, p),
        "product_sales_yoy": performance.product_sales_yoy(s, p),
        "category_contribution": performance.category_contribution(s, p),
        "product_cost_bands": segments.product_cost_bands(p),
        "product_cost_ranges": segments.product_cost_ranges(p),
        "customer_segments": segments.customer_segments(s, c),
        "customer_segment_counts": segments.customer_segment_counts(s, c),
        "report_customers": reports.report_customers(s, c, as_of),
        "report_products": reports.report_products(s, p, as_of),
        "customer_report_summary": reports.customer_report_summary(s, c, as_of),
        "product_report_summary": reports.product_report_summary(s, p, as_of),
        "kpi_overview_all_years": dashboard.kpi_overview_all_years(s),
        "kpi_overview_latest_year": dashboard.kpi_overview_latest_year(s),
        "monthly_sales_approx_customers": trends.monthly_sales_approx_customers(s),
        "report_products_approx_counts": reports.report_products_approx_counts(s, p),
        "customer_retention": customers.customer_retention(s),
        "customer_segment_moves": customers.customer_segment_moves(s),
        "products_bought_together": baskets.products_bought_together(s),
        "gross_margins": margins.gross_margins(s, p),
        "product_name_spellings": spellings.product_name_spellings(s, p),
        "orphan_sales": quality.orphan_sales(s, c, p),
        "sales_reconciliation": quality.sales_reconciliation(s, c, p, as_of),
        "sales_quality_profile": quality.sales_quality_profile(s, c, p),
        "duplicate_dimension_keys": quality.duplicate_dimension_keys(c, p),
    }
    if year is None:
        year = dashboard.latest_year(s)
    if year is not None:
        out["sales_change_drivers"] = drivers.sales_change_drivers(s, p, year)
        out["subcategory_sales_forecast"] = forecast.subcategory_sales_forecast(s, p, year)
    out.update(dashboard_tables(tables, year))
    return out


def store_results(spark: SparkSession, results: dict[str, DataFrame], root: str) -> DataFrame:
    """Write each result as its own table under ``root``; returns ``table_name``, ``row_count``.

    Row counts are read back from the stored tables.
    """
    for name, df in results.items():
        write_table(df, root, name)
    counts = [
        read_table(spark, root, name).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in results
    ]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


def dashboard_refresh(spark: SparkSession, tables: Warehouse, root: str, year: int | None = None) -> DataFrame:
    """Compute and store the five dashboard tables for ``year``."""
    return store_results(spark, dashboard_tables(tables, year), root)


def full_analysis_run(
    spark: SparkSession,
    tables: Warehouse,
    root: str,
    *,
    as_of: _dt.date | str | None = None,
    year: int | None = None,
    only: Callable[[str], bool] | None = None,
) -> DataFrame:
    """Compute every analysis and dashboard table and store each under ``root``."""
    results = analysis_tables(tables, as_of=as_of, year=year)
    if only is not None:
        results = {k: v for k, v in results.items() if only(k)}
    return store_results(spark, results, root)


def customer_dashboard_refresh(spark: SparkSession, tables: Warehouse, root: str, year: int) -> DataFrame:
    """Compute the customer dashboard, store each tile as a table under ``root`` and return them all.

    Output: ``tile``, ``item``, ``cy_value``, ``py_value``, read back from the stored tables.
    """
    out = None
    for tile, frame in customers.customer_dashboard(tables.sales, tables.customers, year).items():
        name = f"customer_dashboard_{tile.replace(' ', '_')}"
        write_table(frame, root, name)
        part = read_table(spark, root, name).select(F.lit(tile).alias("tile"), "item", "cy_value", "py_value")
        out = part if out is None else out.unionByName(part)
    return out
