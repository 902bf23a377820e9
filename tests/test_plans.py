"""The physical plans: no Python in the hot path, filters at the scan, joins as chosen."""

import os
import re

import pytest
from tillroll.operators import dashboard, performance, quality, trends
from tillroll.sources.schemas import TABLES
from tillroll.sources.warehouse import read_warehouse


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return read_warehouse(spark, os.path.join(data_root, "sf0.01"))


def test_date_filter_reaches_parquet_scan(tables):
    text = plan(trends.monthly_sales(tables.sales))
    assert "PushedFilters: [IsNotNull(order_date)]" in text
    text = plan(dashboard.kpi_overview(tables.sales, 2024))
    assert "GreaterThanOrEqual(order_date,2023-01-01)" in text and "LessThan(order_date,2025-01-01)" in text


def test_only_needed_columns_are_read(tables):
    text = plan(trends.monthly_sales(tables.sales))
    assert "ReadSchema: struct<customer_key:bigint,order_date:date,sales_amount:int,quantity:tinyint>" in text


def test_sums_are_folded_before_the_dimension_join(tables):
    text = performance.category_contribution(tables.sales, tables.products)._jdf.queryExecution().sparkPlan().toString()
    join_at = text.index("Join")
    assert "partial_sum(sales_amount" in text[join_at:]


def test_upload_audit_reads_the_lines_once(spark, data_root):
    lines = spark.read.parquet(os.path.join(data_root, "sf0.01", "upload_lines.parquet"))
    text = quality.upload_rejects(lines)._jdf.queryExecution().sparkPlan().toString()
    assert text.count("FileScan parquet") == 1
