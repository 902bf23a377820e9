"""Laws every result obeys, whatever the partitioning of its input."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import FIX_AS_OF, FIX_YEAR
from tillroll.operators import dashboard, performance, quality, trends
from tillroll.plans.loads import check_upload
from tillroll.sources.schemas import CUSTOMERS
from tillroll.sources.warehouse import Warehouse, read_warehouse

QUERIES = {
    "monthly_sales": lambda w: trends.monthly_sales(w.sales),
    "yearly_cumulative_sales": lambda w: trends.yearly_cumulative_sales(w.sales),
    "product_sales_yoy": lambda w: performance.product_sales_yoy(w.sales, w.products),
    "category_contribution": lambda w: performance.category_contribution(w.sales, w.products),
    "kpi_overview_all_years": lambda w: dashboard.kpi_overview_all_years(w.sales),
    "weekly_performance": lambda w: dashboard.weekly_performance(w.sales, 2024),
    "orphan_sales": lambda w: quality.orphan_sales(w.sales, w.customers, w.products),
}


@pytest.fixture(scope="module")
def sample(spark, data_root):
    return read_warehouse(spark, os.path.join(data_root, "odd"))


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_repartitioning_changes_nothing(sample, name):
    shuffled = Warehouse(
        customers=sample.customers.repartition(5, "country"),
        products=sample.products.repartition(3),
        sales=sample.sales.repartition(11, "order_date"),
    )
    a = sorted(map(tuple, QUERIES[name](sample).collect()), key=repr)
    b = sorted(map(tuple, QUERIES[name](shuffled).collect()), key=repr)
    assert a == b


def test_reconciliation_holds_without_repeated_keys(fixture_warehouse):
    got = {r.check: r.ok for r in quality.sales_reconciliation(
        fixture_warehouse.sales, fixture_warehouse.customers, fixture_warehouse.products, FIX_AS_OF).collect()}
    assert got and all(got.values()), got


def test_reconciliation_flags_multiplied_lines(spark, fixture_warehouse):
    # Repeat one customer row: that customer's lines now count twice in the report.
    doubled = fixture_warehouse.customers.unionByName(fixture_warehouse.customers.where("customer_key = 1"))
    got = {r.check: r.ok for r in quality.sales_reconciliation(
        fixture_warehouse.sales, doubled, fixture_warehouse.products, FIX_AS_OF).collect()}
    assert got["report_customers"] is False and got["monthly_sales"] is True


def test_dashboard_year_defaults_to_latest(fixture_warehouse):
    assert dashboard.latest_year(fixture_warehouse.sales) == FIX_YEAR
    a = sorted(map(tuple, dashboard.weekly_performance(fixture_warehouse.sales).collect()))
    b = sorted(map(tuple, dashboard.weekly_performance(fixture_warehouse.sales, FIX_YEAR).collect()))
    assert a == b


def test_csv_round_trip(spark, scratch):
    # Made-up customer rows, including empty text, missing dates and non-ASCII names.
    rows = [
        (1, -5, "CN000000000001", "Zoë", "Ångström-Nørd", "Sweden", "Single", "n/a", dt.date(1960, 2, 29), None),
        (2, 9223372036854775807, "CN2", "Al", None, None, "Married", "Male", None, dt.date(2020, 1, 1)),
        (None, None, None, None, None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, CUSTOMERS)
    text = df.select(F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]))
    folder = os.path.join(scratch, "rt")
    os.makedirs(folder)
    with open(os.path.join(folder, "dim_customers_1.csv"), "w", encoding="utf-8") as f:
        f.write(",".join(CUSTOMERS.fieldNames()) + "\n")
        for r in text.collect():
            f.write(r[0] + "\n")
    accepted, rejected = check_upload(spark, f"{folder}/dim_customers_*", "dim_customers")
    assert rejected.count() == 0
    assert sorted(map(tuple, accepted.collect()), key=repr) == sorted(rows, key=repr)


def test_rows_that_share_a_hash_are_told_apart(spark):
    # A hash skips NULLs, so the first two rows have the same one.
    table = spark.createDataFrame([(None, 5), (5, None), (5, None), (7, 8), (None, None)], "a long, b long")
    assert {tuple(r) for r in quality.counted_rows(table, "n").collect()} == {(None, 5, 1), (5, None, 2), (7, 8, 1), (None, None, 1)}
