"""Tables and report views found by name. Upload lines are made up for the tests."""

import os
import re
import uuid

import pytest

from tests.conftest import FIX_CUSTOMERS, FIX_PRODUCTS
from tests.test_kept_totals import lines, rows
from tests.test_loads import write_file
from tillroll.operators import dashboard
from tillroll.plans import catalog
from tillroll.sources.schemas import CUSTOMERS, PRODUCTS, SALES
from tillroll.sources.warehouse import Warehouse


@pytest.fixture
def schema(scratch):
    return f"s{uuid.uuid4().hex[:8]}", os.path.join(scratch, "schema")


@pytest.fixture
def tables(spark):
    return Warehouse(spark.createDataFrame([*FIX_CUSTOMERS, FIX_CUSTOMERS[0]], CUSTOMERS),
                     spark.createDataFrame([*FIX_PRODUCTS, FIX_PRODUCTS[0]], PRODUCTS), spark.createDataFrame(lines(0, 300), SALES))


def test_other_sessions_see_later_loads(spark, tables, schema, scratch):
    name, location = schema
    write_file(f"{scratch}/files", "fact_sales_1.csv", ["header", "NEW1,10,1,2024-01-15,,,7,1,7", "NEW2,10,1,2024-01-15,,,7,1,7", "x,y"])
    got = {r.object_name: r for r in catalog.publish_warehouse(spark, tables, f"{scratch}/files/fact_sales_*", name, location).collect()}
    assert [got[n].kind for n in catalog.KEYS] == ["table"] * 3 + ["view"] * 2
    assert got["fact_sales"].keys_after == got["fact_sales"].keys_before + 2
    # Customer 1 stands twice in the dimension, so its lines count twice in the report.
    assert got["fact_sales"].sales_after - got["fact_sales"].sales_before == 14
    assert got["report_customers"].sales_after - got["report_customers"].sales_before == 28
    assert got["dim_customers"].sales_after is None and got["dim_customers"].keys_after == got["dim_customers"].keys_before
    assert spark.table(f"{name}.rejects_fact_sales").count() == 1
    reader = spark.newSession()
    before = reader.table(f"{name}.report_customers").count()
    catalog.declare_tables(spark, name)
    assert before and {tuple(r)[2:] for r in catalog.contents(reader, name).collect()} == {(0, None)}


def test_no_row_is_left_after_a_reset(spark, tables, schema):
    name, location = schema
    catalog.declare_tables(spark, name, location)
    catalog.fill_tables(spark, tables, name)
    assert [f for _, _, own in os.walk(location) for f in own if f.endswith(".parquet")]
    layout = [tuple(r) for r in catalog.declare_tables(spark, name).collect()]
    assert not [f for _, _, own in os.walk(location) for f in own if f.endswith(".parquet")]
    assert len(layout) == 30 and layout[0] == ("dim_customers", 1, "customer_key", "bigint") and ("fact_sales", 8, "quantity", "tinyint") in layout


def month_files(location):
    """The data files of each month's folder."""
    return {os.path.basename(folder): {f for f in own if f.endswith(".parquet")}
            for folder, _, own in os.walk(f"{location}/fact_sales") if "order_month=" in folder}


def test_a_year_opens_only_its_own_months(spark, tables, schema):
    name, location = schema
    catalog.declare_tables(spark, name, location)
    catalog.fill_tables(spark, tables, name)
    stored, year = spark.table(f"{name}.fact_sales"), dashboard.latest_year(tables.sales)
    assert rows(stored.drop("order_month")) == rows(tables.sales)
    assert stored.where("order_date IS NULL").count() == tables.sales.where("order_date IS NULL").count() > 0
    months = [m for m in month_files(location) if m[12:16] in (str(year), str(year - 1))]
    assert 0 < len(months) < len(month_files(location))
    one = dashboard.kpi_overview(stored, year)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"Location: InMemoryFileIndex\((\d+) paths?\)", plan) == [str(len(months))]
    for query in (dashboard.kpi_overview, dashboard.monthly_trend, dashboard.weekly_performance, dashboard.kpi_extreme_months):
        for of in (year, year - 1, None):
            assert rows(query(stored, of)) == rows(query(tables.sales, of))


def test_corrected_months_replace_only_themselves(spark, tables, schema):
    name, location = schema
    catalog.declare_tables(spark, name, location)
    catalog.fill_tables(spark, tables, name)
    before = month_files(location)
    stored = spark.table(f"{name}.fact_sales")
    month = stored.where("order_month IS NOT NULL").agg({"order_month": "min"}).first()[0]
    hit = f"order_month = DATE '{month}' OR order_month IS NULL"
    expected = rows(tables.sales.selectExpr(
        "* EXCEPT (quantity)", f"IF(trunc(order_date, 'month') = DATE '{month}' OR order_date IS NULL, 9Y, quantity) AS quantity"))
    for _ in range(2):
        catalog.replace_months(spark.table(f"{name}.fact_sales").where(hit).selectExpr("* EXCEPT (quantity)", "9Y AS quantity"), name)
        assert rows(spark.table(f"{name}.fact_sales").selectExpr("* EXCEPT (order_month, quantity)", "quantity")) == expected
    after = month_files(location)
    assert {m for m in after if after[m] != before[m]} == {f"order_month={month}", "order_month=__HIVE_DEFAULT_PARTITION__"}
