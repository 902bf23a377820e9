"""Expected results on the small edge-case warehouse, worked out by hand."""

import datetime as dt

import pytest

from tests.conftest import FIX_YEAR, rows
from tillroll.operators import dashboard, performance, quality, trends

D = dt.date


def by_key(df, n=1):
    return {tuple(r[:n]) if n > 1 else r[0]: tuple(r) for r in df.collect()}


def test_monthly_sales_sorted_with_types(fixture_warehouse):
    df = trends.monthly_sales(fixture_warehouse.sales)
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["string", "bigint", "bigint", "bigint"]
    assert rows(df) == [
        ("2011-12", 3000, 1, 3), ("2012-01", 25100, 1, 3), ("2012-03", 20020, 2, 2),
        ("2013-01", 2049, 2, 6), ("2013-02", 25101, 2, 3), ("2013-03", 30050, 4, 4),
    ]


@pytest.mark.parametrize("reset,expected", [
    ("month", [3000, 25100, 20020, 2049, 25101, 30050]),
    ("none", [3000, 28100, 48120, 50169, 75270, 105320]),
    ("year", [3000, 25100, 45120, 2049, 27150, 57200]),
])
def test_running_totals(fixture_warehouse, reset, expected):
    df = trends.monthly_running_sales(fixture_warehouse.sales, reset=reset).orderBy("order_date")
    assert [r.running_total_sales for r in df.collect()] == expected


def test_yearly_cumulative(fixture_warehouse):
    df = trends.yearly_cumulative_sales(fixture_warehouse.sales).orderBy("order_date")
    assert rows(df) == [("2011", 3000, 3000, 1000.0), ("2012", 45120, 48120, 6133.75),
                        ("2013", 57200, 105320, 5802.71)]


def test_product_sales_yoy(fixture_warehouse):
    df = performance.product_sales_yoy(fixture_warehouse.sales, fixture_warehouse.products)
    assert rows(df) == [
        (2012, None, 20, 35, -15, "Below Avg", None, None, "No Change"),
        (2013, None, 50, 35, 15, "Above Avg", 20, 30, "Increase"),
        (2013, "Bottle", 49, 49, 0, "Avg", None, None, "No Change"),
        (2011, "Helmet", 3000, 2500, 500, "Above Avg", None, None, "No Change"),
        (2013, "Helmet", 2000, 2500, -500, "Below Avg", 3000, -1000, "Decrease"),
        (2012, "Jersey", 100, 100, 0, "Avg", None, None, "No Change"),
        (2013, "Jersey", 100, 100, 0, "Avg", 100, 0, "No Change"),
        (2012, "Racer", 45000, 50001, -5001, "Below Avg", None, None, "No Change"),
        (2013, "Racer", 55001, 50001, 5000, "Above Avg", 45000, 10001, "Increase"),
    ]
    first_six = performance.product_sales_vs_average(fixture_warehouse.sales, fixture_warehouse.products)
    assert rows(first_six) == [r[:6] for r in rows(df)]


def test_category_contribution(fixture_warehouse):
    df = performance.category_contribution(fixture_warehouse.sales, fixture_warehouse.products)
    assert rows(df) == [("Bikes", 100001, 105390, "94.89%"), ("Accessories", 5049, 105390, "4.79%"),
                        ("Clothing", 270, 105390, "0.26%"), (None, 70, 105390, "0.07%")]


CUSTOMER_REPORT = {
    None: (None, None, None, None, "50+", "Regular", D(2013, 3, 11), 15, 2, 30, 2, 1, 12, 15, 3),
    1: (1, "C1", "Ada Stone", 20, "20 - 29", "VIP", D(2013, 2, 15), 16, 2, 50101, 4, 2, 13, 25051, 3854),
    2: (2, "C2", "Bo Reed", 34, "30 - 39", "New", D(2013, 3, 1), 15, 2, 50000, 3, 1, 12, 25000, 4167),
    3: (3, "C3", "Cy Lund", 44, "40 - 49", "Regular", D(2013, 1, 5), 17, 2, 5000, 5, 1, 12, 2500, 417),
    4: (4, "C4", None, None, "50+", "New", D(2013, 2, 28), 15, 2, 149, 6, 2, 0, 75, 149),
    5: (5, "C5", "Eli Moss", 14, "Under 20", "New", D(2013, 3, 10), 15, 1, 0, 0, 1, 0, 0, 0),
    7: (7, "C7", "Gil Vega", 64, "50+", "New", D(2013, 3, 10), 15, 1, 40, 1, 1, 0, 40, 40),
}

PRODUCT_REPORT = {
    None: (None, None, None, None, None, D(2013, 3, 11), 15, "Low Performer", 12, 3, 70, 3, 3, 23.3, 23, 6),
    10: (10, "Racer", "Bikes", "Road", 1001, D(2013, 2, 15), 16, "High Performer", 13, 2, 50001, 2, 1,
         25000.5, 25001, 3846),
    11: (11, "Racer", "Bikes", "Road", 1000, D(2013, 3, 1), 15, "Mid-Range", 12, 2, 50000, 3, 1,
         17500.0, 25000, 4167),
    12: (12, "Helmet", "Accessories", "Helmets", 100, D(2013, 1, 5), 17, "Low Performer", 12, 2, 5000, 5, 1,
         1000.0, 2500, 417),
    13: (13, "Bottle", "Accessories", "Bottles", 99, D(2013, 3, 10), 15, "Low Performer", 1, 2, 49, 4, 2,
         12.2, 25, 49),
    14: (14, "Jersey", "Clothing", "Jerseys", 500, D(2013, 2, 28), 15, "Low Performer", 13, 2, 200, 4, 2,
         50.0, 100, 15),
}


def test_kpi_overview(fixture_warehouse):
    got = by_key(dashboard.kpi_overview(fixture_warehouse.sales, FIX_YEAR))
    assert got == {
        "sales": ("sales", 57200.0, 45120.0, 26.77, "Up"),
        "quantity": ("quantity", 13.0, 5.0, 160.0, "Up"),
        "aov": ("aov", 7150.0, 15040.0, -52.46, "Down"),
    }
    latest = by_key(dashboard.kpi_overview_latest_year(fixture_warehouse.sales))
    assert latest == got
    every = dashboard.kpi_overview_all_years(fixture_warehouse.sales)
    assert {r[1:] for r in rows(every) if r[0] == FIX_YEAR} == set(got.values())
    first = {r[1]: r[2:] for r in rows(every) if r[0] == 2011}
    assert first["sales"] == (3000.0, None, None, None)


def test_extreme_months(fixture_warehouse):
    got = set(rows(dashboard.kpi_extreme_months(fixture_warehouse.sales, FIX_YEAR)))
    assert got == {("sales", "Highest", 3, 30050.0), ("sales", "Lowest", 1, 2049.0),
                   ("quantity", "Highest", 1, 6.0), ("quantity", "Lowest", 2, 3.0),
                   ("aov", "Highest", 2, 12550.5), ("aov", "Lowest", 1, 1024.5)}


def test_monthly_trend(fixture_warehouse):
    got = set(rows(dashboard.monthly_trend(fixture_warehouse.sales, FIX_YEAR)))
    assert got == {(1, 2049, 25100, -91.84, False, True), (2, 25101, None, None, False, False),
                   (3, 30050, 20020, 50.1, True, False)}


def test_subcategory_comparison(fixture_warehouse):
    got = set(rows(dashboard.subcategory_comparison(fixture_warehouse.sales, fixture_warehouse.products, FIX_YEAR)))
    assert got == {(None, 50, 20, 2, 1), ("Bottles", 49, None, 4, None), ("Helmets", 2000, None, 2, None),
                   ("Jerseys", 100, 100, 2, 2), ("Road", 55001, 45000, 3, 2)}


def test_weekly_performance(fixture_warehouse):
    got = set(rows(dashboard.weekly_performance(fixture_warehouse.sales, FIX_YEAR)))
    means = (11440.0, 8423.33)
    assert got == {
        (1, 2000, 2000.0, *means, "Below Avg", "Below Avg"),
        (5, 49, 49.0, *means, "Below Avg", "Below Avg"),
        (7, 25001, 25001.0, *means, "Above Avg", "Above Avg"),
        (9, 30100, 15050.0, *means, "Above Avg", "Above Avg"),
        (11, 50, 16.67, *means, "Below Avg", "Below Avg"),
    }


def test_upload_rejects_by_reason(spark):
    # Made-up damage, one kind a line.
    row = "SO1,1,1,2024-01-01,,,5,1,5"
    lines = ["header", row, "\t\r", "SO1,1", row.replace("SO1", "x" * 51), row.replace("2024-01-01", "2024-02-30"),
             row.replace(",5,1,", ",5,300,"), "a", "b,1x,1,x,,,5,1,5"]
    df = spark.createDataFrame([("fact_sales_1.csv", n, x) for n, x in enumerate(lines, 1)],
                               "file_name string, line_no long, line string")
    assert {r.reason: r.rejected_lines for r in quality.upload_rejects_by_reason(df).collect()} == {
        "blank line": 1, "field count": 2, "text length": 1, "date": 1, "integer": 2}
