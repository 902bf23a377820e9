"""Names typed in several ways, and the year of the newest order, without a job at build time."""

from tests.conftest import d
from tillroll.operators import dashboard
from tillroll.operators.performance import category_contribution, product_sales_vs_average
from tillroll.sources.schemas import PRODUCTS, SALES


def product(key, name, category):
    return (key, key, "P", name, "C", category, "S", "Yes", 10, "Road", None)


def tables(spark):
    products = [product(1, "Crème 5", "Bikes"), product(2, "creme 5 ", "BIKES"), product(2, "creme 5 ", "BIKES"),
                product(3, " Crème 5", "Bikes"), product(4, None, None), product(5, "CREME 5", "Bikes")]
    lines = [("S", key, 1, day, None, None, 100, 1, 100) for key in (1, 2, 3, 4) for day in (d("2014-02-01"), None)]
    return spark.createDataFrame(lines, SALES), spark.createDataFrame(products, PRODUCTS)


def test_latest_year_is_found_when_the_query_runs(spark, tmp_path):
    for year in (2011, 2013, 2014):
        rows = [("S", 1, 1, d(f"{year}-03-01"), None, None, year, 1, 1)]
        spark.createDataFrame(rows, SALES).coalesce(1).write.mode("append").parquet(str(tmp_path / "sales"))
    sales = spark.read.parquet(str(tmp_path / "sales"))
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("building", "")
    overview = dashboard.kpi_overview_latest_year(sales)
    assert not tracker.getJobIdsForGroup("building")
    spark.sparkContext.setJobGroup("running", "")
    assert {r.metric: (r.cy_value, r.py_value) for r in overview.collect()}["sales"] == (2014.0, 2013.0)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    empty = {tuple(r) for r in dashboard.kpi_overview_latest_year(sales.limit(0)).collect()}
    assert empty == {(m, None, None, None, None) for m in ("sales", "quantity", "aov")}
