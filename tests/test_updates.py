"""Updates, clean-up and reset of a filled warehouse. Rows and upload lines are made up for the tests."""

import os

from tests.conftest import FIX_CUSTOMERS, FIX_PRODUCTS, FIX_SALES, d
from tests.test_loads import write_file
from tillroll.plans import cleanup
from tillroll.plans.cleanup import clean_warehouse
from tillroll.sources.schemas import CUSTOMERS, PRODUCTS, SALES
from tillroll.sources.tables import read_table, write_table
from tillroll.streaming.sales_files import StreamPaths
from tillroll.streaming.updates import daily_update

NO_KEY = (None, 1, "C", "No", "Key", None, None, None, None, None)


def fill(spark, warehouse, customers=FIX_CUSTOMERS, sales=FIX_SALES):
    for rows, schema, name in ((customers, CUSTOMERS, "dim_customers"), (FIX_PRODUCTS, PRODUCTS, "dim_products"),
                               (sales, SALES, "fact_sales")):
        write_table(spark.createDataFrame(rows, schema), warehouse, name)


def stored(spark, warehouse, name):
    return sorted((tuple(r) for r in read_table(spark, warehouse, name).collect()), key=repr)


def test_daily_update_takes_each_file_once(spark, scratch):
    paths = StreamPaths(*(os.path.join(scratch, x) for x in ("watch", "warehouse", "checkpoint")))
    fill(spark, paths.warehouse, [*FIX_CUSTOMERS, FIX_CUSTOMERS[0], NO_KEY])
    line = "{},9,C9,{},Moss,France,Single,n/a,2000-01-01,2011-01-01"
    write_file(paths.watch, "dim_customers_b+1.csv", ["header", line.format(1, "Late"), line.format(8, "Old"), line.format(8, "New")])
    write_file(paths.watch, "dim_customers_a 2.csv", ["header", line.format(1, "Early"), line.format("", "Nobody"), "1,2"])
    write_file(paths.watch, "fact_sales_1.csv", ["header", "SO1,10,8,2013-01-15,,,7,1,7", "SO1,x"])
    write_file(paths.watch, "fact_sales_2.csv", ["header", "SO1,10,8,2013-01-15,,,7,1,7"])

    def names():
        return sorted((r.customer_key or 0, r.first_name) for r in read_table(spark, paths.warehouse, "dim_customers").collect())

    report = {r.customer_key: r.total_sales for r in daily_update(spark, paths, "2014-06-15").collect()}
    want = [(0, "No"), (0, "Nobody"), (1, "Late"), *((r[0], r[3]) for r in FIX_CUSTOMERS[1:]), (8, "New")]
    assert names() == want and report[8] == 14
    assert len(stored(spark, paths.warehouse, "fact_sales")) == len(FIX_SALES) + 2
    assert stored(spark, paths.warehouse, "dim_products") == sorted(FIX_PRODUCTS, key=repr)
    assert len(stored(spark, paths.warehouse, "rejects_dim_customers")) == len(stored(spark, paths.warehouse, "rejects_fact_sales")) == 1

    again = {r.customer_key: r.total_sales for r in daily_update(spark, paths, "2014-06-15").collect()}
    assert again == report and names() == want
    write_file(paths.watch, "dim_customers_a3.csv", ["header", line.format(1, "Newest")])
    daily_update(spark, paths, "2014-06-15")
    assert (1, "Newest") in names() and len(names()) == len(want)


def test_a_version_with_a_key_is_written_once(spark, scratch):
    for rows in (2, 3):
        write_table(spark.range(rows), scratch, "t", "batch-1")
    assert read_table(spark, scratch, "t").count() == 2


def test_cleanup_keeps_one_row_for_each_key(spark, scratch):
    other = (*FIX_CUSTOMERS[0][:3], "ada", *FIX_CUSTOMERS[0][4:])  # differs by a capital only
    fill(spark, scratch, [*FIX_CUSTOMERS, other, other, NO_KEY, NO_KEY, (None, 2, *NO_KEY[2:])], [*FIX_SALES, *FIX_SALES[:2] * 3])
    total = sum(r[6] for r in FIX_SALES)
    got = [tuple(r) for r in clean_warehouse(spark, scratch).collect()]
    assert got == [("dim_customers", 12, 2, 1, 9, None), ("dim_products", 6, 0, 0, 6, None), ("fact_sales", 20, 6, 0, 14, total)]
    kept = stored(spark, scratch, "dim_customers")
    assert sum(r[0] is None for r in kept) == 2 and len({r[0] for r in kept}) == 8
    aside = read_table(spark, scratch, "removed_dim_customers").groupBy("reason").sum("removed_rows").collect()
    assert sum(r[1] for r in aside) == 3
    again = [tuple(r)[1:5] for r in clean_warehouse(spark, scratch).collect()]
    assert again == [(9, 0, 0, 9), (6, 0, 0, 6), (14, 0, 0, 14)]


def test_lines_added_during_a_cleanup_stay(spark, scratch, monkeypatch):
    fill(spark, scratch, sales=[*FIX_SALES, FIX_SALES[0]])
    new, real = ("NEW", *FIX_SALES[0][1:]), cleanup.add_rows

    def meanwhile(frame, root, name, key):
        real(frame, root, name, key)
        real(spark.createDataFrame([new], SALES), root, "fact_sales", "meanwhile")

    monkeypatch.setattr(cleanup, "add_rows", meanwhile)
    got = {r.table_name: r.rows_after for r in clean_warehouse(spark, scratch).collect()}
    assert got["fact_sales"] == len(FIX_SALES)
    assert stored(spark, scratch, "fact_sales") == sorted([*FIX_SALES, new], key=repr)
