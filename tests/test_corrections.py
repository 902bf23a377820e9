"""Sales files that arrive again in a corrected version. The lines are made up for the tests."""

import os

import pytest

from tests.conftest import FIX_SALES
from tests.test_loads import write_file
from tillroll.plans.cleanup import clean_warehouse
from tillroll.plans.corrections import load_sales_file, load_sales_files, reload_sales_file
from tillroll.sources.schemas import CUSTOMERS, PRODUCTS, SALES
from tillroll.sources.tables import current_paths, read_table, write_table

LINE = "SO{},10,8,{},,,{},1,7"


def lines(spark, warehouse):
    return sorted((tuple(r) for r in read_table(spark, warehouse, "fact_sales").collect()), key=repr)


def test_a_corrected_file_replaces_its_lines_only(spark, scratch):
    warehouse, first, second = (os.path.join(scratch, x) for x in ("warehouse", "first", "second"))
    write_table(spark.createDataFrame(FIX_SALES, SALES), warehouse, "fact_sales")
    old = ["header", LINE.format(1, "2031-01-05", 7), LINE.format(2, "2031-02-05", 5), LINE.format(3, "", 3), "bad"]
    write_file(first, "fact_sales_1.csv", old)
    write_file(first, "fact_sales_2.csv", old[:2])
    for name in ("fact_sales_1.csv", "fact_sales_2.csv"):
        load_sales_file(spark, f"{first}/{name}", warehouse)
    untouched = current_paths(spark, warehouse, "fact_sales")[::2]
    write_file(second, "fact_sales_1.csv", ["header", LINE.format(1, "2031-01-05", 9), LINE.format(4, "2031-03-05", 1)])
    changed = {r.order_month: tuple(r)[1:] for r in reload_sales_file(spark, f"{second}/fact_sales_1.csv", warehouse).collect()}
    assert changed["2031-01"] == (2, 2, 14, 16)
    assert changed["2031-02"] == (1, 0, 5, 0) and changed["2031-03"] == (0, 1, 0, 1)
    undated = [r for r in FIX_SALES if r[3] is None]
    assert changed[None][:2] == (len(undated) + 1, len(undated))
    assert set(untouched) < set(current_paths(spark, warehouse, "fact_sales"))
    assert read_table(spark, warehouse, "rejects_fact_sales").count() == 0

    once = lines(spark, warehouse)
    again = reload_sales_file(spark, f"{second}/fact_sales_1.csv", warehouse).collect()
    assert all(r.lines_before == r.lines_after and r.sales_before == r.sales_after for r in again)
    assert lines(spark, warehouse) == once and len(once) == len(FIX_SALES) + 3


def test_lines_merged_into_a_new_version_are_not_doubled(spark, scratch):
    warehouse, files = os.path.join(scratch, "warehouse"), os.path.join(scratch, "files")
    for name, schema in (("dim_customers", CUSTOMERS), ("dim_products", PRODUCTS)):
        write_table(spark.createDataFrame([], schema), warehouse, name)
    write_table(spark.createDataFrame([*FIX_SALES, FIX_SALES[0]], SALES), warehouse, "fact_sales")
    write_file(files, "fact_sales_1.csv", ["header", LINE.format(1, "2031-01-05", 7)])
    load_sales_file(spark, f"{files}/fact_sales_1.csv", warehouse)
    clean_warehouse(spark, warehouse)
    kept = lines(spark, warehouse)
    with pytest.raises(ValueError, match="load the table anew"):
        load_sales_file(spark, f"{files}/fact_sales_1.csv", warehouse)
    assert lines(spark, warehouse) == kept


def test_many_files_are_stored_in_one_write_and_replaced_one_by_one(spark, scratch):
    warehouse, first, second = (os.path.join(scratch, x) for x in ("warehouse", "first", "second"))
    names = [f"fact_sales_{n} ä+%.csv" for n in range(5)]
    for n, name in enumerate(names):
        write_file(first, name, ["header", LINE.format(n, "2031-01-05", n + 1), "bad"])
    load_sales_files(spark, [f"{first}/{name}" for name in names], warehouse)
    writes = [w for w in os.listdir(f"{warehouse}/fact_sales") if not w.startswith((".", "_"))]
    assert len(writes) == 1
    write_file(second, names[0], ["header", LINE.format(0, "2031-01-05", 9)])
    write_file(second, names[1], ["header"])
    changed = reload_sales_file(spark, f"{second}/{names[0]}", warehouse).collect()
    assert [tuple(r) for r in changed] == [("2031-01", 5, 5, 15, 23)]
    changed = reload_sales_file(spark, f"{second}/{names[1]}", warehouse).collect()
    assert [tuple(r) for r in changed] == [("2031-01", 5, 4, 23, 21)]
    assert read_table(spark, warehouse, "rejects_fact_sales").count() == 3
