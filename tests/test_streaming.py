"""Streaming jobs stopped and restarted between arrivals give the batch result."""

import os
import shutil

from pyspark.sql import functions as F

from tests.test_loads import SALES, write_file
from tillroll.__main__ import main
from tillroll.operators.trends import monthly_sales
from tillroll.plans import loads
from tillroll.plans.warehouse import warehouse_setup
from tillroll.sources.schemas import SALES as SALES_SCHEMA
from tillroll.sources.tables import add_rows, committed_versions, read_table
from tillroll.streaming import monthly, sales_files


def test_sales_files_each_once_across_restarts(spark, scratch):
    staging = os.path.join(scratch, "staging")
    write_file(staging, "fact_sales_20240101_1.csv", SALES)
    write_file(staging, "fact_sales_20240102_2.csv", SALES[:3] + ["", "SO9,1,2"], crlf=True)
    write_file(staging, "fact_sales_20240103_3.csv", SALES[:1])
    paths = sales_files.StreamPaths(watch=os.path.join(scratch, "watch"), warehouse=os.path.join(scratch, "warehouse"),
                                    checkpoint=os.path.join(scratch, "ck"))
    os.makedirs(paths.watch)
    names = sorted(os.listdir(staging))
    for batch in (names[:1], names[1:]):
        for name in batch:
            shutil.move(os.path.join(staging, name), os.path.join(paths.watch, name))
        sales_files.run_available(spark, paths)
    sales_files.run_available(spark, paths)  # nothing new: nothing doubles
    got = sorted(tuple(r) for r in read_table(spark, paths.warehouse, "fact_sales").collect())
    accepted, rejected = loads.check_upload(spark, f"{paths.watch}/fact_sales_*", "fact_sales")
    assert got == sorted(tuple(r) for r in accepted.collect())
    assert len(got) == 5
    # Additions are told apart by the query's id, which a restart keeps.
    added = [name.split("-", 2)[2] for name in os.listdir(os.path.join(paths.warehouse, "fact_sales"))]
    assert len({key.rsplit("-", 1)[0] for key in added}) == 1 and not any("None" in key for key in added)
    quarantined = read_table(spark, paths.warehouse, "rejects_fact_sales")
    assert quarantined.count() == rejected.count() == 4


def test_loaded_and_streamed_lines_reach_the_analyses(spark, scratch):
    files, warehouse = os.path.join(scratch, "files"), os.path.join(scratch, "warehouse")
    write_file(files, "fact_sales_20240101_1.csv", SALES[:2])
    warehouse_setup(spark, warehouse)
    loads.load_table(spark, f"{files}/fact_sales_*", "fact_sales", warehouse)
    paths = sales_files.StreamPaths(os.path.join(scratch, "watch"), warehouse, os.path.join(scratch, "ck"))
    write_file(paths.watch, "fact_sales_20240102_2.csv", SALES[:3])
    sales_files.run_available(spark, paths)
    main(["monthly_sales", warehouse, os.path.join(scratch, "results")])
    got = {r.order_date: r.total_sales for r in read_table(spark, os.path.join(scratch, "results"), "monthly_sales").collect()}
    assert got == {"2012-01": 50000, "2013-02": 25001}


def test_a_batch_that_runs_again_adds_nothing(spark, scratch):
    for key, rows in (("q-0", 3), ("q-0", 3), ("q-10", 2)):
        add_rows(spark.range(rows), scratch, "t", key)
    assert read_table(spark, scratch, "t").count() == 5


def test_monthly_table_follows_late_lines(spark, scratch):
    from tests.conftest import FIX_SALES

    sales = spark.createDataFrame(FIX_SALES, SALES_SCHEMA)
    source, root, ck = (os.path.join(scratch, x) for x in ("source", "tables", "ck"))
    # Round one holds 2013 lines; round two brings late lines for older months.
    sales.where(F.year("order_date") == 2013).write.parquet(os.path.join(source, "r1"))
    monthly.run_available(spark, source + "/r1", root, ck)
    first = {r.order_date: r.total_sales for r in monthly.read_monthly_sales(spark, root).collect()}
    assert set(first) == {"2013-01", "2013-02", "2013-03"}
    late = os.path.join(scratch, "late")
    sales.where((F.year("order_date") != 2013) | F.col("order_date").isNull()).write.parquet(late)
    for name in os.listdir(late):
        if name.endswith(".parquet"):
            shutil.move(os.path.join(late, name), os.path.join(source, "r1", "late-" + name))
    monthly.run_available(spark, source + "/r1", root, ck)
    got = sorted(tuple(r) for r in monthly.read_monthly_sales(spark, root).collect())
    assert got == sorted(tuple(r) for r in monthly_sales(sales).collect())


def test_monthly_stream_keeps_few_versions(spark, scratch):
    from tests.conftest import FIX_SALES

    source, root, ck = (os.path.join(scratch, x) for x in ("source", "tables", "ck"))
    sales = spark.createDataFrame(FIX_SALES, SALES_SCHEMA)
    sales.repartition(5).write.parquet(source)
    monthly.run_available(spark, source, root, ck)
    assert len(committed_versions(spark, root, monthly.TOTALS)) == 2
    got = sorted(tuple(r) for r in monthly.read_monthly_sales(spark, root).collect())
    assert got == sorted(tuple(r) for r in monthly_sales(sales).collect())
