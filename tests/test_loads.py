"""CSV loads, quarantine, strict loads and all-or-nothing table replacement.

The upload files here are made up for the tests; they carry the kinds of
damage hand-made exports have.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tillroll.plans import loads
from tillroll.plans.warehouse import (
    RejectedUpload, UploadFiles, full_refresh, strict_load, strict_load_report,
    warehouse_build, warehouse_setup,
)
from tillroll.sources.tables import committed_versions, read_table, write_table
from tillroll.sources.warehouse import read_warehouse

CUSTOMERS_OK = [
    "key,id,number,first,last,country,marital,gender,born,created",  # header names differ: bound by position
    "1,101,C1,Ada,Stone,Canada,Single,n/a,1994-06-18,2011-01-01",
    "2,102,C2,\"Bo\",Reed,France,Married,n/a,\\N,0000-00-00",
    "3,103,C3,Cy,,Germany,Single,n/a,,2011-01-01",
    "+4,104,C4, Di ,Lund,Canada,Single,n/a,1970-03-10,2011-01-01",
]
CUSTOMERS_BAD = [
    "5,105,C5,Eli,Moss,France,Single,n/a,2023-02-30,2011-01-01",  # no such day
    "6,106,C6,Fen,Park,Germany,Married,n/a,31/01/2023,2011-01-01",  # wrong date format
    "7,107,C7,Gil," + "x" * 51 + ",Canada,Married,n/a,1950-07-01,2011-01-01",  # 51 characters
    "8,108,C8,Hal,Vega,Canada,Married",  # too few fields
    "9,109,C9,Ida,Berg,Sweden,Single,n/a,1980-01-01,2011-01-01,extra",  # too many fields
    "10a,110,C10,Jo,Kim,Korea,Single,n/a,1980-01-01,2011-01-01",  # not a number
    "",  # blank line
]
SALES = [
    "order_number,product_key,customer_key,order_date,shipping_date,due_date,sales_amount,quantity,price",
    "SO1,10,1,2012-01-15,2012-01-22,2012-01-27,25000,1,25000",
    "SO2,10,1,2013-02-15,,,25001,1,25001",
    "SO3,11,2,2012-03-01,,,20000,300,20000",  # quantity beyond tinyint
    "SO4,11,2,2013-03-01,,,1.5,2,15000",  # not a whole number
    "SO5,12,3,2011-12-31,,,3000,-128,1000",
]


def write_file(folder, name, lines, crlf=False):
    os.makedirs(folder, exist_ok=True)
    sep = "\r\n" if crlf else "\n"
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(sep.join(lines) + sep)


@pytest.fixture
def uploads(scratch):
    folder = os.path.join(scratch, "files")
    write_file(folder, "dim_customers_1.csv", CUSTOMERS_OK + CUSTOMERS_BAD)
    write_file(folder, "dim_customers_2.csv", CUSTOMERS_OK[:2], crlf=True)
    write_file(folder, "dim_products_1.csv", [
        "product_key,product_id,product_number,product_name,category_id,category,subcategory,maintenance,cost,"
        "product_line,start_date",
        "10,210,P10,Crème Racer,BI,Bikes,Road,Yes,1001,Road,2011-01-01",
        "11,211,P11,Racer,BI,Bikes,Road,Yes,,Road,2011-01-01",
    ])
    write_file(folder, "fact_sales_20240101_1.csv", SALES, crlf=True)
    write_file(folder, "fact_sales_20240102_2.csv", SALES[:2])
    write_file(folder, "fact_sales_20240103_3.csv", SALES[:1])  # header only
    return folder


def test_customer_load_binds_by_position_and_quarantines(spark, uploads, scratch):
    accepted, rejected = loads.check_upload(spark, f"{uploads}/dim_customers_*", "dim_customers")
    got = sorted(tuple(r) for r in accepted.collect())
    assert got == sorted([
        (1, 101, "C1", "Ada", "Stone", "Canada", "Single", "n/a", dt.date(1994, 6, 18), dt.date(2011, 1, 1)),
        (1, 101, "C1", "Ada", "Stone", "Canada", "Single", "n/a", dt.date(1994, 6, 18), dt.date(2011, 1, 1)),
        (2, 102, "C2", '"Bo"', "Reed", "France", "Married", "n/a", None, None),
        (3, 103, "C3", "Cy", None, "Germany", "Single", "n/a", None, dt.date(2011, 1, 1)),
        (4, 104, "C4", " Di ", "Lund", "Canada", "Single", "n/a", dt.date(1970, 3, 10), dt.date(2011, 1, 1)),
    ])
    reasons = sorted(r.reason for r in rejected.collect())
    assert len(reasons) == len(CUSTOMERS_BAD)
    assert "blank line" in reasons
    assert any(r.startswith("last_name: longer than 50") for r in reasons)
    assert any(r.startswith("expected 10 fields, found 7") for r in reasons)
    assert any(r.startswith("expected 10 fields, found 11") for r in reasons)


def test_sales_load_ranges_and_header_only_file(spark, uploads, scratch):
    accepted, rejected = loads.check_upload(spark, f"{uploads}/fact_sales_*", "fact_sales")
    got = sorted((r.order_number, r.quantity) for r in accepted.collect())
    assert got == [("SO1", 1), ("SO1", 1), ("SO2", 1), ("SO5", -128)]
    assert sorted(r.reason.split(":")[0] for r in rejected.collect()) == ["quantity", "sales_amount"]
    assert accepted.schema == loads.TABLES["fact_sales"]


def test_full_refresh_twice_keeps_one_copy(spark, uploads, scratch):
    wh = os.path.join(scratch, "warehouse")
    files = UploadFiles.in_folder(uploads)
    first = dict(tuple(r) for r in full_refresh(spark, files, wh).collect())
    second = dict(tuple(r) for r in full_refresh(spark, files, wh).collect())
    assert first == second == {"dim_customers": 5, "dim_products": 2, "fact_sales": 4}
    assert read_table(spark, wh, "rejects_dim_customers").count() == len(CUSTOMERS_BAD)
    # The staging copy of the checked lines is removed once the load has committed.
    assert all(committed_versions(spark, wh, loads.STAGING_PREFIX + t) == []
               for t in ("dim_customers", "dim_products", "fact_sales"))


def test_strict_load_refuses_without_touching_tables(spark, uploads, scratch):
    wh = os.path.join(scratch, "warehouse")
    warehouse_setup(spark, wh)
    before = {t: committed_versions(spark, wh, t) for t in ("dim_customers", "dim_products", "fact_sales")}
    with pytest.raises(RejectedUpload):
        strict_load(spark, UploadFiles.in_folder(uploads), wh)
    after = {t: committed_versions(spark, wh, t) for t in before}
    assert before == after
    report = {r.table_name: (r.loaded, r.row_count)
              for r in strict_load_report(spark, UploadFiles.in_folder(uploads), wh).collect()}
    assert report == {"dim_customers": (False, 0), "dim_products": (False, 0), "fact_sales": (False, 0)}


def test_strict_load_loads_clean_uploads(spark, scratch):
    folder = os.path.join(scratch, "clean")
    write_file(folder, "dim_customers_1.csv", CUSTOMERS_OK)
    write_file(folder, "dim_products_1.csv", ["h", "10,210,P10,Racer,BI,Bikes,Road,Yes,1001,Road,2011-01-01"])
    write_file(folder, "fact_sales_1.csv", SALES[:3])
    report = {r.table_name: (r.loaded, r.row_count)
              for r in strict_load_report(spark, UploadFiles.in_folder(folder), os.path.join(scratch, "wh")).collect()}
    assert report == {"dim_customers": (True, 4), "dim_products": (True, 1), "fact_sales": (True, 2)}


def test_failed_write_keeps_previous_content(spark, scratch):
    root = os.path.join(scratch, "store")
    write_table(spark.range(3), root, "t")
    failing = spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(
        F.raise_error(F.lit("stopped midway"))).alias("id"))
    with pytest.raises(Exception):
        write_table(failing, root, "t")
    assert sorted(r.id for r in read_table(spark, root, "t").collect()) == [0, 1, 2]
    write_table(spark.range(7), root, "t")
    assert read_table(spark, root, "t").count() == 7


def test_warehouse_build_is_repeatable(spark, uploads, scratch):
    wh = os.path.join(scratch, "warehouse")
    files = UploadFiles.in_folder(uploads)
    first = dict(tuple(r) for r in warehouse_build(spark, files, wh).collect())
    second = dict(tuple(r) for r in warehouse_build(spark, files, wh).collect())
    assert first == second
    assert first["dim_customers"] == 5 and first["rejects"] == len(CUSTOMERS_BAD) + 2
    tables = read_warehouse(spark, wh)
    assert first["report_customers"] == spark.table("report_customers").count()
    assert tables.sales.count() == 4


def test_warehouse_setup_is_repeatable(spark, scratch):
    wh = os.path.join(scratch, "fresh")
    layout = warehouse_setup(spark, wh)
    assert layout[0] == ("dim_customers", 1, "customer_key", "bigint")
    assert ("fact_sales", 8, "quantity", "tinyint") in layout
    first = {t: committed_versions(spark, wh, t) for t in ("dim_customers", "dim_products", "fact_sales")}
    assert warehouse_setup(spark, wh) == layout
    assert {t: committed_versions(spark, wh, t) for t in first} == first
    tables = read_warehouse(spark, wh)
    assert tables.sales.count() == 0 and tables.sales.schema == loads.TABLES["fact_sales"]


@pytest.mark.parametrize("crlf", [False, True])
def test_large_file_split_across_tasks(spark, scratch, crlf):
    # A made-up sales file large enough to be read by several tasks.
    lines = [SALES[0]] + [f"SO{i},{i % 97},{i % 501},2024-0{1 + i % 9}-1{i % 10},,,{i},{1 + i % 5},{i}"
                          for i in range(20000)]
    folder = os.path.join(scratch, "big")
    write_file(folder, "fact_sales_1.csv", lines, crlf=crlf)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(64 * 1024))
    try:
        raw = spark.read.text(f"{folder}/fact_sales_*")
        assert raw.rdd.getNumPartitions() > 4
        accepted, rejected = loads.check_upload(spark, f"{folder}/fact_sales_*", "fact_sales")
        numbers = [r.order_number for r in accepted.select("order_number").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert rejected.count() == 0
    assert sorted(numbers) == sorted(f"SO{i}" for i in range(20000))


def test_only_a_line_feed_ends_a_line(spark, scratch):
    # Made-up damage: a blank first line, a CR inside a value, tab-only and blank lines.
    folder = os.path.join(scratch, "odd")
    write_file(folder, "fact_sales_1.csv", ["", SALES[1], "SO\r7" + SALES[2][3:], "\t\t", " ", "", SALES[3]])
    write_file(folder, "fact_sales_2.csv", SALES[:2], crlf=True)
    accepted, rejected = loads.check_upload(spark, f"{folder}/fact_sales_*", "fact_sales")
    assert sorted(r.order_number for r in accepted.collect()) == ["SO\r7", "SO1", "SO1"]
    assert sorted(r.reason for r in rejected.collect())[:3] == ["blank line"] * 3
    assert rejected.count() == 4
    result = loads.load_table(spark, f"{folder}/fact_sales_*", "fact_sales", os.path.join(scratch, "wh"))
    assert (result.accepted, result.rejected) == (3, 4)


def test_report_views_follow_a_reload(spark, uploads, scratch):
    wh = os.path.join(scratch, "warehouse")
    full_refresh(spark, UploadFiles.in_folder(uploads), wh)
    before = spark.table("report_customers").agg(F.sum("total_sales")).first()[0]
    write_file(uploads, "fact_sales_20240104_4.csv", SALES[:2])
    full_refresh(spark, UploadFiles.in_folder(uploads), wh)
    assert spark.table("report_customers").agg(F.sum("total_sales")).first()[0] > before


def test_quarantine_keeps_line_numbers(spark, scratch):
    lines = spark.createDataFrame([("fact_sales_1.csv", n, x) for n, x in enumerate([*SALES, "", "\t"], 1)],
                                  "file_name string, line_no long, line string")
    stored = loads.quarantine_uploads(lines, scratch)
    assert sorted(r.line_no for r in stored.collect()) == [4, 5, 7, 8]
    assert read_table(spark, scratch, "upload_rejects").columns == ["file_name", "line_no", "line", "reason"]
