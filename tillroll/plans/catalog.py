"""The warehouse as tables and views that SQL users find by name.

The three tables are managed by Spark's catalog, in a schema of their own, so that
dropping one removes its rows from disk. The two reports are views over the
tables' names: every read computes them from what the tables hold then, and
nothing is published again after a load. With a Hive metastore behind the
session the names outlive the application.

Order lines are stored by month, in the partition column ``order_month`` (the month's
first day, NULL for undated lines). A filter on it, which the dashboard's operators add
by themselves, leaves all other months unopened.

A session that has read a table before keeps the list of its files; it runs
:func:`refresh` (or ``REFRESH TABLE``) to see what other sessions added.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start
from tillroll.plans.loads import REJECTS_PREFIX, rejected_lines
from tillroll.sources.schemas import ORDER_MONTH, SALES, TABLES
from tillroll.sources.uploads import accepted_rows, read_upload_csv, without_headers
from tillroll.sources.warehouse import Warehouse

SCHEMA = "gold"
REPORTS = ("report_customers", "report_products")
# The column that tells the rows of each table or view apart.
KEYS = {"dim_customers": "customer_key", "dim_products": "product_key", "fact_sales": "order_number",
        "report_customers": "customer_key", "report_products": "product_key"}
SALES_COLUMN = {"fact_sales": "sales_amount", **dict.fromkeys(REPORTS, "total_sales")}
REJECTS = "target STRING, source_file STRING, line STRING, reason STRING"
# Whether an overwrite replaces the whole table (static) or only the partitions it has rows for (dynamic).
OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"
STORED_BY = {"fact_sales": f"PARTITIONED BY ({ORDER_MONTH} DATE)"}


def declare_tables(spark: SparkSession, schema: str = SCHEMA, location: str | None = None) -> DataFrame:
    """Drop the schema's three tables with all their rows and declare them anew, empty.

    ``location`` is the folder of a schema that does not exist yet; by default it lies
    in the session's SQL warehouse. Returns the layout that the catalog then holds:
    ``table_name``, ``position`` (from 1), ``column_name`` and ``data_type``, without the
    column that order lines are stored by.
    """
    where = " LOCATION :location" if location else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}{where}", {"location": location} if location else None)
    for name, columns in TABLES.items():
        declared = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in columns)
        for table, layout in ((name, declared), (REJECTS_PREFIX + name, REJECTS)):
            spark.sql(f"DROP TABLE IF EXISTS {schema}.{table}")
            spark.sql(f"CREATE TABLE {schema}.{table} ({layout}) USING parquet {STORED_BY.get(table, '')}")
    return spark.createDataFrame(
        [(name, at, column.name, column.dataType) for name in TABLES
         for at, column in enumerate(spark.catalog.listColumns(f"{schema}.{name}"), start=1) if not column.isPartition],
        "table_name string, position int, column_name string, data_type string")


def by_month(lines: DataFrame) -> DataFrame:
    """Order lines laid out for ``fact_sales``: months apart, each in as few files as its size allows.

    Spark splits a month that outgrows one task and puts small months together.
    """
    return (lines.select(*SALES.fieldNames(), month_start(F.col("order_date")).alias(ORDER_MONTH))
            .hint("rebalance", ORDER_MONTH).sortWithinPartitions(ORDER_MONTH, "order_date"))


def fill_tables(spark: SparkSession, tables: Warehouse, schema: str = SCHEMA) -> None:
    """Replace the rows of the three declared tables."""
    for name, rows in (("dim_customers", tables.customers), ("dim_products", tables.products)):
        rows.select(*TABLES[name].fieldNames()).write.insertInto(f"{schema}.{name}", overwrite=True)
    by_month(tables.sales).write.insertInto(f"{schema}.fact_sales", overwrite=True)


def replace_months(lines: DataFrame, schema: str = SCHEMA) -> None:
    """Put ``lines`` in place of all order lines of the months they cover.

    The files of other months stay as they are. Undated lines count as a month of their
    own. ``lines`` may be made from the table itself, and a run that failed may run again.
    """
    conf = lines.sparkSession.conf
    usual = conf.get(OVERWRITE_MODE)
    conf.set(OVERWRITE_MODE, "dynamic")
    try:
        by_month(lines).write.insertInto(f"{schema}.fact_sales", overwrite=True)
    finally:
        conf.set(OVERWRITE_MODE, usual)


def publish_reports(spark: SparkSession, schema: str = SCHEMA) -> None:
    """Create or replace the two report views, each as of the day it is read."""
    for statement in files(__package__).joinpath("report_views.sql").read_text().split(";"):
        if statement.strip():
            spark.sql(statement.replace("{schema}", schema))


def add_uploaded_sales(spark: SparkSession, paths: str | list[str], schema: str = SCHEMA) -> None:
    """Add the valid lines of uploaded sales files to ``fact_sales`` and the others to ``rejects_fact_sales``."""
    checked = without_headers(read_upload_csv(spark, paths, "fact_sales")).persist(StorageLevel.DISK_ONLY)
    rejected_lines(checked, "fact_sales").write.insertInto(f"{schema}.{REJECTS_PREFIX}fact_sales")
    by_month(accepted_rows(checked, "fact_sales")).write.insertInto(f"{schema}.fact_sales")
    checked.unpersist()


def refresh(spark: SparkSession, schema: str = SCHEMA) -> None:
    """Let the session see what other sessions wrote to the tables."""
    for name in TABLES:
        spark.catalog.refreshTable(f"{schema}.{name}")


def contents(spark: SparkSession, schema: str = SCHEMA) -> DataFrame:
    """What the session finds by name: ``object_name``, ``kind``, distinct ``keys`` and summed ``sales``.

    Tables come first, then the report views. Dimensions have no sales.
    """
    refresh(spark, schema)
    parts = []
    for name, key in KEYS.items():
        sales = F.sum(SALES_COLUMN[name]) if name in SALES_COLUMN else F.lit(None).cast("long")
        parts.append(spark.table(f"{schema}.{name}").agg(F.count_distinct(key).alias("keys"), sales.alias("sales")).select(
            F.lit(name).alias("object_name"), F.lit("view" if name in REPORTS else "table").alias("kind"), "keys", "sales"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def report_totals(spark: SparkSession, schema: str = SCHEMA) -> DataFrame:
    """Rows and summed sales read through the two views: ``view_name``, ``row_count``, ``total_sales``."""
    refresh(spark, schema)
    parts = [spark.table(f"{schema}.{view}").agg(F.count(F.lit(1)).alias("row_count"), F.sum("total_sales").alias("total_sales"))
             .select(F.lit(view).alias("view_name"), "row_count", "total_sales") for view in REPORTS]
    return parts[0].unionByName(parts[1])


def publish_warehouse(spark: SparkSession, tables: Warehouse, uploads: str | list[str], schema: str = SCHEMA,
                      location: str | None = None) -> DataFrame:
    """Publish a warehouse for SQL users, then take in uploaded sales files.

    Other sessions read everything by name before and after the load; nothing is
    published in between. Output, a row for each table and view: ``object_name``,
    ``kind``, ``keys_before``, ``keys_after``, ``sales_before`` and ``sales_after``.
    """
    declare_tables(spark, schema, location)
    fill_tables(spark, tables, schema)
    publish_reports(spark, schema)
    before = {row["object_name"]: row for row in contents(spark.newSession(), schema).collect()}
    add_uploaded_sales(spark, uploads, schema)
    after = contents(spark.newSession(), schema).collect()
    return spark.createDataFrame(
        [(row["object_name"], row["kind"], before[row["object_name"]]["keys"], row["keys"],
          before[row["object_name"]]["sales"], row["sales"]) for row in after],
        "object_name string, kind string, keys_before long, keys_after long, sales_before long, sales_after long")
