"""The warehouse job: set up, load all uploads, quarantine, publish report views.

A warehouse is a folder holding one versioned table per warehouse table (see
:mod:`tillroll.sources.tables`). Every step can be rerun: setup only creates
what is missing, loads replace whole tables, and views are recreated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.reports import report_customers, report_products
from tillroll.plans.loads import CLUSTER_BY, load_table, read_rejects, stage_upload
from tillroll.sources.schemas import TABLES
from tillroll.sources.tables import drop_version, read_table, table_exists, write_table
from tillroll.sources.warehouse import Warehouse, read_warehouse

REPORT_VIEWS = ("report_customers", "report_products")


def warehouse_setup(spark: SparkSession, warehouse: str) -> list[tuple[str, int, str, str]]:
    """Create the warehouse's three tables, empty, unless they already exist.

    Returns the declared layout as (table, position, column, type) tuples.
    """
    for name, schema in TABLES.items():
        if not table_exists(spark, warehouse, name):
            write_table(spark.createDataFrame([], schema), warehouse, name)
    return [
        (name, pos, field.name, field.dataType.simpleString())
        for name, schema in TABLES.items()
        for pos, field in enumerate(schema.fields, start=1)
    ]


def register_tables(spark: SparkSession, warehouse: str) -> Warehouse:
    """Register the current stored tables as session views named after them,
    so they can be queried with SQL (``SELECT ... FROM fact_sales``)."""
    tables = read_warehouse(spark, warehouse)
    tables.customers.createOrReplaceTempView("dim_customers")
    tables.products.createOrReplaceTempView("dim_products")
    tables.sales.createOrReplaceTempView("fact_sales")
    return tables


@dataclass(frozen=True)
class UploadFiles:
    """Paths (or globs) of the upload files of each warehouse table."""

    customers: str | list[str]
    products: str | list[str]
    sales: str | list[str]

    def by_table(self) -> dict[str, str | list[str]]:
        return {"dim_customers": self.customers, "dim_products": self.products, "fact_sales": self.sales}

    @classmethod
    def in_folder(cls, folder: str) -> "UploadFiles":
        """Files named ``<table>_*`` in one folder."""
        f = folder.rstrip("/")
        return cls(f"{f}/dim_customers_*", f"{f}/dim_products_*", f"{f}/fact_sales_*")


def full_refresh(spark: SparkSession, uploads: UploadFiles, warehouse: str) -> DataFrame:
    """Empty and refill the three tables from their uploads; returns stored row counts.

    Output: ``table_name``, ``row_count``.
    """
    for table, paths in uploads.by_table().items():
        load_table(spark, paths, table, warehouse)
    publish_report_views(read_warehouse(spark, warehouse))
    return stored_row_counts(spark, warehouse)


def stored_row_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rows currently stored in each warehouse table: ``table_name``, ``row_count``."""
    parts = [
        read_table(spark, warehouse, name).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class RejectedUpload(Exception):
    """A strict load found invalid lines and wrote nothing."""

    def __init__(self, rejected: int):
        super().__init__(f"{rejected} uploaded lines were rejected; no table was changed")
        self.rejected = rejected


def strict_load(spark: SparkSession, uploads: UploadFiles, warehouse: str) -> DataFrame:
    """Load all three tables only if every uploaded data line is valid.

    Every file is validated before anything is written. On any reject the
    job raises :class:`RejectedUpload` and no table changes.
    """
    staged = {table: stage_upload(spark, paths, table, warehouse) for table, paths in uploads.by_table().items()}
    all_rejects = None
    for _, rejected, _ in staged.values():
        all_rejects = rejected if all_rejects is None else all_rejects.unionByName(rejected)
    rejected_count = all_rejects.count()
    if not rejected_count:
        for table, (accepted, _, _) in staged.items():
            write_table(accepted.sortWithinPartitions(CLUSTER_BY[table]), warehouse, table)
    for _, _, staging in staged.values():
        drop_version(spark, staging)
    if rejected_count:
        raise RejectedUpload(rejected_count)
    publish_report_views(read_warehouse(spark, warehouse))
    return stored_row_counts(spark, warehouse)


def strict_load_report(spark: SparkSession, uploads: UploadFiles, warehouse: str) -> DataFrame:
    """:func:`strict_load` as a table: ``table_name``, ``loaded``, ``row_count``.

    ``loaded`` is true for all tables when they were replaced, false for all
    when the load was refused; ``row_count`` is what each table holds after.
    """
    warehouse_setup(spark, warehouse)
    try:
        counts = strict_load(spark, uploads, warehouse)
        loaded = True
    except RejectedUpload:
        counts = stored_row_counts(spark, warehouse)
        loaded = False
    return counts.select("table_name", F.lit(loaded).alias("loaded"), "row_count")


def publish_report_views(tables: Warehouse) -> None:
    """Create or replace the session's two report views over ``tables``.

    Every read of a view recomputes the report. Loads publish the views anew,
    so they follow a reload; another session, or one that streams lines in,
    calls ``publish_report_views(read_warehouse(spark, folder))``.
    """
    report_customers(tables.sales, tables.customers).createOrReplaceTempView("report_customers")
    report_products(tables.sales, tables.products).createOrReplaceTempView("report_products")


def report_view_totals(spark: SparkSession) -> DataFrame:
    """Rows and summed sales read back through the two report views.

    Output: ``view_name``, ``row_count``, ``total_sales``.
    """
    parts = [
        spark.table(view).agg(F.count(F.lit(1)).alias("row_count"), F.sum("total_sales").alias("total_sales"))
        .select(F.lit(view).alias("view_name"), "row_count", "total_sales")
        for view in REPORT_VIEWS
    ]
    return parts[0].unionByName(parts[1])


def report_views(spark: SparkSession, tables: Warehouse) -> DataFrame:
    """Publish the report views over stored tables and read totals back through them."""
    publish_report_views(tables)
    return report_view_totals(spark)


def warehouse_build(spark: SparkSession, uploads: UploadFiles, warehouse: str) -> DataFrame:
    """Set up, load every upload, quarantine bad lines and publish the report views.

    Output: ``object_name`` (the three tables, ``rejects``, the two views) and
    ``row_count``. Rerunning, or restarting after a stop at any step, ends in
    the same state.
    """
    warehouse_setup(spark, warehouse)
    full_refresh(spark, uploads, warehouse)
    register_tables(spark, warehouse)
    tables = stored_row_counts(spark, warehouse).select(
        F.col("table_name").alias("object_name"), "row_count")
    rejects = read_rejects(spark, warehouse).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("rejects").alias("object_name"), "row_count")
    views = report_view_totals(spark).select(F.col("view_name").alias("object_name"), "row_count")
    return tables.unionByName(rejects).unionByName(views)
