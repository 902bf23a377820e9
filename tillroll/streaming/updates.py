"""Bringing a filled warehouse up to date with the files uploaded since the last run.

Each table's files are read as a stream that stops when none is left: its
checkpoint remembers the files taken in, so each counts once, and a run that
was stopped repeats its batch under the same number. Order lines are added.
Customers and products replace the stored rows that have their key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.cleanup import KEYS
from tillroll.plans.kept_totals import by_customer, by_product, kept_report_customers, kept_report_products, update_totals
from tillroll.plans.loads import REJECTS_PREFIX, stage_lines
from tillroll.plans.warehouse import publish_report_views
from tillroll.sources.schemas import TABLES
from tillroll.sources.tables import add_rows, drop_version, read_table, write_table
from tillroll.sources.uploads import check_text_lines, upload_name, upload_text, without_headers
from tillroll.sources.warehouse import read_stored, read_warehouse
from tillroll.streaming.sales_files import StreamPaths, batch_key, run_available


def newest_by_key(lines: DataFrame, table: str) -> DataFrame:
    """Of checked upload lines with one key, the last line of the last file by name; all lines without a key."""
    columns, key = TABLES[table].fieldNames(), KEYS[table]
    last = lines.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(
        F.max_by(F.struct(*columns), F.struct(upload_name(F.col("source_file")), "block_start", "position")).alias("row"))
    return last.select("row.*").unionByName(lines.where(F.col(key).isNull()).select(*columns))


def replace_by_key(stored: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """``stored`` with the rows of ``changes`` in place of all rows that have their key.

    Rows without a key are left as they are and stay out of the join.
    """
    keys = changes.select(key).where(F.col(key).isNotNull())
    kept = stored.where(F.col(key).isNotNull()).join(keys, key, "left_anti").select(*stored.columns)
    return kept.unionByName(stored.where(F.col(key).isNull())).unionByName(changes)


def _update_dimension(table: str, warehouse: str):
    def store(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        key = batch_key(spark, batch_id)
        _, rejected, staging = stage_lines(check_text_lines(batch, table), table, warehouse)
        accepted = without_headers(spark.read.parquet(staging)).where("reason IS NULL")
        add_rows(rejected, warehouse, REJECTS_PREFIX + table, key)
        changed = replace_by_key(read_stored(spark, warehouse, table), newest_by_key(accepted, table), KEYS[table])
        write_table(changed, warehouse, table, key)
        drop_version(spark, staging)

    return store


def update_dimension(spark: SparkSession, paths: StreamPaths, table: str) -> None:
    """Take in every new file of a dimension table, all in one batch, so that their names decide which line is last."""
    text = spark.readStream.option("lineSep", "\n").option("pathGlobFilter", f"{table}_*").text(paths.watch)
    (upload_text(text).writeStream.foreachBatch(_update_dimension(table, paths.warehouse))
     .option("checkpointLocation", f"{paths.checkpoint}/{table}").trigger(availableNow=True).start().awaitTermination())


def daily_update(spark: SparkSession, paths: StreamPaths, as_of: dt.date | str) -> DataFrame:
    """Take in the new files of all three tables, then store and publish both reports.

    Rejected lines go to the tables' quarantine. The reports are stored as the
    tables ``report_customers`` and ``report_products``, where any session can
    read them, and published as views. They come from totals kept per customer and
    product, so only new order lines are read. Returns the customer report.
    """
    for table in KEYS:
        update_dimension(spark, paths, table)
    run_available(spark, StreamPaths(paths.watch, paths.warehouse, f"{paths.checkpoint}/fact_sales"))
    tables = read_warehouse(spark, paths.warehouse)
    publish_report_views(tables)
    for kept in (by_product(), by_customer()):
        update_totals(spark, paths.warehouse, kept)
    write_table(kept_report_products(spark, paths.warehouse, tables.products, as_of), paths.warehouse, "report_products")
    write_table(kept_report_customers(spark, paths.warehouse, tables.customers, as_of), paths.warehouse, "report_customers")
    return read_table(spark, paths.warehouse, "report_customers")
