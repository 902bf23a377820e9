"""Removing repeated rows and repeated dimension keys from a stored warehouse."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.quality import counted_rows
from tillroll.sources.schemas import TABLES
from tillroll.sources.tables import add_rows, current_paths, drop_version, write_table

# Dimension tables and the key that must not repeat in them.
KEYS = {"dim_customers": "customer_key", "dim_products": "product_key"}
REMOVED_PREFIX = "removed_"


def classify_rows(table: DataFrame, key: str | None) -> DataFrame:
    """Each distinct row of ``table`` with ``copies``, how often it occurs, and ``stays``.

    NULLs are equal and text is compared exactly. Of differing rows with one
    non-NULL ``key``, the first by all columns stays. Copies are folded before
    they are shuffled, so a row repeated very often gathers nowhere.
    """
    rows = counted_rows(table, "copies")
    if key is None:
        return rows.withColumn("stays", F.lit(True))
    whole = F.struct(*table.columns)
    first = rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.min(whole).alias("_first"))
    return rows.join(first, F.col(key) == F.col("_key"), "left").select(
        *table.columns, "copies", (F.col("_key").isNull() | whole.eqNullSafe(F.col("_first"))).alias("stays"))


def clean_table(spark: SparkSession, warehouse: str, name: str) -> tuple[str, int, int, int, int, int | None]:
    """Clean one stored table; returns its row of :func:`clean_warehouse`.

    The removed rows are set aside before the table is replaced. They are filed
    under the content they came from, so a run that stopped in between and
    starts again files them once. Rows added meanwhile stay; the next run cleans them.
    """
    folders = current_paths(spark, warehouse, name)
    source = hashlib.sha256("\n".join(folders).encode()).hexdigest()[:16]
    staging = write_table(classify_rows(spark.read.parquet(*folders), KEYS.get(name)), warehouse, f"_cleaning_{name}")
    rows = spark.read.parquet(staging)
    before, repeated, conflicting = rows.agg(
        F.coalesce(F.sum("copies"), F.lit(0)), F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)),
        F.count_if(~F.col("stays"))).first()
    removed = rows.where("copies > 1 OR NOT stays").select(
        *TABLES[name].fieldNames(), (F.col("copies") - F.col("stays").cast("long")).alias("removed_rows"),
        F.when(F.col("stays"), "repeated").otherwise("conflicting").alias("reason"))
    if repeated or conflicting:
        add_rows(removed, warehouse, REMOVED_PREFIX + name, source)
        folders = [write_table(rows.where("stays").select(*TABLES[name].fieldNames()), warehouse, name, after=folders[0])]
    drop_version(spark, staging)
    stored = spark.read.parquet(*folders)
    total = F.sum("sales_amount") if name == "fact_sales" else F.lit(None).cast("long")
    after, sales = stored.agg(F.count(F.lit(1)), total).first()
    return name, before, repeated, conflicting, after, sales


def clean_warehouse(spark: SparkSession, warehouse: str) -> DataFrame:
    """Leave one copy of each row, and one row of each dimension key, in the stored tables.

    Rows with a NULL key stay. Removed rows go to ``removed_<table>``, with the
    number removed and the reason. Cleaning a clean warehouse changes nothing.

    Output, a row for each table: ``table_name``, ``rows_before``,
    ``repeated_rows`` (equal to another row), ``conflicting_rows`` (differing
    from the row that keeps their key), ``rows_after``, and ``total_sales`` of
    the order lines left.
    """
    return spark.createDataFrame(
        [clean_table(spark, warehouse, name) for name in TABLES],
        "table_name string, rows_before long, repeated_rows long, conflicting_rows long, rows_after long, total_sales long")
