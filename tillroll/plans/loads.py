"""Loading uploaded CSV files into the warehouse tables.

A load reads one table's upload files by position with a declared schema,
sets bad lines aside in a quarantine table and only then replaces the table
with the accepted lines. Both writes are all-or-nothing (see
:mod:`tillroll.sources.tables`): a failed load leaves the previous content
readable, and running a load again gives the same tables.

The CSV text is parsed and checked once: the checked lines are written to a
staging copy in the warehouse folder, and both the quarantine and the new
table are read from that columnar copy. The copy also ends the lineage back
to the text files, so a lost executor recomputes from it, not from the CSV.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.quality import upload_rejects
from tillroll.sources.schemas import TABLES
from tillroll.sources.tables import drop_version, read_table, write_table
from tillroll.sources.uploads import accepted_rows, read_upload_csv, without_headers

# Name of the quarantine table of one warehouse table's load.
REJECTS_PREFIX = "rejects_"

# Column each table's files are sorted by within a task before writing. The
# sort is local (no shuffle); it narrows each Parquet row group's min/max
# range, so date-range and key filters skip most row groups.
CLUSTER_BY = {"dim_customers": "customer_key", "dim_products": "product_key", "fact_sales": "order_date"}

BLANK_LINE = "blank line"

# Name of the staging copy of one table's checked upload lines.
STAGING_PREFIX = "_staging_"


@dataclass(frozen=True)
class LoadResult:
    table: str
    accepted: int
    rejected: int


def rejected_lines(data: DataFrame, table: str) -> DataFrame:
    """Every rejected line of one table's checked data lines: target, source_file, line, reason."""
    reason = F.when(F.col("line").rlike(r"^\s*$"), BLANK_LINE).otherwise(F.col("reason"))
    return data.where(F.col("reason").isNotNull()).select(
        F.lit(table).alias("target"), "source_file", "line", reason.alias("reason"))


def check_upload(spark: SparkSession, paths: str | list[str], table: str) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, rejected lines) of one table's upload files, lazily."""
    if table not in TABLES:
        raise ValueError(f"unknown warehouse table {table!r}")
    data = without_headers(read_upload_csv(spark, paths, table))
    return accepted_rows(data, table), rejected_lines(data, table)


def stage_lines(checked: DataFrame, table: str, warehouse: str) -> tuple[DataFrame, DataFrame, str]:
    """Store checked upload lines once, with their headers.

    Returns (accepted rows, rejected lines, staging path); both frames read
    the stored copy. The caller drops the staging path when done.
    """
    path = write_table(checked, warehouse, STAGING_PREFIX + table)
    data = without_headers(checked.sparkSession.read.parquet(path))
    return accepted_rows(data, table), rejected_lines(data, table), path


def stage_upload(
    spark: SparkSession, paths: str | list[str], table: str, warehouse: str
) -> tuple[DataFrame, DataFrame, str]:
    """:func:`stage_lines` of one table's upload files."""
    if table not in TABLES:
        raise ValueError(f"unknown warehouse table {table!r}")
    return stage_lines(read_upload_csv(spark, paths, table), table, warehouse)


def load_table(spark: SparkSession, paths: str | list[str], table: str, warehouse: str) -> LoadResult:
    """Replace ``table`` in the ``warehouse`` folder with the valid lines of ``paths``.

    The rejected lines are written first to ``rejects_<table>``; the table is
    replaced only after that validation pass has completed.
    """
    accepted, rejected, staging = stage_upload(spark, paths, table, warehouse)
    write_table(rejected, warehouse, REJECTS_PREFIX + table)
    write_table(accepted.sortWithinPartitions(CLUSTER_BY[table]), warehouse, table)
    drop_version(spark, staging)
    return LoadResult(
        table,
        accepted=read_table(spark, warehouse, table).count(),
        rejected=read_table(spark, warehouse, REJECTS_PREFIX + table).count(),
    )


def quarantine_uploads(lines: DataFrame, warehouse: str) -> DataFrame:
    """Store the rejected lines of an ``upload_lines`` table, with their line
    numbers, as the table ``upload_rejects`` and return what is stored."""
    write_table(upload_rejects(lines), warehouse, "upload_rejects")
    return read_table(lines.sparkSession, warehouse, "upload_rejects")


def read_rejects(spark: SparkSession, warehouse: str) -> DataFrame:
    """All quarantined lines of the latest load of every table."""
    out = None
    for table in TABLES:
        try:
            part = read_table(spark, warehouse, REJECTS_PREFIX + table)
        except FileNotFoundError:
            continue
        out = part if out is None else out.unionByName(part)
    if out is None:
        return spark.createDataFrame([], "target string, source_file string, line string, reason string")
    return out
