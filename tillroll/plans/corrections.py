"""Loading sales files that can each be replaced by a corrected version.

Each file's lines lie in a folder of their own in the order-line table, filed under
the file's name. A file that arrives again takes the place of its old lines; the
rest of the table is neither read nor written again.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import month_label
from tillroll.plans.loads import REJECTS_PREFIX, stage_upload
from tillroll.sources.schemas import SALES
from tillroll.sources.tables import current_paths, drop_version, replace_rows
from tillroll.sources.uploads import upload_name, without_headers

TABLE = "fact_sales"


def file_key(path: str) -> str:
    """The key that a file's lines are filed under: it follows from the file's name, not its folder."""
    return f"file-{hashlib.sha256(path.rsplit('/', 1)[-1].encode()).hexdigest()[:16]}"


def load_sales_files(spark: SparkSession, paths: list[str], warehouse: str) -> None:
    """Take sales files into the warehouse, each in place of what a file of its name brought before.

    All files are read and stored together; of several with one name the last counts.
    Rejected lines go to the quarantine in the same way. A run that was stopped leaves
    a file's old lines or its new ones whole, and may simply run again.
    """
    by_key = {file_key(path): path for path in paths}
    _, rejected, staging = stage_upload(spark, list(by_key.values()), TABLE, warehouse)
    accepted = without_headers(spark.read.parquet(staging)).where("reason IS NULL")
    key = F.concat(F.lit("file-"), F.left(F.sha2(upload_name(F.col("source_file")), 256), F.lit(16))).alias("key")
    replace_rows(rejected.select("*", key), warehouse, REJECTS_PREFIX + TABLE, set(by_key))
    replace_rows(accepted.select(*SALES.fieldNames(), key), warehouse, TABLE, set(by_key))
    drop_version(spark, staging)


def load_sales_file(spark: SparkSession, path: str, warehouse: str) -> None:
    """:func:`load_sales_files` for one file."""
    load_sales_files(spark, [path], warehouse)


def reload_sales_file(spark: SparkSession, path: str, warehouse: str) -> DataFrame:
    """:func:`load_sales_file`, and what it changed, month by month.

    Output, a row for each month with a line before or after: ``order_month``
    (``yyyy-MM``, NULL for undated lines), ``lines_before``, ``lines_after``,
    ``sales_before`` and ``sales_after``.
    """
    before = current_paths(spark, warehouse, TABLE)
    load_sales_file(spark, path, warehouse)
    after = current_paths(spark, warehouse, TABLE)
    parts = []
    # Lines that both states hold are read once.
    for folders, was, stays in (([p for p in after if p in before], 1, 1), ([p for p in before if p not in after], 1, 0),
                                ([p for p in after if p not in before], 0, 1)):
        if folders:
            lines = spark.read.schema(SALES).parquet(*folders)
            parts.append(lines.groupBy(month_label(F.col("order_date")).alias("order_month")).agg(
                F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("sales_amount"), F.lit(0)).alias("sales"),
            ).withColumns({"was": F.lit(was), "stays": F.lit(stays)}))
    months = parts[0]
    for part in parts[1:]:
        months = months.unionByName(part)
    return months.groupBy("order_month").agg(*(
        F.sum(F.col(value) * F.col(state)).alias(f"{value}_{name}")
        for value in ("lines", "sales") for state, name in (("was", "before"), ("stays", "after"))))
