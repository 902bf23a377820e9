"""Erasing the personal data of customers who have long stopped buying."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.catalog import SCHEMA
from tillroll.plans.loads import REJECTS_PREFIX
from tillroll.sources.schemas import CUSTOMERS

# What tells who a customer is. Key, country and registration date stay, as sales figures hang on them.
PERSONAL = ("customer_id", "customer_number", "first_name", "last_name", "marital_status", "gender", "birthdate")


def inactive_customers(sales: DataFrame, cutoff: str) -> DataFrame:
    """``customer_key`` of those whose latest dated line lies before ``cutoff``."""
    dated = sales.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
    last = dated.groupBy("customer_key").agg(F.max("order_date").alias("last_order"))
    return last.where(F.col("last_order") < F.lit(cutoff).cast("date")).select("customer_key")


def _replace_rows(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Overwrite a table with rows computed from it.

    They are first written beside it, because Spark cannot overwrite what it reads. If the
    job dies while it overwrites, that copy (``<table>_<id>``) still holds every row.
    """
    copy = f"{table}_{uuid.uuid4().hex[:10]}"
    rows.write.saveAsTable(copy)
    spark.table(copy).write.insertInto(table, overwrite=True)
    spark.sql(f"DROP TABLE {copy}")


def _rejects_without(rejects: DataFrame, erased: DataFrame) -> DataFrame:
    """Rejected upload lines, with the text set to NULL where it names an erased customer by key or number."""
    fields = F.split("line", ",")
    named = F.array(*[F.trim(F.translate(F.get(fields, F.lit(at)), '"\r', "")) for at in (0, 2)])
    names = erased.select(F.explode(F.array(F.col("customer_key").cast("string"), "customer_number")).alias("name")).distinct()
    found = rejects.select("line", F.explode(named).alias("name")).join(names, "name", "left_semi").select("line").distinct()
    marked = rejects.join(found.withColumn("found", F.lit(True)), "line", "left")
    return marked.withColumn("line", F.when(F.col("found").isNull(), F.col("line"))).select(*rejects.columns)


def erase_inactive_customers(spark: SparkSession, cutoff: str, schema: str = SCHEMA) -> DataFrame:
    """Erase who the customers are whose latest dated order line lies before ``cutoff``.

    On all their rows in ``dim_customers`` the ``PERSONAL`` columns become NULL, and
    rejected upload lines that name them lose their text. Both tables are managed by the
    catalog and keep no earlier versions, so the old values are gone from disk. No row is
    added or lost, order lines stay as they are, and a second run changes nothing.
    Customers without a dated line and rows with a NULL key are left alone.

    Returns the stored customers with ``erased``, true on the rows of erased customers.
    """
    people = f"{schema}.dim_customers"
    rejects = f"{schema}.{REJECTS_PREFIX}dim_customers"

    def marked() -> DataFrame:
        gone = inactive_customers(spark.table(f"{schema}.fact_sales"), cutoff).withColumn("gone", F.lit(True))
        return spark.table(people).join(gone, "customer_key", "left").withColumn("erased", F.col("gone").isNotNull())

    # Rejected lines go first: they are found by the numbers that the table still holds.
    _replace_rows(spark, rejects, _rejects_without(spark.table(rejects), marked().where("erased")))
    kept = [F.when(~F.col("erased"), F.col(c)).alias(c) if c in PERSONAL else F.col(c) for c in CUSTOMERS.fieldNames()]
    _replace_rows(spark, people, marked().select(*kept))
    return marked().select(*CUSTOMERS.fieldNames(), "erased")
