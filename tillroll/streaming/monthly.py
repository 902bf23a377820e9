"""A monthly sales table kept up to date as order lines stream in.

Order lines arrive as Parquet files in a folder, in any order; late lines for
old months are welcome and simply update those months. Two stateful queries
share the input:

- monthly sums of sales and units (one state row per month);
- distinct buyers: (month, customer) pairs deduplicated in the state store,
  then counted per month. The pairs are spread over state partitions by
  hash, so a month or a buyer with a large share of lines is no hot spot.

Neither query drops late data (no watermark), so the state is exact. Each
micro-batch emits the current values of the months it touched; they replace
those months in a small versioned table, which makes a replayed batch
harmless. Progress and state live in the checkpoint, so the job can be
stopped and restarted at any point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.dates import month_label, month_start
from tillroll.sources.schemas import SALES
from tillroll.sources.tables import drop_version, read_table, table_exists, write_table

TOTALS = "monthly_totals"
BUYERS = "monthly_buyers"


def _upsert(name: str, root: str, key: str):
    """A foreachBatch function that replaces the batch's keys in a small table.

    Of the versions that this run has written, it keeps the last two: readers
    may still hold the one before the newest.
    """
    written: list[str] = []

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        merged = batch
        if table_exists(spark, root, name):
            merged = read_table(spark, root, name).join(batch.select(key), key, "left_anti").unionByName(batch)
        # One row per month makes one small file; the batch's own last stage
        # keeps its tasks. The next batch reads this stored version back, so
        # lineage never grows across batches.
        written.append(write_table(merged.repartition(1), root, name))
        batch.unpersist()
        if len(written) > 2:
            drop_version(spark, written.pop(0))

    return apply


def start_monthly_sales_stream(
    spark: SparkSession,
    source: str,
    root: str,
    checkpoint: str,
    *,
    files_per_batch: int = 1,
    available_now: bool = False,
    processing_time: str = "1 minute",
) -> list[StreamingQuery]:
    """Start the two queries that maintain the monthly tables under ``root``."""
    lines = (
        spark.readStream.schema(SALES)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
        .where(F.col("order_date").isNotNull())
        .select(month_start(F.col("order_date")).alias("month"), "customer_key", "sales_amount", "quantity")
    )
    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time}
    ck = checkpoint.rstrip("/")
    totals = (
        lines.groupBy("month")
        .agg(F.sum("sales_amount").alias("total_sales"), F.sum("quantity").alias("total_quantity"))
        .writeStream.outputMode("update")
        .foreachBatch(_upsert(TOTALS, root, "month"))
        .option("checkpointLocation", f"{ck}/totals")
        .trigger(**trigger)
        .start()
    )
    buyers = (
        lines.where(F.col("customer_key").isNotNull())
        .select("month", "customer_key")
        .dropDuplicates(["month", "customer_key"])
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("total_customers"))
        .writeStream.outputMode("update")
        .foreachBatch(_upsert(BUYERS, root, "month"))
        .option("checkpointLocation", f"{ck}/buyers")
        .trigger(**trigger)
        .start()
    )
    return [totals, buyers]


def run_available(spark: SparkSession, source: str, root: str, checkpoint: str, *, files_per_batch: int = 1) -> None:
    """Process every file now in ``source``, then stop."""
    for q in start_monthly_sales_stream(spark, source, root, checkpoint,
                                        files_per_batch=files_per_batch, available_now=True):
        q.awaitTermination()


def read_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """The maintained monthly table in the shape of the batch monthly sales."""
    totals = read_table(spark, root, TOTALS)
    if not table_exists(spark, root, BUYERS):
        buyers = spark.createDataFrame([], "month date, total_customers bigint")
    else:
        buyers = read_table(spark, root, BUYERS)
    return (
        totals.join(buyers, "month", "left")
        .orderBy("month")
        .select(
            month_label(F.col("month")).alias("order_date"),
            "total_sales",
            F.coalesce(F.col("total_customers"), F.lit(0)).cast("bigint").alias("total_customers"),
            "total_quantity",
        )
    )
