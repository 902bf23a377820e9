"""Ingest daily sales CSV files as they arrive in a watched folder.

Each new file is checked line by line exactly as in a batch load
(:mod:`tillroll.plans.loads`). Accepted lines are added to the warehouse's
order-line table, which the analyses read, and rejected ones to its quarantine
table. A micro-batch is parsed once, into a staging copy that feeds both. Every
addition carries the query's id and the batch number, so a job stopped at any
point and started again takes in each file once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll.plans.loads import REJECTS_PREFIX, stage_lines
from tillroll.sources.tables import add_rows, drop_version
from tillroll.sources.uploads import check_text_lines, upload_text

TABLE = "fact_sales"


@dataclass(frozen=True)
class StreamPaths:
    """The watched folder, the warehouse to fill and where progress is kept."""

    watch: str
    warehouse: str
    checkpoint: str


def batch_key(spark: SparkSession, batch_id: int) -> str:
    """A name for the running micro-batch that a restart keeps."""
    return f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"


def _store_batch(warehouse: str):
    """A foreachBatch function that adds a batch of upload lines to the warehouse."""

    def store(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        key = batch_key(spark, batch_id)
        accepted, rejected, staging = stage_lines(check_text_lines(batch, TABLE), TABLE, warehouse)
        add_rows(rejected, warehouse, REJECTS_PREFIX + TABLE, key)
        add_rows(accepted, warehouse, TABLE, key)
        drop_version(spark, staging)

    return store


def start_sales_file_stream(
    spark: SparkSession,
    paths: StreamPaths,
    *,
    files_per_batch: int = 1000,
    available_now: bool = False,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start the ingestion.

    With ``available_now`` the query processes every file present and stops;
    otherwise it polls the folder every ``processing_time``.
    """
    text = (
        spark.readStream.option("lineSep", "\n")
        .option("maxFilesPerTrigger", files_per_batch)
        .option("pathGlobFilter", f"{TABLE}_*")
        .text(paths.watch)
    )
    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time}
    return (
        upload_text(text)
        .writeStream.foreachBatch(_store_batch(paths.warehouse))
        .option("checkpointLocation", paths.checkpoint)
        .trigger(**trigger)
        .start()
    )


def run_available(spark: SparkSession, paths: StreamPaths, *, files_per_batch: int = 1000) -> None:
    """Process every file now in the folder, then stop (a scheduled incremental run)."""
    start_sales_file_stream(spark, paths, files_per_batch=files_per_batch, available_now=True).awaitTermination()
