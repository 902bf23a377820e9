"""Spark session settings suited to the warehouse jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on; all are standard Spark SQL options.
RECOMMENDED_CONF = {
    # Re-plan at runtime: coalesce small shuffle partitions, split skewed
    # join partitions, switch to broadcast joins when a side turns out small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Dates are calendar dates; keep any timestamp arithmetic in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Streaming state (distinct buyers per month) lives in RocksDB, off-heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tillroll",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A SparkSession with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
