"""Storing intermediate results where every executor can read them."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """A new folder name in the session's checkpoint folder.

    A cluster names one on shared storage in ``spark.checkpoint.dir``, so what
    is written there outlives executors. Only a local session without that
    setting gets a temporary folder.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = context.getConf().get("spark.checkpoint.dir")
        if not folder:
            if not context.master.startswith("local") or context.master.startswith("local-cluster"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="tillroll-")
        context.setCheckpointDir(folder)
    return f"{context.getCheckpointDir()}/{uuid.uuid4()}"


def stored(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` once and cut its lineage: write it to the shared folder and read it back."""
    spark, folder = frame.sparkSession, shared_folder(frame.sparkSession)
    frame.write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)
