"""Dealing large numpy columns out to hash ranges through Spark's shuffle.

Counting or matching billions of small keys is cheapest when a task sorts and
folds its own keys first and then sends each hash range ("shard") one packed
row. Spark moves the packed rows; the receiving task handles one range. Keys
are uniform 64-bit hashes and each sender folds repeats, so a key that fills
the corpus costs its shard one entry for each sender.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def shard_count(spark: SparkSession) -> int:
    """Number of hash ranges: the session's shuffle partitions, which grow with the data."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def packed_schema(*columns: str) -> str:
    return ", ".join(["shard int", *(f"{c} binary" for c in columns)])


def shard_edges(keys: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard's range begins and ends in ascending keys."""
    bounds = np.array([(i << 64) // shards for i in range(1, shards)], np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, bounds), [len(keys)]])


def pack(shards: int, by: np.ndarray | None = None, **columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row for each shard with keys: ascending hashes in ``by``, or else in the first column."""
    edges = shard_edges(next(iter(columns.values())) if by is None else by, shards)
    full = np.flatnonzero(np.diff(edges))
    if len(full):
        data = [pa.array(full.astype(np.int32))]
        for values in columns.values():
            data.append(pa.array([values[edges[s]:edges[s + 1]].tobytes() for s in full], pa.binary()))
        yield pa.RecordBatch.from_arrays(data, ["shard", *columns])


def unpack(column: pa.Array, kind: type) -> list[np.ndarray]:
    """The arrays that senders packed into a binary column."""
    return [np.frombuffer(x.as_buffer(), kind) for x in column]


def exchange(packed: DataFrame, shards: int) -> DataFrame:
    """Bring each shard's packed rows together in a partition of their own."""
    return packed.repartitionById(shards, "shard")
