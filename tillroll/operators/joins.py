"""Join helpers for fact-to-dimension lookups.

Dimensions grow with the fact table, so neither side is assumed small. Joins
carry no hints, except where :mod:`tillroll.operators.entity` looks up the keys of
a large dimension: Spark broadcasts a side by its measured bytes, and otherwise
shuffles and splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def key_multiplicity(dim: DataFrame, key: str, *attrs: str) -> DataFrame:
    """Rows of ``dim`` with a non-NULL ``key``, grouped by key and ``attrs``,
    with ``copies``: how many dimension rows share those values.

    A fact line joined to a dimension matches every row with its key, so an
    aggregate over joined lines equals the per-key aggregate times ``copies``
    for sums, and is unchanged for minimums, maximums and distinct counts.
    """
    return (
        dim.where(F.col(key).isNotNull())
        .groupBy(key, *attrs)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
