"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """``text``, ``label`` (0 or 1) and ``importance`` of at most ``per_class`` documents of each class.

    ``importance`` is the number of labelled documents that each one stands for.

    Documents are picked by a hash of their id, so the sample does not depend
    on the order of the rows. Rows with a null id, label or text, or a label
    other than 0 and 1, are not used; a repeated id counts once.
    """
    known = labels.select(F.col("doc_id"), F.col(label).cast("int").alias("label")).where("doc_id is not null")
    known = known.dropDuplicates(["doc_id"])
    order = F.xxhash64("doc_id")
    picked = (known.where("label = 0").orderBy(order).limit(per_class)
              .union(known.where("label = 1").orderBy(order).limit(per_class)))
    classes = known.groupBy("label").agg(F.greatest(F.lit(1.0), F.count("*") / per_class).alias("importance"))
    # At most two classes of ``per_class`` ids, so the documents need no shuffle.
    chosen = F.broadcast(picked.join(classes, "label"))
    return (docs.select("doc_id", "text").where("text is not null").join(chosen, "doc_id")
            .select("text", "label", "importance"))


def held_out(id_column: str, parts: int):
    """True for the documents that models must not learn from: one in ``parts``, by a checksum of the id."""
    return F.crc32(F.col(id_column).cast("string")) % parts == 0
