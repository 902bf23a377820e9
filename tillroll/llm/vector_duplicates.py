"""Near-duplicate vectors by an exact range join in metric space.

Within a label, pivots divide the unit sphere into cells. A vector belongs to
the cell of its nearest pivot, its home, and is also sent to each cell that can
hold a vector within the search radius, by the triangle inequality. All
neighbours of a vector therefore reach its home, and cells are searched
independently. Each vector is compared once with what reached its home, so
overlapping cells cost copies, not comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.storage import stored

# Pivots that divide the sphere, and vectors of a cell that one task takes from either side.
PIVOTS = 8
BLOCK = 4096


def _unit(column: pa.Array) -> np.ndarray:
    rows = np.array(column.to_pylist(), np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _cells(known, radius: float):
    """Send each vector home, and to the cells that lie within reach."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            width = batch.column(3).to_numpy()
            for one in np.unique(width).tolist():
                part = batch.filter(pa.array(width == one))
                distance = np.arccos(np.clip(_unit(part.column(2)) @ known.value[one].T, -1, 1))
                row, cell = np.nonzero(distance <= distance.min(axis=1, keepdims=True) + 2 * radius + 1e-9)
                home = distance.argmin(axis=1)[row] == cell
                sent = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*sent.columns, pa.array(cell), pa.array(home)],
                                                 [*sent.schema.names, "cell", "home"])
    return run


def _search(cosine: float):
    """Count a block of home vectors' neighbours in a block of their cell, and link them up.

    Links come as one row for each vector, which names the smallest one that
    the block's links connect it with, not pair by pair.
    """
    def run(table: pa.Table) -> pa.Table:
        ids, copies, queries = (table[c].to_numpy() for c in ("id", "copies", "query"))
        unit = _unit(table["vector"].combine_chunks())
        one, other = np.flatnonzero(queries), np.flatnonzero(~queries)
        links, found = np.zeros(len(ids), np.int64), []
        for at in range(0, len(one), 512):
            rows = one[at:at + 512]
            a, b = np.nonzero(unit[rows] @ unit[other].T >= cosine)
            a, b = rows[a], other[b]
            differ = ids[a] != ids[b]
            a, b = a[differ], b[differ]
            np.add.at(links, a, copies[b])
            found.append(np.stack([a, b]))
        a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
        low, before = ids.copy(), None
        while before is None or (low != before).any():
            before = low.copy()
            np.minimum.at(low, a, low[b])
            np.minimum.at(low, b, low[a])
        some = np.unique(np.concatenate([a, b]))
        return pa.table({"a": ids[some], "b": low[some], "links": links[some]})
    return run


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors``.

    Rows of equal, non-null ``label`` link when the cosine of their
    ``embedding`` is ``cosine`` or more, in double precision. Vectors that are
    null, empty, zero, or hold a null or non-finite component link with
    nothing, and so do vectors of different lengths. A row with a null
    ``vec_id`` stands alone. Exact copies are folded before the search and each
    counts as a link. Other columns are ignored.
    """
    value = F.col("embedding").cast("array<double>")
    sound = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.exists(value, lambda x: x != 0)
             & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                          F.when(sound, value).alias("vector"))
    folded = stored(rows.where("vector is not null").groupBy("label", "vector").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")).select("id", "label", "vector", F.size("vector").alias("width"), "copies"))

    # One vector for each hash bucket; the bound is on pivots, not on the vectors searched.
    chosen = folded.groupBy("width", F.pmod(F.xxhash64("id"), F.lit(PIVOTS)).alias("pivot")).agg(
        F.min_by("vector", F.xxhash64("vector", "id")).alias("vector")).toArrow()
    pivots = {w: _unit(chosen.filter(pa.compute.equal(chosen["width"], w))["vector"].combine_chunks())
              for w in chosen["width"].unique().to_pylist()}
    known = vectors.sparkSession.sparkContext.broadcast(pivots)
    cells = folded.mapInArrow(_cells(known, float(np.arccos(cosine))),
                              "id long, label long, vector array<double>, width int, copies long, cell long, home boolean")

    key = ["label", "width", "cell"]
    sizes = cells.groupBy(*key).agg(
        F.ceil(F.count("*") / BLOCK).cast("long").alias("blocks"),
        F.ceil(F.count_if("home") / BLOCK).cast("long").alias("home_blocks"))
    dealt = cells.join(sizes, key)
    block = F.xxhash64("id")
    reached = dealt.where("home_blocks > 0").select(
        *key, "id", "vector", "copies", F.lit(False).alias("query"), F.pmod(block, F.col("blocks")).alias("block"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("home_blocks") - 1)).alias("home_block"))
    asking = dealt.where("home").select(
        *key, "id", "vector", "copies", F.lit(True).alias("query"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"),
        F.pmod(block, F.col("home_blocks")).alias("home_block"))
    found = stored(asking.union(reached).groupBy(*key, "block", "home_block").applyInArrow(
        _search(cosine), "a long, b long, links long"))

    linked = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("a", "b"))
    classes = (folded.select("label", "vector", F.col("id").alias("first"), "copies")
               .join(linked, F.col("first") == linked["node"], "left").drop("node")
               .join(groups, F.col("first") == groups["node"], "left").drop("node")
               .select("label", "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                       F.coalesce("component", "first").alias("component")))
    return rows.join(classes, ["label", "vector"], "left").select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.coalesce("component", "id") == F.col("id"), F.lit(True)).alias("kept"))
