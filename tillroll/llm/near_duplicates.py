"""Near-duplicate documents by HyperMinHash sketches and exact verification.

A document is its set of distinct five-word shingles. Each of a sketch's
buckets keeps, of the smallest hash it saw, the number of leading zeros and the
next mantissa bits. Bands of compressed buckets propose families of documents;
inside a family a collision-corrected Jaccard estimate discards clear
non-matches, and links are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.shards import exchange, pack, packed_schema, shard_count, unpack
from tillroll.llm.storage import stored
from tillroll.llm.words import mix, shingles, words_of

SHINGLE = 5
MANTISSA = 10
# A pair with Jaccard similarity 0.85 misses all 44 bands of 8 buckets once in
# a million times, and one with 0.8 once in four thousand.
BANDS, ROWS = 44, 8
BUCKETS = BANDS * ROWS
# An estimate from 352 buckets strays by 0.12 once in hundreds of millions.
MARGIN = 0.12
# Shingles of one block of a family; larger families are compared block by block.
BLOCK = 2_000_000
_FACTORS = (mix(np.arange(1, BUCKETS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """Compressed buckets of one set: leading zeros and mantissa of each bucket's minimum."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    low = np.full(BUCKETS, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(short), 64):
        np.minimum(low, (short[at:at + 64, None] * _FACTORS).min(axis=0), out=low)
    length = np.frexp(low.astype(np.float64))[1]
    mantissa = (low.astype(np.uint64) << (33 - length).astype(np.uint64)) >> np.uint64(32 - MANTISSA)
    return ((32 - length) << MANTISSA | (mantissa & np.uint64((1 << MANTISSA) - 1)).astype(np.int64)).astype(np.uint16)


def estimate(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Jaccard similarity of a sketch with each row of ``others``.

    Buckets of different sets agree by chance when leading zeros and mantissa
    coincide; that share is taken off.
    """
    chance = 2.0 ** -MANTISSA / 2
    return ((others == one).mean(axis=1) - chance) / (1 - chance)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            part = batch.slice(at, 512)
            sets, rows = shingles(words_of(part.column(1)), SHINGLE)
            counts = np.diff(rows)
            prints, bands = [], []
            for i, n in enumerate(counts):
                if not n:
                    prints.append(None)
                    bands.append(None)
                    continue
                own = sets[rows[i]:rows[i + 1]]
                prints.append(np.array([own.sum(), mix(own).sum()], np.uint64).tobytes())
                words = sketch(own).reshape(BANDS, ROWS).copy().view(np.uint64)
                key = mix(mix(words[:, 0]) + words[:, 1] + np.arange(BANDS, dtype=np.uint64))
                bands.append(key.tobytes())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(counts.astype(np.int64)), pa.array(prints, pa.binary()),
                 pa.array(bands, pa.binary())], ["id", "n_shingles", "print", "bands"])


def _stars(key: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by key and node; also give each entry the smallest node of its key."""
    order = np.lexsort((node, key))
    key, node = key[order], node[order]
    new = np.ones(len(key), bool)
    new[1:] = key[1:] != key[:-1]
    first = np.flatnonzero(new)
    return key, node, node[first][np.cumsum(new) - 1] if len(key) else node


def _meetings(shards: int):
    """Link the documents that share a band within a task, and send on one entry for each band."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            key = np.concatenate(unpack(batch.column(1), np.uint64))
            node = np.repeat(batch.column(0).to_numpy(), BANDS)
            key, node, low = _stars(key, node)
            far = node != low
            links = np.unique(np.stack([node[far], low[far]], axis=1), axis=0)
            new = np.ones(len(key), bool)
            new[1:] = key[1:] != key[:-1]
            for packed in pack(shards, key=key[new], node=node[new]):
                yield packed
            if len(links):
                # Links already found travel to a shard of their own and pass through.
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(links[0, 0] % shards)], pa.int32()), pa.array([None], pa.binary()),
                     pa.array([links.astype(np.int64).tobytes()], pa.binary())], ["shard", "key", "node"])
    return run


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def out(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    keys, nodes = [], []
    for batch in batches:
        for key, node in zip(batch.column(1), batch.column(2), strict=True):
            values = np.frombuffer(node.as_buffer(), np.int64)
            if key.is_valid:
                keys.append(np.frombuffer(key.as_buffer(), np.uint64))
                nodes.append(values)
            else:
                pairs = values.reshape(-1, 2)
                yield out(pairs[:, 0], pairs[:, 1])
    if keys:
        _, node, low = _stars(np.concatenate(keys), np.concatenate(nodes))
        far = node != low
        links = np.unique(np.stack([node[far], low[far]], axis=1), axis=0)
        yield out(links[:, 0], links[:, 1])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            part = batch.slice(at, 512)
            sets, rows = shingles(words_of(part.column(2)), SHINGLE)
            own = [sets[rows[i]:rows[i + 1]] for i in range(part.num_rows)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(np.diff(rows)), pa.array([x.tobytes() for x in own]),
                 pa.array([sketch(x).tobytes() for x in own])], ["family", "id", "size", "members", "sketch"])


def _spanning_links(percent: int):
    """Links that connect all documents of a group which similar pairs connect.

    A search spreads from document to document over those not reached yet, so
    a large group of near copies is settled by comparing each member with the
    few that are still open, not with every other member.
    """
    def run(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        sketches = np.stack([np.frombuffer(x.as_buffer(), np.uint16) for x in table["sketch"]])
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["members"]]
        size = np.array([len(x) for x in sets])
        _, codes = np.unique(np.concatenate(sets), return_inverse=True)
        ends = np.cumsum(size)
        sets = [codes[e - n:e] for e, n in zip(ends, size, strict=True)]
        here = np.zeros(codes.max(initial=0) + 1, bool)
        unseen, links = np.ones(len(ids), bool), []
        for root in range(len(ids)):
            if not unseen[root]:
                continue
            unseen[root] = False
            edge = [root]
            while edge:
                one = edge.pop()
                open_ = np.flatnonzero(unseen)
                fits = np.minimum(size[open_], size[one]) * 100 >= percent * np.maximum(size[open_], size[one])
                open_ = open_[fits]
                if not len(open_):
                    continue
                open_ = open_[estimate(sketches[one], sketches[open_]) >= percent / 100 - MARGIN]
                here[sets[one]] = True
                for other in open_:
                    shared = np.count_nonzero(here[sets[other]])
                    if 100 * shared >= percent * (size[one] + size[other] - shared):
                        unseen[other] = False
                        edge.append(other)
                        links.append((ids[one], ids[other]))
                here[sets[one]] = False
        pairs = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})
    return run


def near_duplicates(docs: DataFrame, percent: int = 80, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Groups of documents whose shingle sets overlap by ``percent`` or more.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (smallest id reachable
    over links) and ``kept`` (the document is that smallest one), a row for
    each input row. ``percent`` may be 80 or more.

    Documents without words, null texts included, link with nothing. A row with
    a null id stands alone, with a null component, and is kept. Rows that repeat
    an id should repeat its text. Other columns are ignored.

    Exact copies are folded first. Families with more than ``BLOCK`` shingles
    are dealt out in blocks, and each pair of blocks is searched by its own
    task; no pair is skipped.
    """
    shards = shard_count(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    signed = stored(texts.mapInArrow(_sign, "id long, n_shingles long, print binary, bands binary"))

    copies = signed.where("print is not null and id is not null").groupBy("print")
    distinct = copies.agg(F.min("id").alias("node"), F.min("bands").alias("bands"))
    packed = distinct.select("node", "bands").mapInArrow(_meetings(shards), packed_schema("key", "node"))
    candidates = exchange(packed, shards).mapInArrow(_links, "a long, b long")
    families = stored(connected_components(candidates).select(F.col("component").alias("family"), "node"))

    members = (texts.join(families, texts.id == families.node).select("family", "id", "text")
               .mapInArrow(_full_sets, "family long, id long, size long, members binary, sketch binary")
               .dropDuplicates(["family", "id"]))
    members = stored(members)
    blocks = members.groupBy("family").agg(F.ceil(F.sum("size") / BLOCK).cast("int").alias("blocks"))
    dealt = (members.join(blocks, "family")
             .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))
    confirmed = dealt.groupBy("family", "low", "high").applyInArrow(_spanning_links(percent), "a long, b long")
    groups = connected_components(confirmed)

    labelled = (copies.agg(F.min("id").alias("node")).join(groups, "node", "left")
                .select("print", F.coalesce("component", "node").alias("component")))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return signed.join(labelled, "print", "left").select(
        F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One row of each group of near duplicates, that with the smallest ``doc_id``; all columns stay.

    Ids may repeat or be null: rows are told apart by a key of their own, and a
    row without an id is kept only if its whole group has none.
    """
    key = "row_key"
    while key in docs.columns:
        key += "_"
    rows = stored(docs.withColumn(key, F.monotonically_increasing_id()))
    groups = near_duplicates(rows, percent, key).select(F.col("doc_id").alias(key), "component_id")
    best = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", key))
    kept = groups.join(rows.select(key, "doc_id"), key).groupBy("component_id").agg(best.alias("best"))
    return rows.join(kept.select(F.col(f"best.{key}").alias(key)), key, "left_semi").select(docs.columns)
