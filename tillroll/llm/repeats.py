"""Passages that repeat an earlier one, found and cut out byte by byte.

Every string of ``WINDOW`` bytes is judged. Consecutive windows whose smallest
seed (a hash of 37 bytes) lies at the same place form a run, and equal windows
always fall into runs with equal seeds. A run that repeats an earlier one byte
for byte goes as a whole. Only the different runs that share a seed, such as the
edges of a repeated passage, are compared window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shards import exchange, pack, packed_schema, shard_count, unpack
from tillroll.llm.storage import stored
from tillroll.llm.words import mix, prefix_hash, span_hash, text_bytes

WINDOW, SEED = 100, 37
REACH = WINDOW - SEED + 1  # seeds in a window, a power of two
# Low bits of a seed that give way to its place while the smallest is sought.
PLACE = np.uint64((1 << 30) - 1)
# Bytes of text that a task hashes at a time.
BATCH = 1 << 21


def _slices(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """Rows in groups of about ``BATCH`` bytes of text."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BATCH, "right")) - 1)
            yield batch.slice(at, stop - at)
            at = stop


def runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Seed (mixed anew, as smallest ones lie close together), first window and number of windows of each run; runs keep within rows."""
    windows = len(data) - WINDOW + 1
    if windows <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    start = np.arange(len(data) - SEED + 1)
    seeds = span_hash(prefix_hash(data), start, start + SEED)
    low = (seeds & ~PLACE) | start.astype(np.uint64)
    step = 1
    while step < REACH:
        low = np.minimum(low[:-step], low[step:])
        step *= 2
    place = (low & PLACE).astype(np.int64)
    row = np.searchsorted(offsets, np.arange(windows), "right") - 1
    inside = np.arange(windows) + WINDOW <= offsets[row + 1]
    new = np.ones(windows, bool)
    new[1:] = (place[1:] != place[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    length = np.add.reduceat(inside.astype(np.int64), first)
    some = length > 0
    return mix(seeds[place[first]][some]), first[some], length[some]


def _first(hashes: list[np.ndarray], ids: np.ndarray, variant: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by hashes and place; which entries come first of their equals, and which repeat one at another place.

    An entry at the very place of the first one comes from a row that was loaded twice, and is neither.
    """
    order = np.lexsort((start, variant, ids, *hashes[::-1]))
    new, same = np.zeros(len(order), bool), np.ones(len(order), bool)
    new[:1] = True
    for x in hashes:
        new[1:] |= x[order][1:] != x[order][:-1]
    head = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    for x in (ids, variant, start):
        same &= x[order] == x[head]
    return order, new, ~same


def _send(shards: int, ids: np.ndarray, variant: np.ndarray, start: np.ndarray, length: np.ndarray,
          gone: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Stretches of windows, on their way back to the documents' own hash ranges."""
    key = mix(ids.astype(np.uint64) + variant.astype(np.uint64))
    order = np.argsort(key)
    yield from pack(shards, by=key[order], id=ids[order], variant=variant[order], start=start[order].astype(np.int32),
                    length=length[order].astype(np.int32), gone=gone[order])


def _settled(shards: int, columns: list[str], ids: np.ndarray, variant: np.ndarray, start: np.ndarray, length: np.ndarray,
             gone: np.ndarray) -> Iterator[pa.RecordBatch]:
    """What repeats within a task's own texts, joined up where it touches; it travels without a hash."""
    gone = np.sort(gone)
    ids, variant, start, length = (x[gone] for x in (ids, variant, start, length.astype(np.int64)))
    new = np.ones(len(gone), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (variant[1:] != variant[:-1]) | (start[1:] != start[:-1] + length[:-1])
    head = np.flatnonzero(new)
    if len(head):
        for sent in _send(shards, ids[head], variant[head], start[head], np.add.reduceat(length, head), np.ones(len(head), bool)):
            yield pa.RecordBatch.from_arrays(
                [sent.column(c) if c in sent.schema.names else pa.nulls(sent.num_rows, pa.binary()) for c in columns], columns)


def _pass_on(batches: Iterator[pa.RecordBatch], rest: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Send on what is settled already, and put all else into ``rest``."""
    for batch in batches:
        settled = pc.is_null(batch.column(1))
        rest.append(batch.filter(pc.invert(settled)))
        early = batch.filter(settled)
        if early.num_rows:
            gone = pa.array([b"\1" * (n // 4) for n in pc.binary_length(early.column("start")).to_pylist()], pa.binary())
            names = ["shard", "id", "variant", "start", "length"]
            yield pa.RecordBatch.from_arrays([*(early.column(c) for c in names), gone], [*names, "gone"])


RUNS = ["seed", "run", "id", "variant", "start", "length"]
WINDOWS = ["window", "id", "variant", "start", "length"]


def _seeds(shards: int):
    """The seeds of each task's runs, in hash order; of equal runs only the first is sent to be compared."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches, 2):
            data, offsets = text_bytes(part.column(2))
            seed, first, length = runs(data, offsets)
            row = np.searchsorted(offsets, first, "right") - 1
            text = span_hash(prefix_hash(data), first, first + length - 1 + WINDOW)
            ids, variant, start = part.column(0).to_numpy()[row], part.column(1).to_numpy()[row], first - offsets[row]
            order, new, copy = _first([seed, text], ids, variant, start)
            yield from _settled(shards, ["shard", *RUNS], ids, variant, start, length, order[copy])
            order = order[new]
            yield from pack(shards, seed=seed[order], run=text[order], id=ids[order], variant=variant[order],
                            start=start[order].astype(np.int32), length=length[order].astype(np.uint8))
    return run


def _gather(batches: Iterator[pa.RecordBatch], *kinds: type) -> list[np.ndarray]:
    """The packed columns of a shard, joined up."""
    parts: list[list[np.ndarray]] = [[np.zeros(0, k)] for k in kinds]
    for batch in batches:
        for column, kind, part in zip(batch.columns[1:], kinds, parts, strict=True):
            part += unpack(column, kind)
    return [np.concatenate(p) for p in parts]


def _by_document(gone: bool):
    """For each document its stretches (start, length) that are gone, or those yet to be compared."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, variant, start, length, flag = _gather(batches, np.int64, np.int64, np.int32, np.int32, np.bool_)
        some = np.flatnonzero(flag == gone)
        some = some[np.lexsort((start[some], variant[some], ids[some]))]
        ids, variant, spans = ids[some], variant[some], np.stack([start[some], length[some]], axis=1).astype(np.int32)
        new = (ids[1:] != ids[:-1]) | (variant[1:] != variant[:-1])
        edge = np.flatnonzero(np.concatenate([[True], new, [True]])) if len(ids) else np.zeros(1, np.int64)
        for at in range(0, len(edge) - 1, 1024):
            cut = edge[at:at + 1025]
            own = [spans[a:b].tobytes() for a, b in zip(cut[:-1], cut[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(ids[cut[:-1]]), pa.array(variant[cut[:-1]]), pa.array(own, pa.binary())],
                                             ["id", "variant", "spans"])
    return run


def _compare_runs(shards: int):
    """Runs that repeat an earlier one are gone; different runs with one seed remain to be compared."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        yield from _pass_on(batches, rest)
        seed, text, which, variant, start, length = _gather(iter(rest), np.uint64, np.uint64, np.int64, np.int64, np.int32, np.uint8)
        order, new, copy = _first([seed, text], which, variant, start)
        seed, which, variant, start, length = (x[order] for x in (seed, which, variant, start, length))
        first = np.flatnonzero(new)
        again = seed[first][1:] == seed[first][:-1]
        some = copy.copy()
        some[first[1:][again]] = some[first[:-1][again]] = True
        yield from _send(shards, which[some], variant[some], start[some], length[some], copy[some])
    return run


def _windows(shards: int):
    """Windows of the runs with a repeated seed, in hash order; of equal ones only the first is sent."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches, 2):
            data, offsets = text_bytes(part.column(2))
            seed, first, length = runs(data, offsets)
            wanted = [offsets[i] + np.frombuffer(spans, np.int32)[::2]
                      for i, spans in enumerate(part.column(3).to_pylist())]
            keep = np.isin(first, np.concatenate(wanted))
            seed, first, length = seed[keep], first[keep], length[keep]
            at = np.repeat(first, length) + np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
            window = span_hash(prefix_hash(data), at, at + WINDOW)
            row = np.searchsorted(offsets, at, "right") - 1
            ids, variant, start = part.column(0).to_numpy()[row], part.column(1).to_numpy()[row], at - offsets[row]
            one = np.ones(len(at), np.uint8)
            order, new, copy = _first([window], ids, variant, start)
            yield from _settled(shards, ["shard", *WINDOWS], ids, variant, start, one, order[copy])
            order = order[new]
            yield from pack(shards, window=window[order], id=ids[order], variant=variant[order],
                            start=start[order].astype(np.int32), length=one[order])
    return run


def _compare_windows(shards: int):
    """Windows that repeat an earlier one are gone."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        yield from _pass_on(batches, rest)
        window, which, variant, start, _ = _gather(iter(rest), np.uint64, np.int64, np.int64, np.int32, np.uint8)
        order, _, copy = _first([window], which, variant, start)
        later = order[copy]
        yield from _send(shards, which[later], variant[later], start[later], np.ones(len(later)), np.ones(len(later), bool))
    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist(), strict=True):
            text = text or b""
            cover = np.zeros(len(text) + 1, np.int32)
            start, length = np.frombuffer(spans or b"", np.int32).reshape(-1, 2).T
            np.add.at(cover, start, 1)
            np.subtract.at(cover, start + length - 1 + WINDOW, 1)
            gone = np.cumsum(cover)[:-1] > 0
            left = np.frombuffer(text, np.uint8)[~gone].tobytes()
            cuts = np.count_nonzero(np.diff(np.concatenate([[False], gone]).astype(np.int8)) == 1)
            rows.append((len(text), int(gone.sum()), int(cuts), left))
        size, removed, cuts, left = zip(*rows, strict=True) if rows else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(size, pa.int64()), pa.array(removed, pa.int64()), pa.array(cuts, pa.int64()),
             pa.array(left, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Each text without the bytes of any 100-byte string that starts earlier too.

    Earlier means in a document with a smaller ``doc_id``, or further up in the
    same one; overlaps count, and strings are judged on the texts as given.
    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (stretches cut
    out) and ``kept``, the remaining UTF-8 bytes, for each row. Null and empty
    texts keep nothing and lose nothing. A row with a null id is neither cut nor
    compared. Rows that repeat both id and text count as one, and each gets its
    result. Different texts with one id are different documents, in the order of
    a hash. Other columns are ignored.
    """
    shards = shard_count(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    # ``variant`` tells texts apart where one id has several, and is 0 elsewhere.
    print_ = F.xxhash64("text")
    several = stored(texts.where("id is not null").groupBy("id").agg(F.min(print_).alias("low"), F.max(print_).alias("high"))
                     .where("low <> high").select("id", F.lit(True).alias("several")))
    texts = texts.join(several, "id", "left").select("id", F.when(F.col("several"), print_).otherwise(0).alias("variant"), "text")
    long = texts.where((F.octet_length("text") >= WINDOW) & F.col("id").isNotNull())
    found, stretches = packed_schema("id", "variant", "start", "length", "gone"), "id long, variant long, spans binary"
    packed = long.mapInArrow(_seeds(shards), packed_schema(*RUNS))
    by_run = stored(exchange(packed, shards).mapInArrow(_compare_runs(shards), found))
    open_ = exchange(by_run, shards).mapInArrow(_by_document(False), stretches)
    packed = texts.join(open_, ["id", "variant"]).select("id", "variant", "text", "spans").mapInArrow(
        _windows(shards), packed_schema(*WINDOWS))
    by_window = exchange(packed, shards).mapInArrow(_compare_windows(shards), found)
    gone = exchange(by_run.union(by_window), shards).mapInArrow(_by_document(True), stretches)
    return texts.join(gone, ["id", "variant"], "left").select("id", "text", "spans").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
