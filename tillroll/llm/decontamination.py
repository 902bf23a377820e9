"""Benchmark items that leaked into documents, found by greedy string tiling.

A document and a benchmark item are compared if they share as many runs of three
words as the least coverage takes:
the longest run of words found in both is marked, then the longest one left,
until only runs under three words remain. The marked share of the item tells
how much of it the document gives away, also when its parts were reordered.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import PUNCTUATION, mix, words_of

TILE = 3
# Items of fewer words than this must occur whole.
WHOLE = 6
COVERAGE = 0.8
# Characters of benchmark text that are compared in one pass over the documents.
BLOCK_CHARS = 16_000_000


def running_hash(words: np.ndarray, size: int) -> np.ndarray:
    """Karp-Rabin hash of every run of ``size`` words, moved on word by word."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[k:len(words) - size + 1 + k]
    return mix(out)


def _meetings(keys: np.ndarray, at: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every (position in ``wanted``, entry of ``at``) whose hashes agree; ``keys`` ascend."""
    first, last = np.searchsorted(keys, wanted), np.searchsorted(keys, wanted, "right")
    hit = np.flatnonzero(last > first)
    n = (last - first)[hit]
    offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    return np.repeat(hit, n), at[np.repeat(first[hit], n) + offset]


def tiles(document: np.ndarray, item: np.ndarray, shortest: int = TILE) -> list[tuple[int, int, int]]:
    """Non-overlapping common runs, longest first, as (start in document, start in item, length)."""
    shortest = max(1, min(shortest, len(item)))
    hashes = running_hash(item, shortest)
    order = np.argsort(hashes, kind="stable")
    i, j = _meetings(hashes[order], order, running_hash(document, shortest))
    order = np.lexsort((i, i - j))
    i, j = i[order], j[order]
    # Neighbouring hits on one diagonal belong to one longer match.
    new = np.ones(len(i), bool)
    new[1:] = (i[1:] - j[1:] != i[:-1] - j[:-1]) | (i[1:] != i[:-1] + 1)
    first = np.flatnonzero(new)
    length = np.diff(np.append(first, len(i))) + shortest - 1
    heap = [(-int(n), int(a), int(b)) for n, a, b in zip(length, i[first], j[first], strict=True)]
    heapq.heapify(heap)
    marked_document, marked_item, found = np.zeros(len(document), bool), np.zeros(len(item), bool), []
    while heap and not marked_item.all():
        n, a, b = heapq.heappop(heap)
        n = -n
        free = ~(marked_document[a:a + n] | marked_item[b:b + n])
        if free.all():
            marked_document[a:a + n] = marked_item[b:b + n] = True
            found.append((a, b, n))
            continue
        # What earlier tiles left of this match competes again at its new length.
        edges = np.flatnonzero(np.diff(np.concatenate([[False], free, [False]])))
        for start, stop in edges.reshape(-1, 2):
            if stop - start >= shortest:
                heapq.heappush(heap, (-int(stop - start), a + int(start), b + int(start)))
    return found


@dataclass
class _Items:
    """Benchmark items as word hashes, and their seeds of each length in hash order.

    A seed is a run of words that a tile begins with, with its item and how often it stands there.
    """

    ids: np.ndarray
    words: list[np.ndarray]
    seeds: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]


def _items(table: pa.Table) -> _Items:
    words = words_of(table["text"], PUNCTUATION)
    own = [words.hashes[a:b] for a, b in zip(words.rows[:-1], words.rows[1:], strict=True)]
    seeds: dict[int, list] = {}
    for k, item in enumerate(own):
        size = len(item) if len(item) < WHOLE else TILE
        if size:
            hashes, counts = np.unique(running_hash(item, size), return_counts=True)
            seeds.setdefault(size, []).append((hashes, np.full(len(hashes), k), counts))
    joined = {}
    for size, found in seeds.items():
        keys, items, counts = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.argsort(keys, kind="stable")
        joined[size] = keys[order], items[order], counts[order]
    return _Items(table["item_id"].to_numpy(), own, joined)


def _leaks(texts: pa.Array, items: _Items, coverage: float) -> list[tuple[int, int, int, float]]:
    """Row, item, covered words and coverage of every item that a text gives away."""
    words = words_of(texts, PUNCTUATION)
    lengths = np.array([len(item) for item in items.words], np.int64)
    pairs = set()
    for size, (keys, owner, counts) in items.seeds.items():
        hashes = running_hash(words.hashes, size)
        where = np.flatnonzero(keys[np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)] == hashes)
        row = np.searchsorted(words.rows, where, "right") - 1
        inside = where + size <= words.rows[row + 1]
        # A seed that a text repeats counts once.
        row, hashes = row[inside], hashes[where[inside]]
        order = np.lexsort((hashes, row))
        row, hashes = row[order], hashes[order]
        new = np.ones(len(row), bool)
        new[1:] = (np.diff(row) != 0) | (hashes[1:] != hashes[:-1])
        which, seed = _meetings(keys, np.arange(len(keys)), hashes[new])
        pair, place = np.unique(row[new][which] * len(lengths) + owner[seed], return_inverse=True)
        # Tiles of ``size`` words or more that cover the item's share begin with at least this many seeds.
        enough = np.bincount(place, counts[seed], len(pair)) * size >= coverage * lengths[pair % len(lengths)]
        pairs |= {divmod(p, len(lengths)) for p in pair[enough].tolist()}
    found = []
    for row, item in sorted(pairs):
        text = words.hashes[words.rows[row]:words.rows[row + 1]]
        covered = sum(n for _, _, n in tiles(text, items.words[item]))
        if covered >= coverage * len(items.words[item]):
            found.append((row, items.ids[item], covered, covered / len(items.words[item])))
    return found


def _compare(known, coverage: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                found = _leaks(part.column(1), known.value, coverage)
                if found:
                    row, item, covered, share = zip(*found, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0).take(pa.array(row)), pa.array(item, pa.int64()), pa.array(covered, pa.int64()),
                         pa.array(share, pa.float64())], ["doc_id", "item_id", "covered_words", "coverage"])
    return run


def _without_leaks(known, coverage: float, column: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                clean = np.ones(part.num_rows, bool)
                clean[[row for row, *_ in _leaks(part.column(column), known.value, coverage)]] = False
                yield part.filter(pa.array(clean))
    return run


def _blocks(benchmark: DataFrame) -> Iterator[Broadcast]:
    """The benchmark's items in blocks of about ``BLOCK_CHARS`` characters, each sent to all tasks."""
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    blocks = 1 + int(items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    for block in range(blocks):
        table = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        yield benchmark.sparkSession.sparkContext.broadcast(_items(table))


def leaked_items(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """``doc_id``, ``item_id``, ``covered_words`` and ``coverage`` for every item a document gives away.

    An item counts once at least ``coverage`` of its words are tiled. Words are
    compared in lower case and without punctuation. Items under six words must
    occur whole. Null, empty and wordless texts match nothing; repeated rows of
    either table are each reported. Other columns are ignored.

    The benchmark is held in memory in blocks of ``BLOCK_CHARS`` characters;
    a larger one takes one more pass over the documents for each further block.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    out = None
    for known in _blocks(benchmark):
        found = texts.mapInArrow(_compare(known, coverage),
                                 "doc_id long, item_id long, covered_words long, coverage double")
        out = found if out is None else out.union(found)
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """``docs`` without the rows whose text gives away a benchmark item; all columns stay.

    Each row is judged by its own text, so ids may be null or repeat.
    """
    column, schema = docs.columns.index("text"), docs.schema
    for known in _blocks(benchmark):
        docs = docs.mapInArrow(_without_leaks(known, coverage, column), schema)
    return docs
