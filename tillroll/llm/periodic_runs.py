"""Periodic runs of words, found in a Re-Pair grammar of each text.

A run is a stretch of words that repeats with a period, four times or more, such
as a navigation bar or a looping generator leaves behind. The words are
compressed to a grammar by replacing frequent pairs with new symbols. Every run
crosses the boundary between the two halves of some symbol, so each symbol's
boundary is searched once and what it holds is translated to all places where
the symbol stands. Pieces of one run then merge to the longest.

Everything is numpy over the texts of a whole Arrow batch. A text stays in one
task; its work grows with its length times the logarithm of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import mix, slices, text_bytes, words_of

# Times that a run repeats its period at least, and its words at least.
REPEATS, WORDS = 4, 6
# Two primes below 2^31 and a base for each, for comparing stretches of words.
_FIELDS = ((2147483647, 1103515245), (2147483629, 69069069))


class Stretches:
    """Compares any two stretches of a word sequence in constant time."""

    def __init__(self, words: np.ndarray) -> None:
        n, self.tables = len(words), []
        for prime, base in _FIELDS:
            power, top = np.ones(1, np.int64), base
            while len(power) <= n:
                power = np.concatenate([power, power * top % prime])
                top = top * top % prime
            value = (words % np.uint64(prime)).astype(np.int64) * power[:n] % prime
            sums = np.zeros(n + 1, np.int64)
            np.cumsum(value, out=sums[1:])
            self.tables.append((prime, power, sums % prime))

    def equal(self, first: np.ndarray, shift: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether the ``size`` words from ``first`` on equal those that stand ``shift`` later."""
        same = np.ones(len(first), bool)
        for prime, power, sums in self.tables:
            one = (sums[first + size] - sums[first]) % prime * power[shift] % prime
            same &= one == (sums[first + shift + size] - sums[first + shift]) % prime
        return same

    def reach(self, at: np.ndarray, shift: np.ndarray, limit: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words from ``at`` on (or, with ``back``, before it) equal those ``shift`` later, up to ``limit``."""
        low, high = np.zeros(len(at), np.int64), limit.astype(np.int64)
        for _ in range(int(limit.max(initial=0)).bit_length()):
            middle = (low + high + 1) >> 1
            same = self.equal(at - middle if back else at, shift, middle)
            low, high = np.where(same, middle, low), np.where(same, high, np.maximum(middle - 1, low))
        return low


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ``counts`` things each: whose each one is, and its number among them."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)


def _segments(words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the words that may lie in a run, and the stretch that each belongs to.

    Three words in a row within a run stand again one period away, so the
    nearest such place bounds the period from below, and a stretch that is too
    short for that period can hold no run.
    """
    n = len(words)
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    inside = np.zeros(n, bool)
    inside[:-2] = row[2:] == row[:-2]
    at = np.flatnonzero(inside)
    key = mix(mix(mix(words[at] + row[at].astype(np.uint64)) + words[at + 1]) + words[at + 2])
    order = np.argsort(key, kind="stable")
    gap = np.where(key[order][1:] == key[order][:-1], np.diff(at[order]), n)
    nearest = np.full(len(at), n, np.int64)
    nearest[order] = np.minimum(np.append(gap, n), np.insert(gap, 0, n))[:len(at)]
    need = np.maximum(WORDS, REPEATS * nearest)
    while True:
        held = np.zeros(n, bool)
        for k in range(3):
            held[at + k] = True
        kept = np.flatnonzero(held)
        new = np.ones(len(kept), bool)
        new[1:] = (np.diff(kept) > 1) | (np.diff(row[kept]) > 0)
        segment = np.cumsum(new) - 1
        size = np.zeros(n, np.int64)
        size[kept] = np.bincount(segment, minlength=1)[segment] if len(kept) else 0
        fits = need <= size[at]
        if fits.all():
            return kept, segment
        at, need = at[fits], need[fits]


def _chosen_pairs(pairs: np.ndarray, segment: np.ndarray) -> np.ndarray:
    """Which neighbours to replace by one symbol: the frequent pairs first, none overlapping.

    A pair gives way to a neighbouring pair that is at least twice as frequent;
    among pairs alike in that, a hash of the pair decides, the same at every place.
    Once no pair occurs twice, each stretch is halved by pairing it up.
    """
    whole = segment[1:] == segment[:-1]
    known, place, counts = np.unique(pairs[whole], return_inverse=True, return_counts=True)
    rank = np.full(len(pairs), -1, np.int64)
    if counts.max(initial=0) > 1:
        size = np.floor(np.log2(counts)).astype(np.int64)
        order = np.lexsort((mix(known), size))
        ranks = np.empty(len(known), np.int64)
        ranks[order] = np.arange(len(known))
        rank[whole] = np.where(counts > 1, ranks, -1)[place]
    else:
        rank[whole] = 0
    # The same pair in a row (one symbol repeated, or all pairs alike) is taken at every other place.
    first = np.ones(len(rank), bool)
    first[1:] = rank[1:] != rank[:-1]
    start = np.flatnonzero(first)
    level = np.concatenate([[-1], rank[start], [-1]])
    top = (level[1:-1] > level[:-2]) & (level[1:-1] > level[2:]) & (level[1:-1] >= 0)
    plateau = np.cumsum(first) - 1
    return top[plateau] & ((np.arange(len(rank)) - start[plateau]) % 2 == 0)


def _symbols(words: np.ndarray, segment: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Build the grammar; for each round the new symbols' number, start, middle and end at every place."""
    symbol = np.unique(words, return_inverse=True)[1].astype(np.uint64)
    start = np.arange(len(words))
    stop = start + 1
    while len(symbol) > 1:
        pairs = symbol[:-1] * np.uint64(int(symbol.max()) + 1) + symbol[1:]
        left = np.flatnonzero(_chosen_pairs(pairs, segment))
        if not len(left):
            return
        new, number = np.unique(pairs[left], return_inverse=True)
        yield number, start[left], start[left + 1], stop[left + 1]
        # Symbols are numbered anew, so that a pair of them fits in 64 bits.
        symbol[left] = np.uint64(int(symbol.max()) + 1) + number.astype(np.uint64)
        stop[left] = stop[left + 1]
        stays = np.ones(len(symbol), bool)
        stays[left + 1] = False
        symbol, start, stop, segment = symbol[stays], start[stays], stop[stays], segment[stays]
        symbol = np.unique(symbol, return_inverse=True)[1].astype(np.uint64)


def _crossing(text: np.ndarray, same: Stretches, low: np.ndarray, middle: np.ndarray, high: np.ndarray):
    """Runs across the middle of each symbol: its number, and the run's start, end and period.

    At least two periods lie on one side of the middle, and the two words around
    it stand again one period to that side.
    """
    found = []
    for side in (1, -1):
        room = (high - middle) // 2 if side > 0 else (middle - low) // 2
        owner, period = _spread(np.minimum(room, (high - low) // REPEATS))
        period += 1
        at = middle[owner]
        there = at + side * period
        hit = (text[at] == text[np.minimum(there, len(text) - 1)]) & (text[at - 1] == text[there - 1])
        # For the left side the two words' earlier place must lie in the symbol as well.
        hit &= there - 1 >= low[owner]
        owner, period, at = owner[hit], period[hit], at[hit]
        first = at if side > 0 else at - 2 * period
        square = same.equal(first, period, period)
        owner, period, first = owner[square], period[square], first[square]
        end = first + period + same.reach(first, period, high[owner] - first - period)
        begin = first - same.reach(first, period, first - low[owner], back=True)
        long = end - begin >= np.maximum(WORDS, REPEATS * period)
        found.append(np.stack([owner[long], begin[long], end[long], period[long]]))
    owner, begin, end, period = np.concatenate(found, axis=1)
    # A stretch also repeats with every multiple of its period; the smallest counts.
    order = np.lexsort((period, end, begin, owner))
    owner, begin, end, period = (x[order] for x in (owner, begin, end, period))
    new = np.ones(len(owner), bool)
    new[1:] = (np.diff(owner) != 0) | (np.diff(begin) != 0) | (np.diff(end) != 0)
    return owner[new], begin[new], end[new], period[new]


def find_runs(words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All maximal runs of a batch of word sequences: row, start, length and period, in that order.

    ``words`` are 64-bit word hashes; those of row i are ``rows[i]:rows[i + 1]``.
    """
    kept, segment = _segments(words, rows) if len(words) >= WORDS else (np.zeros(0, np.int64),) * 2
    text = words[kept]
    same, pieces = Stretches(text), [np.zeros((3, 0), np.int64)]
    for number, low, middle, high in _symbols(text, segment):
        order = np.argsort(number, kind="stable")
        count = np.bincount(number)
        first = order[np.cumsum(count) - count]
        owner, begin, end, period = _crossing(text, same, low[first], middle[first], high[first])
        # Every place of the symbol holds the same runs.
        run, nth = _spread(count[owner])
        place = order[(np.cumsum(count) - count)[owner[run]] + nth]
        shift = low[place] - low[first][owner[run]]
        pieces.append(np.stack([begin[run] + shift, end[run] + shift, period[run]]))
    begin, end, period = np.concatenate(pieces, axis=1)
    size = end - begin
    start = kept[begin]
    row = np.searchsorted(rows, start, "right") - 1
    order = np.lexsort((-size, start, period, row))
    row, start, size, period = (x[order] for x in (row, start, size, period))
    # A piece of a run lies within the whole run, which starts no later.
    group = np.zeros(len(row), np.int64)
    group[1:] = np.cumsum((np.diff(row) != 0) | (np.diff(period) != 0))
    reach = start + size + group * (len(words) + 1)
    whole = np.ones(len(row), bool)
    whole[1:] = reach[1:] > np.maximum.accumulate(reach)[:-1]
    row, start, size, period = row[whole], start[whole] - rows[row[whole]], size[whole], period[whole]
    order = np.lexsort((period, start, row))
    return row[order], start[order], size[order], period[order]


def _collapsed(texts: pa.Array, rows: np.ndarray, row: np.ndarray, start: np.ndarray, size: np.ndarray,
               period: np.ndarray) -> list[bytes]:
    """Each text's words joined by one blank, without those that a run repeats."""
    depth = np.zeros(rows[-1] + 1, np.int64)
    np.add.at(depth, rows[row] + start + period, 1)
    np.add.at(depth, rows[row] + start + size, -1)
    stays = np.cumsum(depth) == 0
    data, offsets = text_bytes(texts)
    out, looped = [], set(row.tolist())
    for n in range(len(texts)):
        words = data[offsets[n]:offsets[n + 1]].tobytes().split()
        if n in looped:
            words = [words[i] for i in np.flatnonzero(stays[rows[n]:rows[n + 1]])]
        out.append(b" ".join(words))
    return out


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, 1):
            texts = part.column(1)
            words = words_of(texts, lower=False)
            row, start, size, period = find_runs(words.hashes, words.rows)
            runs = pa.StructArray.from_arrays([pa.array(start), pa.array(size), pa.array(period)], fields=list(_RUN))
            edges = pa.array(np.searchsorted(row, np.arange(len(part) + 1)).astype(np.int32))
            kept = _collapsed(texts, words.rows, row, start, size, period)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(np.diff(words.rows)), pa.ListArray.from_arrays(edges, runs),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every whole text, and the text without their repetitions.

    Words are what blanks, tabs and line ends part; their case counts. A run is
    a stretch of six words or more that repeats its smallest period four times
    or more and that neither neighbouring word continues.

    Returns ``doc_id``, ``n_words``, ``runs`` (structs of ``start``, the number of
    the first word from 0, ``length`` and ``period``, by start, then period) and
    ``collapsed`` (the words joined by one blank, each run cut to its first period).
    A null or empty text has no words, no runs and an empty ``collapsed``.
    Each row is judged by itself, so repeated rows and ids give equal results;
    other columns are ignored.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _search, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """What :func:`periodic_runs` finds, one row for each document, with digests in place of texts.

    ``n_runs``, then ``start``, ``length``, ``period`` and ``exponent_milli`` (1000 times
    length by period) of the run that repeats most often, NULL without a run, then the
    SHA-256 of all runs (a line ``start,length,period`` each) and of the collapsed text.
    """
    def better(best: Column, run: Column) -> Column:
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    def line(run: Column) -> Column:
        return F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))

    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    return periodic_runs(docs).withColumn("best", F.reduce("runs", none, better)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
