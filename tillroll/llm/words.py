"""Vectorised words: hashes of the words of whole Arrow columns of text.

Texts are read as UTF-8 bytes straight from Arrow's buffers. ``A-Z`` are
lower-cased, words are runs of bytes between separators (by default blank and
0x09-0x0D), and each word becomes a 64-bit hash. Everything is numpy over the whole batch, so a
document of any length costs the same per byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_STEP = 1 << 16

BLANKS = np.zeros(256, bool)
BLANKS[[0x20, *range(0x09, 0x0E)]] = True
# Everything in ASCII but letters and digits; other alphabets count as letters.
PUNCTUATION = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
NOT_LETTERS = np.array([b < 0x80 and not chr(b).isalpha() for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def mix(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit values so that every bit depends on every input bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


# A random value for each byte, and powers of the base for one block of bytes.
_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWER = _powers(_BASE, _STEP)
_BACK = _powers(_INVERSE, _STEP)
_POWER_STEP = np.uint64(pow(int(_BASE), _STEP, 1 << 64))
_BACK_STEP = np.uint64(pow(int(_INVERSE), _STEP, 1 << 64))


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash of bytes; ``span_hash`` reads any span from it."""
    n = len(data)
    blocks = -(-n // _STEP)
    power = (_powers(_POWER_STEP, max(1, blocks))[:, None] * _POWER[None, :]).reshape(-1)[:n]
    power *= _BYTE[data]
    out = np.zeros(n + 1, np.uint64)
    np.cumsum(power, out=out[1:])
    return out


def span_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes in each span, the same wherever the span lies."""
    blocks = -(-len(prefix) // _STEP)
    step = _powers(_BACK_STEP, max(1, blocks))
    return mix((prefix[end] - prefix[start]) * _BACK[start % _STEP] * step[start // _STEP]
               + (end - start).astype(np.uint64))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offsets of its rows; null rows are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    if data is None:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: int, limit: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose texts hold about ``limit`` bytes, so that memory does not hang on long rows."""
    at, ends = 0, text_bytes(batch.column(column))[1][1:]
    while at < batch.num_rows:
        stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + limit, "right")))
        yield batch.slice(at, stop - at)
        at = stop


@dataclass
class Words:
    """Words of a batch in text order.

    ``hashes``, ``start`` and ``end`` (byte positions in the batch) have one
    entry for each word; the words of row i are ``rows[i]:rows[i + 1]``.
    ``stems`` hashes the first bytes of each word, where asked for.
    """

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    rows: np.ndarray
    stems: np.ndarray | None = None

    def row_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def words_of(column: pa.Array, separators: np.ndarray = BLANKS, stem: int = 0, lower: bool = True) -> Words:
    """Hash every word of every row of a text column.

    ``separators`` marks the bytes that part words: ``BLANKS``, ``PUNCTUATION`` or ``NOT_LETTERS``.
    With ``stem``, the first ``stem`` bytes of each word are hashed as well.
    Without ``lower``, words that differ in case stay apart.
    """
    data, offsets = text_bytes(column)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(offsets), np.int64), none.astype(np.uint64))
    inside = ~separators[data]
    # A word also ends where its row ends.
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    first[edges] = inside[edges]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    ends = offsets[1:][offsets[1:] > 0] - 1
    last[ends] = inside[ends]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    prefix = prefix_hash(LOWER[data] if lower else data)
    stems = span_hash(prefix, start, np.minimum(end, start + stem)) if stem else None
    return Words(span_hash(prefix, start, end), start, end, np.searchsorted(start, offsets), stems)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's distinct runs of ``size`` words, sorted within the row.

    A row with fewer words gives its whole word sequence as one; a row without
    words gives none. Returns the hashes and the offsets of the rows.
    """
    n, counts = len(words.hashes), np.diff(words.rows)
    total = np.maximum(counts - size + 1, np.minimum(counts, 1))
    row = np.repeat(np.arange(len(counts)), total)
    first = words.rows[:-1][row] + np.arange(len(row)) - np.repeat(np.cumsum(total) - total, total)
    stop = words.rows[1:][row]
    out = np.zeros(len(row), np.uint64)
    for k in range(size):
        at = first + k
        here = at < stop
        term = words.hashes[np.minimum(at, max(0, n - 1))] if n else out
        out = np.where(here, mix(out + term + np.uint64(k + 1)), out)
    order = np.lexsort((out, row))
    out, row = out[order], row[order]
    new = np.ones(len(out), bool)
    new[1:] = (out[1:] != out[:-1]) | (row[1:] != row[:-1])
    return out[new], np.searchsorted(row[new], np.arange(len(counts) + 1))
