"""Rules of quality for documents, applied as a short-circuit cascade.

Every rule rejects on a count or two of the text. On a sample of each partition the
rules are timed and their rejections counted; then they run in the order of
rejections for each second, and a document that one rule rejects is not measured
for the next. The order changes the work and never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import BLANKS, Words, mix, prefix_hash, slices, span_hash, text_bytes, words_of

# Words of a window that must not stand twice in a text.
WINDOW = 8
# Rows of each partition that the rules are tried on.
SAMPLE = 200

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[np.frombuffer(b"#*$%&|<>", np.uint8)] = True


class Texts:
    """Some texts with their words; ``only`` narrows them to fewer rows."""

    def __init__(self, column: pa.Array) -> None:
        self.column, self.words = column, words_of(column, lower=False)
        self.data, self.offsets = text_bytes(column)

    def only(self, rows: np.ndarray) -> Texts:
        """The texts of these rows, ascending, without finding their words again."""
        if len(rows) == len(self.column):
            return self
        part = object.__new__(Texts)
        part.column = self.column.take(pa.array(rows))
        part.data, part.offsets = text_bytes(part.column)
        counts = np.diff(self.words.rows)[rows]
        ends = np.concatenate([[0], np.cumsum(counts)])
        at = np.repeat(self.words.rows[rows] - ends[:-1], counts) + np.arange(ends[-1])
        moved = np.repeat(part.offsets[:-1] - self.offsets[rows], counts)
        part.words = Words(self.words.hashes[at], self.words.start[at] + moved, self.words.end[at] + moved, ends)
        return part

    def sums(self, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Sum of ``values`` over each row."""
        return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[offsets])


def n_words(texts: Texts) -> np.ndarray:
    return np.diff(texts.words.rows)


def word_chars(texts: Texts) -> np.ndarray:
    """Characters within words: the bytes that begin one."""
    return texts.sums(~BLANKS[texts.data] & ((texts.data & 0xC0) != 0x80), texts.offsets)


def n_symbols(texts: Texts) -> np.ndarray:
    return texts.sums(_SYMBOLS[texts.data], texts.offsets)


def _seen_before(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys stand further up, and which ones further down."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    before, after = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    before[order[1:]], after[order[:-1]] = same, same
    return before, after


def n_dup_lines(texts: Texts) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    breaks = np.flatnonzero(texts.data == 0x0A)
    # A line begins with its text or after a break, and ends at the next break or with its text.
    start = np.unique(np.concatenate([texts.offsets[:-1], breaks + 1]))
    end = np.minimum(np.append(breaks, len(texts.data))[np.searchsorted(breaks, start)],
                     texts.offsets[1:][np.minimum(np.searchsorted(texts.offsets, start, "right") - 1, len(texts.column) - 1)])
    start, end = start[end > start], end[end > start]
    worded = np.searchsorted(texts.words.start, end) > np.searchsorted(texts.words.start, start)
    start, end = start[worded], end[worded]
    row = np.searchsorted(texts.offsets, start, "right") - 1
    before, _ = _seen_before(mix(span_hash(prefix_hash(texts.data), start, end) + row.astype(np.uint64)))
    return np.bincount(row, before, len(texts.column)).astype(np.int64)


def n_repeat_words(texts: Texts) -> np.ndarray:
    """Words in windows of ``WINDOW`` words that stand twice or more in their text, the first ones too."""
    words, row = texts.words.hashes, texts.words.row_of()
    at = np.flatnonzero(row[WINDOW - 1:] == row[:len(row) - WINDOW + 1]) if len(row) >= WINDOW else np.zeros(0, np.int64)
    key = row[at].astype(np.uint64)
    for k in range(WINDOW):
        key = mix(key + words[at + k])
    before, after = _seen_before(key)
    twice = at[before | after]
    depth = np.zeros(len(words) + 1, np.int64)
    depth[twice] += 1
    depth[twice + WINDOW] -= 1
    return texts.sums(np.cumsum(depth[:-1]) > 0, texts.words.rows)


MEASURES: dict[str, Callable[[Texts], np.ndarray]] = {
    f.__name__: f for f in (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)}


@dataclass(frozen=True)
class Rule:
    """Rejects a text where ``rejects``, a function of the named measures' values, is true."""

    name: str
    measures: tuple[str, ...]
    rejects: Callable[..., np.ndarray]


RULES = (
    Rule("too short", ("n_words",), lambda words: words < 20),
    Rule("repeated passages", ("n_repeat_words", "n_words"), lambda repeated, words: 100 * repeated > 30 * words),
    Rule("repeated lines", ("n_dup_lines", "n_words"), lambda lines, words: 10 * lines > words),
    Rule("symbols", ("n_symbols", "n_words"), lambda symbols, words: 10 * symbols > words),
    Rule("word length", ("word_chars", "n_words"), lambda chars, words: (chars < 2 * words) | (chars > 15 * words)),
)


class _Measured:
    """Values of the measures for some texts, found only for the rows that ask."""

    def __init__(self, texts: Texts) -> None:
        self.texts, self.values = texts, {"n_words": n_words(texts)}

    def get(self, name: str, rows: np.ndarray) -> np.ndarray:
        known = self.values.setdefault(name, np.full(len(self.texts.column), -1, np.int64))
        new = rows[known[rows] < 0]
        if len(new):
            known[new] = MEASURES[name](self.texts.only(new))
        return known[rows]

    def rejected(self, rule: Rule, rows: np.ndarray) -> np.ndarray:
        return rule.rejects(*(self.get(m, rows) for m in rule.measures))


def try_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample: int = SAMPLE) -> DataFrame:
    """``rule``, ``seconds`` and ``rejected`` of each rule on the first ``sample`` rows of every partition.

    A task stops reading there, so the trial costs little however long the table is.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = sample
        for batch in batches:
            for part in slices(batch.slice(0, left), 0):
                texts = Texts(part.column(0))
                every = np.arange(len(part))
                for n, rule in enumerate(rules):
                    measured, began = _Measured(texts), time.perf_counter()
                    rejected = int(measured.rejected(rule, every).sum())
                    yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([time.perf_counter() - began]), pa.array([rejected])],
                                                     ["rule", "seconds", "rejected"])
            left -= len(batch)
            if left <= 0:
                return

    tried = docs.select(F.col("text").cast("string")).mapInArrow(run, "rule long, seconds double, rejected long")
    return tried.groupBy("rule").agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected"))


def ordered_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample: int = SAMPLE) -> tuple[Rule, ...]:
    """The rules by rejections for each second on a sample, the most first; as given where there is no row."""
    gain = {row["rule"]: row["rejected"] / max(row["seconds"], 1e-9) for row in try_rules(docs, rules, sample).collect()}
    return tuple(rules[n] for n in sorted(range(len(rules)), key=lambda n: -gain.get(n, 0)))


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, report: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``kept`` and ``failed`` of every document.

    ``failed`` names the rule that rejected it, the first in the order used; it is
    NULL for kept ones. ``report`` adds the named measures of the whole text; what
    the cascade has not measured for a document is measured then.

    Null and empty texts have no words and are too short. Each row is judged by
    itself, so repeated rows and ids give equal verdicts; other columns are ignored.
    """
    cascade = ordered_rules(docs, rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                measured, every = _Measured(Texts(part.column(1))), np.arange(len(part))
                failed, left = np.full(len(part), -1), every
                for n, rule in enumerate(cascade):
                    rejected = measured.rejected(rule, left)
                    failed[left[rejected]] = n
                    left = left[~rejected]
                names = pa.array([rule.name for rule in cascade], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(failed < 0), names.take(pa.array(failed, mask=failed < 0)),
                     *(pa.array(measured.get(name, every)) for name in report)], ["doc_id", "kept", "failed", *report])

    columns = "".join(f", {name} long" for name in report)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, f"doc_id long, kept boolean, failed string{columns}")


def drop_low_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` without the rows that a rule rejects; all columns stay."""
    cascade, at = ordered_rules(docs, rules), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, at):
                measured, left = _Measured(Texts(part.column(at))), np.arange(len(part))
                for rule in cascade:
                    left = left[~measured.rejected(rule, left)]
                yield part.take(pa.array(left))

    return docs.mapInArrow(run, docs.schema)
