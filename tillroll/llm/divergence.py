"""How far the sources of a corpus differ in their words, language by language.

Each task folds the whole documents of its partition into stripes: for every
term of a language, the number of documents and of occurrences by source. Full
stripes are passed on and merge by key, so a term that fills the corpus costs
one row for each task. The merged stripes give the divergences directly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import stored
from tillroll.llm.words import LOWER, NOT_LETTERS, mix, slices, text_bytes, words_of

# Documents of a language that must hold a term for it to count.
LEAST_DOCUMENTS = 10
# Terms reported for each source.
TOP_TERMS = 10
# Shares of a term are whole numbers of this part.
SCALE_STEPS, SCALE_STEP = 3, 1000
# Entries that a task's stripes hold before they are passed on.
ENTRIES = 1 << 20

_KEYS = ["lang", "term", "source"]


def _entries(part: pa.RecordBatch) -> pa.Table:
    """Documents and occurrences of each term, source and language among some documents."""
    texts = part.column(2)
    words = words_of(texts, NOT_LETTERS)
    groups = pa.table([part.column(0), part.column(1)], ["lang", "source"])
    every = groups.group_by(["lang", "source"], use_threads=False).aggregate([])
    names = {pair: n for n, pair in enumerate(zip(every["lang"].to_pylist(), every["source"].to_pylist(), strict=True))}
    group = np.array([names[pair] for pair in zip(*(c.to_pylist() for c in part.columns[:2]), strict=True)], np.int64)
    row = words.row_of()
    key = mix(words.hashes + group[row].astype(np.uint64))
    order = np.argsort(key, kind="stable")
    new = np.ones(len(key), bool)
    new[1:] = key[order][1:] != key[order][:-1]
    # Rows ascend within a key, so each change of row is another document.
    another = new.copy()
    another[1:] |= np.diff(row[order]) != 0
    first = np.flatnonzero(new)
    documents = np.add.reduceat(another, first, dtype=np.int64) if len(first) else first
    occurrences = np.diff(np.append(first, len(key)))
    at = order[first]
    data = LOWER[text_bytes(texts)[0]]
    size = words.end[at] - words.start[at]
    ends = np.concatenate([[0], np.cumsum(size)])
    spelt = data[np.repeat(words.start[at] - ends[:-1], size) + np.arange(ends[-1])]
    terms = pa.Array.from_buffers(pa.large_string(), len(at), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(spelt)])
    owner = pa.array(group[row[at]])
    return pa.table([every["lang"].take(owner), terms.cast(pa.string()), every["source"].take(owner),
                     pa.array(documents), pa.array(occurrences)], [*_KEYS, "documents", "occurrences"])


def _folded(held: list[pa.Table]) -> pa.Table:
    sums = pa.concat_tables(held).group_by(_KEYS, use_threads=False).aggregate([("documents", "sum"), ("occurrences", "sum")])
    return sums.rename_columns([*_KEYS, "documents", "occurrences"])


def folded_stripes(batches: Iterator[pa.RecordBatch], limit: int = ENTRIES) -> Iterator[pa.RecordBatch]:
    """Fold a partition's documents; a row is a term with its counts by source.

    Once more than ``limit`` entries are held, they are passed on and folding starts anew.
    """
    def passed(table: pa.Table) -> Iterator[pa.RecordBatch]:
        rows = table.group_by(["lang", "term"], use_threads=False).aggregate(
            [(c, "list") for c in ("source", "documents", "occurrences")])
        yield from rows.rename_columns(["lang", "term", "sources", "documents", "occurrences"]).to_batches(1 << 16)

    held, size = [], 0
    for batch in batches:
        for part in slices(batch, 2):
            held.append(_entries(part))
            size += len(held[-1])
            if size > 2 * limit:
                held = [_folded(held)]
                size = len(held[0])
                if size > limit:
                    yield from passed(held[0])
                    held, size = [], 0
    if held:
        yield from passed(_folded(held))


def merged_stripes(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """``lang``, ``term`` and ``counts`` (occurrences by source) of terms in ``least`` documents of their language.

    ``docs`` has ``lang``, ``source`` and ``text`` without nulls.
    """
    stripes = docs.select("lang", "source", "text").mapInArrow(
        folded_stripes, "lang string, term string, sources array<string>, documents array<long>, occurrences array<long>")
    # One exchange by term serves both groupings.
    entries = stripes.repartition("lang", "term").select(
        "lang", "term", F.inline(F.arrays_zip("sources", "documents", "occurrences")).alias("source", "documents", "occurrences"))
    merged = entries.groupBy("lang", "term", "source").agg(F.sum("documents").alias("documents"), F.sum("occurrences").alias("occurrences"))
    return merged.groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "occurrences")).alias("counts"),
    ).where(F.col("documents") >= least).select("lang", "term", "counts")


def _share(count: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """One more than the whole billionths that ``count + 2`` is of ``total``, by long division within 64 bits."""
    whole, rest = np.divmod(np.asarray(count, np.int64) + 2, total)
    for _ in range(SCALE_STEPS):
        digit, rest = np.divmod(rest * SCALE_STEP, total)
        whole = whole * SCALE_STEP + digit
    return whole + 1


def _apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _emit(sources: dict[str, list[str]], totals: dict[str, np.ndarray]):
    """Divergences of stripes: a sum for each pair of sources, and a row for each term that a source favours.

    ``totals`` holds the smoothed number of occurrences of each source of a language, that of the language last.
    """
    place = {lang: {source: n for n, source in enumerate(names)} for lang, names in sources.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            rows = defaultdict(list)
            for n, lang in enumerate(batch.column(0).to_pylist()):
                rows[lang].append(n)
            for lang, every in rows.items():
                names, width = sources[lang], len(sources[lang])
                step = max(1, (1 << 22) // (width + 1))
                for low in range(0, len(every), step):
                    part = batch.take(pa.array(every[low:low + step]))
                    counts = np.zeros((len(part), width + 1), np.int64)
                    entries = part.column(2).flatten()
                    term = np.repeat(np.arange(len(part)), part.column(2).value_lengths().to_numpy())
                    counts[term, [place[lang][s] for s in entries.field(0).to_pylist()]] = entries.field(1).to_numpy()
                    counts[:, -1] = counts.sum(axis=1)
                    share = _share(counts, totals[lang])
                    own = sums.setdefault(lang, np.zeros((width, width), np.int64))
                    for n in range(width - 1):
                        own[n, n + 1:] += _apart(share[:, n, None], share[:, n + 1:-1]).sum(axis=0)
                    term, source = np.nonzero((counts[:, :-1] > 0) & (share[:, :-1] > share[:, -1:]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(term), pa.string()), pa.array(names, pa.string()).take(pa.array(source)),
                         pa.array(["term"] * len(term), pa.string()), part.column(1).take(pa.array(term)),
                         pa.array(_apart(share[term, source], share[term, -1]))], ["lang", "source", "part", "item", "value"])
        for lang, own in sums.items():
            first, second = np.nonzero(~np.eye(len(own), dtype=bool))
            names = pa.array(sources[lang], pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(first), pa.string()), names.take(pa.array(first)), pa.array(["pair"] * len(first), pa.string()),
                 names.take(pa.array(second)), pa.array((own + own.T)[first, second])], ["lang", "source", "part", "item", "value"])
    return run


def source_divergence(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """How far each source of a language lies from the others, and by which terms.

    Terms are runs of letters (all characters beyond ASCII count as letters) with
    ``A-Z`` lower-cased. A language keeps those in ``least`` of its documents or
    more. A source's share of a term is one more than the whole billionths that
    its occurrences plus two make of all its occurrences plus two for each term.
    Two shares p and q lie (p - q)^2 / (p + q) apart, rounded down.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part
    ``pair`` has every other source of the language as ``item``, with the sum over all
    kept terms; part ``term`` has the ``top`` terms that the source uses more than
    its language as a whole. Ranks go by value, then by ``item`` in byte order.

    Nulls count as empty strings. A source without terms has its pairs; a source
    alone in its language has none. Each row is a document, repeated rows too.
    The result has a row for every two sources of a language, and only that list
    of sources, not the terms, is held by Spark's driver.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    stripes = stored(merged_stripes(texts, least))
    found = stripes.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("occurrences").alias("occurrences"))
    groups = texts.select("lang", "source").distinct().join(found, ["lang", "source"], "left").fillna(0)
    kept = {row["lang"]: row["terms"] for row in stripes.groupBy("lang").agg(F.count("*").alias("terms")).collect()}
    sources, totals = defaultdict(list), defaultdict(list)
    for row in groups.orderBy("lang", "source").collect():
        sources[row["lang"]].append(row["source"])
        totals[row["lang"]].append(row["occurrences"])
    smoothed = {lang: np.array([*own, sum(own)], np.int64) + 2 * kept.get(lang, 0) for lang, own in totals.items()}
    emitted = stripes.mapInArrow(_emit(dict(sources), smoothed), "lang string, source string, part string, item string, value long")
    # Pairs of a language without kept terms are zero apart.
    names = groups.select("lang", "source")
    pairs = names.join(names.withColumnRenamed("source", "item"), "lang").where("source <> item").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    values = emitted.where("part = 'pair'").unionByName(pairs).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    terms = emitted.where("part = 'term'").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return values.withColumn("rank", F.row_number().over(order)).unionByName(terms)
