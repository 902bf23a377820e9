"""Toxicity from the odds of expressions, with discounts and backoff after Kneser and Ney.

Discounted counts tell how much likelier a word after the word before it is in toxic
texts than in ordinary ones. They back off to the word's continuation counts, then
to those of the letters it begins with (which catches inflected and compounded
forms), then to what both classes share. Unlike in a language model, the classes'
chances are not modelled apart: the backoff works on their ratio. How far each
expression backs off depends on how surely its counts differ from what the backoff
expects, so rare expressions are quiet unless they all point one way. Every
expression is kept. A document's score comes from the sum of its log-ratios,
normalised by length and calibrated to a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.labelled import labelled_sample
from tillroll.llm.logistic import fit_logistic, logistic
from tillroll.llm.storage import stored
from tillroll.llm.words import PUNCTUATION, Words, mix, words_of

# Labelled documents of each class that a model is learnt from, at most.
SAMPLE = 4000
# Taken off each count and given to the backoff.
DISCOUNT = 0.75
# Bytes that a word begins with.
STEM = 5


# Kinds of counts.
STEMS, WORDS, PAIRS = range(3)


def _before(words: Words) -> np.ndarray:
    """Hash of the word before each word, 0 at the start of a text."""
    before = np.concatenate([[np.uint64(0)], words.hashes[:-1]]).astype(np.uint64)[:len(words.hashes)]
    before[words.rows[:-1][np.diff(words.rows) > 0]] = 0
    return before


def _pair(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(mix(before + np.uint64(1)) + word)


def _once(rows: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Positions of the first occurrence of each key in each row."""
    order = np.lexsort((keys, rows))
    new = np.ones(len(keys), bool)
    new[1:] = (keys[order][1:] != keys[order][:-1]) | (rows[order][1:] != rows[order][:-1])
    return order[new]


@dataclass
class Ratios:
    """Log-likelihood ratios, toxic against ordinary, by ascending hash."""

    keys: np.ndarray
    values: np.ndarray

    def find(self, keys: np.ndarray, otherwise: np.ndarray | float = 0.0) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(keys)) + otherwise
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.values[at], otherwise)


@dataclass
class ToxicityModel:
    """What each stem, each word, and each word after the one before it tells about the class."""

    stems: Ratios
    words: Ratios
    pairs: Ratios
    weights: np.ndarray

    def features(self, words: Words) -> np.ndarray:
        """Log-likelihood ratio of each row, toxic against ordinary, divided by its length and by the root of that."""
        pair = _pair(_before(words), words.hashes)
        rows, size = words.row_of(), len(words.rows) - 1
        first = _once(rows, pair)
        rows, pair = rows[first], pair[first]
        ratio = self.pairs.find(pair, self.words.find(words.hashes[first], self.stems.find(words.stems[first])))
        total, n = np.bincount(rows, ratio, size), np.maximum(1, np.bincount(rows, minlength=size))
        return np.column_stack([total / n, total / np.sqrt(n)])

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        found = self.features(words_of(texts, PUNCTUATION, STEM))
        return logistic(found @ self.weights[:-1] + self.weights[-1])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many ordinary and toxic texts each stem, word and pair occurs, added up for each slice.

    ``part`` is the word's stem, or for pairs the word before.
    """
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            part = batch.slice(at, 512)
            words, label = words_of(part.column(0), PUNCTUATION, STEM), part.column(1).to_numpy()
            rows, before, none = words.row_of(), _before(words), np.zeros(len(words.hashes), np.uint64)
            for kind, keys, head, word in ((STEMS, words.stems, words.stems, none), (WORDS, words.hashes, words.stems, words.hashes),
                                           (PAIRS, _pair(before, words.hashes), before, words.hashes)):
                first = _once(rows, keys)
                every, one, place = np.unique(keys[first], return_index=True, return_inverse=True)
                toxic = np.bincount(place, label[rows[first]], len(every)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(every), kind, np.int32)), pa.array(head[first][one].view(np.int64)),
                     pa.array(word[first][one].view(np.int64)), pa.array(np.bincount(place, minlength=len(every)) - toxic),
                     pa.array(toxic)], ["kind", "part", "word", "ordinary", "toxic"])


def _odds(counts: np.ndarray, expected: np.ndarray, expressions: int) -> np.ndarray:
    """Log-odds of the toxic class for expressions with these (ordinary, toxic) counts.

    ``expected`` are the log-odds that the backoff gives. An expression's own
    counts weigh as much as it is likely that they follow odds of their own,
    if one in all ``expressions`` of its kind is expected to.
    """
    n, share = counts.sum(axis=1), logistic(np.clip(expected, -30, 30))
    both = np.column_stack([1 - share, share])
    factorial = np.concatenate([[0], np.cumsum(np.log(np.arange(1, n.max(initial=0) + 1)))])
    chance = factorial[n] - factorial[counts].sum(axis=1) + (counts * np.log(both)).sum(axis=1)
    weight = logistic(-np.log(n + 1) - chance - np.log(max(1, expressions)))[:, None]
    kept = np.maximum(counts - DISCOUNT, 0)
    own = (kept + (n - kept.sum(axis=1))[:, None] * both) / np.maximum(n, 1)[:, None]
    ordinary, toxic = (weight * own + (1 - weight) * both).T
    return np.log(toxic) - np.log(ordinary)


def _ratios(table: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` and ``ratio`` of a table of expressions.

    ``table`` has the counts ``ordinary`` and ``toxic``, ``backoff`` (the ratio that the
    shorter expression gives) and ``given`` (that of the word before, which is told already).
    """
    ordinary, toxic, expressions = table.agg(F.sum("ordinary"), F.sum("toxic"), F.count("*")).first()
    usual = float(np.log(((toxic or 0) + 0.5) / ((ordinary or 0) + 0.5)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ordinary, toxic, backoff, before = (c.to_numpy() for c in batch.columns[-4:])
            given = usual + before
            ratio = _odds(np.column_stack([ordinary, toxic]), given + backoff, expressions) - given
            yield pa.RecordBatch.from_arrays([*batch.columns[:-4], pa.array(ratio)], [*keep, "ratio"])

    return table.select(*keep, "ordinary", "toxic", "backoff", "given").mapInArrow(
        run, ", ".join(f"{c} long" for c in keep) + ", ratio double")


def _gathered(table: DataFrame) -> Ratios:
    """A table of ``word`` (with ``before`` for pairs) and ``ratio``, as 12 bytes for each expression."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [c.to_numpy() for c in batch.columns]
            keys = columns[0].view(np.uint64) if len(columns) == 2 else _pair(*(c.view(np.uint64) for c in columns[:2]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([keys.tobytes()]), pa.array([columns[-1].astype(np.float32).tobytes()])], ["keys", "ratios"])

    packed = table.mapInArrow(pack, "keys binary, ratios binary").toArrow()
    keys, ratios = (np.concatenate([np.zeros(0, kind), *(np.frombuffer(x.as_buffer(), kind) for x in packed[c])])
                    for c, kind in (("keys", np.uint64), ("ratios", np.float32)))
    order = np.argsort(keys)
    return Ratios(keys[order], ratios[order])


def _learn(texts: DataFrame) -> ToxicityModel:
    """Both classes' models from ``text`` and ``label``.

    The counts stay in Spark; only each expression's hash and ratio are gathered.
    """
    if texts.select("label").distinct().count() < 2:
        texts = texts.limit(0)
    counts = stored(texts.select("text", "label").mapInArrow(
        _count, "kind int, part long, word long, ordinary long, toxic long").groupBy("kind", "part", "word").agg(
        F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")))
    classes, none = ("ordinary", "toxic"), F.lit(0.0)

    def capped(table: DataFrame) -> DataFrame:
        # In how many contexts each class has a word. Texts that copy each other add none, and
        # one long text adds many, so the lower of contexts and texts counts.
        return table.withColumns({c: F.least(c, f"{c}_contexts") for c in classes})

    pairs = counts.where(F.col("kind") == PAIRS).select(F.col("part").alias("before"), "word", *classes)
    contexts = pairs.groupBy("word").agg(*(F.count_if(F.col(c) > 0).alias(f"{c}_contexts") for c in classes))
    words = counts.where(F.col("kind") == WORDS).drop("kind").join(contexts, "word")
    above = words.groupBy("part").agg(*(F.sum(f"{c}_contexts").alias(f"{c}_contexts") for c in classes))
    stems = counts.where(F.col("kind") == STEMS).select("part", *classes).join(above, "part")
    stem = stored(_ratios(capped(stems).withColumns({"backoff": none, "given": none}), ["part"]))
    backed = capped(words).join(stem.withColumnRenamed("ratio", "backoff"), "part").withColumn("given", none)
    single = stored(_ratios(backed, ["word"]))
    told = single.select(F.col("word").alias("before"), F.col("ratio").alias("given"))
    given = pairs.join(single.withColumnRenamed("ratio", "backoff"), "word").join(told, "before", "left").fillna(0.0, ["given"])
    return ToxicityModel(_gathered(stem), _gathered(single), _gathered(_ratios(given, ["before", "word"])), np.zeros(3))


def train_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE) -> ToxicityModel:
    """Learn from at most ``per_class`` toxic and as many ordinary documents of ``labels.toxic``.

    Three quarters of them, by a hash of the text, give the two models, the
    rest the calibration. Without labelled documents every text scores one half.
    """
    sample = stored(labelled_sample(docs, labels, "toxic", per_class))
    checks = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    model = _learn(sample.where(~checks))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                found = model.features(words_of(part.column(0), PUNCTUATION, STEM))
                yield pa.RecordBatch.from_arrays([part.column(1), part.column(2), *(pa.array(f) for f in found.T)],
                                                 ["label", "importance", "mean", "root"])

    held = sample.where(checks).mapInArrow(features, "label int, importance double, mean double, root double").toArrow()
    # Rows may come in any order; a fixed one gives the same weights each time.
    label, importance, mean, root = (held.sort_by([(c, "ascending") for c in held.column_names])[c].to_numpy()
                                     for c in held.column_names)
    model.weights = fit_logistic(np.column_stack([mean, root]), label, importance)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability that the whole text is toxic, for each row.

    Null and empty texts have no evidence and score what the calibration gives
    a neutral text. Repeated rows score alike; other columns are ignored.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = known.value
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(model.score(part.column(1)))],
                                                 ["doc_id", "score"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(score, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more; all columns stay."""
    known = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 512):
                part = batch.slice(low, 512)
                yield part.filter(pa.array(known.value.score(part.column(at)) < threshold))

    return docs.mapInArrow(keep, docs.schema)
