"""Text quality by compression against dictionaries of good and bad text.

A zstandard dictionary built from good texts compresses good text better than
one built from bad texts, and the reverse. The difference of the two compressed
sizes, as a share of the text's size, is calibrated to a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.labelled import labelled_sample
from tillroll.llm.logistic import fit_logistic, logistic

# Labelled documents of each class that the dictionaries and the calibration see, at most.
SAMPLE = 3000
DICTIONARY_BYTES = 1 << 17
LEVEL = 1
# Texts are compressed in pieces, so that a long one cannot serve as its own dictionary.
PIECE = 1 << 11


def _dictionary(texts: list[bytes]) -> bytes:
    """A dictionary of the typical strings of whole texts; of the raw texts where there are too few to train one."""
    pieces = [t[at:at + PIECE] for t in texts for at in range(0, len(t), PIECE)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[:DICTIONARY_BYTES]


@dataclass
class QualityModel:
    """Dictionaries of bad and good text, and the calibration of their difference."""

    dictionaries: list[bytes]
    weights: np.ndarray

    def features(self, texts: list[bytes]) -> np.ndarray:
        """For each text how much smaller the good dictionary makes it, and its size with either."""
        press = [zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False,
                                          write_dict_id=False) if d else zstandard.ZstdCompressor(level=LEVEL)
                 for d in self.dictionaries]
        out = np.zeros((len(texts), 3))
        for i, text in enumerate(texts):
            if text:
                bad, good = (sum(len(p.compress(text[at:at + PIECE])) for at in range(0, len(text), PIECE)) for p in press)
                out[i] = 10 * (bad - good) / len(text), bad / len(text), good / len(text)
        return out

    def score(self, texts: list[bytes]) -> np.ndarray:
        return logistic(self.features(texts) @ self.weights[:-1] + self.weights[-1])


def train_quality(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE) -> QualityModel:
    """Learn from at most ``per_class`` good and as many bad documents of ``labels.quality``.

    Half of them build the dictionaries, the other half the calibration.
    Without labelled documents every text scores one half.
    """
    rows = labelled_sample(docs, labels, "quality", per_class).toArrow()
    texts = [t.encode() for t in rows["text"].to_pylist()]
    label, importance = rows["label"].to_numpy(), rows["importance"].to_numpy()
    check = np.array([sum(t[:64]) % 2 == 0 for t in texts], bool)
    model = QualityModel([_dictionary([texts[i] for i in np.flatnonzero(~check & (label == k))]) for k in (0, 1)],
                         np.zeros(4))
    some = np.flatnonzero(check)
    if len(some):
        model.weights = fit_logistic(model.features([texts[i] for i in some]), label[some], importance[some])
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability that the whole text is good, for each row.

    Null and empty texts score as the calibration rates a text without
    evidence. Repeated rows score alike; other columns are ignored.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                texts = part.column(1).cast(pa.binary()).fill_null(b"").to_pylist()
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(known.value.score(texts))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, score double")
