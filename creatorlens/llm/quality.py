"""Text quality from compressed sizes.

Two zstandard dictionaries are built, one from passages of good texts and one
from bad ones. A text is compressed passage by passage with each of them: it
comes out smaller with the dictionary of the texts it resembles. The difference
relative to the text's size, with the ratio reached without any dictionary, is
turned into a probability by a logistic curve fitted on labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.llm.frames import text_or_empty
from creatorlens.llm.labelled import held_out, training_texts

#: Texts of each label that dictionaries and curve are fitted with, at most.
SAMPLE_PER_CLASS = 2000
PASSAGE = 1024  # bytes compressed at a time, so that the dictionary and not the text itself tells
DICTIONARY = 64 * 1024
LEVEL = 3


def _passages(text: str) -> list[bytes]:
    data = text.encode("utf-8", "replace")
    return [data[i:i + PASSAGE] for i in range(0, len(data), PASSAGE)]


def _dictionary(texts: Sequence[str]) -> bytes:
    """A trained dictionary, or the texts' own beginnings where there are too few to train one."""
    samples = [p for t in texts for p in _passages(t)]
    try:
        return zstandard.train_dictionary(DICTIONARY, samples, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY]


@dataclass
class SizeModel:
    """Both dictionaries and the logistic curve over the size features."""

    good: bytes
    bad: bytes
    weights: np.ndarray = field(default_factory=lambda: np.zeros(6))
    mean: np.ndarray = field(default_factory=lambda: np.zeros(5))
    scale: np.ndarray = field(default_factory=lambda: np.ones(5))

    def compressors(self):
        own = []
        for data in (self.good, self.bad):
            d = zstandard.ZstdCompressionDict(data)
            d.precompute_compress(level=LEVEL)
            own.append(zstandard.ZstdCompressor(dict_data=d, write_content_size=False, write_dict_id=False))
        return *own, zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)

    def probability(self, features: np.ndarray) -> np.ndarray:
        x = (features - self.mean) / self.scale
        return 1 / (1 + np.exp(-np.clip(x @ self.weights[1:] + self.weights[0], -30, 30)))


def size_features(text: str, compressors) -> list[float]:
    """Relative size difference, its square, the ratio without a dictionary, its square, and their product."""
    passages = _passages(text)
    if not passages:
        return [0.0] * 5
    good, bad, plain = (sum(len(c.compress(p)) for p in passages) for c in compressors)
    length = sum(map(len, passages))
    difference, ratio = (bad - good) / (bad + good), plain / (length + 16 * len(passages))
    return [difference, difference ** 2, ratio, ratio ** 2, difference * ratio]


def fit(texts: Sequence[str], labels: Sequence[int], prior: float | None = None, rounds: int = 25) -> SizeModel:
    """Build the dictionaries from half of the texts and fit the curve on the other half.

    ``prior`` is the share of good texts to expect where the texts were drawn evenly from both labels.
    """
    y = np.array(labels, float)
    first = np.arange(len(texts)) % 2 == 0
    pick = lambda v: [t for t, l, f in zip(texts, labels, first) if f and l == v]
    model = SizeModel(_dictionary(pick(1)), _dictionary(pick(0)))
    y = y[~first]
    if not len(y) or y.min() == y.max():
        return model
    compressors = model.compressors()
    x = np.array([size_features(t, compressors) for t, f in zip(texts, first) if not f])
    model.mean, model.scale = x.mean(0), x.std(0) + 1e-9
    x = np.c_[np.ones(len(x)), (x - model.mean) / model.scale]
    weight = np.where(y == 1, (prior or y.mean()) / y.mean(), (1 - (prior or y.mean())) / (1 - y.mean()))
    for _ in range(rounds):  # Newton steps with a little shrinkage
        p = 1 / (1 + np.exp(-np.clip(x @ model.weights, -30, 30)))
        ridge = np.eye(x.shape[1]) * 0.01 * len(y) / 100
        gradient = x.T @ (weight * (y - p)) - ridge @ model.weights
        model.weights = model.weights + np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge, gradient)
    return model


def _scorer(model: SizeModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = model.compressors()
        for b in batches:
            features = [size_features(t.as_py(), compressors) for t in b.column(b.num_columns - 1)]
            features = np.array(features, float).reshape(-1, 5)
            scores = np.where(features.any(1), model.probability(features), 0.0)
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], pa.array(scores)], ["doc_id", "held_out", "score"])

    return run


def score_quality(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS,
                  threshold: float = 0.3) -> DataFrame:
    """Quality of every whole text of ``docs`` (doc_id, text) as ``labels`` (doc_id, quality) marks it.

    Returns per row doc_id, held_out (never used for fitting), score (0 to 1, the
    probability of a good text) and predicted (1 from ``threshold``). The score depends on the
    text alone; null and empty texts score 0. Without labels of both kinds every other score is 0.5. Other columns are ignored; an empty table gives an empty result.
    """
    share = labels.filter(~held_out()).agg(F.avg(F.col("quality").cast("double"))).first()[0]
    examples = training_texts(docs, labels, "quality", per_class)
    model = fit([t for t, _ in examples], [v for _, v in examples], share)
    return docs.select("doc_id", held_out().alias("held_out"), text_or_empty().alias("text")).mapInArrow(
        _scorer(model), f"doc_id {dict(docs.dtypes)['doc_id']}, held_out boolean, score double").withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
