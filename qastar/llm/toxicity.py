"""Toxicity scores by FTRL-proximal logistic regression over hashed word features.

Features are single words, pairs of neighbours and pairs with one word between
(skip-grams), each also over stems, the first letters of words, so that inflected
forms share weight. They are hashed into a fixed number of coordinates. Every
coordinate learns at its own rate, and an L1 penalty keeps all but the telling
ones at zero, so the weights that each task needs are few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qastar.llm.bpe import id_and_text, slices

COORDINATES = 1 << 22
STEM_LETTERS = 5
#: Most labelled documents that a model is fitted on, and the passes over them.
TRAINING_ROWS = 20_000
EPOCHS = 3
ALPHA, BETA, L1, L2 = 1.0, 1.0, 6.0, 0.0
#: One labelled document in so many is held out.
FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """Whether a document's labels must not be learned from, by the CRC of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def feature_lists(texts: list[str]) -> Iterator[np.ndarray]:
    """The distinct coordinates of each text, in four bytes each; a text without words has none."""
    words = [text.lower().translate(_PUNCTUATION).split() for text in texts]
    numbers, distinct = pd.factorize(np.array([w for ws in words for w in ws], object))
    whole = _hash(distinct)
    stems = _hash([word[:STEM_LETTERS] for word in distinct]) ^ np.uint64(0x5BD1E995)
    start = 0
    for ws in words:
        own = numbers[start:start + len(ws)]
        start += len(ws)
        parts = []
        for hashes in (whole[own], stems[own]):
            parts.append(hashes)
            for gap in (1, 2):  # neighbours, and words with one between
                parts.append(_mix(hashes[:-gap] * np.uint64(2 * gap + 1) + hashes[gap:]))
        yield np.unique(np.concatenate(parts) % np.uint64(COORDINATES)).astype(np.int32)


_PUNCTUATION = str.maketrans(dict.fromkeys(".,;:!?\"()[]{}<>|*#%&$", " "))


def _hash(words) -> np.ndarray:
    if not len(words):
        return np.zeros(0, np.uint64)
    return pd.util.hash_array(np.array(words, object), categorize=False)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ values >> np.uint64(29)


class FtrlProximal:
    """Logistic regression with per-coordinate rates; coordinate -1 is the intercept."""

    def __init__(self, coordinates: int = COORDINATES):
        self._z = np.zeros(coordinates + 1)
        self._n = np.zeros(coordinates + 1)

    def weights(self, at: np.ndarray) -> np.ndarray:
        z, n = self._z[at], self._n[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - L1 * (at >= 0), 0)
        return -shrunk / ((BETA + np.sqrt(n)) / ALPHA + L2)

    def learn(self, features: np.ndarray, label: int) -> None:
        at = np.append(features, -1)
        w = self.weights(at)
        gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
        n = self._n[at]
        self._z[at] += gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / ALPHA * w
        self._n[at] = n + gradient**2

    def nonzero(self) -> tuple[np.ndarray, np.ndarray, float]:
        """Coordinates with weight, their weights, and the intercept."""
        at = np.flatnonzero(np.abs(self._z[:-1]) > L1)
        return at, self.weights(at), float(self.weights(np.array([-1]))[0])


def fit(labelled: DataFrame, rows: int = TRAINING_ROWS) -> tuple[np.ndarray, np.ndarray, float]:
    """Weights learned from (doc_id, text, label), on at most ``rows`` rows.

    The rows are those with the smallest hashes of their ids, in that order, so
    the model is the same on every run. One task learns from them in sequence,
    as the method asks; only the non-zero weights come back. Without rows, all
    scores are one half.
    """
    order = F.xxhash64("doc_id")
    chosen = labelled.select("doc_id", "text", "label").orderBy(order, "doc_id", "text").limit(rows)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in batches:
            for part in slices(batch):
                features = feature_lists(part.column("text").to_pylist())
                examples += zip(features, part.column("label").to_pylist())
        model = FtrlProximal()
        for _ in range(EPOCHS):
            for features, label in examples:
                model.learn(features, label)
        at, weights, intercept = model.nonzero()
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(at, -1)), pa.array(np.append(weights, intercept))], ["at", "weight"]
        )

    # After the limit the rows are in one partition, in order.
    learned = chosen.coalesce(1).mapInArrow(learn, "at long, weight double").toPandas()
    last = learned["at"] == -1
    return (
        learned.loc[~last, "at"].to_numpy(),
        learned.loc[~last, "weight"].to_numpy(),
        float(learned.loc[last, "weight"].sum()),
    )


def has_learned(model: tuple[np.ndarray, np.ndarray, float]) -> bool:
    """Whether the model was fitted on any row; every row moves the intercept from zero."""
    return len(model[0]) > 0 or model[2] != 0


def scorer(model: tuple[np.ndarray, np.ndarray, float]):
    """A column function: the probability that a text is toxic.

    Texts without words get the score of the intercept alone.
    """
    at, weights, intercept = model

    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        dense = np.zeros(COORDINATES)
        dense[at] = weights
        for texts in batches:
            sums = [
                dense[features].sum()
                for start in range(0, len(texts), 1000)
                for features in feature_lists(texts.iloc[start:start + 1000].tolist())
            ]
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(sums, float) + intercept, -35, 35))))

    return probability


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float], id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """(doc_id, score) for every row; NULL texts count as empty."""
    return id_and_text(docs, id_col, text_col).select("doc_id", scorer(model)("text").alias("score"))


def fit_on_labels(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS):
    """Fit on the documents that ``labels`` (doc_id, toxic) marks and that are not held out.

    Labels that are NULL or contradict each other for one id are left out.
    """
    known = (
        labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
        .where(~held_out(F.col("doc_id")))
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.min("toxic").alias("label"), F.max("toxic").alias("most"))
        .where(F.col("label") == F.col("most"))
        .select("doc_id", "label", F.xxhash64("doc_id").alias("order"))
        # Bounded by ``rows``, so it can be sent to every task.
        .orderBy("order", "doc_id").limit(rows).select("doc_id", "label")
    )
    return fit(id_and_text(docs).join(F.broadcast(known), "doc_id"), rows)
