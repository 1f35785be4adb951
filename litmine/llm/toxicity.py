"""Toxicity scores by logistic regression over hashed word sequences.

Words, pairs of neighbours and pairs with a word between them are hashed to a fixed
range. FTRL-proximal learning gives each coordinate its own rate and keeps all those
at zero that don't earn their place, so the weights that travel to the tasks are few.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litmine.llm.tables import bounded, slices

BITS = 22  # of a hashed feature
TRAINING_DOCUMENTS = 10_000  # about so many labelled documents, at most, train the weights
PASSES = 5  # over them
RATE, SMOOTHING = 1.0, 1.0
L1 = 2.5 * PASSES  # a feature needs more slope than a few documents give

WORD = re.compile(rb"[a-z0-9\x80-\xff]+")
_MIX = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F], np.uint32)


def features(text: str | None) -> np.ndarray:
    """Distinct hashed words, pairs and skipping pairs of a whole text; 0 is always there."""
    words = WORD.findall((text or "").lower().encode())
    h = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    pairs = h[:-1] * _MIX[0] + (h[1:] ^ _MIX[1])
    skips = h[:-2] * _MIX[2] + (h[2:] ^ _MIX[3])
    found = np.concatenate([h, pairs, skips])
    found = (found ^ (found >> np.uint32(15))) * _MIX[1]
    return np.concatenate([[0], np.unique(found >> np.uint32(32 - BITS))]).astype(np.int32)


class Ftrl:
    """FTRL-proximal logistic regression on binary features."""

    def __init__(self) -> None:
        self.z, self.n = np.zeros(1 << BITS, np.float32), np.zeros(1 << BITS, np.float32)

    def weights(self, at: np.ndarray) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return -np.sign(z) * np.maximum(np.abs(z) - L1, 0) * RATE / (SMOOTHING + np.sqrt(n))

    def learn(self, at: np.ndarray, label: float) -> None:
        w = self.weights(at)
        slope = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
        n = self.n[at]
        self.z[at] += slope - (np.sqrt(n + slope * slope) - np.sqrt(n)) / RATE * w
        self.n[at] = n + slope * slope


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = [features(t).tobytes() for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary()), batch.column(2)],
                                         ["doc_id", "features", "label"])


def _trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass over the sample several times, each time in another order."""
    rows = [(np.frombuffer(found, np.int32), label) for batch in batches
            for found, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
    model, turns = Ftrl(), np.random.default_rng(1)
    for _ in range(PASSES):
        for i in turns.permutation(len(rows)):
            model.learn(*rows[i])
    at = np.flatnonzero(np.abs(model.z) > L1)
    yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(model.weights(at), pa.float64())],
                                     ["feature", "weight"])


def hash_bound(n_labels: int) -> int:
    """64-bit hashes up to this one make a sample of about ``TRAINING_DOCUMENTS`` labels, or all of fewer."""
    return min((TRAINING_DOCUMENTS << 64) // max(n_labels, 1), (1 << 64) - 1) - (1 << 63)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Learn the features that carry weight, and their weights.

    ``docs`` has doc_id and text, ``labels`` doc_id and label (1: toxic, 0: not; null:
    ignored). Learning goes from document to document, so it runs in one task, over a
    sample by hashed doc_id of at most about ``TRAINING_DOCUMENTS`` labelled documents.
    """
    labels = labels.where("label is not null").select(F.col("doc_id").cast("long"), F.col("label").cast("int"))
    sample = labels.where(F.xxhash64("doc_id") <= hash_bound(labels.count()))
    hashed = (docs.select(F.col("doc_id").cast("long"), "text").join(bounded(sample), "doc_id")
              .mapInArrow(_hashed, "doc_id long, features binary, label int"))
    learnt = (hashed.repartition(1).sortWithinPartitions("doc_id", "features")
              .select("features", "label").mapInArrow(_trained, "feature long, weight double").collect())
    return np.array([r.feature for r in learnt], np.int64), np.array([r.weight for r in learnt], np.float32)


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """(doc_id, score) of every document: the chance that its text is toxic.

    Null and empty texts get the score of a text without words. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(1 << BITS, np.float32)
        weights[model[0]] = model[1]
        for batch in slices(batches):
            sums = np.array([weights[features(t)].sum() for t in batch.column(1).to_pylist()], float)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(sums, -30, 30))))],
                                             ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
