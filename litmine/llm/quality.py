"""Quality scores from document statistics.

Statistics such as the share of symbols or of repeated words go through random
Fourier features, which approximate a Gaussian kernel, into a ridge regression. Each
task sums its part of the normal equations; the sums are added by row and solved.
Isotonic regression on scores of documents left out of the fit turns them into
probabilities.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litmine.llm.tables import slices, stored

FEATURES = 256  # random Fourier features
FOLDS = 4
RIDGE = 1e-3  # per training row
WIDTH = 3.0  # of the kernel, in standard deviations of a statistic

SIGNS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n",
         b".,;:", b"!?", b"'\"()-", b"|", b"#$%&*+=@^~_", b"<>[]{}\\/`", bytes(range(128, 256))]
N_STATISTICS = len(SIGNS) + 6


def statistics(text: str | None) -> list[float]:
    """Shares of kinds of characters, repetition, and lengths of a whole text."""
    raw = (text or "").encode()
    n = len(raw)
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words, lines = raw.split(), raw.split(b"\n")
    return [*(float(counts[list(s)].sum()) / max(n, 1) for s in SIGNS),
            np.log1p(n), np.log1p(len(words)) - np.log1p(len(set(words))),
            np.log1p(sum(map(len, words)) / max(len(words), 1)),
            np.log1p(len(lines)) - np.log1p(len(set(lines))), np.log1p(n / len(lines)),
            np.log(len(zlib.compress(raw, 1)) / (n + 20))]


def document_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, statistics) of every document; null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [statistics(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.float64()))],
                                             ["doc_id", "statistics"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, statistics array<double>")


@dataclass(frozen=True)
class QualityModel:
    """Everything that scoring needs; a few kilobytes."""

    middle: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    steps: np.ndarray  # raw scores and the probabilities they stand for
    chances: np.ndarray

    def features(self, found: np.ndarray) -> np.ndarray:
        rnd = np.random.default_rng(11)
        ways = rnd.normal(0, 1 / WIDTH, (N_STATISTICS, FEATURES))
        waves = np.cos(np.clip((found - self.middle) / self.spread, -6, 6) @ ways
                       + rnd.uniform(0, 2 * np.pi, FEATURES)) * (2 / FEATURES) ** 0.5
        return np.hstack([waves, np.ones((len(found), 1))])

    def score(self, found: np.ndarray) -> np.ndarray:
        return np.interp(self.features(found) @ self.weights, self.steps, self.chances)


def isotonic(scores: np.ndarray, rows: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool neighbouring groups of sorted scores until their rates never fall.

    One positive and one negative row are added to the whole, so that no chance is
    certain. Returns mean scores and chances.
    """
    pools: list[list[float]] = []
    for s, n, k in zip(scores, rows, ones):
        pools.append([s * n, n, k])
        while len(pools) > 1 and pools[-2][2] * pools[-1][1] >= pools[-1][2] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    total, n, k = np.array(pools, float).T
    return total / n, (k + k.sum() / n.sum()) / (n + 1)


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up rows of numbers that have the same key."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for key, row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            row = np.frombuffer(row)
            sums[key] = sums[key] + row if key in sums else row
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()),
                                      pa.array([r.tobytes() for r in sums.values()], pa.binary())],
                                     ["key", "row"])


def _fold(fold: np.ndarray, of: QualityModel, found: np.ndarray, labels: np.ndarray) -> np.ndarray:
    both = np.hstack([of.features(found), labels[:, None]])
    return np.stack([both[fold == k].T @ both[fold == k] for k in range(FOLDS)])


def _columns(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    found = batch.column(0).flatten().to_numpy().reshape(-1, N_STATISTICS)
    return found, batch.column(1).to_numpy(), batch.column(2).to_numpy()


def fit_quality(found: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the scores on documents with a label.

    ``found`` holds doc_id and statistics, ``labels`` doc_id and label (1: good, 0: not;
    null: ignored). All labelled rows take part; only sums of a fixed size reach the
    driver. Without any label, every score is 0.5.
    """
    rows = stored(found.join(labels.where("label is not null").select("doc_id", F.col("label").cast("double")),
                             "doc_id")
                  .select("statistics", "label", F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int").alias("fold")),
                  "quality/training")
    parts = [F.col("statistics")[i] for i in range(N_STATISTICS)]
    seen = rows.agg(F.count(F.lit(1)), *map(F.avg, parts), *map(F.stddev_pop, parts)).first()
    if not seen[0]:
        flat = np.zeros(N_STATISTICS)
        return QualityModel(flat, flat + 1, np.zeros(FEATURES + 1), np.zeros(1), np.array([0.5]))
    spread = np.array(seen[1 + N_STATISTICS:])
    blank = QualityModel(np.array(seen[1:1 + N_STATISTICS]), np.where(spread > 1e-9, spread, 1),
                         np.zeros(FEATURES + 1), np.zeros(1), np.zeros(1))
    size = FEATURES + 2

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FOLDS, size, size))
        for batch in slices(batches, 4096):
            stats, label, fold = _columns(batch)
            total += _fold(fold, blank, stats, label)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(FOLDS * size)), pa.array([r.tobytes() for r in total.reshape(-1, size)], pa.binary())],
            ["key", "row"])

    sums = (rows.mapInArrow(equations, "key long, row binary").repartition("key")
            .mapInArrow(_summed, "key long, row binary").collect())
    grams = np.stack([np.frombuffer(r.row) for r in sorted(sums, key=lambda r: r.key)]).reshape(FOLDS, size, size)

    def solve(gram: np.ndarray) -> np.ndarray:
        n = max(gram[-2, -2], 1)
        return np.linalg.solve(gram[:-1, :-1] + RIDGE * n * np.eye(size - 1), gram[:-1, -1])

    weights = solve(grams.sum(axis=0))
    without = np.stack([solve(grams.sum(axis=0) - g) for g in grams])

    def left_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4096):
            stats, label, fold = _columns(batch)
            raw = (blank.features(stats) * without[fold]).sum(axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(np.clip(np.round(raw, 3), -1, 2)), pa.array(label)],
                                             ["raw", "label"])

    groups = (rows.mapInArrow(left_out, "raw double, label double").groupBy("raw")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("k")).orderBy("raw").collect())
    steps, chances = isotonic(*np.array([[g.raw, g.n, g.k] for g in groups], float).T)
    return QualityModel(blank.middle, blank.spread, weights, steps, chances)


def score_quality(found: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) of every row of ``found``: the chance that a document is good."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4096):
            stats = batch.column(1).flatten().to_numpy().reshape(-1, N_STATISTICS)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(stats))],
                                             ["doc_id", "score"])

    return found.select("doc_id", "statistics").mapInArrow(run, "doc_id long, score double")


def good_documents(docs: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose score is at least ``least``."""
    text = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            if batch.num_rows:
                found = np.array([statistics(t) for t in batch.column(text).to_pylist()])
                yield batch.filter(pa.array(model.score(found) >= least))

    return docs.mapInArrow(run, docs.schema)
