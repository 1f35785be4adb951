"""Importance resampling of documents towards a target distribution.

Features (words, or runs of a few words) are hashed to buckets. A bucket's gain says how
much more often the target texts use it than the documents do; a document's weight is
the mean gain of its features. Noise drawn from the doc_id is added to the weight, and
the highest scores make a random sample in which similar documents are likelier.

Hashes are computed for all distinct features of a batch at once: those of equal length
form a matrix of bytes, and one step a column updates the checksums of all its rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from litmine.llm.tables import stored, text_slices

BUCKETS = 10_000
MAX_RUN = 1  # words of the longest feature
MIN_WORDS = 20  # of a document that may be drawn
PERCENT = 10  # of those documents to draw
SEED = 2024
SLICE_BYTES = 2 << 20
LONGEST_ROW = 256  # bytes; longer features are few, and each would need a matrix of its own

# A-Z to a-z; digits, letters and all bytes beyond ASCII stay; the rest separates words.
_FOLD = np.array([b if b in b"0123456789abcdefghijklmnopqrstuvwxyz" or b > 127 else
                  b + 32 if b in b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" else 0 for b in range(256)], np.uint8)


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def crc32_each(values: pa.BinaryArray) -> np.ndarray:
    """CRC-32 of every value of an array without nulls."""
    offsets = np.frombuffer(values.buffers()[1], np.int32)[values.offset:values.offset + len(values) + 1]
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    lengths = np.diff(offsets)
    found = np.zeros(len(values), np.uint32)
    order = np.argsort(lengths, kind="stable")
    for at in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(order) else ():
        length = lengths[at[0]]
        if length > LONGEST_ROW:
            found[at] = [zlib.crc32(data[offsets[i]:offsets[i + 1]]) for i in at]
            continue
        matrix = data[offsets[at][:, None] + np.arange(length)]
        crc = np.full(len(at), 0xFFFFFFFF, np.uint32)
        for place in matrix.T:
            crc = _CRC[(crc ^ place) & 0xFF] ^ (crc >> 8)
        found[at] = ~crc
    return found


def _words(column: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """All words of some texts, and where each text's words begin in that list (with an end)."""
    column = column.fill_null("")
    bounds = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    data = _FOLD[np.frombuffer(column.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]]
    bounds = bounds - bounds[0]
    inside = data > 0
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    cuts = bounds[:-1][bounds[:-1] < len(data)]  # a word never goes on in the next text
    opens[cuts] = inside[cuts]
    starts = np.flatnonzero(opens)
    letters = data[inside]
    offsets = np.append(np.cumsum(inside, dtype=np.int32)[starts] - 1, len(letters)).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    return words, np.searchsorted(starts, bounds)


def hashed_features(column: pa.Array, max_run: int = MAX_RUN,
                    buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bucket and row of every feature of some texts, number of words of each row)."""
    words, bounds = _words(column)
    rows = np.repeat(np.arange(len(column)), np.diff(bounds))
    found, of = [], []
    runs, last = words, np.arange(len(words))  # runs that end with the word at ``last``
    for size in range(1, max_run + 1):
        if size > 1:
            goes_on = np.flatnonzero((last + 1 < len(words)) & (rows[np.minimum(last + 1, len(words) - 1)]
                                                                == rows[last])) if len(words) else last
            last = last[goes_on] + 1
            runs = pc.binary_join_element_wise(runs.take(pa.array(goes_on)), words.take(pa.array(last)), b" ")
        distinct = runs.dictionary_encode()
        found.append((crc32_each(distinct.dictionary) % buckets)[distinct.indices.to_numpy()])
        of.append(rows[last])
    return np.concatenate(found).astype(np.int64), np.concatenate(of), np.diff(bounds)


def bucket_counts(texts: DataFrame, max_run: int = MAX_RUN, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket; tasks send one sum a bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(buckets, np.int64)
        for batch in text_slices(batches, 0, SLICE_BYTES):
            sums += np.bincount(hashed_features(batch.column(0), max_run, buckets)[0], minlength=buckets)
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[used])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in (texts.select(F.col("text").cast("string")).mapInArrow(run, "bucket long, n long")
                .groupBy("bucket").agg(F.sum("n").alias("n")).collect()):
        counts[row.bucket] = row.n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed shares, target to source."""
    buckets = len(source)
    ratio = (target + 1.0) * (source.sum() + buckets) / ((source + 1.0) * (target.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def importance_scores(docs: DataFrame, gains: np.ndarray, max_run: int = MAX_RUN, seed: int = SEED) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1, SLICE_BYTES):
            found, rows, n_words = hashed_features(batch.column(1), max_run, len(gains))
            sums = np.bincount(rows, gains[found], batch.num_rows).astype(np.int64)  # exact below 2**53
            n = np.bincount(rows, minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (
                n_words.astype(np.int64), n, sums // np.maximum(n, 1)))], ["doc_id", "n_words", "n_features", "weight"])

    weighed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_words long, n_features long, weight long")
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = F.conv(F.substring(key, 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296)))
    return weighed.withColumn("score", F.col("weight") + noise)


def ranked_draw(scores: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS) -> DataFrame:
    """Add the rank of the documents drawn: those with the highest scores, then the smallest doc_id.

    Scores are whole numbers of a narrow range, so their counts are a short table whose
    running sum says how many documents rank before each score. The noise spreads
    documents, copies too, so that no score holds more than 0.04 % of them, and numbering
    within a score stays small.
    """
    may = scores.where(F.col("n_words") >= min_words)
    higher = Window.orderBy(F.desc("score"))
    counts = (may.groupBy("score").agg(F.count(F.lit(1)).alias("n"))
              .select("score", (F.sum("n").over(higher) - F.col("n")).alias("before"),
                      F.expr(f"sum(n) over () * {int(percent)} div 100").alias("size"))
              .where("before < size"))
    lowest = counts.agg(F.min("score")).first()[0]
    high = (F.col("n_words") >= min_words) & (F.col("score") >= F.lit(lowest))
    within = Window.partitionBy("score").orderBy("doc_id")
    rank = F.col("before") + F.row_number().over(within)
    top = (scores.where(high).join(counts, "score").withColumn("rank", rank)
           .select(*scores.columns, F.when(F.col("rank") <= F.col("size"), F.col("rank")).alias("rank")))
    rest = scores.where(~F.coalesce(high, F.lit(False)))
    return top.unionByName(rest.withColumn("rank", F.lit(None).cast("long")))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS,
             max_run: int = MAX_RUN, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` percent of the documents so that they resemble the ``target`` texts.

    ``docs`` has doc_id and text, ``target`` text; other columns are ignored. Returns one
    row per document: doc_id, n_words, n_features, weight, score and rank (null if not
    drawn). Null texts have no words and weigh 0. Only documents with ``min_words`` words
    are drawn. Rows that share a doc_id share its noise. Reruns agree.
    """
    gains = bucket_gains(bucket_counts(docs, max_run, buckets), bucket_counts(target, max_run, buckets))
    return ranked_draw(stored(importance_scores(docs, gains, max_run, seed), "resampling"), percent, min_words)
