"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A document is the set of its five-word shingles. Its signature holds 48 MinHash
values of 16 bits, cut into 12 chunks of 4. Two signatures that differ in at most
23 values agree, by pigeonhole, in some chunk up to one value; so every chunk is
indexed four times, each time without one of its values, and every pair within
that distance meets under some key. Documents with a similarity of 0.8 differ in
9.6 values on average and in 24 or more with a probability below 0.00001.

Meeting documents are compared in two steps, so that a large group of copies
never becomes all of its pairs. First each document is compared with the smallest
one under its key. Then, only under keys where several groups remain, documents
of different groups are compared. All links are confirmed on full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litmine.llm.components import connected_components
from litmine.llm.tables import bounded, slices, stored, whole_groups

WORDS = 5
CHUNKS, CHUNK_VALUES = 12, 4
VALUES = CHUNKS * CHUNK_VALUES
MAX_DISTANCE = 2 * CHUNKS - 1
SKETCH = 384  # further one-byte values that estimate a similarity before the full sets
BLOCK = 1024  # documents of one key that are compared at a time

_MIX = np.uint64(0x9E3779B97F4A7C15)
_rng = np.random.default_rng(20)
_XOR = _rng.integers(0, 2**32, VALUES + SKETCH, dtype=np.uint32)
_ODD = _rng.integers(0, 2**32, VALUES + SKETCH, dtype=np.uint32) | np.uint32(1)


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct word shingles.

    Words are runs of non-white characters with A-Z lower-cased. A text with
    fewer words is one shingle; one without words has none.
    """
    found = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    if 0 < len(hashes) < words:
        return np.array([xxhash.xxh3_64_intdigest(hashes.tobytes())], np.uint64)
    n = max(0, len(hashes) - words + 1)
    rolled = hashes[:n].copy()
    for i in range(1, words):
        rolled = rolled * _MIX + hashes[i:i + n]
    return np.unique(rolled ^ (rolled >> np.uint64(32)))


def min_hashes(hashes: np.ndarray) -> np.ndarray:
    """The signature's and the sketch's smallest permuted hashes, 32 bits each."""
    low = (hashes >> np.uint64(20)).astype(np.uint32)
    least = np.full(VALUES + SKETCH, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(low), 512):  # stays in the processor's cache
        np.minimum(least, ((low[i:i + 512, None] ^ _XOR) * _ODD).min(axis=0), out=least)
    return least * np.uint32(0x9E3779B1)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sizes, digests, values, sketches = [], [], [], []
        for text in batch.column(1).to_pylist():
            found = shingles(text)
            least = min_hashes(found)
            sizes.append(len(found))
            digests.append(xxhash.xxh3_128_digest(found.tobytes()))
            values.append((least[:VALUES] >> 16).astype(np.uint16).tobytes())
            sketches.append((least[VALUES:] >> 24).astype(np.uint8).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
             pa.array(values, pa.binary()), pa.array(sketches, pa.binary())],
            ["doc_id", "n_shingles", "set_digest", "signature", "sketch"])


def _matrix(column, dtype, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(-1, width)


def index_keys(values: np.ndarray) -> np.ndarray:
    """Keys of signatures (rows): each chunk without each one of its values in turn."""
    v = values.astype(np.uint64).reshape(-1, CHUNKS, CHUNK_VALUES)
    keys = np.empty(v.shape, np.uint64)
    for out in range(CHUNK_VALUES):
        packed = np.zeros(v.shape[:2], np.uint64)
        for i in range(CHUNK_VALUES):
            if i != out:
                packed = (packed << np.uint64(16)) | v[:, :, i]
        slot = np.arange(CHUNKS, dtype=np.uint64) * np.uint64(CHUNK_VALUES) + np.uint64(out + 1)
        keys[:, :, out] = (packed ^ (slot * _MIX)) * _MIX
    return keys.reshape(len(values), -1).view(np.int64)


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 4096):
        keys = index_keys(_matrix(batch.column(1), np.uint16, VALUES))
        ids = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), VALUES)
        yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), pa.array(ids)], ["key", "id"])


def _close_pairs(min_match: float):
    """Pairs under a key, of different groups, that signature and sketch let pass."""

    def pairs(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        key, one, two, block, group, ids = (table[c].to_numpy() for c in
                                            ("key", "one", "two", "block", "component", "id"))
        values = _matrix(table["signature"], np.uint16, VALUES)
        sketch = _matrix(table["sketch"], np.uint8, SKETCH)
        new = np.flatnonzero((np.diff(key) != 0) | (np.diff(one) != 0) | (np.diff(two) != 0)) + 1
        ends = np.repeat(np.append(new, len(key)), np.diff(np.concatenate([[0], new, [len(key)]])))
        left, found = np.arange(len(key)), []
        for step in range(1, len(key)):
            left = left[left + step < ends[left]]
            if not len(left):
                break
            a, b = left, left + step
            # blocks one and two meet here; pairs within a block have their own place
            ok = (group[a] != group[b]) & ((one[a] == two[a]) | (block[a] != block[b]))
            a, b = a[ok], b[ok]
            ok = (values[a] != values[b]).sum(axis=1) <= MAX_DISTANCE
            a, b = a[ok], b[ok]
            ok = (sketch[a] == sketch[b]).mean(axis=1) >= min_match
            a, b = a[ok], b[ok]
            # of all keys that a pair shares, only the first reports it
            if len(a):
                shared = index_keys(values[a]) == index_keys(values[b])
                first = index_keys(values[a])[np.arange(len(a)), shared.argmax(axis=1)]
                found.append((ids[a][first == key[a]], ids[b][first == key[a]]))
        if not found:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        return np.concatenate([x for x, _ in found]), np.concatenate([y for _, y in found])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["key", "one", "two"]):
            a, b = pairs(table)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())],
                                             ["a", "b"])

    return run


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([shingles(t).tobytes() for t in batch.column(1).to_pylist()],
                                       pa.binary())], ["id", "shingles"])


def _confirmed(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keep = []
            for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return run


def confirm(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are at least ``percent`` % alike.

    Only the texts of documents in a pair are read into sets.
    """
    pairs = stored(pairs, "near_dedup/pairs")
    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    sets = stored(docs.select("doc_id", "text").join(bounded(ids), "doc_id", "left_semi")
                  .mapInArrow(_sets, "id long, shingles binary"), "near_dedup/sets")
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b"))
    return both.select("a", "b", "x", "y").mapInArrow(_confirmed(percent), "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents that share at least ``percent`` % of their word shingles.

    Takes doc_id (unique, not null) and text; other columns are ignored. Returns
    per document: doc_id, n_shingles, component_id (smallest doc_id reachable over
    links, its own if there is none) and kept (doc_id is that smallest). Texts that
    are null or without words have no shingles and no links; an empty table gives
    an empty result.
    """
    similarity = percent / 100
    min_match = similarity - 4.5 * (similarity * (1 - similarity) / SKETCH) ** 0.5
    signed = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _signatures, "doc_id long, n_shingles long, set_digest binary, signature binary, "
        "sketch binary"), "near_dedup/signatures")

    # documents with equal sets stand behind the smallest of them
    same = (signed.where("n_shingles > 0").groupBy("set_digest")
            .agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature"),
                 F.first("sketch").alias("sketch")))
    one_each = stored(same, "near_dedup/distinct")
    keys = one_each.select("id", "signature").mapInArrow(_keyed, "key long, id long")
    # written before the join, so that Spark can split a key that very many documents share
    hubs = stored(keys.groupBy("key").agg(F.min("id").alias("hub"), F.count(F.lit(1)).alias("members"))
                  .where("members > 1"), "near_dedup/hubs")
    met = stored(keys.join(hubs, "key"), "near_dedup/met")

    first = met.where("id != hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    links = stored(confirm(first, docs, percent), "near_dedup/links")
    groups = connected_components(links, "near_dedup/groups")

    grouped = met.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = (grouped.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y"))
             .where("x != y").select("key"))
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    spread = (grouped.join(mixed, "key", "left_semi")
              .join(one_each.drop("set_digest"), "id")
              .withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
              .select("key", F.least("block", "other").alias("one"),
                      F.greatest("block", "other").alias("two"), "block", "component", "id",
                      "signature", "sketch"))
    second = (spread.repartition("key", "one", "two").sortWithinPartitions("key", "one", "two")
              .mapInArrow(_close_pairs(min_match), "a long, b long"))
    links = links.union(confirm(second, docs, percent))
    groups = connected_components(links, "near_dedup/groups")

    found = one_each.select("set_digest", F.col("id").alias("first_id"))
    rows = signed.select("doc_id", "n_shingles", "set_digest").join(found, "set_digest", "left")
    component = F.coalesce("component", "first_id", "doc_id")
    return rows.join(groups.withColumnRenamed("id", "first_id"), "first_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        (component == F.col("doc_id")).alias("kept"))
