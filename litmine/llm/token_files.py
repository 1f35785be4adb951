"""Token files: documents as separately compressed id arrays with a shared dictionary.

A dictionary trained on serialized id arrays lets zstandard compress even short
documents well on their own, so one document can be read without its neighbours.
Files hold blocks of consecutive documents in ascending doc_id order. A block is one
Parquet row: its documents' ids and token counts, the end offset of each compressed
frame, the hash of the dictionary, and the frames themselves. Parquet gives atomic
writes and works on any store that Spark reads.
"""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from litmine.llm.bpe import UNEVEN
from litmine.llm.tables import slices, text_slices

SAMPLE_DOCUMENTS = 2000  # about so many documents train the dictionary
SAMPLE_CHARS = 20_000  # longer ones compress well without it
DICTIONARY_BYTES = 112_640
BLOCK_BYTES = 4 << 20
BLOCK_SCHEMA = ("shard int, block int, doc_ids array<long>, n_tokens array<long>, "
                "frame_ends array<long>, dictionary_sha256 string, id_bytes int, frames binary")

SPACE = "\u0120"  # how byte-level vocabularies write a space
MAX_WORDS = 150_000  # remembered in a Python process, about 30 MB
WORDS_A_CALL = 32  # a call for each word would cost more than encoding it

_tokenizers: dict[int, WordwiseTokenizer] = {}


class WordwiseTokenizer:
    """The tokenizers library with a memory for words.

    A byte-level tokenizer without normalizer encodes what follows a single space on
    its own, so each distinct word of some texts goes through the library once. Any
    other tokenizer, and texts with runs of white space, go through it whole.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(definition)
        told = json.loads(definition)
        pre = told.get("pre_tokenizer") or {}
        added = "".join(t["content"] for t in told.get("added_tokens", ()))
        self.by_word = (told.get("normalizer") is None and told.get("truncation") is None
                        and pre.get("type") == "ByteLevel" and pre.get("use_regex", True)
                        and not pre.get("add_prefix_space") and added == "".join(added.split()))
        self.dtype = np.dtype("<u2" if self.library.get_vocab_size() <= 1 << 16 else "<u4")
        self.words: dict[str, bytes] = {}
        vocabulary = self.library.get_vocab()
        self.opens = np.zeros(max(vocabulary.values(), default=0) + 1, bool)  # tokens that start with a space
        self.opens[[i for token, i in vocabulary.items() if token.startswith(SPACE)]] = True

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array(self.dtype.char, e.ids).tobytes()
                for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of words that each follow a space: many in one text, cut where a token starts with a space."""
        told = b"".join(self._encode([" " + " ".join(words[i:i + WORDS_A_CALL])
                                      for i in range(0, len(words), WORDS_A_CALL)]))
        starts = np.flatnonzero(self.opens[np.frombuffer(told, self.dtype)]) * self.dtype.itemsize
        if len(starts) != len(words):
            return self._encode([" " + w for w in words])
        return [told[a:b] for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(told)])]

    def encode(self, texts: list[str]) -> list[bytes]:
        cut = [t.partition(" ") if self.by_word and not UNEVEN.search(t) else (t, "", "") for t in texts]
        heads = self._encode([head for head, _, _ in cut])
        tails = pc.split_pattern(pa.array([tail if space else None for _, space, tail in cut], pa.string()), " ")
        words = tails.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.words) > MAX_WORDS:
            self.words = {w: self.words[w] for w in distinct if w in self.words}
        new = [w for w in distinct if w not in self.words]
        self.words.update(zip(new, self._encode_words(new)))

        found = [self.words[w] for w in distinct]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // self.dtype.itemsize
        at = words.indices.to_numpy()
        counts = sizes[at]
        ends = np.cumsum(counts)
        places = np.repeat((np.cumsum(sizes) - sizes)[at] - ends + counts, counts)
        places += np.arange(len(places))
        ids = np.frombuffer(b"".join(found), self.dtype)[places]
        bounds = np.concatenate([[0], ends])[tails.offsets.to_numpy()].tolist()
        return [head + ids[a:b].tobytes() for head, a, b in zip(heads, bounds, bounds[1:])]


def _tokenizer(definition: str) -> WordwiseTokenizer:
    key = hash(definition)
    if key not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[key] = WordwiseTokenizer(definition)
    return _tokenizers[key]


def _token_arrays(definition: str, end_id: int | None) -> Callable:
    def run(texts: list[str | None]) -> list[bytes]:
        tokenizer = _tokenizer(definition)
        end = b"" if end_id is None else np.array([end_id], tokenizer.dtype).tobytes()
        return [ids + end for ids in tokenizer.encode([t or "" for t in texts])]

    return run


def _dictionary(docs: DataFrame, arrays: Callable) -> bytes:
    """A zstandard dictionary from a bounded sample of short documents; b'' for a tiny table."""
    short = docs.where(F.length("text") <= SAMPLE_CHARS)
    parts = 1 + short.count() // SAMPLE_DOCUMENTS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([pa.array(arrays(batch.column(0).to_pylist()), pa.binary())],
                                             ["ids"])

    sample = short.where(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) == 0).select("text")
    found = sorted(bytes(r.ids) for r in sample.mapInArrow(run, "ids binary").collect())
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, found).as_bytes()
    except zstandard.ZstdError:  # too little to learn from
        return b""


def _blocks(dictionary_sha256: str, id_bytes: int):
    """Pack consecutive compressed documents into blocks."""

    def pack(shard: int, block: int, rows: list[tuple]) -> pa.RecordBatch:
        ids, counts, frames = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [pa.array([shard], pa.int32()), pa.array([block], pa.int32()),
             pa.array([ids], pa.list_(pa.int64())), pa.array([counts], pa.list_(pa.int64())),
             pa.array([np.cumsum([len(f) for f in frames])], pa.list_(pa.int64())),
             pa.array([dictionary_sha256]), pa.array([id_bytes], pa.int32()),
             pa.array([b"".join(frames)], pa.binary())],
            [c.split()[0] for c in BLOCK_SCHEMA.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, block, shard = [], 0, 0, 0
        for batch in batches:
            for shard, *row in zip(*(c.to_pylist() for c in batch.columns)):
                rows.append(row)
                size += len(row[2]) + 16
                if size >= BLOCK_BYTES:
                    yield pack(shard, block, rows)
                    rows, size, block = [], 0, block + 1
        if rows:
            yield pack(shard, block, rows)

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str,
                      end_id: int | None = None) -> None:
    """Encode every whole text and write the token files below ``path``.

    ``docs`` has doc_id and text; other columns are ignored. A null text counts as
    empty. ``end_id`` is appended to each document. Documents are written in ascending
    doc_id order, a null doc_id first; rows that repeat a doc_id stand side by side.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    arrays, width = _token_arrays(definition, end_id), _tokenizer(definition).dtype.itemsize
    dictionary = _dictionary(docs, arrays)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, dictionary)], "dictionary_sha256 string, dictionary binary") \
        .write.parquet(f"{path}/dictionary")

    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / shards for i in range(1, shards)] or [0.5],
                                        100 * shards)).first()[0] or []

    def compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        pack = zstandard.ZstdCompressor(level=3, dict_data=shared).compress
        for batch in text_slices(batches, 1, 4 << 20):
            found = arrays(batch.column(1).to_pylist())
            ids = batch.column(0)
            shard = np.searchsorted(cuts[:shards - 1], ids.fill_null(-2**63).to_numpy())
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard, pa.int32()), ids, pa.array([len(x) // width for x in found], pa.int64()),
                 pa.array([pack(x) for x in found], pa.binary())],
                ["shard", "doc_id", "n_tokens", "frame"])

    (docs.mapInArrow(compressed, "shard int, doc_id long, n_tokens long, frame binary")
     .repartitionById(shards, F.col("shard")).sortWithinPartitions("doc_id")
     .mapInArrow(_blocks(digest, width), BLOCK_SCHEMA)
     .write.option("compression", "none").parquet(f"{path}/blocks"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: doc_id, start (ids before the document), n_tokens, ids.

    ``ids`` holds little-endian unsigned 32-bit integers. A block whose dictionary is
    not the one beside it stops the job.
    """
    dictionary = bytes(spark.read.parquet(f"{path}/dictionary").first()["dictionary"])
    digest = hashlib.sha256(dictionary).hexdigest()
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")

    sizes = blocks.select("shard", "block", F.aggregate("n_tokens", F.lit(0).cast("long"),
                                                        lambda a, x: a + x).alias("size"))
    earlier = lambda w: F.coalesce(F.sum("size").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = (sizes.groupBy("shard").agg(F.sum("size").alias("size"))
              .select("shard", earlier(Window.orderBy("shard")).alias("shard_start")))
    starts = (sizes.withColumn("within", earlier(Window.partitionBy("shard").orderBy("block")))
              .join(shards, "shard").select("shard", "block", (F.col("shard_start") + F.col("within"))
                                            .alias("start")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        unpack = zstandard.ZstdDecompressor(dict_data=shared).decompress
        for batch in slices(batches, 1):
            start, ids, counts, ends, named, width, frames = (c[0].as_py() for c in batch.columns)
            if named != digest:
                raise ValueError(f"block compressed with dictionary {named}, found {digest}")
            arrays = [np.frombuffer(unpack(frames[a:b]), f"<u{width}").astype("<u4").tobytes()
                      for a, b in zip([0, *ends], ends)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(start + np.cumsum([0, *counts[:-1]]), pa.int64()),
                 pa.array(counts, pa.int64()), pa.array(arrays, pa.binary())],
                ["doc_id", "start", "n_tokens", "ids"])

    return blocks.join(starts, ["shard", "block"]).select(
        "start", "doc_ids", "n_tokens", "frame_ends", "dictionary_sha256", "id_bytes", "frames").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids binary")
