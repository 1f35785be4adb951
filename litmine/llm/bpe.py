"""Byte-level BPE: encoding by replaying merges over a whole vocabulary, and decoding.

A task gathers the distinct pieces of its texts that it has not met before and
lays them side by side. An index lists the positions of every mergeable pair by
rank. The lowest rank is applied at all its positions at once, and only the
neighbours of merged tokens enter the index anew. Known words then cost one lookup
each. Where merges of one rank overlap, or give way to a lower one, a piece's own
merges are done one after the other, from the left.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litmine.llm.tables import text_slices

# How a text falls into pieces that are encoded separately.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Without such a place, every space starts a piece of its own or with the next word.
UNEVEN = re.compile(r" (?:(?=\s)|(?<=\s ))")
MAX_KNOWN = 150_000  # words, and as many pieces, remembered in a Python process

STEP = 1 << 15  # new words encoded at a time
SHIFT = 32  # a pair of token ids a and b has the key a << SHIFT | b

_codecs: dict[int, BytePairCodec] = {}


def recent(known: dict[str, bytes], used: set[str]) -> dict[str, bytes]:
    """``known``, or only what is used just now if it has grown too large."""
    return known if len(known) <= MAX_KNOWN else {w: known[w] for w in used.intersection(known)}


def merge_one_by_one(piece: bytes, ranks: dict[bytes, int], rank_of: Callable[[int], int]) -> list[int]:
    """Token ids of a piece: the lowest-ranked pair merges first, leftmost first."""
    ids = [*(ranks[bytes([b])] for b in piece), -1]
    after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))

    def rank_at(i: int) -> int:
        a, b = ids[i], ids[after[i]]
        if a < 0 or b < 0:
            return -1
        return rank_of(a << SHIFT | b)

    places: dict[int, list[int]] = {}
    for i in range(len(ids) - 1):
        if (rank := rank_at(i)) >= 0:
            places.setdefault(rank, []).append(i)
    queue = list(places)
    heapify(queue)
    gone = bytearray(len(ids))
    while queue:
        rank = heappop(queue)
        todo = sorted(places.pop(rank, ()))
        for n, i in enumerate(todo):
            if gone[i] or rank_at(i) != rank:
                continue
            j = after[i]
            gone[j], ids[i], after[i] = 1, rank, after[j]
            before[after[j]] = i
            lower = False
            for k in (before[i], i):
                if k >= 0 and (new := rank_at(k)) >= 0:
                    if new not in places:
                        places[new] = []
                        heappush(queue, new)
                    places[new].append(k)
                    lower |= new < rank
            if lower:  # that pair comes first; the rest of this rank waits
                if rank not in places:
                    heappush(queue, rank)
                places.setdefault(rank, []).extend(todo[n + 1:])
                break
    return [token for token, dead in zip(ids[:-1], gone) if not dead]


class BytePairCodec:
    """Encoder and decoder of one rank table; ids are little-endian 32-bit integers."""

    def __init__(self, rank_file: bytes):
        pairs = [line.split() for line in rank_file.splitlines() if line]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.bytes = np.frombuffer(b"".join(self.tokens), np.uint8)
        self.sizes = np.fromiter(map(len, self.tokens), np.int64, len(self.tokens))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.split = regex.compile(PIECES).findall
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)])
        self.pair_ranks: dict[int, int] = {}
        self.pieces: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}  # ids of words that follow a single space

    def _rank(self, key: int) -> int:
        """Rank of a pair of tokens; -1 if they don't merge."""
        found = self.pair_ranks.get(key)
        if found is None:
            pair = self.tokens[key >> SHIFT] + self.tokens[key & (1 << SHIFT) - 1]
            found = self.pair_ranks[key] = self.ranks.get(pair, -1)
        return found

    def _ranks(self, keys: np.ndarray) -> np.ndarray:
        if len(keys) > 1000:
            keys, back = np.unique(keys, return_inverse=True)
            return self._ranks(keys)[back] if len(keys) <= 1000 else np.array(
                [self._rank(k) for k in keys.tolist()])[back]
        return np.array([self._rank(k) for k in keys.tolist()], np.int64)

    def replay(self, pieces: list[bytes]) -> list[bytes]:
        """Apply all merges to all pieces in rank order; the ids of each piece."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        bounds = np.concatenate([[0], np.cumsum(lengths + 1)])  # a -1 stands before each piece and at the end
        ids = np.full(bounds[-1] + 1, -1, np.int32)
        ids[np.arange(lengths.sum()) + np.repeat(np.arange(len(pieces)), lengths) + 1] = self.byte_ids[
            np.frombuffer(b"".join(pieces), np.uint8)]
        after, before = np.arange(1, len(ids) + 1, dtype=np.int32), np.arange(-1, len(ids) - 1, dtype=np.int32)
        places: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        queue: list[int] = []
        uneven: list[np.ndarray] = []

        def pairs(at: np.ndarray) -> np.ndarray:
            return ids[at].astype(np.int64) << SHIFT | ids[after[at]]

        def enter(at: np.ndarray) -> np.ndarray:
            """List the mergeable pairs that start at these positions; returns those ranked below ``now``."""
            at = at[(ids[at] >= 0) & (ids[after[at]] >= 0)]
            keys = pairs(at)
            ranks = self._ranks(keys)
            order = np.argsort(ranks, kind="stable")
            order = order[np.searchsorted(ranks[order], 0):]
            at, keys, ranks = at[order], keys[order], ranks[order]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(at)]
            for a, b in zip(cuts, cuts[1:]) if len(at) else ():
                rank = int(ranks[a])
                if rank not in places:
                    places[rank] = []
                    heappush(queue, rank)
                places[rank].append((at[a:b], keys[a:b]))
            return at[ranks < now]

        now = 0
        for start in range(0, len(ids) - 1, 1 << 18):
            enter(np.arange(start, min(start + (1 << 18), len(ids) - 1), dtype=np.int32))
        while queue:
            now = heappop(queue)
            found = places.pop(now)
            at, keys = found[0] if len(found) == 1 else map(np.concatenate, zip(*found))
            at = at[pairs(at) == keys]
            if not len(at):
                continue
            at.sort()
            at = at[np.append(True, at[1:] != at[:-1])]
            meets = np.flatnonzero(after[at[:-1]] == at[1:])
            if len(meets):
                uneven.append(at[meets])
                at = np.delete(at, meets + 1)
                at = at[np.append(after[at[:-1]] != at[1:], True)]
            gone = after[at]
            ids[at], ids[gone], after[at] = now, -2, after[gone]
            before[after[at]] = at
            lower = enter(np.concatenate([before[at], at]))
            if len(lower):
                uneven.append(lower)

        live = np.concatenate([[0], np.cumsum(ids >= 0)])[bounds] * 4
        told = ids[ids >= 0].astype("<u4").tobytes()
        out = [told[a:b] for a, b in zip(live[:-1].tolist(), live[1:].tolist())]
        if uneven:
            for i in np.unique(np.searchsorted(bounds, np.concatenate(uneven), side="right") - 1).tolist():
                out[i] = np.array(merge_one_by_one(pieces[i], self.ranks, self._rank), "<u4").tobytes()
        return out

    def _learn(self, found: Iterable[str]) -> None:
        """Encode the pieces that are not known yet."""
        new = []
        for piece in set(found).difference(self.pieces):
            whole = self.ranks.get(piece.encode())
            if whole is None:
                new.append(piece)
            else:
                self.pieces[piece] = whole.to_bytes(4, "little")
        self.pieces.update(zip(new, self.replay([p.encode() for p in new])))

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.pair_ranks) > MAX_KNOWN:
            self.pair_ranks.clear()
        # the texts are split twice, so that their words never stand in memory together
        even = [not UNEVEN.search(text) for text in texts]
        used: set[str] = set()
        for text, by_word in zip(texts, even):
            if by_word:
                used.update(text.split(" ")[1:])
        heads = [self.split(text.partition(" ")[0] if by_word else text) for text, by_word in zip(texts, even)]
        self.words = recent(self.words, used)
        new = list(used.difference(self.words))
        for start in range(0, len(new), STEP):
            some = new[start:start + STEP]
            parts = [self.split(" " + w) for w in some]
            self._learn(p for part in parts for p in part)
            for word, part in zip(some, parts):
                self.words[word] = b"".join(map(self.pieces.__getitem__, part))
            self.pieces.clear()  # rarely needed again once the words' ids are known
        self._learn(p for head in heads for p in head)
        return [b"".join(map(self.pieces.__getitem__, head))
                + b"".join(map(self.words.__getitem__, text.split(" ")[1:] if by_word else ()))
                for text, head, by_word in zip(texts, heads, even)]

    def decode(self, ids: bytes) -> bytes:
        """Gather the bytes of all tokens at once."""
        at = np.frombuffer(ids, "<u4")
        sizes = self.sizes[at]
        places = np.repeat(self.starts[at] - np.cumsum(sizes) + sizes, sizes)
        places += np.arange(len(places))
        return self.bytes[places].tobytes()


def _codec(rank_file: bytes) -> BytePairCodec:
    """The process's codec for a rank table; tasks that follow reuse what it has learnt."""
    key = hash(rank_file)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = BytePairCodec(rank_file)
    return _codecs[key]


def _read(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def encode(docs: DataFrame, rank_path: str, decoded: bool = False) -> DataFrame:
    """Encode every whole text: (doc_id, ids), one row per input row.

    With ``decoded``, a third column holds the bytes that ``decode`` makes of the ids,
    without a second pass through Python.

    ``rank_path`` names a file of base64 tokens and their ranks, read by the caller's
    process only. ``ids`` holds little-endian unsigned 32-bit integers. A null text
    counts as empty and gives no ids. There are no special tokens; their strings are
    ordinary text. Other columns are ignored.
    """
    table = _read(rank_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(table)
        for batch in text_slices(batches, 1, 4 << 20):
            ids = codec.encode([t or "" for t in batch.column(1).to_pylist()])
            found = [batch.column(0), pa.array(ids, pa.binary())]
            if decoded:
                found.append(pa.array(map(codec.decode, ids), pa.binary()))
            yield pa.RecordBatch.from_arrays(found, names)
            del ids, found
        # only the words stay for the process's next task
        codec.pieces.clear()
        codec.pair_ranks.clear()
        pa.default_memory_pool().release_unused()

    names = ["doc_id", "ids", "decoded"][:2 + decoded]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, ids binary" + ", decoded binary" * decoded)


def decode(encoded: DataFrame, rank_path: str) -> DataFrame:
    """Turn ids back into bytes: (doc_id, ids, decoded), one row per input row."""
    table = _read(rank_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(table)
        for batch in text_slices(batches, 1):
            text = [codec.decode(x or b"") for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(text, pa.binary())],
                                             ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(
        run, "doc_id long, ids binary, decoded binary")
