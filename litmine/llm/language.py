"""Language identification by words first, then by shorter and shorter letter groups.

A known word votes with its logarithmic frequency in each language. An unseen word is
taken apart into groups of five letters; if none of them is known either, into groups
of four, and so on down to single letters.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from litmine.llm.bpe import MAX_KNOWN
from litmine.llm.tables import bounded, slices

TRAINING_DOCUMENTS = 5000  # about so many documents of each language, at most, are learnt from
# Most frequent words, and groups of each length, kept for each language. With L languages a
# model has at most 6 * L * MODEL_ENTRIES entries of 8 + 4 * L bytes: 115 MB for four.
MODEL_ENTRIES = 200_000
LONGEST = 5
WORD = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
HASH_SEED = 42  # of Spark's xxhash64


def words(text: str | None) -> list[str]:
    """Lower-case runs of letters of a whole text; none if it has no letter."""
    found = WORD.findall((text or "").lower())
    return found if any(c.isalpha() for w in found for c in w) else []


def groups(word: str, n: int) -> list[str]:
    """Neighbouring letters of a word, n at a time, with a mark for both its ends."""
    marked = f" {word} "
    return [marked[i:i + n] for i in range(len(marked) - n + 1)]


class Frequencies:
    """Rows of logarithmic frequencies by language, found by the hashes of their entries."""

    def __init__(self, keys: np.ndarray, rows: np.ndarray):
        self.keys, self.rows = keys, rows  # keys in order

    def places(self, entries: list[str]) -> np.ndarray:
        """The row of each entry; -1 if it isn't known."""
        wanted = np.array([xxhash.xxh64_intdigest(e.encode(), HASH_SEED) for e in entries], np.uint64).view(np.int64)
        if not len(self.keys):
            return np.full(len(wanted), -1)
        at = np.searchsorted(self.keys, wanted).clip(max=len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, at, -1)

    def __contains__(self, entry: str) -> bool:
        return self.places([entry])[0] >= 0


class LanguageModel:
    """Logarithmic frequencies of words (length 0) and letter groups by language.

    Takes a row for each entry and language: n (length), key (hash of the entry), lang,
    times and total (of all entries of that length and language).
    """

    def __init__(self, counts: pa.Table):
        lang = counts["lang"].combine_chunks().dictionary_encode()
        names = lang.dictionary.to_pylist()
        self.languages = sorted(names)
        of = np.array([self.languages.index(x) for x in names], int)[lang.indices.to_numpy()]
        length, key, times, total = (counts[c].to_numpy() for c in ("n", "key", "times", "total"))
        self.known: list[Frequencies] = []
        for n in range(LONGEST + 1):
            here = length == n
            keys, at = np.unique(key[here], return_inverse=True)
            size = np.ones(len(names))
            size[of[here]] = total[here] + 1
            rows = np.full((len(keys), len(names)), 0.5, np.float32)
            rows[at, of[here]] += times[here]
            self.known.append(Frequencies(keys, np.log(rows / size).astype(np.float32)))
        self.seen: dict[str, int] = {}  # rows of the votes of words met so far
        self.votes = np.zeros((1024, len(self.languages)))

    def vote(self, word: str) -> np.ndarray:
        """What the longest known letter groups of an unseen word say."""
        for n in range(LONGEST, 0, -1):
            at = self.known[n].places(groups(word, n))
            if (at >= 0).any():
                return self.known[n].rows[at[at >= 0]].mean(axis=0)
        return np.zeros(len(self.languages))

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language of a text and its share of belief, spread over at most 100 words' worth."""
        found = words(text)
        if not found or not self.languages:
            return UNKNOWN, 0.0
        if len(self.seen) > MAX_KNOWN:
            self.seen.clear()
        new = list(set(found).difference(self.seen))
        for word, at in zip(new, self.known[0].places(new).tolist()):
            if len(self.seen) == len(self.votes):
                self.votes = np.concatenate([self.votes, np.zeros_like(self.votes)])
            self.votes[len(self.seen)] = self.known[0].rows[at] if at >= 0 else self.vote(word)
            self.seen[word] = len(self.seen)
        total = self.votes[np.fromiter(map(self.seen.__getitem__, found), int, len(found))].sum(axis=0)
        belief = np.exp((total - total.max()) * min(1, 100 / len(found)))
        best = int(belief.argmax())
        return self.languages[best], float(belief[best] / belief.sum())


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word and letter-group counts of the texts of one task."""
    counts: dict[str, Counter] = defaultdict(Counter)

    def told() -> Iterator[pa.RecordBatch]:
        for lang, own in counts.items():
            for n in range(LONGEST + 1):
                here = Counter() if n else own
                for word, times in own.items() if n else ():
                    for group in groups(word, n):
                        here[group] += times
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(here)), pa.array([n] * len(here), pa.int32()), pa.array(list(here)),
                     pa.array(list(here.values()), pa.int64())], ["lang", "n", "entry", "times"])
        counts.clear()

    for batch in slices(batches):
        for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            counts[lang].update(words(text))
        if sum(map(len, counts.values())) > MAX_KNOWN:
            yield from told()
    yield from told()


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Learn from documents with a language (columns doc_id, text, lang; others are ignored).

    Documents without a language are left out. Of each language, a sample by hashed
    doc_id of about ``TRAINING_DOCUMENTS`` is read, and the ``MODEL_ENTRIES`` most
    frequent entries of each kind are kept, so the model's size is bounded. An entry kept
    for one language has its true counts in all of them.
    """
    docs = docs.where("lang is not null").select("doc_id", "text", "lang")
    share = docs.groupBy("lang").agg((F.lit(TRAINING_DOCUMENTS) / F.count(F.lit(1))).alias("_share"))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    sample = docs.join(bounded(share), "lang").where(part < F.col("_share")).select("text", "lang")
    counts = (sample.mapInArrow(_counted, "lang string, n int, entry string, times long")
              .groupBy("lang", "n", "entry").agg(F.sum("times").alias("times")))
    kind = Window.partitionBy("lang", "n")
    ranked = (counts.withColumn("total", F.sum("times").over(kind))
              .withColumn("place", F.row_number().over(kind.orderBy(F.desc("times"), "entry"))))
    best = F.min("place").over(Window.partitionBy("n", "entry"))
    return LanguageModel(ranked.withColumn("best", best).where(F.col("best") <= MODEL_ENTRIES)
                         .select("n", F.xxhash64("entry").alias("key"), "lang", "times", "total").toArrow())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) of every whole text; ``und`` and 0 where there is no letter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [model.predict(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double")
