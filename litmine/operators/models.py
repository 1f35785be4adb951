"""Hooks for trained models in place of the lexicon tagger and recognizer.

A model is given as a loader: a function of no arguments returning the
model. Loading happens once per task on the executors, never on the driver,
and the model sees one paper at a time, so no group outgrows a paper.

Tagger: ``tag(words: list[str]) -> list[str]``, one tag per word, using the
whole sequence as context. Recognizer: ``find(words: list[str])`` returning
``(start, n_words, label)`` triples with 1-based word starts.

A model may also have a method ``many`` that takes a list of such texts and returns the
list of their results; then it gets all texts of a batch at once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_WEIGHTS = 2_000_000  # rows of a weight table that travels with the tasks
START, END = "-START-", "-END-"  # the places outside a text
TAGGED = "paper_id long, field string, pos int, lemma string, tag string"
MENTIONS = "paper_id long, start int, mention string, label string"


def tag_with_model(lemmas: DataFrame, load_tagger: Callable) -> DataFrame:
    """Contextual tags for (paper_id, field, pos, lemma) rows, per field sequence."""
    seqs = (lemmas.groupBy("paper_id", "field")
            .agg(F.sort_array(F.collect_list(F.struct("pos", "lemma"))).alias("s"))
            .select("paper_id", "field", "s.pos", "s.lemma"))

    def run(batches):
        tagger = load_tagger()
        many = getattr(tagger, "many", lambda texts: [tagger(words) for words in texts])
        for batch in batches:
            paper, field, pos, lemma = batch.columns
            tags = [tag for text in many(lemma.to_pylist()) for tag in text]
            row = pos.value_parent_indices()
            yield pa.RecordBatch.from_arrays(
                [paper.take(row), field.take(row), pos.flatten(), lemma.flatten(), pa.array(tags, pa.string())],
                ["paper_id", "field", "pos", "lemma", "tag"])

    return seqs.mapInArrow(run, TAGGED)


def extract_with_model(docs: DataFrame, load_recognizer: Callable) -> DataFrame:
    """Mentions found by a trained recognizer in each (paper_id, doc)."""

    def run(batches):
        model = load_recognizer()
        many = getattr(model, "many", lambda texts: [model(words) for words in texts])
        for pdf in batches:
            out = []
            texts = [doc.split(" ") if doc else [] for doc in pdf["doc"]]
            for pid, words, found in zip(pdf["paper_id"], texts, many(texts)):
                for start, n, label in found:
                    out.append((pid, int(start), " ".join(words[start - 1:start - 1 + n]), label))
            yield pd.DataFrame(out, columns=["paper_id", "start", "mention", "label"])

    return docs.select("paper_id", "doc").mapInPandas(run, MENTIONS)


def read_weights(table: DataFrame) -> dict[str, dict[str, int]]:
    """Weights of a linear model from its rows (feature, label, weight), by feature."""
    rows = table.limit(MAX_WEIGHTS + 1).collect()
    if len(rows) > MAX_WEIGHTS:
        raise ValueError(f"a model of more than {MAX_WEIGHTS} weights is too large to send to tasks")
    weights: dict[str, dict[str, int]] = defaultdict(dict)
    for feature, label, weight in rows:
        weights[feature][label] = weight
    return dict(weights)


class LinearLabels:
    """Labeller of word sequences that looks at the words around and the labels before.

    Labels are chosen from left to right: the greatest sum of weights, then the first in
    code-point order. ``kind`` is what the model calls a label ("tag" or "label").
    A label depends on those before it in its text only, so many texts are labelled side
    by side, a place at a time.
    """

    def __init__(self, weights: dict[str, dict[str, int]], kind: str):
        self.weights = weights
        self.labels = sorted({label for found in weights.values() for label in found})
        self.column = {label: i for i, label in enumerate(self.labels)}
        before = [*self.labels, START]
        self.after_one = self._scores([(f"prev_{kind}={a}",) for a in before])
        pairs = [f"prev_{kind}s={a} {b}" for a in before for b in before]
        known = [pair for pair in pairs if pair in weights]
        rows = {pair: i for i, pair in enumerate(known, 1)}  # row 0: pairs without weights
        self.pair_row = np.array([rows.get(pair, 0) for pair in pairs]).reshape(len(before), -1)
        self.after_two = self._scores([(), *((pair,) for pair in known)])

    def _scores(self, features: list[tuple[str, ...]]) -> np.ndarray:
        """For each tuple of features, the sum of their weights for every label."""
        scores = np.zeros((len(features), len(self.labels)), np.int64)
        for row, some in enumerate(features):
            for feature in some:
                for label, weight in self.weights.get(feature, {}).items():
                    scores[row, self.column[label]] += weight
        return scores

    def __call__(self, words: list[str]) -> list[str]:
        return self.many([words])[0]

    def many(self, texts: list[list[str]]) -> list[list[str]]:
        sizes = np.array([len(words) for words in texts], np.int64)
        order = np.argsort(-sizes, kind="stable")  # so those with a word at a place come first
        ends = np.cumsum(sizes + 2)
        first = (ends - sizes - 1)[order]
        codes, words = pd.factorize(np.array([w for text in texts for w in (START, *text, END)], object))
        own = self._scores([("bias", "digits" if w.isdigit() else "", f"word={w}", f"suffix={w[-3:]}") for w in words])
        left, right = (self._scores([(f"{side}_word={w}",) for w in words]) for side in ("prev", "next"))
        chosen = np.zeros(len(codes), np.int64)
        one, two = (np.full(len(texts), len(self.labels)) for _ in range(2))
        for place in range(sizes.max(initial=0)):
            n = np.count_nonzero(sizes > place)
            at = first[:n] + place
            scores = (own[codes[at]] + left[codes[at - 1]] + right[codes[at + 1]]
                      + self.after_one[one[:n]] + self.after_two[self.pair_row[two[:n], one[:n]]])
            two[:n], one[:n] = one[:n], scores.argmax(axis=1)
            chosen[at] = one[:n]
        named = np.array(self.labels, object)[chosen].tolist() if self.labels else []
        return [named[end - size - 1:end - 1] for end, size in zip(ends.tolist(), sizes.tolist())]


def linear_labels(weights: dict[str, dict[str, int]], kind: str) -> LinearLabels:
    """Labeller of word sequences from the weights of a linear model."""
    return LinearLabels(weights, kind)


class Mentions:
    """Recognizer from a labeller: B-X opens a mention of X, I-X goes on with it (or opens one)."""

    def __init__(self, label_words: Callable):
        self.label_words = label_words

    def __call__(self, words: list[str]) -> list[tuple[int, int, str]]:
        return self._found(self.label_words(words))

    def many(self, texts: list[list[str]]) -> list[list[tuple[int, int, str]]]:
        many = getattr(self.label_words, "many", lambda texts: [self.label_words(words) for words in texts])
        return [self._found(labels) for labels in many(texts)]

    @staticmethod
    def _found(labels: list[str]) -> list[tuple[int, int, str]]:
        found: list[list] = []
        open_kind = None
        for i, label in enumerate(labels, 1):
            part, _, kind = label.partition("-")
            if kind and part == "I" and kind == open_kind:
                found[-1][1] += 1
            elif kind:
                found.append([i, 1, kind])
            open_kind = kind or None
        return [tuple(f) for f in found]


def mentions_of(label_words: Callable) -> Mentions:
    return Mentions(label_words)
