"""Stages of the corpus pipeline on small made-up documents."""

from math import comb

import pytest

import corpus_pipeline
from litmine.llm import near_dedup


def numbered(start, n=104):
    return [f"w{i}" for i in range(start, start + n)]


def test_near_copies_of_four_fifths_are_dropped(spark):
    changed = numbered(0)
    changed[30] = changed[70] = "x"  # 90 of 110 shingles are shared: 82 %
    far = numbered(0)
    far[20] = far[50] = far[80] = "y"  # 85 of 115: 74 %
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate([numbered(0), changed, far, numbered(500)])],
                                 "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()) == [0, 2, 3]


def test_pairs_at_the_threshold_are_within_the_distance():
    alike, n = corpus_pipeline.NEAR_PERCENT / 100, near_dedup.VALUES
    missed = sum(comb(n, k) * (1 - alike) ** k * alike ** (n - k) for k in range(near_dedup.MAX_DISTANCE + 1, n + 1))
    assert missed < 1e-5


def test_stages_on_missing_empty_and_repeated_texts(spark):
    rows = [(1, None, "a"), (2, "", None), (3, "one two", "a"), (4, "one \n two", "b"), (5, "one three", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    ids = lambda df: sorted(r.doc_id for r in df.collect())
    assert ids(corpus_pipeline.drop_exact_copies(spark, docs, "")) == [1, 3, 5]
    assert ids(corpus_pipeline.drop_near_copies(spark, docs, "")) == [1, 2, 3, 5]
    mix = corpus_pipeline.mix_sources(spark, docs, "")
    assert mix.columns == docs.columns and set(ids(mix)) <= {1, 2, 3, 4, 5}
    encoded = {r.doc_id: (r.n_tokens, r.text) for r in corpus_pipeline.encode_texts(spark, docs, "").collect()}
    assert encoded[1] == encoded[2] == (0, "")
    assert {i: text for i, (_, text) in encoded.items()} == {i: text or "" for i, text, _ in rows}


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES[1:]])
def test_stages_on_no_documents(spark, stage):
    assert stage(spark, spark.createDataFrame([], "doc_id long, text string, source string"), "").count() == 0
