"""Held-out accuracy of the learnt scores on made-up texts, and odd tables."""

import random

import numpy as np
import pytest

from litmine.llm import language, quality, toxicity


def made_up_documents(n=900):
    """Half plain prose, half symbol junk; some with one of three made-up insults; two languages."""
    rnd = random.Random(8)
    words = {lang: ["".join(rnd.choices(letters, k=rnd.randint(2, 8))) for _ in range(800)]
             for lang, letters in (("xa", "aeioulmnrst"), ("xb", "aouhkwzxyjb"))}
    rows = []
    for i in range(n):
        lang = rnd.choice(["xa", "xb"])
        text = rnd.choices(words[lang], k=rnd.randint(15, 300))
        toxic = rnd.random() < 0.3
        if toxic:
            for _ in range(3):
                text.insert(rnd.randrange(len(text)), rnd.choice(["blorgh", "snurk", "gnaff"]))
        good = rnd.random() < 0.6
        if not good:
            text = [w + rnd.choice(["$$$", "###", " |"]) for w in text]
        rows.append((i, " ".join(text), lang, int(good), int(toxic), 0.5))
    return rows


ODD = [(10001, None, None, None, None, 0.5), (10002, "", "xa", None, None, 0.5), (10003, "12 34 ²", "xb", None, None, 0.5),
       (10004, "aeiou " * 60000, "xa", None, None, 0.5)]
SCHEMA = "doc_id long, text string, lang string, good int, toxic int, score double"


@pytest.fixture(scope="module")
def tables(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows + ODD, SCHEMA)
    return rows, docs, docs.where("doc_id % 3 != 1")


def accuracy(rows, got, at):
    held = [r for r in rows if r[0] % 3 == 1]
    return np.mean([got[r[0]] == r[at] for r in held])


def test_quality(tables):
    rows, docs, known = tables
    found = quality.document_statistics(docs)
    model = quality.fit_quality(found, known.selectExpr("doc_id", "good as label"))
    scores = {r.doc_id: r.score for r in quality.score_quality(found, model).collect()}
    assert len(scores) == len(rows) + len(ODD) and all(0 <= s <= 1 for s in scores.values())
    assert accuracy(rows, {i: int(s >= 0.5) for i, s in scores.items()}, 3) > 0.97
    kept = quality.good_documents(docs, model)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, s in scores.items() if s >= 0.5}
    none = quality.fit_quality(found, known.selectExpr("doc_id", "good as label").limit(0))
    assert {r.score for r in quality.score_quality(found, none).collect()} == {0.5}
    assert quality.score_quality(found.limit(0), model).count() == 0


def test_isotonic_chances_never_fall():
    rnd = np.random.default_rng(1)
    ones = rnd.integers(0, 5, 60)
    scores, chances = quality.isotonic(np.arange(60.0), np.full(60, 5.0), ones.astype(float))
    assert (np.diff(scores) > 0).all() and ((0 < chances) & (chances < 1)).all()


def test_toxicity(tables):
    rows, docs, known = tables
    model = toxicity.fit_toxicity(docs, known.selectExpr("doc_id", "toxic as label"))
    assert 3 <= len(model[0]) < 500
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert len(scores) == len(rows) + len(ODD) and all(0 <= s <= 1 for s in scores.values())
    assert accuracy(rows, {i: int(s >= 0.5) for i, s in scores.items()}, 4) > 0.97
    none = toxicity.fit_toxicity(docs, known.selectExpr("doc_id", "toxic as label").limit(0))
    assert toxicity.score_toxicity(docs, none).count() == len(scores)


def test_language(tables):
    rows, docs, known = tables
    model = language.fit_languages(known)
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_languages(docs, model).collect()}
    assert accuracy(rows, {i: g[0] for i, g in got.items()}, 2) > 0.99
    assert [got[r[0]][0] for r in ODD] == ["und", "und", "und", "xa"]
    assert all(0 <= s <= 1 for _, s in got.values())
    assert model.predict("zzhkwx")[0] == "xb" and "zzhkwx" not in model.known[0]
    none = language.fit_languages(docs.limit(0))
    assert {r.lang_pred for r in language.identify_languages(docs, none).collect()} == {"und"}


def test_language_counts_of_kept_words(spark, monkeypatch):
    # made-up words: "both" is the most frequent one of xa, but only the third of xb
    rows = [(1, "both both both one", "xa"), (2, "two two two three three three both both four", "xb")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    monkeypatch.setattr(language, "MODEL_ENTRIES", 2)
    known = language.fit_languages(docs).known[0]
    assert "four" not in known
    assert np.exp(known.rows[known.places(["both"])[0]]) == pytest.approx([3.5 / 5, 2.5 / 10])


def test_rare_words_are_kept(spark):
    # 6,000 made-up words, each seen once
    text = " ".join("".join(chr(97 + i // 26**k % 26) for k in range(3)) for i in range(6000))
    docs = spark.createDataFrame([(1, text, "xa")], "doc_id long, text string, lang string")
    assert len(language.fit_languages(docs).known[0].keys) == 6000


def test_toxicity_sample_of_any_number_of_labels():
    for n in (0, 1, toxicity.TRAINING_DOCUMENTS, 10**6, 10**11):
        share = (toxicity.hash_bound(n) + 2**63 + 1) / 2**64
        assert share * n == pytest.approx(min(n, toxicity.TRAINING_DOCUMENTS), rel=1e-6)
