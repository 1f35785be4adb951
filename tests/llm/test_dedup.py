"""Exact and near duplicates of small made-up texts against brute force."""

import hashlib
import random
import re

import numpy as np
import pytest

from litmine.llm import near_dedup
from litmine.llm.exact_dedup import exact_duplicates
from litmine.llm.near_dedup import near_duplicates
from tests.llm.test_components import plain_components

DOCS = "doc_id long, text string, kept string, component long"


def frame(spark, texts):
    # extra columns carry names that the results use too
    return spark.createDataFrame([(i, t, "x", 7) for i, t in texts], DOCS)


def made_up_texts(seed=1):
    """Texts of invented words: originals, edited copies, shared passages, odd ones."""
    rnd = random.Random(seed)
    vocabulary = ["".join(rnd.choices("abcdeiounrst", k=rnd.randint(2, 8))) for _ in range(4000)]
    words = lambda n: rnd.choices(vocabulary, k=n)
    texts = []
    for _ in range(40):
        base = words(rnd.randint(20, 400))
        texts.append(" ".join(base))
        for _ in range(rnd.randint(0, 6)):
            copy = list(base)
            for _ in range(rnd.randint(0, max(1, len(base) // 50))):
                copy[rnd.randrange(len(copy))] = rnd.choice(vocabulary)
            texts.append(" ".join(copy))
    passage = words(60)  # many documents share most of their words, but not enough of them
    texts += [" ".join(passage + words(25)) for _ in range(60)]
    texts += [None, "", " \n\t ", "one", "one", "One two", "one two", "Ünï cödé ünï cödé x y",
              texts[0].upper(), texts[0].replace(" ", "\n \t", 3), " ".join(words(30000))]
    texts += [texts[-1]] * 2
    rnd.shuffle(texts)
    return list(enumerate(texts))


def test_exact_duplicates(spark):
    texts = made_up_texts()
    norm = {i: re.sub("[\x20\x09-\x0d]+", " ", t or "") for i, t in texts}
    got = exact_duplicates(frame(spark, texts)).collect()
    assert len(got) == len(texts)
    for r in got:
        same = [i for i in norm if norm[i] == norm[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (min(same), len(same), min(same) == r.doc_id)
        assert r.text_sha256 == hashlib.sha256(norm[r.doc_id].encode()).hexdigest()


def word_sets(texts):
    out = {}
    for i, t in texts:
        w = [x for x in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")) if x]
        out[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    return out


def plain_links(sets):
    ids = sorted(i for i in sets if sets[i])
    return [(a, b) for n, a in enumerate(ids) for b in ids[n + 1:]
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]


@pytest.mark.parametrize("block", [near_dedup.BLOCK, 8])
def test_near_duplicates(spark, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    texts = made_up_texts(2)
    sets = word_sets(texts)
    want = plain_components(plain_links(sets))
    assert len(want) > 50
    for r in near_duplicates(frame(spark, texts)).collect():
        assert r.n_shingles == len(sets[r.doc_id])
        assert r.component_id == want.get(r.doc_id, r.doc_id), r
        assert r.kept == (r.component_id == r.doc_id)


def test_signatures_within_the_distance_share_a_key():
    rng = np.random.default_rng(3)
    a = rng.integers(0, 2**16, (500, near_dedup.VALUES), dtype=np.uint16)
    b = a.copy()
    for row in b:
        at = rng.choice(near_dedup.VALUES, near_dedup.MAX_DISTANCE, replace=False)
        row[at] ^= 1
    assert (near_dedup.index_keys(a) == near_dedup.index_keys(b)).any(axis=1).all()


@pytest.mark.parametrize("find", [exact_duplicates, near_duplicates])
def test_empty_table(spark, find):
    assert find(frame(spark, [])).count() == 0
