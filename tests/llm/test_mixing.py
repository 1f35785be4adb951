"""The mix of made-up sources: targets, balance and reruns."""

import random

import numpy as np
import pytest

from litmine.llm import mixing
from litmine.llm.mixing import flight, mix_copies, mixed


def plain_targets(sizes):
    """Share words by weight, cap, and share the excess anew until none is above its cap."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, open_, out = 1.5 * sum(sizes.values()), set(sizes), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > 2 * sizes[s]}
        if not full:
            return out | {s: level * weight[s] for s in open_}
        for s in full:
            out[s] = 2.0 * sizes[s]
            left -= out[s]
        open_ -= full
    return out


def made_up_documents(spark, n=3000):
    rnd = random.Random(5)
    sources = ["a"] * 30 + ["b", "Z", "é", "\U0001F600", "ｚ", None, "c", "d", "e"] * 3
    rows = [(i, rnd.choice([None, "", "w " * rnd.randint(1, 200)]) if i % 50 else "long " * 2000,
             rnd.choice(sources), 1) for i in range(n)] + [(n, None, "empty", 1)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, source string, target int")


@pytest.mark.parametrize("block", [mixing.BLOCK, 40])
def test_mix(spark, monkeypatch, block):
    monkeypatch.setattr(mixing, "BLOCK", block)
    rows, docs = made_up_documents(spark)
    got = {r.doc_id: r for r in mix_copies(docs).collect()}
    assert len(got) == len(rows)
    sizes, taken, largest = {}, {}, {}
    for i, text, source, _ in rows:
        n, r = len((text or "").split()), got[i]
        assert r.size == n and r.taken == n * r.copies and 0 <= r.copies <= 2
        sizes[source] = sizes.get(source, 0) + n
        taken[source] = taken.get(source, 0) + r.taken
    want = plain_targets(sizes)
    for i, _, source, _ in rows:
        assert got[i].source_size == sizes[source] and got[i].target == pytest.approx(want[source])
    for source in sizes:
        assert abs(taken[source] - want[source]) <= 200, source
    again = {r.doc_id: r for r in mix_copies(docs.repartition(3)).collect()}
    assert again == got
    counts = {r.doc_id: r["count"] for r in mixed(docs).groupBy("doc_id").count().collect()}
    assert counts == {i: r.copies for i, r in got.items() if r.copies}


def test_flight_keeps_both_sums():
    rnd = np.random.default_rng(6)
    sizes, parts = rnd.integers(0, 500, 400).astype(float), rnd.random(400)
    moved = flight(sizes, parts, [1])
    assert ((moved > 0) & (moved < 1)).sum() <= 2
    assert moved.sum() == pytest.approx(parts.sum(), abs=1e-4)
    assert moved @ sizes == pytest.approx(parts @ sizes, abs=1e-2)


def test_empty_table(spark):
    assert mix_copies(made_up_documents(spark)[1].limit(0)).count() == 0
