"""Near-duplicate vectors against all cosines, on made-up vectors."""

import numpy as np
import pytest

from litmine.llm import vector_dedup
from litmine.llm.vector_dedup import near_duplicate_vectors
from tests.llm.test_components import plain_components

SCHEMA = "vec_id long, embedding array<double>, label int, n_links string"


def made_up_vectors():
    rng = np.random.default_rng(9)
    base = rng.normal(size=(60, 32))
    rows = []
    for i in range(700):
        v = base[i % 60 if i > 150 else 3] + rng.normal(size=32) * rng.choice([0, 0.05, 0.14, 0.2])
        rows.append((v * rng.choice([1e-3, 1, 50])).tolist())
    nan = [float("nan")] + [1.0] * 31
    rows += [None, [], [0.0] * 32, nan, [float("inf")] * 32, [None] + [1.0] * 31, [1.0, 2.0], [1.0, 2.0], rows[0], rows[0]]
    labels = [None if i % 41 == 0 else int(i % 7 == 0) for i in range(len(rows))]
    order = rng.permutation(len(rows)).tolist()
    return [(i, v, label, "x") for i, v, label in zip(order, rows, labels)]


def plain_links(rows):
    found = []
    for i, v, label, _ in rows:
        if label is not None and v and None not in v and np.isfinite(v).all() and any(v):
            found.append((i, np.array(v) / np.linalg.norm(v), label))
    return [(a, b) for n, (a, u, k) in enumerate(found) for b, v, m in found[n + 1:]
            if k == m and len(u) == len(v) and u @ v >= 0.98]


@pytest.mark.parametrize("block", [vector_dedup.BLOCK, 16])
@pytest.mark.parametrize("size", [0, 3])
def test_all_links(spark, monkeypatch, block, size):
    monkeypatch.setattr(vector_dedup, "BLOCK", block)
    monkeypatch.setattr(vector_dedup, "least_work", lambda *_: (size, vector_dedup.rounds_needed(size)))
    rows = made_up_vectors()
    links = plain_links(rows)
    assert len(links) > 1000
    groups = plain_components(links)
    got = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.n_links == sum(r.vec_id in pair for pair in links)
        assert r.component_id == groups.get(r.vec_id, r.vec_id)
        assert r.kept == (r.component_id == r.vec_id)


def test_work_grows_more_slowly_than_pairs():
    def compared(n):
        size, rounds = vector_dedup.least_work(n, n * n / 2, 0.2)
        return rounds * n * n / 2 * vector_dedup.shared_cell(vector_dedup.CELL * 0.2 / 2**0.5) ** size

    assert vector_dedup.least_work(1000, 1000**2 / 2, 0.2) == (0, 1)
    assert compared(10**8) / compared(10**6) < 100**1.3


def test_cells_hold_wanted_pairs_as_often_as_calculated():
    rng = np.random.default_rng(3)
    x, y = rng.normal(size=(2, 4000, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    y -= (x * y).sum(axis=1)[:, None] * x
    y = 0.98 * x + (1 - 0.98**2) ** 0.5 * y / np.linalg.norm(y, axis=1)[:, None]
    a, b = (vector_dedup.cells(v, 4, 5, 0.2) for v in (x, y))
    assert (a == b).mean() == pytest.approx(vector_dedup.shared_cell(vector_dedup.CELL) ** 4, abs=0.02)


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
