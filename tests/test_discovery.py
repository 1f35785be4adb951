"""Genes and diseases found together, against plain Python over small made-up rows."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from litmine.operators import associations, naming, neighbours, ranking
from litmine.plans import jobs
from tests.conftest import data_dir

WORD = r"[^\W]"  # letters, numbers and '_'


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_cooccurrence(spark):
    rng = random.Random(4)
    found = [(rng.randrange(30), rng.choice(["edema", "Edema", "lung cancer", "étude", "a"])) for _ in range(150)]
    want = Counter()
    for p in {p for p, _ in found}:
        want.update(combinations(sorted({m for q, m in found if q == p}), 2))
    got = associations.cooccurrence(spark.createDataFrame(found, "paper_id long, mention string"))
    assert rows(got) == sorted(((*pair, n) for pair, n in want.items()), key=str)
    assert associations.cooccurrence(spark.createDataFrame([], "paper_id long, mention string")).count() == 0


def test_named_symbols(spark):
    symbols = ["AB1", "HLA-A", "A", "p53 like", "-X", "É2", r"Q\E", "(B)"]
    texts = ["<i>AB1</i> and AB12, ab1", "anti-AB1", "HLA-A2", "HLA-A.", "xHLA-A HLA-A", "HLA B", "p53 like", "p53 liked",
             "a-X", "-X", "--X_", "É2É", "(É2)", r"a Q\E b", "(B)c", "a(B) (B)", "", None, "A", "_A A_"]
    want = {(i, s) for i, t in enumerate(texts) for s in symbols
            if re.search(rf"(?<!{WORD}){re.escape(s)}(?!{WORD})", t or "")}
    got = naming.named_symbols(spark.createDataFrame(list(enumerate(texts)), "unit int, text string"),
                               spark.createDataFrame([(s,) for s in symbols * 2], "symbol string"))
    assert rows(got) == sorted(want, key=str)


def test_sentences(spark):
    papers = spark.createDataFrame([
        (1, " A title. With a stop ", "One. Two?  Three!\nFour 1.5 mg.Five ... end"), (2, "", "")],
        "paper_id long, title string, abstract string")
    got = [(*r.unit, r.text) for r in naming.sentences(papers).collect()]
    assert sorted(got) == [(1, 0, "A title. With a stop"), (1, 1, "One."), (1, 2, "Two?"), (1, 3, "Three!"),
                           (1, 4, "Four 1.5 mg.Five ..."), (1, 5, "end"), (2, 0, ""), (2, 1, "")]


def test_gene_papers_and_sentences_of_odd_tables(spark):
    """Rows of the odd tables: what is named is what a search of every text for every symbol finds."""
    folder = data_dir("odd")
    genes = [(r.gene_id, r.symbol) for r in jobs.ingest_gene_records(spark, folder).collect() if r.symbol]
    papers = jobs.ingest_articles(spark, folder).collect()
    links = {(r.gene_id, r.paper_id) for r in jobs.ingest_gene_links(spark, folder).collect()}
    by_symbol = defaultdict(list)
    for g, s in genes:
        by_symbol[s].append(g)
    named = lambda text: {g for w in re.findall(r"\w+", text) for g in by_symbol.get(w, ())}
    want = {(g, p.paper_id, g in named(p.title), (g, p.paper_id) in links)
            for p in papers for g in named(p.title) | named(p.abstract)}
    assert rows(jobs.find_gene_papers(spark, folder)) == sorted(want, key=str)

    texts = {p.paper_id: (p.title, p.abstract) for p in papers}
    diseases = {r.mention for r in jobs.filter_entities(spark, folder).collect()}
    found = jobs.evidence_sentences(spark, folder).collect()
    assert len({(r.gene_id, r.disease, r.paper_id, r.sentence_pos) for r in found}) == len(found) > 0
    for r in found:
        assert r.sentence in texts[r.paper_id][r.sentence_pos > 0] and r.gene_id in named(r.sentence)
    assert len({r.disease for r in found} & diseases) > 0


@pytest.mark.parametrize("block", [7, 1024])
def test_similar_genes(spark, monkeypatch, block):
    monkeypatch.setattr(neighbours, "BLOCK_GENES", block)
    rng = random.Random(block)
    held = {(str(rng.randrange(40)), f"C{int(rng.expovariate(0.2))}") for _ in range(300)} | {
        (str(g), "C0") for g in range(41)} | {("50", "C900"), ("51", "C900")}
    own = defaultdict(set)
    for g, d in held:
        own[g].add(d)
    n = Counter(d for _, d in held)
    weight = lambda ds: math.fsum(math.log(len(own) / n[d]) for d in ds)
    want = []
    for g in own:
        near = []
        for o in own:
            either = weight(own[g] | own[o])
            similarity = round(weight(own[g] & own[o]) / either, 6) if either else 0
            if o != g and similarity > 0:
                near.append((-similarity, o))
        want += [(g, i + 1, o, -s, len(own[g] & own[o])) for i, (s, o) in enumerate(sorted(near)[:10])]
    got = neighbours.similar_genes(spark.createDataFrame(sorted(held), "gene_key string, disease_id string"))
    assert rows(got) == sorted(want, key=str)


def test_similar_genes_with_equal_diseases(spark, monkeypatch):
    """Of many genes with the same diseases, the first by name are the nearest, also of other genes."""
    monkeypatch.setattr(neighbours, "BLOCK_GENES", 2)
    held = [(f"g{i}", d) for i in range(40) for d in ("C1", "C2")] + [("h", "C1"), ("i", "C1"), ("j", "C3")]
    got = defaultdict(list)
    for r in sorted(neighbours.similar_genes(spark.createDataFrame(held, "gene_key string, disease_id string")).collect()):
        got[r.gene_key].append((r.other_key, r.n_shared))
    copies = sorted(f"g{i}" for i in range(40))
    want = {g: [(o, 2) for o in copies if o != g][:10] for g in copies}
    assert got == want | {"h": [("i", 1)] + [(o, 1) for o in copies[:9]], "i": [("h", 1)] + [(o, 1) for o in copies[:9]]}


def test_search_for_near_sets_scores_few(monkeypatch):
    """Most sets are passed over without a similarity, and the nearest are still all found."""
    rng, scored = np.random.default_rng(5), []
    n, chance = 3000, 0.4 / np.arange(1, 201) ** 0.7
    held = rng.random((n, 200)) < chance
    held[np.arange(n), rng.integers(0, 200, n)] = True
    weights = np.round(np.log(n / held.sum(0)) * neighbours.SCALE)
    sets, diseases = np.nonzero(held)
    rows = pd.DataFrame({"block": np.argsort(np.argsort(held @ weights))[sets] // 1000, "name": [f"{s:04}" for s in sets],
                         "disease_id": [f"C{d}" for d in diseases], "weight": weights[diseases]})
    packed = pd.concat([neighbours._pack(block) for _, block in rows.groupby("block")])
    sums = neighbours._Block.sums
    monkeypatch.setattr(neighbours._Block, "sums", lambda b, some, v: scored.append(len(some)) or sums(b, some, v))
    found = pd.concat([next(neighbours._search(1, iter([packed.iloc[order].assign(task=order[0])])))
                       for order in ([0, 1, 2], [1, 0, 2], [2, 1, 0])])
    both = (held * weights) @ held.T.astype(float)
    similar = np.round(both / (both.diagonal()[:, None] + both.diagonal() - both), 6)
    for name, rows in found.groupby("name"):
        near = np.argsort(-similar[int(name)], kind="stable")[:neighbours.NEAREST]
        assert rows["other"].astype(int).tolist() == near.tolist()
        assert rows["similarity"].tolist() == similar[int(name), near].tolist()
    assert found["name"].nunique() == n and sum(scored) < 0.2 * n * n


def test_similar_genes_of_empty_catalogue(spark):
    assert neighbours.similar_genes(spark.createDataFrame([], "gene_key string, disease_id string")).count() == 0


def made_up_catalogue(rng):
    """Curators hold what many papers mention, and some diseases more often than others."""
    found = []
    for g in range(200):
        for d in rng.sample(range(40), 12):
            n = rng.choice([0, 1, 1, 2, 3, 6])
            held = g % 10 > 0 and rng.random() < (n + 1) / 8 * (1.3 if d < 10 else 0.5)
            if n or held:
                found.append((str(g), f"C{d}", "both" if n and held else "literature" if n else "curated", n))
    return found


def ranked(spark, catalogue):
    table = spark.createDataFrame(catalogue, "gene_key string, disease_id string, evidence string, n_papers long")
    return ranking.rank_associations(ranking.association_features(table)).collect()


def test_ranking(spark):
    catalogue = made_up_catalogue(random.Random(2))
    found = ranked(spark, catalogue)
    assert len(found) == sum(e != "curated" for _, _, e, _ in catalogue)
    assert {(r.gene_key, r.disease_id) for r in found if r.curated} == {c[:2] for c in catalogue if c[2] == "both"}
    taught = {g for g, _, e, _ in catalogue if e != "literature"}
    tested = [r for r in found if r.gene_key in taught]
    yes, no = ([r.probability for r in tested if r.curated is held] for held in (True, False))
    assert sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no)) > 0.7
    assert abs(sum(yes + no) / len(tested) - len(yes) / len(tested)) < 0.05

    # what curators hold of the genes of one fold doesn't change that fold's probabilities
    hidden = [(g, d, "literature" if int(g) % 5 == 3 else e, n) for g, d, e, n in catalogue
              if int(g) % 5 != 3 or e != "curated"]
    again = {(r.gene_key, r.disease_id): r.probability for r in ranked(spark, hidden) if int(r.gene_key) % 5 == 3}
    for r in found:
        if int(r.gene_key) % 5 == 3:
            assert again[r.gene_key, r.disease_id] == pytest.approx(r.probability)


def test_ranking_without_teachers(spark):
    assert ranked(spark, []) == []
    assert [tuple(r) for r in ranked(spark, [("7", "C1", "literature", 2)])] == [("7", "C1", 2, False, 0.0)]
