"""Association reports against plain Python over small made-up rows."""

import random


from litmine.functions.text import ENGLISH_STOP_WORDS
from litmine.operators import associations
from tests.oracles import ratio, token_set_score, word_set

CURATED = ("geneId string, diseaseId string, diseaseName string, source string, score double, "
           "YearInitial int")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def plain_similarity(x, y):
    a, b = (word_set(s) - set(ENGLISH_STOP_WORDS) for s in (x, y))
    if not a or not b:
        return 0
    both = sorted(a & b)
    return ratio(" ".join(both + sorted(a - b)), " ".join(both + sorted(b - a)))


def test_concepts_are_those_of_a_full_comparison(spark):
    rng = random.Random(5)
    words = ["lung", "lungs", "tumor", "tumour", "of", "the", "carcinoma", "sarcoma", "ab", "abc", "Ab",
             "hyperinsulinism", "hyperinsulinisms", "x", "familial"]
    name = lambda: " ".join(rng.choices(words, k=rng.randint(1, 4)))
    mentions = [*{name().lower() for _ in range(120)}, "", "of the"]
    concepts = [(f"C{rng.randint(0, 60):02}", name()) for _ in range(150)] + [("C99", None), ("C98", "the")]
    got = associations.link_concepts(
        spark.createDataFrame([(m,) for m in mentions * 2], "mention string"),
        spark.createDataFrame([("1", i, n, "s", 0.5, 2000) for i, n in concepts * 2], CURATED))
    want = []
    for m in mentions:
        best = min((-plain_similarity(m, n), i, n) for i, n in concepts if n is not None)
        want.append((m, best[1], best[2], -best[0]) if best[0] <= -90 else (m, None, None, None))
    assert rows(got) == sorted(want, key=str)


def literature(spark, rng, genes=6, papers=25, diseases=("lung cancer", "edema", "anemia")):
    links = sorted({(rng.randrange(genes), rng.randrange(papers)) for _ in range(60)})
    found = sorted({(rng.randrange(papers + 5), rng.choice(diseases)) for _ in range(40)})
    return (links, found, spark.createDataFrame(links, "gene_id long, paper_id long"),
            spark.createDataFrame(found, "paper_id long, disease string"))


def test_enrichment(spark):
    links, found, papers, mentions = literature(spark, random.Random(1))
    linked = {p for _, p in links}
    want = []
    for g in {g for g, _ in links}:
        own = {p for x, p in links if x == g}
        for d in {d for _, d in found}:
            having = {p for p, x in found if x == d}
            if own & having:
                n = (len(own & having), len(own), len(linked & having))
                want.append((g, d, *n, n[0] * len(linked) / (n[1] * n[2])))
    assert rows(associations.enrichment(papers, mentions)) == sorted(want, key=str)
    assert rows(associations.enrichment(papers.limit(0), mentions)) == []


def test_backtest(spark):
    rng = random.Random(2)
    links, found, papers, mentions = literature(spark, rng)
    years = {p: rng.choice([None, *range(2000, 2006)]) for p in range(30)}
    curated = [(f" {rng.randrange(6)}", "C1", rng.choice(["Lung Cancer", "Edemas", "Anemia", None]), "s", 0.1,
                rng.choice([None, *range(1998, 2012)])) for _ in range(12)]
    pairs = []
    for g, d in {(g, d) for g, p in links for q, d in found if p == q}:
        seen = [years[p] for x, p in links if x == g and (p, d) in found and years[p] is not None]
        match = [c[5] for c in curated if c[0].strip() == str(g) and c[2] and token_set_score(d, c[2]) >= 80]
        if seen and None not in match:
            pairs.append((min(seen), min(match, default=None)))
    want = []
    for y in {lit for lit, _ in pairs}:
        still = [c for lit, c in pairs if lit <= y and (c is None or c > y)]
        later = sum(c is not None for c in still)
        want.append((y, len(still), later, 100 * later / len(still) if still else None))
    got = associations.backtest(papers, mentions, spark.createDataFrame(
        list(years.items()), "paper_id long, pub_year int"), spark.createDataFrame(curated, CURATED))
    assert rows(got) == sorted(want, key=str)


def test_catalogue_and_changes(spark):
    papers = spark.createDataFrame([(1, 10), (1, 11), (2, 10)], "gene_id long, paper_id long")
    mentions = spark.createDataFrame([(10, "edema"), (10, "oedema"), (11, "edema"), (10, "unknown")],
                                     "paper_id long, disease string")
    concepts = spark.createDataFrame([("edema", "C1"), ("oedema", "C1"), ("unknown", None)],
                                     "mention string, disease_id string")
    curated = spark.createDataFrame([("  1", "C1", None, "a", 0.2, 1), ("1", "C1", "Edema", "b", None, 1),
                                     ("1 ", "C1", "Edema", "b", None, 1)], CURATED)
    got = associations.catalogue(papers, mentions, concepts, curated)
    assert rows(got) == [("1 ", "C1", "curated", 0, 1, None), ("1", "C1", "both", 2, 2, 0.2),
                         ("2", "C1", "literature", 1, 0, None)]

    release = lambda *r: spark.createDataFrame(r, "gene_id long, disease string, confirm_rank int")
    old, new = release((1, "a", 1), (1, "b", 2)), release((1, "b", 1), (1, "A", 2))
    assert rows(associations.changes(old, new)) == [(1, "A", "added", 2), (1, "a", "removed", 1)]
