"""Fuzzy jobs against a brute-force statement over the same candidates."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from litmine.plans import jobs
from tests.conftest import data_dir
from tests.oracles import token_set_score


def _curated_names(spark, folder):
    rows = (spark.read.parquet(f"{folder}/curated_associations.parquet")
            .where(F.col("diseaseName").isNotNull())
            .select(F.ltrim("geneId").alias("k"), "diseaseName").distinct().collect())
    names = defaultdict(set)
    for r in rows:
        names[r.k].add(r.diseaseName)
    return names


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_score_pairs_and_confirm_brute_force(spark, folder):
    path = data_dir(folder)
    cands = jobs.clean_candidates(spark, path).collect()
    names = _curated_names(spark, path)
    want_pairs = Counter()
    first = {}
    for r in cands:
        key = (r.gene_id, r.disease)
        first[key] = min(first.get(key, r.cand_rank), r.cand_rank)
    for (g, d) in first:
        for n in names.get(str(g), ()):
            want_pairs[(g, d, n, token_set_score(d, n))] += 1
    got_pairs = Counter((r.gene_id, r.candidate, r.disease_name, r.score)
                        for r in jobs.fuzzy_score_pairs(spark, path).collect())
    assert got_pairs == want_pairs

    confirmed = defaultdict(list)
    for (g, d), rank in first.items():
        if any(token_set_score(d, n) >= 80 for n in names.get(str(g), ())):
            confirmed[g].append((rank, d))
    want = Counter()
    for g, items in confirmed.items():
        for i, (_, d) in enumerate(sorted(items), 1):
            want[(g, i, d)] += 1
    got = Counter((r.gene_id, r.confirm_rank, r.disease)
                  for r in jobs.fuzzy_confirm(spark, path).collect())
    assert got == want


def test_match_rate_example(spark):
    from litmine.operators import fuzzy

    rows = [(1, i + 1, d) for i, d in enumerate(
        ["tumor", "tumor", "heart disease", "lung cancer", "tumour", "carcinoma"])]
    cands = spark.createDataFrame(rows, "gene_id long, cand_rank int, disease string")
    curated = spark.createDataFrame(
        [("1", "C1", "Tumor"), ("1", "C2", "Breast Carcinoma"), ("2", "C1", "Tumor")],
        "geneId string, diseaseId string, diseaseName string")
    conf = fuzzy.confirm(cands, curated)
    assert sorted((r.confirm_rank, r.disease) for r in conf.collect()) == [
        (1, "tumor"), (2, "tumour"), (3, "carcinoma")]
    genes = spark.createDataFrame([(1,), (2,), (3,)], "gene_id long")
    rates = {r.gene_id: r for r in fuzzy.match_rate(genes, cands, conf).collect()}
    assert rates[1].match_pct == pytest.approx(50.0)
    assert rates[1].distinct_match_pct == pytest.approx(60.0)
    assert rates[2].n_candidates == 0 and rates[2].match_pct is None


def test_prefilter_is_lossless(spark):
    from tests.test_similarity import CASES
    from litmine.functions.similarity import word_set
    from litmine.operators.fuzzy import could_match

    extra = [("tumour", "Tumor"), ("abcdefghij", "abcdefghijklmno"), ("ab", "abc"),
             ("colon stenosis", "Stenosis of colon"), ("x", "yyyyyy")]
    pairs = [(x, y) for x, y, _ in CASES] + extra
    df = (spark.createDataFrame(pairs, "x string, y string")
          .select("x", "y", word_set(F.col("x")).alias("_a"), word_set(F.col("y")).alias("_b")))
    for th in (50, 80, 95):
        kept = {(r.x, r.y) for r in df.where(could_match(th)).collect()}
        for x, y in pairs:
            if token_set_score(x, y) >= th:
                assert (x, y) in kept, (x, y, th)
