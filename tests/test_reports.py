"""Reports against plain counts, on made-up lists and the small tables."""

from collections import defaultdict

import pytest

from litmine.operators import reports
from litmine.plans import jobs
from tests.conftest import data_dir


def test_collocation_takes_its_words(spark):
    # a made-up list in which two words always stand together
    names = [w for i in range(12) for w in ("lung cancer", f"fever{'abcdefghijkl'[i]} chill{'abcdefghijkl'[i]}")]
    lists = spark.createDataFrame([(1, "all", i, n) for i, n in enumerate(names + ["lung pain"])],
                                  "gene_id long, list_kind string, position int, disease string")
    got = {r.term: (r.n, r.collocation, r.weight) for r in reports.term_collocations(lists).collect()}
    assert got["lung cancer"] == (12, True, 1.0)
    assert got["lung"] == (1, False, 1 / 12) and "cancer" not in got and got["pain"][0] == 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_top_terms_are_plain_counts(spark, folder):
    path = data_dir(folder)
    papers = defaultdict(set)
    for r in jobs.lemmatize_corpus(spark, path).collect():
        papers[r.lemma].add(r.paper_id)
    want = sorted(((-len(p), lemma) for lemma, p in papers.items()))[:100]
    got = [(-r.est_papers, r.lemma) for r in jobs.approx_top_terms(spark, path).collect()]
    assert sorted(got) == want


def test_distinct_keywords_are_plain_counts(spark):
    path = data_dir("odd")
    links = jobs.ingest_gene_links(spark, path).collect()
    newest = {}
    for r in spark.read.parquet(f"{path}/articles.parquet").collect():
        if r.pmid not in newest or r.revised_at > newest[r.pmid].revised_at:
            newest[r.pmid] = r
    words = defaultdict(set)
    for r in links:
        for k in (newest[r.paper_id].keywords if r.paper_id in newest else None) or ():
            if k and k.strip(" "):
                words[r.gene_id].add(k.lower().strip(" "))
    got = {r.gene_id: r.est_distinct for r in jobs.approx_distinct_candidates(spark, path).collect()}
    assert got == {r.gene_id: len(words[r.gene_id]) for r in links}
