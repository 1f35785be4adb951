"""Physical plans: no pair explosions, no row-at-a-time Python, few shuffles."""

import pytest
from pyspark.sql import functions as F

from litmine.operators import candidates, corpus, records
from litmine.plans import jobs
from litmine.sources.tables import Tables
from tests.conftest import data_dir

JOBS = ["assemble_documents", "extract_entities", "text_candidates", "text_confirmed",
        "fuzzy_confirm", "match_rate", "first_papers_per_gene", "ingest_gene_links",
        "validate_gene_requests", "curated_recall", "literature_counts_per_gene"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_cartesian_or_row_python(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, f"{name} plans {bad}"


def test_text_chain_shuffles_once(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        t = Tables(spark, data_dir("sf0.01"))
        plan = _plan(corpus.assemble_documents(records.newest_articles(t.articles), t.word_lexicon))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 1


def test_link_filter_reaches_scan(spark):
    t = Tables(spark, data_dir("sf0.01"))
    plan = _plan(records.selected_links(t.gene_links))
    assert "PushedFilters: [IsNotNull(link_name), EqualTo(link_name,gene_pubmed)" in plan


def test_candidates_do_not_depend_on_partitioning(spark):
    path = data_dir("odd")
    t = Tables(spark, path)
    base = sorted(jobs.clean_candidates(spark, path).collect())
    stops = t.stop_terms
    pool = jobs._keyword_pool(t)
    for n in (1, 3, 17):
        shuffled = pool.repartition(n).orderBy(F.rand(n))
        got = sorted(candidates.clean_candidates(shuffled, stops).collect())
        assert got == base


def _exchanged(df) -> str:
    """What the plan's shuffles carry."""
    lines = df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")).split("\n\n")
    return "\n".join(b for b in lines if " Exchange\n" in b)


def test_link_plans_shuffle_what_they_need(spark):
    t = Tables(spark, data_dir("sf0.01"))
    # linked genes are made distinct before they meet the gene records
    plan = _plan(records.genes_without_papers(t.gene_records, t.gene_links))
    assert plan.count("HashAggregate(keys=[gene_id") >= 4
    # articles that no gene selected are dropped before texts are shuffled
    genes = t.gene_records.select("gene_id").limit(3)
    plan = _plan(records.gene_literature(genes, t.gene_links, t.articles))
    newest = plan.index("max_by", plan.index("paper_id"))
    assert "LeftSemi" in plan[newest:]
