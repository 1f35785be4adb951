"""Lemma counts: a paper counts once for a lemma, whichever of its words it holds."""

import re

from litmine.operators import corpus


def _counts(spark):
    papers = spark.createDataFrame(
        [(1, "Cells and cell", "a Cell of tumours"), (2, "tumors", None), (3, None, "tumor tumours The xyz xyz"),
         (4, "", "the")], "paper_id long, title string, abstract string")
    lexicon = spark.createDataFrame(
        [("cells", "cell", "NNS"), ("tumors", "tumor", "NNS"), ("tumours", "tumor", "NNS"), ("tumor", None, "NN")],
        "form string, lemma string, tag string")
    return corpus.lemma_counts(papers, lexicon)


def test_papers_and_occurrences_of_lemmas(spark):
    assert sorted(tuple(r) for r in _counts(spark).collect()) == [("cell", 1, 3), ("tumor", 3, 4), ("xyz", 1, 2)]


def test_no_task_groups_by_paper(spark):
    plan = _counts(spark)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"HashAggregate\(keys=\[lemma", plan)
    assert not re.search(r"(keys=\[|hashpartitioning\()[^\]]*paper_id", plan)
