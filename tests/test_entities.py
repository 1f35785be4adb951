"""Entity extraction and the candidate-list steps."""

from collections import Counter

import pytest

from litmine.operators import candidates, entities
from litmine.plans import jobs
from tests.conftest import data_dir
from tests.oracles import dedupe_words, leftmost_longest


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_extract_entities_brute_force(spark, folder):
    path = data_dir(folder)
    lex = spark.read.parquet(f"{path}/entity_lexicon.parquet").collect()
    terms = {}
    for r in lex:
        if r.term is not None:
            terms[r.term] = "DISEASE" if (terms.get(r.term) == "DISEASE" or r.label == "DISEASE") \
                else "CHEMICAL"
    want = Counter()
    for d in jobs.assemble_documents(spark, path).collect():
        for start, term, label in leftmost_longest(d.doc.split(" "), terms):
            want[(d.paper_id, start, term, label)] += 1
    got = Counter((r.paper_id, r.start, r.mention, r.label)
                  for r in jobs.extract_entities(spark, path).collect())
    assert got == want


def test_leftmost_longest_small(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (2, "lung"), (3, ""), (4, "x lung cancer y")],
                                 "paper_id long, doc string")
    lex = spark.createDataFrame([("a b", "DISEASE"), ("b c", "DISEASE"), ("c d", "CHEMICAL"),
                                 ("lung cancer", "DISEASE"), ("lung", "CHEMICAL"),
                                 ("lung cancer", "CHEMICAL")], "term string, label string")
    got = sorted((r.paper_id, r.start, r.mention, r.label)
                 for r in entities.extract_entities(docs, lex).collect())
    assert got == [(1, 1, "a b", "DISEASE"), (1, 3, "c d", "CHEMICAL"),
                   (2, 1, "lung", "CHEMICAL"), (4, 2, "lung cancer", "DISEASE")]


def test_filter_entities_length_and_labels(spark):
    rows = [("x" * 30, "DISEASE"), ("y" * 31, "DISEASE"), ("z", "CHEMICAL"), ("w", "DESEASE")]
    df = spark.createDataFrame(rows, "mention string, label string")
    got = sorted(r.mention for r in entities.filter_entities(df).collect())
    assert got == ["w", "x" * 30]


def test_clean_candidates_quirks(spark):
    # made-up mention pool of one gene, in order
    pool = ["tumor", "tumor tumor", "tumor", "disease disease", "heart disease", "lung cancer",
            "tumour", "carcinoma", "cancer lung cancer", "lesion", "Lesion"]
    df = spark.createDataFrame([(7, i + 1, m) for i, m in enumerate(pool)],
                               "gene_id long, mention_pos int, mention string")
    stops = spark.createDataFrame([("disease",), ("lesion",), (None,), (" pain",)], "Name string")
    got = [(r.cand_rank, r.disease) for r in
           candidates.clean_candidates(df, stops).orderBy("cand_rank").collect()]
    assert got == [(1, "tumor"), (2, "tumor"), (3, "heart disease"), (4, "lung cancer"),
                   (5, "tumour"), (6, "carcinoma"), (7, "cancer lung"), (8, "Lesion")]


@pytest.mark.parametrize("phrase", ["cancer lung cancer", "tumor tumor", "  a  b a ", "x"])
def test_dedupe_words(spark, phrase):
    from pyspark.sql import functions as F
    from litmine.functions.text import dedupe_words as dedupe_col
    got = spark.createDataFrame([(phrase,)], "p string").select(dedupe_col(F.col("p"))).first()[0]
    assert got == dedupe_words(phrase)
