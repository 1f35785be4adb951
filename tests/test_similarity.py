"""Token-set score: hand-made cases, the LCS kernel, and random strings."""

import random

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from litmine.functions.lcs import lcs_lengths
from litmine.functions.similarity import similarity
from tests.oracles import lcs, token_set_score

CASES = [
    ("carcinoma", "Breast Carcinoma", 100),
    ("alzheimer disease", "Alzheimer's Disease", 100),
    ("sjögren syndrome", "Sjogren Syndrome", 97),
    ("tumour", "Tumor", 91),
    ("mania", "Manic", 80),
    ("colitis", "Otitis", 77),
    ("breast cancer", "Breast Carcinoma", 69),
    ("lung cancer", "Breast Carcinoma", 30),
    ("tumor", "---", 0),
    ("", "tumor", 0),
]


@pytest.mark.parametrize("x,y,score", CASES)
def test_plain_statement_of_cases(x, y, score):
    assert token_set_score(x, y) == score


def test_spark_scores_hand_made_cases(spark):
    df = spark.createDataFrame(CASES, "x string, y string, want int")
    got = df.select("want", similarity(F.col("x"), F.col("y")).alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_lcs_kernel_matches_dynamic_program():
    rng = random.Random(3)
    a, b = [], []
    for _ in range(800):
        alpha = rng.choice(["ab", "abc ", "abcdefgh", "aé€😀b"])
        a.append("".join(rng.choice(alpha) for _ in range(rng.randint(0, 140))))
        b.append("".join(rng.choice(alpha) for _ in range(rng.randint(0, 140))))
    got = lcs_lengths(pd.Series(a), pd.Series(b)).tolist()
    assert got == [lcs(x, y) for x, y in zip(a, b)]


words = st.lists(st.sampled_from(["tumor", "tumour", "lung", "cancer", "carcinoma", "of", "a",
                                  "Ab", "ab", "x1", "é", "sjögren", "non-small"]),
                 min_size=0, max_size=5).map(" ".join)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(words, words), min_size=1, max_size=30))
def test_spark_score_matches_statement(spark, pairs):
    df = spark.createDataFrame(pairs, "x string, y string")
    got = [r.s for r in df.select(similarity(F.col("x"), F.col("y")).alias("s")).collect()]
    assert got == [token_set_score(x, y) for x, y in pairs]
