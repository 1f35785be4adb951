"""Skew-safe positions equal a plain row_number over each group."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from litmine.operators.common import positions


def test_positions_match_row_number_across_buckets(spark):
    rng = random.Random(11)
    # made-up links: one hot group with many sparse ranks, ties broken by id
    rows = [(1, rng.randint(-50, 5000), i) for i in range(3000)]
    rows += [(g, rng.randint(0, 30), 10_000 + g * 100 + j) for g in range(2, 40) for j in range(5)]
    df = spark.createDataFrame(rows, "g long, rank int, id long")
    got = positions(df, "g", "rank", "id", "pos", width=64)
    w = Window.partitionBy("g").orderBy("rank", "id")
    want = df.withColumn("pos", F.row_number().over(w))
    assert sorted(got.select("g", "rank", "id", "pos").collect()) == \
        sorted(want.select("g", "rank", "id", "pos").collect())
