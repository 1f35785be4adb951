"""Two releases of the mining that take their mentions from one run."""

from pyspark.sql import functions as F

from litmine.plans.mining import LiteratureMining, share_mentions
from litmine.sources.tables import Tables
from tests.conftest import data_dir


def releases(spark):
    old, moment = Tables(spark, data_dir("odd")), F.lit("2026-01-01 00:00:00").cast("timestamp_ntz")
    old.gene_links = old.gene_links.where(F.col("fetched_at") < moment)
    old.articles = old.articles.where(F.col("revised_at") < moment)
    return LiteratureMining(old), LiteratureMining(Tables(spark, data_dir("odd")))


def test_shared_mentions_confirm_the_same(spark, tmp_path):
    shared = share_mentions(*releases(spark), str(tmp_path / "run"))
    for apart, together in zip(releases(spark), shared):
        want = sorted(map(tuple, apart.confirmed.collect()))
        assert want and sorted(map(tuple, together.confirmed.collect())) == want
