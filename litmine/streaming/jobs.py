"""Upsert jobs of (spark, folder): merge the raw tables into stored tables.

Each job starts a new stored table and delivers the raw rows in two merges: the
batches, or fetch days, fall to one or the other by a hash, so that older and newer
versions of a record arrive in either order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from litmine.session import run_folder
from litmine.sources.tables import Tables
from litmine.streaming import tables as stored


def _in_two(merge, rows: DataFrame, delivery: Column, job: str) -> DataFrame:
    spark = rows.sparkSession
    store = run_folder(spark, job)
    first = F.coalesce(F.crc32(delivery.cast("string")) % 2 == 0, F.lit(True))
    merge(spark, rows.where(first), store)
    return merge(spark, rows.where(~first), store)


def upsert_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all update batches of the article table into a new paper table."""
    return _in_two(stored.upsert_articles, Tables(spark, folder).articles, F.col("batch"),
                   "upsert_articles")


def upsert_gene_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all gene records into a new profile table."""
    return _in_two(stored.upsert_gene_profiles, Tables(spark, folder).gene_records,
                   F.to_date("fetched_at"), "upsert_gene_profiles")


def refresh_gene_links(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all link results into a new link table."""
    return _in_two(stored.refresh_gene_links, Tables(spark, folder).gene_links,
                   F.to_date("fetched_at"), "refresh_gene_links")
