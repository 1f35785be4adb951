"""Stored tables kept current by merging: papers, gene profiles and gene links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litmine.operators.common import newest, positions
from litmine.operators.records import PUBMED_LINKS, nomenclature_text
from litmine.streaming.store import CurrentTable

PAPERS = ("paper_id bigint, title string, abstract string, revised_at timestamp_ntz, batch string")
PROFILES = ("gene_id bigint, symbol string, full_name string, taxonomy string, "
            "fetched_at timestamp_ntz")
LINKS = "gene_id bigint, paper_id bigint, link_rank int, fetched_at timestamp_ntz"


def paper_versions(articles: DataFrame) -> DataFrame:
    """Raw article rows as paper versions (title and first abstract section)."""
    return articles.select(
        F.col("pmid").alias("paper_id"), "revised_at", "batch",
        F.coalesce(F.col("title"), F.lit("")).alias("title"),
        F.coalesce(F.try_element_at(F.col("abstract"), F.lit(1))["text"], F.lit(""))
        .alias("abstract"))


def paper_store(spark: SparkSession, store: str) -> CurrentTable:
    """The newest revision of each paper."""
    return CurrentTable(spark, store, PAPERS, lambda rows: newest(rows, ["paper_id"], "revised_at"))


def upsert_articles(spark: SparkSession, articles: DataFrame, store: str) -> DataFrame:
    """Merge article records into the paper table at ``store``; the newest revision wins.

    The names of their batches are recorded under the version they led to. No row is ever
    skipped for that record, as a batch may arrive in parts.
    """
    table = paper_store(spark, store)
    table.merge(paper_versions(articles))
    articles.select("batch").distinct().write.parquet(f"{store}/batches/{table.versions()[-1]}")
    return table.read()


def applied_batches(spark: SparkSession, store: str) -> DataFrame:
    """Names of the batches merged, whole or in part, into the paper table at ``store``."""
    return spark.read.schema("batch string").parquet(f"{store}/batches/*").distinct()


def profile_rows(gene_records: DataFrame) -> DataFrame:
    return gene_records.select(
        "gene_id",
        nomenclature_text(F.col("properties"), "Official Symbol").alias("symbol"),
        nomenclature_text(F.col("properties"), "Official Full Name").alias("full_name"),
        F.coalesce(F.col("taxname"), F.lit(" ")).alias("taxonomy"),
        "fetched_at")


def upsert_gene_profiles(spark: SparkSession, gene_records: DataFrame, store: str) -> DataFrame:
    """Merge gene records into the profile table at ``store``; the newest fetch wins."""
    table = CurrentTable(spark, store, PROFILES, lambda rows: newest(rows, ["gene_id"], "fetched_at"))
    table.merge(profile_rows(gene_records))
    return table.read()


def _current_fetches(rows: DataFrame) -> DataFrame:
    """Links that each gene's newest fetch lists, once each."""
    latest = rows.groupBy("gene_id").agg(F.max("fetched_at").alias("fetched_at"))
    return (rows.join(latest, ["gene_id", "fetched_at"], "left_semi")
            .dropDuplicates(["gene_id", "paper_id"]))


def link_store(spark: SparkSession, store: str) -> CurrentTable:
    """The links of each gene's newest fetch."""
    return CurrentTable(spark, store, LINKS, _current_fetches)


def literature_links(gene_links: DataFrame) -> DataFrame:
    return (gene_links.where(F.col("link_name") == PUBMED_LINKS)
            .select("gene_id", "paper_id", "link_rank", "fetched_at"))


def ranked_links(links: DataFrame) -> DataFrame:
    return positions(links, "gene_id", "link_rank", "paper_id", "link_pos").select(
        "gene_id", "paper_id", "link_rank", "link_pos", "fetched_at")


def refresh_gene_links(spark: SparkSession, gene_links: DataFrame, store: str) -> DataFrame:
    """Merge link results into the link table at ``store``.

    A newer fetch of a gene replaces all its older links. Links of one fetch may arrive
    in several merges; those of an older fetch change nothing.
    """
    table = link_store(spark, store)
    table.merge(literature_links(gene_links))
    return ranked_links(table.read())
