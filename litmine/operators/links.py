"""Reports on the gene-paper link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litmine.operators.records import (DEFAULT_PAPERS_PER_GENE, PUBMED_LINKS,
                                       current_fetch_rows, selected_links)


def delivered_ids(articles: DataFrame) -> DataFrame:
    return articles.select(F.col("pmid").alias("paper_id")).distinct()


def missing_article_links(gene_links: DataFrame, articles: DataFrame) -> DataFrame:
    cur = current_fetch_rows(gene_links).dropDuplicates(["gene_id", "paper_id"])
    return (cur.join(delivered_ids(articles), "paper_id", "left_anti")
            .select("gene_id", "paper_id", "link_rank"))


def literature_counts(gene_records: DataFrame, gene_links: DataFrame, articles: DataFrame,
                      k: int = DEFAULT_PAPERS_PER_GENE) -> DataFrame:
    have = delivered_ids(articles).withColumn("_in", F.lit(1))
    cur = (current_fetch_rows(gene_links).select("gene_id", "paper_id").distinct()
           .join(have, "paper_id", "left"))
    links = cur.groupBy("gene_id").agg(F.count(F.lit(1)).alias("n_links"),
                                       F.count("_in").alias("n_resolved"))
    sel = (selected_links(gene_links, k).join(have, "paper_id")
           .groupBy("gene_id").agg(F.count(F.lit(1)).alias("n_selected")))
    fetches = (gene_links.where(F.col("link_name") == PUBMED_LINKS)
               .groupBy("gene_id").agg(F.count_distinct("fetched_at").alias("n_fetches")))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return (gene_records.select("gene_id").distinct()
            .join(links, "gene_id", "left").join(sel, "gene_id", "left")
            .join(fetches, "gene_id", "left")
            .select("gene_id", zero("n_links"), zero("n_resolved"), zero("n_selected"),
                    zero("n_fetches")))


def paper_gene_fanout(gene_links: DataFrame, articles: DataFrame,
                      k: int = DEFAULT_PAPERS_PER_GENE) -> DataFrame:
    cur = current_fetch_rows(gene_links).select("paper_id", "gene_id").distinct()
    genes = cur.groupBy("paper_id").agg(F.count(F.lit(1)).alias("n_genes"))
    sel = (selected_links(gene_links, k).groupBy("paper_id")
           .agg(F.count_distinct("gene_id").alias("n_selected")))
    have = delivered_ids(articles).withColumn("in_articles", F.lit(True))
    return (genes.join(sel, "paper_id", "left").join(have, "paper_id", "left")
            .select("paper_id", "n_genes",
                    F.coalesce("n_selected", F.lit(0)).cast("long").alias("n_selected"),
                    F.coalesce("in_articles", F.lit(False)).alias("in_articles")))
