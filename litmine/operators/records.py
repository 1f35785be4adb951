"""Gene profiles, paper table, current gene-paper links and request checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litmine.operators.common import decimal_id, newest, positions

PUBMED_LINKS = "gene_pubmed"
DEFAULT_PAPERS_PER_GENE = 200


# ---------------------------------------------------------------- genes

def nomenclature_text(properties: Column, sub_label: str) -> Column:
    """Text of the last sub-entry labelled ``sub_label`` met while scanning
    every 'Nomenclature' entry and its sub-entries in order; '' if none/null."""
    entries = F.filter(properties, lambda p: p["label"] == F.lit("Nomenclature"))
    subs = F.flatten(F.transform(
        entries, lambda p: F.coalesce(p["properties"],
                                      F.array().cast("array<struct<label:string,text:string>>"))))
    hits = F.filter(subs, lambda s: s["label"] == F.lit(sub_label))
    return F.coalesce(F.try_element_at(hits, F.lit(-1))["text"], F.lit(""))


def gene_profiles(gene_records: DataFrame) -> DataFrame:
    """One profile per gene from its newest fetch: symbol, full name, organism.

    Only 'Nomenclature' entries can hold the names, so the other commentaries
    (long summaries among them) are dropped before the newest-fetch shuffle.
    """
    slim = gene_records.select(
        "gene_id", "taxname", "fetched_at",
        F.filter("properties", lambda p: p["label"] == F.lit("Nomenclature")).alias("properties"))
    latest = newest(slim, ["gene_id"], "fetched_at")
    return latest.select(
        "gene_id",
        nomenclature_text(F.col("properties"), "Official Symbol").alias("symbol"),
        nomenclature_text(F.col("properties"), "Official Full Name").alias("full_name"),
        F.coalesce(F.col("taxname"), F.lit(" ")).alias("taxonomy"),
        "fetched_at")


def gene_labels(gene_records: DataFrame) -> DataFrame:
    """Display label SYMBOL(ID) of every gene with a record."""
    return gene_profiles(gene_records).select("gene_id", label_expr(F.col("symbol"), F.col("gene_id")))


def label_expr(symbol: Column, gene_id: Column) -> Column:
    return F.concat(F.coalesce(symbol, F.lit("")), F.lit("("),
                    decimal_id(gene_id), F.lit(")")).alias("gene_label")


def genes_without_papers(gene_records: DataFrame, gene_links: DataFrame) -> DataFrame:
    return (gene_records.select("gene_id").distinct()
            .join(linked_genes(gene_links), "gene_id", "left_anti"))


# --------------------------------------------------------------- papers

def newest_articles(articles: DataFrame, fields=("title", "abstract")) -> DataFrame:
    """One row per article id from its newest revision.

    ``fields`` picks what travels through the shuffle: title ('' when null),
    abstract (first section text, '' when missing), keywords, pub_year.
    """
    exprs = {
        "title": F.coalesce(F.col("title"), F.lit("")).alias("title"),
        "abstract": F.coalesce(F.try_element_at(F.col("abstract"), F.lit(1))["text"],
                               F.lit("")).alias("abstract"),
        "keywords": F.col("keywords"),
        "pub_year": F.col("pub_year"),
        "batch": F.col("batch"),
    }
    cols = [exprs[f] for f in fields]
    slim = articles.select(F.col("pmid").alias("paper_id"), "revised_at", *cols)
    return newest(slim, ["paper_id"], "revised_at")


def paper_table(articles: DataFrame) -> DataFrame:
    return newest_articles(articles, ("title", "abstract", "batch")).select(
        "paper_id", "title", "abstract", "revised_at", "batch")


# ---------------------------------------------------------------- links

def current_fetch_rows(gene_links: DataFrame) -> DataFrame:
    """Rows of each gene's newest 'gene_pubmed' fetch, copies not yet removed.

    The per-gene maximum is one row per gene; adaptive execution broadcasts it
    or splits the partition of a very popular gene.
    """
    pubmed = (gene_links.where(F.col("link_name") == PUBMED_LINKS)
              .select("gene_id", "paper_id", "link_rank", "fetched_at"))
    latest = pubmed.groupBy("gene_id").agg(F.max("fetched_at").alias("fetched_at"))
    return pubmed.join(latest, ["gene_id", "fetched_at"], "left_semi")


def current_links(gene_links: DataFrame) -> DataFrame:
    """Current links, one row per (gene, paper), with link_pos over all links."""
    rows = current_fetch_rows(gene_links).dropDuplicates(["gene_id", "paper_id"])
    return positions(rows, "gene_id", "link_rank", "paper_id", "link_pos").select(
        "gene_id", "paper_id", "link_rank", "link_pos", "fetched_at")


def selected_links(gene_links: DataFrame, k: int = DEFAULT_PAPERS_PER_GENE) -> DataFrame:
    """First ``k`` current links of every gene in (link_rank, paper_id) order.

    Copies share their dense rank, so ranking before de-duplication is exact,
    and the rank filter becomes a per-partition top-k ahead of the shuffle.
    """
    w = Window.partitionBy("gene_id").orderBy("link_rank", "paper_id")
    top = (current_fetch_rows(gene_links)
           .withColumn("link_pos", F.dense_rank().over(w))
           .where(F.col("link_pos") <= k))
    return (top.dropDuplicates(["gene_id", "link_pos"])
            .select("gene_id", F.col("link_pos").cast("int").alias("link_pos"),
                    "paper_id", "link_rank"))


def linked_genes(gene_links: DataFrame) -> DataFrame:
    return (gene_links.where(F.col("link_name") == PUBMED_LINKS)
            .select("gene_id").distinct())


# ------------------------------------------------------------- requests

def validate_requests(gene_requests: DataFrame, gene_records: DataFrame) -> DataFrame:
    """Flag each request as a known gene id or not; never fails on bad input."""
    ids = gene_records.select("gene_id").distinct().withColumn("_ref", decimal_id(F.col("gene_id")))
    req = gene_requests.select("request_id", F.trim(F.col("gene_ref")).alias("ref"),
                               "requested_at")
    digits = F.col("ref").rlike("^[0-9]+$")
    joined = req.join(ids, digits & (req["ref"] == ids["_ref"]), "left")
    return joined.select("request_id", "ref",
                         F.col("gene_id").isNotNull().alias("known"),
                         "gene_id", "requested_at")


def known_requested_genes(gene_requests: DataFrame, gene_records: DataFrame) -> DataFrame:
    return (validate_requests(gene_requests, gene_records)
            .where(F.col("known")).select("gene_id").distinct())


def request_counts(validated: DataFrame) -> DataFrame:
    return (validated.where(F.col("known")).groupBy("gene_id")
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 F.min("requested_at").alias("first_requested_at"),
                 F.max("requested_at").alias("last_requested_at")))


def gene_literature(genes: DataFrame, gene_links: DataFrame, articles: DataFrame,
                    k: int = DEFAULT_PAPERS_PER_GENE) -> DataFrame:
    """First ``k`` papers of each gene with title and first abstract section;
    a link to an undelivered article keeps its row with '' and ''."""
    links = selected_links(gene_links, k).join(genes, "gene_id", "left_semi")
    ids = links.select(F.col("paper_id").alias("pmid")).distinct()
    papers = newest_articles(articles.join(ids, "pmid", "left_semi"), ("title", "abstract"))
    return (links.join(papers, "paper_id", "left")
            .select("gene_id", "link_pos", "paper_id",
                    F.coalesce("title", F.lit("")).alias("title"),
                    F.coalesce("abstract", F.lit("")).alias("abstract")))
