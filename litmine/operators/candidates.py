"""From a gene's pooled mentions to its candidate disease list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from litmine.functions.text import dedupe_words
from litmine.operators.common import lookup


def stop_term_list(stop_terms: DataFrame) -> DataFrame:
    """Distinct non-null stop terms, copied unchanged (case and spaces kept)."""
    return stop_terms.where(F.col("Name").isNotNull()).select(F.col("Name").alias("term")).distinct()


def distinct_mentions(pool: DataFrame) -> DataFrame:
    """Distinct (gene, mention) ranked by first appearance, 1..n without gaps."""
    firsts = pool.groupBy("gene_id", "mention").agg(F.min("mention_pos").alias("_first"))
    w = Window.partitionBy("gene_id").orderBy("_first")
    return firsts.select("gene_id", F.row_number().over(w).cast("int").alias("first_pos"),
                         "mention")


def dedupe_phrases(phrases: DataFrame, col: str = "mention", out: str = "deduped") -> DataFrame:
    return phrases.withColumn(out, dedupe_words(F.col(col)))


def drop_stop_terms(rows: DataFrame, stop_terms: DataFrame, col: str = "mention") -> DataFrame:
    """Drop rows whose ``col`` equals a stop term exactly, as a whole phrase."""
    stops = lookup(stop_term_list(stop_terms), rows_of=stop_terms)
    return rows.join(stops, rows[col] == stops["term"], "left_anti")


def clean_candidates(pool: DataFrame, stop_terms: DataFrame) -> DataFrame:
    """Distinct mentions in first-seen order, words de-duplicated, stop terms
    dropped, renumbered as cand_rank. Repeats after de-duplication stay."""
    deduped = (distinct_mentions(pool)
               .select("gene_id", "first_pos", dedupe_words(F.col("mention")).alias("disease")))
    kept = drop_stop_terms(deduped, stop_terms, "disease")
    w = Window.partitionBy("gene_id").orderBy("first_pos")
    return kept.select("gene_id", F.row_number().over(w).cast("int").alias("cand_rank"), "disease")


def stop_term_hits(pool: DataFrame, stop_terms: DataFrame) -> DataFrame:
    """Per stop term, the de-duplicated distinct mentions it removes."""
    deduped = (distinct_mentions(pool)
               .select("gene_id", dedupe_words(F.col("mention")).alias("disease")))
    stops = lookup(stop_term_list(stop_terms), rows_of=stop_terms)
    hits = (deduped.join(stops, deduped["disease"] == stops["term"])
            .groupBy("term").agg(F.count(F.lit(1)).alias("n_removed"),
                                 F.count_distinct("gene_id").alias("n_genes")))
    return (stop_term_list(stop_terms).join(hits, "term", "left")
            .select("term", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
                    F.coalesce("n_genes", F.lit(0)).cast("long").alias("n_genes")))
