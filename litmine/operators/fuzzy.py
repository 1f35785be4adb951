"""Confirm literature candidates against the curated table by fuzzy matching.

Candidates meet curated names only within their own gene (an equi-join on
the gene key), never across genes. Each gene's candidate list is bounded by
its paper cap, and adaptive execution splits the join partition of a gene
with unusually many curated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from litmine.functions.similarity import DEFAULT_THRESHOLD, token_set_score, word_set
from litmine.operators.common import decimal_id


def load_curated(curated_associations: DataFrame) -> DataFrame:
    """Gene id text left-trimmed (trailing spaces kept), names as stored, nulls dropped."""
    return (curated_associations.where(F.col("diseaseName").isNotNull())
            .select(F.ltrim(F.col("geneId")).alias("gene_id"),
                    F.col("diseaseId").alias("disease_id"),
                    F.col("diseaseName").alias("disease_name")))


def curated_names(curated_associations: DataFrame) -> DataFrame:
    """Distinct (gene_key, disease_name) with the name's word set."""
    return (load_curated(curated_associations)
            .select(F.col("gene_id").alias("gene_key"), "disease_name").distinct()
            .withColumn("_b", word_set(F.col("disease_name"))))


def _candidate_sets(candidates: DataFrame) -> DataFrame:
    return (candidates.groupBy("gene_id", "disease").agg(F.min("cand_rank").alias("first_rank"))
            .withColumn("_key", decimal_id(F.col("gene_id")))
            .withColumn("_a", word_set(F.col("disease"))))


def _pairs(candidates: DataFrame, names: DataFrame) -> DataFrame:
    cands = _candidate_sets(candidates)
    return cands.join(names, cands["_key"] == names["gene_key"])


def score_pairs(candidates: DataFrame, curated_associations: DataFrame) -> DataFrame:
    """Every (gene, candidate, curated name of that gene) with its score."""
    pairs = _pairs(candidates, curated_names(curated_associations))
    return pairs.select("gene_id", F.col("disease").alias("candidate"), "disease_name",
                        token_set_score(F.col("_a"), F.col("_b")).alias("score"))


def could_match(threshold: int):
    """Lossless native pre-filter of pairs that can reach ``threshold``.

    Without a shared word the score is r(t1, t2), where t1 and t2 are the
    word sets joined, so it is at most round(200*min(L1, L2)/(L1 + L2)); that
    reaches the threshold only if 400*min >= (2*threshold - 1)*(L1 + L2).
    """
    la = F.length(F.array_join("_a", " "))
    lb = F.length(F.array_join("_b", " "))
    return (F.arrays_overlap("_a", "_b")
            | ((F.size("_a") > 0) & (F.size("_b") > 0)
               & (F.lit(400) * F.least(la, lb) >= F.lit(2 * threshold - 1) * (la + lb))))


def confirmed_pairs(candidates: DataFrame, curated_associations: DataFrame,
                    threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """(gene, candidate, first_rank, curated name) pairs scoring >= threshold;
    only pairs passing the native pre-filter are scored."""
    pairs = _pairs(candidates, curated_names(curated_associations))
    if threshold > 0:
        pairs = pairs.where(could_match(threshold))
    return (pairs.withColumn("_score", token_set_score(F.col("_a"), F.col("_b")))
            .where(F.col("_score") >= threshold)
            .select("gene_id", "disease", "first_rank", "gene_key", "disease_name"))


def confirm(candidates: DataFrame, curated_associations: DataFrame,
            threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Distinct confirmed diseases per gene, ranked by first candidate rank."""
    hits = (confirmed_pairs(candidates, curated_associations, threshold)
            .groupBy("gene_id", "disease").agg(F.min("first_rank").alias("_r")))
    w = Window.partitionBy("gene_id").orderBy("_r")
    return hits.select("gene_id", F.row_number().over(w).cast("int").alias("confirm_rank"),
                       "disease")


def unconfirmed(candidates: DataFrame, confirmed: DataFrame) -> DataFrame:
    firsts = candidates.groupBy("gene_id", "disease").agg(
        F.min("cand_rank").cast("int").alias("first_rank"))
    return firsts.join(confirmed.select("gene_id", "disease"), ["gene_id", "disease"], "left_anti")


def recall(candidates: DataFrame, curated_associations: DataFrame,
           threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Per curated gene key, the share of its names some candidate recovers."""
    names = curated_names(curated_associations)
    totals = names.groupBy("gene_key").agg(F.count(F.lit(1)).alias("n_curated"))
    found = (confirmed_pairs(candidates, curated_associations, threshold)
             .select("gene_key", "disease_name").distinct()
             .groupBy("gene_key").agg(F.count(F.lit(1)).alias("n_recalled")))
    return (totals.join(found, "gene_key", "left")
            .select("gene_key", "n_curated",
                    F.coalesce("n_recalled", F.lit(0)).cast("long").alias("n_recalled"))
            .withColumn("recall_pct", F.col("n_recalled") * 100.0 / F.col("n_curated")))


def unrecalled(candidates: DataFrame, curated_associations: DataFrame,
               threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Curated names of each gene key that no candidate of the gene recovers:
    associations the gene's selected literature does not support."""
    names = curated_names(curated_associations).select("gene_key", "disease_name")
    found = (confirmed_pairs(candidates, curated_associations, threshold)
             .select("gene_key", "disease_name").distinct())
    return names.join(found, ["gene_key", "disease_name"], "left_anti")


def match_rate(genes: DataFrame, candidates: DataFrame, confirmed: DataFrame) -> DataFrame:
    """Share of candidates confirmed, over all rows and over distinct ones."""
    cand = candidates.groupBy("gene_id").agg(
        F.count(F.lit(1)).alias("n_candidates"),
        F.count_distinct("disease").alias("n_distinct"))
    conf = confirmed.groupBy("gene_id").agg(F.count(F.lit(1)).alias("n_confirmed"))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    out = (genes.select("gene_id").join(cand, "gene_id", "left").join(conf, "gene_id", "left")
           .select("gene_id", zero("n_candidates"), zero("n_distinct"), zero("n_confirmed")))
    pct = lambda d: F.when(F.col(d) > 0, F.col("n_confirmed") * 100.0 / F.col(d))
    return out.select("*", pct("n_candidates").alias("match_pct"),
                      pct("n_distinct").alias("distinct_match_pct"))
