"""Reports over mining results: cloud terms, summaries, indexes, counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from litmine.functions.text import dedupe_words, only_digits, words
from litmine.operators.records import PUBMED_LINKS, current_fetch_rows

DEFAULT_TOP_TERMS = 200
COLLOCATION_THRESHOLD = 30.0


def list_rows(candidates: DataFrame, confirmed: DataFrame) -> DataFrame:
    """Both lists of each gene in one frame: (gene_id, list_kind, position, disease)."""
    return (candidates.select("gene_id", F.lit("all").alias("list_kind"),
                              F.col("cand_rank").alias("position"), "disease")
            .unionByName(confirmed.select("gene_id", F.lit("filtered").alias("list_kind"),
                                          F.col("confirm_rank").alias("position"), "disease")))


def term_weights(lists: DataFrame) -> DataFrame:
    """Word counts per gene and list, scaled by the list's largest count."""
    w = (lists.select("gene_id", "list_kind", F.explode(words(F.col("disease"))).alias("term"))
         .where(~only_digits(F.col("term"))))
    counts = w.groupBy("gene_id", "list_kind", "term").agg(F.count(F.lit(1)).alias("n"))
    top = Window.partitionBy("gene_id", "list_kind")
    return counts.withColumn("weight", F.col("n") / F.max("n").over(top))


def top_terms(weights: DataFrame, k: int = DEFAULT_TOP_TERMS) -> DataFrame:
    w = Window.partitionBy("gene_id", "list_kind").orderBy(F.desc("n"), F.asc("term"))
    return (weights.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("gene_id", "list_kind", F.col("rank").cast("int").alias("rank"),
                    "term", "n", "weight"))


def _llr_term(k, n, x):
    # Dunning's log-likelihood term k*log(x) + (n-k)*log(1-x), clamped away from log(0)
    return (k * F.log(F.greatest(x, F.lit(1e-10)))
            + (n - k) * F.log(F.greatest(1 - x, F.lit(1e-10))))


def term_collocations(lists: DataFrame, threshold: float = COLLOCATION_THRESHOLD) -> DataFrame:
    """Cloud terms with collocations: adjacent word pairs whose Dunning
    log-likelihood ratio exceeds ``threshold`` become terms of their own and
    their count is taken from each of their two words.

    A list is read as one text (entries in order, words in order), so a pair
    can straddle two entries. Words made only of digits are dropped first.
    """
    toks = (lists.select("gene_id", "list_kind", "position",
                         F.posexplode(words(F.lower(F.col("disease")))).alias("wpos", "word"))
            .where(~only_digits(F.col("word"))))
    order = Window.partitionBy("gene_id", "list_kind").orderBy("position", "wpos")
    seq = toks.withColumn("next", F.lead("word").over(order))
    uni = seq.groupBy("gene_id", "list_kind", "word").agg(F.count(F.lit(1)).alias("c"))
    total = uni.groupBy("gene_id", "list_kind").agg(F.sum("c").alias("N"))
    bi = (seq.where(F.col("next").isNotNull())
          .groupBy("gene_id", "list_kind", "word", "next").agg(F.count(F.lit(1)).alias("c12")))
    u1 = uni.select("gene_id", "list_kind", F.col("word"), F.col("c").alias("c1"))
    u2 = uni.select("gene_id", "list_kind", F.col("word").alias("next"), F.col("c").alias("c2"))
    scored = (bi.join(u1, ["gene_id", "list_kind", "word"])
              .join(u2, ["gene_id", "list_kind", "next"])
              .join(total, ["gene_id", "list_kind"]))
    c12, c1, c2, n = (F.col(x).cast("double") for x in ("c12", "c1", "c2", "N"))
    p, p1 = c2 / n, c12 / c1
    p2 = F.when(n > c1, (c2 - c12) / (n - c1)).otherwise(F.lit(0.0))
    llr = -2 * (_llr_term(c12, c1, p) + _llr_term(c2 - c12, n - c1, p)
                - _llr_term(c12, c1, p1) - _llr_term(c2 - c12, n - c1, p2))
    colloc = (scored.withColumn("llr", F.when((n > c1) & (n > c2), llr).otherwise(F.lit(0.0)))
              .where(F.col("llr") > threshold))
    discount = (colloc.select("gene_id", "list_kind", "word", "c12")
                .unionByName(colloc.select("gene_id", "list_kind", F.col("next").alias("word"), "c12"))
                .groupBy("gene_id", "list_kind", "word").agg(F.sum("c12").alias("d")))
    singles = (uni.join(discount, ["gene_id", "list_kind", "word"], "left")
               .select("gene_id", "list_kind", F.col("word").alias("term"),
                       (F.col("c") - F.coalesce("d", F.lit(0))).alias("n"),
                       F.lit(False).alias("collocation")))
    pairs = colloc.select("gene_id", "list_kind",
                          F.concat_ws(" ", "word", "next").alias("term"),
                          F.col("c12").alias("n"), F.lit(True).alias("collocation"))
    terms = singles.unionByName(pairs).where(F.col("n") > 0)
    top = Window.partitionBy("gene_id", "list_kind")
    return terms.withColumn("weight", F.col("n") / F.max("n").over(top))


def overall_summary(rates: DataFrame) -> DataFrame:
    """One row over all genes: totals, pooled rate, mean and lower median rate."""
    return rates.agg(
        F.count(F.lit(1)).alias("n_genes"),
        F.count(F.when(F.col("n_candidates") > 0, 1)).alias("n_genes_with_candidates"),
        F.coalesce(F.sum("n_candidates"), F.lit(0)).cast("long").alias("total_candidates"),
        F.coalesce(F.sum("n_confirmed"), F.lit(0)).cast("long").alias("total_confirmed"),
        F.avg("match_pct").alias("macro_pct"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY match_pct)").alias("median_pct"),
    ).select("n_genes", "n_genes_with_candidates", "total_candidates", "total_confirmed",
             F.when(F.col("total_candidates") > 0,
                    F.col("total_confirmed") * 100.0 / F.col("total_candidates")).alias("micro_pct"),
             "macro_pct", F.col("median_pct").cast("double").alias("median_pct"))


def disease_gene_index(confirmed: DataFrame) -> DataFrame:
    return (confirmed.groupBy("disease")
            .agg(F.count_distinct("gene_id").alias("n_genes"),
                 F.array_sort(F.collect_set("gene_id")).alias("gene_ids")))


def confirmed_pair_evidence(confirmed: DataFrame, pool: DataFrame) -> DataFrame:
    """Per confirmed (gene, disease): supporting selected papers, best link."""
    support = (pool.select("gene_id", "paper_id", "link_pos",
                           dedupe_words(F.col("mention")).alias("disease"))
               .groupBy("gene_id", "disease")
               .agg(F.count_distinct("paper_id").alias("n_papers"),
                    F.min("link_pos").cast("int").alias("first_link_pos")))
    return (confirmed.select("gene_id", "disease").join(support, ["gene_id", "disease"], "left")
            .select("gene_id", "disease",
                    F.coalesce("n_papers", F.lit(0)).cast("long").alias("n_papers"),
                    "first_link_pos"))


def disease_year_trend(disease_mentions: DataFrame, papers_with_year: DataFrame) -> DataFrame:
    per_paper = disease_mentions.select("paper_id", F.col("mention").alias("disease")).distinct()
    return (per_paper.join(papers_with_year.select("paper_id", "pub_year"), "paper_id")
            .groupBy("disease", "pub_year").agg(F.count(F.lit(1)).alias("n_papers")))


def distinct_keywords(gene_links: DataFrame, newest_keywords: DataFrame) -> DataFrame:
    """Distinct keywords over all current links of each gene.

    The count is exact: a gene has few keywords, and (gene, keyword) pairs are made
    distinct map-side and spread over the shuffle by both.
    """
    links = current_fetch_rows(gene_links).select("gene_id", "paper_id")
    kw = (newest_keywords.select("paper_id", F.explode("keywords").alias("kw"))
          .select("paper_id", F.trim(F.lower("kw")).alias("kw"))
          .where(F.col("kw").isNotNull() & (F.col("kw") != "")))
    found = (links.join(kw, "paper_id").select("gene_id", "kw").distinct()
             .groupBy("gene_id").agg(F.count(F.lit(1)).alias("_n")))
    genes = (gene_links.where(F.col("link_name") == PUBMED_LINKS).select("gene_id").distinct())
    return (genes.join(found, "gene_id", "left")
            .select("gene_id", F.coalesce("_n", F.lit(0)).cast("double").alias("est_distinct")))


def top_lemmas_by_papers(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` lemmas found in the most papers, with their paper counts.

    Takes (lemma, n_papers) rows. The count is exact: a sketch would not hold a
    1%-of-corpus error bound for the most common lemmas at large scale.
    """
    est = counts.select("lemma", F.col("n_papers").cast("double").alias("est_papers"))
    return est.orderBy(F.desc("est_papers"), F.asc("lemma")).limit(k)
