"""Gene-disease associations over the whole literature of each gene.

Mentions here are distinct (paper_id, disease) rows. They meet a gene's current links
on the paper, without the paper cap of the mining lists; counts combine map-side, so a
gene with a large share of all links shuffles one row per disease and task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litmine.functions.similarity import DEFAULT_THRESHOLD, lcs_length, word_set
from litmine.functions.text import ENGLISH_STOP_WORDS
from litmine.operators.candidates import drop_stop_terms
from litmine.operators.fuzzy import confirmed_pairs
from litmine.operators.links import delivered_ids
from litmine.operators.records import current_fetch_rows

CONCEPT_THRESHOLD = 90
GRAM = 3  # characters that near-identical names must share in one run


def disease_papers(disease_mentions: DataFrame, stop_terms: DataFrame) -> DataFrame:
    """Distinct (paper_id, disease) without over-general diseases."""
    return drop_stop_terms(disease_mentions.select("paper_id", F.col("mention").alias("disease")),
                           stop_terms, "disease").distinct()


def gene_papers(gene_links: DataFrame, articles: DataFrame) -> DataFrame:
    """Distinct (gene_id, paper_id) of current links whose article was delivered."""
    return (current_fetch_rows(gene_links).select("gene_id", "paper_id").distinct()
            .join(delivered_ids(articles), "paper_id", "left_semi"))


def enrichment(papers: DataFrame, mentions: DataFrame) -> DataFrame:
    """How much more often each gene's papers mention a disease than all linked papers do."""
    linked = papers.select("paper_id").distinct()
    n_all = linked.count()
    per_gene = papers.groupBy("gene_id").agg(F.count(F.lit(1)).alias("n_gene"))
    per_disease = (mentions.join(linked, "paper_id", "left_semi")
                   .groupBy("disease").agg(F.count(F.lit(1)).alias("n_disease")))
    both = (papers.join(mentions, "paper_id")
            .groupBy("gene_id", "disease").agg(F.count(F.lit(1)).alias("n_both")))
    return (both.join(per_gene, "gene_id").join(per_disease, "disease")
            .select("gene_id", "disease", "n_both", "n_gene", "n_disease",
                    (F.col("n_both") * F.lit(n_all) / (F.col("n_gene") * F.col("n_disease"))).alias("lift")))


# -------------------------------------------------------------- concepts

def _content_words(text: Column) -> Column:
    stops = F.array(*map(F.lit, ENGLISH_STOP_WORDS))
    return F.array_except(word_set(text), stops)


def _substrings(text: Column, sizes) -> Column:
    return F.array_distinct(F.flatten(F.array(*[
        F.when(F.length(text) >= n, F.transform(
            F.sequence(F.lit(1), F.length(text) - (n - 1)), lambda i: F.substring(text, i, F.lit(n))))
        .otherwise(F.array().cast("array<string>")) for n in sizes])))


def _pieces(text: Column, threshold: int) -> Column:
    """Starts of the parts of a name of which a similar one keeps at least one unbroken.

    Names without a common word that reach ``threshold`` differ by at most
    2e/(1-e) edits a character, e = 1 - (threshold - 0.5)/100: with one more part than
    edits, some part is left whole.
    """
    e = 1 - (threshold - 0.5) / 100
    parts = F.floor(F.length(text) * (2 * e / (1 - e))).cast("int") + 1
    width = F.greatest(F.lit(1), F.floor(F.length(text) / parts).cast("int"))
    return F.transform(F.sequence(F.lit(0), parts - 1),
                       lambda i: F.substring(text, i * width + 1, F.least(width, F.lit(GRAM))))


def link_concepts(mentions: DataFrame, curated_associations: DataFrame,
                  threshold: int = CONCEPT_THRESHOLD) -> DataFrame:
    """The most similar curated disease concept of each mention, if it reaches ``threshold``.

    Word order, repeats, stop words and case don't matter. Names meet mentions by a
    common word or a common run of characters, which every pair at the threshold has.
    Ties go to the smallest id, then the smallest name.
    """
    found = mentions.select("mention").distinct()
    a = (found.withColumn("_a", _content_words(F.col("mention")))
         .withColumn("_s", F.array_join("_a", " ")).where(F.col("_s") != ""))
    b = (curated_associations.where(F.col("diseaseName").isNotNull())
         .select("diseaseId", "diseaseName").distinct()
         .withColumn("_b", _content_words(F.col("diseaseName")))
         .groupBy("_b").agg(F.min(F.struct(F.col("diseaseId").alias("disease_id"),
                                           F.col("diseaseName").alias("disease_name"))).alias("_c"))
         .withColumn("_t", F.array_join("_b", " ")).where(F.col("_t") != ""))
    by_word = lambda words: F.transform(words, lambda w: F.concat(F.lit("word "), w))
    left = a.select("mention", "_a", "_s", F.explode(F.array_distinct(F.concat(
        by_word(F.col("_a")), _pieces(F.col("_s"), threshold)))).alias("_key"))
    right = b.select("_b", "_t", "_c", F.explode(F.concat(
        by_word(F.col("_b")), _substrings(F.col("_t"), range(1, GRAM + 1)))).alias("_key"))
    short, long = (f(F.length("_s"), F.length("_t")) for f in (F.least, F.greatest))
    pairs = (left.join(right, "_key")
             .where(400 * short >= (2 * threshold - 1) * (short + long))
             .select("mention", "_a", "_b", "_c").distinct())

    shared = F.array_join(F.array_intersect("_a", "_b"), " ")
    rest_a, rest_b = (F.array_join(F.array_except(x, y), " ") for x, y in (("_a", "_b"), ("_b", "_a")))
    space = ((shared != "") & (rest_a != "") & (rest_b != "")).cast("int")
    size = F.length(F.array_join("_a", " ")) + F.length(F.array_join("_b", " "))
    score = F.bround(200 * (F.length(shared) + space + lcs_length(rest_a, rest_b)) / size).cast("int")
    best = (pairs.select("mention", "_c", score.alias("similarity")).where(F.col("similarity") >= threshold)
            .groupBy("mention").agg(F.min(F.struct((-F.col("similarity")).alias("_n"), "_c")).alias("_m")))
    return found.join(best, "mention", "left").select(
        "mention", "_m._c.disease_id", "_m._c.disease_name", (-F.col("_m._n")).alias("similarity"))


def catalogue(papers: DataFrame, mentions: DataFrame, concepts: DataFrame,
              curated_associations: DataFrame) -> DataFrame:
    """Associations of genes and disease concepts with what the literature and curators hold."""
    known = concepts.where(F.col("disease_id").isNotNull()).select(
        F.col("mention").alias("disease"), "disease_id")
    literature = (papers.join(mentions.join(known, "disease").select("paper_id", "disease_id").distinct(),
                              "paper_id")
                  .groupBy(F.col("gene_id").cast("string").alias("gene_key"), "disease_id")
                  .agg(F.count(F.lit(1)).alias("n_papers")))
    curated = (curated_associations
               .groupBy(F.ltrim("geneId").alias("gene_key"), F.col("diseaseId").alias("disease_id"))
               .agg(F.count_distinct("source").alias("n_sources"), F.max("score").alias("max_score")))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return literature.join(curated, ["gene_key", "disease_id"], "full").select(
        "gene_key", "disease_id",
        F.when(F.col("n_sources").isNull(), "literature").when(F.col("n_papers").isNull(), "curated")
        .otherwise("both").alias("evidence"),
        zero("n_papers"), zero("n_sources"), "max_score")


# --------------------------------------------------------------- history

def changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Confirmed associations that only one of two releases has."""
    key = ["gene_id", "disease"]
    only = lambda a, b, change: a.join(b, key, "left_anti").select(
        *key, F.lit(change).alias("change"), "confirm_rank")
    return only(new, old, "added").unionByName(only(old, new, "removed"))


def backtest(papers: DataFrame, mentions: DataFrame, years: DataFrame, curated_associations: DataFrame,
             threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Per year, associations in the literature but not yet curated, and how many were later.

    An association opens in the first year a paper of the gene mentions the disease and
    closes when a similar name of the gene is curated. Counts add up over the years.
    """
    dated = mentions.join(years.where(F.col("pub_year").isNotNull()), "paper_id")
    seen = (papers.join(dated, "paper_id").groupBy("gene_id", "disease")
            .agg(F.min("pub_year").alias("lit_year")))
    curated = (curated_associations.where(F.col("diseaseName").isNotNull())
               .groupBy(F.ltrim("geneId").alias("gene_key"), F.col("diseaseName").alias("disease_name"))
               .agg(F.min("YearInitial").alias("_year"),
                    F.max(F.col("YearInitial").isNull()).alias("_undated")))
    matched = (confirmed_pairs(seen.withColumn("cand_rank", F.lit(1)), curated_associations, threshold)
               .join(curated, ["gene_key", "disease_name"])
               .groupBy("gene_id", "disease").agg(F.min("_year").alias("curated_year"),
                                                  F.max("_undated").alias("_undated")))
    pairs = (seen.join(matched, ["gene_id", "disease"], "left")
             .where(~F.coalesce("_undated", F.lit(False))))
    later = F.col("curated_year").isNotNull().cast("int")
    event = lambda year, rows, n, m: F.struct(year.alias("year"), F.lit(rows).alias("opened"),
                                              n.alias("open"), m.alias("later"))
    events = pairs.select(F.inline(F.array(
        event(F.col("lit_year"), 1, F.lit(1), later),
        event(F.greatest("lit_year", "curated_year"), 0, -later, -later))))
    so_far = Window.orderBy("year")  # one row a year
    return (events.groupBy("year").agg(F.sum("opened").alias("opened"), F.sum("open").alias("open"),
                                       F.sum("later").alias("later"))
            .select("year", "opened", F.sum("open").over(so_far).alias("n_open"),
                    F.sum("later").over(so_far).alias("n_later"))
            .where(F.col("opened") > 0)
            .select("year", "n_open", "n_later",
                    F.when(F.col("n_open") > 0, 100 * F.col("n_later") / F.col("n_open")).alias("hit_pct")))


# ----------------------------------------------------------------- pairs

def cooccurrence(mentions: DataFrame) -> DataFrame:
    """Pairs of diseases by the number of papers that mention both.

    Takes (paper_id, mention) with repeats. Pairs are made inside each paper's row and
    counted in its task before the shuffle. There are at most as many as pairs of lexicon
    terms, whatever the number of papers.
    """
    papers = mentions.groupBy("paper_id").agg(F.array_sort(F.collect_set("mention")).alias("_all"))
    firsts = (papers.where(F.size("_all") > 1)
              .select("_all", F.posexplode("_all").alias("_p", "disease_a")))
    later = F.slice("_all", F.col("_p") + 2, F.size("_all"))
    return (firsts.select("disease_a", F.explode(later).alias("disease_b"))
            .groupBy("disease_a", "disease_b").agg(F.count(F.lit(1)).alias("n_papers")))
