"""Entity mentions: gazetteer matching, label filter and per-gene pooling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from litmine.operators.common import lookup

DISEASE_LABELS = ("DISEASE", "DESEASE")
DEFAULT_MAX_LEN = 30


def entity_terms(entity_lexicon: DataFrame) -> DataFrame:
    """One row per term: its word count and label ('DISEASE' wins)."""
    return (entity_lexicon.where(F.col("term").isNotNull())
            .groupBy("term")
            .agg(F.max((F.col("label") == "DISEASE").cast("int")).alias("_d"))
            .select("term", F.size(F.split("term", " ")).alias("n_words"),
                    F.when(F.col("_d") == 1, "DISEASE").otherwise("CHEMICAL").alias("label")))


def _lexicon_hits(docs: DataFrame, entity_lexicon: DataFrame) -> DataFrame:
    """Every place where the words of a term stand: (paper_id, start, n, term, label).

    Terms are indexed by their first word, so a word of a text costs one look-up, and
    only where a term may start are the words after it compared.
    """
    terms = entity_terms(entity_lexicon).withColumn("_head", F.substring_index("term", " ", 1))
    max_words = terms.agg(F.max("n_words")).first()[0] or 1
    words = (docs.select("paper_id", F.split("doc", " ").alias("_w"))
             .select("paper_id", "_w", F.posexplode("_w").alias("_p", "_word"))
             .select("paper_id", (F.col("_p") + 1).alias("start"), "_word",
                     F.slice("_w", F.col("_p") + 1, max_words).alias("_ahead")))
    index = lookup(terms, rows_of=entity_lexicon)
    same = F.array_join(F.slice("_ahead", 1, F.col("n_words")), " ") == F.col("term")
    return words.join(index, (words["_word"] == index["_head"]) & same).select(
        "paper_id", "start", F.col("n_words").alias("n"), "term", "label")


def extract_entities(docs: DataFrame, entity_lexicon: DataFrame) -> DataFrame:
    """Leftmost-longest, non-overlapping lexicon matches in each doc.

    Hits are cut into runs that overlap one another. A run is folded in start order,
    taking the longest hit at each free position; most runs are a single hit.
    """
    place = Window.partitionBy("paper_id").orderBy("start", F.desc("n"))
    before, so_far = (place.rowsBetween(Window.unboundedPreceding, end) for end in (-1, 0))
    opens = F.col("start") >= F.coalesce(F.max(F.col("start") + F.col("n")).over(before), F.lit(0))
    runs = (_lexicon_hits(docs, entity_lexicon).withColumn("_opens", opens.cast("int"))
            .withColumn("_run", F.sum("_opens").over(so_far))
            .groupBy("paper_id", "_run").agg(F.array_sort(F.collect_list(F.struct(
                F.col("start").alias("s"), (-F.col("n")).alias("neg"), "term", "label"))).alias("_h")))
    last = lambda out: F.element_at(out, -1)
    picked = F.aggregate(
        "_h", F.slice("_h", 1, 1),
        lambda out, h: F.when(h["s"] >= last(out)["s"] - last(out)["neg"], F.concat(out, F.array(h))).otherwise(out))
    alone = F.size("_h") == 1
    return (runs.select("paper_id", F.explode(F.when(alone, F.col("_h")).otherwise(picked)).alias("h"))
            .select("paper_id", F.col("h.s").cast("int").alias("start"),
                    F.col("h.term").alias("mention"), F.col("h.label").alias("label")))


def filter_entities(mentions: DataFrame, labels=DISEASE_LABELS,
                    max_len: int = DEFAULT_MAX_LEN) -> DataFrame:
    return mentions.where(F.col("label").isin(list(labels))
                          & (F.length("mention") <= max_len))


def pool_mentions(selected: DataFrame, mentions: DataFrame) -> DataFrame:
    """Ordered union of the mentions of each gene's selected papers.

    The pool of a gene is bounded by its paper cap, so numbering it inside
    one window partition is safe even for the most popular gene.
    """
    joined = selected.join(mentions, "paper_id")
    w = Window.partitionBy("gene_id").orderBy("link_pos", "start")
    return joined.select("gene_id", F.row_number().over(w).cast("int").alias("mention_pos"),
                         "paper_id", "start", "mention", "link_pos")


def keyword_mentions(selected: DataFrame, newest_keywords: DataFrame) -> DataFrame:
    """Stand-in mention pool from the author keywords of selected papers."""
    kw = (newest_keywords.select("paper_id", F.posexplode("keywords").alias("kpos", "kw"))
          .select("paper_id", "kpos", F.trim(F.lower("kw")).alias("mention"))
          .where(F.col("mention").isNotNull() & (F.col("mention") != "")))
    joined = selected.join(kw, "paper_id")
    w = Window.partitionBy("gene_id").orderBy("link_pos", "kpos")
    return joined.select("gene_id", F.row_number().over(w).cast("int").alias("mention_pos"),
                         "mention", "paper_id", "link_pos")
