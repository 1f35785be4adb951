"""Corpus text chain: tokens, stop words, lemmas, tags, cleaned documents.

Papers arrive hash-partitioned by paper_id from the newest-revision step.
Every stage after that is a generator, a filter or a broadcast lookup, so
the partitioning survives and the per-paper regrouping needs no exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litmine.functions.text import is_stop_word, only_digits, tokens
from litmine.operators.common import lookup

NOUN_LIKE_TAGS = ("NN", "NNS", "FW", "SYM", "CD")
FIELDS = ("title", "abstract")


def tokenize(papers: DataFrame, keep_empty: bool = False) -> DataFrame:
    """(paper_id, field, pos, token) for the word tokens of title and abstract.

    With ``keep_empty`` every paper also yields one marker row (field null,
    token null) that passes all later filters, so per-paper outputs keep
    papers that end up with no words without joining back to the papers.
    """
    parts = [F.struct(F.lit(f).alias("field"), tokens(F.col(f)).alias("toks")) for f in FIELDS]
    if keep_empty:
        parts.append(F.struct(F.lit(None).cast("string").alias("field"),
                              F.array(F.lit(None).cast("string")).alias("toks")))
    per_field = papers.select("paper_id", F.inline(F.array(*parts)))
    return (per_field
            .select("paper_id", "field", F.posexplode("toks").alias("p", "token"))
            .select("paper_id", "field", (F.col("p") + 1).cast("int").alias("pos"), "token"))


def remove_stop_words(token_rows: DataFrame) -> DataFrame:
    return token_rows.where(F.col("token").isNull() | ~is_stop_word(F.col("token")))


def lemmatize(token_rows: DataFrame, word_lexicon: DataFrame) -> DataFrame:
    """Lower-case each token and map it to its noun lemma, else keep it."""
    lex = lookup(word_lexicon.select(F.col("form").alias("_form"),
                                     F.col("lemma").alias("_lemma")), rows_of=word_lexicon)
    low = token_rows.withColumn("_low", F.lower("token"))
    return (low.join(lex, low["_low"] == lex["_form"], "left")
            .select("paper_id", "field", "pos",
                    F.coalesce("_lemma", "_low").alias("lemma")))


def fallback_tag(lemma) -> F.Column:
    return (F.when(only_digits(lemma), "CD")
            .when(lemma.endswith("ly"), "RB")
            .when(lemma.endswith("ing"), "VBG")
            .when(lemma.endswith("ed"), "VBN")
            .otherwise("NN"))


def tag(lemma_rows: DataFrame, word_lexicon: DataFrame) -> DataFrame:
    """Context-free part-of-speech tag from the lexicon, with fixed fallbacks."""
    lex = lookup(word_lexicon.select(F.col("form").alias("_form"),
                                     F.col("tag").alias("_tag")), rows_of=word_lexicon)
    return (lemma_rows.join(lex, lemma_rows["lemma"] == lex["_form"], "left")
            .select("paper_id", "field", "pos", "lemma",
                    F.coalesce("_tag", fallback_tag(F.col("lemma"))).alias("tag")))


def filter_by_pos(tagged: DataFrame, keep=NOUN_LIKE_TAGS) -> DataFrame:
    marker = F.col("field").isNull()
    return (tagged.where(marker | F.col("tag").isin(list(keep)))
            .select("paper_id", "field", "pos", "lemma"))


def lemma_rows(papers: DataFrame, word_lexicon: DataFrame, keep_empty: bool = False) -> DataFrame:
    return lemmatize(remove_stop_words(tokenize(papers, keep_empty)), word_lexicon)


def noun_rows(papers: DataFrame, word_lexicon: DataFrame) -> DataFrame:
    return filter_by_pos(tag(lemma_rows(papers, word_lexicon), word_lexicon), NOUN_LIKE_TAGS)


def _ordered(rows: DataFrame) -> DataFrame:
    """Per paper, its (field order, pos, lemma) entries sorted; marker rows
    make the paper's group but add no entry."""
    entry = F.when(F.col("field").isNotNull(), F.struct(
        F.when(F.col("field") == "title", 0).otherwise(1).alias("f"),
        F.col("pos").alias("p"), F.col("lemma").alias("w")))
    return rows.groupBy("paper_id").agg(F.array_sort(F.collect_list(entry)).alias("_e"))


def clean_corpus(papers: DataFrame, word_lexicon: DataFrame) -> DataFrame:
    """Per paper, ordered title and abstract lemma arrays; empty papers kept."""
    per = _ordered(lemma_rows(papers, word_lexicon, keep_empty=True))
    pick = lambda k: F.transform(F.filter(F.col("_e"), lambda e: e["f"] == k), lambda e: e["w"])
    return per.select("paper_id", pick(0).alias("title_terms"), pick(1).alias("abstract_terms"))


def assemble_documents(papers: DataFrame, word_lexicon: DataFrame,
                       keep=NOUN_LIKE_TAGS) -> DataFrame:
    """Per paper, its kept lemmas, title then abstract, joined by single spaces."""
    rows = filter_by_pos(tag(lemma_rows(papers, word_lexicon, keep_empty=True), word_lexicon),
                         keep)
    return _ordered(rows).select(
        "paper_id", F.array_join(F.transform("_e", lambda e: e["w"]), " ").alias("doc"))


def _families(word_lexicon: DataFrame) -> DataFrame:
    """(form, lemma, kin) of the lexicon's words and lemmas; kin: smaller words with the same lemma."""
    known = word_lexicon.where(F.col("form").isNotNull()).select("form", F.coalesce("lemma", "form").alias("lemma"))
    own = known.select(F.col("lemma").alias("form"), "lemma").distinct().join(known, "form", "left_anti")
    words = known.unionByName(own)
    family = words.groupBy("lemma").agg(F.sort_array(F.collect_set("form")).alias("_all"))
    kin = F.slice("_all", F.lit(1), F.array_position("_all", F.col("form")).cast("int") - 1)
    return words.join(family, "lemma").select("form", "lemma", F.when(F.size(kin) > 0, kin).alias("kin"))


def lemma_counts(papers: DataFrame, word_lexicon: DataFrame) -> DataFrame:
    """Per lemma: papers containing it and total occurrences. ``papers`` has one row a paper.

    A paper counts at the first of its words that have the lemma, which its own row
    tells. So no task holds pairs of lemmas and papers, only the counts of its lemmas.
    """
    text = F.concat(*[tokens(F.col(field)) for field in FIELDS])
    kept = F.transform(F.filter(text, lambda token: ~is_stop_word(token)), F.lower)
    lex = lookup(_families(word_lexicon))
    words = (papers.select(F.sort_array(kept).alias("_words"))
             .select("_words", F.posexplode("_words").alias("_p", "_word")))
    repeated = F.coalesce(F.get("_words", F.col("_p") - 1) == F.col("_word"), F.lit(False))
    first = F.when(repeated, 0).when(F.col("kin").isNull(), 1).when(F.arrays_overlap("_words", "kin"), 0).otherwise(1)
    return (words.join(lex, words["_word"] == lex["form"], "left")
            .select(F.coalesce("lemma", "_word").alias("lemma"), first.alias("_first"))
            .groupBy("lemma").agg(F.sum("_first").alias("n_papers"), F.count(F.lit(1)).alias("n_occurrences")))
