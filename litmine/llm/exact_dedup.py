"""Exact duplicates by content-defined chunk recipes.

A text is cut where its own characters say so, and written down as the ordered
list of its chunks' 8-byte identifiers. The distinct chunks prove that no two of
them share an identifier, so equal lists mean equal texts, and only the short
lists are shuffled. Everything runs in built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litmine.llm.tables import stored

# Runs of white space other than a single space.
WHITE_RUN = r"[\t-\r][ \t-\r]*| [ \t-\r]+"
# 256 to 4096 characters up to a vowel, a consonant and a space; else what is there.
CHUNK = r"(?s).{256,4096}?(?:[aeiou][dlnrst] |\z)|.{1,4096}"


def normalised(text: Column) -> Column:
    """Text with every run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_RUN, " ")


def chunk_recipes(docs: DataFrame) -> DataFrame:
    """(doc_id, text_sha256, chunks): each chunk as identifier and SHA-256 digest."""
    texts = docs.select("doc_id", normalised(F.col("text")).alias("_text"))
    return texts.select(
        "doc_id", F.sha2("_text", 256).alias("text_sha256"),
        F.transform(F.regexp_extract_all("_text", F.lit(CHUNK), F.lit(0)),
                    lambda c: F.struct(F.xxhash64(c).alias("id"),
                                       F.unhex(F.sha2(c, 256)).alias("digest"))).alias("chunks"))


def identifiers_are_unique(recipes: DataFrame) -> bool:
    """Whether each identifier stands for one chunk only, over all distinct chunks."""
    chunks = recipes.select(F.explode("chunks").alias("c")).select("c.id", "c.digest").distinct()
    seen = chunks.agg(F.count(F.lit(1)).alias("chunks"), F.count_distinct("id").alias("ids")).first()
    return seen["chunks"] == seen["ids"]


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal up to runs of white space.

    Takes doc_id and text; other columns are ignored. Returns one row per input
    row: doc_id, keep_id (smallest doc_id of its group), group_size, kept and
    text_sha256 (of the normalised text). Null texts are empty and equal to each
    other; a repeated doc_id counts as two rows. If two chunks ever share an
    identifier, the lists of their full digests are compared instead.
    """
    recipes = stored(chunk_recipes(docs), "exact_dedup")
    part = "id" if identifiers_are_unique(recipes) else "digest"
    rows = recipes.select("doc_id", "text_sha256", F.col(f"chunks.{part}").alias("recipe"))
    # written before the join, so that Spark can split the rows of a very common text
    groups = stored(rows.groupBy("recipe").agg(F.min("doc_id").alias("keep_id"),
                                               F.count(F.lit(1)).alias("group_size")), "exact_dedup/groups")
    return rows.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
