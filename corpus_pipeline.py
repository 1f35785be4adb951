"""Turn raw documents into the token ids of a training mix.

The stages score and drop poor documents, drop exact and near copies, mix the sources
to their target weights, and encode what is left. Each stage's rows are written as
Parquet before the next one reads them, so a lost executor or a failed stage never
repeats the stages before it.

A null text counts as empty everywhere. Empty texts are scored like others, are exact
copies of one another and near copies of nothing, add no words to a source, and have no
tokens. Tables without documents lead to tables without rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litmine.llm import bpe
from litmine.llm.exact_dedup import exact_duplicates
from litmine.llm.mixing import mixed
from litmine.llm.near_dedup import near_duplicates
from litmine.llm.quality import document_statistics, fit_quality, good_documents
from litmine.llm.queries import quality_labels
from litmine.llm.tables import bounded, read_table, stored

NEAR_PERCENT = 80  # of their word shingles that near copies share at least


def _without_copies(docs: DataFrame, groups: DataFrame) -> DataFrame:
    copies = stored(groups.where("not kept").select("doc_id"), "pipeline/copies")
    return docs.join(bounded(copies), "doc_id", "left_anti").select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality score is below one half."""
    labels = stored(quality_labels(spark, sf_dir), "pipeline/labels")
    labelled = docs.join(bounded(labels.select("doc_id")), "doc_id", "left_semi")
    return good_documents(docs, fit_quality(document_statistics(labelled), labels))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of equal texts."""
    return _without_copies(docs, exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return _without_copies(docs, near_duplicates(docs, NEAR_PERCENT))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix of its source asks for."""
    return mixed(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text; the text returned is decoded from the ids."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return bpe.encode(docs, ranks, decoded=True).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids",
        F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("keep good documents", keep_good),
    ("drop exact copies", drop_exact_copies),
    ("drop near copies", drop_near_copies),
    ("mix sources", mix_sources),
    ("encode texts", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
