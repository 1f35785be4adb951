"""Corpus jobs of (spark, folder) over the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from litmine.llm import (bpe, exact_dedup, fill_in_middle, language, mixing, near_dedup, quality, resampling,
                         token_files, toxicity, vector_dedup, warc)
from litmine.llm.tables import read_table, stored
from litmine.session import run_folder


def remainder(doc_id: str, parts: int) -> Column:
    """Which of ``parts`` shares a document is in, by the checksum of its id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % parts, F.lit(0))


def _labels(spark: SparkSession, folder: str, name: str, parts: int, held_out: int) -> DataFrame:
    """Labels to learn from: all but one share of the documents."""
    return (read_table(spark, folder, "labels").where(remainder("doc_id", parts) != held_out)
            .select("doc_id", F.col(name).alias("label")))


def quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    return _labels(spark, folder, "quality", 3, 1)


def _judged(scores: DataFrame, parts: int, held_out: int) -> DataFrame:
    return scores.select("doc_id", (remainder("doc_id", parts) == held_out).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from two thirds of the labelled ones."""
    found = stored(quality.document_statistics(read_table(spark, folder, "documents")), "quality/statistics")
    model = quality.fit_quality(found, quality_labels(spark, folder))
    return _judged(quality.score_quality(found, model), 3, 1)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix by source weights takes from every document."""
    return mixing.mix_copies(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs, _labels(spark, folder, "toxic", 5, 0))
    return _judged(toxicity.score_toxicity(docs, model), 5, 0)


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of equal texts of every document, and the one that stays."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicates of every document, and the one that stays."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document as digests, with those of the text decoded from them."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return bpe.encode(read_table(spark, folder, "documents"), ranks, decoded=True).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document to token files; place and checksum of each, as read back."""
    path = run_folder(spark, "token_files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(read_table(spark, folder, "documents"), path, tokenizer, end_id=2)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from two thirds of them."""
    docs = read_table(spark, folder, "documents")
    model = language.fit_languages(docs.where(remainder("doc_id", 3) != 1))
    return language.identify_languages(docs, model).select(
        "doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def near_duplicate_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding among those with its label."""
    return vector_dedup.near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def web_archive_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives; size, digest and kind of each record, as read back."""
    path = run_folder(spark, "web_archives")
    warc.write_archives(read_table(spark, folder, "pages"), path)
    return warc.read_pages(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type",
                                               "refers_to")


def fill_in_middle_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Rearrange every document for filling in its middle, and rebuild it from the output."""
    outputs = fill_in_middle.fill_in_middle(read_table(spark, folder, "documents"))
    return fill_in_middle.restore(outputs).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256",
        F.col("text_sha256").alias("restored_sha256"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of the documents, likelier the more their words resemble the benchmark's."""
    return resampling.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank")
