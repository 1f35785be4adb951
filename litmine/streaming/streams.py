"""Structured Streaming jobs over landing folders of Parquet files.

Each micro-batch is merged into a stored table of current rows. A restarted query
replays an unfinished micro-batch, and merging rows again changes nothing, so nothing
is lost or doubled. The streams keep no state of their own, and no watermark drops late
rows: whatever arrives late loses against newer rows in the table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litmine import schemas
from litmine.operators import corpus, entities, records
from litmine.operators.common import newest
from litmine.plans.mining import LiteratureMining
from litmine.sources.tables import Tables
from litmine.streaming.store import CurrentTable
from litmine.streaming.tables import (link_store, literature_links, paper_store, paper_versions,
                                      ranked_links)

MENTIONS = ("paper_id bigint, revised_at timestamp_ntz, "
            "mentions array<struct<start: int, mention: string, label: string>>")
RATES = "gene_id bigint, match_pct double, distinct_match_pct double"
ANSWERS = ("request_id bigint, known boolean, gene_id bigint, match_pct double, "
           "distinct_match_pct double")


def _run(spark: SparkSession, landing: str, schema, files_per_batch: int, state: str,
         sink: Callable[[DataFrame], None]) -> None:
    """Hand everything available now to ``sink``, batch by batch, then stop."""
    source = (spark.readStream.schema(schema)
              .option("maxFilesPerTrigger", files_per_batch).parquet(landing))
    query = (source.writeStream.foreachBatch(lambda batch, _: sink(batch))
             .option("checkpointLocation", f"{state}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_articles(spark: SparkSession, landing: str, state: str,
                    files_per_batch: int = 1) -> DataFrame:
    """Keep the paper table current from a stream of article records."""
    table = paper_store(spark, f"{state}/papers")
    _run(spark, landing, schemas.ARTICLES, files_per_batch, state,
         lambda batch: table.merge(paper_versions(batch)))
    return table.read()


def stream_gene_links(spark: SparkSession, landing: str, state: str,
                      files_per_batch: int = 1) -> DataFrame:
    """Keep each gene's current links from a stream of link results."""
    table = link_store(spark, f"{state}/links")
    _run(spark, landing, schemas.GENE_LINKS, files_per_batch, state,
         lambda batch: table.merge(literature_links(batch)))
    return ranked_links(table.read())


def stream_paper_mentions(spark: SparkSession, landing: str, state: str,
                          word_lexicon: DataFrame, entity_lexicon: DataFrame,
                          files_per_batch: int = 1) -> DataFrame:
    """Keep every paper's entity mentions current from a stream of articles.

    A paper's mentions are stored in one row with its revision, so a newer revision
    replaces them even if it mentions nothing.
    """
    table = CurrentTable(spark, f"{state}/mentions", MENTIONS,
                         lambda rows: newest(rows, ["paper_id"], "revised_at"))

    def sink(batch: DataFrame) -> None:
        papers = newest(paper_versions(batch), ["paper_id"], "revised_at").persist()
        try:
            found = entities.extract_entities(corpus.assemble_documents(papers, word_lexicon),
                                              entity_lexicon)
            own = found.groupBy("paper_id").agg(
                F.collect_set(F.struct(F.col("start").cast("int").alias("start"), "mention", "label"))
                .alias("mentions"))
            table.merge(papers.select("paper_id", "revised_at").join(own, "paper_id", "left"))
        finally:
            papers.unpersist()

    _run(spark, landing, schemas.ARTICLES, files_per_batch, state, sink)
    return table.read().select("paper_id", F.explode("mentions").alias("m")).select(
        "paper_id", "m.start", "m.mention", "m.label")


def stream_gene_requests(spark: SparkSession, landing: str, state: str,
                         tables: Tables, files_per_batch: int = 1) -> DataFrame:
    """Answer a stream of gene requests with each gene's match rates.

    Rates of a gene are mined when it is first requested and kept for later requests.
    Each request is answered once, however often it is delivered.
    """
    rates = CurrentTable(spark, f"{state}/rates", RATES, lambda r: r.dropDuplicates(["gene_id"]))
    answers = CurrentTable(spark, f"{state}/answers", ANSWERS,
                           lambda r: r.dropDuplicates(["request_id"]))

    def sink(batch: DataFrame) -> None:
        run = f"{state}/runs/{uuid.uuid4().hex}"
        records.validate_requests(batch, tables.gene_records).write.parquet(f"{run}/requests")
        checked = spark.read.parquet(f"{run}/requests")
        known = checked.where(F.col("known")).select("gene_id").distinct()
        new = known.join(rates.read().select("gene_id"), "gene_id", "left_anti")
        rates.merge(LiteratureMining(tables, new).materialize(run).rates)
        answers.merge(checked.join(rates.read(), "gene_id", "left"))

    _run(spark, landing, schemas.GENE_REQUESTS, files_per_batch, state, sink)
    return answers.read()
