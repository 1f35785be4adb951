"""Read the raw input tables of a mining job with their declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from litmine import schemas


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the declared schema of ``name``.

    A declared schema keeps type inference out of the job and lets Catalyst
    prune columns and push filters into the Parquet scan.
    """
    return spark.read.schema(schemas.RAW_TABLES[name]).parquet(
        f"{folder.rstrip('/')}/{name}.parquet")


class Tables:
    """The raw tables of one folder, each read once per instance."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def gene_records(self) -> DataFrame:
        return self._read("gene_records")

    @cached_property
    def gene_links(self) -> DataFrame:
        return self._read("gene_links")

    @cached_property
    def articles(self) -> DataFrame:
        return self._read("articles")

    @cached_property
    def curated_associations(self) -> DataFrame:
        return self._read("curated_associations")

    @cached_property
    def gene_requests(self) -> DataFrame:
        return self._read("gene_requests")

    @cached_property
    def stop_terms(self) -> DataFrame:
        return self._read("stop_terms")

    @cached_property
    def entity_lexicon(self) -> DataFrame:
        return self._read("entity_lexicon")

    @cached_property
    def word_lexicon(self) -> DataFrame:
        return self._read("word_lexicon")

    @cached_property
    def pos_model(self) -> DataFrame:
        return self._read("pos_model")

    @cached_property
    def entity_model(self) -> DataFrame:
        return self._read("entity_model")
