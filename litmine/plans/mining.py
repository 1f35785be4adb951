"""The mining pipeline for a set of genes, as one lazy plan.

genes -> first k current links -> newest text of those papers -> cleaned,
tagged, assembled documents -> lexicon entities -> disease mentions of at
most max_len characters -> per-gene pool -> candidates -> fuzzy confirmation
against the gene's curated names -> rates, lists and cloud terms.

Only papers some mined gene selected go through the text stages, and each of
them once, however many genes cite it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litmine.functions.similarity import DEFAULT_THRESHOLD
from litmine.operators import candidates as cand_ops
from litmine.operators import corpus, entities, fuzzy, records, reports
from litmine.sources.exports import write_disease_lists
from litmine.sources.tables import Tables


class LiteratureMining:
    """Mining of ``genes`` (gene_id rows) over the raw ``tables``.

    ``genes=None`` mines every gene with literature links.
    """

    def __init__(self, tables: Tables, genes: DataFrame | None = None,
                 k: int = records.DEFAULT_PAPERS_PER_GENE,
                 max_len: int = entities.DEFAULT_MAX_LEN,
                 threshold: int = DEFAULT_THRESHOLD,
                 keep_tags=corpus.NOUN_LIKE_TAGS):
        self.t = tables
        self.k, self.max_len, self.threshold, self.keep_tags = k, max_len, threshold, keep_tags
        self._genes = genes

    @cached_property
    def genes(self) -> DataFrame:
        if self._genes is None:
            return records.linked_genes(self.t.gene_links)
        return self._genes.select("gene_id").distinct()

    @cached_property
    def selected(self) -> DataFrame:
        links = records.selected_links(self.t.gene_links, self.k)
        if self._genes is None:
            return links
        return links.join(self.genes, "gene_id", "left_semi")

    @cached_property
    def papers(self) -> DataFrame:
        """Newest title and abstract of every selected paper, once each."""
        ids = self.selected.select("paper_id").distinct()
        arts = self.t.articles.join(ids, self.t.articles["pmid"] == ids["paper_id"], "left_semi")
        return records.newest_articles(arts, ("title", "abstract"))

    @cached_property
    def docs(self) -> DataFrame:
        return corpus.assemble_documents(self.papers, self.t.word_lexicon, self.keep_tags)

    @cached_property
    def mentions(self) -> DataFrame:
        found = entities.extract_entities(self.docs, self.t.entity_lexicon)
        return entities.filter_entities(found, ("DISEASE",), self.max_len)

    @cached_property
    def pool(self) -> DataFrame:
        return entities.pool_mentions(self.selected, self.mentions)

    @cached_property
    def candidates(self) -> DataFrame:
        return cand_ops.clean_candidates(self.pool, self.t.stop_terms)

    @cached_property
    def confirmed(self) -> DataFrame:
        return fuzzy.confirm(self.candidates, self.t.curated_associations, self.threshold)

    @cached_property
    def labels(self) -> DataFrame:
        known = records.gene_labels(self.t.gene_records)
        return (self.genes.join(known, "gene_id", "left")
                .select("gene_id", F.coalesce("gene_label", records.label_expr(
                    F.lit(""), F.col("gene_id"))).alias("gene_label")))

    @cached_property
    def rates(self) -> DataFrame:
        n_papers = self.selected.groupBy("gene_id").agg(F.count(F.lit(1)).alias("n_papers"))
        rate = fuzzy.match_rate(self.genes, self.candidates, self.confirmed)
        return (rate.join(self.labels, "gene_id").join(n_papers, "gene_id", "left")
                .select("gene_id", "gene_label",
                        F.coalesce("n_papers", F.lit(0)).cast("long").alias("n_papers"),
                        "n_candidates", "n_distinct", "n_confirmed",
                        "match_pct", "distinct_match_pct"))

    @cached_property
    def lists(self) -> DataFrame:
        return reports.list_rows(self.candidates, self.confirmed)

    @cached_property
    def term_weights(self) -> DataFrame:
        return reports.term_weights(self.lists)

    def materialize(self, folder: str) -> "LiteratureMining":
        """Write selected links, candidates and confirmations once to ``folder`` (a
        shared run folder) and read them back, before several outputs use them.

        This cuts lineage the way a reliable checkpoint does, but computes the
        text stages once: a checkpoint of an uncached plan runs it twice.
        """
        self.selected.write.parquet(f"{folder}/selected")
        self.selected = self.t.spark.read.parquet(f"{folder}/selected")
        for name in ("papers", "docs", "mentions", "pool", "candidates"):
            self.__dict__.pop(name, None)
        self.candidates.write.mode("overwrite").parquet(f"{folder}/candidates")
        self.candidates = self.t.spark.read.parquet(f"{folder}/candidates")
        self.__dict__.pop("confirmed", None)
        self.confirmed.write.mode("overwrite").parquet(f"{folder}/confirmed")
        self.confirmed = self.t.spark.read.parquet(f"{folder}/confirmed")
        for name in ("rates", "lists", "term_weights"):
            self.__dict__.pop(name, None)
        return self

    def write_outputs(self, folder: str) -> None:
        """Write lists as CSV files, term weights and rates as Parquet."""
        with_links = self.selected.select("gene_id").distinct()
        kinds = F.explode(F.array(F.lit("all"), F.lit("filtered"))).alias("list_kind")
        targets = self.labels.join(with_links, "gene_id", "left_semi").select(
            "gene_id", "gene_label", kinds)
        write_disease_lists(self.lists, targets, f"{folder}/lists")
        self.term_weights.write.mode("overwrite").parquet(f"{folder}/term_weights")
        self.rates.write.mode("overwrite").parquet(f"{folder}/rates")


def share_mentions(old: LiteratureMining, new: LiteratureMining,
                   folder: str) -> tuple[LiteratureMining, LiteratureMining]:
    """Let two releases over the same history of articles take their mentions from one run.

    The articles of ``new`` hold all those of ``old``. Each article version that either
    release reads goes through the text stages once; most are the same in both. Selected
    links, versions and mentions are written below ``folder``.
    """
    spark, releases = new.t.spark, {"old": old, "new": new}

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    versions = {}
    for name, release in releases.items():
        release.selected = written(release.selected, f"{name}_selected")
        newest = release.t.articles.groupBy("pmid").agg(F.max("revised_at").alias("revised_at"))
        read = release.selected.select(F.col("paper_id").alias("pmid")).distinct()
        versions[name] = written(newest.join(read, "pmid", "left_semi"), f"{name}_versions")

    texts = LiteratureMining(new.t, max_len=new.max_len, keep_tags=new.keep_tags)
    wanted = new.t.articles.join(versions["old"].union(versions["new"]).distinct(), ["pmid", "revised_at"], "left_semi")
    texts.papers = records.newest_articles(wanted.withColumn("pmid", F.struct("pmid", "revised_at")))
    found = written(texts.mentions.select("paper_id.*", "start", "mention", "label"), "mentions")
    for name, release in releases.items():
        release.mentions = found.join(versions[name], ["pmid", "revised_at"]).select(
            F.col("pmid").alias("paper_id"), "start", "mention", "label")
    return old, new
