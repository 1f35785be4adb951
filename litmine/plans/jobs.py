"""One entry point per job: ``job(spark, folder) -> DataFrame``.

``folder`` holds the raw tables as ``<name>.parquet``. Jobs that write
tables or files put them in a fresh run folder below the session's shared
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litmine.functions.text import dedupe_words
from litmine.operators import candidates as cand_ops
from litmine.operators import (associations, corpus, entities, fuzzy, links, models, naming, neighbours,
                               quality, ranking, records, reports)
from litmine.plans.mining import LiteratureMining, share_mentions
from litmine.session import run_folder
from litmine.sources.exports import read_disease_lists, write_disease_lists
from litmine.sources.tables import Tables


def _written(spark: SparkSession, df: DataFrame, job: str, name: str) -> DataFrame:
    path = f"{run_folder(spark, job)}/{name}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# --------------------------------------------------------------- ingest

def ingest_gene_records(spark: SparkSession, folder: str) -> DataFrame:
    """Gene profile table: symbol, full name and organism of the newest fetch."""
    prof = records.gene_profiles(Tables(spark, folder).gene_records)
    return _written(spark, prof, "ingest_gene_records", "gene_profiles")


def ingest_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Paper table: newest revision of each article id."""
    papers = records.paper_table(Tables(spark, folder).articles)
    return _written(spark, papers, "ingest_articles", "papers")


def ingest_gene_links(spark: SparkSession, folder: str) -> DataFrame:
    """Current link table: each gene's newest fetch, ranked."""
    cur = records.current_links(Tables(spark, folder).gene_links)
    return _written(spark, cur, "ingest_gene_links", "current_links")


def load_curated_associations(spark: SparkSession, folder: str) -> DataFrame:
    """Curated rows as (gene id text left-trimmed, disease id, name); null names dropped."""
    return fuzzy.load_curated(Tables(spark, folder).curated_associations)


def load_stop_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-null over-general terms, case and spaces kept."""
    return cand_ops.stop_term_list(Tables(spark, folder).stop_terms)


# ------------------------------------------------------------- requests

def validate_gene_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's trimmed text, whether it names a known gene id, and that id."""
    t = Tables(spark, folder)
    return records.validate_requests(t.gene_requests, t.gene_records).select(
        "request_id", "ref", "known", "gene_id")


def request_counts_per_gene(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per known gene with first and last request time."""
    t = Tables(spark, folder)
    return records.request_counts(records.validate_requests(t.gene_requests, t.gene_records))


def _known(t: Tables) -> DataFrame:
    return records.known_requested_genes(t.gene_requests, t.gene_records)


def fetch_gene_literature(spark: SparkSession, folder: str) -> DataFrame:
    """First 200 papers of each known requested gene; unknown requests and
    known genes without papers are written beside it as reports."""
    t = Tables(spark, folder)
    out = run_folder(spark, "fetch_gene_literature")
    records.validate_requests(t.gene_requests, t.gene_records).write.parquet(f"{out}/requests")
    validated = spark.read.parquet(f"{out}/requests")
    validated.where(~F.col("known")).write.parquet(f"{out}/unknown_requests")
    known = _known(t)
    (known.join(records.linked_genes(t.gene_links), "gene_id", "left_anti")
     .write.parquet(f"{out}/genes_without_papers"))
    return records.gene_literature(known, t.gene_links, t.articles)


def curated_for_genes(spark: SparkSession, folder: str) -> DataFrame:
    """Curated disease names of every known requested gene, repeats kept."""
    t = Tables(spark, folder)
    known = _known(t).withColumn("_key", F.col("gene_id").cast("string"))
    cur = fuzzy.load_curated(t.curated_associations)
    return known.join(cur, known["_key"] == cur["gene_id"]).select(
        known["gene_id"], "disease_name")


# ---------------------------------------------------------------- links

def first_papers_per_gene(spark: SparkSession, folder: str) -> DataFrame:
    """First 200 links of each gene's current fetch, in relevance order."""
    return records.selected_links(Tables(spark, folder).gene_links)


def genes_without_papers(spark: SparkSession, folder: str) -> DataFrame:
    """Genes with a record but no gene_pubmed link in any fetch."""
    t = Tables(spark, folder)
    return records.genes_without_papers(t.gene_records, t.gene_links)


def missing_article_links(spark: SparkSession, folder: str) -> DataFrame:
    """Current links whose article record was never delivered."""
    t = Tables(spark, folder)
    return links.missing_article_links(t.gene_links, t.articles)


def literature_counts_per_gene(spark: SparkSession, folder: str) -> DataFrame:
    """Per gene: current links, resolved articles, selected resolved papers, fetches."""
    t = Tables(spark, folder)
    return links.literature_counts(t.gene_records, t.gene_links, t.articles)


def paper_gene_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Per current linked paper: citing genes, genes selecting it, whether delivered."""
    t = Tables(spark, folder)
    return links.paper_gene_fanout(t.gene_links, t.articles)


def label_results(spark: SparkSession, folder: str) -> DataFrame:
    """Display label SYMBOL(ID) of every gene with a record."""
    return records.gene_labels(Tables(spark, folder).gene_records)


# ------------------------------------------------- keyword mention pool

def _keyword_pool(t: Tables) -> DataFrame:
    sel = records.selected_links(t.gene_links)
    ids = sel.select("paper_id").distinct()
    arts = t.articles.join(ids, t.articles["pmid"] == ids["paper_id"], "left_semi")
    return entities.keyword_mentions(sel, records.newest_articles(arts, ("keywords",)))


def _keyword_candidates(t: Tables) -> DataFrame:
    return cand_ops.clean_candidates(_keyword_pool(t), t.stop_terms)


def pool_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Author keywords of each gene's selected papers as its mention pool."""
    return _keyword_pool(Tables(spark, folder)).select("gene_id", "mention_pos", "mention")


def distinct_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct keyword mentions per gene, ranked by first appearance."""
    return cand_ops.distinct_mentions(_keyword_pool(Tables(spark, folder)))


def dedupe_phrase_words(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct keyword phrase with its repeated words removed."""
    t = Tables(spark, folder)
    phrases = (t.articles.select(F.explode("keywords").alias("k"))
               .select(F.trim(F.lower("k")).alias("phrase"))
               .where(F.col("phrase").isNotNull() & (F.col("phrase") != "")).distinct())
    return phrases.select("phrase", dedupe_words(F.col("phrase")).alias("deduped"))


def drop_stop_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct keyword mentions per gene that are not whole-phrase stop terms."""
    t = Tables(spark, folder)
    return cand_ops.drop_stop_terms(cand_ops.distinct_mentions(_keyword_pool(t)), t.stop_terms)


def clean_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate disease list per gene from its papers' keywords."""
    return _keyword_candidates(Tables(spark, folder))


def stop_term_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Per stop term, how many de-duplicated mentions it removes and in how many genes."""
    t = Tables(spark, folder)
    return cand_ops.stop_term_hits(_keyword_pool(t), t.stop_terms)


def fuzzy_score_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Token-set score of every candidate against every curated name of its gene."""
    t = Tables(spark, folder)
    return fuzzy.score_pairs(_keyword_candidates(t), t.curated_associations)


def fuzzy_confirm(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates confirmed by a curated name of their gene, in first-seen order."""
    t = Tables(spark, folder)
    return fuzzy.confirm(_keyword_candidates(t), t.curated_associations)


def match_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per linked gene, confirmed share of all and of distinct candidates."""
    t = Tables(spark, folder)
    cands = _keyword_candidates(t)
    conf = fuzzy.confirm(cands, t.curated_associations)
    return fuzzy.match_rate(records.linked_genes(t.gene_links), cands, conf)


def curated_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Per curated gene key, the share of its names some candidate recovers."""
    t = Tables(spark, folder)
    return fuzzy.recall(_keyword_candidates(t), t.curated_associations)


def unrecalled_curated_names(spark: SparkSession, folder: str) -> DataFrame:
    """Curated disease names of each gene that none of its literature
    candidates recovers (score below 80 against every candidate)."""
    t = Tables(spark, folder)
    return fuzzy.unrecalled(_keyword_candidates(t), t.curated_associations)


def unconfirmed_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates no curated name of their gene confirms."""
    t = Tables(spark, folder)
    cands = _keyword_candidates(t)
    return fuzzy.unconfirmed(cands, fuzzy.confirm(cands, t.curated_associations))


def approx_distinct_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct keywords over all of each gene's current links."""
    t = Tables(spark, folder)
    return reports.distinct_keywords(
        t.gene_links, records.newest_articles(t.articles, ("keywords",)))


# ------------------------------------------------------------ corpus text

def _papers(t: Tables) -> DataFrame:
    return records.newest_articles(t.articles, ("title", "abstract"))


def tokenize_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Positioned word tokens of every paper's title and abstract."""
    return corpus.tokenize(_papers(Tables(spark, folder)))


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens that are not English stop words, case and positions kept."""
    return corpus.remove_stop_words(corpus.tokenize(_papers(Tables(spark, folder))))


def lemmatize_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-case noun lemma of every surviving token."""
    t = Tables(spark, folder)
    return corpus.lemma_rows(_papers(t), t.word_lexicon)


def tag_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Part-of-speech tag of every lemma from the lexicon, with fallbacks."""
    t = Tables(spark, folder)
    return corpus.tag(corpus.lemma_rows(_papers(t), t.word_lexicon), t.word_lexicon)


def filter_by_pos(spark: SparkSession, folder: str) -> DataFrame:
    """Lemmas tagged as common nouns, foreign words, symbols or numbers."""
    t = Tables(spark, folder)
    return corpus.noun_rows(_papers(t), t.word_lexicon)


def clean_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Per paper, ordered lemma arrays of title and abstract; empty papers kept."""
    t = Tables(spark, folder)
    return corpus.clean_corpus(_papers(t), t.word_lexicon)


def assemble_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per paper, its noun-like lemmas as one text, title first."""
    t = Tables(spark, folder)
    return corpus.assemble_documents(_papers(t), t.word_lexicon)


def corpus_token_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Per lemma, papers containing it and total occurrences."""
    t = Tables(spark, folder)
    return corpus.lemma_counts(_papers(t), t.word_lexicon)


def approx_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 lemmas found in the most papers, with their paper counts."""
    t = Tables(spark, folder)
    return reports.top_lemmas_by_papers(corpus.lemma_counts(_papers(t), t.word_lexicon))


def _all_entities(t: Tables) -> DataFrame:
    docs = corpus.assemble_documents(_papers(t), t.word_lexicon)
    return entities.extract_entities(docs, t.entity_lexicon)


def extract_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Leftmost-longest lexicon mentions in every paper's assembled text."""
    return _all_entities(Tables(spark, folder))


def filter_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Label and length filter applied to the lexicon terms as mentions."""
    lex = Tables(spark, folder).entity_lexicon
    return entities.filter_entities(lex.select(F.col("term").alias("mention"), "label"))


def disease_year_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Papers mentioning each disease per publication year."""
    t = Tables(spark, folder)
    papers = records.newest_articles(t.articles, ("title", "abstract", "pub_year"))
    docs = corpus.assemble_documents(papers, t.word_lexicon)
    found = entities.filter_entities(entities.extract_entities(docs, t.entity_lexicon),
                                     ("DISEASE",))
    return reports.disease_year_trend(found, papers)


def model_pos_tagging(spark: SparkSession, folder: str) -> DataFrame:
    """Part-of-speech tag of every lower-cased token, by a trained model that sees its neighbours."""
    t = Tables(spark, folder)
    tokens = corpus.remove_stop_words(corpus.tokenize(_papers(t)))
    weights = models.read_weights(t.pos_model)
    return models.tag_with_model(tokens.withColumn("lemma", F.lower("token")),
                                 lambda: models.linear_labels(weights, "tag"))


def model_entity_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Disease and chemical mentions that a trained model finds in every paper's assembled text."""
    t = Tables(spark, folder)
    weights = models.read_weights(t.entity_model)
    return models.extract_with_model(corpus.assemble_documents(_papers(t), t.word_lexicon),
                                     lambda: models.mentions_of(models.linear_labels(weights, "label")))


# ------------------------------------------------------ mining pipeline

def _all_genes(spark: SparkSession, folder: str) -> LiteratureMining:
    return LiteratureMining(Tables(spark, folder))


def _mined(spark: SparkSession, folder: str, job: str) -> LiteratureMining:
    """All-gene mining with candidates and confirmations written once, for
    jobs that read both lists (which would otherwise run the text twice)."""
    return _all_genes(spark, folder).materialize(run_folder(spark, job))


def pool_entity_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Each gene's disease mentions over its selected papers, in link order."""
    return _all_genes(spark, folder).pool.select(
        "gene_id", "mention_pos", "paper_id", "start", "mention")


def text_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate disease list per gene from the mentions in its papers' text."""
    return _all_genes(spark, folder).candidates


def text_confirmed(spark: SparkSession, folder: str) -> DataFrame:
    """Text candidates confirmed by a curated name of their gene."""
    return _all_genes(spark, folder).confirmed


def term_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of each gene's two lists, scaled by the largest."""
    return _mined(spark, folder, "term_weights").term_weights


def top_terms_per_gene(spark: SparkSession, folder: str) -> DataFrame:
    """The 200 heaviest words of each gene and list."""
    return reports.top_terms(_mined(spark, folder, "top_terms_per_gene").term_weights)


def term_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Cloud terms with adjacent-word collocations and discounted single words."""
    return reports.term_collocations(_mined(spark, folder, "term_collocations").lists)


def disease_gene_index(spark: SparkSession, folder: str) -> DataFrame:
    """Per confirmed disease, the genes confirming it."""
    return reports.disease_gene_index(_all_genes(spark, folder).confirmed)


def confirmed_pair_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Per confirmed gene-disease pair, supporting selected papers and best link."""
    m = _all_genes(spark, folder)
    pool = f"{run_folder(spark, 'confirmed_pair_evidence')}/pool"
    m.pool.write.parquet(pool)  # both sides use it; the text stages run once
    m.pool = spark.read.parquet(pool)
    return reports.confirmed_pair_evidence(m.confirmed, m.pool)


def export_disease_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Write every linked gene's two lists as CSV files and read them back."""
    run = run_folder(spark, "export_disease_lists")
    m = _all_genes(spark, folder).materialize(run)
    out = f"{run}/lists"
    kinds = F.explode(F.array(F.lit("all"), F.lit("filtered"))).alias("list_kind")
    targets = _written(spark, m.labels.select("gene_id", "gene_label", kinds), "export_disease_lists", "targets")
    write_disease_lists(m.lists, targets, out)
    return read_disease_lists(spark, out, targets)


def mine_gene_diseases(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: mine every known requested gene and report its match rates.

    Writes the unknown requests, the known genes without papers, each gene's
    candidate and confirmed lists as CSV files, the term weights and the rate
    table into one run folder, then returns the rate table.
    """
    t = Tables(spark, folder)
    out = run_folder(spark, "mine_gene_diseases")
    records.validate_requests(t.gene_requests, t.gene_records).write.parquet(f"{out}/requests")
    validated = spark.read.parquet(f"{out}/requests")
    validated.where(~F.col("known")).write.parquet(f"{out}/unknown_requests")
    known = validated.where(F.col("known")).select("gene_id").distinct()
    (known.join(records.linked_genes(t.gene_links), "gene_id", "left_anti")
     .write.parquet(f"{out}/genes_without_papers"))
    m = LiteratureMining(t, known).materialize(out)
    m.write_outputs(out)
    return spark.read.parquet(f"{out}/rates")


def mine_all_genes(spark: SparkSession, folder: str) -> DataFrame:
    """Mine every gene with literature links; lists and rates are written."""
    out = run_folder(spark, "mine_all_genes")
    m = _all_genes(spark, folder).materialize(out)
    m.write_outputs(out)
    return spark.read.parquet(f"{out}/rates")


def overall_match_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row summary of confirmation over all linked genes."""
    return reports.overall_summary(_mined(spark, folder, "overall_match_summary").rates)


# ---------------------------------------- associations of all literature

def _disease_mentions(t: Tables) -> DataFrame:
    return entities.filter_entities(_all_entities(t), ("DISEASE",))


def _literature(t: Tables, job: str) -> tuple[DataFrame, DataFrame]:
    """Every gene's papers and the diseases they mention, each written once."""
    mentions = associations.disease_papers(_disease_mentions(t), t.stop_terms)
    return (_written(t.spark, associations.gene_papers(t.gene_links, t.articles), job, "gene_papers"),
            _written(t.spark, mentions, job, "disease_papers"))


def gene_disease_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Per gene and disease, how far the gene's papers mention it more often than chance."""
    return associations.enrichment(*_literature(Tables(spark, folder), "gene_disease_enrichment"))


def link_disease_concepts(spark: SparkSession, folder: str) -> DataFrame:
    """Curated disease concept with the closest name for every disease mentioned in the corpus."""
    t = Tables(spark, folder)
    return associations.link_concepts(_disease_mentions(t), t.curated_associations)


def association_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Gene-disease associations by concept, from literature and curated table; written."""
    t = Tables(spark, folder)
    papers, mentions = _literature(t, "association_catalogue")
    concepts = associations.link_concepts(mentions.select(F.col("disease").alias("mention")),
                                          t.curated_associations)
    return _written(spark, associations.catalogue(papers, mentions, concepts, t.curated_associations),
                    "association_catalogue", "catalogue")


def similar_genes(spark: SparkSession, folder: str) -> DataFrame:
    """Each gene's ten nearest genes by the diseases that literature or curators tie to them."""
    return neighbours.similar_genes(association_catalogue(spark, folder))


def rank_new_associations(spark: SparkSession, folder: str) -> DataFrame:
    """Associations of the literature by how likely curators hold them, learnt from other genes."""
    features = ranking.association_features(association_catalogue(spark, folder))
    return ranking.rank_associations(_written(spark, features, "rank_new_associations", "features"))


def association_changes(spark: SparkSession, folder: str,
                        since: str = "2026-01-01 00:00:00") -> DataFrame:
    """Confirmed associations gained and lost by what arrived from ``since`` on."""
    old, moment = Tables(spark, folder), F.lit(since).cast("timestamp_ntz")
    old.gene_links = old.gene_links.where(F.col("fetched_at") < moment)
    old.articles = old.articles.where(F.col("revised_at") < moment)
    mined = share_mentions(LiteratureMining(old), LiteratureMining(Tables(spark, folder)),
                           run_folder(spark, "association_changes"))
    return associations.changes(*(_written(spark, m.confirmed, "association_changes", "confirmed") for m in mined))


def curation_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, associations the literature showed before curators, and how many they added later."""
    t = Tables(spark, folder)
    return associations.backtest(*_literature(t, "curation_backtest"),
                                 records.newest_articles(t.articles, ("pub_year",)), t.curated_associations)


def disease_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of diseases mentioned in the same papers, with the number of those papers."""
    return associations.cooccurrence(_disease_mentions(Tables(spark, folder)))


# ---------------------------------------------------------- genes in texts

def find_gene_papers(spark: SparkSession, folder: str) -> DataFrame:
    """Papers that name a gene, and whether the gene's link results hold them."""
    t = Tables(spark, folder)
    return naming.gene_naming_papers(records.newest_articles(t.articles), t.gene_records, t.gene_links)


def evidence_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Sentences of the literature that name a gene together with a disease."""
    t = Tables(spark, folder)
    told = _written(spark, naming.sentences(records.newest_articles(t.articles)), "evidence_sentences", "sentences")
    named = told.join(naming.named_symbols(told, naming.gene_symbols(t.gene_records)), "unit")
    return naming.gene_disease_sentences(
        _written(spark, named, "evidence_sentences", "naming"), t.gene_records, t.word_lexicon,
        t.entity_lexicon, t.stop_terms)


# --------------------------------------------------------------- quality

def validate_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Per article id: rows, versions, repeats, late copies, missing fields."""
    return quality.validate_articles(Tables(spark, folder).articles)


def validate_gene_records(spark: SparkSession, folder: str) -> DataFrame:
    """Per gene record id: rows, repeats, fetches, symbol and organism flags."""
    return quality.validate_gene_records(Tables(spark, folder).gene_records)


def curated_duplicates_report(spark: SparkSession, folder: str) -> DataFrame:
    """Curated gene-disease pairs given by several rows."""
    return quality.curated_duplicates(Tables(spark, folder).curated_associations)


def curated_gene_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per curated gene key: rows, names, whether it has a record and links."""
    t = Tables(spark, folder)
    return quality.curated_gene_coverage(t.curated_associations, t.gene_records, t.gene_links)


def quarantine_curated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Curated rows that can never confirm anything, written to their own table."""
    t = Tables(spark, folder)
    bad = quality.quarantine_curated(t.curated_associations, t.gene_records)
    return _written(spark, bad, "quarantine_curated_rows", "quarantine")
