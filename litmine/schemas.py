"""Declared schemas of the raw inputs and of the tables the jobs produce."""

from pyspark.sql import types as T

STR = T.StringType()
LONG = T.LongType()
INT = T.IntegerType()
TS = T.TimestampNTZType()

LABELED_TEXT = T.StructType([
    T.StructField("label", STR),
    T.StructField("text", STR),
])

GENE_COMMENTARY = T.StructType([
    T.StructField("label", STR),
    T.StructField("text", STR),
    T.StructField("properties", T.ArrayType(LABELED_TEXT)),
])

GENE_RECORDS = T.StructType([
    T.StructField("gene_id", LONG),
    T.StructField("status", STR),
    T.StructField("taxname", STR),
    T.StructField("properties", T.ArrayType(GENE_COMMENTARY)),
    T.StructField("fetched_at", TS),
])

GENE_LINKS = T.StructType([
    T.StructField("gene_id", LONG),
    T.StructField("paper_id", LONG),
    T.StructField("link_rank", INT),
    T.StructField("link_name", STR),
    T.StructField("fetched_at", TS),
])

ARTICLES = T.StructType([
    T.StructField("pmid", LONG),
    T.StructField("revised_at", TS),
    T.StructField("batch", STR),
    T.StructField("title", STR),
    T.StructField("abstract", T.ArrayType(LABELED_TEXT)),
    T.StructField("keywords", T.ArrayType(STR)),
    T.StructField("journal", STR),
    T.StructField("language", STR),
    T.StructField("pub_year", INT),
])

CURATED_ASSOCIATIONS = T.StructType([
    T.StructField("geneId", STR),
    T.StructField("geneSymbol", STR),
    T.StructField("diseaseId", STR),
    T.StructField("diseaseName", STR),
    T.StructField("diseaseType", STR),
    T.StructField("score", T.DoubleType()),
    T.StructField("NofPmids", INT),
    T.StructField("source", STR),
    T.StructField("YearInitial", INT),
    T.StructField("YearFinal", INT),
])

GENE_REQUESTS = T.StructType([
    T.StructField("request_id", LONG),
    T.StructField("gene_ref", STR),
    T.StructField("requested_at", TS),
])

STOP_TERMS = T.StructType([T.StructField("Name", STR)])

ENTITY_LEXICON = T.StructType([
    T.StructField("term", STR),
    T.StructField("label", STR),
])

WORD_LEXICON = T.StructType([
    T.StructField("form", STR),
    T.StructField("lemma", STR),
    T.StructField("tag", STR),
])

POS_MODEL = T.StructType([
    T.StructField("feature", STR),
    T.StructField("tag", STR),
    T.StructField("weight", INT),
])

ENTITY_MODEL = T.StructType([
    T.StructField("feature", STR),
    T.StructField("label", STR),
    T.StructField("weight", INT),
])

RAW_TABLES = {
    "gene_records": GENE_RECORDS,
    "gene_links": GENE_LINKS,
    "articles": ARTICLES,
    "curated_associations": CURATED_ASSOCIATIONS,
    "gene_requests": GENE_REQUESTS,
    "stop_terms": STOP_TERMS,
    "entity_lexicon": ENTITY_LEXICON,
    "word_lexicon": WORD_LEXICON,
    "pos_model": POS_MODEL,
    "entity_model": ENTITY_MODEL,
}

PAPERS = T.StructType([
    T.StructField("paper_id", LONG),
    T.StructField("title", STR),
    T.StructField("abstract", STR),
    T.StructField("revised_at", TS),
    T.StructField("batch", STR),
])

GENE_PROFILES = T.StructType([
    T.StructField("gene_id", LONG),
    T.StructField("symbol", STR),
    T.StructField("full_name", STR),
    T.StructField("taxonomy", STR),
    T.StructField("fetched_at", TS),
])

CURRENT_LINKS = T.StructType([
    T.StructField("gene_id", LONG),
    T.StructField("paper_id", LONG),
    T.StructField("link_rank", INT),
    T.StructField("link_pos", INT),
    T.StructField("fetched_at", TS),
])
