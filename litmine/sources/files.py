"""Readers for the file formats the raw inputs are exported in.

Each reader produces the same columns as the corresponding raw table, so the
jobs run unchanged on either source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from litmine import schemas


def read_curated_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Curated gene-disease export: a headed, tab-separated file.

    Columns are picked by header name, never by position, so extra or
    reordered columns in the export do not shift values; every value is read
    as text first (ids keep their padding) and then cast to the declared type; a
    malformed number becomes null.
    """
    raw = spark.read.option("header", True).option("sep", "\t").option("quote", "\u0000") \
        .csv(path)
    return raw.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name)
                        for f in schemas.CURATED_ASSOCIATIONS.fields])


def read_stop_terms_csv(spark: SparkSession, path: str) -> DataFrame:
    """Stop-term list: a headed CSV with a ``Name`` column; spaces are kept."""
    raw = (spark.read.option("header", True).option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False).csv(path))
    return raw.select(F.col("Name").cast("string").alias("Name"))


# PubMed article XML as read with a declared schema. Title and abstract are strings,
# so inline markup such as <i> stays inside them instead of being parsed out.
PUBMED_XML = T.StructType([
    T.StructField("MedlineCitation", T.StructType([
        T.StructField("PMID", T.LongType()),
        T.StructField("DateRevised", T.StructType([
            T.StructField("Year", T.IntegerType()), T.StructField("Month", T.IntegerType()),
            T.StructField("Day", T.IntegerType())])),
        T.StructField("Article", T.StructType([
            T.StructField("Journal", T.StructType([
                T.StructField("Title", T.StringType()),
                T.StructField("JournalIssue", T.StructType([
                    T.StructField("PubDate", T.StructType([
                        T.StructField("Year", T.IntegerType())]))]))])),
            T.StructField("ArticleTitle", T.StringType()),
            T.StructField("Abstract", T.StringType()),
            T.StructField("Language", T.StringType())])),
        T.StructField("KeywordList", T.StructType([
            T.StructField("Keyword", T.ArrayType(T.StringType()))]))])),
])


def read_pubmed_xml(spark: SparkSession, path: str, batch: str | None = None) -> DataFrame:
    """Article records from PubMed XML files, one row per ``PubmedArticle``.

    ``batch`` names the update file; by default it is the file name up to
    its first dot. The revision time is the record's DateRevised day.
    """
    raw = (spark.read.format("xml").option("rowTag", "PubmedArticle")
           .option("valueTag", "_VALUE").option("attributePrefix", "_")
           .option("ignoreSurroundingSpaces", False)
           .schema(PUBMED_XML).load(path))
    mc = F.col("MedlineCitation")
    art = mc["Article"]
    day = mc["DateRevised"]
    revised = F.make_timestamp_ntz(day["Year"], day["Month"], day["Day"],
                                   F.lit(0), F.lit(0), F.lit(0))
    batch_col = F.lit(batch) if batch is not None else F.regexp_extract(
        F.input_file_name(), r"([^/.]+)[^/]*$", 1)
    # each section is an AbstractText element, perhaps with a label attribute
    section = r"(?s)<AbstractText((?:\s[^>]*)?)>(.*?)</AbstractText>"
    sections = F.transform(
        F.regexp_extract_all(art["Abstract"], F.lit(section), F.lit(0)),
        lambda s: F.struct(
            F.nullif(F.regexp_extract(F.regexp_extract(s, section, 1), r'\sLabel="([^"]*)"', 1), F.lit("")).alias("label"),
            F.regexp_extract(s, section, 2).alias("text")))
    return spark.createDataFrame([], schemas.ARTICLES).unionByName(raw.select(
        mc["PMID"].alias("pmid"), revised.alias("revised_at"), batch_col.alias("batch"),
        art["ArticleTitle"].alias("title"), sections.alias("abstract"),
        mc["KeywordList"]["Keyword"].alias("keywords"),
        art["Journal"]["Title"].alias("journal"), art["Language"].alias("language"),
        art["Journal"]["JournalIssue"]["PubDate"]["Year"].alias("pub_year")))


# Gene-to-literature link results (an eLink-style XML document): one LinkSet per
# queried gene, its link sets by name, and the linked ids in relevance order.
_LINK_XML = T.StructType([
    T.StructField("IdList", T.StructType([T.StructField("Id", T.ArrayType(T.LongType()))])),
    T.StructField("LinkSetDb", T.ArrayType(T.StructType([
        T.StructField("LinkName", T.StringType()),
        T.StructField("Link", T.ArrayType(T.StructType([T.StructField("Id", T.LongType())])))]))),
])


def read_link_xml(spark: SparkSession, path: str, fetched_at) -> DataFrame:
    """Gene-paper links from link-result XML, one row per linked id.

    ``link_rank`` is the 1-based position of the id in its link set, the
    relevance order of the service; ``fetched_at`` stamps the whole fetch.
    """
    raw = (spark.read.format("xml").option("rowTag", "LinkSet").schema(_LINK_XML).load(path))
    sets = raw.select(F.try_element_at(F.col("IdList.Id"), F.lit(1)).alias("gene_id"),
                      F.explode("LinkSetDb").alias("db"))
    links = sets.select("gene_id", F.col("db.LinkName").alias("link_name"),
                        F.posexplode("db.Link").alias("p", "link"))
    return links.select("gene_id", F.col("link.Id").alias("paper_id"),
                        (F.col("p") + 1).cast("int").alias("link_rank"), "link_name",
                        F.lit(fetched_at).cast("timestamp_ntz").alias("fetched_at"))


def _commentary(inner=None) -> T.StructType:
    fields = [T.StructField("Gene-commentary_label", T.StringType()),
              T.StructField("Gene-commentary_text", T.StringType())]
    if inner is not None:
        fields.append(T.StructField("Gene-commentary_properties", T.StructType([
            T.StructField("Gene-commentary", T.ArrayType(inner))])))
    return T.StructType(fields)


# Gene records as gene XML dumps lay them out: track info with the id and
# status, the organism under the source, and commentaries with nested ones.
_GENE_XML = T.StructType([
    T.StructField("Entrezgene_track-info", T.StructType([T.StructField("Gene-track", T.StructType([
        T.StructField("Gene-track_geneid", T.LongType()),
        T.StructField("Gene-track_status", T.StructType([
            T.StructField("_value", T.StringType())]))]))])),
    T.StructField("Entrezgene_source", T.StructType([T.StructField("BioSource", T.StructType([
        T.StructField("BioSource_org", T.StructType([T.StructField("Org-ref", T.StructType([
            T.StructField("Org-ref_taxname", T.StringType())]))]))]))])),
    T.StructField("Entrezgene_properties", T.StructType([
        T.StructField("Gene-commentary", T.ArrayType(_commentary(_commentary())))])),
])


def read_gene_xml(spark: SparkSession, path: str, fetched_at) -> DataFrame:
    """Gene records from gene XML dumps, in the raw gene_records shape."""
    raw = (spark.read.format("xml").option("rowTag", "Entrezgene")
           .option("attributePrefix", "_").schema(_GENE_XML).load(path))
    track = F.col("`Entrezgene_track-info`.`Gene-track`")
    props = F.transform(
        F.col("Entrezgene_properties.`Gene-commentary`"),
        lambda c: F.struct(
            c["Gene-commentary_label"].alias("label"), c["Gene-commentary_text"].alias("text"),
            F.transform(c["Gene-commentary_properties"]["Gene-commentary"],
                        lambda s: F.struct(s["Gene-commentary_label"].alias("label"),
                                           s["Gene-commentary_text"].alias("text")))
            .alias("properties")))
    return spark.createDataFrame([], schemas.GENE_RECORDS).unionByName(raw.select(
        track["Gene-track_geneid"].alias("gene_id"),
        track["Gene-track_status"]["_value"].alias("status"),
        F.col("Entrezgene_source.BioSource.BioSource_org.`Org-ref`.`Org-ref_taxname`")
        .alias("taxname"),
        props.alias("properties"),
        F.lit(fetched_at).cast("timestamp_ntz").alias("fetched_at")))
