"""File sources round-trip into the same rows as the Parquet tables."""

import gzip
import tempfile

from pyspark.sql import functions as F

from litmine.operators import candidates, fuzzy, records
from litmine.sources.files import (read_curated_tsv, read_gene_xml, read_link_xml,
                                   read_pubmed_xml, read_stop_terms_csv)
from litmine.sources.tables import read_table
from tests.conftest import data_dir


def test_curated_tsv_round_trip(spark):
    src = read_table(spark, data_dir("odd"), "curated_associations")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/curated"
    # the export carries an extra leading column and a different column order
    (src.select(F.lit("x").alias("extra"), *reversed(src.columns))
     .write.option("header", True).option("sep", "\t").option("quote", "\u0000")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", "").csv(out))
    back = read_curated_tsv(spark, out)
    got = sorted(fuzzy.load_curated(back).collect())
    assert got == sorted(fuzzy.load_curated(src).collect())


def test_stop_terms_csv_keeps_spaces(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{out}/med_term.csv", "w") as fh:
        fh.write("Name\ninfection\n pain\nLesion\nlesion\ninfection\n")
    got = sorted(r.term for r in candidates.stop_term_list(read_stop_terms_csv(spark, out)).collect())
    assert got == [" pain", "Lesion", "infection", "lesion"]


XML = """<?xml version="1.0"?>
<PubmedArticleSet>
<PubmedArticle><MedlineCitation><PMID>11</PMID>
<DateRevised><Year>2024</Year><Month>3</Month><Day>2</Day></DateRevised>
<Article><Journal><Title>J One</Title><JournalIssue><PubDate><Year>2019</Year></PubDate></JournalIssue></Journal>
<ArticleTitle>Lung cancer in mice</ArticleTitle>
<Abstract><AbstractText Label="BACKGROUND">First part.</AbstractText><AbstractText Label="METHODS">Second.</AbstractText></Abstract>
<Language>eng</Language></Article>
<KeywordList><Keyword>tumor tumor</Keyword><Keyword> Lung Cancer </Keyword></KeywordList>
</MedlineCitation></PubmedArticle>
<PubmedArticle><MedlineCitation><PMID>12</PMID>
<DateRevised><Year>2024</Year><Month>1</Month><Day>5</Day></DateRevised>
<Article><Journal><Title>J Two</Title></Journal><ArticleTitle>No abstract</ArticleTitle><Language>eng</Language></Article>
</MedlineCitation></PubmedArticle>
</PubmedArticleSet>
"""


def test_pubmed_xml_first_section_and_keywords(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # made-up article records in the public PubMed layout
    with open(f"{out}/upd0007.xml", "w") as fh:
        fh.write(XML)
    arts = read_pubmed_xml(spark, out)
    rows = {r.paper_id: r for r in records.paper_table(arts).collect()}
    assert rows[11].title == "Lung cancer in mice" and rows[11].abstract == "First part."
    assert rows[11].batch == "upd0007"
    assert rows[12].abstract == ""
    kw = {r.pmid: r.keywords for r in arts.collect()}
    assert kw[11] == ["tumor tumor", " Lung Cancer "]


LINK_XML = """<?xml version="1.0"?>
<eLinkResult>
<LinkSet><DbFrom>gene</DbFrom><IdList><Id>207</Id></IdList>
<LinkSetDb><DbTo>pubmed</DbTo><LinkName>gene_pubmed</LinkName>
<Link><Id>31</Id></Link><Link><Id>30</Id></Link><Link><Id>35</Id></Link></LinkSetDb>
<LinkSetDb><DbTo>pubmed</DbTo><LinkName>gene_pubmed_rif</LinkName><Link><Id>30</Id></Link></LinkSetDb>
</LinkSet>
</eLinkResult>
"""

GENE_XML = """<?xml version="1.0"?>
<Entrezgene-Set>
<Entrezgene>
<Entrezgene_track-info><Gene-track><Gene-track_geneid>207</Gene-track_geneid>
<Gene-track_status value="live">0</Gene-track_status></Gene-track></Entrezgene_track-info>
<Entrezgene_source><BioSource><BioSource_org><Org-ref><Org-ref_taxname>Homo sapiens</Org-ref_taxname>
</Org-ref></BioSource_org></BioSource></Entrezgene_source>
<Entrezgene_properties>
<Gene-commentary><Gene-commentary_label>Nomenclature</Gene-commentary_label>
<Gene-commentary_properties>
<Gene-commentary><Gene-commentary_label>Official Symbol</Gene-commentary_label><Gene-commentary_text>ABC1</Gene-commentary_text></Gene-commentary>
<Gene-commentary><Gene-commentary_label>Official Full Name</Gene-commentary_label><Gene-commentary_text>a made-up kinase</Gene-commentary_text></Gene-commentary>
</Gene-commentary_properties></Gene-commentary>
<Gene-commentary><Gene-commentary_label>Summary</Gene-commentary_label><Gene-commentary_text>text</Gene-commentary_text></Gene-commentary>
</Entrezgene_properties>
</Entrezgene>
<Entrezgene>
<Entrezgene_track-info><Gene-track><Gene-track_geneid>208</Gene-track_geneid></Gene-track></Entrezgene_track-info>
<Entrezgene_source><BioSource><BioSource_org><Org-ref><Org-ref_taxname>Mus musculus</Org-ref_taxname>
</Org-ref></BioSource_org></BioSource></Entrezgene_source>
</Entrezgene>
</Entrezgene-Set>
"""


def test_link_xml_ranks_in_order(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # a made-up link result for one gene
    with open(f"{out}/links.xml", "w") as fh:
        fh.write(LINK_XML)
    links = read_link_xml(spark, out, "2025-01-01 00:00:00")
    cur = records.selected_links(links).orderBy("link_pos").collect()
    assert [(r.gene_id, r.link_pos, r.paper_id, r.link_rank) for r in cur] == [
        (207, 1, 31, 1), (207, 2, 30, 2), (207, 3, 35, 3)]


def test_gene_xml_profiles(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # made-up gene records in the public gene XML layout
    with open(f"{out}/genes.xml", "w") as fh:
        fh.write(GENE_XML)
    prof = {r.gene_id: r for r in
            records.gene_profiles(read_gene_xml(spark, out, "2025-01-01 00:00:00")).collect()}
    assert (prof[207].symbol, prof[207].full_name, prof[207].taxonomy) == (
        "ABC1", "a made-up kinase", "Homo sapiens")
    assert (prof[208].symbol, prof[208].full_name, prof[208].taxonomy) == ("", "", "Mus musculus")


MARKUP_XML = """<PubmedArticleSet><PubmedArticle><MedlineCitation><PMID>21</PMID>
<DateRevised><Year>2024</Year><Month>5</Month><Day>2</Day></DateRevised>
<Article><ArticleTitle>On <i>ABC1</i></ArticleTitle><Abstract>
<AbstractText Label="AIM" NlmCategory="OBJECTIVE">Loss of <i>ABC1</i> causes lung <b>cancer</b> in mice.</AbstractText>
<AbstractText>More.</AbstractText></Abstract></Article></MedlineCitation></PubmedArticle></PubmedArticleSet>
"""


def test_markup_stays_in_the_abstract(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # a made-up record with inline markup, in a compressed update file
    with gzip.open(f"{out}/upd0009.xml.gz", "wt") as fh:
        fh.write(MARKUP_XML)
    row = read_pubmed_xml(spark, out).first()
    assert row.batch == "upd0009"
    assert [(s.label, s.text) for s in row.abstract] == [
        ("AIM", "Loss of <i>ABC1</i> causes lung <b>cancer</b> in mice."), (None, "More.")]
