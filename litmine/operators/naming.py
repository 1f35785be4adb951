"""Where texts name genes: papers outside the link results, and sentences as evidence.

A text names a gene if it holds the gene's symbol in the same case with no letter, number
or '_' directly before or after it. So a symbol's first word is always a whole word of
the text, and texts meet symbols in an equi-join on that word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litmine.functions.text import TOKEN_PATTERN, tokens
from litmine.operators import corpus, entities
from litmine.operators.candidates import drop_stop_terms
from litmine.operators.records import current_fetch_rows, gene_profiles

WHITE = r"\p{IsWhite_Space}"
SENTENCE_END = rf"(?<=[.!?])(?={WHITE})"
WORD_CHARACTER = r"[\p{L}\p{N}_]"


def gene_symbols(gene_records: DataFrame) -> DataFrame:
    """(gene_id, symbol) of every gene whose symbol holds a letter, number or '_'."""
    return (gene_profiles(gene_records).select("gene_id", "symbol")
            .where(F.col("symbol").rlike(WORD_CHARACTER)))


def _holds(text: Column, symbol: Column) -> Column:
    quoted = F.concat(F.lit(rf"(?<!{WORD_CHARACTER})\Q"), F.replace(symbol, F.lit(r"\E"), F.lit(r"\E\\E\Q")),
                      F.lit(rf"\E(?!{WORD_CHARACTER})"))
    return F.regexp_like(text, quoted)


def named_symbols(texts: DataFrame, symbols: DataFrame) -> DataFrame:
    """Distinct (unit, symbol) of the ``texts`` (unit, text) that name a symbol."""
    known = symbols.select("symbol", F.regexp_extract("symbol", TOKEN_PATTERN, 0).alias("_head")).distinct()
    words = texts.select("unit", F.explode(F.array_distinct(tokens(F.col("text")))).alias("_head"))
    named = words.join(known.where("symbol = _head"), "_head").select("unit", "symbol")
    longer = known.where("symbol != _head")
    if longer.isEmpty():
        return named
    # only where the first word stands is the text searched for the rest
    maybe = words.join(longer, "_head").select("unit", "symbol").join(texts, "unit")
    return named.unionByName(maybe.where(_holds(F.col("text"), F.col("symbol"))).select("unit", "symbol"))


def gene_naming_papers(papers: DataFrame, gene_records: DataFrame, gene_links: DataFrame) -> DataFrame:
    """Papers (paper_id, title, abstract) that name a gene, and whether its link results hold them."""
    symbols = gene_symbols(gene_records)
    fields = F.array(*[F.struct(F.struct("paper_id", F.lit(name == "title").alias("in_title")).alias("unit"),
                                F.col(name).alias("text")) for name in ("title", "abstract")])
    named = (named_symbols(papers.select(F.inline(fields)), symbols)
             .groupBy("unit.paper_id", "symbol").agg(F.max("unit.in_title").alias("in_title")))
    links = current_fetch_rows(gene_links).select("gene_id", "paper_id", F.lit(True).alias("linked")).distinct()
    return (named.join(symbols, "symbol").join(links, ["gene_id", "paper_id"], "left")
            .select("gene_id", "paper_id", "in_title", F.coalesce("linked", F.lit(False)).alias("linked")))


def sentences(papers: DataFrame) -> DataFrame:
    """(unit, text): the title as sentence 0, then the abstract's; a unit is (paper_id, sentence_pos)."""
    told = F.concat(F.array("title"), F.split("abstract", SENTENCE_END))
    trimmed = F.regexp_replace("text", rf"\A{WHITE}+|{WHITE}+\z", "")
    return (papers.select("paper_id", F.posexplode(told).alias("sentence_pos", "text"))
            .select(F.struct("paper_id", "sentence_pos").alias("unit"), trimmed.alias("text")))


def gene_disease_sentences(naming: DataFrame, gene_records: DataFrame, word_lexicon: DataFrame,
                           entity_lexicon: DataFrame, stop_terms: DataFrame) -> DataFrame:
    """The sentences in ``naming`` (unit, text, symbol) that also mention a disease.

    Diseases are found as in whole papers: each sentence goes through the text chain as if
    it were one. Returns gene_id, disease, paper_id, sentence_pos and sentence.
    """
    told = naming.select("unit", "text").distinct()
    docs = corpus.assemble_documents(
        told.select(F.col("unit").alias("paper_id"), F.lit("").alias("title"), F.col("text").alias("abstract")),
        word_lexicon)
    found = entities.filter_entities(entities.extract_entities(docs, entity_lexicon), ("DISEASE",))
    diseases = drop_stop_terms(found.select(F.col("paper_id").alias("unit"), F.col("mention").alias("disease")),
                               stop_terms, "disease").distinct()
    return (naming.join(diseases, "unit").join(gene_symbols(gene_records), "symbol")
            .select("gene_id", "disease", "unit.*", F.col("text").alias("sentence")))
