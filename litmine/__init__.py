"""litmine: literature mining of gene-disease associations on Apache Spark.

Every job is a lazy DataFrame transformation over whole tables: gene records,
gene-to-paper links, article records and a curated gene-disease table go in;
cleaned corpora, entity mentions, candidate disease lists, fuzzy confirmations,
match rates and word-cloud term tables come out. Catalyst plans the graph and
data crosses executors only at shuffles and size-checked broadcasts.
"""

__version__ = "0.1.0"
