"""Rank associations that curators lack by how likely they would accept them.

A logistic regression learns from the associations that curators hold. Genes are dealt to
folds by their id, and a fold is ranked by a model that never saw its genes' curated rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5
FEATURES = ["papers", "share_of_gene", "lift", "gene_papers", "disease_papers", "held", "held_given"]


def association_features(catalogue: DataFrame) -> DataFrame:
    """What the literature says of each association, and how many genes of each fold hold its disease.

    Takes gene_key, disease_id, evidence and n_papers. Adds ``fold``, ``taught`` (the gene
    has curated rows), the literature features and, per fold, ``genes`` (those with curated
    rows), ``holders`` (those that hold the disease) and ``seen`` (those whose literature
    mentions it and that have curated rows).
    """
    rows = catalogue.withColumn("fold", F.pmod(F.col("gene_key").try_cast("long"), F.lit(FOLDS)).cast("int"))
    curated = F.col("evidence") != "literature"
    genes = rows.groupBy("gene_key", "fold").agg(F.max(curated).alias("taught"),
                                                 F.sum("n_papers").alias("_gene"))
    known = rows.join(genes.where("taught").select("gene_key"), "gene_key", "left_semi")
    per_fold = lambda what: F.array(*[F.count_if((F.col("fold") == i) & what) for i in range(FOLDS)])
    diseases = rows.groupBy("disease_id").agg(F.sum("n_papers").alias("_disease"))
    held = known.groupBy("disease_id").agg(per_fold(curated).alias("holders"),
                                           per_fold(F.col("n_papers") > 0).alias("seen"),
                                           per_fold(F.col("evidence") == "both").alias("confirmed"))
    sizes = genes.where("taught").agg(per_fold(F.lit(True)).alias("genes"))
    total = rows.agg(F.sum("n_papers").alias("_all"))
    n = F.col("n_papers")
    none = F.array_repeat(F.lit(0).cast("long"), FOLDS)
    return (rows.where("evidence != 'curated'").join(genes.drop("fold"), "gene_key").join(diseases, "disease_id")
            .join(held, "disease_id", "left").crossJoin(F.broadcast(sizes)).crossJoin(F.broadcast(total))
            .select("gene_key", "disease_id", "n_papers", "fold", "taught", "genes",
                    *[F.coalesce(c, none).alias(c) for c in ("holders", "seen", "confirmed")],
                    (F.col("evidence") == "both").alias("curated"),
                    F.log1p(n).alias("papers"), (n / F.col("_gene")).alias("share_of_gene"),
                    F.log(n * F.col("_all") / (F.col("_gene") * F.col("_disease"))).alias("lift"),
                    F.log1p("_gene").alias("gene_papers"), F.log1p("_disease").alias("disease_papers")))


def _without(counts: str, fold: int) -> Column:
    """Sum over the folds other than ``fold`` and the row's own."""
    return sum((F.when(F.col("fold") == i, 0).otherwise(F.col(counts)[i]) for i in range(FOLDS) if i != fold),
               F.lit(0))


def rank_associations(features: DataFrame) -> DataFrame:
    """(gene_key, disease_id, n_papers, curated, probability) of what ``association_features`` gives.

    The probability is how likely curators hold the association. Genes without curated
    rows are ranked too, but teach nothing. If a fold's teachers all agree, their share of
    held associations is the probability.
    """
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")

    def ranked(fold: int) -> DataFrame:
        # a teacher's own fold doesn't count either, so that it sees diseases as the ranked genes do
        genes, holders, seen, confirmed = (_without(c, fold) for c in ("genes", "holders", "seen", "confirmed"))
        rows = assemble.transform(features.withColumns({
            "held": F.log((holders + 0.5) / (genes + 1)),
            "held_given": F.log((confirmed + 0.5) / (seen - confirmed + 2))}))
        teachers = rows.where((F.col("fold") != fold) & F.col("taught")).withColumn(
            "label", F.col("curated").cast("double"))
        mine = rows.where(F.col("fold") == fold)
        share = teachers.agg(F.avg("label")).first()[0]
        if share is None or share in (0.0, 1.0):
            return mine.withColumn("probability", F.lit(share or 0.0))
        model = LogisticRegression(maxIter=30, regParam=1e-4, tol=1e-4).fit(teachers)
        return model.transform(mine).withColumn("probability", vector_to_array("probability")[1])

    columns = ["gene_key", "disease_id", "n_papers", "curated", "probability"]
    return reduce(DataFrame.unionByName, [ranked(fold).select(*columns) for fold in range(FOLDS)])
