"""Genes with similar diseases."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# executors need not have this package installed: ship these functions by value
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NEIGHBOURS = 10
NEAREST = NEIGHBOURS + 1  # a gene is among the nearest of its own diseases too
BLOCK_GENES = 1 << 16
BLOCK_ROWS = 1 << 20
TASK_GENES = 1 << 10, 1 << 14  # least and most genes for which a task searches
COMMON = 0.01  # share of a block's sets from which a disease gets a column
FIRST_LOOK = 64  # sets of a rare disease that show how near the nearest are at least
SKIPPED = 0.2  # share of the needed weight that the first count may leave out
STEP = 1e-6  # similarities are rounded to it
SCALE = 2.0 ** 36  # weights become whole numbers, whose sums don't depend on their order
PACKED = ("block long, names array<string>, sizes array<int>, diseases array<string>, weights array<double>, "
          "codes array<int>")
FOUND = "name string, other string, similarity double, n_shared long"


def _pack(rows: pd.DataFrame) -> pd.DataFrame:
    """A block of sets as one row: sets by name, and the diseases of each from rare to common."""
    codes, diseases = pd.factorize(rows["disease_id"].to_numpy(object))
    sets, names = pd.factorize(rows["name"].to_numpy(object), sort=True)
    weights = np.zeros(len(diseases))
    weights[codes] = rows["weight"]
    order = np.lexsort((codes, -weights[codes], sets))
    return pd.DataFrame({"block": rows["block"].to_numpy()[:1], "names": [names], "diseases": [diseases],
                         "sizes": [np.bincount(sets).astype(np.int32)], "weights": [weights],
                         "codes": [codes[order].astype(np.int32)]})


class _Block:
    """Sets of diseases, and for each disease the sets that hold it."""

    def __init__(self, row):
        self.names, self.diseases, self.weights, self.codes = row.names, row.diseases, row.weights, row.codes
        self.sizes = row.sizes.astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.totals = np.add.reduceat(self.weights[self.codes], self.starts)
        self.least, self.most = self.totals.min(), self.totals.max()
        by_disease = np.repeat(np.arange(len(self.names)), self.sizes)[np.argsort(self.codes, kind="stable")]
        n_holders = np.bincount(self.codes, minlength=len(self.diseases))
        self.holders = np.split(by_disease, np.cumsum(n_holders)[:-1])
        # short whole numbers add up fastest; weights are rounded up, and no set's sum overflows
        longest = int(self.sizes.max())
        self.kind = np.uint16 if longest < 1 << 15 else np.uint32
        self.unit = self.most / (np.iinfo(self.kind).max - longest) or 1.0
        self.units = np.ceil(self.weights / self.unit).astype(self.kind)
        self.columns = {}
        for code in np.flatnonzero(n_holders > COMMON * len(self.names)).tolist():
            self.columns[code] = np.zeros(len(self.names), self.kind)
            self.columns[code][self.holders[code]] = self.units[code]

    def sums(self, sets: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Per set, the sum of its diseases' values."""
        sizes = self.sizes[sets]
        starts = np.cumsum(sizes) - sizes
        places = np.arange(sizes.sum()) + np.repeat(self.starts[sets] - starts, sizes)
        return np.add.reduceat(values[self.codes[places]], starts)

    def sharing(self, codes: np.ndarray, need: float) -> tuple[np.ndarray, np.ndarray]:
        """Every set that shares ``need`` of the weight of some diseases, and at most how much it shares."""
        shared = np.zeros(len(self.names), self.kind)
        for code in codes.tolist():
            if code in self.columns:
                shared += self.columns[code]
            else:
                shared[self.holders[code]] += self.units[code]
        sets = np.flatnonzero(shared >= self.kind(max(need / self.unit, 1)))
        return sets, shared[sets] * self.unit


class _Search:
    """The sets nearest to one set, over the blocks seen so far."""

    def __init__(self, codes: np.ndarray, weights: np.ndarray):
        self.codes, self.weights, self.total = codes, weights, weights.sum()
        self.nearest: list[tuple[float, str, int]] = []
        self.bound = 0.0  # less similar sets are not among the nearest

    def look(self, block: _Block, places: np.ndarray) -> None:
        """Take in the nearest sets of a block; ``places`` gives the block's codes for this set's, or -1."""
        if self.total == 0 or min(self.total, block.most) < self.bound * max(self.total, block.least):
            return
        codes = places[self.codes]
        weights, codes = self.weights[codes >= 0], codes[codes >= 0]
        if not len(codes):
            return
        values = np.zeros(len(block.diseases))
        values[codes] = weights

        def similar(sets: np.ndarray) -> np.ndarray:
            both = block.sums(sets, values)
            return np.round(both / (self.total + block.totals[sets] - both), 6)

        if not self.bound:
            some = np.unique(np.concatenate([block.holders[code][:FIRST_LOOK] for code in codes[:4]]))
            if len(some) >= NEAREST:
                self.bound = max(0.0, np.partition(similar(some), -NEAREST)[-NEAREST] - STEP)
        # common diseases come last: those that can't make up the needed weight are not counted at first
        share = self.bound / (1 + self.bound)
        rest = weights.sum() - np.cumsum(weights)
        last = min(np.count_nonzero(rest > SKIPPED * share * (self.total + block.least)), len(rest) - 1)
        sets, most = block.sharing(codes[:last + 1], share * (self.total + block.least) - rest[last])
        sets = sets[most + rest[last] >= share * (self.total + block.totals[sets])]
        if not len(sets):
            return
        found = similar(sets)
        order = np.flatnonzero(found >= max(self.bound, STEP / 2))
        if len(order) > NEAREST:
            order = order[found[order] >= np.partition(found[order], -NEAREST)[-NEAREST]]
        order = order[np.argsort(-found[order], kind="stable")][:NEAREST]  # equals stay in order of name
        if not len(order):
            return
        n_shared = block.sums(sets[order], np.bincount(codes, minlength=len(values)))
        self.nearest = sorted(chain(self.nearest, zip((-found[order]).tolist(), block.names[sets[order]],
                                                      n_shared.tolist())))[:NEAREST]
        if len(self.nearest) == NEAREST:
            self.bound = max(self.bound, -self.nearest[-1][0] - STEP)


def _search(parts: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Nearest sets of a part of a block; each task gets that block first, then the others."""
    rows = chain.from_iterable(batch.itertuples(index=False) for batch in batches)
    for task, blocks in groupby(rows, lambda row: row.task):
        searches, diseases = {}, []
        for row in blocks:
            block = _Block(row)
            if row.block == task // parts:
                diseases = block.diseases
                searches = {block.names[i]: _Search(held, block.weights[held]) for i, held in enumerate(
                    np.split(block.codes, block.starts[1:])) if i % parts == task % parts}
            places = pd.Index(block.diseases).get_indexer(diseases)
            for search in searches.values():
                search.look(block, places)
        found = [(name, other, -less, n) for name, search in searches.items() for less, other, n in search.nearest]
        yield pd.DataFrame(found, columns=["name", "other", "similarity", "n_shared"])


def _nearest_sets(held: DataFrame, n_sets: int, n_rows: int) -> DataFrame:
    """The nearest sets of each set, itself included, from (name, total, diseases with weights).

    Sets of like weight share a block. Blocks are sent to every task, packed, and a task
    passes over what can't be as near as the sets it has found: first whole blocks, then
    sets without enough of the rarer diseases. What it passes over changes no result.
    """
    blocks = max(1, -(-n_sets // BLOCK_GENES), -(-n_rows // BLOCK_ROWS))
    spread = held.withColumn("_w", F.col("total") + F.pmod(F.xxhash64("name"), F.lit(1 << 20)))
    cuts = spread.approxQuantile("_w", [i / blocks for i in range(1, blocks)], 0.1 / blocks) if blocks > 1 else []
    heavier = F.filter(F.array(*map(F.lit, cuts)).cast("array<double>"), lambda cut: cut >= F.col("_w"))
    packed = (spread.select(F.size(heavier).cast("long").alias("block"), "name", F.inline("diseases"))
              .groupBy("block").applyInPandas(_pack, PACKED))

    least, most = TASK_GENES
    a_task = min(max(n_sets // (4 * held.sparkSession.sparkContext.defaultParallelism), least), most)
    parts = max(1, -(-n_sets // (blocks * a_task)))
    tasks = blocks * parts
    sent = (packed.withColumn("task", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))))
            .withColumn("_away", F.abs(F.col("block") - F.floor(F.col("task") / parts)))
            .repartitionById(tasks, F.col("task")).sortWithinPartitions("task", "_away", "block"))
    return sent.mapInPandas(lambda batches: _search(parts, batches), FOUND)


def similar_genes(catalogue: DataFrame) -> DataFrame:
    """The ten genes whose diseases are most like each gene's; general diseases count little.

    Takes distinct (gene_key, disease_id). A disease of n among N genes weighs ln(N/n);
    similarity is the weight of the common diseases over that of all diseases of both.
    Genes with the same diseases are compared as one set, named after the first of them.
    """
    rows = catalogue.select("gene_key", "disease_id")
    n_genes = rows.select("gene_key").distinct().count()
    weights = rows.groupBy("disease_id").agg(
        F.round(F.log(F.lit(n_genes) / F.count(F.lit(1))) * SCALE).alias("weight"))
    own = rows.groupBy("gene_key").agg(F.array_sort(F.collect_set("disease_id")).alias("_own"))
    sets = own.groupBy("_own").agg(F.min("gene_key").alias("name"))
    genes = own.join(sets, "_own").select("gene_key", "name")
    held = (sets.select("name", F.explode("_own").alias("disease_id")).join(weights, "disease_id")
            .groupBy("name").agg(F.sum("weight").alias("total"),
                                 F.collect_list(F.struct("disease_id", "weight")).alias("diseases")))
    size = held.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("diseases")), F.lit(0))).first()
    found = _nearest_sets(held, *size)

    order = F.desc("similarity"), F.col("other_key")
    ranked = lambda df, key, *by: df.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy(*by)))
    members = ranked(genes, "name", "gene_key").where(F.col("rank") <= NEAREST).select(
        F.col("name").alias("other"), F.col("gene_key").alias("other_key"))
    near = ranked(found.join(members, "other"), "name", *order).where(F.col("rank") <= NEAREST).drop("rank")
    others = genes.join(near, "name").where(F.col("gene_key") != F.col("other_key"))
    return ranked(others, "gene_key", *order).where(F.col("rank") <= NEIGHBOURS).select(
        "gene_key", "rank", "other_key", "similarity", "n_shared")
