"""Mix sources to target weights by balanced sampling with the cube method.

A source's target divided by its size says how often each document is wanted on
average, such as 1.3 times: once for sure and once more with a probability of 0.3.
The cube method moves these probabilities along directions that keep the expected
numbers of words and of documents, until each is 0 or 1. Blocks of a source do this
side by side; the two documents that a block may leave open meet in later rounds,
and the last ones of a source are settled as close to its target as they allow.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litmine.llm.tables import bounded, stored

WEIGHTS = (5, 2, 1)  # of the sources in order, repeating
SHARE = 1.5  # words of the mix for each word there is
MAX_REPEATS = 2
BLOCK = 10_000  # documents whose probabilities one task moves at a time

UNITS = ("number long, doc_id long, size long, source_size long, target double, whole int, "
         "part double, blocks long")


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words to take from each source, by weight, none above ``MAX_REPEATS`` times its size.

    What a capped source can't take goes to the others by weight. With sources in the
    order in which they fill up, the level at which all are served is the largest of
    the levels left after capping the sources before each one.
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("number") - 1) % len(WEIGHTS) + 1)
    cap = (MAX_REPEATS * F.col("source_size")).cast("double")
    ranked = per.withColumn("number", number).withColumn("weight", weight).withColumn("cap", cap)
    everyone = Window.partitionBy(F.lit(0))
    filled = everyone.orderBy(F.col("cap") / F.col("weight"), "number")
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    left = SHARE * F.sum("source_size").over(everyone) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    sharing = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = F.max("level").over(everyone)
    return (ranked.withColumn("level", left / sharing)
            .select("source", "source_size", "documents", F.col("number").cast("long").alias("number"),
                    F.least("cap", level * F.col("weight")).alias("target")))


def flight(sizes: np.ndarray, parts: np.ndarray, seed: list[int]) -> np.ndarray:
    """Move probabilities to 0 or 1, keeping their sum and their sum weighted by size.

    At most two entries stay in between. Three open ones at a time move along the
    one direction that changes neither sum, as far as the first that gets settled.
    """
    p, x, rnd = parts.tolist(), sizes.tolist(), np.random.default_rng(seed)
    coins = iter(rnd.random(len(p)).tolist())
    active: list[int] = []
    for i in range(len(p)):
        if 0 < p[i] < 1:
            active.append(i)
        if len(active) < 3:
            continue
        a, b, c = active
        way = (x[c] - x[b], x[a] - x[c], x[b] - x[a])
        if not any(way):
            way = (1, -1, 0)
        ahead = min(((1 - p[k]) / w if w > 0 else -p[k] / w) for k, w in zip(active, way) if w)
        back = min((p[k] / w if w > 0 else (p[k] - 1) / w) for k, w in zip(active, way) if w)
        step = ahead if next(coins) * (ahead + back) < back else -back
        for k, w in zip(active, way):
            p[k] += step * w
            if p[k] < 1e-9 or p[k] > 1 - 1e-9:
                p[k] = float(round(p[k]))
        active = [k for k in active if 0 < p[k] < 1]
    return np.array(p, float)


def landing(sizes: np.ndarray, parts: np.ndarray, moved: np.ndarray) -> np.ndarray:
    """Settle the few entries of ``moved`` that are still open, close to the expected words.

    The best outcome of the open ones is taken. If words are still missing or too many,
    up to eight documents that close the gap change sides.
    """
    out, at = moved.copy(), np.flatnonzero((moved > 0) & (moved < 1))
    wanted = float(moved[at] @ sizes[at])
    out[at] = min(product((0.0, 1.0), repeat=len(at)),
                  key=lambda c: (abs(float(np.dot(c, sizes[at])) - wanted), c))
    gap = wanted - float(out[at] @ sizes[at])
    for _ in range(8):
        change = np.where((parts > 0) & (parts < 1), (1 - 2 * out) * sizes, 0)
        best = int(np.abs(gap - change).argmin()) if len(out) else 0
        if not len(out) or abs(gap - change[best]) >= abs(gap):
            break
        gap -= change[best]
        out[best] = 1 - out[best]
    return out


def _settle(key: tuple, units: pd.DataFrame) -> pd.DataFrame:
    # the largest first, so that small documents are left for the end
    units = units.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable")
    number, block, blocks = (int(k) for k in key)
    sizes = units["size"].to_numpy(float)
    parts = units["part"].to_numpy(float)
    moved = flight(sizes, parts, [number, block, blocks])
    units["part"] = landing(sizes, parts, moved) if blocks == 1 else moved
    return units


def mix_copies(docs: DataFrame) -> DataFrame:
    """How often the mix takes each document.

    Takes doc_id, text and source; other columns are ignored. Returns per row: doc_id,
    size (words of the text; 0 for null), source_size, target (words wanted from its
    source), copies (0 to 2) and taken (words taken). A null source is one source, the
    last in order. Equal input gives equal output, however it is partitioned.
    """
    sized = stored(docs.select(F.col("doc_id").cast("long"), "source", word_count(F.col("text")).alias("size")),
                   "mixing/sizes")
    targets = source_targets(sized).withColumnRenamed("source", "_source")
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    units = (sized.join(targets, F.col("source").eqNullSafe(F.col("_source")))
             .withColumn("whole", F.floor(rate).cast("int")).withColumn("part", rate - F.col("whole"))
             .withColumn("blocks", F.ceil(F.col("documents") / BLOCK))
             .select(*[c.split()[0] for c in UNITS.split(", ")]))
    settled = None
    while True:
        block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
        moved = stored(units.withColumn("block", block).groupBy("number", "block", "blocks")
                       .applyInPandas(lambda k, u: _settle(k, u[[c.split()[0] for c in UNITS.split(", ")]]), UNITS),
                       "mixing/moved")
        is_open = (F.col("part") > 0) & (F.col("part") < 1)
        done = moved.where(~is_open)
        settled = done if settled is None else settled.union(done)
        units = moved.where(is_open).withColumn("blocks", F.ceil(2 * F.col("blocks") / BLOCK))
        if units.isEmpty():
            break
    copies = (F.col("whole") + F.col("part")).cast("int")
    return settled.select("doc_id", "size", "source_size", "target", copies.alias("copies"),
                          (F.col("size") * copies).alias("taken"))


def mixed(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as it is taken (doc_id unique)."""
    taken = stored(mix_copies(docs).where("copies > 0").select("doc_id", F.col("copies").alias("_copies")),
                   "mixing/taken")
    return (docs.join(bounded(taken), "doc_id").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
            .select(*docs.columns))
