"""Connected components of a link table, without gathering it anywhere.

Alternates two steps until nothing changes: every node hands its larger
neighbours to its smallest one, then every node hands its smaller neighbours to
the smallest. Long chains halve with each round, and a round moves one row per
link. The smallest neighbours are written before links are joined with them, so that
Spark can split the links of a node that has very many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litmine.llm.tables import stored


def _mark(edges: DataFrame) -> tuple:
    """Size and order-free checksum of a link table."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def to_smallest(links: DataFrame, job: str) -> DataFrame:
    """Point every listed neighbour ``b`` of ``a``, and ``a`` itself, to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("m", "a").alias("m"))
    return links.join(stored(least, job), "a")


def connected_components(edges: DataFrame, job: str = "components") -> DataFrame:
    """Smallest node reachable from each node of ``edges`` (columns a, b; any order).

    Returns (id, component) for every node with a link to another one. Repeated
    links, links in both directions and self-links are allowed; rows with a null
    end are ignored.
    """
    links = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), job)
    before = _mark(links)
    while before[0]:
        both = links.union(links.select("b", "a"))
        # larger neighbours of each node go to the node's smallest neighbour
        large = stored(to_smallest(both, job).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                       .where("a != b").distinct(), job)
        # what is left of each node's smaller neighbours goes to the smallest
        small = to_smallest(large, job)
        links = stored(small.select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b"))))
            .alias("x")).select("x.*").where("a != b").distinct(), job)
        after = _mark(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("b").alias("id")).distinct().withColumn("component", F.col("id"))
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
