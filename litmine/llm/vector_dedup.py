"""Near-duplicate vectors by counting collisions on many one-dimensional projections.

Vectors meet only where several sorted projections agree at once: each projection is cut
into cells a few times as wide as the distance of a wanted pair, and a round compares
vectors that share the cells of all its projections. Further rounds use other projections,
as many as the recall needs. How many projections a round takes follows from the size of
the labels, so that work grows much more slowly than the number of pairs. Small labels
take none: all their vectors meet.

Vectors that meet are queries with a window around them on each of 32 more projections. A
pair collides where one lies in the other's window, and pairs with enough collisions are
verified by cosine. The needed count follows from the recall, too.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, comb, erf, exp, log, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litmine.llm.components import connected_components
from litmine.llm.tables import slices, stored

PROJECTIONS = 32
WINDOW = 2.0  # half its width, in standard deviations of a wanted pair's distance
CELL = 8.0  # width of a cell, in the same measure
RECALL = 0.999999  # of pairs exactly at the threshold, for the cells and for the count
BLOCK = 1024  # vectors
TILE = 64  # vectors of a block that are compared at once
ROW_COST = 1000  # pairs that can be compared in the time that one more row takes


def needed_collisions(recall: float = RECALL) -> int:
    """The largest count that at least ``recall`` of the wanted pairs reach."""
    hit = erf(WINDOW / 2**0.5)
    chance, count = 0.0, PROJECTIONS + 1
    while chance < recall:
        count -= 1
        chance += comb(PROJECTIONS, count) * hit**count * (1 - hit) ** (PROJECTIONS - count)
    return count


def shared_cell(width: float) -> float:
    """Chance that a pair shares a cell so many standard deviations of its distance wide."""
    return erf(width / 2**0.5) - (2 / pi) ** 0.5 / width * (1 - exp(-(width**2) / 2))


def rounds_needed(size: int, recall: float = RECALL) -> int:
    """Rounds of ``size`` projections until the wanted pairs have met with chance ``recall``."""
    return ceil(log(1 - recall) / log(1 - shared_cell(CELL) ** size)) if size else 1


def least_work(vectors: int, pairs: float, reach: float) -> tuple[int, int]:
    """Projections of a round, and rounds, that compare ``pairs`` unrelated pairs soonest."""
    stranger = shared_cell(CELL * reach / 2**0.5)
    work = lambda size: rounds_needed(size) * (ROW_COST * vectors + pairs * stranger**size)
    size = min(range(33), key=work)
    return size, rounds_needed(size)


def directions(width: int, number: int = PROJECTIONS, seed: int = 17) -> np.ndarray:
    """Random unit directions (columns), the same for every task."""
    ways = np.random.default_rng(seed).normal(size=(width, number))
    return ways / np.linalg.norm(ways, axis=0)


def cells(units: np.ndarray, size: int, rounds: int, reach: float) -> np.ndarray:
    """The cell of each vector (rows) in each round (columns), as one number.

    Sums are taken over whole numbers, so that every task finds the same cells.
    """
    if not size:
        return np.zeros((len(units), 1), np.int64)
    width = units.shape[1]
    whole = np.rint(units * 2**20) @ np.rint(directions(width, size * rounds, 23) * 2**20) / 2**40
    rng = np.random.default_rng(29)
    at = np.floor(whole * (width**0.5 / (CELL * reach)) + rng.random(size * rounds)).astype(np.int64)
    return (at.reshape(-1, rounds, size) * rng.integers(-2**62, 2**62, size)).sum(axis=2)


def _unit(vector: list | None) -> np.ndarray | None:
    """A vector of length one; None if it is missing, zero or not finite throughout."""
    if not vector or None in vector:
        return None
    found = np.array(vector, float)
    top = np.abs(found).max()
    if not np.isfinite(top) or top == 0:
        return None
    found /= top
    return found / np.linalg.norm(found)


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 4096):
        found = [_unit(v) for v in batch.column(2).to_pylist()]
        keep = pa.array([f is not None for f in found], pa.bool_())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).filter(keep), batch.column(1).filter(keep),
             pa.array([f.tobytes() for f in found if f is not None], pa.binary())], ["vec_id", "label", "unit"])


PLACED = "label string, width int, round int, cell long, first double, vec_id long, copies long, unit binary"


def _placed(size: int, rounds: int, reach: float):
    """A row for each vector and round, with the vector's cell."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 256):
            widths = np.array([len(u) // 8 for u in batch.column(3).to_pylist()], int)
            for width in np.unique(widths).tolist():
                part = batch.filter(pa.array(widths == width))
                units = np.frombuffer(b"".join(part.column(3).to_pylist())).reshape(-1, width)
                first = pa.array(units @ directions(width)[:, 0])
                for n, cell in enumerate(cells(units, size, rounds, reach).T):
                    same = lambda value: pa.array(np.full(len(units), value), pa.int32())
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0), same(width), same(n), pa.array(cell), first, *part.columns[1:]],
                        ["label", "width", "round", "cell", "first", "vec_id", "copies", "unit"])
    return run


BLOCKS = ("label string, width int, round int, block long, ids array<long>, copies array<long>, "
          "cells array<long>, units binary, ends array<struct<cell: long, low: double, high: double>>")


def _packed(most: int):
    """Put neighbouring vectors of one label, width and round into blocks.

    ``ends`` tells what a block holds of its first and last cell, which may go on in others.
    """
    def block(rows: list[tuple]) -> pa.RecordBatch:
        labels, widths, rounds, at, firsts, ids, copies, units = zip(*rows)
        ends = []
        for cell in sorted({at[0], at[-1]}):
            held = [f for f, c in zip(firsts, at) if c == cell]
            ends.append({"cell": cell, "low": min(held), "high": max(held)})
        longs = pa.list_(pa.int64())
        return pa.RecordBatch.from_arrays(
            [pa.array([labels[0]], pa.string()), pa.array([widths[0]], pa.int32()), pa.array([rounds[0]], pa.int32()),
             pa.array([ids[0]], pa.int64()), *(pa.array([x], longs) for x in (ids, copies, at)),
             pa.array([b"".join(units)], pa.binary()),
             pa.array([ends], pa.list_(pa.struct([("cell", pa.int64()), ("low", pa.float64()), ("high", pa.float64())])))],
            ["label", "width", "round", "block", "ids", "copies", "cells", "units", "ends"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if rows and (len(rows) == most or rows[-1][:3] != row[:3]):
                    yield block(rows)
                    rows = []
                rows.append(row)
        if rows:
            yield block(rows)

    return run


def _groups(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The first member of each one's group, where a[i] and b[i] belong together."""
    group = np.arange(n)
    while (group[a] != group[b]).any():
        least = np.minimum(group[a], group[b])
        for ends in (a, b):
            np.minimum.at(group, group[ends], least)
        group = group[group]
    return group


def _compared(least: float, size: int, rounds: int):
    """Links in a block, or between two: their number for each vector, and the first of its group."""
    reach = (2 - 2 * least) ** 0.5
    needed = needed_collisions()

    def near_pairs(units: np.ndarray, at: np.ndarray, turn: int, split: int) -> Iterator[tuple]:
        """Pairs in one cell; if ``split`` isn't 0, only those with one vector on each side of it."""
        values = (units @ directions(units.shape[1])).T.astype(np.float32)
        half = WINDOW * reach / units.shape[1] ** 0.5
        ends = np.append(np.flatnonzero(at[1:] != at[:-1]) + 1, len(at))  # of runs of one cell
        for i in range(0, split or len(at), TILE):
            j = min(i + TILE, split or len(at))
            lo, hi = max(i, split), ends[np.searchsorted(ends, j - 1, side="right")]
            hits = np.zeros((j - i, hi - lo), np.uint8)
            for p in values:
                hits += np.abs(p[i:j, None] - p[lo:hi]) <= half
            meet = (hits >= needed) & (at[i:j, None] == at[lo:hi]) & (np.arange(i, j)[:, None] < np.arange(lo, hi))
            a, b = np.nonzero(meet)
            a, b = a + i, b + lo
            near = np.einsum("ij,ij->i", units[a], units[b]) >= least
            a, b = a[near], b[near]
            if turn and len(a):  # a pair counts in the first round in which it meets
                own, of = np.unique(np.concatenate([a, b]), return_inverse=True)
                before = cells(units[own], size, rounds, reach)[:, :turn]
                new = ~(before[of[:len(a)]] == before[of[len(a):]]).any(axis=1)
                a, b = a[new], b[new]
            yield a, b

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            width, turn, cell, *sides = (c[0].as_py() for c in batch.columns)
            parts = []
            for ids, copies, at, units in (sides[:4], sides[4:]):
                if ids is not None:
                    part = [np.array(ids), np.array(copies), np.array(at), np.frombuffer(units).reshape(-1, width)]
                    parts.append(part if cell is None else [x[part[2] == cell] for x in part])
            ids, copies, at, units = (np.concatenate(x) for x in zip(*parts))
            found = list(near_pairs(units, at, turn, len(parts[0][0]) if len(parts) > 1 else 0))
            a, b = (np.concatenate(x) for x in zip(*found))
            counts = np.zeros(len(ids), np.int64)
            np.add.at(counts, a, copies[b])
            np.add.at(counts, b, copies[a])
            linked = counts > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[linked]), pa.array(counts[linked]), pa.array(ids[_groups(len(ids), a, b)][linked])],
                ["vec_id", "n", "first"])

    return run


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """Link vectors of the same label with a cosine of at least ``least``.

    Takes vec_id (unique, not null), embedding (array of numbers) and label; other
    columns are ignored. Returns per row: vec_id, n_links (other vectors linked
    directly), component_id (smallest vec_id reachable, its own if there is none) and
    kept (vec_id is that smallest). Rows whose label is null, or whose vector is null,
    zero or holds a null or non-finite number, have no links. Vectors of different
    lengths aren't compared. Equal vectors are compared once, whatever their number.
    """
    units = stored(vectors.where("label is not null")
                   .select(F.col("vec_id").cast("long"), F.col("label").cast("string"), "embedding")
                   .mapInArrow(_units, "vec_id long, label string, unit binary"), "vector_dedup/units")
    distinct = stored(units.groupBy("label", "unit").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"))
                      .select("label", "vec_id", "copies", "unit"), "vector_dedup/distinct")
    sizes = distinct.groupBy("label").agg(F.count(F.lit(1)).cast("double").alias("n"))
    n, squares = sizes.agg(F.coalesce(F.sum("n"), F.lit(0.0)), F.coalesce(F.sum(F.col("n") ** 2), F.lit(0.0))).first()
    reach = (2 - 2 * least) ** 0.5
    size, rounds = least_work(n, squares / 2, reach)

    order = ["label", "width", "round", "cell", "first", "vec_id"]
    blocks = stored(distinct.mapInArrow(_placed(size, rounds, reach), PLACED).repartitionByRange(*order)
                    .sortWithinPartitions(*order).mapInArrow(_packed(BLOCK), BLOCKS), "vector_dedup/blocks")

    ends = blocks.select("label", "width", "round", "block", F.inline("ends"))
    others = ends.select("label", "width", "round", "cell", F.col("block").alias("other"),
                         F.col("low").alias("_low"), F.col("high").alias("_high"))
    meet = (ends.join(others, ["label", "width", "round", "cell"])
            .where((F.struct("low", "block") < F.struct("_low", "other")) & (F.col("_low") - F.col("high") <= reach + 1e-6))
            .select("round", "cell", "block", "other"))
    held = ["ids", "copies", "cells", "units"]
    theirs = blocks.select("round", F.col("block").alias("other"), *(F.col(c).alias(f"other_{c}") for c in held))
    columns = ["width", "round", "cell", *held, *(f"other_{c}" for c in held)]
    pairs = (meet.join(blocks.select("round", "block", "width", *held), ["round", "block"])
             .join(theirs, ["round", "other"]).select(*columns))
    alone = blocks.select("width", "round", *held)
    found = stored(pairs.unionByName(alone, allowMissingColumns=True)
                   .mapInArrow(_compared(least, size, rounds), "vec_id long, n long, first long"), "vector_dedup/links")

    links = found.groupBy("vec_id").agg(F.sum("n").alias("_links"))
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("first").alias("b")),
                                  "vector_dedup/groups").select(F.col("id").alias("vec_id"), F.col("component").alias("_component"))
    equal = distinct.where("copies > 1").select("label", "unit", F.col("vec_id").alias("_same"), "copies")
    copies = units.join(equal, ["label", "unit"]).select("vec_id", "_same", "copies")
    every = (vectors.select(F.col("vec_id").cast("long")).join(copies, "vec_id", "left")
             .select(F.col("vec_id").alias("_id"), F.coalesce("_same", "vec_id").alias("vec_id"),
                     F.coalesce(F.col("copies") - 1, F.lit(0)).alias("_copies")))
    component = F.coalesce("_component", "vec_id")
    return (every.join(links, "vec_id", "left").join(groups, "vec_id", "left")
            .select(F.col("_id").alias("vec_id"), (F.coalesce("_links", F.lit(0)) + F.col("_copies")).alias("n_links"),
                    component.alias("component_id"), (component == F.col("_id")).alias("kept")))
