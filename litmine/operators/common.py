"""Small building blocks shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Reference lists (stop terms, lexicons) are broadcast only after their size is
# checked against this bound; bigger ones take a shuffle join.
BROADCAST_MAX_BYTES = 64 << 20
ROW_BYTES = 32  # what a row takes besides its text


def newest(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    Rows tied on the order column must be identical. ``max_by`` combines
    map-side, so a key holding a third of all rows still shuffles one row per
    map task.
    """
    rest = [c for c in df.columns if c not in keys]
    return (df.groupBy(*keys)
            .agg(F.max_by(F.struct(*rest), F.col(order_col)).alias("_v"))
            .select(*keys, "_v.*"))


def lookup(small: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES,
           rows_of: DataFrame | None = None) -> DataFrame:
    """Broadcast a reference list whose size is proven small.

    The size is a cheap job on a small table, taken once per source table: pass
    ``rows_of`` when ``small`` is a projection of it. Past the bound the list stays an
    ordinary join side and Spark picks a shuffle join.
    """
    source = rows_of if rows_of is not None else small
    size = getattr(source, "_litmine_bytes", None)
    if size is None:
        row = F.octet_length(F.to_json(F.struct(*source.columns))) + ROW_BYTES
        size = source.agg(F.coalesce(F.sum(row), F.lit(0))).first()[0]
        source._litmine_bytes = size
    return F.broadcast(small) if size <= max_bytes else small


def positions(df: DataFrame, group: str, rank_col: str, tie_col: str,
              out: str, width: int = 4096) -> DataFrame:
    """1-based position of each row in its group ordered by (rank, tie).

    Skew-safe: rows are cut into buckets of ``width`` rank values, bucket
    sizes are counted map-side, a running sum over the (few) buckets of a
    group gives each bucket its offset, and rows are numbered inside a
    bucket. No task ever holds more than one bucket of a group.
    """
    keyed = df.withColumn("_bucket", F.floor(F.col(rank_col) / width))
    counts = keyed.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = (Window.partitionBy(group).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .drop("_n"))
    inner = Window.partitionBy(group, "_bucket").orderBy(rank_col, tie_col)
    return (keyed.join(offsets, [group, "_bucket"])
            .withColumn(out, (F.row_number().over(inner) + F.col("_offset")).cast("int"))
            .drop("_bucket", "_offset"))


def decimal_id(col: Column) -> Column:
    """Decimal text of an integer id, as users type it."""
    return col.cast("string")


def empty_strings() -> Column:
    return F.array().cast("array<string>")
