"""Reading, writing and filtering steps shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litmine.session import run_folder

# An id list travels to every executor only when it has at most this many rows
# (8 MB of ids); a longer one takes a shuffle join.
BROADCAST_MAX_IDS = 1_000_000
# Rows handled at a time inside a Python task, so that a run of very long texts
# never stands in memory several times over.
SLICE_ROWS = 256


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to a new folder below the shared checkpoint folder and reread it.

    This cuts the lineage: later steps neither repeat the work nor lose it with
    an executor. Whole texts take less room with ``zstd``.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded(ids: DataFrame) -> DataFrame:
    """Mark a list of ids for broadcast if its counted size is within the bound."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_MAX_IDS else ids


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def text_slices(batches: Iterator[pa.RecordBatch], column: int, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Slices with about ``size`` bytes of text in ``column``; a longer text has one to itself."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, end - start)
            start = end


def whole_groups(batches: Iterator[pa.RecordBatch], key: list[str],
                 rows: int = 8192) -> Iterator[pa.Table]:
    """Cut batches that are sorted by ``key`` into tables that hold whole groups."""
    held: list[pa.RecordBatch] = []
    n = 0
    for batch in batches:
        if batch.num_rows == 0:
            continue
        held.append(batch)
        n += batch.num_rows
        if n < rows:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        last = [table[k][n - 1].as_py() for k in key]
        cut = n - 1
        while cut > 0 and [table[k][cut - 1].as_py() for k in key] == last:
            cut -= 1
        if cut:
            yield table.slice(0, cut)
        held, n = table.slice(cut).to_batches(), n - cut
    if held:
        yield pa.Table.from_batches(held).combine_chunks()
