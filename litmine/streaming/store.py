"""Stored tables that are kept current by merging.

Every merge adds a numbered version to the table's folder. Odd versions hold what their
merge brought; every second one is folded with the version before it, every fourth with
the last three, and so on, as digits carry in a binary counter. So a small merge mostly
writes its own size, a row is rewritten as often as the number of merges doubles, and a
reader resolves no more versions than that number has binary digits.

Nothing depends on which rows came before: merging rows again, in another order or
grouping, or after a write that broke off, leads to the same table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_made: set[str] = set()  # versions written by this process, and not deleted yet


def covering(last: int, after: int = 0) -> list[int]:
    """The versions that together hold the merges ``after + 1`` to ``last``."""
    found = []
    while last > after:
        found.append(last)
        last -= last & -last
    return found


class CurrentTable:
    """One stored table with a single writer.

    ``current`` takes all rows seen for some keys and returns those that count now. It may
    be applied to parts first: what it drops from a part must not count in the whole.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str,
                 current: Callable[[DataFrame], DataFrame]):
        self.spark, self.folder, self.schema, self.current = spark, folder, schema, current

    def _path(self, name: str = ""):
        return self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")

    def _files(self):
        return self._path().getFileSystem(self.spark._jsc.hadoopConfiguration())

    def versions(self) -> list[str]:
        """Names of the versions that were written to their end, oldest first."""
        files = self._files()
        if not files.exists(self._path()):
            return []
        names = [f.getPath().getName() for f in files.listStatus(self._path())]
        return sorted(n for n in names if files.exists(self._path(f"{n}/_SUCCESS")))

    def _numbered(self) -> dict[int, str]:
        return {int(name.split("-")[0]): name for name in self.versions()}

    def _rows(self, names: list[str]) -> DataFrame:
        if not names:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.folder}/{name}" for name in names])

    def read(self) -> DataFrame:
        """The current rows; none before the first merge."""
        names = self._numbered()
        live = covering(max(names, default=0))
        rows = self._rows([names[n] for n in live])
        return self.current(rows) if len(live) > 1 else rows

    def merge(self, rows: DataFrame) -> None:
        """Fold ``rows`` into the table.

        Versions that neither the table nor its state before this merge needs are deleted
        if this process wrote them. What other runs left behind stays; a retention rule of
        the store may remove all versions that ``covering`` doesn't name.
        """
        names = self._numbered()
        last = max(names, default=0)
        number = last + 1
        folded = self._rows([names[n] for n in covering(last, number - (number & -number))])
        name = f"{number:08d}-{uuid.uuid4().hex}"
        self.current(folded.unionByName(rows.select(*folded.columns))).write.parquet(f"{self.folder}/{name}")
        _made.add(f"{self.folder}/{name}")
        needed = {*covering(number), *covering(last)}
        for n, old in names.items():
            if n not in needed and f"{self.folder}/{old}" in _made:
                self._files().delete(self._path(old), True)
                _made.remove(f"{self.folder}/{old}")
