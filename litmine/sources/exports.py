"""Per-gene disease-list files: one CSV per gene label and list kind.

Spark's own writer takes several processes and a rename by the driver for each file in a
mounted file system, which is most of the cost of lists of a few lines. There, tasks write
and read the files themselves. Other stores are left to Spark.
"""

from __future__ import annotations

import os
import re
import sys
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# executors need not have this package installed: ship these functions by value
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HEADER = "DiseaseName"
FILE = "list.txt"
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
ESCAPED = r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]"""  # what Spark escapes in the names of partition folders


def _csv_field(c):
    """Quote a value the way a minimal-quoting CSV writer does."""
    needs = c.rlike('[",\r\n]')
    return F.when(needs, F.concat(F.lit('"'), F.regexp_replace(c, '"', '""'), F.lit('"'))) \
        .otherwise(c)


def _mounted(spark: SparkSession, folder: str) -> str | None:
    """The folder's path if it is in a file system that tasks can open, else None."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    uri = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def _place(root: str, label: str | None, kind: str) -> str:
    """The folder of one list, named as Spark names partitions."""
    name = re.sub(ESCAPED, lambda c: f"%{ord(c[0]):02X}", label) if label else NO_VALUE
    return f"{root}/gene_label={name}/list_kind={kind}"


def _write_files(root: str, rows: Iterator) -> None:
    for label, kind, value in rows:
        place = _place(root, label, kind)
        os.makedirs(place, exist_ok=True)
        part = f"{place}/.{uuid.uuid4().hex}"
        with open(part, "w", encoding="utf-8", newline="") as f:
            f.write(value + "\n")
        os.replace(part, f"{place}/{FILE}")  # whole files only, also if a task runs twice


def _read_files(root: str, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for lists in batches:
        values = []
        for label, kind in zip(lists["gene_label"], lists["list_kind"]):
            with open(f"{_place(root, label, kind)}/{FILE}", encoding="utf-8", newline="") as f:
                values.append(f.read())
        yield lists.assign(value=values)


def write_disease_lists(lists: DataFrame, labels: DataFrame, folder: str) -> None:
    """Write ``gene_label=<label>/list_kind=<kind>/`` files holding a header line
    ``DiseaseName`` and then the entries in position order, no index column.

    ``lists`` has one row per entry (gene_id, list_kind, position, disease);
    ``labels`` has one row per (gene_id, gene_label, list_kind) to write, so a
    list without entries still gets its header-only file. Each file is built
    as one text value per gene and kind (lists are bounded by the paper cap).
    Only the files of the genes written now are replaced.
    """
    spark = lists.sparkSession
    entries = (lists.groupBy("gene_id", "list_kind")
               .agg(F.array_sort(F.collect_list(F.struct("position", "disease"))).alias("_e")))
    body = (labels.join(entries, ["gene_id", "list_kind"], "left")
            .select("gene_label", "list_kind",
                    F.array_join(F.concat(F.array(F.lit(HEADER)),
                                          F.transform(F.coalesce("_e", F.array()),
                                                      lambda e: _csv_field(e["disease"]))),
                                 "\n").alias("value")))
    # A fixed partition count: the cost here is one file per gene and kind,
    # not bytes, so size-based coalescing would serialise the file writes.
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    body = body.repartition(n_parts, "gene_label", "list_kind")
    root = _mounted(spark, folder)
    if root is not None:
        body.foreachPartition(lambda rows: _write_files(root, rows))
        return
    (body.write.mode("overwrite").partitionBy("gene_label", "list_kind")
     .option("partitionOverwriteMode", "dynamic")
     # one file per gene and kind: commit each with a single rename
     .option("mapreduce.fileoutputcommitter.algorithm.version", "2")
     .text(folder))


def read_disease_lists(spark: SparkSession, folder: str, labels: DataFrame | None = None) -> DataFrame:
    """Read written list files back as (gene_label, list_kind, position, disease_name).

    With ``labels`` (gene_label, list_kind), the files of these lists are read by name,
    which spares listing a folder of very many.
    """
    root = _mounted(spark, folder)
    if labels is not None and root is not None:
        n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        files = (labels.select("gene_label", "list_kind").repartition(n_parts, "gene_label", "list_kind")
                 .mapInPandas(lambda batches: _read_files(root, batches),
                              "gene_label string, list_kind string, value string"))
    else:
        files = (spark.read.schema("value string, gene_label string, list_kind string")
                 .option("basePath", folder).text(folder, wholetext=True))
    lines = files.select("gene_label", "list_kind",
                         F.posexplode(F.split(F.regexp_replace("value", "\n$", ""), "\n"))
                         .alias("position", "line"))
    quoted = F.col("line").startswith('"') & F.col("line").endswith('"') & (F.length("line") > 1)
    value = F.when(quoted, F.regexp_replace(F.expr("substring(line, 2, length(line) - 2)"),
                                            '""', '"')).otherwise(F.col("line"))
    return (lines.where(F.col("position") > 0)
            .select("gene_label", "list_kind", F.col("position").cast("int").alias("position"),
                    value.alias("disease_name")))
