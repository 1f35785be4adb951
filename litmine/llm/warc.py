"""Web archives (WARC) written and read as text files with their own record separator.

Every record ends with two empty lines, which Spark's text writer puts between rows, so
archives are written with its commit protocol and on any store that it knows. Reading
splits large archives at every place that looks like the start of a record. As payloads
may hold such places too, each candidate names the offset where its record ends, and
only the candidates that a chain of such offsets reaches from the start of the file are
records.

The chain is followed by pointer jumping: within each split of a file first, so that
between splits one pointer a split is left to follow.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from litmine.llm.tables import stored

MARK = "WARC/1."  # every record starts with it, then the minor version
BREAK = "\r\n"
HTTP = BREAK.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "Content-Length: "])
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CANDIDATES = "file string, split long, row long, start long, next long"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 as 32 upper-case base32 characters: 40 bits give 8 digits at a time."""
    code = F.sha1(payload)
    digits = F.concat(*[F.lpad(F.conv(F.substring(code, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)])
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


# ----------------------------------------------------------------- writing

def _line(name: str, value: Column) -> Column:
    """A header line; none if the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(BREAK)), F.lit(""))


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0) -> None:
    """Write one record a page below ``path``, in one archive a task.

    Takes page_id, url and html (text or binary); other columns are ignored. Of pages
    with equal payloads of at least ``min_bytes`` bytes, the one with the largest page_id
    is a response and the others are revisits that refer to it and hold HTTP headers
    only. A null payload is empty, a null url gives no target, and line breaks in a url
    are percent-encoded. Rows that repeat the largest page_id of a payload are responses
    too; rows without page_id are revisits if any equal page has one.
    """
    page = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.coalesce(F.col("html").cast("binary"), F.lit("").cast("binary")).alias("html"))
    code = F.when(F.octet_length("html") >= min_bytes, F.sha2("html", 256)).alias("code")
    latest = stored(page.select("page_id", code).where("code is not null").groupBy("code")
                    .agg(F.max("page_id").alias("latest"), F.count(F.lit(1)).alias("n"))
                    .where("n > 1").drop("n"), "warc/repeated")
    revisit = F.col("latest").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("latest"))
    size = F.octet_length("html").cast("string")
    http = F.concat(F.lit(HTTP), size, F.lit(BREAK * 2))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("html").cast("string")))
    url = F.replace(F.replace(F.trim("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    record = F.concat(
        F.lit(MARK + "1" + BREAK),
        _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", _record_id(F.col("page_id"))),
        _line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                                         "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _line("WARC-Target-URI", url),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32_sha1(F.col("html")))),
        _line("WARC-Refers-To", F.when(revisit, _record_id(F.col("latest")))),
        _line("WARC-Profile", F.when(revisit, SAME_PAYLOAD)),
        _line("Content-Type", F.lit("application/http;msgtype=response")),
        _line("Content-Length", F.octet_length("block").cast("string")),
        F.lit(BREAK), F.col("block"))
    (page.withColumn("code", code).join(latest, "code", "left").withColumn("block", block)
     .select(record.alias("value")).write.option("lineSep", BREAK * 2).text(path))


# ----------------------------------------------------------------- reading

def _header(name: str) -> Column:
    """Value of a header line of ``head``; null if it is missing."""
    found = F.regexp_extract("head", rf"(?im)^{name}:[ \t]*(.*?)[ \t]*$", 1)
    return F.when(found != "", found)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """What stands between two marks, with its number and the split of the file it starts in."""
    lines = spark.read.option("lineSep", MARK).text(path)
    return lines.select(F.col("_metadata.file_path").alias("file"),
                        F.col("_metadata.file_block_start").alias("split"),
                        F.monotonically_increasing_id().alias("row"), "value")


def _candidates(pieces: DataFrame) -> DataFrame:
    """Offset of the mark before each piece, and of the record after it if the piece has a header."""
    end = F.instr("value", BREAK * 2)
    sized = (pieces.withColumn("head", F.when(F.col("value").rlike(r"\A[01]\r\n") & (end > 0),
                                              F.substring_index("value", BREAK * 2, 1)))
             .select("file", "split", "row", (F.octet_length("value") + len(MARK)).cast("long").alias("size"),
                     (F.octet_length("head") + _header("Content-Length").try_cast("long")
                      + len(MARK + BREAK * 4)).alias("length")))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (sized.groupBy("file", "split").agg(F.sum("size").alias("size"))
              .select("file", "split", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("base")))
    before = Window.partitionBy("file", "split").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("base") + F.coalesce(F.sum("size").over(before), F.lit(0)) - len(MARK)
    return (sized.join(splits, ["file", "split"]).withColumn("start", start)
            .select("file", "split", "row", "start", (F.col("start") + F.col("length")).alias("next")))


def _jumps(split: pd.DataFrame) -> np.ndarray:
    """For each candidate the place of its successor in the split; its own if that is elsewhere."""
    starts, ends = split["start"].to_numpy(), split["next"].fillna(-1).to_numpy()
    at = np.minimum(np.searchsorted(starts, ends), len(starts) - 1)
    return np.where(starts[at] == ends, at, np.arange(len(starts)))


def _exits(split: pd.DataFrame) -> pd.DataFrame:
    """Let every candidate point to where its chain leaves the split."""
    split = split.sort_values("start", ignore_index=True)
    jump = _jumps(split)
    while (jump[jump] != jump).any():
        jump = jump[jump]
    split["next"] = split["next"].to_numpy()[jump]
    return split


def _reached(split: pd.DataFrame) -> pd.DataFrame:
    """Keep the mark of the split's entry and pass it on along its chain."""
    split = split.sort_values("start", ignore_index=True)
    jump, reached = _jumps(split), split["reached"].to_numpy().copy()
    while True:
        more = reached.copy()
        more[jump[reached]] = True
        if (more == reached).all():
            break
        reached, jump = more, jump[jump]
    split["reached"] = reached
    return split


def _entries(candidates: DataFrame) -> DataFrame:
    """(file, start) of the first record of every split that has one."""
    exits = stored(candidates.where("next is not null").groupBy("file", "split")
                   .applyInPandas(_exits, CANDIDATES).select("file", "start", "next"), "warc/exits")
    first = exits.where("start = 0")
    ends = exits.select("file", F.col("next").alias("start")).distinct()
    jumps = stored(exits.join(ends, ["file", "start"]).unionByName(first).distinct(), "warc/jumps")
    reached = first.select("file", "start")
    n = reached.count()
    while True:
        landed = reached.join(jumps, ["file", "start"]).select("file", F.col("next").alias("start"))
        landed = landed.join(jumps, ["file", "start"], "left_semi")
        reached = stored(reached.unionByName(landed).distinct(), "warc/reached")
        before, n = n, reached.count()
        if n == before:
            return reached
        further = jumps.select("file", F.col("start").alias("next"), F.col("next").alias("further"))
        jumps = stored(jumps.join(further, ["file", "next"], "left")
                       .select("file", "start", F.coalesce("further", "next").alias("next")), "warc/jumps")


def _owners(candidates: DataFrame) -> DataFrame:
    """(row, start, owner): the record, named by its offset, that each piece belongs to."""
    entries = _entries(candidates).withColumn("reached", F.lit(True))
    marked = (candidates.join(entries, ["file", "start"], "left")
              .withColumn("reached", F.coalesce("reached", F.lit(False)))
              .groupBy("file", "split").applyInPandas(_reached, CANDIDATES + ", reached boolean"))
    marked = stored(marked, "warc/marked")
    record = F.when(F.col("reached"), F.struct("start", "next"))
    so_far = Window.partitionBy("file", "split").orderBy("start")
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    carried = (marked.groupBy("file", "split").agg(F.max(record).alias("last"))
               .select("file", "split", F.last("last", ignorenulls=True).over(earlier).alias("carried")))
    owned = marked.withColumn("own", F.last(record, ignorenulls=True).over(so_far)).join(carried, ["file", "split"])
    owner = F.coalesce("own", "carried")
    return owned.select("row", "file", "start", F.when(F.col("start") < owner["next"], owner["start"]).alias("owner"))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives below ``path``, plain or compressed.

    Returns one row per record: record_type, record_id, target_uri, refers_to and
    payload_digest as their headers say (null if missing), the whole head, and block, the
    bytes after it. Where a file's chain of records breaks, nothing after that place is
    read; a file that doesn't start with a record gives no rows.
    """
    pieces = stored(_pieces(spark, path), "warc/pieces", "zstd")
    owners = stored(_owners(stored(_candidates(pieces), "warc/candidates")), "warc/owners")
    # Almost every piece is a record. The others are parts of one or belong to none.
    shared = owners.where("owner is null or start != owner").select("file", "owner").distinct()
    parts = stored(owners.join(shared.where("owner is not null"), ["file", "owner"], "left_semi")
                   .unionByName(owners.where("owner is null")), "warc/parts")
    whole = pieces.join(parts.select("row"), "row", "left_anti").select("value")
    joined = (pieces.select("row", "value").join(parts.where("owner is not null"), "row")
              .groupBy("file", "owner").agg(F.array_sort(F.collect_list(F.struct("start", "value"))).alias("_p"))
              .select(F.array_join(F.transform("_p", lambda p: p["value"]), MARK).alias("value")))
    records = (whole.unionByName(joined).withColumn("head", F.substring_index("value", BREAK * 2, 1))
               .withColumn("value", F.col("value").cast("binary")))
    return records.select(
        _header("WARC-Type").alias("record_type"), _header("WARC-Record-ID").alias("record_id"),
        _header("WARC-Target-URI").alias("target_uri"), _header("WARC-Refers-To").alias("refers_to"),
        _header("WARC-Payload-Digest").alias("payload_digest"), "head",
        F.substring("value", F.octet_length("head") + len(BREAK * 2) + 1,
                    _header("Content-Length").cast("int")).alias("block"))


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Pages as ``write_archives`` wrote them, one row per response or revisit.

    Returns page_id, url, record_type, refers_to (a page_id), html (binary; null for a
    revisit), payload_bytes and payload_digest. Both describe the full payload: a
    response's are computed from its bytes, a revisit's are read from its headers.
    """
    http = F.substring_index(F.col("block").cast("string"), BREAK * 2, 1)
    page_id = lambda name: F.regexp_extract(name, r"<urn:page:(-?\d+)>", 1).try_cast("long")
    html = F.when(F.col("record_type") == "response",
                  F.substring("block", F.octet_length(http) + len(BREAK * 2) + 1, F.octet_length("block")))
    told = F.regexp_extract(http, r"(?im)^Content-Length:[ \t]*(\d+)", 1).try_cast("long")
    records = read_archives(spark, path).where(F.col("record_type").isin("response", "revisit"))
    return records.withColumn("html", html).select(
        page_id("record_id").alias("page_id"), F.col("target_uri").alias("url"), "record_type",
        page_id("refers_to").alias("refers_to"), "html",
        F.coalesce(F.octet_length("html").cast("long"), told).alias("payload_bytes"),
        F.coalesce(base32_sha1(F.col("html")), F.replace("payload_digest", F.lit("sha1:"), F.lit("")))
        .alias("payload_digest"))
