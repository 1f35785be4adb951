"""Web archives: exact round trips, records inside payloads, and damaged files."""

import base64
import gzip
import hashlib
import os
import tempfile

import pytest

from litmine.llm.warc import read_archives, read_pages, write_archives

# made-up pages; some payloads hold what looks like a record
RECORD = ("WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:77>\r\nContent-Length: 5\r\n\r\n"
          "inner\r\n\r\n")
PAGES = [None, "", "a page", "a page", "WARC/1.", RECORD, RECORD * 40 + "tail", "\r\n\r\n", "é 𝄞\n" * 50,
         "WARC/1.1\r\nContent-Length: 99999\r\n\r\n", "x" * 5000, "WARC/1.0\r\n\r\n" * 30]


def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/archives"


def digest(text):
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


@pytest.mark.parametrize("split_bytes, min_bytes", [(64 << 20, 0), (700, 0), (700, 7)])
def test_round_trip(spark, split_bytes, min_bytes):
    rows = [(i, f"http://example.org/{i}\r\nWARC-Type: x" if i % 3 else None, PAGES[i * 7 % len(PAGES)], 1)
            for i in range(60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, code int")
    path = folder()
    write_archives(pages.repartition(3), path, min_bytes)
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    spark.conf.set("spark.sql.files.openCostInBytes", 1)
    try:
        got = read_pages(spark, path).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    latest = {}
    for i, _, html, _ in rows:
        latest[html or ""] = i
    want = set()
    for i, url, html, _ in rows:
        html = html or ""
        kept = len(html.encode()) < min_bytes or latest[html] == i
        want.add((i, url and url.replace("\r", "%0D").replace("\n", "%0A"), "response" if kept else "revisit",
                  None if kept else latest[html], html.encode() if kept else None, len(html.encode()), digest(html)))
    assert len(got) == len(rows)
    assert {(*r[:4], None if r.html is None else bytes(r.html), *r[5:]) for r in got} == want


def test_repeated_and_missing_ids(spark):
    pages = spark.createDataFrame([(4, "u", "x"), (4, "u", "x"), (None, "u", "x"), (None, None, None)],
                                  "page_id long, url string, html string")
    path = folder()
    write_archives(pages, path)
    assert sorted((str(r.page_id), r.record_type, r.refers_to) for r in read_pages(spark, path).collect()) == [
        ("4", "response", None), ("4", "response", None), ("None", "response", None), ("None", "revisit", 4)]


def test_empty_table(spark):
    path = folder()
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert read_pages(spark, path).count() == 0


def test_compressed_foreign_and_broken_archives(spark):
    """Made-up archives: other record types, bytes that are no text, and a chain that breaks."""
    record = lambda kind, block: (f"WARC/1.0\r\nwarc-type:  {kind} \r\nContent-Length: {len(block)}\r\n\r\n".encode()
                                  + block + b"\r\n\r\n")
    path = folder()
    os.makedirs(path)
    with gzip.open(f"{path}/a.warc.gz", "wb") as f:
        f.write(record("warcinfo", b"software: none") + record("resource", b"\xff\x00WARC/1.\xfe"))
    with open(f"{path}/b.warc", "wb") as f:
        f.write(record("metadata", b"one") + b"lost bytes" + record("metadata", b"two"))
    with open(f"{path}/c.warc", "wb") as f:
        f.write(b"no record here" + record("metadata", b"three"))
    assert sorted((r.record_type, bytes(r.block)) for r in read_archives(spark, path).collect()) == [
        ("metadata", b"one"), ("resource", b"\xff\x00WARC/1.\xfe"), ("warcinfo", b"software: none")]
