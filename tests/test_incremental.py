"""Upserts and streams: same final table whatever the order and replays."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from litmine import schemas
from litmine.operators import records
from litmine.streaming import streams
from litmine.streaming import tables as stored
from litmine.streaming.store import covering

T0 = dt.datetime(2024, 1, 1)


def _articles(spark, rows):
    # made-up article versions: (pmid, day, batch, title)
    data = [(p, T0 + dt.timedelta(days=d), b, t, [{"label": None, "text": f"abs {t}"}], None,
             "J", "eng", 2020) for p, d, b, t in rows]
    return spark.createDataFrame(data, schemas.ARTICLES)


ROWS = [(1, 1, "upd0001", "old one"), (1, 3, "upd0002", "new one"), (2, 2, "upd0001", "two"),
        (1, 2, "upd0003", "stale one"), (2, 2, "upd0001", "two"), (3, 5, "upd0003", None)]


def _snapshot(df):
    return sorted((r.paper_id, r.title, r.abstract, r.batch) for r in df.collect())


def _folder(name):
    return f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/{name}"


def test_upsert_articles_in_any_grouping(spark):
    store, arts = _folder("papers"), _articles(spark, ROWS)
    first = _snapshot(stored.upsert_articles(spark, arts.where(F.col("batch") <= "upd0002"), store))
    assert first == [(1, "new one", "abs new one", "upd0002"), (2, "two", "abs two", "upd0001")]
    once = _snapshot(stored.upsert_articles(spark, arts, store))
    again = _snapshot(stored.upsert_articles(spark, arts, store))
    assert once == again == _snapshot(records.paper_table(arts))
    assert (3, "", "abs None", "upd0003") in once


def test_upsert_articles_resumes_in_the_middle_of_a_batch(spark):
    store, arts = _folder("papers"), _articles(spark, ROWS)
    stored.upsert_articles(spark, arts.where("pmid = 1"), store)  # half of each batch
    assert _snapshot(stored.upsert_articles(spark, arts, store)) == _snapshot(records.paper_table(arts))


def test_merged_batches_are_recorded(spark):
    store, arts = _folder("papers"), _articles(spark, ROWS)
    told = lambda: sorted(r.batch for r in stored.applied_batches(spark, store).collect())
    stored.upsert_articles(spark, arts.where("batch = 'upd0002'"), store)
    assert told() == ["upd0002"]
    stored.upsert_articles(spark, arts.where("batch <> 'upd0003'"), store)
    assert told() == ["upd0001", "upd0002"]


def test_version_that_broke_off_is_ignored(spark):
    store, arts = _folder("papers"), _articles(spark, ROWS)
    want = _snapshot(stored.upsert_articles(spark, arts, store))
    arts.where("pmid = 1").write.parquet(f"{store}/00000009-broken")
    os.remove(f"{store}/00000009-broken/_SUCCESS")
    assert _snapshot(stored.paper_store(spark, store).read()) == want
    assert _snapshot(stored.upsert_articles(spark, arts.limit(0), store)) == want


def test_merges_write_little_and_leave_few_versions(spark):
    store, n = _folder("papers"), 13
    rows = [(p, p % 3, f"upd{p:04}", f"paper {p}") for p in range(n)] + [(0, 9, "upd0099", "newest")]
    written = []
    for row in rows:
        table = stored.paper_store(spark, store)  # a new object for each merge, as in separate calls
        table.merge(stored.paper_versions(_articles(spark, [row])))
        written.append(spark.read.parquet(f"{store}/{table.versions()[-1]}").count())
    assert written == [1, 2, 1, 4, 1, 2, 1, 8, 1, 2, 1, 4, 1, 2]
    assert [int(v.split("-")[0]) for v in table.versions()] == [8, 12, 13, 14]
    assert _snapshot(table.read()) == _snapshot(records.paper_table(_articles(spark, rows)))


def test_versions_cover_all_merges():
    for last in range(1, 70):
        held = [set(range(n - (n & -n) + 1, n + 1)) for n in covering(last)]
        assert set().union(*held) == set(range(1, last + 1)) and sum(map(len, held)) == last


def test_upsert_gene_profiles_newest_fetch_wins(spark):
    # made-up gene records: (gene, day, symbol)
    def genes(*rows):
        names = lambda s: [("Nomenclature", None, [("Official Symbol", s), ("Official Full Name", f"full {s}")])]
        return spark.createDataFrame([(g, "live", None, names(s), T0 + dt.timedelta(days=d)) for g, d, s in rows],
                                     schemas.GENE_RECORDS)
    store = _folder("profiles")
    stored.upsert_gene_profiles(spark, genes((1, 5, "NEW"), (2, 1, "TWO")), store)
    got = stored.upsert_gene_profiles(spark, genes((1, 2, "OLD"), (3, 5, "THREE"), (2, 2, "TWO2")), store)
    assert sorted((r.gene_id, r.symbol, r.full_name, r.taxonomy) for r in got.collect()) == [
        (1, "NEW", "full NEW", " "), (2, "TWO2", "full TWO2", " "), (3, "THREE", "full THREE", " ")]


def test_refresh_gene_links_newer_fetch_replaces(spark):
    store = _folder("links")
    rows = [(9, 10, 1, "gene_pubmed", T0), (9, 11, 2, "gene_pubmed", T0),
            (9, 12, 5, "gene_pubmed", T0 + dt.timedelta(days=9)),
            (9, 10, 1, "gene_pubmed", T0 + dt.timedelta(days=9)),
            (9, 13, 1, "gene_pubmed_rif", T0 + dt.timedelta(days=20)),
            (8, 14, 3, "gene_pubmed", T0)]
    links = spark.createDataFrame(rows, schemas.GENE_LINKS)
    tell = lambda df: sorted((r.gene_id, r.paper_id, r.link_rank, r.link_pos) for r in df.collect())
    # the new fetch first, then the old one, and each fetch in several parts of one day
    for part in ("fetched_at > '2024-01-05' and paper_id = 12", "fetched_at < '2024-01-05' and gene_id = 9",
                 "fetched_at > '2024-01-05' and paper_id <> 12", "gene_id = 8"):
        out = stored.refresh_gene_links(spark, links.where(part), store)
    assert tell(out) == [(8, 14, 3, 1), (9, 10, 1, 1), (9, 12, 5, 2)] == tell(records.current_links(links))


def test_replayed_micro_batches_change_nothing(spark):
    run, arts = _folder("run"), _articles(spark, ROWS)
    arts.coalesce(1).write.parquet(f"{run}/landing")
    # half of the rows reached the table before the query broke off
    stored.upsert_articles(spark, arts.where("pmid <> 1"), f"{run}/state/papers")
    got = streams.stream_articles(spark, f"{run}/landing", f"{run}/state")
    assert _snapshot(got) == _snapshot(records.paper_table(arts))
    again = streams.stream_articles(spark, f"{run}/landing", f"{run}/another", 1)
    assert _snapshot(again) == _snapshot(got)


def test_stream_articles_out_of_order(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    arts = _articles(spark, ROWS)
    # each made-up row lands as its own file, newest versions first
    for i, r in enumerate(reversed(ROWS)):
        _articles(spark, [r]).coalesce(1).write.parquet(f"{run}/landing/f{i}")
    got = streams.stream_articles(spark, f"{run}/landing/*", f"{run}/state")
    assert _snapshot(got) == _snapshot(records.paper_table(arts))
    # a rerun over the same files and checkpoint changes nothing
    again = streams.stream_articles(spark, f"{run}/landing/*", f"{run}/state")
    assert _snapshot(again) == _snapshot(got)
