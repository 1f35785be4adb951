"""List files: header-only files for empty lists; reruns replace only their genes."""

import glob
import tempfile

from litmine.sources.exports import read_disease_lists, write_disease_lists


def _write(spark, folder, entries, targets):
    lists = spark.createDataFrame(entries, "gene_id long, list_kind string, position int, disease string")
    labels = spark.createDataFrame(targets, "gene_id long, gene_label string, list_kind string")
    write_disease_lists(lists, labels, folder)


def test_rerun_replaces_only_written_genes(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/lists"
    _write(spark, out, [(1, "all", 1, "tumor"), (1, "all", 2, 'a "quoted", name'),
                        (2, "all", 1, "lung cancer")],
           [(1, "A(1)", "all"), (1, "A(1)", "filtered"), (2, "B(2)", "all")])
    empty = glob.glob(f"{out}/gene_label=A(1)/list_kind=filtered/*.txt")
    assert len(empty) == 1 and open(empty[0]).read().strip() == "DiseaseName"
    _write(spark, out, [(2, "all", 1, "carcinoma")], [(2, "B(2)", "all")])
    got = sorted(tuple(r) for r in read_disease_lists(spark, out).collect())
    assert got == [("A(1)", "all", 1, "tumor"), ("A(1)", "all", 2, 'a "quoted", name'),
                   ("B(2)", "all", 1, "carcinoma")]


def test_lists_are_read_by_name_whatever_the_label_holds(spark):
    # made-up symbols with characters that folder names can't hold
    labels = ["A/B:*?(1)", "50%25 [x]^{y}(2)", "Größe=\"'#\\(3)", "plain(4)"]
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/lists"
    targets = [(i, label, "all") for i, label in enumerate(labels)]
    _write(spark, out, [(i, "all", 1, f"tumor, {i}") for i in range(3)], targets)
    named = spark.createDataFrame(targets, "gene_id long, gene_label string, list_kind string")
    want = sorted((label, "all", 1, f"tumor, {i}") for i, label in enumerate(labels[:3]))
    assert sorted(tuple(r) for r in read_disease_lists(spark, out, named).collect()) == want
    assert sorted(tuple(r) for r in read_disease_lists(spark, out).collect()) == want


def test_tasks_write_one_plain_file_a_list(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/lists"
    _write(spark, f"file:{out}", [(1, "all", 2, "b"), (1, "all", 1, "a")], [(1, "A(1)", "all")])
    assert [f for f in glob.glob(f"{out}/**/*", recursive=True, include_hidden=True) if not f.endswith(("A(1)", "all"))] \
        == [f"{out}/gene_label=A(1)/list_kind=all/list.txt"]
    assert open(f"{out}/gene_label=A(1)/list_kind=all/list.txt").read() == "DiseaseName\na\nb\n"
