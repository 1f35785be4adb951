"""Jobs and pipeline over a folder of made-up documents and labels."""

import zlib

import pytest

import corpus_pipeline
from litmine.llm import queries
from tests.llm.test_scores import made_up_documents


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """The same documents twice; in the second folder, labels that must not be learnt are turned round."""
    docs = made_up_documents(600)
    odd = [(2000, docs[0][1].replace(" ", "\n "), "xa"), (2001, None, None), (2002, "", "xb"), (2003, "", "xb")]
    rows = [(i, text, lang, ["s1", "s2", None][i % 3]) for i, text, lang, *_ in docs + odd]
    held = lambda i, parts, part: zlib.crc32(str(i).encode()) % parts == part
    out = []
    for turned in (False, True):
        folder = str(tmp_path_factory.mktemp("tables"))
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(
            f"{folder}/documents.parquet")
        spark.createDataFrame([(i, good ^ (turned and held(i, 3, 1)), toxic ^ (turned and held(i, 5, 0)))
                               for i, _, _, good, toxic, _ in docs],
                              "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
        out.append(folder)
    return rows, *out


@pytest.mark.parametrize("job,parts,part", [(queries.quality_scores, 3, 1), (queries.toxicity_scores, 5, 0)])
def test_held_out_labels_are_not_learnt(spark, folders, job, parts, part):
    rows, plain, turned = folders
    got = {r.doc_id: r for r in job(spark, plain).collect()}
    assert set(got) == {r[0] for r in rows}
    for i, r in got.items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % parts == part)
        assert r.predicted == int(r.score >= 0.5)
    again = {r.doc_id: r.score for r in job(spark, turned).collect()}
    assert all(again[i] == pytest.approx(r.score, abs=1e-9) for i, r in got.items())


def test_language_of_every_document(spark, folders):
    rows, plain, _ = folders
    got = {r.doc_id: r for r in queries.language_predictions(spark, plain).collect()}
    assert set(got) == {r[0] for r in rows}
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 3 == 1) for i, r in got.items())
    assert {got[i].lang_pred for i in (2001, 2002, 2003)} == {"und"}


def test_whole_pipeline(spark, folders):
    rows, plain, _ = folders
    texts = {r[0]: r[1] or "" for r in rows}
    got = corpus_pipeline.run(spark, plain).collect()
    times = {}
    for r in got:
        assert r.text == texts[r.doc_id] and 4 * r.n_tokens == len(r.ids)
        times[r.doc_id] = times.get(r.doc_id, 0) + 1
    assert times and max(times.values()) <= 2
    assert not {0, 2000} <= set(times)  # equal but for white space
    good = {r.doc_id for r in queries.quality_scores(spark, plain).where("predicted = 1").collect()}
    assert set(times) <= good
