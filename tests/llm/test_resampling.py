"""Importance scores and ranks against a plain statement of the same steps."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from litmine.llm.resampling import crc32_each, resample

BUCKETS = 10_000


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                      re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def features(text, longest):
    w = words(text)
    return [zlib.crc32(" ".join(w[i:i + n]).encode()) % BUCKETS
            for n in range(1, longest + 1) for i in range(len(w) - n + 1)]


def plain(docs, target, longest, percent, min_words):
    source, aim = Counter(), Counter()
    for _, t in docs:
        source.update(features(t, longest))
    for t in target:
        aim.update(features(t, longest))
    s_all, t_all = sum(source.values()), sum(aim.values())
    gain = lambda b: math.floor(1000 * math.log(
        (aim[b] + 1) * (s_all + BUCKETS) / ((source[b] + 1) * (t_all + BUCKETS))))
    rows = []
    for i, t in docs:
        found = features(t, longest)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(words(t)), len(found), weight,
                     weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    may = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[4], r[0]))
    for rank, r in enumerate(may[:percent * len(may) // 100]):
        r[5] = rank + 1
    return sorted(map(tuple, rows))


def made_up_texts(n):
    rng = random.Random(3)
    vocabulary = ["Lung", "CANCER", "été", "x1", "a" * 300, "the", "of", "Ünit", "𝄞", "b" * 257, "z"]
    odd = [None, "", "...", "One", "end of one text", "goes on"]
    return [rng.choice(odd) if i % 5 == 0 else
            rng.choice(" -\n").join(rng.choices(vocabulary, k=rng.randrange(60))) for i in range(n)]


@pytest.mark.parametrize("longest, percent", [(1, 10), (1, 100), (3, 30)])
def test_matches_the_plain_steps(spark, longest, percent):
    docs = list(enumerate(made_up_texts(400)))
    target = ["lung cancer of the lung", None, "The été"]
    got = resample(spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").repartition(3),
                   spark.createDataFrame([(t,) for t in target], "text string"), percent=percent, max_run=longest)
    assert got.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect())) == plain(docs, target, longest, percent, 20)


def test_empty_tables_and_no_long_document(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resample(none, none).count() == 0
    short = spark.createDataFrame([(1, "few words"), (None, None)], "doc_id long, text string")
    assert {(r.doc_id, r.n_words, r["rank"]) for r in resample(short, none).collect()} == {(1, 2, None), (None, 0, None)}


def test_checksums_of_all_lengths():
    values = [b"", b"a", b"abc", b"\xff\x00", b"abd", b"q" * 256, b"q" * 257, b"ab" * 5000]
    assert crc32_each(pa.array(values, pa.binary())).tolist() == [zlib.crc32(v) for v in values]
    assert crc32_each(pa.array(values, pa.binary())[2:5]).tolist() == [zlib.crc32(v) for v in values[2:5]]
