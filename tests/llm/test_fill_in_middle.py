"""Rearranged texts against a plain statement of the same steps."""

import hashlib
import re

from litmine.llm.fill_in_middle import fill_in_middle, restore

# made-up texts: null, empty, no line feed, only line feeds, marks, odd characters, one long text
TEXTS = [None, "", "one line", "\n", "\n\n\n", "a\nb", "a\nb\n", "ä\r\nö <P\n𝄞 <\n﻿z", "has <P> in it\nb",
         "x <S> y", "<M>", "tail <\nS>\n<", "line of text\n" * 30_000]


def plain(doc_id, text, rate=100, suffix_first=50):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    h = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= rate:
        return len(units), "plain", None, None, text
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    form = "spm" if h4 % 100 < suffix_first else "psm"
    out = {"psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
    return len(units), form, len(prefix), len(middle), out


def test_matches_the_plain_steps_and_restores(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "x") for i in range(130)] + [(None, "a\nb\nc", "x"), (5, "a\nb\nc", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    for rate, first in ((100, 50), (40, 0)):
        got = restore(fill_in_middle(docs, rate=rate, suffix_first=first)).collect()
        assert len(got) == len(rows)
        want = sorted(((i, *plain(i, t, rate, first), t or "") for i, t, _ in rows), key=repr)
        assert sorted(((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.text)
                       for r in got), key=repr) == want
        for r in got:
            assert r.output_sha256 == hashlib.sha256(r.output.encode()).hexdigest()
            assert r.text_sha256 == hashlib.sha256(r.text.encode()).hexdigest()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert restore(fill_in_middle(docs)).count() == 0
