"""Token files against the tokenizers library, and reading them back."""

import os
import tempfile

import pytest
from tokenizers import Tokenizer

from litmine.llm import token_files
from litmine.llm.token_files import WordwiseTokenizer, read_token_files, write_token_files
from tests.llm.test_bpe import odd_texts

DEFINITION = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_words_apart_give_the_same_ids():
    with open(DEFINITION, encoding="utf-8") as f:
        ours = WordwiseTokenizer(f.read())
    library = Tokenizer.from_file(DEFINITION)
    texts = odd_texts() + ["a <|endoftext|> b", "a<|endoftext|>b c", " <|endoftext|>"]
    assert ours.by_word
    for text, ids in zip(texts, ours.encode(texts)):
        want = library.encode(text, add_special_tokens=False).ids
        assert [int.from_bytes(ids[i:i + 2], "little") for i in range(0, len(ids), 2)] == want, repr(text)


@pytest.mark.parametrize("n, block_bytes", [(0, 1000), (3, 1000), (900, 1000), (900, 4 << 20)])
def test_round_trip(spark, monkeypatch, n, block_bytes):
    monkeypatch.setattr(token_files, "BLOCK_BYTES", block_bytes)
    library = Tokenizer.from_file(DEFINITION)
    # made-up documents in no order, with null and empty texts and clashing column names
    texts = {(i * 37) % 1009: [None, "", f"Text {i} of many words, " * (i % 40)][min(i % 7, 2)] for i in range(n)}
    docs = spark.createDataFrame([(i, t, 5) for i, t in texts.items()], "doc_id long, text string, start int")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tokens"
    write_token_files(docs.repartition(5), path, DEFINITION, end_id=2)
    got = {r.doc_id: r for r in read_token_files(spark, path).collect()}
    assert set(got) == set(texts)
    start = 0
    for i in sorted(texts):
        want = [*library.encode(texts[i] or "", add_special_tokens=False).ids, 2]
        assert bytes(got[i].ids) == b"".join(x.to_bytes(4, "little") for x in want)
        assert (got[i].start, got[i].n_tokens) == (start, len(want))
        start += len(want)
