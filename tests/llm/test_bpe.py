"""Merge replay against the tiktoken library, and the round trip."""

import os
import random

import pytest
import tiktoken

from litmine.llm.bpe import PIECES, BytePairCodec, decode, encode

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def codec():
    with open(RANKS, "rb") as f:
        return BytePairCodec(f.read())


@pytest.fixture(scope="module")
def library(codec):
    return tiktoken.Encoding("test", pat_str=PIECES, mergeable_ranks=codec.ranks, special_tokens={})


def odd_texts():
    """Made-up strings of letters, signs and white space of many kinds."""
    rnd = random.Random(7)
    signs = "aaabbcdeeéßçñ' 's 'll  \n\n\t\r.,!?$%&#|0123½²Ⅷ中文字кирил  　\x1c\x1f\x85\x00😀👍🏽اللغة́"
    texts = ["".join(rnd.choices(signs, k=rnd.randint(0, 60))) for _ in range(6000)]
    return texts + ["", " ", "  ", "a", " a", "a ", "a" * 5000, "ab" * 700, " \n a", "<|endoftext|> x",
                    "The cat's hat, they'll say", "word " * 9000]


def test_same_ids_as_the_library(codec, library):
    texts = odd_texts()
    got = codec.encode(texts)
    for text, ids in zip(texts, got):
        want = b"".join(i.to_bytes(4, "little") for i in library.encode_ordinary(text))
        assert ids == want, repr(text)
        assert codec.decode(ids) == text.encode()


def test_tables(spark):
    texts = [(1, "Some words, some more words."), (2, None), (2, ""), (None, "x")]
    docs = spark.createDataFrame([(i, t, "y") for i, t in texts], "doc_id long, text string, ids string")
    out = decode(encode(docs, RANKS), RANKS).collect()
    assert sorted((str(r.doc_id), bytes(r.decoded).decode()) for r in out) == sorted(
        (str(i), t or "") for i, t in texts)
    assert sorted(encode(docs, RANKS, decoded=True).collect(), key=str) == sorted(out, key=str)
    assert decode(encode(docs.limit(0), RANKS), RANKS).count() == 0
