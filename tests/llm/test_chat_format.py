"""Chat formatting: every made-up turn comes back, and digests match plain ones."""

import hashlib
import random

from litmine.llm.chat_format import conversation_digests, escape, format_turn, parse, unescape


def odd_text(rnd):
    signs = ["<", ">", "s", "/", "\\", "[", "]", "INST", "<s>", "</s>", "[INST] ", " [/INST]", " ", "\n", "é", "ok"]
    return "".join(rnd.choices(signs, k=rnd.randint(0, 14)))


def test_turns_come_back():
    rnd = random.Random(1)
    for _ in range(20000):
        role, text = odd_text(rnd), odd_text(rnd)
        assert unescape(escape(text)) == text
        formatted, start, end = format_turn(role, text)
        assert [t[:2] for t in parse(formatted)] == [(role, text)]
        assert unescape(formatted[start:end]) == text
    pairs = [(odd_text(rnd), odd_text(rnd)) for _ in range(500)]
    assert [t[:2] for t in parse("".join(format_turn(*p)[0] for p in pairs))] == pairs


def test_digests(spark):
    rnd = random.Random(2)
    rows = [(i % 9, rnd.choice([None, 0, 1, 2, 3, 4]), rnd.choice(["user", "assistant", None, "tool"]),
             rnd.choice([None, "", odd_text(rnd)]), "x") for i in range(300)]
    rows += [(50, i, "assistant", "long " * 50, "x") for i in range(3000)] + rows[:20]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, loss string")
    got = {r.conv_id: r for r in conversation_digests(frame.repartition(7)).collect()}
    assert set(got) == {r[0] for r in rows}
    for conv, r in got.items():
        own = sorted((r for r in rows if r[0] == conv),
                     key=lambda r: (r[1] is not None, r[1] or 0, r[2] is not None, r[2] or "",
                                    format_turn(r[2] or "", r[3] or "")[0]))
        texts = "".join(r[3] or "" for r in own if r[2] == "assistant")
        turns = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in own)
        assert (r.n_turns, r.loss_chars) == (len(own), len(texts))
        assert r.turns_sha256 == hashlib.sha256(turns.encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(texts.encode()).hexdigest()
    assert conversation_digests(frame.limit(0)).count() == 0
