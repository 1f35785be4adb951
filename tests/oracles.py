"""Plain-Python statements of the job semantics, used as test oracles."""

from __future__ import annotations

import re

_WORD = re.compile(r"[^\w]", re.UNICODE)


def word_set(s: str) -> set[str]:
    s = "".join(ch for ch in s if not 128 <= ord(ch) <= 255)
    s = "".join(ch if (ch.isalnum() or ch == "_") else " " for ch in s)
    return set(s.lower().split())


def lcs(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b):
            cur.append(prev[j] + 1 if ca == cb else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def ratio(a: str, b: str) -> int:
    total = len(a) + len(b)
    if total == 0:
        return 0
    num = 200 * lcs(a, b)
    q, r = divmod(num, total)
    if 2 * r > total or (2 * r == total and q % 2 == 1):
        q += 1
    return q


def token_set_score(x: str, y: str) -> int:
    a, b = word_set(x), word_set(y)
    if not a or not b:
        return 0
    t0 = " ".join(sorted(a & b))
    t1 = (t0 + " " + " ".join(sorted(a - b))).strip()
    t2 = (t0 + " " + " ".join(sorted(b - a))).strip()
    return max(ratio(t0, t1), ratio(t0, t2), ratio(t1, t2))


def leftmost_longest(words: list[str], terms: dict[str, str]) -> list[tuple[int, str, str]]:
    """(1-based start, term, label) of the greedy non-overlapping matches."""
    by_len = {}
    for t in terms:
        by_len.setdefault(len(t.split(" ")), set()).add(t)
    lengths = sorted(by_len, reverse=True)
    out, i = [], 0
    while i < len(words):
        for n in lengths:
            g = " ".join(words[i:i + n])
            if i + n <= len(words) and g in by_len[n]:
                out.append((i + 1, g, terms[g]))
                i += n
                break
        else:
            i += 1
    return out


def dedupe_words(s: str) -> str:
    seen, out = set(), []
    for w in s.split():
        if w not in seen:
            seen.add(w)
            out.append(w)
    return " ".join(out)
