"""Longest common subsequence lengths for batches of string pairs.

Runs inside Spark tasks on Arrow batches. It uses the bit-parallel LCS
recurrence (Allison-Dix; Hyyro 2004) vectorised with numpy over all pairs of
a batch: one 64-bit word per 64 characters of the shorter string, so a pair
costs a few vector operations per character of the longer string.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

_PAD_PATTERN = np.uint32(0xFFFFFFFF)
_PAD_TEXT = np.uint32(0xFFFFFFFE)
_CHUNK = 4096


def _code_points(strings, width, pad):
    out = np.full((len(strings), width), pad, dtype=np.uint32)
    for row, s in enumerate(strings):
        if s:
            cps = np.frombuffer(s.encode("utf-32-le"), dtype=np.uint32)
            out[row, :len(cps)] = cps
    return out


def _lcs_block(patterns, texts):
    """LCS lengths for rows whose patterns are no longer than their texts."""
    n = len(patterns)
    plen = np.fromiter((len(p) for p in patterns), dtype=np.int64, count=n)
    tlen = max((len(t) for t in texts), default=0)
    n_words = max(1, int(-(-plen.max() // 64))) if n else 1
    pat = _code_points(patterns, n_words * 64, _PAD_PATTERN)
    txt = _code_points(texts, max(tlen, 1), _PAD_TEXT)
    bit = np.left_shift(np.uint64(1), np.arange(64, dtype=np.uint64))
    # per-word masks of the pattern's own bits
    mask = np.zeros((n, n_words), dtype=np.uint64)
    for w in range(n_words):
        bits = np.clip(plen - 64 * w, 0, 64)
        full = bits == 64
        mask[:, w] = np.where(
            full, np.uint64(0xFFFFFFFFFFFFFFFF),
            np.left_shift(np.uint64(1), np.minimum(bits, 63).astype(np.uint64))
            - np.uint64(1))
    v = mask.copy()
    pat3 = pat.reshape(n, n_words, 64)
    for j in range(tlen):
        c = txt[:, j][:, None, None]
        m = ((pat3 == c) * bit).sum(axis=2, dtype=np.uint64)
        u = v & m
        keep = v & ~m
        carry = np.zeros(n, dtype=bool)
        for w in range(n_words):
            s1 = v[:, w] + u[:, w]
            c1 = s1 < v[:, w]
            s2 = s1 + carry.astype(np.uint64)
            c2 = s2 < s1
            carry = c1 | c2
            v[:, w] = (s2 | keep[:, w]) & mask[:, w]
    free = np.bitwise_count(v & mask).sum(axis=1)
    return (plen - free).astype(np.int32)


def lcs_lengths(left: pd.Series, right: pd.Series) -> pd.Series:
    """Element-wise LCS length of two string Series (None counts as '')."""
    a = left.fillna("").to_numpy(dtype=object)
    b = right.fillna("").to_numpy(dtype=object)
    la = np.fromiter((len(s) for s in a), dtype=np.int64, count=len(a))
    lb = np.fromiter((len(s) for s in b), dtype=np.int64, count=len(b))
    swap = la > lb
    pat = np.where(swap, b, a)
    txt = np.where(swap, a, b)
    plen = np.minimum(la, lb)
    tl = np.maximum(la, lb)
    out = np.zeros(len(a), dtype=np.int32)
    todo = np.flatnonzero(plen > 0)
    # similar lengths share a block so that padding stays small
    order = todo[np.lexsort((tl[todo], -(-plen[todo] // 64)))]
    for start in range(0, len(order), _CHUNK):
        rows = order[start:start + _CHUNK]
        out[rows] = _lcs_block(list(pat[rows]), list(txt[rows]))
    return pd.Series(out)


def _round_ratio(common, total):
    """200*common/total rounded half to even; 0 where total is 0.

    Exact in doubles for string lengths: a true half is representable and
    every other quotient of small integers is far from one.
    """
    with np.errstate(divide="ignore", invalid="ignore"):
        r = np.round(200.0 * common / total)
    return np.where(total > 0, r, 0.0).astype(np.int32)


def token_set_scores(common: pd.Series, tail_a: pd.Series, tail_b: pd.Series,
                     empty: pd.Series) -> pd.Series:
    """Token-set scores from the set terms of each pair.

    ``common`` is the length of t0 (the sorted shared words joined by spaces),
    ``tail_a``/``tail_b`` the sorted words only one side has, joined; t1 and
    t2 are t0 followed by a tail. t0 is a prefix of both, so
    LCS(t1, t2) = |shared prefix| + LCS(tail_a, tail_b), and the LCS runs only
    where the length bound of r(t1, t2) beats the other two ratios.
    """
    t0 = common.to_numpy(dtype=np.int64)
    ta = tail_a.fillna("")
    tb = tail_b.fillna("")
    la = ta.str.len().to_numpy(dtype=np.int64)
    lb = tb.str.len().to_numpy(dtype=np.int64)
    has0 = t0 > 0
    l1 = t0 + la + (has0 & (la > 0))
    l2 = t0 + lb + (has0 & (lb > 0))
    prefix = t0 + (has0 & (la > 0) & (lb > 0))
    fast = np.maximum(_round_ratio(t0, t0 + l1), _round_ratio(t0, t0 + l2))
    bound = _round_ratio(prefix + np.minimum(la, lb), l1 + l2)
    need = (la > 0) & (lb > 0) & (bound > fast)
    tail_lcs = np.zeros(len(t0), dtype=np.int64)
    rows = np.flatnonzero(need)
    if len(rows):
        tail_lcs[rows] = lcs_lengths(ta.iloc[rows].reset_index(drop=True),
                                     tb.iloc[rows].reset_index(drop=True)).to_numpy()
    r12 = _round_ratio(prefix + tail_lcs, l1 + l2)
    score = np.where(empty.to_numpy(dtype=bool), 0, np.maximum(fast, r12))
    return pd.Series(score.astype(np.int32))
