"""Token-set similarity of two strings, 0 to 100, as a Spark column.

score(x, y): delete code points 128-255, turn every character that is not a
Unicode letter, digit or '_' into a space, lower-case, and split into word
sets A and B (0 when either is empty). With t0 = sorted A&B, t1 = t0 then
sorted A-B, t2 = t0 then sorted B-A (single spaces), the score is the best of
r(t0,t1), r(t0,t2), r(t1,t2), where r(a,b) = 200*LCS(a,b)/(|a|+|b|) rounded
half to even.

The word sets and their intersection and differences are built in the JVM;
the ratio arithmetic and the one LCS that needs real work run in a
vectorised pandas UDF on Arrow batches.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from litmine.functions import lcs as _lcs

# executors need not have this package installed: ship the kernel by value
cloudpickle.register_pickle_by_value(_lcs)

DEFAULT_THRESHOLD = 80

_scores = F.pandas_udf(_lcs.token_set_scores, T.IntegerType())
lcs_length = F.pandas_udf(_lcs.lcs_lengths, T.IntegerType())


def word_set(text: Column) -> Column:
    """Sorted distinct normalised words of ``text``; [] for null."""
    s = F.regexp_replace(text, r"[\x{80}-\x{FF}]", "")
    s = F.regexp_replace(s, r"[^\p{L}\p{N}_]", " ")
    s = F.lower(s)
    return F.coalesce(
        F.array_sort(F.array_distinct(
            F.filter(F.split(s, " "), lambda w: w != F.lit("")))),
        F.array().cast("array<string>"))


def token_set_score(a_words: Column, b_words: Column) -> Column:
    """Score of two word-set columns (as made by ``word_set``)."""
    common = F.length(F.array_join(F.array_intersect(a_words, b_words), " "))
    tail_a = F.array_join(F.array_except(a_words, b_words), " ")
    tail_b = F.array_join(F.array_except(b_words, a_words), " ")
    empty = (F.size(a_words) == 0) | (F.size(b_words) == 0)
    return _scores(common, tail_a, tail_b, empty)


def similarity(x: Column, y: Column) -> Column:
    """Score of two raw string columns."""
    return token_set_score(word_set(x), word_set(y))
