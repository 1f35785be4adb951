"""Text column expressions: tokens, stop words, word de-duplication."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters, Unicode numbers or '_'.
# Java's plain \w is ASCII-only, so the classes are spelled out.
TOKEN_PATTERN = r"[\p{L}\p{N}_]+"

# White space as a general-purpose string splitter understands it: ASCII
# white space, the information separators, NEL and every Unicode separator.
WHITESPACE_RUN = r"[\s\x{1C}-\x{1F}\x{85}\p{Z}]+"

# The widely used 179-word English stop-word list, lower case, in its usual
# order. Entries with an apostrophe can never equal a token; they are kept so
# the list stays the standard one.
ENGLISH_STOP_WORDS = (
    "i me my myself we our ours ourselves you you're you've you'll you'd "
    "your yours yourself yourselves he him his himself she she's her hers "
    "herself it it's its itself they them their theirs themselves what which "
    "who whom this that that'll these those am is are was were be been being "
    "have has had having do does did doing a an the and but if or because as "
    "until while of at by for with about against between into through during "
    "before after above below to from up down in out on off over under again "
    "further then once here there when where why how all any both each few "
    "more most other some such no nor not only own same so than too very s t "
    "can will just don don't should should've now d ll m o re ve y ain aren "
    "aren't couldn couldn't didn didn't doesn doesn't hadn hadn't hasn hasn't "
    "haven haven't isn isn't ma mightn mightn't mustn mustn't needn needn't "
    "shan shan't shouldn shouldn't wasn wasn't weren weren't won won't wouldn "
    "wouldn't"
).split()


def tokens(text: Column) -> Column:
    """Array of the word tokens of ``text`` in order; [] for '' or null."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0),
                      F.array().cast("array<string>"))


def is_stop_word(token: Column) -> Column:
    """True when the lower-case form of ``token`` is an English stop word."""
    return F.lower(token).isin(ENGLISH_STOP_WORDS)


def words(text: Column) -> Column:
    """Split on runs of white space, without empty words at the ends."""
    return F.filter(F.split(text, WHITESPACE_RUN), lambda w: w != F.lit(""))


def dedupe_words(text: Column) -> Column:
    """Drop later repeats of each word, keep first occurrences in order, and
    join with single spaces: 'cancer lung cancer' becomes 'cancer lung'."""
    return F.array_join(F.array_distinct(words(text)), " ")


def only_digits(text: Column) -> Column:
    return text.rlike("^[0-9]+$")
