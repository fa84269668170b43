"""Full-text lexemes: the English text-search configuration as Spark expressions.

A text's lexemes are found in four steps: lower-case it, split it into runs of
letters and digits, drop stop words, and stem each remaining word with Snowball
English (Porter2); words holding a digit are kept as they are. A text's
lexemes are a set; ranked search also keeps how often each occurs.

The first three steps are JVM expressions. Only stemming crosses into Python, as
an Arrow-batched pandas UDF over each text's *distinct* non-stop words, with a
per-worker memo so every word is stemmed about once per executor.
"""

from __future__ import annotations

import re
from collections import Counter

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from factweave.functions.stemmer import EXCEPTIONS, stem

# The 127-word English stop list of the text-search configuration, in its natural
# order (it equals the first 127 words of Spark's English StopWordsRemover list).
STOP_WORDS = tuple("""
i me my myself we our ours ourselves you your yours yourself yourselves he him his
himself she her hers herself it its itself they them their theirs themselves what
which who whom this that these those am is are was were be been being have has had
having do does did doing a an the and but if or because as until while of at by for
with about against between into through during before after above below to from up
down in out on off over under again further then once here there when where why how
all any both each few more most other some such no nor not only own same so than too
very s t can will just don should now
""".split())

# A token is a maximal run of Unicode letters and digits (Java regex syntax).
TOKEN_REGEX = r"[\p{L}\p{N}]+"
BETWEEN_TOKENS = r"[^\p{L}\p{N}]+"
_PY_TOKEN = re.compile(r"[^\W_]+")
_DIGIT = re.compile(r"\d")

_MEMO: dict[str, str] = {}
_MEMO_LIMIT = 1_000_000


def stem_word(word: str) -> str:
    """Stem one lower-case token; tokens with a digit stay unstemmed."""
    if word is None:
        return None
    hit = _MEMO.get(word)
    if hit is not None:
        return hit
    out = word if _DIGIT.search(word) else stem(word)
    if len(_MEMO) >= _MEMO_LIMIT:
        _MEMO.clear()
    _MEMO[word] = out
    return out


def lexemes_of(text: str | None) -> list[str]:
    """Plain-Python lexemes of one short text, such as a single search query.

    Used on the driver for a query parameter; table columns go through
    :func:`lexemes_col` instead.
    """
    if text is None:
        return []
    stops = set(STOP_WORDS)
    seen: dict[str, None] = {}
    for token in _PY_TOKEN.findall(text.lower()):
        if token in stops:
            continue
        seen[stem_word(token)] = None
    return list(seen)


@F.pandas_udf(T.ArrayType(T.StringType()))
def _stem_arrays(words: pd.Series) -> pd.Series:
    def one(arr):
        if arr is None:
            return None
        return list(dict.fromkeys(stem_word(w) for w in arr))
    return words.map(one)


def words_col(text: Column) -> Column:
    """Distinct non-stop lower-case tokens of ``text`` (JVM side)."""
    # Splitting between tokens is faster than matching them; it leaves empty strings at the ends.
    tokens = F.split(F.lower(text), BETWEEN_TOKENS)
    return F.array_except(tokens, F.array(*[F.lit(w) for w in ("", *STOP_WORDS)]))


def lexemes_col(text: Column) -> Column:
    """Distinct lexemes of ``text`` as ``array<string>``; ``[]`` for none."""
    return _stem_arrays(words_col(text))


@F.pandas_udf(T.MapType(T.StringType(), T.LongType()))
def _stem_counts(words: pd.Series) -> pd.Series:
    return words.map(lambda arr: None if arr is None else dict(Counter(stem_word(w) for w in arr)))


def lexeme_counts_col(text: Column) -> Column:
    """Each distinct lexeme of ``text`` mapped to its number of occurrences."""
    tokens = F.regexp_extract_all(F.lower(text), F.lit(TOKEN_REGEX), 0)
    stops = F.array(*[F.lit(w) for w in STOP_WORDS])
    return _stem_counts(F.filter(tokens, lambda w: ~F.array_contains(stops, w)))


def lexeme_prefix(lexeme: str) -> str:
    """Text every word stemming to ``lexeme`` starts with.

    Porter2 only rewrites the end of a word and adds at most one letter of its
    own, so all but the last letter of a stem begin the word; the whole-word
    exceptions (such as dying -> die) need the last two letters dropped.
    Unstemmed digit tokens are their own prefix.
    """
    if _DIGIT.search(lexeme):
        return lexeme
    if lexeme in _EXCEPTION_STEMS:
        return lexeme[:-2]
    return lexeme[:-1]


_EXCEPTION_STEMS = frozenset(EXCEPTIONS.values())


def fulltext_prefilter(text: Column, lexemes: list[str]) -> Column:
    """A JVM-side condition every text holding all ``lexemes`` meets.

    Used to skip the Python stemmer for texts that cannot match.
    """
    cond = F.lit(True)
    low = F.lower(text)
    for lex in lexemes:
        prefix = lexeme_prefix(lex)
        if prefix:
            cond = cond & low.contains(prefix)
    return cond
