"""Counts over whole texts as Spark expressions, for rules and classifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SYMBOLS = r"[#*$%&|<>]"
WORD = r"[^\x20\x09-\x0D]+"

#: The most frequent function words of English, German, French and Spanish.
STOP_WORDS = """
the of and to in is it that was for on are as with be at this have from by or an not
der die das und ist nicht von den dem mit sich für auf ein eine im zu als auch es
le la les des et est un une du que qui dans pour sur par au avec il elle ce
el los las de y en que se del por con una su para al lo como no
""".split()


def words_of(text: Column) -> Column:
    """The words of a text: runs of anything but ASCII white space."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_window_words(words: Column, size: int = 3) -> Column:
    """How many words lie in a window of ``size`` words that occurs twice or more.

    Windows are hashed and sorted with their positions, so equal ones become
    neighbours; the positions found are then measured without counting overlaps twice.
    """
    windows = F.when(F.size(words) >= size, F.transform(
        F.sequence(F.lit(0), F.size(words) - size),
        lambda i: F.struct(F.xxhash64(*[F.get(words, i + k) for k in range(size)]).alias("h"),
                           i.alias("i"))))
    repeated = bind(F.sort_array(windows), _with_equal_neighbour)
    return bind(F.sort_array(F.transform(repeated, lambda x: x["i"])),
                 lambda starts: _covered(starts, size))


def _with_equal_neighbour(ordered: Column) -> Column:
    def is_equal(x: Column, k: Column, step: int) -> Column:
        return F.coalesce(x["h"] == F.get(ordered, k + step)["h"], F.lit(False))

    return F.filter(ordered, lambda x, k: is_equal(x, k, -1) | is_equal(x, k, 1))


def _covered(starts: Column, size: int) -> Column:
    steps = F.transform(starts, lambda p, k: F.least(
        F.lit(size), F.coalesce(F.get(starts, k + 1) - p, F.lit(size))))
    return F.coalesce(F.aggregate(steps, F.lit(0), lambda a, x: a + x), F.lit(0))


def lines_with_words(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))


def stop_word_count(words: Column) -> Column:
    """Words that are stop words as written, or with a capital first letter."""
    forms = sorted({*STOP_WORDS, *(w.capitalize() for w in STOP_WORDS)})
    return F.size(F.filter(words, lambda w: w.isin(forms)))
