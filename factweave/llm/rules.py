"""Quality rules: a table of thresholds compiled into one projection of text ratios.

Nothing here runs Python on the data and nothing shuffles: every document is judged
where it is read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factweave.llm import textstats
from factweave.llm.corpus import read_corpus, whole_text

#: What a document must hold to be kept: ratio, least value, largest value (None: open).
THRESHOLDS = [
    ("chars_per_word", 2.0, 14.0),
    ("symbols_per_word", None, 0.1),
    ("stop_words_per_word", 0.04, None),
    ("repeated_lines_per_line", None, 0.3),
]

RATIOS = {
    "chars_per_word": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_words_per_word": ("n_stop_words", "n_words"),
    "repeated_lines_per_line": ("n_dup_lines", "n_lines"),
}


def compile_rules(thresholds=None) -> Column:
    """One boolean expression that is true where every ratio is within its bounds."""
    tests = []
    for name, low, high in THRESHOLDS if thresholds is None else thresholds:
        above, below = (F.col(c) for c in RATIOS[name])
        ratio = above / F.greatest(below, F.lit(1))
        tests += [ratio >= low] if low is not None else []
        tests += [ratio <= high] if high is not None else []
    return reduce(lambda a, b: a & b, tests, F.lit(True))


def _counts(text: Column, words: Column, lines: Column) -> Column:
    # One struct over bound values: a filter on any count that the optimiser moves below
    # the projection then still splits the text once, not once per word.
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(textstats.SYMBOLS)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": textstats.repeated_window_words(words),
        "n_lines": F.size(lines),
        "n_stop_words": textstats.stop_word_count(words),
    }
    return F.struct(*[count.cast("long").alias(name) for name, count in counts.items()])


def judge(docs: DataFrame, thresholds=None) -> DataFrame:
    """Counts and verdicts per row of ``docs(doc_id, text)``.

    A text fails the base rules with fewer than 50 words, or if more than half of its
    words lie in three-word windows that it repeats; ``kept`` also needs every ratio of
    ``thresholds`` in bounds. A null text counts as empty and is not kept. Repeated rows
    are judged each; further columns are ignored; an empty table gives an empty result.
    """
    text = whole_text()
    counted = docs.select("doc_id", textstats.bind(
        F.struct(textstats.words_of(text).alias("words"),
                 textstats.lines_with_words(text).alias("lines")),
        lambda x: _counts(text, x["words"], x["lines"])).alias("counts")).select(
        "doc_id", "counts.*")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                          "n_repeat_words", failed.alias("base_failed"),
                          (~failed & compile_rules(thresholds)).alias("kept"))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its counts and whether the quality rules keep it."""
    return judge(read_corpus(spark, data_dir, "documents"))
