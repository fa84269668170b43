"""Spelling variants: words of a corpus that are one letter apart, grouped by their common form.

Words near each other are found by composing automata: the acceptor of the vocabulary, a
transducer that makes one edit, and the acceptor again. A path through the composition reads a
word on one side and writes a near one on the other. Before and after its edit a path reads what
it writes, so the composition falls into parts that share nothing: one for each text around a
segment of the word, within which the edit lies. At first a word has two segments, its halves.
Spark groups the words by the rest around each segment, and a task composes the small, minimised
acceptors of one group at a time. Groups of too many words are dealt anew, with each segment
halved again, down to single letters; so no task meets an unbounded group and no word is left out.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factweave.llm.corpus import read_corpus, whole_text
from factweave.session import write_through

LEAST_LETTERS = 7
LEAST_COUNT = 2
#: A word counts as a variant of a near one that occurs this many times as often.
DOMINANCE = 10
#: One letter is dropped from about one in so many runs, to plant slips of known origin.
SLIP_EVERY = 31
#: Most words that are composed at once.
GROUP_WORDS = 1000

_GROUP = ["short", "start", "stop", "rest"]
# In Latin-1, letters are kept, A-Z as a-z, and all else separates them.
_FOLDED = bytes(c if c >= 0xC0 or c < 128 and chr(c).isalpha() else 32 for c in range(256)).lower()


def runs_of(text: str) -> list[bytes]:
    """The runs of Latin letters of a text in order, with repeats, in Latin-1."""
    return text.encode("latin-1", "replace").translate(_FOLDED).split(b" ")


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts: Counter[bytes] = Counter()
        for doc_id, text in batch.itertuples(index=False):
            head = crc32(f"{doc_id}:".encode())
            for run, n in Counter(r for r in runs_of(text) if len(r) >= LEAST_LETTERS).items():
                h = crc32(run if run.isascii() else run.decode("latin-1").encode(), head)
                if h % SLIP_EVERY == 0:
                    at = h % len(run)
                    run = run[:at] + run[at + 1:]
                counts[run] += n
        yield pd.DataFrame([(w.decode("latin-1"), n) for w, n in counts.items()
                            if len(w) >= LEAST_LETTERS], columns=["word", "n"])


def vocabulary(docs: DataFrame) -> DataFrame:
    """``(word, n)``: the corpus's words of enough letters and occurrences.

    A run of letters from which ``crc32(<doc_id>:<run>)`` drops a letter counts as what is left.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return (docs.select(doc_id, whole_text()).mapInPandas(_count_words, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT))


class Acceptor:
    """The minimal automaton of some words: ``arcs[state]`` maps letters to states."""

    def __init__(self, words: list[str]):
        """``words``: distinct and in ascending order."""
        self.arcs: list[dict[str, int]] = []
        self.final: list[bool] = []
        self.known: dict[tuple, int] = {}
        path: list[tuple[dict[str, int], bool]] = [({}, False)]
        last = ""
        for word in [*words, None]:
            shared = 0
            if word is not None:
                while shared < len(last) and last[shared] == word[shared]:
                    shared += 1
            # What lies beyond the shared letters is complete: equal states become one.
            for at in range(len(last), shared, -1):
                state = self._state(*path.pop())
                path[-1][0][last[at - 1]] = state
            if word is not None:
                path.extend(({}, False) for _ in range(len(word) - shared))
                path[-1] = (path[-1][0], True)
                last = word
        self.start = self._state(*path.pop())

    def _state(self, arcs: dict[str, int], final: bool) -> int:
        key = (final, *arcs.items())
        if key not in self.known:
            self.known[key] = len(self.arcs)
            self.arcs.append(arcs)
            self.final.append(final)
        return self.known[key]


def one_edit_pairs(words: list[str]) -> Iterator[tuple[str, str]]:
    """Each two of ``words`` that differ by one replaced or one inserted letter, once.

    ``words`` are distinct and sorted; of a pair with an insertion the shorter comes first.
    Follows the accepting paths of the acceptor composed with the edit and with itself: up to the
    edit both sides are in one state, then each goes its own way over equal letters. An insertion
    is followed at its last possible place only, so the letter read next differs from it.
    """
    machine = Acceptor(words)
    arcs, final = machine.arcs, machine.final
    before, after = [(machine.start, "")], []
    while before:
        state, text = before.pop()
        seen: list[tuple[str, int]] = []
        for b, q in arcs[state].items():
            before.append((q, text + b))
            onward = arcs[q]
            for a, p in seen:
                if p == q or final[p] and final[q] or not onward.keys().isdisjoint(arcs[p]):
                    after.append((p, q, text + a, text + b))
            seen.append((b, q))
            if final[state] and final[q]:
                yield text, text + b
            for c in onward.keys() & arcs[state].keys():
                if c != b:
                    after.append((arcs[state][c], onward[c], text + c, text + b + c))
        while after:
            p, q, read, written = after.pop()
            if final[p] and final[q]:
                yield read, written
            onward = arcs[q]
            for c, next_ in arcs[p].items():
                if c in onward:
                    after.append((next_, onward[c], read + c, written + c))


def _compose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per word of a group: how many words are near it there, and the most frequent of them."""
    for batch in batches:
        found = []
        for short, start, stop, words, counts in batch.itertuples(index=False):
            n = dict(zip(words, counts))
            whole = {w[start:stop + len(w) - short]: w for w in words}
            near = defaultdict(list)
            for read, written in one_edit_pairs(sorted(whole)):
                a, b = whole[read], whole[written]
                # Two words of the longer kind belong to another group; an insertion behind the
                # segment belongs to the next one.
                if len(a) > short or stop < short and written.startswith(read):
                    continue
                near[a].append(b)
                near[b].append(a)
            for word, others in near.items():
                best = min(others, key=lambda w: (-n[w], w))
                found.append((word, len(others), best, n[best]))
        yield pd.DataFrame(found, columns=["word", "n_near", "near", "near_n"])


def _segments(words: DataFrame) -> DataFrame:
    """Each word under its two halves, for pairs in which it is the shorter or the longer one."""
    lengths = F.array(F.length("word"), F.length("word") - 1)
    half = F.floor(F.col("short") / 2).cast("int")
    return (words.select("word", "n", F.explode(lengths).alias("short"))
            .where(F.col("short") >= LEAST_LETTERS)
            .select("word", "n", "short", F.explode(F.array(
                F.struct(F.lit(0).alias("start"), half.alias("stop")),
                F.struct(half.alias("start"), F.col("short").alias("stop")))).alias("at"))
            .select("word", "n", "short", "at.start", "at.stop"))


def _halved(groups: DataFrame) -> DataFrame:
    middle = F.floor((F.col("start") + F.col("stop")) / 2).cast("int")
    return (groups.select("word", "n", "short", F.explode(F.array(
        F.struct("start", middle.alias("stop")), F.struct(middle.alias("start"), "stop"))).alias("at"))
        .select("word", "n", "short", "at.start", "at.stop"))


def near_words(words: DataFrame, group_words: int = GROUP_WORDS) -> DataFrame:
    """``(word, n_near, near, near_n)`` for each of ``words(word, n)`` that has a near one.

    ``near`` is the most frequent word at one edit, of equal ones the smallest.
    """
    parts, todo = [], _segments(words)
    while True:
        # The text around the segment; the words' lengths tell where it continues.
        beyond = F.col("stop") + F.length("word") - F.col("short")
        rest = F.concat(F.substring("word", F.lit(1), F.col("start")), F.lit(" "),
                        F.substring("word", beyond + 1, F.length("word")))
        keyed = todo.withColumn("rest", rest)
        sizes = keyed.groupBy(*_GROUP).agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        groups, _ = write_through(keyed.join(sizes, _GROUP), "variant-groups")
        fits = (F.col("size") <= group_words) | (F.col("stop") - F.col("start") <= 1)
        parts.append(groups.where(fits).groupBy(*_GROUP)
                     .agg(F.collect_list(F.struct("word", "n")).alias("own"))
                     .select("short", "start", "stop", "own.word", "own.n")
                     .mapInPandas(_compose, "word string, n_near long, near string, near_n long"))
        if groups.where(~fits).isEmpty():
            break
        todo = _halved(groups.where(~fits))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return (found.groupBy("word")
            .agg(F.sum("n_near").alias("n_near"),
                 F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
            .select("word", "n_near", "best.near", (-F.col("best.n")).alias("near_n")))


def with_roots(forms: DataFrame) -> DataFrame:
    """Adds ``root``: where the chain of ``form`` from ``word`` on ends.

    A form is at least ten times as frequent as its variant, so chains are short. Each pass
    doubles the steps taken.
    """
    steps, _ = write_through(forms.where("form is not null").select("word", F.col("form").alias("root")),
                             "variant-roots")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        if steps.join(onward, "root", "left_semi").isEmpty():
            break
        steps, _ = write_through(steps.join(onward, "root", "left").select(
            "word", F.coalesce("beyond", "root").alias("root")), "variant-roots")
    return forms.join(steps, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(docs: DataFrame, group_words: int = GROUP_WORDS) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)``: each word with the form it is a variant of.

    Words are the runs of Latin letters of all texts, in lower case, with at least seven letters
    and two occurrences ``n``; from about one run in 31, chosen by its document and text, a letter
    is dropped. ``n_near`` counts the words at one inserted, deleted or replaced letter. ``form``
    is the most frequent of these (of equal ones the smallest) if it occurs at least ten times
    as often as the word, else null; ``root`` follows forms to the last one.

    Null texts have no words. Every row counts, also a repeated one. Further columns are ignored.
    """
    words, _ = write_through(vocabulary(docs), "variant-words")
    near = near_words(words, group_words)
    is_form = F.col("near_n") >= DOMINANCE * F.col("n")
    forms, _ = write_through(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n")),
        "variant-forms")
    return with_roots(forms).select("word", "form", "root", "n", "n_near", "form_n")


def variants_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of all documents with the more common words they are variants of."""
    return spelling_variants(read_corpus(spark, data_dir, "documents"))
