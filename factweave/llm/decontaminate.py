"""Benchmark passages in documents, also with edits, by the q-gram lemma.

A passage of n letters that occurs with at most e edits shares at least
``n + 1 - q * (e + 1)`` of its q-grams with the text, on diagonals that lie within e of
each other. So the scan counts shared q-grams in overlapping diagonal bands, wide enough
that one band holds them all; only regions that reach the bound are aligned, and only
within their band. Case, white space and punctuation are ignored.

The passages go to the executors in blocks of bounded size; every block is held against
all documents where they are read, without a shuffle.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factweave.llm.corpus import read_corpus, whole_text

Q = 8
EDIT_SHARE = 0.08
#: Passages with fewer letters and digits count only where they stand as whole words, unchanged.
SHORT_LETTERS = 30
#: Letters of passages held against the documents in one pass.
BLOCK_LETTERS = 4_000_000
_FILTER_BITS = 22
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@cache
def _folded() -> np.ndarray:
    """For each code point its lower-case letter or digit, or 0 for anything else."""
    table = np.zeros(sys.maxunicode + 1, dtype=np.uint32)
    for i in range(0x20000):
        if chr(i).isalnum():
            low = chr(i).lower()
            table[i] = ord(low) if len(low) == 1 else i
    table[0x20000:0x32000] = np.arange(0x20000, 0x32000)
    return table


def letters(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The letters and digits of a text in lower case, and where each stands."""
    folded = _folded()[np.frombuffer(text.encode("utf-32-le", "replace"), dtype="<u4")]
    at = np.flatnonzero(folded)
    return folded[at], at


def gram_hashes(codes: np.ndarray) -> np.ndarray:
    """A hash of each q-gram, doubling the length of the hashed pieces (q = 8)."""
    h = codes.astype(np.uint64)
    for step in (1, 2, 4):
        if len(h) <= step:
            return h[:0]
        h = h[:-step] * _MULTIPLIER + (h[step:] ^ (h[step:] >> np.uint64(29)))
    return h * _MULTIPLIER


class PassageIndex:
    """The q-grams of some passages, with where they stand."""

    def __init__(self, passages: list[tuple[int, str]]) -> None:
        self.items = [(item, letters(text)[0]) for item, text in passages]
        grams = [gram_hashes(codes) for _, codes in self.items]
        sizes = [len(g) for g in grams]
        hashes = np.concatenate([*grams, np.zeros(0, np.uint64)])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.owner = np.repeat(np.arange(len(grams)), sizes)[order]
        self.offset = np.concatenate([*map(np.arange, sizes), np.zeros(0, int)])[order]
        self.known = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.known[hashes >> np.uint64(64 - _FILTER_BITS)] = True
        n = np.array([len(codes) for _, codes in self.items], dtype=np.int64)
        self.budget = np.minimum(n * EDIT_SHARE, np.maximum((n - Q) // Q, 0)).astype(np.int64)
        self.budget[n < SHORT_LETTERS] = 0
        self.bound = np.maximum(n + 1 - Q * (self.budget + 1), 1)

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """``(item_id, start, end, edits)`` of each passage in a text, best place only."""
        codes, at = letters(text)
        hashes = gram_hashes(codes)
        place = np.flatnonzero(self.known[hashes >> np.uint64(64 - _FILTER_BITS)])
        first = np.searchsorted(self.hashes, hashes[place], "left")
        count = np.searchsorted(self.hashes, hashes[place], "right") - first
        if not count.any():
            return []
        place, first, count = (x[count > 0] for x in (place, first, count))
        entry = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        owner = self.owner[entry]
        diagonal = np.repeat(place, count) - self.offset[entry] + (1 << 20)
        step = 2 * self.budget[owner] + 1  # bands are two steps wide and overlap by one
        best: dict[int, tuple[int, int, int]] = {}
        for shift in (0, 1):
            band = (diagonal // step + shift) // 2
            key, shared = np.unique(owner * (1 << 42) + band, return_counts=True)
            item, band = key >> 42, key & ((1 << 42) - 1)
            for k in np.flatnonzero(shared >= self.bound[item]):
                i, wide = int(item[k]), int(2 * self.budget[item[k]] + 1)
                if i in best and best[i][0] == 0:
                    continue
                low = (2 * int(band[k]) - shift) * wide - (1 << 20)
                hit = align(self.items[i][1], codes, low, low + 2 * wide - 1, int(self.budget[i]))
                if hit and len(self.items[i][1]) < SHORT_LETTERS:
                    hit = _whole_words(self.items[i][1], codes, at)
                if hit and (i not in best or hit[0] < best[i][0]):
                    best[i] = hit
        return [(self.items[i][0], int(at[start]), int(at[end - 1]) + 1, edits)
                for i, (edits, start, end) in sorted(best.items())]


def _whole_words(passage: np.ndarray, codes: np.ndarray, at: np.ndarray):
    """``(0, start, end)`` of the first unchanged place with no letter or digit beside it."""
    n, size, text = len(passage), codes.itemsize, codes.tobytes()
    place = text.find(passage.tobytes())
    while place >= 0:
        start, odd = divmod(place, size)
        if not odd and (start == 0 or at[start - 1] < at[start] - 1) and (
                start + n == len(at) or at[start + n] > at[start + n - 1] + 1):
            return 0, start, start + n
        place = text.find(passage.tobytes(), place + 1)
    return None


def align(passage: np.ndarray, codes: np.ndarray, low: int, high: int, budget: int):
    """``(edits, start, end)`` of the passage on diagonals low..high, or None beyond the budget."""
    near = codes[max(0, low):high + len(passage)]
    exact = near.tobytes().find(passage.tobytes())
    if exact >= 0 and exact % codes.itemsize == 0:
        start = max(0, low) + exact // codes.itemsize
        return 0, start, start + len(passage)
    found = _last_row(passage, codes, low, high, budget)
    if found is None:
        return None
    edits, end = found
    n, m = len(passage), len(codes)
    # The same backwards, from the known end, gives the start.
    back = _last_row(passage[::-1], codes[:end][::-1], -budget, budget, budget, anchored=True)
    return edits, end - (back[1] if back else min(n, end)), end


def _last_row(passage, codes, low, high, budget, anchored=False):
    low, high = low - budget, high + budget
    columns = np.arange(low, high + 1)
    far = len(passage) + len(codes) + 1
    row = np.where((columns >= 0) & (columns <= len(codes)), np.abs(columns) if anchored else 0, far)
    steps = np.arange(len(columns))
    padded = np.concatenate([np.zeros(max(0, -low), codes.dtype), codes[max(0, low):],
                             np.zeros(len(passage) + len(columns), codes.dtype)])
    for i, letter in enumerate(passage):
        row_next = row + (padded[i:i + len(columns)] != letter)
        row_next[:-1] = np.minimum(row_next[:-1], row[1:] + 1)
        row = np.minimum.accumulate(row_next - steps) + steps
        if row.min() > budget:
            return None
    ends = columns + len(passage)
    row = np.where((ends > 0) & (ends <= len(codes)), row, far)
    k = int(row.argmin())
    return (int(row[k]), int(ends[k])) if row[k] <= budget else None


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for item, text in benchmark.select("item_id", whole_text()).toLocalIterator():
        n = sum(c.isalnum() for c in text)
        if n >= Q:
            block.append((item, text))
            size += n
        if size >= BLOCK_LETTERS:
            yield block
            block, size = [], 0
    if block:
        yield block


FOUND = "doc_id string, item_id long, start long, end long, edits int"


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, start, end, edits)``: each document that holds a passage.

    One row per document and passage, with its best place in code points. Passages of fewer than
    30 letters and digits must stand unchanged between word borders; those of fewer than eight are
    no evidence of a leak and are left out. Rows without doc_id are searched as well. Null texts
    count as empty and match nothing; repeated rows give repeated results; further columns
    are ignored. Without documents or passages the result is empty.
    """
    spark = docs.sparkSession

    def scan(block) -> DataFrame:
        shared = spark.sparkContext.broadcast(block)

        def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            index = PassageIndex(shared.value)
            for batch in batches:
                yield pd.DataFrame([(doc, *hit) for doc, text in batch.itertuples(index=False)
                                    for hit in index.find(text)],
                                   columns=["doc_id", "item_id", "start", "end", "edits"])

        # Ids pass as text, since pandas rounds large numbers in a column that also has nulls.
        return docs.select(F.col("doc_id").cast("string"), whole_text().alias("text")
                           ).mapInPandas(found, FOUND)

    return reduce(DataFrame.unionByName, map(scan, _blocks(benchmark)),
                  spark.createDataFrame([], FOUND)).withColumn("doc_id", F.col("doc_id").cast("long"))


def benchmark_leaks_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark passages found in documents, with where and how exactly."""
    return benchmark_leaks(read_corpus(spark, data_dir, "documents"),
                           read_corpus(spark, data_dir, "benchmark"))
