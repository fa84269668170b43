"""Language-model scores of documents by stupid backoff, as counts joined to word pairs.

The corpus itself is the model: a table partitioned by hash counts how often each word and
each pair of neighbouring words occurs in all documents. Every word of a document is scored
against it. A pair seen often enough scores its share of its first word's count; a rarer
one falls back to the word's own share, times a fixed factor. A document's score is the
mean logarithm over its words.

Words and pairs travel in blocks, not as a row each. A block is a run of documents that
names each of its distinct words and pairs once, so a frequent word is one entry a block
and no bucket of the count table gets more than its share. The table answers a block with
counts in the order in which the block asked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, IntegerType, LongType, StructField,
                               StructType)

from factweave.llm import textstats
from factweave.llm.corpus import read_corpus, whole_text
from factweave.session import write_through

BACKOFF = 0.4
#: Pairs that occur less often in the corpus say nothing and fall back to single words.
LEAST_PAIRS = 2
#: Most words in a block, and words of the corpus for each bucket of the count table.
BLOCK_WORDS = 2_000_000
BUCKET_WORDS = 500_000
#: Stands before the first word of each document in place of a word's hash. It is not 0, which
#: would make the hash of a pair the hash of its second word.
START = np.uint64(1)

ASKED = "block long, kind int, bucket long, grams binary, n binary"
ANSWERED = "block long, kind int, bucket long, n binary"


def score_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, score)`` for each doc_id of ``docs(doc_id, text)``.

    Texts without words, null ones included, have no score. Rows that share a doc_id are
    scored as one document. Case is ignored, as are further columns.
    """
    id_type = docs.schema["doc_id"].dataType
    words = F.transform(textstats.words_of(F.lower(whole_text())), lambda w: F.xxhash64(w))
    hashed = docs.select("doc_id", F.concat(F.array(F.lit(int(START)).cast("long")), words))
    blocks, _ = write_through(hashed.mapInArrow(_to_blocks, StructType([
        StructField("block", LongType()), StructField("n_words", LongType()),
        StructField("doc_ids", ArrayType(id_type)), StructField("lengths", ArrayType(IntegerType())),
        StructField("vocabulary", BinaryType()), StructField("places", BinaryType())])), "word-blocks")
    total = blocks.agg(F.sum("n_words")).first()[0] or 0
    buckets = total // BUCKET_WORDS + 1

    asked = blocks.select("block", "vocabulary", "places").mapInArrow(
        lambda batches: _ask(batches, buckets), ASKED)
    counted = asked.groupBy("bucket").applyInArrow(_count, ANSWERED)
    parts = blocks.groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(
        lambda block, counts: _score(block, counts, total),
        StructType([StructField("doc_id", id_type)]).add("n", "long").add("s", "double"))
    return (parts.groupBy("doc_id").agg(F.sum("n").alias("n_words"), F.sum("s").alias("s"))
            .select("doc_id", "n_words", F.when(F.col("n_words") > 0, F.col("s") / F.col("n_words"))
                    .alias("score")))


def _pack(values: np.ndarray) -> bytes:
    """Compressed numbers, their bytes of equal rank side by side, as many of those are zero."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def _unpack(data: pa.BinaryScalar, dtype: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data.as_buffer()), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(dtype).itemsize, -1).T).view(dtype).ravel()


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut documents, given as lists of hashes, into blocks; a long one may span several.

    ``places`` says for each hash where it stands in the block's vocabulary. It begins with
    the hash before the block, so that no pair is lost at a cut.
    """
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        lists = batch.column(1)
        hashes = lists.flatten().to_numpy().view(np.uint64)
        ends = np.cumsum(lists.value_lengths().to_numpy())
        n_blocks = -(-len(hashes) // BLOCK_WORDS)
        cuts = [i * len(hashes) // n_blocks for i in range(n_blocks + 1)]
        for start, stop in zip(cuts, cuts[1:]):
            first, last = np.searchsorted(ends, [start, stop - 1], "right")
            lengths = np.diff(np.minimum(ends[first:last + 1], stop), prepend=start)
            vocabulary, places = np.unique(hashes[max(start - 1, 0):stop], return_inverse=True)
            if start == 0:
                places = np.append(places[0], places)
            yield pa.RecordBatch.from_arrays([
                pa.array([block]), pa.array([int(np.count_nonzero(hashes[start:stop] != START))]),
                pa.ListArray.from_arrays(pa.array([0, len(lengths)], pa.int32()),
                                         batch.column(0).slice(first, len(lengths))),
                pa.array([lengths.astype(np.int32)], pa.list_(pa.int32())),
                pa.array([_pack(vocabulary)]), pa.array([_pack(places.astype(np.uint32))]),
            ], names=["block", "n_words", "doc_ids", "lengths", "vocabulary", "places"])
            block += 1


def _pairs(vocabulary: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A hash for each word of a block together with the one before it."""
    words = vocabulary[places]
    return words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]


def _ask(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Each block's distinct words (kind 1) and pairs (kind 2), sorted and cut by bucket."""
    edges = np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64)
    for batch in batches:
        for row in range(batch.num_rows):
            block = batch.column(0)[row].as_py()
            vocabulary = _unpack(batch.column(1)[row], np.uint64)
            places = _unpack(batch.column(2)[row], np.uint32)
            singles = np.bincount(places[1:], minlength=len(vocabulary))
            for kind, (grams, n) in ((1, (vocabulary, singles)),
                                     (2, np.unique(_pairs(vocabulary, places), return_counts=True))):
                cuts = [0, *np.searchsorted(grams, edges), len(grams)]
                filled = [(i, a, b) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
                yield pa.RecordBatch.from_arrays([
                    pa.array([block] * len(filled), pa.int64()),
                    pa.array([kind] * len(filled), pa.int32()),
                    pa.array([i for i, _, _ in filled], pa.int64()),
                    pa.array([_pack(np.diff(grams[a:b], prepend=np.uint64(0))) for _, a, b in filled], pa.binary()),
                    pa.array([_pack(n[a:b].astype(np.uint32)) for _, a, b in filled], pa.binary()),
                ], names=["block", "kind", "bucket", "grams", "n"])


def _count(asked: pa.Table) -> pa.Table:
    """Sum one bucket's counts over all blocks; answer each block in its own order."""
    grams = [np.cumsum(_unpack(g, np.uint64)) for g in asked["grams"]]
    own = np.concatenate([_unpack(n, np.uint32) for n in asked["n"]])
    _, places = np.unique(np.concatenate(grams), return_inverse=True)
    summed = np.bincount(places, weights=own).astype(np.uint64)[places]
    answers = np.split(summed, np.cumsum([len(g) for g in grams])[:-1])
    return asked.select(["block", "kind", "bucket"]).append_column(
        "n", pa.array([_pack(a) for a in answers], pa.binary()))


def _score(block: pa.Table, counts: pa.Table, total: int) -> pa.Table:
    """Words and summed log scores of each document, or part of one, in a block."""
    counts = counts.sort_by([("kind", "ascending"), ("bucket", "ascending")])
    n = {kind: np.concatenate([_unpack(c, np.uint64) for k, c in zip(
        counts["kind"].to_pylist(), counts["n"]) if k == kind]) for kind in (1, 2)}
    vocabulary = _unpack(block["vocabulary"][0], np.uint64)
    places = _unpack(block["places"][0], np.uint32)
    pair_n = n[2][np.unique(_pairs(vocabulary, places), return_inverse=True)[1]]
    is_word, is_first = vocabulary[places[1:]] != START, vocabulary[places[:-1]] == START
    log_n = np.log(np.maximum(n[1], 1))
    alone = log_n[places[1:]] - np.log(max(total, 1)) + np.where(is_first, 0.0, np.log(BACKOFF))
    scores = np.where(is_first | (pair_n < LEAST_PAIRS), alone, np.log(pair_n) - log_n[places[:-1]])
    starts = np.cumsum([0, *block["lengths"][0].as_py()])[:-1]
    return pa.table({"doc_id": block["doc_ids"].chunk(0).flatten(),
                     "n": np.add.reduceat(is_word.astype(np.int64), starts),
                     "s": np.add.reduceat(np.where(is_word, scores, 0.0), starts)})


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its mean log score under the corpus's own word-pair model."""
    return score_documents(read_corpus(spark, data_dir, "documents"))
