"""Ranked lexical search of documents for a set of query texts, scoring each distinct bag once.

Only the words of the queries can earn a document points. So a document is reduced to its bag:
how often it holds each of those words. Documents with the same bag and the same length measure
form a class; exact copies always do, and so do many documents that share few words with the
queries. Spark groups them by the hash of the bag and compares the bags themselves. Each class is
scored once and stands in the ranking by its smallest id; the members of the classes that reach
the top are then listed by ascending id.

At most ``k`` classes per query can hold its k best documents: any class ranked before another,
by score and then by smallest id, has at least one document ranked before all of the other's.
For the same reason, no more than the first k members of a class are needed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from math import floor, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factweave.llm.corpus import read_corpus, whole_text
from factweave.session import write_through

K = 50
#: Distinct words of queries that one pass over the documents looks for.
BLOCK_TERMS = 200_000
#: Classes that are scored together.
_CHUNK = 500

# All ASCII characters but digits and letters separate terms; A-Z count as a-z.
_FOLDED = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256)).lower()


def terms_of(text: str) -> list[bytes]:
    """The terms of a text in order, with repeats, in UTF-8."""
    return text.encode("utf-8", "replace").translate(_FOLDED).split()


def _query_blocks(queries: DataFrame) -> Iterator[dict[int, set[bytes]]]:
    """The queries' distinct terms in blocks of bounded size; rows with one id are one query."""
    texts = (queries.where("item_id is not null").groupBy("item_id")
             .agg(F.concat_ws("\n", F.collect_list("text")).alias("text")))
    block, size = {}, 0
    for item, text in texts.orderBy("item_id").toLocalIterator():
        block[item] = set(terms_of(text))
        size += len(block[item])
        if size >= BLOCK_TERMS:
            yield block
            block, size = {}, 0
    if block:
        yield block


def bags_of(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``(doc_id, n, bag)`` for every document with a term.

    ``n`` counts its terms; ``bag`` lists, in order of their numbers, the terms of
    ``vocabulary`` that it holds, each as its number times 2^32 plus its occurrences.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("n long, bag array<long>")
    def bag(texts: pd.Series) -> pd.DataFrame:
        number, rows = shared.value, []
        for text in texts:
            counts = Counter(terms_of(text))
            rows.append((counts.total(), sorted((number[t] << 32) + c for t, c in counts.items()
                                                if t in number)))
        return pd.DataFrame(rows, columns=["n", "bag"])

    return (docs.select("doc_id", bag(whole_text()).alias("found"))
            .select("doc_id", "found.n", "found.bag").where("n > 0"))


class Scorer:
    """Scores of bags for all queries of a block, from the terms' weights."""

    def __init__(self, weights: np.ndarray, queries: list[np.ndarray], k: int):
        """``queries``: for each query the numbers of its terms."""
        self.k, self.width, self.weights = k, len(queries), weights
        terms = np.concatenate([*queries, np.array([], np.int64)]).astype(np.int64)
        owner = np.repeat(np.arange(len(queries)), [len(q) for q in queries])
        self.owners = owner[np.argsort(terms, kind="stable")]
        self.n_owners = np.bincount(terms, minlength=len(weights))
        self.begin = np.cumsum(self.n_owners) - self.n_owners

    def scores(self, m: np.ndarray, bags: list[np.ndarray]) -> np.ndarray:
        """One row per bag, one column per query; exact integers."""
        bag, row = np.concatenate(bags), np.repeat(np.arange(len(bags)), [len(b) for b in bags])
        term, tf = bag >> 32, bag & 0xFFFFFFFF
        points = self.weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * m[row]))
        times = self.n_owners[term]
        within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        query = self.owners[np.repeat(self.begin[term], times) + within]
        total = np.zeros(len(bags) * self.width, np.int64)
        np.add.at(total, np.repeat(row, times) * self.width + query, np.repeat(points, times))
        return total.reshape(len(bags), self.width)

    def best(self, batches: Iterator[pd.DataFrame]) -> pd.DataFrame:
        """The k best classes for each query among all batches of ``(first, hash, m, bag)``."""
        top = np.empty((4, 0), np.int64)  # query, -score, first, hash
        least = np.ones(self.width, np.int64)
        for batch in batches:
            for at in range(0, len(batch), _CHUNK):
                part = batch.iloc[at:at + _CHUNK]
                first, hashed, m = part[["first", "hash", "m"]].to_numpy(np.int64).T
                scores = self.scores(m, list(part["bag"]))
                row, query = np.nonzero(scores >= least)
                top = np.hstack([top, [query, -scores[row, query], first[row], hashed[row]]])
                top = top[:, np.lexsort(top[::-1])]
                begin = np.searchsorted(top[0], np.arange(self.width))
                rank = np.arange(top.shape[1]) - begin[top[0]]
                last = top[:, rank == self.k - 1]
                least[last[0]] = -last[1]
                top = top[:, rank < self.k]
        return pd.DataFrame({"query": top[0], "score": -top[1], "first": top[2], "hash": top[3]})


def _search(docs: DataFrame, block: dict[int, set[bytes]], k: int) -> DataFrame:
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*block.values())))}
    bags, _ = write_through(bags_of(docs, vocabulary), "lexical-bags")
    n_docs, n_terms = bags.agg(F.count(F.lit(1)), F.sum("n")).first()
    weights = np.zeros(len(vocabulary), np.int64)
    # One row per term of the block, whatever the number of documents.
    for term, df in (bags.select(F.explode("bag").alias("t")).groupBy(F.shiftright("t", 32))
                     .agg(F.count(F.lit(1))).toLocalIterator()):
        weights[term] = floor(1000 * log((2 * n_docs + 2) / (2 * df + 1)))
    measured = (bags.where("doc_id is not null and size(bag) > 0")
                .withColumn("m", F.expr(f"50 + (50 * n * {n_docs}L) div {n_terms or 1}L"))
                .withColumn("hash", F.xxhash64("m", "bag")))
    classes = measured.groupBy("hash", "m", "bag").agg(F.min("doc_id").alias("first"))
    items = sorted(block)
    scorer = docs.sparkSession.sparkContext.broadcast(
        Scorer(weights, [np.array([vocabulary[t] for t in block[i]], np.int64) for i in items], k))
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "first", "hash")
    chosen = (classes.select("first", "hash", "m", "bag")
              .mapInPandas(lambda batches: iter([scorer.value.best(batches)]),
                           "query long, score long, first long, hash long")
              .withColumn("at", F.row_number().over(by_score)).where(F.col("at") <= k).drop("at"))
    chosen, _ = write_through(chosen, "lexical-classes")
    by_id = Window.partitionBy("first", "hash").orderBy("doc_id")
    wanted = classes.join(chosen.select("first", "hash").distinct(), ["first", "hash"])
    members = (measured.join(wanted, ["hash", "m", "bag"]).select("first", "hash", "doc_id")
               .withColumn("at", F.row_number().over(by_id)).where(F.col("at") <= k).drop("at"))
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    names = F.array(*[F.lit(i).cast("long") for i in items])
    return (chosen.join(members, ["first", "hash"]).withColumn("rank", F.row_number().over(ranked))
            .where(F.col("rank") <= k)
            .select(F.get(names, F.col("query").cast("int")).alias("item_id"), "rank", "doc_id", "score"))


def ranked_documents(docs: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the k best documents for each query text.

    With N documents that have a term, L terms in all of them, n terms in one and df documents
    that hold a term, a term weighs ``floor(1000 * ln((2N + 2) / (2df + 1)))`` and a document
    measures ``m = 50 + 50nN div L``. Its score is the sum over the query's distinct terms of
    ``weight * (10^9 tf div (1000 tf + 20m))``, in whole numbers; equal ones rank by doc_id.

    Null texts have no terms. Every row counts as a document, also a repeated one; rows without
    doc_id count but aren't listed. Rows with one item_id are one query; those without are left
    out. Documents with score 0 aren't listed. Further columns are ignored.
    """
    found = [_search(docs, block, k) for block in _query_blocks(queries)]
    return reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame(
        [], "item_id long, rank int, doc_id long, score long")


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by its words."""
    return ranked_documents(read_corpus(spark, data_dir, "documents"),
                            read_corpus(spark, data_dir, "benchmark"))
