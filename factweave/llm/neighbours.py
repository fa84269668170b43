"""Nearest neighbours of vectors: a vantage-point tree per shard, pruned by the triangle inequality.

Vectors are dealt into shards of bounded size by their id. In each shard a binary tree splits
them by their distance to a vantage point, one half inside, one half outside. For a query at
distance ``d`` from a vantage point whose inner half reaches out to ``r``, nothing inside is
nearer than ``d - r``; the like holds for the outer half. A leaf is skipped if that bound, times
``factor``, exceeds the distance of the k-th neighbour found so far. Factor one skips only what
cannot matter, so the search is exact; a larger one skips more and may miss some.

Queries are dealt into blocks of bounded size, and every block meets every shard in a group of its
own, so neither side is ever held whole, nor sent to all executors. A group answers with its k
nearest, and the k nearest of those are the result. Vectors travel once for each block and queries
once for each shard, as they were stored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factweave.llm.corpus import read_corpus

K = 10
FACTOR = 6.0
SHARD_VECTORS = 16384
BLOCK_QUERIES = 16384
LEAF_VECTORS = 128
#: Distances from a matrix product are off by less than this, relative to the vectors' lengths.
_SLACK = 1e-9

_FOUND = "query_id long, vec_id long, score double"


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, v)``: the finite, non-zero vectors."""
    odd = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.select("vec_id", F.col("embedding").alias("v"))
            .where("vec_id is not null and v is not null")
            .where(~odd & F.exists("v", lambda x: x != 0)))


def _parts(vectors: DataFrame, rows: int) -> int:
    return max(1, -(-vectors.count() // rows))


def _dealt(vectors: DataFrame, part: str, parts: int, other: str, others: int) -> DataFrame:
    """The vectors in one of ``parts`` parts, chosen by their id, once for each of ``others``."""
    return usable_vectors(vectors).select(
        F.size("v").alias("dim"), F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias(part),
        F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other), "vec_id", "v")


def _arrays(group: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and their vectors; of an id's vectors the smallest counts."""
    points = np.stack(group["v"].to_numpy()).astype(np.float64)
    ids = group["vec_id"].to_numpy(np.int64)
    order = np.lexsort((*points.T[::-1], ids))
    ids = ids[order]
    order = order[np.append(True, ids[1:] != ids[:-1])]
    return group["vec_id"].to_numpy(np.int64)[order], points[order]


def _squares(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared distances of all rows of ``a`` and ``b``, nearly exact, and their largest error."""
    size = (a * a).sum(1)[:, None] + (b * b).sum(1)
    return np.maximum(size - 2 * a @ b.T, 0), _SLACK * size


def _edges(n: int, levels: int) -> np.ndarray:
    """Where the parts begin and end after halving ``n`` rows ``levels`` times."""
    edges = np.array([0, n])
    for _ in range(levels):
        edges = np.sort(np.append(edges, (edges[1:] + edges[:-1]) // 2))
    return edges


def plant_tree(ids: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, ...]:
    """Ids and points in leaf order, then per node its vantage point and the halves' bounds."""
    levels = max(0, int(np.ceil(np.log2(len(ids) / LEAF_VECTORS))))
    vantages, inner, outer = [], [], []
    order = np.arange(len(ids))
    for level in range(levels):
        edges = _edges(len(ids), level)
        for lo, hi in zip(edges, edges[1:]):
            own = points[order[lo:hi]]
            far = own[np.argmax(((own - own[0]) ** 2).sum(1))]
            apart = np.sqrt(((own - far) ** 2).sum(1))
            nearest = np.argsort(apart, kind="stable")
            order[lo:hi] = order[lo:hi][nearest]
            half = (lo + hi) // 2 - lo
            vantages.append(far)
            inner.append(apart[nearest[half - 1]])
            outer.append(apart[nearest[half]])
    return ids[order], points[order], np.array(vantages), np.array(inner), np.array(outer)


def search_tree(tree: tuple[np.ndarray, ...], query_ids: np.ndarray, queries: np.ndarray,
                k: int, factor: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query's row, id, distance)`` of the k nearest points found for each query."""
    ids, points, vantages, inner, outer = tree
    levels = (len(inner) + 1).bit_length() - 1
    bound = np.zeros((len(queries), 1))
    for level in range(levels):
        node = slice(2 ** level - 1, 2 ** (level + 1) - 1)
        square, error = _squares(queries, vantages[node])
        inside = np.sqrt(np.maximum(square - error, 0)) - inner[node]
        outside = outer[node] - np.sqrt(square + error)
        bound = np.maximum(np.repeat(bound, 2, axis=1),
                           np.stack([inside, outside], axis=2).reshape(len(queries), -1))
    edges = _edges(len(ids), levels)
    near = np.full((len(queries), k), np.inf)
    near_ids = np.full((len(queries), k), np.iinfo(np.int64).max)

    def visit(leaf: int, rows: np.ndarray) -> None:
        own, own_ids = points[edges[leaf]:edges[leaf + 1]], ids[edges[leaf]:edges[leaf + 1]]
        square, error = _squares(queries[rows], own)
        square[own_ids == query_ids[rows][:, None]] = np.inf
        least = near[rows, -1] ** 2
        if len(own) > k:
            least = np.minimum(least, np.partition(square + error, k - 1, axis=1)[:, k - 1])
        at, found = np.nonzero((square - error <= least[:, None]) & (square < np.inf))
        if not len(at):
            return
        apart = np.sqrt(((queries[rows[at]] - own[found]) ** 2).sum(1))
        touched = np.unique(at)
        row = np.concatenate([np.repeat(touched, k), at])
        apart = np.concatenate([near[rows[touched]].ravel(), apart])
        named = np.concatenate([near_ids[rows[touched]].ravel(), own_ids[found]])
        order = np.lexsort((named, apart, row))
        begins = np.searchsorted(row[order], touched)
        best = order[begins[:, None] + np.arange(k)]
        near[rows[touched]], near_ids[rows[touched]] = apart[best], named[best]

    # The most promising leaf first, so that the others are held against a good distance.
    first = bound.argmin(axis=1)
    for leaf in range(len(edges) - 1):
        if len(rows := np.flatnonzero(first == leaf)):
            visit(leaf, rows)
    for leaf in range(len(edges) - 1):
        open_ = (factor * bound[:, leaf] <= near[:, -1]) & (first != leaf)
        if len(rows := np.flatnonzero(open_)):
            visit(leaf, rows)
    row, rank = np.nonzero(near < np.inf)
    return row, near_ids[row, rank], near[row, rank]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = K,
                       factor: float = FACTOR) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the k nearest vectors found for each query.

    Both tables have ``vec_id`` and ``embedding``; further columns are ignored. ``score`` is the
    Euclidean distance in double precision; equal ones rank by ``vec_id``. A vector isn't its own
    neighbour: rows with the query's id are left out. Rows without id and vectors that are null,
    empty, zero or hold null or non-finite numbers take no part; only vectors of one length are
    compared. Of several vectors with one id the smallest counts. Fewer candidates than k give
    fewer rows, empty tables none.
    """
    shards, blocks = _parts(vectors, SHARD_VECTORS), _parts(queries, BLOCK_QUERIES)
    pair = ["dim", "shard", "block"]

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if shard.empty or block.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        query_ids, points = _arrays(block)
        at, ids, apart = search_tree(plant_tree(*_arrays(shard)), query_ids, points, k, factor)
        return pd.DataFrame({"query_id": query_ids[at], "vec_id": ids, "score": apart})

    found = (_dealt(vectors, "shard", shards, "block", blocks).groupBy(*pair)
             .cogroup(_dealt(queries, "block", blocks, "shard", shards).groupBy(*pair))
             .applyInPandas(search, _FOUND))
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def neighbours_of_every_hundredth(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of each one whose id is divisible by 100."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
