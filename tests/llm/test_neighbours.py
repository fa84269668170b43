"""Vector search agrees with comparing every query to every vector."""

from __future__ import annotations

import math
import random

from factweave.llm import neighbours
from factweave.llm.corpus import read_corpus

SCHEMA = "vec_id bigint, embedding array<float>, score string, shard int"


def brute(rows, k: int):
    points = {}
    for vec_id, v, *_ in rows:
        if vec_id is None or not v or any(x is None or not math.isfinite(x) for x in v) or not any(v):
            continue
        points[vec_id] = min(points.get(vec_id, v), v)
    return {(q, rank, c): d for q, v in points.items() if q % 100 == 0
            for rank, (d, c) in enumerate(sorted(
                (math.dist(v, w), c) for c, w in points.items() if c != q and len(w) == len(v))[:k], 1)}


def table():
    rng = random.Random(3)
    points = [[float(rng.randrange(-4, 5)) for _ in range(6)] for _ in range(900)]
    rows = [(i * 10, v, "clash", 1) for i, v in enumerate(points)]
    rows += [(2 ** 60 + 100 * i, points[5], "copy", 1) for i in range(300)]
    rows += [rows[7], (70, [9.0] * 6, None, None), (None, [1.0] * 6, "", 0), (1, None, "", 0)]
    rows += [(200_000 + 100 * i, v, "", 0) for i, v in enumerate(
        ([], [0.0] * 6, [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6,
         [float("inf")] + [1.0] * 5, [1.0, 2.0], [1.0, 3.0], [7.0]))]
    return rows


def test_factor_one_is_exact(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 500)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 60)
    vectors = spark.createDataFrame(table(), SCHEMA)
    got = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), 7, 1.0).collect()
    want = brute(table(), 7)
    assert len(got) == len(want)
    assert {(r.query_id, r.rank, r.vec_id) for r in got} == set(want)
    assert all(abs(want[r.query_id, r.rank, r.vec_id] - r.score) < 1e-12 for r in got)


def test_no_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert neighbours.nearest_neighbours(none, none).collect() == []


def test_recall_with_the_usual_factor(spark, sf001):
    vectors = read_corpus(spark, sf001.replace("sf0.01", "sf0.1"), "embeddings")
    queries = vectors.where("vec_id % 10 = 0")
    pairs = lambda factor: {(r.query_id, r.vec_id) for r in neighbours.nearest_neighbours(
        vectors, queries, factor=factor).collect()}
    exact = pairs(1.0)
    assert len(exact & pairs(neighbours.FACTOR)) >= 0.95 * len(exact)


def test_neither_side_is_sent_whole_to_every_task(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 50)
    vectors = spark.createDataFrame(table(), SCHEMA)
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
    assert found.collect()
    assert "BroadcastExchange" not in found._jdf.queryExecution().executedPlan().toString()
