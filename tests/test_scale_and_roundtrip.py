"""Distributed numbering, round trips, approximate answers and learned suggestions."""

from __future__ import annotations

import datetime as dt
import os
import random
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from factweave.model import OBSERVATION_SCHEMA, Graph
from factweave.operators import profile, reads
from factweave.plans import analytics_jobs
from factweave.session import new_folder, write_through
from factweave.sources.graph_store import load_graph, save_graph
from factweave.sources.store import load_store


def test_positions_across_partitions(spark):
    """One hot entity spread over many range partitions is numbered 1..n in order."""
    base = dt.datetime(2025, 1, 1)
    rows = [("hot", f"t{i}", base + dt.timedelta(seconds=(i * 7919) % 1000), 0, i, 0)
            for i in range(1000)]
    rows += [("hot", "late", None, 0, 5000, 0), ("cold", "only", base, 0, 1, 0)]
    obs = spark.createDataFrame(rows, OBSERVATION_SCHEMA)
    g = Graph.empty(spark)
    g = Graph(spark.createDataFrame([("hot", "t", None, None), ("cold", "t", None, None)],
                                    g.entities.schema), obs, g.relations)
    got = reads.entity_observations(g, ["hot", "cold"], partitions=13).collect()
    hot = sorted((r.position, r.content) for r in got if r.entityName == "hot")
    ordered = sorted(rows[:1000], key=lambda r: (r[2], r[4])) + [rows[1000]]
    assert hot == [(i + 1, r[1]) for i, r in enumerate(ordered)]
    assert [(r.position, r.content) for r in got if r.entityName == "cold"] == [(1, "only")]


def test_approximate_answers_within_tolerance(spark, sf001):
    g = load_store(spark, sf001)
    exact_texts = {r.entity_type: r.n for r in g.observations.join(
        g.entities.select(F.col("name").alias("entity_name"), "entity_type"), "entity_name")
        .groupBy("entity_type").agg(F.countDistinct("content").alias("n")).collect()}
    approx = {r.entity_type: r.distinct_texts
              for r in analytics_jobs.approx_distinct_texts_by_type(spark, sf001).collect()}
    assert set(approx) == set(exact_texts)
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact_texts.items())
    calls = spark.read.parquet(os.path.join(sf001, "calls.parquet"))
    exact_s = {r.day: r.n for r in calls.groupBy(F.to_date("ts").alias("day"))
               .agg(F.countDistinct("session_id").alias("n")).collect()}
    approx_s = {r.day: r.sessions
                for r in analytics_jobs.approx_active_sessions_daily(spark, sf001).collect()}
    assert set(approx_s) == set(exact_s)
    assert all(abs(approx_s[k] - v) <= 0.03 * v for k, v in exact_s.items())
    degrees = sorted(r.degree for r in analytics_jobs.profile.total_degree(g).collect())
    n = len(degrees)
    for r in analytics_jobs.approx_degree_quantiles(spark, sf001).collect():
        lo = sum(1 for d in degrees if d < r.degree)
        hi = sum(1 for d in degrees if d <= r.degree)
        assert lo - 0.01 * n <= r.q * n <= hi + 0.01 * n
    obs = spark.read.parquet(os.path.join(sf001, "observations.parquet")).where("entity_id is not null")
    total = obs.count()
    counts = {r.entity_id: r["count"] for r in obs.groupBy("entity_id").count().collect()}
    got = {r.entity_id: r.est_rows for r in analytics_jobs.heavy_hitter_entities(spark, sf001).collect()}
    assert {k for k, v in counts.items() if v >= 0.01 * total} <= set(got)
    assert all(counts[k] >= 0.009 * total and abs(v - counts[k]) <= 0.001 * total
               for k, v in got.items())


def test_latest_observation_reduces_texts_before_the_join(spark):
    """Made-up store rows: one text per entity reaches the join with the names."""
    observations = spark.sql("""
        SELECT * FROM VALUES (1L, 1L, 'old', timestamp_ntz'2025-01-01'),
            (2L, 1L, 'new', timestamp_ntz'2025-02-01'), (3L, 1L, 'newest', timestamp_ntz'2025-02-01'),
            (4L, 2L, 'no time', NULL), (5L, 2L, 'timed', timestamp_ntz'2025-02-01'),
            (6L, 9L, 'no owner', NULL), (7L, NULL, 'no owner', NULL)
        AS t(id, entity_id, content, created_at)""")
    entities = spark.createDataFrame([(1, "ada"), (2, "bo"), (3, "cy")], "id bigint, name string")
    latest = profile.latest_observation(observations, entities)
    assert {(r.name, r.content, r.n_observations) for r in latest.collect()} == {
        ("ada", "newest", 3), ("bo", "no time", 2)}
    plan = latest._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan[plan.index("Join"):]


def test_graph_saved_without_order_is_whole(spark, sf0001):
    g = load_store(spark, sf0001)
    back = load_graph(spark, save_graph(g, new_folder(spark, "unordered"), in_order=False))
    for table in ("entities", "observations", "relations"):
        want = g.conform().table(table)
        assert back.table(table).exceptAll(want).isEmpty() and back.table(table).count() == want.count()
