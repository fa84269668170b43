"""Ranking, importance, provenance, merges, changes and ordered answers agree with plain models."""

from __future__ import annotations

import json
import math
import os
from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from callmodel import Model
from factweave.functions.normalize import normalise
from factweave.functions.text import STOP_WORDS, _PY_TOKEN, lexemes_of, stem_word
from factweave.model import TABLE_KEYS, TABLE_SCHEMAS, Graph
from factweave.operators import changes, importance, merge, reads
from factweave.plans import io_jobs, read_jobs, write_jobs
from factweave.sources.store import load_store
from factweave.sources.tables import read_table


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_ranking_matches_every_text_scored(spark, tables):
    texts = [(r.pos, r.entity_name, [stem_word(t) for t in _PY_TOKEN.findall(r.content.lower())
                                     if t not in STOP_WORDS])
             for r in load_store(spark, tables).observations.collect()]
    counts = [(i, name, Counter(t), len(t)) for i, name, t in texts]
    mean, n = sum(c[3] for c in counts) / len(counts), len(counts)
    holding = Counter(w for c in counts for w in c[2])
    want = {}
    for q in read_table(spark, tables, "search_terms").collect():
        words = set(lexemes_of(q.query))
        found = sorted((-round(sum(
            math.log(1 + (n - holding[w] + 0.5) / (holding[w] + 0.5)) * 2.2 * c[w]
            / (c[w] + 0.3 + 0.9 * length / mean) for w in words), 6), i, name)
            for i, name, c, length in counts if words and all(w in c for w in words))
        want |= {(q.query_id, rank): (i, name, -s) for rank, (s, i, name) in enumerate(found[:10], 1)}
    got = {(r.query_id, r.rank): (r.id, r.name, r.score)
           for r in read_jobs.rank_search_results(spark, tables).collect()}
    assert got.keys() == want.keys()
    wrong = {k for k in want if got[k][:2] != want[k][:2] or abs(got[k][2] - want[k][2]) > 2e-6}
    assert not wrong, [(got[k], want[k]) for k in list(wrong)[:5]]


def test_importance_solves_the_linear_system(spark, odd_dir):
    graph = load_store(spark, odd_dir)
    at = {r.name: i for i, r in enumerate(graph.entities.collect())}
    n, out = len(at), Counter(r.from_name for r in graph.relations.collect())
    flow = np.zeros((n, n))
    for r in graph.relations.collect():
        flow[at[r.to_name], at[r.from_name]] += 1 / out[r.from_name]
    flow[:, [i for name, i in at.items() if not out[name]]] = 1 / n
    want = np.linalg.solve(np.eye(n) - 0.85 * flow, np.full(n, 0.15 / n))
    for part_relations in (importance.PART_RELATIONS, 3):
        got = {r.name: r.importance for r in
               importance.entity_importance(graph, part_relations=part_relations).collect()}
        assert got.keys() == at.keys()
        assert abs(sum(got.values()) - 1) < 1e-9
        assert max(abs(got[name] / want[i] - 1) for name, i in at.items()) < 1e-7


class TracingModel(Model):
    """Keeps, for each text of an entity, the call that stored it."""

    def __init__(self, *graph):
        super().__init__(*graph)
        self.source = {(n, c): 0 for n, texts in self.obs.items() for c in texts}

    def apply(self, seq, tool, args):
        super().apply(seq, tool, args)
        now = {(n, c) for n, texts in self.obs.items() for c in texts}
        if tool == "delete_entities":
            now -= {(n, c) for n, c in now if n in args["entityNames"]}
        self.source = {k: self.source.get(k, seq) for k in now}


def _graph_rows(graph):
    ents, rels = reads.nest_observations(graph).collect(), reads.relation_items(graph.relations).collect()
    return ({r.name: r.entityType for r in ents}, [(r.name, o) for r in ents for o in r.observations],
            [tuple(r) for r in rels])


def _items(types, obs, rels):
    return (Counter(("entity", n, "", t) for n, t in types.items())
            + Counter(("observation", n, "", c) for n, texts in obs.items() for c in texts)
            + Counter(("relation", a, b, t) for a, b, t in rels))


def test_texts_from_before_the_log_do_not_meet_in_one_task(spark):
    texts = spark.range(1000).selectExpr("'e' entity_name", "'text ' || id content", "0L seq")
    calls = spark.createDataFrame([(1, "read_graph", "s")], "seq long, tool string, session_id string")
    kept = {name: spark.conf.get(name) for name in ("spark.sql.adaptive.enabled",
                                                    "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        traced = changes.trace_observations(Graph(texts, texts, texts), calls)
        sizes = [r["count"] for r in traced.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in kept.items():
            spark.conf.set(name, value)
    assert sum(sizes) == 1000 and max(sizes) < 500


def test_changes_turn_the_store_into_the_refreshed_graph(spark, odd_dir):
    listed = write_jobs.publish_graph_changes(spark, odd_dir).collect()
    assert listed and all(r.copies >= 1 for r in listed)
    schema = "kind string, change string, name string, target string, text string, copies bigint"
    before = changes.graph_items(load_store(spark, odd_dir))
    after = changes.graph_items(write_jobs.refresh(spark, odd_dir))
    applied = changes.apply_changes(before, spark.createDataFrame(listed, schema))
    assert applied.exceptAll(after).isEmpty() and after.exceptAll(applied).isEmpty()


@pytest.mark.parametrize("table", ["observations", "relations"])
def test_merging_and_saving_move_each_row_once_per_join_and_once_into_order(spark, table):
    at = datetime(2025, 1, 1)
    graph = Graph(*(spark.createDataFrame(rows, TABLE_SCHEMAS[name]) for name, rows in {
        "entities": [("Ada", "person", at, at), ("ada", "person", at, at)],
        "observations": [("Ada", "tea", at, 0, 1, 0), ("ada", "tea", at, 0, 2, 0)],
        "relations": [("Ada", "Ada", "knows", at), ("ada", "Ada", "knows", at)]}.items()))
    groups = spark.createDataFrame([("Ada", "Ada", 0), ("ada", "Ada", 1)], "name string, into string, member long")
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ordered = merge.merge_entities(graph, groups).table(table).orderBy(*TABLE_KEYS[table])
        plan = ordered._jdf.queryExecution().executedPlan().toString()
        assert ordered.count() == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
    joins = plan.count("SortMergeJoin")
    assert joins == {"observations": 1, "relations": 2}[table]
    assert plan.count("Exchange ") == 2 * joins + 1



def test_answers_are_numbered_and_written_in_order(spark, odd_dir):
    rows = io_jobs.export_read_answers(spark, odd_dir).collect()
    for request in ("search_nodes", "open_nodes"):
        own = sorted((r.position, r.json) for r in rows if r.request == request)
        assert [p for p, _ in own] == list(range(1, len(own) + 1))
        keys = [(0, o["name"]) if "name" in o else (1, o["from"], o["to"], o["relationType"])
                for o in (json.loads(j) for _, j in own)]
        assert keys == sorted(keys, key=lambda k: (k[0], *(x.encode() for x in k[1:])))
        wanted = {r.name for r in read_table(spark, odd_dir, "entity_import").collect()}
        if request == "open_nodes":
            assert {k[1] for k in keys if not k[0]} == wanted & {
                r.name for r in load_store(spark, odd_dir).entities.collect()}


def test_lines_in_files_follow_positions(spark, tmp_path):
    from factweave.operators.ordering import numbered, write_lines

    rows = spark.range(5000).selectExpr("'a' AS g", "id * 7919 % 5000 AS k", "string(id * 7919 % 5000) AS line")
    folder = write_lines(numbered(rows, "g", ["k"]), "line", str(tmp_path / "lines"), 6)
    files = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    lines = [x for f in files for x in open(os.path.join(folder, f)).read().split()]
    assert len(files) > 1 and lines == [str(i) for i in range(5000)]
