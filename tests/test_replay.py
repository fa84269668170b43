"""Set-based replay and streaming ingest equal a call-by-call model of the service."""

from __future__ import annotations

import json
import os
import random
import re
import tempfile

import pytest

from callmodel import Model
from factweave.model import TABLE_KEYS, Graph
from factweave.operators import reads
from factweave.operators.replay import replay
from factweave.session import new_folder
from factweave.sources.graph_store import load_graph, save_graph
from factweave.sources.store import load_store
from factweave.sources.tables import read_table


def _model_from(graph: Graph, calls) -> Model:
    ents = reads.nest_observations(graph).collect()
    rels = reads.relation_items(graph.relations).collect()
    m = Model({r.name: r.entityType for r in ents},
              [(r.name, o) for r in ents for o in r.observations],
              [tuple(r) for r in rels])
    return m.run([(c.seq, c.tool, c.arguments) for c in calls])


def _state(graph: Graph):
    ents = {r.name: (r.entityType, list(r.observations))
            for r in reads.nest_observations(graph).collect()}
    rels = {tuple(r) for r in reads.relation_items(graph.relations).collect()}
    return ents, rels


def _expected(m: Model):
    return {n: (m.types[n], m.obs[n]) for n in m.types}, m.rels


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_replay_equals_model_on_odd_tables(spark, odd_dir):
    start = load_store(spark, odd_dir)
    calls = read_table(spark, odd_dir, "calls")
    m = _model_from(start, calls.collect())
    result = replay(start, calls)
    assert _state(result.graph) == _expected(m)
    assert {r.seq: r.reason for r in result.failed.collect()} == m.failed


def _call(seq, tool, args, ts="2025-01-01 00:00:00"):
    return (seq, ts, "s1", tool, None if args is None else json.dumps(args))


# Made-up calls for the test, with redelivery, invalid shapes and re-created names.
SMALL_LOG = [
    _call(1, "create_entities", {"entities": [
        {"name": "A", "entityType": "t", "observations": ["x", "x", "y"]},
        {"name": "B", "entityType": "t", "observations": []},
        {"name": "A", "entityType": "u", "observations": ["z"]}]}),
    _call(2, "create_relations", {"relations": [
        {"from": "A", "to": "B", "relationType": "r"}, {"from": "A", "to": "Q", "relationType": "r"},
        {"from": "B", "to": "B", "relationType": "s"}]}),
    _call(2, "create_relations", {"relations": [
        {"from": "A", "to": "B", "relationType": "r"}]}),
    _call(3, "add_observations", {"observations": [
        {"entityName": "B", "contents": ["p", "p"]}, {"entityName": "B", "contents": ["p", "q"]}]}),
    _call(4, "add_observations", {"observations": [
        {"entityName": "A", "contents": ["w"]}, {"entityName": "Q", "contents": ["v"]}]}),
    _call(5, "delete_observations", {"deletions": [{"entityName": "A", "observations": ["x"]}]}),
    _call(6, "add_observations", {"observations": [{"entityName": "A", "contents": ["x", "y"]}]}),
    _call(7, "delete_entities", {"entityNames": ["B", "Q"]}),
    _call(8, "create_entities", {"entities": [
        {"name": "B", "entityType": "v", "observations": ["fresh"]}]}),
    _call(9, "create_relations", {"relations": [{"from": "B", "to": "A", "relationType": "r"}]}),
    _call(10, "delete_relations", {"relations": [{"from": "B", "to": "A", "relationType": "r"}]}),
    _call(11, "create_relations", {"relations": [{"from": "B", "to": "A", "relationType": "r"}]}),
    _call(12, "create_entities", {"entities": [{"name": 5, "entityType": "t", "observations": []}]}),
    _call(13, "create_entities", None),
    _call(14, "nope", {}),
    _call(15, "add_observations", "{not json"),
    _call(16, "search_nodes", {"query": "A"}),
]


def _small_log(spark):
    rows = [(s, __import__("datetime").datetime.fromisoformat(t), sid, tool,
             a if not (isinstance(a, str) and a.startswith('"{')) else json.loads(a))
            for s, t, sid, tool, a in SMALL_LOG]
    return spark.createDataFrame(rows, "seq bigint, ts timestamp_ntz, session_id string, "
                                      "tool string, arguments string")


def test_replay_small_log(spark):
    calls = _small_log(spark)
    start = Graph.empty(spark)
    m = _model_from(start, calls.collect())
    result = replay(start, calls)
    assert _state(result.graph) == _expected(m)
    ents, rels = _state(result.graph)
    assert ents["A"] == ("t", ["y", "x"])
    assert ents["B"] == ("v", ["fresh"])
    assert rels == {("B", "A", "r")}


def test_lifetimes_of_a_hot_name_across_partitions(spark):
    """Lifetimes of a name whose events span many range partitions match a plain scan."""
    import random

    from factweave.operators.replay import lifetimes

    rng = random.Random(7)
    events = []
    for seq in range(1, 2001):
        name = "hot" if rng.random() < 0.8 else f"n{rng.randrange(20)}"
        events.append((name, seq, rng.choice("ccd")))
    creates = spark.createDataFrame(
        [(n, s, 0, "t", None) for n, s, k in events if k == "c"],
        "name string, seq bigint, item int, entityType string, ts timestamp_ntz")
    deletes = spark.createDataFrame(
        [(n, s, 0, None) for n, s, k in events if k == "d"],
        "name string, seq bigint, item int, ts timestamp_ntz")
    start = spark.createDataFrame([("hot", "t", None, None)],
                                  "name string, entity_type string, created_at timestamp_ntz, "
                                  "updated_at timestamp_ntz")
    got = {(r.name, r.created_seq, r.deleted_seq)
           for r in lifetimes(start, creates, deletes, partitions=37).collect()}
    want, open_at = set(), {"hot": 0}
    for name, seq, kind in events:
        if kind == "c" and name not in open_at:
            open_at[name] = seq
        elif kind == "d" and name in open_at:
            want.add((name, open_at.pop(name), seq))
    want |= {(n, s, None) for n, s in open_at.items()}
    assert got == want


def test_stored_texts_are_read_once_for_the_final_graph(spark, sf0001):
    """The texts, most of a graph, pass through one chain of steps and not one for each check."""
    start = load_graph(spark, save_graph(load_store(spark, sf0001), new_folder(spark, "start")))
    texts = replay(start, read_table(spark, sf0001, "calls")).graph.observations
    plan = texts._jdf.queryExecution().executedPlan().toString()
    assert plan.count("struct<entity_name:string") == 1


@pytest.mark.parametrize("table", ["observations", "relations"])
def test_saving_a_replayed_graph_moves_its_rows_only_once(spark, odd_dir, table):
    graph = replay(load_store(spark, odd_dir), read_table(spark, odd_dir, "calls")).graph
    ordered = graph.conform().table(table).orderBy(*TABLE_KEYS[table])
    plan = ordered._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange rangepartitioning") == 1


def test_stored_texts_stay_in_place_while_deleted_entities_are_left_out(spark, odd_dir):
    start = load_graph(spark, save_graph(load_store(spark, odd_dir), new_folder(spark, "start"), in_order=False))
    texts = replay(start, read_table(spark, odd_dir, "calls")).graph.observations
    plan = texts._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"BroadcastHashJoin \[entity_name[^\n]*LeftAnti", plan)
