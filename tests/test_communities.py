"""Communities against a sequential search for the best grouping, on small graphs."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from factweave.model import Graph
from factweave.operators.communities import communities


def quality(edges: list[tuple], group: dict) -> float:
    inside, ends = defaultdict(int), defaultdict(int)
    for a, b in edges:
        ends[group[a]] += 1
        ends[group[b]] += 1
        inside[group[a]] += group[a] == group[b]
    return sum(inside[g] / len(edges) - (n / (2 * len(edges))) ** 2 for g, n in ends.items())


def sequential(edges: list[tuple]) -> dict:
    """The Louvain method: nodes move one by one, then groups become nodes."""
    links = defaultdict(lambda: defaultdict(int))
    for a, b in edges:
        links[a][b] += 1
        links[b][a] += 1
    result = {v: v for v in links}
    while True:
        group, degree = {v: v for v in links}, {v: sum(n.values()) for v, n in links.items()}
        size, order, any_moved, moved = dict(degree), sorted(links), False, True
        random.Random(1).shuffle(order)
        while moved:
            moved = False
            for v in order:
                to = defaultdict(int)
                for u, n in links[v].items():
                    to[group[u]] += n * (u != v)
                old = group[v]
                size[old] -= degree[v]
                group[v] = max([old, *to], key=lambda g: (
                    to[g] - degree[v] * size[g] / (2 * len(edges)), g == old))
                size[group[v]] += degree[v]
                moved |= group[v] != old
            any_moved |= moved
        result = {v: group[g] for v, g in result.items()}
        if not any_moved:
            return result
        merged = defaultdict(lambda: defaultdict(int))
        for v, near in links.items():
            for u, n in near.items():
                merged[group[v]][group[u]] += n
        links = merged


def check(graph: Graph, found: list) -> None:
    names = [r["name"] for r in graph.entities.collect()]
    edges = [(r["from_name"], r["to_name"]) for r in graph.relations.collect()
             if r["from_name"] != r["to_name"]]
    group = {r["name"]: r["community"] for r in found}
    assert sorted(names) == sorted(r["name"] for r in found)
    members = defaultdict(set)
    for name, g in group.items():
        members[g].add(name)
    assert all(r["size"] == len(members[r["community"]]) for r in found)
    near = defaultdict(set)
    for a, b in edges:
        if group[a] == group[b]:
            near[a].add(b)
            near[b].add(a)
    for g, held in members.items():
        assert g == min(held, key=str.encode)
        reached, todo = {g}, [g]
        while todo:
            new = near[todo.pop()] - reached
            reached |= new
            todo += new
        assert reached == held
    if edges:
        assert quality(edges, group) >= 0.9 * quality(edges, sequential(edges))


@pytest.mark.parametrize("linked", [True, False])
def test_topics_around_a_hub(spark, linked):
    """Six topics tied together by one hub, with loops, parallel links and entities alone."""
    rng, topics = random.Random(3), [[f"t{t}-{i}" for i in range(12)] for t in range(6)]
    pairs = [rng.sample(topic, 2) for topic in topics for _ in range(40)]
    pairs += [["hub", name] for topic in topics for name in topic] + [["hub", "hub"]] * 5
    names = ["hub", "alone", "loop", *sum(topics, [])]
    graph = Graph.empty(spark)
    entities = spark.createDataFrame([(n, "", None, None) for n in names], graph.entities.schema)
    relations = spark.createDataFrame(
        [(a, b, str(i), None) for i, (a, b) in enumerate([*pairs, ["loop", "loop"]] if linked else [])],
        graph.relations.schema)
    graph = Graph(entities, graph.observations, relations)
    found = communities(graph).collect()
    check(graph, found)
    if linked:
        group = {r["name"]: r["community"] for r in found}
        assert all(len({group[n] for n in topic}) == 1 for topic in topics)


def test_empty_graph(spark):
    assert communities(Graph.empty(spark)).collect() == []
