"""Items apply in their stated order, in table order without one, and alike from any file type."""

from __future__ import annotations

import json

import pytest

from factweave.model import Graph
from factweave.operators import reads, search, writes
from factweave.plans import read_jobs, write_jobs
from factweave.sources.tables import read_table


def _texts(graph):
    return {r.name: (r.entityType, list(r.observations)) for r in reads.nest_observations(graph).collect()}


@pytest.mark.parametrize("placed", ["no column", "null", "some"])
def test_items_without_position_keep_types_and_texts(spark, placed):
    rows = [("A", "t", ["x", "y"]), ("B", "u", ["z"]), ("A", "v", ["lost"])]
    schema = "name string, entityType string, observations array<string>"
    if placed == "no column":
        items = spark.createDataFrame(rows, schema).coalesce(1)
    else:
        pos = [None, 7 if placed == "some" else None, None]
        items = spark.createDataFrame([(*r, p) for r, p in zip(rows, pos)], schema + ", pos bigint").coalesce(1)
    graph, accepted = writes.create_entities(Graph.empty(spark), items)
    assert sorted(r.name for r in accepted.collect()) == ["A", "B"]
    assert _texts(graph) == {"A": ("t", ["x", "y"]), "B": ("u", ["z"])}
    more = spark.createDataFrame([("A", ["y", "new", "new"]), ("A", ["new"]), ("B", ["w"])],
                                 "entityName string, contents array<string>").coalesce(1)
    graph, added = writes.add_observations(graph, more)
    assert [list(r.addedObservations) for r in added.orderBy("pos").collect()] == [["new", "new"], [], ["w"]]
    assert _texts(graph) == {"A": ("t", ["x", "y", "new", "new"]), "B": ("u", ["z", "w"])}


def test_loads_from_json_lines_give_the_same_graph(spark, sf0001, tmp_path):
    for name in ("entities", "observations", "relations"):
        read_table(spark, sf0001, name).write.parquet(f"{tmp_path}/{name}.parquet")
    for name in ("entity_import", "relation_import"):
        rows = sorted((r.asDict() for r in read_table(spark, sf0001, name).collect()), key=lambda r: r["pos"])
        with open(tmp_path / f"{name}.jsonl", "w") as out:
            seen = set()
            for r in rows:
                if r["pos"] not in seen:
                    seen.add(r.pop("pos"))
                    out.write(json.dumps(r) + "\n")
    want, got = (_texts(write_jobs.import_relations(spark, d)[0]) for d in (sf0001, str(tmp_path)))
    assert got == want
    relations = [sorted(map(tuple, write_jobs.bulk_import_relations(spark, d).collect()))
                 for d in (sf0001, str(tmp_path))]
    assert relations[0] == relations[1]


def test_fulltext_from_an_index_gives_the_same_rows(spark, sf0001):
    index = read_jobs.build_text_index_observations(spark, sf0001)
    texts = read_table(spark, sf0001, "observations").select("id", "content")
    for query in ("coffee", "weekly meetings", "the", "no such word"):
        want = {r.id for r in search.match_fulltext(texts, "content", query).collect()}
        assert {r.id for r in search.match_fulltext(texts, "content", query, index).collect()} == want
