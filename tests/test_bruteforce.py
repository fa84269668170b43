"""Jobs without reference SQL checked against plain-Python versions on small tables."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
import unicodedata

import pytest

from callmodel import Model, call_error
from factweave.plans import (analytics_jobs,
                             write_jobs)


@pytest.fixture(scope="module")
def tables(spark, sf001):
    def rows(name):
        return spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).collect()
    ents = rows("entities")
    by_id = {e.id: e for e in ents}
    obs = sorted((o for o in rows("observations") if o.entity_id in by_id),
                 key=lambda o: (o.created_at is None, o.created_at or dt.datetime.min, o.id))
    rels = [r for r in rows("relations")
            if r.from_entity_id in by_id and r.to_entity_id in by_id]
    return {"entities": ents, "by_id": by_id, "obs": obs, "rels": rels,
            "calls": rows("calls"), "entity_import": rows("entity_import"),
            "relation_import": rows("relation_import"), "search_terms": rows("search_terms")}


def _model(t) -> Model:
    return Model({e.name: e.entity_type for e in t["entities"]},
                 [(t["by_id"][o.entity_id].name, o.content) for o in t["obs"]],
                 [(t["by_id"][r.from_entity_id].name, t["by_id"][r.to_entity_id].name,
                   r.relation_type) for r in t["rels"]])


def _distinct_calls(t):
    seen = {}
    for c in t["calls"]:
        seen.setdefault(c.seq, c)
    return [seen[s] for s in sorted(seen)]


def _norm(s):
    return re.sub(r"\s+", " ", unicodedata.normalize("NFC", s).casefold()).strip()


def test_audit_and_missing_entities(spark, sf001, tables):
    calls = _distinct_calls(tables)
    want = {(c.seq, call_error(c.tool, c.arguments)) for c in calls
            if call_error(c.tool, c.arguments) is not None}
    assert {tuple(r) for r in analytics_jobs.audit_calls(spark, sf001).collect()} == want
    names = {e.name for e in tables["entities"]}
    missing = set()
    for c in calls:
        field = {"add_observations": "observations", "delete_observations": "deletions"}.get(c.tool)
        if field is None or c.arguments is None:
            continue
        try:
            args = json.loads(c.arguments)
        except ValueError:
            continue
        items = args.get(field) if isinstance(args, dict) else None
        if not isinstance(items, list) or not all(isinstance(i, dict) for i in items):
            continue
        for i, it in enumerate(items):
            n = it.get("entityName")
            if isinstance(n, str) and n not in names:
                missing.add((c.seq, i, n))
    assert {tuple(r) for r in write_jobs.missing_entities(spark, sf001).collect()} == missing


def test_append_and_delete_observations(spark, sf001, tables):
    m = _model(tables)
    items = {}
    for r in tables["entity_import"]:
        items.setdefault(r.pos, r)
    want = {}
    for pos in sorted(items):
        r = items[pos]
        if (r.name is None or r.observations is None
                or any(o is None for o in r.observations) or r.name not in m.types):
            continue
        have = list(m.obs[r.name])
        added = [o for o in r.observations if o not in have]
        m.obs[r.name].extend(added)
        want[pos] = (r.name, added)
    got = {r.pos: (r.entityName, list(r.addedObservations))
           for r in write_jobs.add_observations(spark, sf001).collect()}
    assert got == want
    m = _model(tables)
    want = {}
    for name, texts in write_jobs.DELETIONS:
        if name in m.obs:
            want[name] = [o for o in m.obs[name] if o not in set(texts)]
    got = {r.name: list(r.observations) for r in write_jobs.delete_observations(spark, sf001).collect()}
    assert got == want


def test_refresh_graph_counts(spark, sf001, tables):
    m = _model(tables)
    items = {}
    for r in tables["entity_import"]:
        items.setdefault(r.pos, r)
    m.apply(0, "create_entities", {"entities": [
        {"name": r.name, "entityType": r.entityType, "observations": list(r.observations)}
        for p, r in sorted(items.items())
        if r.name is not None and r.entityType is not None and r.observations is not None
        and all(o is not None for o in r.observations)]})
    rels = {}
    for r in tables["relation_import"]:
        rels.setdefault(r.pos, r)
    m.apply(0, "create_relations", {"relations": [
        {"from": r["from"], "to": r["to"], "relationType": r.relationType}
        for p, r in sorted(rels.items())
        if r["from"] is not None and r["to"] is not None and r.relationType is not None]})
    m.run([(c.seq, c.tool, c.arguments) for c in tables["calls"]])
    want = {"entities": len(m.types), "observations": sum(len(v) for v in m.obs.values()),
            "relations": len(m.rels)}
    got = {r.table_name: r.n_rows for r in write_jobs.refresh_graph(spark, sf001).collect()}
    assert got == want
