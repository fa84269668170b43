"""A plain call-by-call model of the service's writes, for checking set-based jobs.

It applies calls one at a time to in-memory dictionaries exactly as the service
describes its operations; tests compare Spark results with it on small inputs.
"""

from __future__ import annotations

import json

SHAPES = {
    "create_entities": {"entities": [{"name": "s", "entityType": "s", "observations": ["s"]}]},
    "create_relations": {"relations": [{"from": "s", "to": "s", "relationType": "s"}]},
    "add_observations": {"observations": [{"entityName": "s", "contents": ["s"]}]},
    "delete_entities": {"entityNames": ["s"]},
    "delete_observations": {"deletions": [{"entityName": "s", "observations": ["s"]}]},
    "delete_relations": {"relations": [{"from": "s", "to": "s", "relationType": "s"}]},
    "read_graph": {},
    "search_nodes": {"query": "s"},
    "open_nodes": {"names": ["s"]},
}


def _missing(o, shape):
    for k, sub in shape.items():
        v = o.get(k)
        if v is None:
            return True
        if isinstance(sub, list) and isinstance(sub[0], dict) and isinstance(v, list):
            if any(isinstance(e, dict) and _missing(e, sub[0]) for e in v):
                return True
    return False


def _wrong(o, shape):
    for k, sub in shape.items():
        v = o.get(k)
        if v is None:
            continue
        if sub == "s":
            if not isinstance(v, str):
                return True
        elif not isinstance(v, list):
            return True
        elif isinstance(sub[0], dict):
            if any((not isinstance(e, dict)) or _wrong(e, sub[0]) for e in v):
                return True
        elif any(not isinstance(e, str) for e in v):
            return True
    return False


def call_error(tool, arguments):
    if tool not in SHAPES:
        return "unknown tool"
    if arguments is None:
        return "null arguments"
    try:
        obj = json.loads(arguments)
    except ValueError:
        return "not json"
    if not isinstance(obj, dict):
        return "not an object"
    if _missing(obj, SHAPES[tool]):
        return "missing field"
    if _wrong(obj, SHAPES[tool]):
        return "wrong type"
    return None


class Model:
    """Graph state: name -> type, name -> list of texts, set of triples."""

    def __init__(self, entities, observations, relations):
        self.types = dict(entities)
        self.obs = {n: [] for n in self.types}
        for name, text in observations:
            self.obs[name].append(text)
        self.rels = set(relations)
        self.failed = {}

    def apply(self, seq, tool, args):
        if tool == "create_entities":
            for it in args["entities"]:
                if it["name"] not in self.types:
                    self.types[it["name"]] = it["entityType"]
                    self.obs[it["name"]] = list(it["observations"])
        elif tool == "create_relations":
            for it in args["relations"]:
                t = (it["from"], it["to"], it["relationType"])
                if t[0] in self.types and t[1] in self.types:
                    self.rels.add(t)
        elif tool == "add_observations":
            if any(it["entityName"] not in self.types for it in args["observations"]):
                self.failed[seq] = "unknown entity"
                return
            for it in args["observations"]:
                have = list(self.obs[it["entityName"]])
                self.obs[it["entityName"]].extend(c for c in it["contents"] if c not in have)
        elif tool == "delete_entities":
            for n in args["entityNames"]:
                if n in self.types:
                    del self.types[n]
                    del self.obs[n]
                    self.rels = {r for r in self.rels if r[0] != n and r[1] != n}
        elif tool == "delete_observations":
            for it in args["deletions"]:
                if it["entityName"] in self.obs:
                    drop = set(it["observations"])
                    self.obs[it["entityName"]] = [
                        c for c in self.obs[it["entityName"]] if c not in drop]
        elif tool == "delete_relations":
            for it in args["relations"]:
                self.rels.discard((it["from"], it["to"], it["relationType"]))

    def run(self, calls):
        """Apply ``(seq, tool, arguments)`` rows once per seq, in seq order."""
        seen = {}
        for seq, tool, arguments in calls:
            seen.setdefault(seq, (tool, arguments))
        for seq in sorted(seen):
            tool, arguments = seen[seq]
            err = call_error(tool, arguments)
            if err is not None:
                self.failed[seq] = "invalid"
                continue
            if tool in ("read_graph", "search_nodes", "open_nodes"):
                continue
            self.apply(seq, tool, json.loads(arguments))
        return self
