"""A store filled from items holds the rows and keys that inserting them one by one gives."""

from __future__ import annotations

import os

import pytest

from factweave.plans import write_jobs
from factweave.sources.tables import read_table


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_rows_match_items_inserted_one_by_one(spark, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    in_order = lambda name: [r for _, r in sorted({r.pos: r for r in read_table(
        spark, data, name).collect()}.items())]
    ids, want, n_texts, triples = {}, set(), 0, {}
    for r in in_order("entity_import"):
        if None in (r.name, r.entityType, r.observations) or None in r.observations or r.name in ids:
            continue
        ids[r.name] = len(ids) + 1
        want.add(("entities", ids[r.name], None, None, r.name, r.entityType))
        for text in r.observations:
            n_texts += 1
            want.add(("observations", n_texts, ids[r.name], None, text, None))
    for r in in_order("relation_import"):
        triple = (ids.get(r["from"]), ids.get(r["to"]), r.relationType)
        if None not in triple and triple not in triples:
            triples[triple] = len(triples) + 1
            want.add(("relations", triples[triple], *triple, None))
    got = write_jobs.migrate_json_file(spark, data).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
