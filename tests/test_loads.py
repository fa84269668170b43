"""Bulk loads report what they leave out and write the same graph when run again."""

from __future__ import annotations

import glob
import os

from factweave.plans import write_jobs
from factweave.session import checkpoint_base


def _folders(spark, label):
    return set(glob.glob(f"{checkpoint_base(spark).removeprefix('file:')}/{label}-*"))


def _new_table(spark, label, before):
    (folder,) = _folders(spark, label) - before
    return spark.read.parquet(folder)


def test_relation_load_reports_what_it_leaves_out(spark, sf0001):
    labels = ("entity-import-rejects", "relation-import-rejects", "relation-import-skipped")
    before = {label: _folders(spark, label) for label in labels}
    write_jobs.bulk_import_relations(spark, sf0001)
    items = spark.read.parquet(os.path.join(sf0001, "relation_import.parquet")).distinct()
    invalid = items.where("`from` is null or `to` is null or relationType is null")
    found = {label: _new_table(spark, label, before[label]) for label in labels}
    positions = lambda df: sorted(r.pos for r in df.select("pos").collect())
    assert positions(found["relation-import-rejects"]) == positions(invalid)
    assert positions(found["relation-import-skipped"]) == positions(
        write_jobs.skipped_relations(spark, sf0001))
    assert positions(found["entity-import-rejects"]) == positions(
        write_jobs.bulk_import_rejects(spark, sf0001))


def test_refresh_writes_the_same_graph_again(spark, sf0001):
    runs = []
    for _ in range(2):
        before = _folders(spark, "refreshed-graph")
        write_jobs.refresh_graph(spark, sf0001)
        (folder,) = _folders(spark, "refreshed-graph") - before
        runs.append({os.path.basename(t): sorted(map(repr, spark.read.parquet(t).collect()))
                     for t in glob.glob(f"{folder}/*") if os.path.isdir(t)})
    assert runs[0] and runs[0] == runs[1]
