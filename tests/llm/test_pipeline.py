"""The corpus pipeline drops what it should, keeps the rest and survives odd rows."""

from __future__ import annotations

import os

import corpus_pipeline
from factweave.llm import personal


def test_stages(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    labels = {r.doc_id: r.quality for r in spark.read.parquet(os.path.join(sf001, "labels.parquet")).collect()}
    bench = [r.text for r in spark.read.parquet(os.path.join(sf001, "benchmark.parquet")).collect()]
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        following, _ = corpus_pipeline.write_through(stage(spark, docs, sf001), "pipeline-test")
        assert following.columns == docs.columns
        docs, kept[name] = following, {r.doc_id: r.text for r in following.collect()}
    good = kept["quality classifier"]
    assert sum(labels[d] for d in good if d in labels) >= 0.98 * sum(labels.values())
    assert len(set(kept["near duplicates"].values())) == len(kept["near duplicates"])
    assert not any(b in t for b in bench for t in kept["benchmark decontamination"].values())
    assert kept["personal data"].keys() == kept["benchmark decontamination"].keys()
    assert not any(personal.find_spans(t) for t in kept["personal data"].values())


def test_odd_rows(spark, sf001):
    text = "Plain words of some length that nobody would object to, the same in each row."
    docs = spark.createDataFrame(
        [(None, None, None, None, None, 1), (1, text, "en", None, 5, 1), (1, text, "en", None, 5, 1),
         (2, text, "de", "s", 5, 1), (3, "", None, "s", 0, 1)],
        "doc_id long, text string, lang string, source string, n_chars int, ids int")
    for rows in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[1:]:
            rows, _ = corpus_pipeline.write_through(stage(spark, rows, sf001), "pipeline-test")
        assert sorted(r.doc_id or 0 for r in rows.collect()) in ([0, 1, 3], [])
