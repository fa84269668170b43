"""The classifier tells good from bad documents that it has not learned from."""

from __future__ import annotations

import os
import zlib

from factweave.llm import quality


def test_held_out_accuracy(spark, sf001):
    folder = os.path.join(os.path.dirname(sf001), "sf0.1")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    rows = quality.classify(docs, labels).join(labels, "doc_id").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    unseen = [r for r in rows if r.held_out]
    good = [r.score for r in unseen if r.quality == 1]
    bad = [r.score for r in unseen if r.quality == 0]
    wins = sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad))
    right = {q: [r.predicted == q for r in unseen if r.quality == q] for q in (0, 1)}
    rates = {q: sum(x) / len(x) for q, x in right.items()}
    print(wins, rates)
    assert wins > 0.97 and rates[1] > 0.98 and rates[0] > 0.85


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5), (1, None, 5), (2, "", 5), (None, "a b", 5),
                                  (4, "word " * 50_000, 5)], "doc_id int, text string, score int")
    labels = spark.createDataFrame([(1, None), (9, 1)], "doc_id int, quality int")
    got = quality.classify(docs, labels).collect()
    assert len(got) == 5 and all(0 <= r.score <= 1 for r in got)
    assert quality.classify(docs.limit(0), labels).count() == 0
