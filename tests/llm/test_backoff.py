"""Backoff scores agree with counting in plain Python."""

from __future__ import annotations

import os
import re
from collections import Counter
from math import isclose, log
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from factweave.llm import backoff


def brute(texts: dict) -> dict:
    words = {d: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) for d, t in texts.items()}
    one = Counter(w for own in words.values() for w in own)
    two = Counter(p for own in words.values() for p in zip(own, own[1:]))
    out, total = {}, one.total()
    for doc, own in words.items():
        scores = [log(two[p, w] / one[p]) if p and two[p, w] >= 2
                  else log(one[w] / total) + (log(0.4) if p else 0)
                  for p, w in zip([None, *own], own)]
        out[doc] = (len(own), sum(scores) / len(own) if own else None)
    return out


def test_scores(spark, sf001, monkeypatch):
    monkeypatch.setattr(backoff, "BUCKET_WORDS", 50_000)
    real = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    made = spark.createDataFrame([(1, None, 0), (2, " ", 0), (3, "A b a B", 0), (4, "solo", 0),
                                  (None, "a b", 0), (6, "x y " * 60_000, 0)],
                                 "doc_id long, text string, word int")
    for docs in (real, made, made.limit(0)):
        want = brute({r.doc_id: r.text for r in docs.collect()})
        got = {r.doc_id: (r.n_words, r.score) for r in backoff.score_documents(docs).collect()}
        assert got.keys() == want.keys()
        for doc, (n, score) in want.items():
            assert got[doc][0] == n
            assert got[doc][1] is None if score is None else isclose(got[doc][1], score, rel_tol=1e-9)


def test_documents_cut_into_blocks(monkeypatch):
    """Pairs across a cut are found once, and parts of a document stay its own."""
    monkeypatch.setattr(backoff, "BLOCK_WORDS", 3)
    monkeypatch.setattr(backoff, "TaskContext", SimpleNamespace(
        get=lambda: SimpleNamespace(partitionId=lambda: 5)))
    start = int(backoff.START)
    texts = [[start, 10, 20, 10, 20, 10], [start], [start, 20, 30]]
    batch = pa.RecordBatch.from_arrays([pa.array([7, None, 9]), pa.array(texts)], names=["doc_id", "words"])
    blocks = list(backoff._to_blocks(iter([batch])))
    parts, pairs = [], []
    for b in blocks:
        row = b.to_pylist()[0]
        words = backoff._unpack(b["vocabulary"][0], np.uint64)[backoff._unpack(b["places"][0], np.uint32)]
        pairs += zip(words[:-1].tolist(), words[1:].tolist())
        parts += zip(row["doc_ids"], row["lengths"])
    flat = [w for text in texts for w in text]
    assert pairs == list(zip([start, *flat], flat))
    assert parts == [(7, 2), (7, 3), (7, 1), (None, 1), (9, 3)]
    assert [b["block"][0].as_py() for b in blocks] == [(5 << 32) + i for i in range(4)]
