"""Ranked search agrees with scoring every document for every query."""

from __future__ import annotations

import math
import random
import re

from factweave.llm import lexical

DOCS, QUERIES = "doc_id bigint, text string, m int, hash int", "item_id bigint, text string, query int"


def terms(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def brute(docs, queries, k: int):
    bags = [(d, terms(t)) for d, t, *_ in docs if terms(t)]
    n_docs, n_terms = len(bags), sum(len(b) for _, b in bags)
    items: dict[int, set[str]] = {}
    for item, text, _ in queries:
        if item is not None:
            items.setdefault(item, set()).update(terms(text))
    out = set()
    for item, wanted in items.items():
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in b for _, b in bags) + 1)))
                  for t in wanted}
        scored = []
        for d, b in bags:
            m = 100 - 50 + 50 * len(b) * n_docs // n_terms
            score = sum(weight[t] * (10 ** 9 * b.count(t) // (1000 * b.count(t) + 20 * m))
                        for t in wanted if t in b)
            if d is not None and score > 0:
                scored.append((-score, d))
        out |= {(item, rank, d, -s) for rank, (s, d) in enumerate(sorted(scored)[:k], 1)}
    return out


def tables():
    rng = random.Random(11)
    words = [f"w{i}" for i in range(60)] + ["É", "é", "THE", "the", "a_b", "x y", "日本", "don't"]
    text = lambda n: rng.choice([" ", "\n", ", "]).join(rng.choice(words) for _ in range(n))
    docs = [(i, text(rng.choice([1, 2, 5, 40])), 0, 0) for i in range(300)]
    docs += [(1000 - i, docs[3][1], 0, 0) for i in range(90)]
    docs += [(2000, None, 0, 0), (2001, "", 0, 0), (2002, " .\t", 0, 0), (None, "w1 w2", 0, 0),
             (5, "w7 w8 the", 0, 0), docs[9], docs[9], (2 ** 60 + 1, "w1 " * 50_000, 0, 0)]
    queries = [(i, text(6), 0) for i in range(12)] + [
        (3, "more w9", 0), (50, None, 0), (51, "unseen", 0), (None, "w1", 0), (2 ** 60 + 1, "The É", 0)]
    return docs, queries


def test_ranking_matches_every_document_scored(spark, monkeypatch):
    docs, queries = tables()
    frames = spark.createDataFrame(docs, DOCS), spark.createDataFrame(queries, QUERIES)
    want = brute(docs, queries, 8)
    for block in (lexical.BLOCK_TERMS, 20):
        monkeypatch.setattr(lexical, "BLOCK_TERMS", block)
        got = lexical.ranked_documents(*frames, k=8).collect()
        assert len(got) == len(want)
        assert {tuple(r) for r in got} == want


def test_nothing_to_search(spark):
    docs, queries = spark.createDataFrame([], DOCS), spark.createDataFrame([], QUERIES)
    some = spark.createDataFrame([(1, "one", 0)], QUERIES)
    assert lexical.ranked_documents(docs, queries).collect() == []
    assert lexical.ranked_documents(docs, some).collect() == []
