"""Leaked passages are found as a full edit-distance search finds them."""

from __future__ import annotations

import os
import random

from factweave.llm import decontaminate


def least_edits(passage: str, text: str) -> int:
    keep = lambda s: [c.lower() for c in s if c.isalnum()]
    text, row = keep(text), None
    for i, letter in enumerate(keep(passage), 1):
        previous, row = row or [0] * (len(text) + 1), [i]
        for j, other in enumerate(text):
            row.append(min(previous[j] + (letter != other), previous[j + 1] + 1, row[j] + 1))
    return min(row)


def test_agrees_with_full_edit_distance():
    rng = random.Random(5)
    syllables = "the on er ing tion an re ha st ly é ßa x9".split()
    prose = lambda n: " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n))
    items = [(i, prose(rng.randint(15, 60))) for i in range(12)]
    index = decontaminate.PassageIndex(items)
    seen = 0
    for trial in range(120):
        item, passage = rng.choice(items)
        leak = list(passage)
        for _ in range(rng.randint(0, 14)):
            at = rng.randrange(len(leak))
            leak[at] = rng.choice(["", "q", leak[at] + "z", leak[at].upper()])
        text = prose(rng.choice([0, 30])) + " " + "".join(leak) + "\n" + prose(rng.choice([0, 30]))
        got = {i: (start, end, edits) for i, start, end, edits in index.find(text)}
        for k, (i, p) in enumerate(items):
            edits = least_edits(p, text)
            assert (i in got) == (edits <= index.budget[k])
            if i in got:
                start, end, found = got[i]
                assert found == edits == least_edits(p, text[start:end])
                seen += 1
    assert seen > 40


def test_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    bench = spark.read.parquet(os.path.join(sf001, "benchmark.parquet"))
    got = {(r.doc_id, r.item_id) for r in decontaminate.benchmark_leaks(docs, bench).collect()}
    items = bench.collect()
    exact = {(d.doc_id, b.item_id) for d in docs.collect() for b in items if b.text in d.text}
    assert exact and exact <= got
    assert len(got - exact) <= 0.1 * len(exact)


def test_short_passages_and_large_ids(spark):
    question = "What is the capital of France?"
    texts = [f"Quiz: {question} Paris.", "somewhat is the capital of France", question.upper(),
             "What is the capital of Frances", "What is the capitol of France?", "Yes"]
    docs = spark.createDataFrame([(2 ** 60 + i, t) for i, t in enumerate(texts)] + [(None, question)],
                                 "doc_id bigint, text string").coalesce(1)
    bench = spark.createDataFrame([(1, question), (2, "Yes")], "item_id int, text string")
    got = {(r.doc_id, r.item_id, r.start) for r in decontaminate.benchmark_leaks(docs, bench).collect()}
    assert got == {(2 ** 60, 1, 6), (2 ** 60 + 2, 1, 0), (None, 1, 0)}


def test_odd_rows(spark):
    text = "The quick brown fox jumps over the lazy dog and runs away"
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, text, 0), (3, text, 0),
                                  (4, "a " * 100_000 + text, 0), (5, text[:20], 0)],
                                 "doc_id int, text string, item_id int")
    bench = spark.createDataFrame([(1, text), (2, None), (3, "short"), (4, text)],
                                  "item_id int, text string")
    got = sorted(tuple(r) for r in decontaminate.benchmark_leaks(docs, bench).collect())
    assert [g[:2] for g in got] == [(3, 1), (3, 1), (3, 4), (3, 4), (4, 1), (4, 4)]
    assert got[-1][2:] == (200_000, 200_000 + len(text), 0)
    assert decontaminate.benchmark_leaks(docs, bench.limit(0)).count() == 0
    assert decontaminate.benchmark_leaks(docs.limit(0), bench).count() == 0
