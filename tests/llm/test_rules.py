"""Quality counts agree with a plain Python count, on real and on made-up texts."""

from __future__ import annotations

import os
import re
from collections import Counter

from factweave.llm import rules


def brute(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    covered = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    n, r = len(words), len(covered)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), r, n < 50 or 100 * r > 50 * n)


def test_counts(spark, sf001):
    odd = [None, "", " \n\t", "a b c a b c", "a a a a", "x y  z\x1c", "é|é\né|é\n é|é",
           "one two " * 40_000, "😀 # 😀"]
    made = spark.createDataFrame([(-i, t, 1) for i, t in enumerate(odd, 1)],
                                 "doc_id bigint, text string, words int")
    real = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    for docs in (made, real):
        want = {r.doc_id: brute(r.text) for r in docs.collect()}
        got = {r.doc_id: r for r in rules.judge(docs).collect()}
        assert {d: tuple(r)[1:7] for d, r in got.items()} == want
        assert not any(r.kept and r.base_failed for r in got.values())


def test_rules_keep_good_documents(spark, sf001):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    seen = rules.judge(docs).join(labels, "doc_id").where("not base_failed").collect()
    good = [r.kept for r in seen if r.quality == 1]
    bad = [r.kept for r in seen if r.quality == 0]
    assert sum(good) >= 0.98 * len(good)
    assert sum(bad) <= 0.7 * len(bad)


def test_no_python_and_no_shuffle(spark):
    plan = rules.judge(spark.createDataFrame([], "doc_id bigint, text string"))
    assert plan.count() == 0
    text = plan._jdf.queryExecution().toString()
    assert "Python" not in text and "Exchange" not in text
