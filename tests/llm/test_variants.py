"""Spelling variants agree with comparing every two words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from factweave.llm import variants

SCHEMA = "doc_id bigint, text string, word string, n int"


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute(rows):
    counts = Counter()
    for doc_id, text, *_ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda c: c[0].lower(), run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            counts[run if h % 31 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    n = {w: c for w, c in counts.items() if len(w) >= 7 and c >= 2}
    form, n_near = {}, {}
    for w in n:
        others = sorted((-n[v], v) for v in n if near(w, v))
        n_near[w] = len(others)
        form[w] = others[0][1] if others and -others[0][0] >= 10 * n[w] else None
    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n[w], n_near[w], n.get(form[w])) for w in n}


def table():
    rng = random.Random(5)
    letters = "abÉé÷"
    words = ["".join(rng.choice(letters) for _ in range(rng.choice([7, 8, 9]))) for _ in range(150)]
    words += ["aaaaaaa" + "a" * i for i in range(5)] + ["Chained", "chainedx", "chainexx", "x" * 90]
    chain = ["chained"] * 900 + ["chainedx"] * 80 + ["chainedxy"] * 6 + ["x" * 89] * 40
    rows = [(i, " ".join(rng.choice(words) for _ in range(60)), "clash", 1) for i in range(60)]
    rows += [(100 + i, " ".join(chain[i::20]), "", 0) for i in range(20)]
    return rows + [rows[0], rows[0], (None, "without without number", "", 0), (7, None, "", 0), (8, "", "", 0)]


def test_variants_match_every_two_words_compared(spark):
    docs = spark.createDataFrame(table(), SCHEMA)
    want = brute(table())
    for group_words in (variants.GROUP_WORDS, 3):
        got = variants.spelling_variants(docs, group_words).collect()
        assert len(got) == len(want)
        assert {tuple(r) for r in got} == want


def test_no_documents(spark):
    assert variants.spelling_variants(spark.createDataFrame([], SCHEMA)).collect() == []


def test_acceptor_is_minimal():
    machine = variants.Acceptor(sorted(["walking", "talking", "walked", "talked"]))
    assert len(machine.arcs) == 9
