"""License notices are found wherever a plain comparison of shingles finds them."""

from __future__ import annotations

import os
import random
import re

import numpy as np

from factweave.llm import licenses


def grams(s: str) -> list[tuple]:
    w = re.findall(r"[^\W_]+", s.lower())
    return [tuple(w[i:i + 5]) for i in range(len(w) - 4)]


OWN = [(name, set(grams(notice))) for name, notice in licenses.NOTICES]


def brute(text: str) -> set[str]:
    have, found = grams(text), set()
    every = set(have)
    for name, own in OWN:
        if len(own & every) < 0.8 * len(own):
            continue
        for at in range(len(have)):
            if len(own.intersection(have[at:at + len(own)])) >= 0.8 * len(own):
                found.add(name)
                break
    return found


def test_every_notice_at_every_place():
    index, rng = licenses.NoticeIndex(licenses.NOTICES), random.Random(2)
    for name, notice in licenses.NOTICES:
        texts = ["w " * before + notice.upper() + "\n" + "v " * rng.randrange(50) for before in range(40)]
        for text, found in zip(texts, index.find_all(texts), strict=True):
            hits = {h[0]: h for h in found}
            assert brute(text) <= hits.keys() and name in hits
            assert text[hits[name][1]:hits[name][2]].rstrip('."') == notice.upper().rstrip('."')


def test_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    got: dict = {}
    for r in licenses.find_licenses(docs).collect():
        got.setdefault(r.doc_id, set()).add(r.license)
    want = {r.doc_id: found for r in docs.collect() if (found := brute(r.text or ""))}
    assert want and got == want


def test_odd_rows(spark):
    notice = "Released under the MIT License."
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, notice, 0), (3, notice, 0),
                                  (4, "a " * 100_000 + notice, 0), (None, notice, 0),
                                  (2 ** 60 + 1, notice, 0)], "doc_id long, text string, license int")
    got = sorted((tuple(r)[:3] for r in licenses.find_licenses(docs).collect()),
                 key=lambda r: (r[0] is None, r))
    assert got == [(3, "MIT", 0), (3, "MIT", 0), (4, "MIT", 200_000), (2 ** 60 + 1, "MIT", 0),
                   (None, "MIT", 0)]
    assert licenses.find_licenses(docs.limit(0)).count() == 0


def test_license_lines_of_documents(spark, sf001):
    """Each line that says under which license a document stands is reported."""
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    got = {(r.doc_id, r.start) for r in licenses.find_licenses(docs).collect()}
    line = re.compile(r"(?:This work is licensed|Licensed|Released) under (?:the|a|CC)\b")
    want = {(r.doc_id, m.start()) for r in docs.collect() for m in line.finditer(r.text or "")}
    assert want and want <= got


def test_common_short_forms():
    index = licenses.NoticeIndex(licenses.NOTICES)
    for text, name in [("// SPDX-License-Identifier: Apache-2.0", "Apache-2.0"),
                       ("Licensed under Apache 2.0.", "Apache-2.0"),
                       ("Released under the GPLv3 license", "GPL-3.0"), ("Released under CC0 1.0", "CC0-1.0")]:
        assert [h[0] for h in index.find(text)] == [name]


def test_creative_commons_licenses_are_told_apart():
    index = licenses.NoticeIndex(licenses.NOTICES)
    for text, name in [
            ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
            ("This photo is licensed under a CC BY-NC-SA 2.5 license", "CC-BY-NC-SA-2.5"),
            ("Released under the Creative Commons Attribution-NoDerivs 3.0 Unported License",
             "CC-BY-ND-3.0"),
            ("licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 "
             "International License", "CC-BY-NC-ND-4.0")]:
        assert [h[0] for h in index.find(text)] == [name]
    for name, notice in licenses.NOTICES:
        if name.startswith("CC-"):
            assert [h[0] for h in index.find(notice)] == [name]


def test_long_notices_with_changed_words():
    """Whole license texts are found by independent hash functions, also when edited."""
    rng = random.Random(5)
    missed = 0
    for _ in range(20):
        notices = [(str(i), " ".join(f"w{rng.randrange(10**6)}" for _ in range(104)))
                   for i in range(50)]
        index = licenses.NoticeIndex(notices)
        for name, notice in notices:
            words = notice.split()
            for at in (20, 50, 80):
                words[at] = "changed"
            text = " ".join([*(f"v{rng.randrange(10**6)}" for _ in range(rng.randrange(200))), *words,
                             *(f"v{rng.randrange(10**6)}" for _ in range(200))])
            missed += name not in {h[0] for h in index.find(text)}
    assert missed <= 2
    values = licenses._variants(licenses.shingles([f"w{i}" for i in range(20_004)]))
    lows = values < 2 ** 60
    both = (lows[:, None, :] & lows[None, :, :]).mean(axis=2)
    assert abs(both[~np.eye(len(values), dtype=bool)] - 1 / 256).max() < 0.003
