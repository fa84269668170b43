"""Fingerprint groups agree with comparing all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from factweave.llm import simhash


def brute_fingerprint(text: str) -> int:
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text)
             .translate({c: " " for c in range(9, 14)}).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints: dict[int, int], distance: int = 4) -> dict[int, int]:
    label = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_components_match_all_pairs(spark):
    rng = random.Random(7)
    words = [f"w{i}É" for i in range(400)] + ["The", "OF", "a b"]
    texts = {}
    for base in range(25):
        body = [rng.choice(words) for _ in range(rng.choice([1, 3, 40, 300]))]
        for copy in range(rng.choice([1, 2, 12])):
            own = list(body)
            for _ in range(copy % 4):
                own[rng.randrange(len(own))] = rng.choice(words)
            texts[base * 100 + copy] = rng.choice([" ", "\n", "\t "]).join(own)
    texts |= {9000: "", 9001: " \n", 9002: None, 9003: "x" * 200_000}
    rows = [(d, t, "clash") for d, t in texts.items()]
    got = simhash.near_duplicates(
        spark.createDataFrame(rows, "doc_id bigint, text string, fp string")).collect()
    prints = {d: brute_fingerprint(t or "") for d, t in texts.items()}
    assert {r.doc_id: int(r.fingerprint, 16) for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == brute_components(prints)


def test_search_finds_every_link_between_random_neighbours(spark):
    rng = random.Random(3)
    prints = {}
    for i in range(120):
        seed = rng.getrandbits(64)
        for _ in range(5):
            prints.setdefault(seed, len(prints))
            for b in rng.sample(range(64), rng.randint(0, 6)):
                seed ^= 1 << b
    signed = [(int(np.uint64(f).astype(np.int64)), i) for f, i in prints.items()]
    classes = spark.createDataFrame(signed, "fp bigint, first bigint")
    labels = {r.node: r.label
              for r in simhash.smallest_reachable(simhash.links(classes)).collect()}
    want = brute_components({i: f for f, i in prints.items()})
    assert {i: labels.get(i, i) for i in want} == want


def test_thresholds_cover_the_distance():
    for n in (10, 10_000, 10_000_000, 10_000_000_000):
        both = np.full((64, 64), n / 4) + np.eye(64) * n / 4
        parts = simhash.allocate(n, both)
        assert sum(t + 1 for _, t in parts) == simhash.DISTANCE + 1
        bits = [b for group, _ in parts for b in group]
        assert len(bits) == len(set(bits))


def test_empty_table_and_missing_ids(spark):
    schema = "doc_id bigint, text string"
    assert simhash.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    got = simhash.near_duplicates(spark.createDataFrame(
        [(None, "one"), (5, "one"), (5, "one"), (None, "two")], schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 5), (5, 5), (5, 5)]
