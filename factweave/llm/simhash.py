"""Near-duplicate documents by SimHash fingerprints and a general pigeonhole search.

Fingerprints of 64 bits link when they differ in at most ``distance`` bits. To find
the links without comparing all pairs, the bits are dealt into parts and part ``i``
gets a threshold ``t_i`` with ``sum(t_i + 1) = distance + 1``: two fingerprints within
``distance`` must then agree, up to ``t_i`` bits, in at least one part. Strongly
correlated bits go into one part, since bits that repeat each other tell little apart
and should not weaken several parts. Number and thresholds of the parts come from a
dynamic programme that minimises probes plus expected candidates, estimated from the
bit frequencies of all fingerprints, so larger corpora get longer keys.

Exact copies collapse to one fingerprint first. Dense groups of near copies are joined
through one member of each bucket; after that only pairs that are still apart are
looked for, so a group of n near copies yields in the order of n links, not n squared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factweave.llm.corpus import read_corpus, whole_text
from factweave.operators.traversal import smallest_reachable
from factweave.session import remove_own, write_through

BITS = 64
SHINGLE_WORDS = 4
DISTANCE = 4
_BLOCK = 65536
#: Cost of making and shuffling one probe, in units of comparing one candidate pair.
PROBE_COST = 40


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit SimHash of a text; 0 for a text without words.

    Words are separated by ASCII white space, A-Z count as a-z, and every word shingle
    counts as often as it occurs. A text of fewer words is one shingle.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    spans = zip([0, *ends], ends[min(shingle_words, len(words)) - 1:])
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[i:j - 1], 42) for i, j in spans], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), _BLOCK):
        octets = hashes[at:at + _BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fp)``: every document with its fingerprint as a signed long."""
    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return docs.select("doc_id", simhash(whole_text()).alias("fp"))


def bit_statistics(fps: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints and, for each two bits, how many have both set."""
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            octets = batch["fp"].to_numpy(np.int64).view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(octets, axis=1, bitorder="little").astype(np.float32)
            both += bits.T @ bits
            n += len(bits)
        yield pd.DataFrame({"at": np.arange(BITS * BITS + 1), "n": np.append(both.ravel(), n)})

    total = np.zeros(BITS * BITS + 1)
    for row in (fps.select("fp").mapInPandas(partial, "at int, n double")
                .groupBy("at").agg(F.sum("n").alias("n")).collect()):
        total[row["at"]] = row["n"]
    return int(total[-1]), total[:-1].reshape(BITS, BITS)


def group_bits(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into ``parts`` of about equal size, correlated bits together."""
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs((both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread))
    free, groups = set(range(BITS)), []
    for k in range(parts):
        size = len(free) // (parts - k)
        group = [min(free)]
        free.remove(group[0])
        while len(group) < size:
            best = max(sorted(free), key=lambda b: related[b, group].sum())
            group.append(best)
            free.remove(best)
        groups.append(sorted(group))
    return groups


def allocate(n: int, both: np.ndarray, distance: int = DISTANCE) -> list[tuple[list[int], int]]:
    """The parts to probe, each with its threshold; parts that need no probe are left out."""
    share = np.diag(both) / max(n, 1)
    differ = 2 * share * (1 - share)
    best: tuple[float, list[tuple[list[int], int]]] = (float("inf"), [])
    for parts in range(2, distance + 3):
        groups = group_bits(n, both, parts)
        # plans[s]: the cheapest thresholds of the parts so far with sum(t + 1) = s
        plans: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for group in groups:
            apart = np.array([1.0])  # chance that two fingerprints differ in 0, 1, ... bits
            for b in group:
                apart = np.append(apart, 0) * (1 - differ[b]) + np.append(0, apart) * differ[b]
            following: dict[int, tuple[float, list[int]]] = {}
            for spent, (cost, chosen) in plans.items():
                for t in range(-1, distance - spent + 1):
                    probes = sum(comb(len(group), d) for d in range(t + 1))
                    more = (n * PROBE_COST * probes + n * n / 2 * apart[:t + 1].sum()
                            if t >= 0 else 0)
                    if cost + more < following.get(spent + t + 1, (float("inf"),))[0]:
                        following[spent + t + 1] = (cost + more, [*chosen, t])
            plans = following
        cost, chosen = plans[distance + 1]
        if cost < best[0]:
            best = (cost, [(g, t) for g, t in zip(groups, chosen) if t >= 0])
    return best[1]


def _signed(bits) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def _near(a: str, b: str, distance: int):
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= distance


def _probes(part: int, bits: list[int], threshold: int):
    """The keys within ``threshold`` bits of a fingerprint's own key in one part."""
    key = F.col("fp").bitwiseAND(F.lit(_signed(bits)))
    flips = [_signed(c) for d in range(threshold + 1) for c in combinations(bits, d)]
    return F.transform(F.array(*map(F.lit, flips)), lambda flip: F.struct(
        F.lit(part).alias("part"), key.bitwiseXOR(flip).alias("key")))


def links(classes: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """``(a, b)``: enough links between rows of ``classes(fp, first)`` to connect all groups.

    ``fp`` is unique; ``a`` and ``b`` are values of ``first``. Every two fingerprints
    within ``distance`` are connected by the result, directly or through others.
    """
    parts = allocate(*bit_statistics(classes), distance)
    keys = [F.struct(F.lit(k).alias("part"),
                     F.col("fp").bitwiseAND(F.lit(_signed(bits))).alias("key"))
            for k, (bits, _) in enumerate(parts)]
    index = classes.select("fp", "first", F.explode(F.array(*keys)).alias("at")).select(
        "fp", "first", "at.part", "at.key")
    centres = index.groupBy("part", "key").agg(F.min(F.struct("fp", "first")).alias("centre"),
                                               F.count(F.lit(1)).alias("n")).where("n > 1")
    stars = (index.join(centres.select("part", "key", F.col("centre.fp").alias("fp_c"),
                                       F.col("centre.first").alias("b")), ["part", "key"])
             .where((F.col("fp") != F.col("fp_c")) & _near("fp", "fp_c", distance))
             .select(F.col("first").alias("a"), "b").distinct())
    stars, folder = write_through(stars, "simhash-stars")
    grouped = classes.join(smallest_reachable(stars).select(
        F.col("node").alias("first"), F.col("label").alias("grp")), "first", "left").select(
        "fp", "first", F.coalesce("grp", "first").alias("grp"))
    grouped, grouped_folder = write_through(grouped, "simhash-groups")
    flips = [_probes(k, bits, t) for k, (bits, t) in enumerate(parts)]
    probes = grouped.select("fp", "grp", F.explode(F.concat(*flips)).alias("at")).select(
        F.col("fp").alias("fp_p"), F.col("grp").alias("grp_p"), "at.part", "at.key")
    stored = grouped.select("fp", "grp", F.explode(F.array(*keys)).alias("at")).select(
        "fp", "grp", "at.part", "at.key")
    rest = (probes.join(stored, (probes["part"] == stored["part"]) & (probes["key"] == stored["key"])
                        & (F.col("fp_p") < F.col("fp")) & (F.col("grp_p") != F.col("grp"))
                        & _near("fp_p", "fp", distance))
            .select(F.least("grp_p", "grp").alias("a"), F.greatest("grp_p", "grp").alias("b"))
            .distinct())
    found, _ = write_through(stars.unionByName(rest), "simhash-links")
    remove_own(classes.sparkSession, folder)
    remove_own(classes.sparkSession, grouped_folder)
    return found


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    distance: int = DISTANCE) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest doc_id that is reachable over links of at most
    ``distance`` differing bits, the document itself included. A null text is an empty
    one; texts without words have fingerprint zero, which links like any other. A row
    without doc_id links nothing and, if all copies of its text lack one, gets a null
    component. Repeated rows stay repeated. An empty table gives an empty result.
    """
    prints, _ = write_through(with_fingerprints(docs, shingle_words), "simhash-prints")
    classes = prints.groupBy("fp").agg(F.min("doc_id").alias("first")).where("first is not null")
    # One document can stand under two fingerprints only if its id repeats; both then link.
    labels = smallest_reachable(links(classes, distance))
    named = classes.join(labels, classes["first"] == labels["node"], "left").select(
        F.col("fp").alias("fp_c"), F.coalesce("label", "first").alias("component_id"))
    return (prints.join(named, F.col("fp") == F.col("fp_c"), "left")
            .select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                    "component_id"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and the group of near copies it belongs to."""
    return near_duplicates(read_corpus(spark, data_dir, "documents"))
