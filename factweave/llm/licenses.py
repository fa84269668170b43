"""License notices in documents: MinHash windows find them, shingle containment proves them.

Texts become words in lower case and five-word shingles. For each length of notice, the
text is cut into blocks of that length and windows of two blocks, so that an occurrence
always lies inside one window and makes up at least half of it. A window proposes each notice
with which it shares the minimum of any of ``HASHES`` hash functions (bands of one row): an
unchanged notice is missed with a chance of 0.5 ** 16 = 0.00002 and one with containment 0.8
with 0.64 ** 16 = 0.0008 at most. Proposals count only if the window holds enough of the
notice's own shingles.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import product

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factweave.llm.corpus import read_corpus, whole_text

SHINGLE_WORDS = 5
LEAST_CONTAINMENT = 0.8
HASHES = 16
_FILTER_BITS = 16
#: Shingles of a long text that are hashed together.
_STRETCH = 1 << 14
_WORD = re.compile(r"[^\W_]+")
_P = np.uint64(0x9E3779B97F4A7C15)
_MIX = [(np.uint64(30), np.uint64(0xBF58476D1CE4E5B9)), (np.uint64(27), np.uint64(0x94D049BB133111EB))]


def _creative_commons() -> Iterator[tuple[str, str]]:
    """The long and short notices of all Creative Commons licenses with attribution."""
    terms = [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"),
             ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
             ("BY-ND", "Attribution-NoDerivs"),
             ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
             ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
             ("BY-NC-ND", "Attribution-NonCommercial-NoDerivs")]
    versions = [("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"),
                ("2.0", "Generic"), ("1.0", "Generic")]
    for (code, name), (version, scope) in product(terms, versions):
        spdx = f"CC-{code}-{version}"
        yield spdx, (f"This work is licensed under a Creative Commons {name} {version} {scope} "
                     "License.")
        for verb in ("Licensed", "Released"):
            yield spdx, f"{verb} under CC {code} {version}."
            for article in ("a", "the"):
                yield spdx, f"{verb} under {article} CC {code} {version} license."
                yield spdx, f"{verb} under {article} Creative Commons {name} {version} License."


#: SPDX identifiers of licenses that source files often name in a line of their own.
SPDX_IDS = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0-only", "GPL-2.0-or-later",
            "GPL-3.0-only", "GPL-3.0-or-later", "LGPL-2.1-only", "LGPL-2.1-or-later",
            "LGPL-3.0-only", "LGPL-3.0-or-later", "AGPL-3.0-only", "AGPL-3.0-or-later", "MPL-2.0",
            "EPL-2.0", "CC0-1.0", "CC-BY-4.0", "CC-BY-SA-4.0"]

#: The whole text of two common licenses, without the copyright line.
MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. THE
SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.
IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL
WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL
DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION
OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

#: Notices by which works state their license, with the SPDX identifier.
NOTICES = [
    ("MIT", MIT_TEXT), ("ISC", ISC_TEXT),
    *((name, f"SPDX-License-Identifier: {name}") for name in SPDX_IDS),
    ("Apache-2.0", "Licensed under Apache 2.0."),
    ("Apache-2.0", "Released under Apache 2.0."),
    ("GPL-3.0", "Released under the GPLv3 license."),
    ("GPL-3.0", "Licensed under the GPLv3 license."),
    ("CC0-1.0", "Released under CC0 1.0."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files (the \"Software\"), to deal in the Software "
            "without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms "
            "of the GNU General Public License as published by the Free Software Foundation"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    *_creative_commons(),
]


def shingles(words: list[str]) -> np.ndarray:
    """A hash per run of five words; fewer words have none."""
    if len(words) < SHINGLE_WORDS:
        return np.zeros(0, np.uint64)
    own = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    h = own[:len(own) - SHINGLE_WORDS + 1].copy()
    for k in range(1, SHINGLE_WORDS):
        h = (h ^ (h >> np.uint64(31))) * _P + own[k:len(own) - SHINGLE_WORDS + 1 + k]
    return h ^ (h >> np.uint64(29))


def _variants(h: np.ndarray, function: int | None = None) -> np.ndarray:
    """The values of all hash functions, or of one, for each shingle; one row per function."""
    seeds = np.arange(1, HASHES + 1, dtype=np.uint64) * _P
    mixed = h[None, :] ^ (seeds if function is None else seeds[function:function + 1])[:, None]
    for shift, factor in _MIX:
        mixed ^= mixed >> shift
        mixed *= factor
    mixed ^= mixed >> np.uint64(31)
    return mixed


class NoticeIndex:
    """The notices by the minima of their shingles under each hash function."""

    def __init__(self, notices: list[tuple[str, str]]) -> None:
        self.names = [name for name, _ in notices]
        self.own = [np.unique(shingles(_WORD.findall(text.lower()))) for _, text in notices]
        if not all(map(len, self.own)):
            raise ValueError("a license notice needs at least five words")
        self.sets = [frozenset(h.tolist()) for h in self.own]
        self.minima: dict[tuple[int, int], dict[int, list[int]]] = {}  # by length
        for i, h in enumerate(self.own):
            for k, least in enumerate(_variants(h).min(axis=1).tolist()):
                self.minima.setdefault((k, least), {}).setdefault(len(h), []).append(i)
        # Which leading bits the minima of each function have: most shingles are passed over by these.
        self.known = np.zeros(HASHES << _FILTER_BITS, bool)
        for k, least in self.minima:
            self.known[(k << _FILTER_BITS) + (least >> 64 - _FILTER_BITS)] = True

    def _proposed(self, h: np.ndarray) -> set[tuple[int, int]]:
        """``(notice, window)`` wherever a window shares a minimum with a notice.

        Only a shingle with the value of a notice's minimum can be such a minimum, so the windows
        around these shingles are all there is to look at.
        """
        found = set()
        row = (np.arange(HASHES) << _FILTER_BITS)[:, None]
        for begin in range(0, len(h), _STRETCH):
            values = _variants(h[begin:begin + _STRETCH])
            lead = (values >> np.uint64(64 - _FILTER_BITS)).view(np.int64)
            lead += row
            functions, places = np.nonzero(self.known.take(lead))
            for k, value, at in zip(functions.tolist(), values[functions, places].tolist(),
                                    (places + begin).tolist()):
                for length, notices in self.minima.get((k, value), {}).items():
                    for w in range(max(0, at // length - 1), at // length + 1):
                        low, high = w * length, min((w + 2) * length, len(h))
                        window = (values[k, low - begin:high - begin]
                                  if begin <= low and high <= begin + values.shape[1]
                                  else _variants(h[low:high], k))
                        if window.min() == value:
                            found.update((i, w) for i in notices)
        return found

    def find(self, text: str) -> list[tuple[str, int, int, float]]:
        """``(license, start, end, containment)`` of each notice in a text, in code points."""
        return next(self.find_all([text]))

    def find_all(self, texts: Iterable[str]) -> Iterator[list[tuple[str, int, int, float]]]:
        """What :meth:`find` gives for each text; short texts are searched together."""
        group, hashes, size = [], [], 0
        for text in texts:
            group.append(text)
            hashes.append(shingles(_WORD.findall(text.lower())))
            size += len(hashes[-1])
            if size >= _STRETCH:
                yield from self._find_group(group, hashes)
                group, hashes, size = [], [], 0
        yield from self._find_group(group, hashes)

    def _find_group(self, texts: list[str], hashes: list[np.ndarray]) -> Iterator[list]:
        starts = np.cumsum([0, *map(len, hashes)])
        h = np.concatenate([*hashes, np.zeros(0, np.uint64)])
        spans: dict[int, list] = {}
        for i, w in sorted(self._proposed(h)):
            length = len(self.own[i])
            begin = w * length
            if len(self.sets[i].intersection(h[begin:begin + 2 * length].tolist())) < LEAST_CONTAINMENT * length:
                continue
            at = np.flatnonzero(np.isin(h[begin:begin + 2 * length], self.own[i])) + begin
            # A window may hold the end of one text and the beginning of others.
            owner = np.searchsorted(starts, at, "right") - 1
            for text in np.unique(owner).tolist():
                own = at[owner == text]
                share = len(np.unique(h[own])) / length
                if share >= LEAST_CONTAINMENT:
                    first, last = own[[0, -1]] - starts[text]
                    spans.setdefault(text, []).append((i, int(first), int(last) + SHINGLE_WORDS, share))
        for n, text in enumerate(texts):
            yield self._placed(text, spans[n]) if n in spans else []

    def _placed(self, text: str, spans: list) -> list[tuple[str, int, int, float]]:
        # Lower-casing may change a text's length, so words are counted in the text itself.
        words = [m.span() for m in _WORD.finditer(text)]
        out: list[tuple[str, int, int, float]] = []
        for i, first, last, share in sorted(spans, key=lambda s: (self.names[s[0]], s[1], -s[3])):
            start, end = words[min(first, len(words) - 1)][0], words[min(last, len(words)) - 1][1]
            if out and out[-1][0] == self.names[i] and start < out[-1][2]:
                name, begin, stop, most = out[-1]
                out[-1] = (name, begin, max(stop, end), max(most, share))
            else:
                out.append((self.names[i], start, end, share))
        return out


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """``(doc_id, license, start, end, containment)``: the license notices in each text.

    A null text counts as empty and holds none. Rows without doc_id are searched too. Repeated rows give repeated results,
    overlapping finds of one license are one row, and further columns are ignored.
    """
    notices = NOTICES if notices is None else notices

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = NoticeIndex(notices)
        for batch in batches:
            yield pd.DataFrame([(doc, *hit) for doc, hits in zip(
                                    batch["doc_id"], index.find_all(batch["text"])) for hit in hits],
                               columns=["doc_id", "license", "start", "end", "containment"])

    # Ids pass as text, since pandas rounds large numbers in a column that also has nulls.
    return docs.select(F.col("doc_id").cast("string"), whole_text().alias("text")).mapInPandas(
        found, "doc_id string, license string, start long, end long, containment double"
    ).withColumn("doc_id", F.col("doc_id").cast("long"))


def licenses_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices found in documents."""
    return find_licenses(read_corpus(spark, data_dir, "documents"))
