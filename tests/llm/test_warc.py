"""Archived pages read back byte by byte, and repeated ones are stored once."""

from __future__ import annotations

import glob
import hashlib
import os

from factweave.llm import warc
from factweave.session import new_folder


def expected(rows) -> dict:
    largest: dict = {}
    for page, _, html in rows:
        if page is None:
            largest.setdefault(html, None)
            continue
        largest[html or ""] = max(page, largest.get(html or "", page))
    out = {}
    for page, _, html in rows:
        payload = (html or "").encode()
        first = largest[html or ""]
        revisit = len(payload) >= 1000 and first != page
        out[page] = (len(payload), hashlib.sha1(payload).hexdigest(),
                     "revisit" if revisit else "response", first if revisit else None)
    return out


def test_round_trip(spark, sf001):
    real = [tuple(r) for r in spark.read.parquet(os.path.join(sf001, "pages.parquet")).select(
        "page_id", "url", "html").collect()]
    made = [(1, None, None), (2, "a b\r\nX: y", ""), (3, "u", "é" * 500), (4, "u", "é" * 500),
            (9, "u", "é" * 500), (5, "u", "x" * 999), (6, "u", "x" * 999),
            (7, "u", "WARC/1.1\r\n\r\n\r\n" * 60_000),
            *((2 ** 60 + i, "u", "large ids " * 200) for i in (1, 3, 4)), (None, "u", "no id " * 300)]
    for rows in (real, made, []):
        pages = spark.createDataFrame([(*r, 0) for r in rows],
                                      "page_id long, url string, html string, digest int")
        folder = new_folder(spark, "warc-test")
        warc.write_archives(pages, folder)
        got = {r.page_id: tuple(r)[1:5] for r in warc.read_archives(spark, folder).collect()}
        assert got == expected(rows)
    payloads = {}
    folder = new_folder(spark, "warc-test")
    warc.write_archives(spark.createDataFrame(real, "page_id long, url string, html string"), folder)
    for path in glob.glob(folder.removeprefix("file:") + "/part-*"):
        with open(path, "rb") as archive:
            payloads |= {int(warc._page(f["WARC-Record-ID"])): p
                         for f, p, _ in warc.read_records(archive.read())}
    assert payloads == {page: html.encode() for page, _, html in real}
