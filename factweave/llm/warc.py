"""Web archives whose records are compressed one by one with a shared dictionary.

An archive is a sequence of Zstandard frames: first a skippable frame that holds the
dictionary, then one frame per WARC record, so that any record can be read alone and any
WARC reader that knows the format can read the whole. Spark's text writer puts the frames
on any file system it can reach, with its own protection against half-written files; the
separator it needs between lines is an empty skippable frame, which readers pass over.

A page whose content was already stored becomes a ``revisit`` record that names the record
holding it.
"""

from __future__ import annotations

import hashlib
import io
import struct
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factweave.llm.corpus import read_corpus
from factweave.session import new_folder

DICTIONARY_MAGIC = 0x184D2A5D
#: An empty skippable frame: magic number 0x184D2A50 and length zero, little-endian.
EMPTY_FRAME = "P*M\x18\x00\x00\x00\x00"
LEAST_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 32 << 20
DICTIONARY_BYTES = 64 << 10
#: Content the dictionary learns from: expected bytes in all, and at most per record.
SAMPLE_BYTES, SAMPLE_RECORD_BYTES = 4 << 20, 64 << 10
WARC_DATE = "2025-01-01T00:00:00Z"
_CLEAN = str.maketrans({c: "%%%02X" % c for c in [*range(33), 127]})


def record(page_id: str | None, url: str | None, payload: bytes, digest: str,
           refers_to: str | None = None) -> bytes:
    """One WARC record; a revisit (``refers_to`` given) carries headers only."""
    page_id = page_id or ""
    revisit = refers_to is not None
    body = b"" if revisit else payload
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             f"Content-Length: {len(payload)}\r\n\r\n").encode() + body
    target = (url or f"urn:x-page:{page_id}").translate(_CLEAN)
    fields = [("WARC-Type", "revisit" if revisit else "response"),
              ("WARC-Record-ID", f"<urn:x-page:{page_id}>"), ("WARC-Date", WARC_DATE),
              ("WARC-Target-URI", target), ("WARC-Payload-Digest", f"sha1:{digest}"),
              ("Content-Type", "application/http;msgtype=response")]
    if revisit:
        fields += [("WARC-Refers-To", f"<urn:x-page:{refers_to}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    fields.append(("Content-Length", len(block)))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes, int]]:
    """Header fields, payload and stated payload length of each record in an archive."""
    dictionary = None
    if archive[:4] == struct.pack("<I", DICTIONARY_MAGIC):
        size = struct.unpack("<I", archive[4:8])[0]
        dictionary = zstandard.ZstdCompressionDict(archive[8:8 + size])
    stream = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(
        archive, read_across_frames=True), 1 << 20)
    while stream.readline():
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        block = stream.read(int(fields["Content-Length"]))
        stream.read(4)
        head, _, payload = block.partition(b"\r\n\r\n")
        yield fields, payload, int(head.rpartition(b": ")[2])


def _train(pages: DataFrame, total: int) -> bytes:
    share = min(1.0, SAMPLE_BYTES / max(total, 1))
    sample = [record(page, url, html.encode(), digest) for page, url, html, digest in pages.where(
        (F.rand(7) < share) & (F.col("html") != "")).select(
        F.col("page_id").cast("string"), "url", F.substring("html", 1, SAMPLE_RECORD_BYTES), "digest"
    ).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample, k=256, d=8).as_bytes()
    except zstandard.ZstdError:  # too little content to learn from
        return b"".join(sample)[:DICTIONARY_BYTES]


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write a record per row of ``pages(page_id, url, html)`` to archives in a new folder.

    The dictionary is built from a sample of the records of about ``SAMPLE_BYTES`` of content.

    Of rows with equal content of at least 1000 bytes, those with the largest page_id are
    stored as responses and the others revisit them; a null html is an empty one. Rows without
    page_id are responses whose records name no page. Archives hold about ``ARCHIVE_BYTES`` of content each. Further columns are ignored.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    keyed = pages.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    stored = (keyed.where(F.octet_length("html") >= LEAST_REVISIT_BYTES).groupBy("digest")
              .agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").select("digest", "first"))
    copies = keyed.select("page_id", "digest").join(stored, "digest").distinct()
    total = pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0
    dictionary = _train(keyed, total)

    def compressed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"frame": [
            struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary]})
        shared = zstandard.ZstdCompressionDict(dictionary)
        shared.precompute_compress(level=3)
        packer = zstandard.ZstdCompressor(dict_data=shared)
        for batch in batches:
            yield pd.DataFrame({"frame": [
                packer.compress(record(page, url, html.encode(), digest, first))
                for page, url, html, digest, first in batch.itertuples(index=False)]})

    # The content moves once: dealt evenly over the archives, then met by the small links.
    (keyed.repartition(max(1, -(-total // ARCHIVE_BYTES)), "page_id", "digest")
     .join(copies, ["page_id", "digest"], "left")
     # As text, since pandas rounds large numbers in a column that also has nulls.
     .select(F.col("page_id").cast("string"), "url", "html", "digest",
             F.when(F.col("first") != F.col("page_id"), F.col("first").cast("string")))
     .mapInPandas(compressed, "frame binary").select(F.col("frame").cast("string"))
     .write.option("lineSep", EMPTY_FRAME).text(folder))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in ``folder``, without the payloads.

    ``payload_bytes`` and ``payload_digest`` describe the full payload: measured on
    responses, as stated by revisits.
    """
    def unpacked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["content"]:
                rows = []
                for fields, payload, length in read_records(archive):
                    revisit = fields["WARC-Type"] == "revisit"
                    rows.append((
                        _page(fields["WARC-Record-ID"]), length if revisit else len(payload),
                        fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit
                        else hashlib.sha1(payload).hexdigest(),
                        fields["WARC-Type"],
                        _page(fields["WARC-Refers-To"]) if revisit else None,
                        fields["WARC-Target-URI"]))
                yield pd.DataFrame(rows, columns=[
                    "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                    "target"])

    return (spark.read.format("binaryFile").load(folder).select("content")
            .mapInPandas(unpacked, "page_id string, payload_bytes long, payload_digest string, "
                                   "record_type string, refers_to string, target string")
            .withColumns({c: F.col(c).cast("long") for c in ("page_id", "refers_to")}))


def _page(uri: str) -> str | None:
    return uri.strip("<>").rpartition(":")[2] or None


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to archives and list the records found in them."""
    folder = new_folder(spark, "warc")
    write_archives(read_corpus(spark, data_dir, "pages"), folder)
    return read_archives(spark, folder)
