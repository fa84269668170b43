"""SentencePiece encoding and decoding, with giant texts split over many tasks.

The model merges neighbouring pieces, best first. Its result is the only sequence of
pieces in which every two neighbours would also stay apart on their own, which makes it a
shortest-path problem over pieces: a step costs nothing if two pieces may stand side by
side and is impossible otherwise. Over (max, +) such steps compose associatively.

So a giant text is cut into chunks at fixed places. For each chunk, a task finds which piece
across its left edge leads to which piece across its right edge: the chunk's transfer
matrix. The matrices of a text are combined in order, which settles the piece at every edge,
and then each chunk is encoded by itself between its two settled edges. Ordinary texts are
one chunk and have no edges.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from factweave.llm.corpus import read_corpus, whole_text
from factweave.session import write_through

MODEL_FILE = "piece_bpe_32k.model"
CHUNK = 32_768
SPACE = "▁"
_LONG_WORD = 48
_MEMO = 150_000
_GROUP = 1_000_000
START, END = (-1, 0), (0, -1)
CHUNK_FIELDS = pa.schema([("key", pa.string()), ("n", pa.int32()), ("begin", pa.int64()),
                          ("low", pa.int64()), ("high", pa.int64()), ("part", pa.string())])


class PieceModel:
    """A merge-based SentencePiece model that encodes between any two piece edges."""

    def __init__(self, model: bytes) -> None:
        self.processor = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        plain = [i for i in range(sp.get_piece_size()) if not (
            sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        self.ids = {sp.id_to_piece(i): i for i in plain}
        self.rank = {sp.id_to_piece(i): -sp.get_score(i) for i in plain}
        self.bytes = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.longest = max(map(len, self.ids))
        # Where no piece goes on over a space after another character, words are independent.
        crossing = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids)
        breaks = "" if any("\n" in piece for piece in self.ids) else "\n"
        self.word = re.compile(".+" if crossing else
                               f"{breaks or SPACE}+|{SPACE}*[^{SPACE}{breaks}]+|{SPACE}+", re.DOTALL)
        self.memo: dict[str, bytes] = {}  # ids as 32-bit numbers
        self.pairs: dict[tuple[str, str], bool] = {}

    def normalise(self, text: str) -> str:
        return self.processor.normalize(text)

    def merge(self, word: str) -> list[str]:
        """The pieces of a short word: join the best-ranked neighbours until none can join."""
        parts, rank = list(word), self.rank.get
        while len(parts) > 1:
            costs = [rank(a + b, 1e30) for a, b in zip(parts, parts[1:])]
            k = min(range(len(costs)), key=costs.__getitem__)
            if costs[k] == 1e30:
                break
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def apart(self, left: str, right: str) -> bool:
        """Whether two pieces stay apart side by side: a step of the path is possible."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) > _MEMO:
                self.pairs.clear()
            known = self.pairs[left, right] = self.merge(left + right) == [left, right]
        return known

    def follow(self, text: str, start: int, before: str, stop: int) -> dict[int, str]:
        """Last piece of the one possible path to each place after ``start``, where there is one."""
        last = {start: before}
        for end in range(start + 1, stop + 1):
            for begin in range(max(start, end - self.longest), end):
                piece = text[begin:end]
                if begin in last and (end - begin == 1 or piece in self.ids) and (
                        not last[begin] or self.apart(last[begin], piece)):
                    last[end] = piece
                    break
        return last

    def split(self, word: str) -> list[str]:
        if len(word) <= _LONG_WORD:
            return self.merge(word)
        last, end, pieces = self.follow(word, 0, "", len(word)), len(word), []
        while end:
            pieces.append(last[end])
            end -= len(last[end])
        return pieces[::-1]

    def encode(self, lines: Iterable[str]) -> list[np.ndarray]:
        """Piece ids of normalised texts, each of which begins and ends at piece edges."""
        # Words repeat a lot: number them, look each distinct one up once, and put the ids
        # together by copying runs.
        group = [self.word.findall(line) for line in lines]
        words = pa.array(chain.from_iterable(group), pa.string()).dictionary_encode()
        distinct = words.dictionary.to_pylist()
        new = {w for w in distinct if w not in self.memo}
        if len(self.memo) + len(new) > _MEMO:
            self.memo.clear()
            new = set(distinct)
        self._learn(new)
        runs = [self.memo[w] for w in distinct]
        length = np.fromiter(map(len, runs), np.int64, len(runs)) // 4
        ids = np.frombuffer(b"".join(runs), np.int32)
        start = np.cumsum(length) - length
        at = words.indices.to_numpy()
        ends = np.cumsum(length[at])
        copied = ids[np.repeat(start[at] - ends + length[at], length[at]) + np.arange(
            ends[-1] if len(ends) else 0)]
        last_words = np.cumsum([len(own) for own in group])
        edges = np.concatenate([[0], ends])[last_words]
        return np.split(copied, edges[:-1])

    def _learn(self, words: set[str]) -> None:
        # The library puts a space before each text, so it can take words that begin with one.
        usual = [w for w in words if w[0] == SPACE and len(w) > 1 and SPACE not in w[1:]]
        found = self.processor.encode([w[1:] for w in usual], num_threads=1)
        self.memo.update((w, array("i", ids).tobytes()) for w, ids in zip(usual, found))
        for word in words.difference(usual):
            ids: list[int] = []
            for piece in self.split(word):
                known = self.ids.get(piece)
                ids += [known] if known is not None else [self.bytes[b] for b in piece.encode()]
            self.memo[word] = array("i", ids).tobytes()

    def decode(self, ids: list[int]) -> str:
        return self.processor.decode(ids)

    def across(self, text: str, edge: int) -> list[tuple[int, int]]:
        """Every piece ``(begin, end)`` that could hold the character before ``edge``."""
        return [(b, e) for b in range(max(0, edge - self.longest), edge)
                for e in range(edge, min(len(text), b + self.longest) + 1)
                if e - b == 1 or text[b:e] in self.ids]

    def transfer(self, window: str, low: int, high: int) -> list[tuple[int, int, int, int]]:
        """The possible (piece over ``low``, piece over ``high``) of a chunk, as four offsets.

        ``low`` 0 stands for the start of the text and ``high`` = length for its end.
        """
        entries = self.across(window, low) if low else [START]
        exits = self.across(window, high) if high < len(window) else [END]
        inner = self.word.finditer(window, low + self.longest, high - self.longest)
        cuts = [m.start() for m in inner][1:]
        known: dict = {}
        rows = []
        for begin, end in entries:
            before, at = (window[begin:end], end) if begin >= 0 else ("", 0)
            if cuts:
                if cuts[0] not in self.follow(window, at, before, cuts[0]):
                    continue
                before, at = "", cuts[-1]  # past a word edge all paths go on alike
            if (before, at) not in known:
                last = self.follow(window, at, before, high)
                known[before, at] = [
                    (b, e) for b, e in exits
                    if ((b, e) == END and high in last)
                    or (b in last and (not last[b] or self.apart(last[b], window[b:e])))]
            rows += [(begin, end, *piece) for piece in known[before, at]]
        return rows


@cache
def load_model(model: bytes) -> PieceModel:
    return PieceModel(model)


def combine(left: set, right: set) -> set:
    """Compose two transfer matrices, given as their possible (entry, exit) pairs."""
    onward: dict = {}
    for entry, exit_ in right:
        onward.setdefault(entry, []).append(exit_)
    return {(entry, exit_) for entry, middle in left for exit_ in onward.get(middle, ())}


def settle(matrices: list[set]) -> list[int]:
    """The place where the piece over each inner chunk edge ends, from all matrices in order."""
    prefix = [matrices[0]]
    for matrix in matrices[1:]:
        prefix.append(combine(prefix[-1], matrix))
    state, ends = END, []
    for k in range(len(matrices) - 1, 0, -1):
        reached = {exit_ for _, exit_ in prefix[k - 1]}
        state = next(entry for entry, exit_ in matrices[k] if exit_ == state and entry in reached)
        ends.append(state[1])
    return ends[::-1]


def _encode_column(texts: DataFrame, model, normalised: bool = False) -> DataFrame:
    """``texts`` with ``ids`` in place of the last column, which holds the text.

    Batches are taken and given back in slices of about ``_GROUP`` characters, so a task's
    memory does not depend on how long the texts of a batch are together.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_model(model.value)
        for batch in batches:
            lines = batch.column(batch.num_columns - 1)
            if not len(lines):
                continue
            group = np.cumsum(pc.utf8_length(lines).to_numpy(zero_copy_only=False)) // _GROUP
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(lines)]
            for low, high in zip(cuts, cuts[1:]):
                own = (line.as_py() for line in lines[low:high])
                ids = pieces.encode(own if normalised else map(pieces.normalise, own))
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*(column[low:high] for column in batch.columns[:-1]),
                     pa.ListArray.from_arrays(ends, np.concatenate(ids))], [*names, "ids"])

    *kept, _ = texts.schema.fields
    names = [field.name for field in kept]
    return texts.mapInArrow(encoded, StructType(kept).add("ids", ArrayType(IntegerType())))


def _encode_giants(texts: DataFrame, model) -> DataFrame:
    """``(key, ids)`` of distinct giant ``texts(key, text)``, chunk by chunk."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_model(model.value)
        halo = pieces.longest
        for key, text in (row for batch in batches for row in zip(*batch.columns)):
            line = pieces.normalise(text.as_py())
            edges = [0, *range(CHUNK, len(line) - CHUNK // 2, CHUNK), len(line)]
            for n, (low, high) in enumerate(zip(edges, edges[1:])):
                begin = max(0, low - halo)
                yield pa.RecordBatch.from_pylist([{
                    "key": key.as_py(), "n": n, "begin": begin, "low": low, "high": high,
                    "part": line[begin:high + halo]}], CHUNK_FIELDS)

    chunks, _ = write_through(texts.mapInArrow(
        cut, "key string, n int, begin long, low long, high long, part string"
    ).repartition("key", "n"), "piece-chunks")

    @F.pandas_udf("array<struct<a:long,b:long,c:long,d:long>>")
    def transfers(part: pd.Series, begin: pd.Series, low: pd.Series, high: pd.Series) -> pd.Series:
        pieces, out = load_model(model.value), []
        for text, at, lo, hi in zip(part, begin, low, high):
            shift = lambda b, e: (b, e) if (b, e) in (START, END) else (b + at, e + at)
            out.append([dict(zip("abcd", (*shift(*r[:2]), *shift(*r[2:]))))
                        for r in pieces.transfer(text, lo - at, hi - at)])
        return pd.Series(out)

    def edges(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("n")
        ends = settle([{((r["a"], r["b"]), (r["c"], r["d"])) for r in m} for m in own["matrix"]])
        return pd.DataFrame({"key": own["key"], "n": own["n"], "first": [0, *ends],
                             "last": [*ends, own["high"].iloc[-1]]})

    settled = (chunks.select("key", "n", "high", transfers("part", "begin", "low", "high")
                             .alias("matrix"))
               .groupBy("key").applyInPandas(edges, "key string, n int, first long, last long"))

    line = F.substring("part", (F.col("first") - F.col("begin") + 1).cast("int"),
                       (F.col("last") - F.col("first")).cast("int"))
    parts = chunks.join(settled, ["key", "n"]).select("key", "n", line.alias("line"))
    return (_encode_column(parts, model, normalised=True)
            .groupBy("key").agg(F.flatten(F.transform(
                F.sort_array(F.collect_list(F.struct("n", "ids"))), lambda c: c["ids"])).alias("ids")))


def encode_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """``(doc_id, ids)``: the piece ids of every row of ``docs(doc_id, text)``.

    Ids equal those of the SentencePiece library for the same model. A null text counts as
    empty and has no ids; repeated rows stay repeated; further columns are ignored.
    ``model_path`` defaults to a file in the folder that TOKENIZER_DIR names.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    with open(path, "rb") as source:
        model = docs.sparkSession.sparkContext.broadcast(source.read())
    texts = docs.select("doc_id", whole_text().alias("text"))
    giant = F.length("text") > CHUNK

    giants = texts.where(giant).withColumn("key", F.sha2("text", 256))
    ids = _encode_giants(giants.select("key", "text").dropDuplicates(["key"]), model)
    return (_encode_column(texts.where(~giant), model)
            .unionByName(giants.select("doc_id", "key").join(ids, "key").select("doc_id", "ids")))


def decoded_text(spark: SparkSession, model_path: str | None = None):
    """A function from a column of piece ids to one of texts; null ids give the empty text."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    with open(path, "rb") as source:
        model = spark.sparkContext.broadcast(source.read())

    @F.pandas_udf("string")
    def decoded(ids: pd.Series) -> pd.Series:
        pieces = load_model(model.value)
        return pd.Series([pieces.decode([] if i is None else [int(x) for x in i]) for i in ids])

    return decoded


def decode_documents(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """``(doc_id, text)`` from ``encoded(doc_id, ids)``; null ids give the empty text."""
    return encoded.select("doc_id", decoded_text(encoded.sparkSession, model_path)("ids").alias("text"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as piece ids, with their number and a digest of what they decode to."""
    ids = encode_documents(read_corpus(spark, data_dir, "documents"))
    return ids.select("doc_id", F.size("ids").alias("n_pieces"), "ids",
                      F.sha1(decoded_text(spark)("ids").cast("binary")).alias("decoded_sha1"))
