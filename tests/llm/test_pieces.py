"""Piece ids equal the library's, for ordinary, odd and giant texts, and decode back."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece

from factweave.llm import pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=PATH)


def test_chunks_join_at_any_edge(library):
    with open(PATH, "rb") as source:
        model = pieces.load_model(source.read())
    rng = random.Random(1)
    for alphabet in ("abcdeilnorst ", "aaab", "the on ing", "éß漢字 \n😀ab"):
        for _ in range(6):
            line = model.normalise("".join(rng.choices(alphabet, k=400)))
            edges = [0, *range(90, 320, 70), len(line)]
            rows = []
            for low, high in zip(edges, edges[1:]):
                rows.append({((a, b), (c, d)) for a, b, c, d in model.transfer(line, low, high)})
            ends = [0, *pieces.settle(rows), len(line)]
            ids = [i for own in model.encode([line[a:b] for a, b in zip(ends, ends[1:])]) for i in own]
            assert ids == library.encode(line.removeprefix(pieces.SPACE).replace(pieces.SPACE, " "))


def test_documents(spark, sf001, library):
    real = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    rng = random.Random(4)
    odd = [None, "", " ", "  a  b\n c ", "<s> <0x0A> \x00", "漢字😀" * 30, "x" * 500,
           "".join(rng.choices("abcdeilnorst", k=90_000)), "the end of it " * 9000]
    made = spark.createDataFrame([(i, t, 0) for i, t in enumerate([*odd, odd[-1]])],
                                 "doc_id long, text string, ids int")
    for docs in (real, made):
        texts = {r.doc_id: r.text or "" for r in docs.collect()}
        encoded = pieces.encode_documents(docs, PATH)
        assert {r.doc_id: r.ids for r in encoded.collect()} == {
            d: library.encode(t) for d, t in texts.items()}
        assert {r.doc_id: r.text for r in pieces.decode_documents(encoded, PATH).collect()} == texts
    assert pieces.encode_documents(made.limit(0), PATH).count() == 0
