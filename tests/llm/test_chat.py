"""Formatted chats read back as they were, whatever their texts hold."""

from __future__ import annotations

import hashlib
import os

from hypothesis import given
from hypothesis import strategies as st

from factweave.llm import chat

# Made up for the tests: texts that imitate the template's control strings.
HOSTILE = st.lists(st.sampled_from(
    ["<", "|", "\\", "\n", "im_end", "im_start", ">", "é", "n"])).map("".join)


@given(HOSTILE, HOSTILE, HOSTILE)
def test_round_trip(role, text, more):
    parts = [{"kind": "text", "text": text}, {"kind": "text", "text": more}]
    formatted = chat.format_turn(role, parts)[0]
    assert list(chat.read_turns(formatted * 2)) == [(role, text + more)] * 2
    assert formatted.count("<|") == 2


def test_parts_become_ordered_placeholders():
    parts = [{"kind": "text", "text": "see <|image|>"},
             {"kind": "image", "ref": "a.png", "width": 56, "height": 29},
             {"kind": "audio", "ref": "b.wav", "seconds": 2.0},
             {"kind": "document", "ref": "c.pdf", "pages": 3}, {"kind": "text", "text": None}]
    formatted, start, end, attached, tokens = chat.format_turn("assistant", parts)
    assert formatted[start:end] == "see <\\|image|><|image|><|audio|><|document|>"
    assert [(a["ref"], a["tokens"]) for a in attached] == [("a.png", 4), ("b.wav", 50), ("c.pdf", 3072)]
    assert all(formatted[a["at"]:].startswith(f"<|{a['kind']}|>") for a in attached)
    assert tokens == 3126


def test_digests(spark, sf001):
    real = spark.read.parquet(os.path.join(sf001, "conversations.parquet"))
    made = spark.createDataFrame([(7, None, "user", "last"), (7, 1, None, None), (7, 0, "assistant", "a<|b"),
                                  (8, 0, "assistant", "x" * 200_000), (8, 0, "assistant", "x" * 200_000)],
                                 real.schema)
    for turns in (real, made, made.limit(0)):
        by_conv: dict = {}
        for r in sorted(turns.collect(), key=lambda r: (r.conv_id, r.turn is None, r.turn or 0)):
            by_conv.setdefault(r.conv_id, []).append((r.role or "", r.text or ""))
        got = {r.conv_id: r for r in chat.digest_conversations(
            chat.format_conversations(chat.as_parts(turns))).collect()}
        assert got.keys() == by_conv.keys()
        for conv, own in by_conv.items():
            learned = "".join(t for r, t in own if r == "assistant")
            assert tuple(got[conv])[1:5] == (
                len(own), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest(),
                len(learned), hashlib.sha256(learned.encode()).hexdigest())
