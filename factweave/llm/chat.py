"""Chat formatting with typed content parts, and reading the format back.

A turn is a role and a list of parts: text, image, audio or document. A visitor flattens
the parts in order; text stays text, everything else becomes a placeholder whose
attachment reference and token count stand beside the formatted turn. Control strings
inside texts are escaped so that they can be told from the template's own and restored:
every ``<``, backslashes, ``|`` gets one more backslash, so no text can open or end a turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from math import ceil

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
PARTS = "array<struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>>"
FORMATTED = ("formatted string, loss_start int, loss_end int, "
             "attachments array<struct<kind:string,ref:string,at:int,tokens:long>>, "
             "attachment_tokens long")
IMAGE_TILE, TOKENS_PER_TILE = 28, 1
TOKENS_PER_SECOND, TOKENS_PER_PAGE = 25, 1024


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


class PartVisitor:
    """Flattens the parts of one turn; each kind of part has a method of its own."""

    def __init__(self, offset: int) -> None:
        self.pieces: list[str] = []
        self.text: list[str] = []  # of neighbouring text parts, escaped as one
        self.at = offset
        self.attachments: list[dict] = []

    def visit(self, part) -> None:
        getattr(self, f"visit_{part['kind'] or 'text'}", self.visit_unknown)(part)

    def visit_text(self, part) -> None:
        self.text.append(part["text"] or "")

    def finish_text(self) -> None:
        self._add(escape("".join(self.text)))
        self.text = []

    def visit_image(self, part) -> None:
        tiles = ceil((part["width"] or 0) / IMAGE_TILE) * ceil((part["height"] or 0) / IMAGE_TILE)
        self._attach(part, max(1, tiles * TOKENS_PER_TILE))

    def visit_audio(self, part) -> None:
        self._attach(part, max(1, ceil((part["seconds"] or 0) * TOKENS_PER_SECOND)))

    def visit_document(self, part) -> None:
        self._attach(part, max(1, (part["pages"] or 0) * TOKENS_PER_PAGE))

    def visit_unknown(self, part) -> None:
        raise ValueError(f"no such kind of content part: {part['kind']}")

    def _attach(self, part, tokens: int) -> None:
        self.finish_text()
        self.attachments.append({"kind": part["kind"], "ref": part["ref"], "at": self.at,
                                 "tokens": tokens})
        self._add(f"<|{part['kind']}|>")

    def _add(self, piece: str) -> None:
        self.pieces.append(piece)
        self.at += len(piece)


def format_turn(role: str | None, parts) -> tuple:
    """The formatted turn, the span under the loss mask, attachments and their tokens."""
    name = escape((role or "").replace("\\", "\\\\").replace("\n", "\\n"))
    head = f"{START}{name}\n"
    visitor = PartVisitor(len(head))
    for part in parts if parts is not None else ():
        visitor.visit(part)
    visitor.finish_text()
    trained = role == TRAINED_ROLE
    formatted = head + "".join(visitor.pieces) + END + "\n"
    return (formatted, len(head) if trained else 0, visitor.at if trained else 0,
            visitor.attachments, sum(a["tokens"] for a in visitor.attachments))


_TURN = re.compile(rf"{re.escape(START)}([^\n]*)\n(.*?){re.escape(END)}\n", re.DOTALL)
_ROLE_ESCAPE = re.compile(r"\\(.)")


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """``(role, text)`` of each turn in a formatted string; placeholders stay as they are."""
    for m in _TURN.finditer(formatted):
        role = _ROLE_ESCAPE.sub(lambda x: "\n" if x[1] == "n" else x[1], unescape(m[1]))
        yield role, unescape(m[2])


def as_parts(turns: DataFrame) -> DataFrame:
    """Plain ``(conv_id, turn, role, text)`` rows as turns of one text part; null is empty."""
    empty = {"ref": "string", "width": "int", "height": "int", "seconds": "double", "pages": "int"}
    part = F.struct(F.lit("text").alias("kind"), F.coalesce("text", F.lit("")).alias("text"),
                    *[F.lit(None).cast(t).alias(c) for c, t in empty.items()])
    return turns.select("conv_id", "turn", "role", F.array(part).cast(PARTS).alias("content"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Each row of ``turns(conv_id, turn, role, content)`` with its formatted text.

    A conversation's text is that of its turns in order. A null role is an empty one, a
    null content has no parts, and a part of unknown kind is an error. Repeated rows are
    turns of their own; further columns are ignored.
    """
    @F.pandas_udf(FORMATTED)
    def formatted(role: pd.Series, content: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([format_turn(r, c) for r, c in zip(role, content)],
                            columns=["formatted", "loss_start", "loss_end", "attachments",
                                     "attachment_tokens"])

    return turns.select("conv_id", "turn", "role", formatted("role", "content").alias("f")).select(
        "conv_id", "turn", "role", "f.*")


class _Digest:
    def __init__(self, conv_id) -> None:
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, loss_start: int, loss_end: int) -> None:
        for role, text in read_turns(formatted):
            self.turns += 1
            self.all.update(f"{role}\n{text}\n".encode())
        learned = unescape(formatted[loss_start:loss_end])
        self.loss.update(learned.encode())
        self.loss_chars += len(learned)
        self.chars += len(formatted)

    def row(self) -> tuple:
        return (self.conv_id, self.turns, self.all.hexdigest(), self.loss_chars,
                self.loss.hexdigest(), self.chars)


DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
           "loss_sha256 string, formatted_chars long")


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Per conversation, digests of what is read back from its formatted turns.

    Turns go by number, those without a number last, ties by their text. They stream
    through running digests, so a conversation of any length needs little memory.
    """
    def read_back(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, columns = None, [c.split()[0] for c in DIGESTS.split(", ")]
        for batch in batches:
            done = []
            for conv_id, *turn in batch.itertuples(index=False):
                if current is None or conv_id != current.conv_id:
                    done += [current.row()] if current else []
                    current = _Digest(conv_id)
                current.add(*turn)
            yield pd.DataFrame(done, columns=columns)
        if current:
            yield pd.DataFrame([current.row()], columns=columns)

    return (formatted.repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "formatted")
            .select("conv_id", "formatted", "loss_start", "loss_end")
            .mapInPandas(read_back, DIGESTS))
