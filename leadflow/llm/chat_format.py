"""Conversations as training texts, with the place of every turn.

A template is any function from turns to a text. Where it puts each turn is found from outside:
every prefix of a conversation is rendered, and what a further turn adds is that turn's span. A
second rendering with a stand-in for the turn's text shows where in the span the text lies.
Templates that change what they wrote for earlier turns are detected on the way.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]  # role, text
Template = Callable[[list[Turn]], str]

#: Marks of the built-in template. With more backslashes inside they are ordinary text.
MARKS = re.compile(r"(<|\[)(\\*)(/?s>|/?INST\]|/?TURN\])")
ROW_BYTES = 4 << 20

FORMATTED = ("conv_id bigint, formatted string, spans array<struct<role: string, start: bigint, end: bigint, "
             "text_start: bigint, text_end: bigint, learned: boolean>>, rewritten_by int")


def escape(text: str) -> str:
    """The text with one backslash more in everything that looks like a mark."""
    return MARKS.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return MARKS.sub(lambda m: m[1] + m[2][1:] + m[3], text)


def instruction_template(turns: list[Turn]) -> str:
    """User turns as ``[INST] text [/INST]``, the assistant's as `` text</s>``, others with their role's name."""
    out = ["<s>"]
    for role, text in turns:
        text = escape(text)
        if role == "user":
            out.append(f"[INST] {text} [/INST]")
        elif role == "assistant":
            out.append(f" {text}</s>")
        else:
            out.append(f"[TURN]{escape(role)}[/TURN]{text}[/TURN]")
    return "".join(out)


WRITTEN = re.compile(r"\[INST\] (?P<user>.*?) \[/INST\]|\[TURN\](?P<role>.*?)\[/TURN\](?P<text>.*?)\[/TURN\]"
                     r"| (?P<assistant>.*?)</s>", re.DOTALL)


def read_turns(formatted: str) -> list[Turn]:
    """The turns that ``instruction_template`` wrote."""
    found = []
    for m in WRITTEN.finditer(formatted, len("<s>")):
        role = m.lastgroup if m.lastgroup != "text" else unescape(m["role"])
        found.append((role, unescape(m[m.lastgroup])))
    return found


@dataclass
class Span:
    """Where a turn lies in a formatted text, and where in it the turn's own text."""
    role: str
    start: int
    end: int
    text_start: int
    text_end: int


def _stand_in(text: str) -> str:
    """A word that the text doesn't have."""
    word = "x0x"
    while word in text:
        word = f"x{int(word[1:-1]) + 1}x"
    return word


def locate_turns(template: Template, turns: list[Turn]) -> tuple[str, list[Span] | None, int | None]:
    """The formatted conversation, its turns' spans, and the first turn that changed the text before it.

    Spans follow each other without gaps; the first one holds what the template puts before all turns.
    If there is such a turn (counted from 0), no spans are given: a mask over the whole text
    would not show what a model had seen before each turn.
    """
    before, spans = "", []
    for k, (role, text) in enumerate(turns):
        now = template(turns[:k + 1])
        if not now.startswith(before):
            return template(turns), None, k
        word = _stand_in(now)
        probe = template([*turns[:k], (role, word)])
        place = probe.find(word, len(before))
        after = len(probe) - place - len(word)
        if place < 0 or len(now) < place + after or now[:place] != probe[:place] \
                or now[len(now) - after:] != probe[len(probe) - after:]:
            place, after = len(now), 0  # the template doesn't show this turn's text as it is
        spans.append(Span(role, len(before), len(now), place, len(now) - after))
        before = now
    return before, spans, None


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, list[Turn]]]:
    """Each conversation's turns; rows come sorted, and conversations may run over several batches."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for (conv_id, _), turns in groupby(rows, key=lambda r: r[:2]):
        yield conv_id, [(role or "", text or "") for _, _, role, text in turns]


def _formatted(template: Template, learn: tuple[str, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for conv_id, turns in _conversations(batches):
            text, spans, rewritten = locate_turns(template, turns)
            rows.append({"conv_id": conv_id, "formatted": text, "rewritten_by": rewritten,
                         "spans": spans and [{**vars(s), "learned": s.role in learn} for s in spans]})
            size += len(text)
            if size > ROW_BYTES:
                yield pa.RecordBatch.from_pylist(rows, SCHEMA)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, SCHEMA)
    return run


SCHEMA = pa.schema([
    ("conv_id", pa.int64()), ("formatted", pa.string()),
    ("spans", pa.list_(pa.struct([("role", pa.string()), *((c, pa.int64()) for c in ("start", "end", "text_start", "text_end")),
                                  ("learned", pa.bool_())]))),
    ("rewritten_by", pa.int32())])


def format_conversations(turns: DataFrame, template: Template = instruction_template,
                         learn: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One training text for each conversation: conv_id, formatted, spans, rewritten_by.

    ``turns`` has one row for each turn: conv_id, turn, role, text. They are taken in the order of ``turn``, NULL
    last, equal ones by role and text; repeated rows are repeated turns. A NULL role or text counts as empty. Rows
    without a conv_id belong to nobody else's conversation: equal ones make one conversation, others one each.
    ``spans`` says, for each turn in order, where it lies in the text, where its own text lies, and whether it is
    to be learned (all places in code points). If the template rewrites earlier turns, ``spans`` is NULL and
    ``rewritten_by`` is the first turn that does so, counted from 0. Rendering prefixes takes time in proportion to
    the square of a conversation's turns; conversations are never split.
    """
    alone = F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), alone.alias("alone"), "role", "text", "turn")
    ordered = (rows.repartition("conv_id", "alone")
               .sortWithinPartitions("conv_id", "alone", F.col("turn").asc_nulls_last(), "role", "text"))
    return ordered.select("conv_id", "alone", "role", "text").mapInArrow(_formatted(template, learn), FORMATTED)
