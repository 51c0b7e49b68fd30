"""Conversations come back from their training texts; spans cover exactly what each turn added."""

from __future__ import annotations

import hashlib
import random

import pytest

from leadflow.llm import chat_format as cf
from leadflow.llm import queries

TURNS = "conv_id bigint, turn bigint, role string, text string, formatted string"
# Made-up texts: marks of the template, escaped marks, and pieces that become marks if joined carelessly.
PIECES = ["</s>", "<s>", "[INST]", " [/INST]", "[/TURN]", "<\\/s>", "[\\\\INST]", "<", "/s>", "[", "]", "\\", "x0x", "\n", " ", "ok", "é😀"]


def texts(n: int, seed: int = 3) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices(PIECES, k=pick.randint(0, 6))) for _ in range(n)]


def test_escaping_is_reversible_and_leaves_no_marks():
    for text in texts(5000):
        hidden = cf.escape(text)
        assert cf.unescape(hidden) == text
        assert not any(mark in hidden for mark in ("<s>", "</s>", "[INST]", "[/INST]", "[TURN]", "[/TURN]"))


def test_turns_and_spans_equal_what_was_said():
    pick = random.Random(8)
    for _ in range(500):
        turns = [(pick.choice(["user", "assistant", "system", "", "[/TURN]"]), t) for t in texts(5, pick.random())]
        formatted, spans, rewritten = cf.locate_turns(cf.instruction_template, turns)
        assert rewritten is None and cf.read_turns(formatted) == turns
        assert "".join(formatted[s.start:s.end] for s in spans) == formatted
        assert [(s.role, cf.unescape(formatted[s.text_start:s.text_end])) for s in spans] == turns


def test_a_template_that_rewrites_history_is_detected():
    def only_last_in_full(turns):  # earlier answers are shortened
        return "".join(f"{r}:{t if k == len(turns) - 1 else t[:1]};" for k, (r, t) in enumerate(turns))

    turns = [("user", "hi"), ("assistant", "hello"), ("user", "bye")]
    assert cf.locate_turns(only_last_in_full, turns) == ("user:h;assistant:h;user:bye;", None, 1)


def test_a_template_that_trims_texts_still_gives_their_place():
    formatted, spans, _ = cf.locate_turns(lambda turns: "".join(f"<{r}>{t.strip()}</>" for r, t in turns), [("a", " b ")])
    assert formatted[spans[0].text_start:spans[0].text_end] == "b"


def test_table_with_odd_rows(spark):
    rows = [(1, 0, "user", "hi", "-"), (1, 1, "assistant", "</s>", "-"), (1, 1, "assistant", "</s>", "-"),
            (2, None, None, None, "-"), (2, 3, "assistant", "", "-"), (2, 0, "user", "first", "-"),
            (None, 0, "user", "alone", "-"), (None, 1, "assistant", "too", "-"), (3, 0, "user", "long " * 50_000, "-")]
    got = {(r.conv_id, r.n_turns, r.turns_sha256, r.loss_chars) for r in queries.conversation_digests(
        spark.createDataFrame(rows, TURNS)).collect()}

    def said(conv_id, *turns):
        text = "".join(f"{r}\n{t}\n" for r, t in turns)
        return (conv_id, len(turns), hashlib.sha256(text.encode()).hexdigest(),
                sum(len(t) for r, t in turns if r == "assistant"))

    assert got == {
        said(1, ("user", "hi"), ("assistant", "</s>"), ("assistant", "</s>")),
        said(2, ("user", "first"), ("assistant", ""), ("", "")),
        said(None, ("user", "alone")), said(None, ("assistant", "too")), said(3, ("user", "long " * 50_000))}


def test_rewriting_template_in_a_table_gives_no_spans(spark):
    def numbered(turns):
        return f"{len(turns)} turns: " + " ".join(t for _, t in turns)

    rows = spark.createDataFrame([(1, 0, "user", "a", ""), (1, 1, "user", "b", "")], TURNS)
    row = cf.format_conversations(rows, numbered).first()
    assert (row.formatted, row.spans, row.rewritten_by) == ("2 turns: a b", None, 1)


@pytest.mark.parametrize("columns", ["conv_id bigint, turn bigint, role string, text string"])
def test_empty_table(spark, columns):
    assert queries.conversation_digests(spark.createDataFrame([], columns)).collect() == []
