"""Alignments equal a plain walk over both tokenizers' results for the whole text."""

from __future__ import annotations

import hashlib
import random
import sys
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from leadflow.llm import token_alignment as ta
from leadflow.llm.vocabulary import default_path, model_content, tokenizer_spec
from leadflow.sources.tables import new_run_dir, write_table

# Made-up pieces: blanks of all kinds, control strings, and the character that stands for a space in one vocabulary.
PIECES = ["a", "the", "Ab", "\n", " ", "  ", "\r\n", "\t", "'s", "é", "漢字", "😀", "<s>", "<|endoftext|>", "</s>",
          "▁", "\x1c", "\x85", "　", "\xa0", "12", "=====", "<0x0A>", "\0", "don't", "​", "ﬁ"]


@pytest.fixture(scope="module")
def files():
    return tokenizer_spec(default_path("byte_bpe_50k.json")), model_content(default_path("piece_bpe_32k.model"))


def random_texts(n):
    pick = random.Random(6)
    return ["".join(pick.choices(PIECES, k=pick.randint(0, 12))) for _ in range(n)]


def plain_alignment(aligner, text):
    """(A ids, B ids, links as pairs of positions, groups as pairs of position lists) of a whole text."""
    if not text:
        return [], [], [], []
    a, b = aligner.a.encode(" " + text, add_special_tokens=False).ids, aligner.b.encode(text)
    a_bytes, b_bytes = [aligner.a_bytes[i] for i in a], [aligner.b_bytes[i] for i in b]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return [], [], [], []
    links, groups, i, j = [], [([0], [0])], 0, 0
    a_end, b_end = len(a_bytes[0]), len(b_bytes[0])
    while True:
        links.append((i, j))
        step_a, step_b = a_end <= b_end, b_end <= a_end
        if step_a and i + 1 == len(a):
            return a, b, links, groups
        if step_a and step_b:
            groups.append(([], []))
        if step_a:
            i, a_end = i + 1, a_end + len(a_bytes[i + 1])
            groups[-1][0].append(i)
        if step_b:
            j, b_end = j + 1, b_end + len(b_bytes[j + 1])
            groups[-1][1].append(j)


def test_row_products_equal_dense_ones():
    pick = np.random.default_rng(0)
    for _ in range(50):
        a, b = pick.random((5, 7)) < .4, pick.random((7, 6)) < .4
        rows = [(ta.at.starts(m.sum(1)), np.nonzero(m)[1]) for m in (a, b)]
        starts, cols = ta.multiply(*rows[0], *rows[1])
        dense = np.zeros((5, 6), bool)
        dense[np.repeat(np.arange(5), np.diff(starts)), cols] = True
        assert (dense == (a.astype(int) @ b > 0)).all() and len(cols) == dense.sum()
        assert ta.row_sizes(*rows[0], rows[1][0]).tolist() == (a.astype(int) @ b.sum(1)).tolist()
        back = ta.transposed(*ta.transposed(*rows[0], 7), 5)
        assert all((x == y).all() for x, y in zip(back, rows[0]))


def test_stretches_give_the_tokens_of_whole_texts(files):
    aligner, texts = ta.Aligner(*files), random_texts(4000)
    a, b, _, _, a_starts, b_starts = aligner.align(texts)
    for k, text in enumerate(texts):
        want = plain_alignment(aligner, text)
        assert (a[a_starts[k]:a_starts[k + 1]].tolist(), b[b_starts[k]:b_starts[k + 1]].tolist()) == want[:2], repr(text)


def test_new_words_are_aligned_many_at_a_time(files):
    aligner, pick = ta.Aligner(*files), random.Random(8)
    # Words invented for the test; only the last text has a character that one tokenizer does not keep.
    texts = [" ".join("".join(pick.choices("aeinrstEÉß", k=9)) + pick.choice(["", ","]) for _ in range(5000)) for _ in range(4)]
    calls = Counter()
    sys.setprofile(lambda frame, event, arg: calls.update([event]))
    try:
        aligner.align(texts)
    finally:
        sys.setprofile(None)
    assert calls["c_call"] < 5000
    texts += ["".join(pick.choices("aeinrst", k=9)) + " a▁b"]
    a, b, _, _, a_starts, b_starts = aligner.align(texts)
    for k, text in enumerate(texts):
        want = plain_alignment(aligner, text)
        assert (a[a_starts[k]:a_starts[k + 1]].tolist(), b[b_starts[k]:b_starts[k + 1]].tolist()) == want[:2]


@pytest.mark.parametrize("most", [ta.MOST_PAIRS, 20])
def test_alignment_and_counts_of_a_table(spark, files, most):
    aligner = ta.Aligner(*files)
    texts = [*random_texts(300), None, "", "the same words", "the same words", "word " * 40_000, "=" * 20_001]
    rows = [(None if k % 50 == 0 else k // 2, t, "-") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, a_ids string").repartition(3)
    out = new_run_dir(spark, "alignment")
    aligned = write_table(ta.align_tokenizers(docs, *files), f"{out}/aligned")
    counts = write_table(ta.pair_counts(aligned), f"{out}/pairs")
    got = ta.describe_alignment(aligned, counts, most).drop("row").collect()

    plain = [(i, *plain_alignment(aligner, t)) for i, t, _ in rows]
    held = Counter(p for _, a, b, links, _ in plain for p in {(a[i], b[j]) for i, j in links})
    highest = {}
    for (a, _), n in held.items():
        highest[a] = max(n, highest.get(a, 0))
    want = []
    for doc_id, a, b, links, groups in plain:
        pairs = [(a[i], b[j]) for i, j in links]
        text = ";".join(",".join(str(a[i]) for i in x) + "|" + ",".join(str(b[j]) for j in y) for x, y in groups)
        want.append((doc_id, len(a), len(b), len(groups), len(links), sum(held[p] == highest[p[0]] for p in pairs),
                     sum(held[p] for p in pairs), hashlib.sha256(text.encode()).hexdigest() if a else "",
                     sum(len(x) * len(y) for x, y in groups)))
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_links_by_bytes_and_by_group(files):
    aligner, texts = ta.Aligner(*files), random_texts(200)
    a, b, linked, joined, a_starts, b_starts = aligner.align(texts)
    batch = pa.RecordBatch.from_arrays(
        [ta._lists(s, pa.array(v)) for s, v in ((a_starts, a), (b_starts, b), (a_starts, linked), (a_starts, joined))],
        names=["a_ids", "b_ids", "n_linked", "joined"])
    plain = [plain_alignment(aligner, t) for t in texts]
    assert list(zip(*(v.tolist() for v in ta.links(batch)))) == [(k, *p) for k, x in enumerate(plain) for p in x[2]]
    assert list(zip(*(v.tolist() for v in ta.links(batch, same_group=True)))) == [
        (k, i, j) for k, x in enumerate(plain) for g in x[3] for i in g[0] for j in g[1]]


def test_empty_table(spark, files):
    out = new_run_dir(spark, "alignment")
    aligned = write_table(ta.align_tokenizers(spark.createDataFrame([], "doc_id bigint, text string"), *files), f"{out}/a")
    counts = write_table(ta.pair_counts(aligned), f"{out}/pairs")
    assert ta.describe_alignment(aligned, counts).collect() == []
