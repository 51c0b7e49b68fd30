"""Codebooks and codes equal a plain version that compares every vector with every entry."""

from __future__ import annotations

import math
import random
import uuid
from collections import defaultdict

import numpy as np
import pytest

from leadflow.llm import queries
from leadflow.llm import vector_codes as vc
from leadflow.sources.tables import new_run_dir

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string, v int"


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """[(vec_id, code, error)] and the codebooks."""
    kept = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    kept.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    size = max(1, -(-max(len(r[1]) for r in kept) // parts))
    whole = [[math.floor(4096 * float(np.float32(x))) for x in r[1]] + [0] * (parts * size - len(r[1])) for r in kept]
    cut = [[v[p * size:(p + 1) * size] for p in range(parts)] for v in whole]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def near(x, book):
        far = [sum((a - b) ** 2 for a, b in zip(x, e)) for e in book]
        return far.index(min(far)), min(far)

    for _ in range(rounds):
        for p in range(parts):
            mine = defaultdict(list)
            for v in cut:
                mine[near(v[p], books[p])[0]].append(v[p])
            for e, members in mine.items():
                books[p][e] = [sum(c) // len(members) for c in zip(*members)]
    out = []
    for r, v in zip(kept, cut):
        found = [near(x, book) for x, book in zip(v, books)]
        out.append((r[0], bytes(c for c, _ in found).hex(), sum(e for _, e in found), r[2]))
    return out, books


def odd_vectors(n=300):
    pick = random.Random(4)
    rows = [(i, [round(pick.gauss(0, .2), 1) for _ in range(16)], pick.choice([0, 1, None]), "-", 0) for i in range(n)]
    rows += [(i, [.5] * 16, 1, "-", 0) for i in range(n, 2 * n)]  # many copies
    return rows + [(-1, None, 1, "-", 0), (-2, [math.nan] * 16, 1, "-", 0), (-3, [None] + [1.] * 15, 1, "-", 0),
                   (-4, [math.inf] * 16, 1, "-", 0), (None, [.25] * 16, None, "-", 0), (7, [.25] * 16, 0, "-", 0),
                   (900, [1., 2.], 0, "-", 0), (901, [], 0, "-", 0)]


@pytest.mark.parametrize("rows", [odd_vectors(), odd_vectors()[:5]], ids=["many", "fewer than entries"])
def test_codes_and_codebooks_equal_the_plain_version(spark, rows):
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(5)
    books = vc.learn_codebooks(vectors, f"{new_run_dir(spark, 'codes')}/parts")
    want, want_books = plain_codes(rows)
    assert books.tolist() == want_books
    got = vc.encode_vectors(vectors, books, ["vec_id", "label"]).collect()
    assert sorted(((r.vec_id, bytes(r.code).hex(), r.error, r.label) for r in got), key=repr) == sorted(want, key=repr)


def test_errors_are_summed_over_equal_labels(spark, tmp_path):
    rows = odd_vectors()
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    want, by_label = plain_codes(rows)[0], defaultdict(int)
    for _, _, error, label in want:
        by_label[label] += error
    got = queries.vector_code_errors(spark, str(tmp_path)).select("vec_id", "code", "error", "label_error").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(((i, c, e, by_label[x]) for i, c, e, x in want), key=repr)


def test_deep_branches_are_walked_like_small_ones(monkeypatch):
    pick = np.random.default_rng(2)
    rows = pick.integers(-2, 3, (3000, 4))
    rows = rows[np.lexsort(rows[:, ::-1].T)]
    entries = pick.integers(-2, 3, (16, 4))
    far = ((rows[:, None] - entries) ** 2).sum(2)
    for leaves in (1, 7, 100, 10_000):
        monkeypatch.setattr(vc, "LEAVES", leaves)
        code, distance = vc.nearest(rows, entries)
        assert (code == far.argmin(1)).all() and (distance == far.min(1)).all()


def test_decoded_vectors_are_close(spark):
    pick = random.Random(1)
    centres = [[pick.uniform(-1, 1) for _ in range(16)] for _ in range(4)]
    rows = [(i, [x + pick.gauss(0, .01) for x in centres[i % 4]], 0, "", 0) for i in range(200)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    books = vc.learn_codebooks(vectors, f"{new_run_dir(spark, uuid.uuid4().hex)}/parts")
    for r in vc.encode_vectors(vectors, books, ["vec_id"]).collect():
        assert np.abs(vc.decoded(r.code, books) - rows[r.vec_id][1]).max() < .1


def test_no_usable_vectors(spark):
    vectors = spark.createDataFrame([(1, None, 0, "", 0)], SCHEMA)
    books = vc.learn_codebooks(vectors, f"{new_run_dir(spark, 'codes')}/parts")
    assert vc.encode_vectors(vectors, books, ["vec_id"]).collect() == []
