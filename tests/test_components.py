"""Connected components against hand-known graphs, and what people grouping does with a long chain."""

from __future__ import annotations

import random

from leadflow.operators import components


def _components(spark, pairs):
    links = spark.createDataFrame(pairs, "a long, b long")
    return {r["node"]: r["component"] for r in components.connected_components(links).collect()}


def test_small_graphs(spark):
    assert _components(spark, [(1, 2), (2, 3), (9, 8), (5, 5), (None, 4), (1, 2)]) == {1: 1, 2: 1, 3: 1, 8: 8, 9: 8}
    assert _components(spark, []) == {}


def test_long_chain_in_few_rounds(spark, monkeypatch):
    rounds = []
    step = components._large_star
    monkeypatch.setattr(components, "_large_star", lambda pairs: rounds.append(1) or step(pairs))
    order = list(range(1000))
    random.Random(3).shuffle(order)
    found = _components(spark, list(zip(order, order[1:])))
    assert set(found) == set(range(1000)) and set(found.values()) == {0}
    assert len(rounds) <= 20
