"""Approximate and learned queries checked against exact answers and held-out accuracy."""

from __future__ import annotations

import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from leadflow.operators import analytics
from leadflow.plans import insights
from leadflow.sources.tables import load_table


def _dir(scale="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_rank_error_bound(spark, scale):
    d = _dir(scale)
    got = insights.call_duration_quantiles(spark, d).collect()
    rows = pq.read_table(f"{d}/interactions.parquet", columns=["interaction_type", "duration_seconds"]).to_pylist()
    groups: dict = {}
    for r in rows:
        if r["duration_seconds"] is not None:
            groups.setdefault(r["interaction_type"], []).append(r["duration_seconds"])
    assert {r["interaction_type"] for r in got} == set(groups)
    for r in got:
        values = sorted(groups[r["interaction_type"]])
        n = len(values)
        assert r["calls"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n


def test_intent_model_beats_majority_on_held_out_calls(spark):
    calls = load_table(spark, _dir(), "interactions").select("id", "transcript", "summary", "intent_detected")
    labelled = calls.where(F.coalesce(F.trim("intent_detected"), F.lit("")) != "")
    # Held-out fifth chosen by a hash of the id, for evaluation only.
    fold = F.abs(F.xxhash64("id")) % 5
    train, test = labelled.where(fold != 0), labelled.where(fold == 0)
    model = analytics.fit_intent_model(train)
    scored = analytics.score_intents(model, test).collect()
    accuracy = sum(r["predicted_intent"] == r["intent_detected"] for r in scored) / len(scored)
    counts = {}
    for r in test.collect():
        counts[r["intent_detected"]] = counts.get(r["intent_detected"], 0) + 1
    majority = max(counts.values()) / sum(counts.values())
    assert accuracy > majority + 0.1, (accuracy, majority)


def test_intent_classifier_scores_every_call(spark):
    d = _dir()
    out = insights.intent_classifier(spark, d)
    assert out.count() == load_table(spark, d, "interactions").count()
    assert out.where(F.col("predicted_intent").isNull()).count() == 0


def test_propensity_ranks_every_open_lead_once(spark):
    d = _dir()
    out = insights.lead_close_propensity(spark, d).collect()
    leads = load_table(spark, d, "leads")
    open_leads = leads.where(~F.coalesce(F.col("lead_status").isin("Closed", "Lost"), F.lit(False))).count()
    assert len(out) == open_leads
    assert sorted(r["rank"] for r in out) == list(range(1, open_leads + 1))
    by_rank = sorted(out, key=lambda r: r["rank"])
    assert all(a["close_probability"] >= b["close_probability"] for a, b in zip(by_rank, by_rank[1:]))


def test_propensity_learns_from_decided_leads_only(spark):
    d = _dir()
    leads, calls, books = (load_table(spark, d, t) for t in ("leads", "interactions", "bookings"))
    won = F.col("source") == "won"
    # Made up for the test: every decided lead of one source closed, all others were lost; most leads are open.
    leads = (leads.withColumn("source", F.when(F.crc32("id") % 2 == 0, "won").otherwise("lost"))
             .withColumn("lead_status", F.when(F.crc32("id") % 5 > 0, "New").when(won, "Closed").otherwise("Lost")))
    source = {r.id: r.source for r in leads.select("id", "source").collect()}
    scored = analytics.lead_close_propensity(leads, calls, books).collect()
    assert scored and all((r.close_probability > 0.5) == (source[r.lead_id] == "won") for r in scored)
    undecided = analytics.lead_close_propensity(leads.where("lead_status = 'New'"), calls, books).collect()
    assert len(undecided) == len(scored) and all(r.close_probability is None for r in undecided)


def _phone_key(p):
    if p is None:
        return None
    d = "".join(ch for ch in p if ch.isdigit() and ch.isascii())
    if len(d) == 11 and d.startswith("1"):
        d = d[1:]
    return d if len(d) == 10 else None
