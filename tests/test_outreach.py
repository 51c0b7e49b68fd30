"""Outreach and booking intake on a few rows made up for the test."""

from __future__ import annotations

import datetime as dt

from leadflow.operators import outreach

NOON = dt.datetime(2025, 6, 27, 12, tzinfo=dt.timezone.utc)


def test_texts_after_opt_out(spark):
    hour = dt.timedelta(hours=1)
    opt_outs = spark.createDataFrame([("+19625550123", NOON), ("(962) 555-0123", NOON + 2 * hour), ("", NOON)],
                                     "sender string, received_at timestamp")
    log = spark.createDataFrame(
        [("a", "b", "962.555.0123", "sent", NOON + hour, None), ("b", "b", "9625550123", "delivered", None, NOON + hour),
         ("c", "b", "9625550123", "sent", NOON, None), ("d", "b", "9625550123", "failed", NOON + hour, None),
         ("e", "b", "", "sent", NOON + hour, None), ("f", "b", "9625550123", "sent", None, None)],
        "id string, blast_id string, to_number string, status string, sent_at timestamp, created_at timestamp")
    assert {r["id"] for r in outreach.texts_after_opt_out(log, opt_outs).collect()} == {"a", "b"}
