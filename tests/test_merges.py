"""Batch merges equal a row-by-row replay of the same requests, on the sample and odd tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from leadflow.operators import merges
from leadflow.sources.tables import load_table
from tests import replay
from tests.compare import norm

AS_OF = "2025-06-27 12:00:00"
SCALES = ["sf0.01", "odd"]


def _dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _bag(records, cols, drop=()):
    keep = [c for c in cols if c not in drop]
    return sorted((tuple(norm(r[c]) for c in keep) for r in records), key=repr)


def _spark_bag(df, drop=()):
    return _bag([r.asDict() for r in df.collect()], df.columns, drop)


@pytest.mark.parametrize("scale", SCALES)
def test_upsert_leads_and_sync_contacts_equal_replay(spark, scale):
    d = _dir(scale)
    leads, changes, contacts = (load_table(spark, d, t) for t in ("leads", "lead_changes", "contacts"))
    nxt, inserting, rejects = merges.upsert_leads(leads, changes, AS_OF)
    want_leads, want_inserting = replay.upsert_leads(replay.rows(d, "leads"), replay.rows(d, "lead_changes"))
    assert _spark_bag(nxt) == _bag(want_leads, nxt.columns)
    assert sorted(r["lead_id"] for r in inserting.collect()) == sorted(r["lead_id"] for r in want_inserting)

    got_contacts = merges.sync_contacts(contacts, inserting, AS_OF)
    want_contacts = replay.sync_contacts(replay.rows(d, "contacts"), want_inserting)
    assert _spark_bag(got_contacts) == _bag(want_contacts, got_contacts.columns)


@pytest.mark.parametrize("scale", SCALES)
def test_patch_leads_equals_replay(spark, scale):
    d = _dir(scale)
    nxt, rejects = merges.patch_leads(load_table(spark, d, "leads"), load_table(spark, d, "lead_changes"), AS_OF)
    want, want_rejects = replay.patch_leads(replay.rows(d, "leads"), replay.rows(d, "lead_changes"))
    assert _spark_bag(nxt) == _bag(want, nxt.columns)
    assert {r["_seq"]: r["reject_reason"] for r in rejects.collect()} == want_rejects


@pytest.mark.parametrize("scale", SCALES)
def test_patch_leads_with_small_buckets_equals_replay(spark, scale):
    d = _dir(scale)
    nxt, rejects = merges.patch_leads(load_table(spark, d, "leads"), load_table(spark, d, "lead_changes"), AS_OF,
                                      bucket_size=37)
    want, want_rejects = replay.patch_leads(replay.rows(d, "leads"), replay.rows(d, "lead_changes"))
    assert _spark_bag(nxt) == _bag(want, nxt.columns)
    assert {r["_seq"]: r["reject_reason"] for r in rejects.collect()} == want_rejects


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("with_deletes", [False, True])
def test_booking_edits_equal_replay(spark, scale, with_deletes):
    d = _dir(scale)
    nxt, _ = merges.patch_bookings(load_table(spark, d, "bookings"), load_table(spark, d, "booking_changes"),
                                   AS_OF, deletes_first=with_deletes)
    want = replay.edit_bookings(replay.rows(d, "bookings"), replay.rows(d, "booking_changes"), with_deletes)
    assert _spark_bag(nxt) == _bag(want, nxt.columns)


@pytest.mark.parametrize("scale", SCALES)
def test_upsert_contacts_equals_replay(spark, scale):
    d = _dir(scale)
    changes = load_table(spark, d, "lead_changes").where(F.col("op") == "upsert")
    nxt = merges.upsert_contacts(load_table(spark, d, "contacts"), changes, AS_OF)
    want = replay.upsert_contacts(replay.rows(d, "contacts"), replay.rows(d, "lead_changes"))
    assert _spark_bag(nxt) == _bag(want, nxt.columns)


@pytest.mark.parametrize("scale", SCALES)
def test_backfill_contacts_equals_replay(spark, scale):
    d = _dir(scale)
    nxt = merges.backfill_contacts(load_table(spark, d, "contacts"), load_table(spark, d, "leads"), AS_OF)
    want = replay.backfill_contacts(replay.rows(d, "contacts"), replay.rows(d, "leads"))
    assert _spark_bag(nxt, drop=("id",)) == _bag(want, nxt.columns, drop=("id",))
    # New contacts get distinct fresh ids.
    assert nxt.select("id").distinct().count() == nxt.count()


@pytest.mark.parametrize("scale", SCALES)
def test_all_lead_requests_in_order_equal_replay(spark, scale):
    d = _dir(scale)
    nxt, inserting, deleted, rejects = merges.apply_lead_requests(
        load_table(spark, d, "leads"), load_table(spark, d, "lead_changes"), AS_OF, bucket_size=53)
    want = replay.apply_all(replay.rows(d, "leads"), replay.rows(d, "lead_changes"))
    assert _spark_bag(nxt) == _bag(want, nxt.columns)
