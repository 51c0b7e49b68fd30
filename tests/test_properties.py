"""Property tests: random small batches against the row-by-row replay, and split batches.

Every lead, phone and request here is generated for the test.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from leadflow.operators import merges
from leadflow.sources.schemas import SCHEMAS
from tests import replay
from tests.compare import norm

AS_OF = "2025-06-27 12:00:00"
T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
PHONES = [None, "", "111", "222", "333"]
SEGMENTS = ["athlete", "lifestyle", "gym"]
COLUMNS = ["first_name", "phone", "lead_status", "sport", "age"]

lead_rows = st.lists(st.tuples(st.sampled_from(["athlete", "lifestyle"]), st.sampled_from(PHONES),
                               st.sampled_from(["New", "Booked", None])), min_size=1, max_size=6)
requests = st.lists(st.tuples(st.sampled_from(["upsert", "patch", "delete"]), st.sampled_from(SEGMENTS),
                              st.integers(0, 6), st.sets(st.sampled_from(COLUMNS), max_size=3),
                              st.sampled_from(PHONES), st.sampled_from(["Ann", None]),
                              st.sampled_from(["Closed", None])), min_size=1, max_size=10)


def _leads(rows):
    out = []
    for i, (seg, phone, status) in enumerate(rows):
        r = {c: None for c in SCHEMAS["leads"].fieldNames()}
        r.update(id=f"L{i}", segment=seg, phone=phone, lead_status=status, created_at=T0, updated_at=T0,
                 tags=[], opted_out=False)
        out.append(r)
    return out


def _changes(reqs):
    out = []
    for seq, (op, seg, target, cols, phone, name, status) in enumerate(reqs, start=1):
        r = {c: None for c in SCHEMAS["lead_changes"].fieldNames()}
        r.update(_seq=seq, op=op, received_at=T0, segment=seg, lead_id=f"L{target}", _set=sorted(cols))
        values = {"phone": phone, "first_name": name, "lead_status": status, "sport": "rowing", "age": 30}
        for c in cols:
            r[c] = values[c]
        out.append(r)
    return out


def _frame(spark, table, rows):
    cols = SCHEMAS[table].fieldNames()
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], SCHEMAS[table])


def _bag(rows, cols):
    return sorted((tuple(norm(r[c]) for c in cols) for r in rows), key=repr)


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(lead_rows, requests)
def test_upserts_equal_replay(spark, rows, reqs):
    leads, changes = _leads(rows), _changes(reqs)
    got, _, _ = merges.upsert_leads(_frame(spark, "leads", leads), _frame(spark, "lead_changes", changes), AS_OF)
    want, _ = replay.upsert_leads(leads, changes)
    assert _bag([r.asDict() for r in got.collect()], got.columns) == _bag(want, got.columns)


@SETTINGS
@given(lead_rows, requests)
def test_patches_equal_replay(spark, rows, reqs):
    leads, changes = _leads(rows), _changes(reqs)
    got, rejects = merges.patch_leads(_frame(spark, "leads", leads), _frame(spark, "lead_changes", changes), AS_OF)
    want, want_rejects = replay.patch_leads(leads, changes)
    assert _bag([r.asDict() for r in got.collect()], got.columns) == _bag(want, got.columns)
    assert {r["_seq"]: r["reject_reason"] for r in rejects.collect()} == want_rejects


@SETTINGS
@given(lead_rows, requests, st.integers(1, 4))
def test_patches_in_small_order_buckets_equal_replay(spark, rows, reqs, bucket):
    """Tiny arrival-order buckets make running values cross bucket borders."""
    leads, changes = _leads(rows), _changes(reqs)
    got, rejects = merges.patch_leads(_frame(spark, "leads", leads), _frame(spark, "lead_changes", changes),
                                      AS_OF, bucket_size=bucket)
    want, want_rejects = replay.patch_leads(leads, changes)
    assert _bag([r.asDict() for r in got.collect()], got.columns) == _bag(want, got.columns)
    assert {r["_seq"]: r["reject_reason"] for r in rejects.collect()} == want_rejects


@SETTINGS
@given(lead_rows, requests, st.integers(1, 9))
def test_splitting_a_batch_changes_nothing(spark, rows, reqs, cut):
    leads, changes = _leads(rows), _changes(reqs)
    whole, _ = merges.patch_leads(_frame(spark, "leads", leads), _frame(spark, "lead_changes", changes), AS_OF)
    first, _ = merges.patch_leads(_frame(spark, "leads", leads),
                                  _frame(spark, "lead_changes", changes[:cut]), AS_OF)
    second, _ = merges.patch_leads(first, _frame(spark, "lead_changes", changes[cut:] or changes[:0]), AS_OF)
    cols = whole.columns
    assert _bag([r.asDict() for r in second.collect()], cols) == _bag([r.asDict() for r in whole.collect()], cols)


@SETTINGS
@given(lead_rows, requests, st.integers(1, 5))
def test_mixed_requests_in_order_equal_replay(spark, rows, reqs, bucket):
    leads, changes = _leads(rows), _changes(reqs)
    got, _, _, _ = merges.apply_lead_requests(_frame(spark, "leads", leads), _frame(spark, "lead_changes", changes),
                                              AS_OF, bucket_size=bucket)
    want = replay.apply_all(leads, changes)
    assert _bag([r.asDict() for r in got.collect()], got.columns) == _bag(want, got.columns)
