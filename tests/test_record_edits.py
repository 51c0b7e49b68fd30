"""Desk edits and the nightly run equal a plain replay, one request at a time; requests are made up from the lead log."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from leadflow.operators import phone_holders, record_edits
from leadflow.plans import intake, nightly
from leadflow.sources.tables import load_table, new_run_dir
from tests import replay
from tests.compare import norm

AS_OF = "2025-06-27 12:00:00"
SCALES = ["sf0.01", "odd"]


def _dir(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _bag(records, cols, drop=()):
    return sorted((tuple(norm(r[c]) for c in cols if c not in drop) for r in records), key=repr)


def _smallest(rows, *keys):
    found = {}
    for r in rows:
        for k in keys:
            if r[k] is not None:
                found[r[k]] = min(r["id"], found.get(r[k], r["id"]))
    return found


def _edit(state, requests, allowed, scope=None, one_holder=False):
    """Replays patches and deletes on ``state`` (id to row); returns reasons by request."""
    refused, holders = {}, {}
    for r in state.values():
        holders.setdefault(r.get("phone"), set()).add(r["id"])
    gone = set()
    for ch in sorted(requests, key=lambda c: c["_seq"]):
        row = state.get(ch["id"])
        if row is not None and scope and row[scope] != ch[scope]:
            row = None
        if ch["op"] == "delete" and row is not None:
            holders[row.get("phone")].discard(row["id"])
            gone.add(row["id"])
            del state[row["id"]]
        if ch["op"] != "patch":
            continue
        if row is None:
            refused[ch["_seq"]] = "deleted_id" if ch["id"] in gone else "unknown_id"
            continue
        named = [c for c in allowed if c in (ch["_set"] or [])]
        if one_holder and "phone" in named and ch["phone"] is not None and holders.get(ch["phone"], set()) - {row["id"]}:
            refused[ch["_seq"]] = "phone_taken"
            continue
        if "phone" in named:
            holders[row["phone"]].discard(row["id"])
            holders.setdefault(ch["phone"], set()).add(row["id"])
        row.update({c: ch[c] for c in named})
        if named and "updated_at" in row:
            row["updated_at"] = replay.AS_OF
    return refused


@pytest.mark.parametrize("scale", SCALES)
def test_contact_changes(spark, scale):
    d = _dir(scale)
    contacts, changes = replay.rows(d, "contacts"), replay.rows(d, "lead_changes")
    of_lead = _smallest(contacts, "athlete_lead_id", "lifestyle_lead_id")
    requests = [{**c, "id": of_lead.get(c["lead_id"])} for c in changes if c["op"] in ("patch", "delete")]
    # Also chains in which a phone is freed and taken, and one passed on after a deletion.
    last, ids = max(c["_seq"] for c in changes), sorted(r["id"] for r in contacts if r["phone"])[:40]
    phones = {r["id"]: r["phone"] for r in contacts}
    for k, (a, b) in enumerate(zip(ids, ids[1:])):
        values = dict.fromkeys(record_edits.CONTACT_COLUMNS)
        op = "delete" if k % 7 == 3 else "patch"
        requests.append({**values, "_seq": last + 1 + k, "op": op, "id": a, "phone": phones[b], "_set": ["phone"]})
        requests.append({**values, "_seq": last + 100 - k, "op": "patch", "id": a, "phone": f"new {k}", "_set": ["phone"]})
    cols = ["_seq", "op", "id", "_set", *record_edits.CONTACT_COLUMNS]
    df = spark.createDataFrame([[r[c] for c in cols] for r in requests],
                               "_seq long, op string, id string, _set array<string>, first_name string, last_name string, "
                               "email string, phone string, tags array<string>, notes string")
    out = new_run_dir(spark, "contacts")
    got = intake.apply_contact_changes(load_table(spark, d, "contacts"), load_table(spark, d, "bookings"), df, AS_OF, out)
    state = {r["id"]: dict(r) for r in contacts}
    refused = _edit(state, requests, record_edits.CONTACT_COLUMNS, one_holder=True)
    assert _bag([r.asDict() for r in got.collect()], got.columns) == _bag(state.values(), got.columns)
    assert {r["_seq"]: r["reject_reason"] for r in spark.read.parquet(f"{out}/quarantine").collect()} == refused
    want = [r if r["contact_id"] is None or r["contact_id"] in state or r["contact_id"] not in phones
            else {**r, "contact_id": None, "updated_at": replay.AS_OF} for r in replay.rows(d, "bookings")]
    bookings = spark.read.parquet(f"{out}/bookings")
    assert _bag([r.asDict() for r in bookings.collect()], bookings.columns) == _bag(want, bookings.columns)


@pytest.mark.parametrize("scale", SCALES)
def test_deal_changes(spark, scale):
    d = _dir(scale)
    deals, changes = replay.rows(d, "deals"), replay.rows(d, "lead_changes")
    of_lead = _smallest(deals, "lead_id")
    requests = [{**c, "id": of_lead.get(c["lead_id"]), "stage": c["lead_status"], "op": c["op"].replace("upsert", "create"),
                 "_set": ["stage" if x == "lead_status" else x for x in c["_set"]]} for c in changes]
    cols = ["_seq", "op", "id", "segment", "_set", "phone", "notes", "stage"]
    df = spark.createDataFrame([[r[c] for c in cols] for r in requests],
                               "_seq long, op string, id string, segment string, _set array<string>, phone string, "
                               "notes string, stage string")
    got, rejects = record_edits.edit_deals(load_table(spark, d, "deals"), df, AS_OF, "desk")
    state = {r["id"]: dict(r) for r in deals}
    good = [r for r in requests if r["segment"] in replay.SEGMENTS]
    refused = _edit(state, good, record_edits.DEAL_COLUMNS, scope="segment")
    refused |= {r["_seq"]: "bad_segment" for r in requests if r["segment"] not in replay.SEGMENTS}
    for r in good:
        if r["op"] == "create":
            new = {**dict.fromkeys(got.columns), "segment": r["segment"], "stage": "New Lead", "assigned_to": "Coach Tam",
                   "created_at": replay.AS_OF, "updated_at": replay.AS_OF}
            state[r["_seq"]] = new | {c: r[c] for c in record_edits.DEAL_COLUMNS if c in r["_set"]}
    rows = [r.asDict() for r in got.collect()]
    assert _bag(rows, got.columns, ["id"]) == _bag(state.values(), got.columns, ["id"])
    assert len({r["id"] for r in rows}) == len(rows)
    assert {r["_seq"]: r["reject_reason"] for r in rejects.collect()} == refused


def test_purchase_corrections_and_new_purchases(spark):
    schema = load_table(spark, _dir("sf0.01"), "purchases").schema
    old = [{**dict.fromkeys(schema.names), "id": "p1", "email": "a@x", "currency": "eur", "stripe_session_id": "s1"}]
    requests = spark.createDataFrame(
        [(1, "e1", "patch", "p1", ["email"], "", None), (2, "e2", "create", None, ["stripe_session_id"], None, "s2"),
         (3, "e3", "create", None, ["email", "stripe_session_id"], "late", "s2"), (4, "e4", "create", None, [], None, None),
         (5, "e5", "create", None, [], None, None), (6, "e6", "patch", "p9", ["email"], "b", None)],
        "_seq int, event_id string, op string, id string, _set array<string>, email string, stripe_session_id string")
    for c in record_edits.PURCHASE_COLUMNS:
        if c not in requests.columns:
            requests = requests.withColumn(c, F.lit(None).cast(schema[c].dataType))
    got, rejects = record_edits.edit_purchases(spark.createDataFrame(old, schema), requests, AS_OF)
    rows = sorted((r.email, r.currency, r.stripe_session_id, r.amount_paid and str(r.amount_paid), r.delivery_status)
                  for r in got.na.fill("-").collect())
    assert rows == [("", "eur", "s1", None, "-"), ("-", "usd", "-", "65.00", "Pending"),
                    ("-", "usd", "-", "65.00", "Pending"), ("-", "usd", "s2", "65.00", "Pending")]
    assert [(r.id, r.reject_reason) for r in rejects.collect()] == [("p9", "unknown_id")]


def test_later_rounds_judge_fewer_requests(spark, monkeypatch):
    records = spark.createDataFrame([(f"h{i}", "", f"p{i}") for i in range(400)], "holder string, scope string, phone string")
    # h0 leaves its phone, h1 takes it, h2 takes h1's, ... five in a row; all others ask for a phone that is never free.
    moves = [(0, "h0", "", "free")] + [(i, f"h{i}", "", f"p{i - 1}") for i in range(1, 6)]
    moves += [(i, f"h{i}", "", "p399") for i in range(6, 399)]
    judged, judge = [], phone_holders._judged

    def counted(points, claims, bucket_size):
        judged.append(points.count())
        return judge(points, claims, bucket_size)

    monkeypatch.setattr(phone_holders, "_judged", counted)
    accepted, _ = phone_holders.settle(records, spark.createDataFrame(moves, "_seq long, holder string, scope string, phone string"))
    assert {r["_seq"] for r in accepted.where("ok").collect()} == set(range(6))
    assert judged[0] == 399 and max(judged[1:]) <= 8


@pytest.mark.parametrize("scale", SCALES)
def test_nightly_run(spark, scale):
    d = _dir(scale)
    out = new_run_dir(spark, "nightly")
    got = nightly.nightly_refresh(spark, d, AS_OF, out).collect()[0].asDict()
    leads = replay.apply_all(replay.rows(d, "leads"), replay.rows(d, "lead_changes"))
    bookings = replay.edit_bookings(replay.rows(d, "bookings"), replay.rows(d, "booking_changes"), True)
    assert got["total_leads"] == len(leads) and got["total_bookings"] == len(bookings)
    assert got["closed_leads"] == sum(r["lead_status"] == "Closed" for r in leads)
    assert got["upcoming_bookings"] == sum(r["booking_date"] is not None and r["booking_date"] >= replay.AS_OF.date()
                                           for r in bookings)
    texts = {t for r in spark.read.parquet(f"{out}/sms_log").collect() for t in (r["to_number"],)}
    plain = {"".join(c for c in t.removeprefix("+1") if c in "0123456789") for t in texts}
    assert got["opted_out_leads"] == sum(bool(r["opted_out"]) or r["phone"] in texts | plain for r in leads)
    kept = {r["id"] for r in leads}
    gone = {r["id"] for r in replay.rows(d, "leads")} - kept
    assert not gone & {r["lead_id"] for r in spark.read.parquet(f"{out}/deals").select("lead_id").collect()}
