"""Edge cases on small hand-built rows: boundaries, NULLs, empties, ordering and merge order.

All names, phones and messages below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from leadflow.operators import consent, kpis, listings, merges, profiles
from leadflow.sources.schemas import SCHEMAS

UTC = dt.timezone.utc


def t(*a):
    return dt.datetime(*a, tzinfo=UTC)


def make(spark, table, rows):
    cols = SCHEMAS[table].fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], SCHEMAS[table])


def lead(i, **kw):
    base = {"id": f"L{i:02d}", "segment": "athlete", "created_at": t(2025, 6, 1), "lead_status": "New",
            "tags": [], "opted_out": False}
    base.update(kw)
    return base


def test_week_starts_monday_and_sunday_belongs_before(spark):
    leads = make(spark, "leads", [lead(1, created_at=t(2025, 6, 16, 0, 0, 0)),
                                  lead(2, created_at=t(2025, 6, 15, 23, 59, 59)),
                                  lead(3, created_at=None)])
    # as_of is Sunday 2025-06-22: the week began Monday 2025-06-16.
    assert kpis.leads_this_week(leads, "2025-06-22 10:00:00").first()[0] == 1


def test_hot_leads_boundaries(spark):
    as_of = "2025-06-27 12:00:00"
    leads = make(spark, "leads", [
        lead(1, created_at=t(2025, 6, 20, 12)),                 # exactly 168 hours: not hot
        lead(2, created_at=t(2025, 7, 2)),                      # future: hot
        lead(3, created_at=t(2025, 6, 26), lead_status=None),   # NULL status: not hot
        lead(4, created_at=t(2025, 6, 26), lead_status="Contacted"),
        lead(5, created_at=t(2025, 6, 26), lead_status="new"),
    ])
    assert kpis.hot_leads(leads, as_of).first()[0] == 2


def test_close_rate_rounds_the_double_product(spark):
    def rate(closed, total):
        rows = [lead(i, lead_status="Closed" if i < closed else "New") for i in range(total)]
        df = make(spark, "leads", rows) if rows else spark.createDataFrame([], SCHEMAS["leads"])
        return kpis.close_rate(df).first()["close_rate"]
    assert rate(0, 0) == 0
    assert rate(1, 8) == 13
    assert rate(23, 40) == 57


def test_status_and_source_defaults(spark):
    leads = make(spark, "leads", [lead(1, lead_status=None, source=None), lead(2, lead_status="", source=""),
                                  lead(3, lead_status="New", source="Web"), lead(4, lead_status="new", source="web")])
    counts = {r["status"]: r["leads"] for r in kpis.status_counts(leads).collect()}
    assert counts == {"New": 3, "new": 1}
    top = [(r["rank"], r["source"], r["leads"]) for r in kpis.top_sources(leads, 5).collect()]
    assert top == [(1, "Unknown", 2), (2, "Web", 1), (3, "web", 1)]


def test_booking_dated_yesterday_is_listed_but_not_counted(spark):
    as_of = "2025-06-27 12:00:00"
    b = make(spark, "bookings", [{"id": "B1", "booking_date": dt.date(2025, 6, 26), "status": "Scheduled",
                                  "segment": "athlete"},
                                 {"id": "B2", "booking_date": None, "status": "Scheduled", "segment": "athlete"}])
    assert kpis.booking_counts(b, as_of).first()["upcoming_bookings"] == 0
    assert [r["id"] for r in listings.filter_bookings(b, as_of, True, "Scheduled", "athlete").collect()] == ["B1"]


def test_dashboard_on_empty_tables_is_one_row_of_zeros(spark):
    e = {name: spark.createDataFrame([], SCHEMAS[name]) for name in ("leads", "bookings", "deals", "purchases")}
    rows = kpis.dashboard(e["leads"], e["bookings"], e["deals"], e["purchases"], "2025-06-27 12:00:00").collect()
    assert len(rows) == 1
    assert all(v == 0 for v in rows[0].asDict().values())


def test_refunds_and_null_amounts_are_counted(spark):
    p = make(spark, "purchases", [{"id": "U1", "amount_paid": Decimal("65.00"), "refunded": True},
                                  {"id": "U2", "amount_paid": None},
                                  {"id": "U3", "amount_paid": Decimal("-5.50")}])
    r = kpis.purchase_totals(p).first()
    assert (r["total_purchases"], r["purchase_revenue"]) == (3, Decimal("59.50"))


def test_search_does_not_span_first_and_last_name(spark):
    leads = make(spark, "leads", [lead(1, first_name="Ann", last_name="Lee"), lead(2, email="ANNLEE@x.test")])
    assert [r["id"] for r in listings.search_people(leads, "nn le").collect()] == []
    assert [r["id"] for r in listings.search_people(leads, "annlee").collect()] == ["L02"]


def test_null_created_at_is_first_in_pages_and_last_in_activity(spark):
    leads = make(spark, "leads", [lead(1, created_at=None, first_name=None, last_name=None),
                                  lead(2, created_at=t(2025, 6, 2)), lead(3, created_at=t(2025, 6, 3))])
    page = listings.page_leads(leads, None, None, None, "created_at", False, 1, 25).orderBy("row_no").collect()
    assert [r["id"] for r in page] == ["L01", "L03", "L02"] and page[0]["total"] == 3
    act = listings.recent_activity(leads, spark.createDataFrame([], SCHEMAS["bookings"]), 10).collect()
    assert [(r["record_id"], r["name"]) for r in act][-1] == ("L01", "")


def test_opt_out_keywords_and_phone_matching(spark):
    inbound = make(spark, "inbound_sms", [
        {"message_id": "m1", "received_at": t(2025, 1, 1), "sender": "+12025550100", "body": "\tstop\n"},
        {"message_id": "m1", "received_at": t(2025, 1, 1), "sender": "+12025550100", "body": "\tstop\n"},
        {"message_id": "m2", "received_at": t(2025, 1, 2), "sender": "+12025550100", "body": "STOP please"},
        {"message_id": "m3", "received_at": t(2025, 1, 3), "sender": "+12025550100", "body": "START"},
        {"message_id": "m4", "received_at": t(2025, 1, 4), "sender": "+12025550100", "body": None},
        {"message_id": "m5", "received_at": t(2025, 1, 5), "sender": "+12025550100", "body": "　end "},
        {"message_id": "m6", "received_at": t(2025, 1, 6), "sender": "+12025550100", "body": "ＳＴＯＰ"},
    ])
    found = consent.detect_opt_outs(inbound)
    assert sorted(r["message_id"] for r in found.collect()) == ["m1", "m5"]
    leads = make(spark, "leads", [lead(1, phone="2025550100"), lead(2, phone="+12025550100"),
                                  lead(3, phone="(202) 555-0100")])
    marked = {r["id"]: (r["opted_out"], r["opted_out_at"]) for r in consent.apply_opt_outs(leads, found).collect()}
    assert marked["L01"][0] and marked["L02"][0] and not marked["L03"][0]
    assert marked["L01"][1].replace(tzinfo=None) == dt.datetime(2025, 1, 5)


def _change(seq, op="upsert", segment="lifestyle", **cols):
    row = {"_seq": seq, "op": op, "received_at": t(2025, 6, 1), "segment": segment, "_set": list(cols)}
    row.update(cols)
    return row


def test_two_upserts_for_a_new_phone(spark):
    leads = make(spark, "leads", [lead(1, phone="111", segment="athlete")])
    changes = make(spark, "lead_changes", [_change(1, phone="999", email="first@x.test"),
                                           _change(2, phone="999", email="second@x.test")])
    nxt, inserting, _ = merges.upsert_leads(leads, changes, "2025-06-27 12:00:00")
    new = [r for r in nxt.collect() if r["phone"] == "999"]
    assert len(new) == 1 and new[0]["email"] == "second@x.test"
    contacts = make(spark, "contacts", [{"id": "C1", "phone": "999", "segment": "athlete",
                                         "athlete_lead_id": "L77", "contact_type": "Member"}])
    synced = merges.sync_contacts(contacts, inserting, "2025-06-27 12:00:00").collect()
    assert len(synced) == 1
    c = synced[0]
    assert (c["email"], c["segment"], c["athlete_lead_id"], c["contact_type"]) == \
        ("first@x.test", "lifestyle", "L77", "Lead")
    assert c["lifestyle_lead_id"] == new[0]["id"]


def test_booking_patch_absent_versus_null(spark):
    b = make(spark, "bookings", [{"id": "B1", "status": "Scheduled", "notes": "call first", "phone": "1"}])
    changes = make(spark, "booking_changes", [
        {"_seq": 1, "op": "patch", "received_at": t(2025, 6, 1), "booking_id": "B1",
         "_set": ["notes", "phone"], "notes": None, "phone": "2"},
        {"_seq": 2, "op": "patch", "received_at": t(2025, 6, 1), "booking_id": "B9", "_set": ["status"],
         "status": "Cancelled"}])
    nxt, rejects = merges.patch_bookings(b, changes, "2025-06-27 12:00:00")
    r = nxt.first()
    assert (r["notes"], r["status"], r["phone"]) == (None, "Scheduled", "1")
    assert [x["booking_id"] for x in rejects.collect()] == ["B9"]


def test_deleted_lead_clears_deal_reference(spark):
    deals = make(spark, "deals", [{"id": "P1", "segment": "athlete", "lead_id": "L01"},
                                  {"id": "P2", "segment": "athlete", "lead_id": "L02"}])
    deleted = spark.createDataFrame([("L01",)], "id string")
    nxt, cleared = merges.clear_references(deals, ["lead_id"], deleted, "2025-06-27 12:00:00")
    assert {r["id"]: r["lead_id"] for r in nxt.collect()} == {"P1": None, "P2": "L02"}
    assert [tuple(r) for r in cleared.collect()] == [("P1", "lead_id", "L01")]


def test_block_block_unblock_block_leaves_one_row(spark):
    d = dt.date(2025, 7, 4)
    acts = make(spark, "admin_actions", [
        {"_seq": s, "requested_at": t(2025, 6, s), "action": a, "blocked_date": d, "reason": ""}
        for s, a in [(1, "block"), (2, "block"), (3, "unblock"), (4, "block")]])
    kept, _ = merges.apply_date_blocks(None, acts)
    rows = kept.collect()
    assert [(r["block_seq"], r["reason"]) for r in rows] == [(4, None)]


def test_purchase_sessions_first_wins_and_null_sessions_insert(spark):
    stored = make(spark, "purchases", [{"id": "U0", "stripe_session_id": "s-old"}])
    intake = make(spark, "purchase_intake", [
        {"event_id": "e1", "received_at": t(2025, 1, 1), "stripe_session_id": "s1"},
        {"event_id": "e1", "received_at": t(2025, 1, 1), "stripe_session_id": "s1"},
        {"event_id": "e2", "received_at": t(2025, 1, 2), "stripe_session_id": "s1"},
        {"event_id": "e3", "received_at": t(2025, 1, 3), "stripe_session_id": None},
        {"event_id": "e4", "received_at": t(2025, 1, 4), "stripe_session_id": None},
        {"event_id": "e5", "received_at": t(2025, 1, 5), "stripe_session_id": "s-old"},
    ])
    outcomes, inserted = merges.ingest_purchases(stored, intake, "2025-06-27 12:00:00")
    got = {r["event_id"]: (r["outcome"], r["matched_purchase_id"], r["matched_event_id"])
           for r in outcomes.collect()}
    assert got == {"e1": ("inserted", None, None), "e2": ("duplicate", None, "e1"),
                   "e3": ("inserted", None, None), "e4": ("inserted", None, None),
                   "e5": ("duplicate", "U0", None)}
    assert inserted.count() == 3


def test_profile_caps_and_one_deal(spark):
    leads = make(spark, "leads", [lead(1, phone="555")])
    inter = make(spark, "interactions", [{"id": f"I{i:02d}", "segment": "athlete", "lead_id": "L01",
                                          "created_at": t(2025, 1, 1 + i)} for i in range(25)])
    books = make(spark, "bookings", [{"id": f"B{i:02d}", "phone": "555",
                                      "booking_date": dt.date(2025, 1, 1 + i)} for i in range(12)])
    deals = make(spark, "deals", [{"id": "P1", "segment": "athlete", "lead_id": "L01", "created_at": t(2025, 1, 1)},
                                  {"id": "P2", "segment": "athlete", "lead_id": "L01", "created_at": t(2025, 2, 1)}])
    p = profiles.lead_profiles(leads, deals, inter, books).collect()
    assert len(p) == 1
    assert (len(p[0]["interactions"]), len(p[0]["bookings"]), p[0]["pipeline"]["id"]) == (20, 10, "P2")
    assert p[0]["interactions"][0]["id"] == "I24"


def test_backfill_prefers_existing_contacts_then_athletes(spark):
    contacts = make(spark, "contacts", [{"id": "C1", "phone": "111", "tags": [], "opted_out": False}])
    leads = make(spark, "leads", [lead(1, phone="111"), lead(2, segment="lifestyle", phone="222"),
                                  lead(3, segment="athlete", phone="222"), lead(4, phone=None)])
    nxt = merges.backfill_contacts(contacts, leads, "2025-06-27 12:00:00")
    added = sorted((r["phone"] or "-", r["athlete_lead_id"], r["lifestyle_lead_id"])
                   for r in nxt.where(F.col("id") != "C1").collect())
    assert added == [("-", "L04", None), ("222", "L03", None)]


def test_dashboard_panels_are_one_row(spark):
    leads = make(spark, "leads", [lead(1, lead_status=None, source="Web"), lead(2, source="Web"),
                                  lead(3, lead_status="Closed", source=None)])
    bookings = make(spark, "bookings", [{"id": "B1", "created_at": t(2025, 6, 5), "full_name": ""}])
    row = kpis.dashboard_panels(leads, bookings).collect()
    assert len(row) == 1
    assert row[0]["status_counts"] == {"New": 2, "Closed": 1}
    assert [s["source"] for s in row[0]["top_sources"]] == ["Web", "Unknown"]
    assert row[0]["recent_activity"][0]["name"] == "Unknown"
    assert [b["id"] for b in row[0]["recent_bookings"]] == ["B1"]


def test_settings_map_is_never_null(spark):
    empty = spark.createDataFrame([], SCHEMAS["settings"])
    assert merges.settings_map(empty).collect()[0]["settings"] == {}


def test_dashboard_with_panels_and_json_export(spark, tmp_path):
    import json

    from leadflow.sources.tables import export_json

    leads = make(spark, "leads", [lead(1, source="Web", first_name="Ada", last_name=None)])
    bookings = make(spark, "bookings", [{"id": "B1", "created_at": t(2025, 6, 5), "full_name": "Bo Li"}])
    empty = {n: spark.createDataFrame([], SCHEMAS[n]) for n in ("deals", "purchases")}
    row = kpis.dashboard_with_panels(leads, bookings, empty["deals"], empty["purchases"],
                                     "2025-06-27 12:00:00").collect()
    assert len(row) == 1 and row[0]["total_leads"] == 1 and row[0]["status_counts"] == {"New": 1}
    out = export_json(leads, str(tmp_path / "leads_json"))
    obj = json.loads(out.first()["json"])
    assert obj["last_name"] is None and obj["created_at"] == "2025-06-01T00:00:00.000000Z"
    assert spark.read.text(str(tmp_path / "leads_json")).count() == 1


def test_tables_round_trip_through_json_and_csv(spark, tmp_path):
    import os

    from leadflow.sources.tables import load_table, write_table

    src = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    leads = load_table(spark, src, "leads")
    write_table(leads, str(tmp_path / "leads.json"), fmt="json")
    back = load_table(spark, str(tmp_path), "leads", fmt="json")
    assert sorted(map(repr, back.collect())) == sorted(map(repr, leads.collect()))

    deals = load_table(spark, src, "deals")
    write_table(deals, str(tmp_path / "deals.csv"), fmt="csv")
    again = load_table(spark, str(tmp_path), "deals", ["id", "deal_value", "created_at"], fmt="csv")
    assert sorted(map(repr, again.collect())) == sorted(map(repr, deals.select("id", "deal_value",
                                                                               "created_at").collect()))


def test_new_ids_differ_between_batches_and_logs(spark):
    """Arrival numbers that start again never repeat an id; a retried batch gives its ids again."""
    row = {"_seq": 1, "op": "upsert", "segment": "athlete", "_set": ["first_name"], "first_name": "Ann"}
    changes = spark.createDataFrame([tuple(row.get(c) for c in SCHEMAS["lead_changes"].fieldNames())],
                                    SCHEMAS["lead_changes"])
    leads, contacts = (spark.createDataFrame([], SCHEMAS[t]) for t in ("leads", "contacts"))
    first, inserting, _ = merges.upsert_leads(leads, changes, "2025-06-27 12:00:00")
    again, _, _ = merges.upsert_leads(leads, changes, "2025-06-27 12:00:00")
    both, _, _ = merges.upsert_leads(first, changes, "2025-06-27 13:00:00")
    assert first.first()["id"] == again.first()["id"]
    assert both.select("id").distinct().count() == 2
    synced = merges.sync_contacts(contacts, inserting, "2025-06-27 12:00:00")
    added = merges.upsert_contacts(synced, changes, "2025-06-27 12:00:00")
    assert added.select("id").distinct().count() == 2
