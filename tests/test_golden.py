"""A gym with eleven leads and hand-computed results.

The people, phones and sources are made up for the test; every row is created
at the reporting instant, with no tags and no opt-outs.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from leadflow.operators import kpis, merges, profiles
from leadflow.sources.schemas import SCHEMAS

AS_OF = dt.datetime(2025, 6, 27, 12, tzinfo=dt.timezone.utc)
ATHLETES = [("Billboard", "Booked"), ("School visit", "New"), ("Friend", "Closed"), ("School visit", "Contacted"),
            ("Flyer", "Showed")]
LIFESTYLE = [("Flyer", "New"), ("Friend", "New"), ("Radio", "Closed"), ("Flyer", "Contacted"), ("Radio", "Closed"),
             ("Open day", "New")]
BOOKED = [("a1", -3), ("a5", 0), ("l3", 6), ("l6", 20)]  # lead and days from the reporting day


def _rows(table, dicts):
    cols = SCHEMAS[table].fieldNames()
    return [tuple(d.get(c) for c in cols) for d in dicts]


@pytest.fixture(scope="module")
def gym(spark):
    leads = []
    for seg, people in (("athlete", ATHLETES), ("lifestyle", LIFESTYLE)):
        for i, (source, status) in enumerate(people, start=1):
            n = len(leads)
            leads.append({"id": f"{seg[0]}{i}", "segment": seg, "created_at": AS_OF, "updated_at": AS_OF,
                          "first_name": f"First{n}", "last_name": f"Last{n}", "phone": f"55501{n:05d}",
                          "source": source, "lead_status": status, "tags": [], "opted_out": False})
    by_id = {l["id"]: l for l in leads}
    bookings = [{"id": f"B{k}", "phone": by_id[lid]["phone"], "segment": by_id[lid]["segment"],
                 "booking_date": AS_OF.date() + dt.timedelta(days=days), "created_at": AS_OF,
                 "status": "Scheduled"}
                for k, (lid, days) in enumerate(BOOKED)]
    leads_df = spark.createDataFrame(_rows("leads", leads), SCHEMAS["leads"])
    bookings_df = spark.createDataFrame(_rows("bookings", bookings), SCHEMAS["bookings"])
    derived = profiles.derive_deals(leads_df)
    deals_df = derived.select(F.concat(F.lit("P"), "lead_id").alias("id"), "segment", "lead_id", "phone",
                              "full_name", "stage", "deal_value", "close_probability")
    return {"leads": leads_df, "bookings": bookings_df, "deals": deals_df, "derived": derived,
            "purchases": spark.createDataFrame([], SCHEMAS["purchases"])}


def test_dashboard(spark, gym):
    credits = spark.createDataFrame([(50,)], "balance int")
    row = kpis.dashboard(gym["leads"], gym["bookings"], gym["deals"], gym["purchases"],
                         AS_OF, credits=credits).first().asDict()
    assert row == {"total_leads": 11, "athlete_leads": 5, "lifestyle_leads": 6, "leads_this_week": 11,
                   "hot_leads": 6, "closed_leads": 3, "close_rate": 27, "total_bookings": 4,
                   "upcoming_bookings": 3, "total_deal_value": Decimal("10800.00"), "total_purchases": 0,
                   "purchase_revenue": Decimal("0.00"), "credit_balance": 50}


def test_status_counts_and_top_sources(gym):
    assert {r["status"]: r["leads"] for r in kpis.status_counts(gym["leads"]).collect()} == \
        {"New": 4, "Contacted": 2, "Booked": 1, "Showed": 1, "Closed": 3}
    assert [(r["source"], r["leads"]) for r in kpis.top_sources(gym["leads"]).orderBy("rank").collect()] == \
        [("Flyer", 3), ("Friend", 2), ("Radio", 2), ("School visit", 2), ("Billboard", 1)]


def test_derived_deals(gym):
    stages = {}
    for r in gym["derived"].collect():
        stages[r["stage"]] = stages.get(r["stage"], 0) + 1
    assert stages == {"New Lead": 6, "Closed Won": 3, "Assessment Booked": 1, "Assessment Complete": 1}


def test_backfill_twice(spark, gym):
    empty = spark.createDataFrame([], SCHEMAS["contacts"])
    once = merges.backfill_contacts(empty, gym["leads"], AS_OF)
    assert once.count() == 11
    twice = merges.backfill_contacts(once, gym["leads"], AS_OF, run_tag="second")
    assert twice.count() == 11
