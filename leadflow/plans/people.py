"""Per-lead views and cross-table people matching, as jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.operators import identity, profiles
from leadflow.sources.tables import load_table, new_run_dir, write_table

_PHONE_KEY = """CASE WHEN length(d) = 11 AND d LIKE '1%' THEN substr(d, 2) ELSE d END"""

DERIVE_DEALS_SQL = """
SELECT id AS lead_id, segment, phone, first_name || ' ' || last_name AS full_name,
       CASE lead_status
         WHEN 'Booked' THEN CASE WHEN segment = 'athlete' THEN 'Assessment Booked' ELSE 'Consultation Booked' END
         WHEN 'Showed' THEN CASE WHEN segment = 'athlete' THEN 'Assessment Complete'
                                 ELSE 'Consultation Complete' END
         WHEN 'Closed' THEN 'Closed Won'
         ELSE 'New Lead' END AS stage,
       CAST(CASE WHEN lead_status IN ('Booked', 'Showed', 'Closed')
                 THEN CASE WHEN segment = 'athlete' THEN 2400 ELSE 1800 END ELSE 0 END AS DECIMAL(18,2))
         AS deal_value,
       CASE lead_status WHEN 'Booked' THEN 50 WHEN 'Showed' THEN 70 WHEN 'Closed' THEN 100
                        WHEN 'Contacted' THEN 25 ELSE 10 END AS close_probability
FROM leads
"""

LEAD_DEAL_SQL = """
SELECT l.id AS lead_id, l.segment, count(d.id) AS deal_count, min(d.id) AS deal_id
FROM leads l LEFT JOIN deals d ON d.lead_id = l.id AND d.segment = l.segment
GROUP BY l.id, l.segment
"""

LEAD_INTERACTIONS_SQL = """
SELECT l.id AS lead_id,
       CAST(row_number() OVER (PARTITION BY l.id ORDER BY i.created_at DESC NULLS FIRST, i.id) AS INTEGER)
         AS rank,
       i.id AS interaction_id, i.created_at, i.interaction_type, i.summary
FROM leads l JOIN interactions i ON i.lead_id = l.id AND i.segment = l.segment
QUALIFY rank <= 20
"""

LEAD_BOOKINGS_SQL = """
SELECT l.id AS lead_id,
       CAST(row_number() OVER (PARTITION BY l.id ORDER BY b.booking_date DESC NULLS FIRST, b.id) AS INTEGER)
         AS rank,
       b.id AS booking_id, b.booking_date, b.status
FROM leads l JOIN bookings b ON b.phone = l.phone
WHERE l.phone <> ''
QUALIFY rank <= 10
"""

ATTACH_INTERACTIONS_TO_LEADS_SQL = """
SELECT i.id, i.segment, i.phone, min(l.id) AS lead_id
FROM interactions i JOIN leads l ON l.segment = i.segment AND l.phone = i.phone
GROUP BY i.id, i.segment, i.phone
"""

CROSS_SEGMENT_PEOPLE_SQL = f"""
WITH k AS (SELECT id, segment, {_PHONE_KEY} AS k0
           FROM (SELECT id, segment, regexp_replace(phone, '[^0-9]', '', 'g') AS d FROM leads)),
kk AS (SELECT id, segment, k0 AS phone_key FROM k WHERE length(k0) = 10)
SELECT phone_key, count(*) FILTER (WHERE segment = 'athlete') AS athlete_leads,
       count(*) FILTER (WHERE segment = 'lifestyle') AS lifestyle_leads,
       list_sort(list(id)) AS lead_ids
FROM kk GROUP BY phone_key
HAVING athlete_leads > 0 AND lifestyle_leads > 0
"""

PURCHASE_LEAD_MATCH_SQL = """
WITH p AS (SELECT id, nullif(lower(trim(email)), '') AS email_key FROM purchases),
l AS (SELECT nullif(lower(trim(email)), '') AS email_key, count(*) AS n, min(id) AS lead_id,
             arg_min(lead_status, id) AS lead_status
      FROM leads WHERE nullif(lower(trim(email)), '') IS NOT NULL GROUP BY 1)
SELECT p.id AS purchase_id, p.email_key, coalesce(l.n, 0) AS leads_matched, l.lead_id, l.lead_status
FROM p LEFT JOIN l ON p.email_key = l.email_key
"""

INTERACTION_FOLLOWUPS_SQL = f"""
WITH i AS (SELECT id, segment, created_at, lead_id, {_PHONE_KEY} AS phone_key
           FROM (SELECT *, regexp_replace(phone, '[^0-9]', '', 'g') AS d FROM interactions)
           WHERE follow_up_needed AND created_at IS NOT NULL),
b AS (SELECT created_at, {_PHONE_KEY} AS phone_key
      FROM (SELECT *, regexp_replace(phone, '[^0-9]', '', 'g') AS d FROM bookings))
SELECT id, segment, phone_key, created_at, lead_id FROM i
WHERE length(phone_key) = 10
  AND NOT EXISTS (SELECT 1 FROM b WHERE b.phone_key = i.phone_key AND b.created_at > i.created_at)
"""


def derive_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.derive_deals(
        load_table(spark, tables_dir, "leads", ["id", "segment", "phone", "first_name", "last_name",
                                                 "lead_status"]))


def lead_deal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.lead_deal(load_table(spark, tables_dir, "leads", ["id", "segment"]),
                              load_table(spark, tables_dir, "deals", ["id", "lead_id", "segment"]))


def lead_interactions(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return profiles.lead_interactions(load_table(spark, tables_dir, "leads", ["id", "segment"]),
                                      load_table(spark, tables_dir, "interactions"), n)


def lead_bookings(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return profiles.lead_bookings(load_table(spark, tables_dir, "leads", ["id", "phone"]),
                                  load_table(spark, tables_dir, "bookings"), n)


def attach_interactions_to_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = load_table(spark, tables_dir, "interactions", ["id", "segment", "phone", "lead_id"])
    return profiles.attach_lead(events, load_table(spark, tables_dir, "leads", ["id", "segment", "phone"])) \
        .select("id", "segment", "phone", "lead_id")


def lead_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One nested profile row per lead."""
    return profiles.lead_profiles(
        load_table(spark, tables_dir, "leads"), load_table(spark, tables_dir, "deals"),
        load_table(spark, tables_dir, "interactions"), load_table(spark, tables_dir, "bookings"))


def export_lead_profiles(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every lead profile as one JSON object per line; return (lead_id, json)."""
    out_dir = out_dir or new_run_dir(spark, "export_lead_profiles")
    rows = profiles.profiles_as_json(lead_profiles(spark, tables_dir))
    written = write_table(rows, f"{out_dir}/profile_rows")
    written.select("json").write.text(f"{out_dir}/profiles_jsonl")
    return written


def cross_segment_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identity.cross_segment_people(load_table(spark, tables_dir, "leads", ["id", "segment", "phone"]))


def purchase_lead_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identity.purchase_lead_match(load_table(spark, tables_dir, "purchases", ["id", "email"]),
                                        load_table(spark, tables_dir, "leads", ["id", "email", "lead_status"]))


def interaction_followups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identity.interaction_followups(
        load_table(spark, tables_dir, "interactions",
                   ["id", "segment", "phone", "created_at", "lead_id", "follow_up_needed"]),
        load_table(spark, tables_dir, "bookings", ["phone", "created_at"]))


def resolve_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group every record of leads, contacts, bookings and purchases into people."""
    cols = ["id", "phone", "email"]
    return identity.resolve_people(
        load_table(spark, tables_dir, "leads", cols),
        load_table(spark, tables_dir, "contacts", cols + ["athlete_lead_id", "lifestyle_lead_id"]),
        load_table(spark, tables_dir, "bookings", cols),
        load_table(spark, tables_dir, "purchases", cols))
