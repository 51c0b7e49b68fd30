"""Lookups, searches and sorted lists as jobs over a folder of CRM tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.operators import listings
from leadflow.plans.reports import REPORT_AS_OF
from leadflow.sources.tables import load_table

LOOKUP_LEADS_BY_ID_SQL = """
SELECT * FROM leads WHERE id IN (
  SELECT lead_id FROM lead_changes WHERE op IN ('patch', 'delete') AND lead_id IS NOT NULL)
"""

SEARCH_LEADS_SQL = """
SELECT * FROM leads
WHERE contains(lower(first_name), 'er') OR contains(lower(last_name), 'er')
   OR contains(lower(phone), 'er') OR contains(lower(email), 'er')
"""

FILTER_LEADS_SQL = """
SELECT * FROM leads
WHERE segment = 'athlete' AND lead_status = 'New'
  AND (contains(lower(first_name), 'er') OR contains(lower(last_name), 'er')
       OR contains(lower(phone), 'er') OR contains(lower(email), 'er'))
"""

FILTER_BOOKINGS_SQL = """
SELECT * FROM bookings
WHERE booking_date >= DATE '2025-06-26' AND status = 'Scheduled' AND segment = 'athlete'
"""

PAGE_LEADS_SQL = """
SELECT CAST(pos - 50 AS INTEGER) AS row_no, total, * EXCLUDE (pos, total)
FROM (SELECT *, row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id) AS pos,
             count(*) OVER () AS total
      FROM leads WHERE segment = 'lifestyle')
WHERE pos BETWEEN 51 AND 75
"""

LIST_BOOKINGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY booking_date, id) AS INTEGER) AS row_no, *
FROM bookings WHERE booking_date >= DATE '2025-06-26'
QUALIFY row_no <= 200
"""

LIST_CONTACTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id) AS INTEGER) AS row_no, *
FROM contacts QUALIFY row_no <= 500
"""

LIST_DEALS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id) AS INTEGER) AS row_no, *
FROM deals WHERE segment = 'athlete' QUALIFY row_no <= 500
"""

LIST_PURCHASES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id) AS INTEGER) AS row_no, *
FROM purchases QUALIFY row_no <= 200
"""

INTERACTION_FEED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, id) AS INTEGER) AS row_no, *
FROM interactions QUALIFY row_no <= 100
"""

RECENT_BOOKINGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, id) AS INTEGER) AS row_no, *
FROM bookings QUALIFY row_no <= 5
"""

RECENT_ACTIVITY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY time DESC NULLS LAST, type, record_id) AS INTEGER) AS row_no, *
FROM (SELECT 'lead' AS type, trim(coalesce(first_name, '') || ' ' || coalesce(last_name, '')) AS name,
             created_at AS time, id AS record_id FROM leads
      UNION ALL
      SELECT 'booking', coalesce(nullif(full_name, ''), 'Unknown'), created_at, id FROM bookings)
QUALIFY row_no <= 10
"""


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return load_table(spark, tables_dir, name)


def lookup_leads_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads named by id in patch and delete requests."""
    ids = (load_table(spark, tables_dir, "lead_changes", ["op", "lead_id"])
           .where(F.col("op").isin("patch", "delete")).select("lead_id"))
    return listings.lookup_by_ids(_t(spark, tables_dir, "leads"), ids)


def search_leads(spark: SparkSession, tables_dir: str, term: str = "ER") -> DataFrame:
    return listings.search_people(_t(spark, tables_dir, "leads"), term)


def filter_leads(spark: SparkSession, tables_dir: str, segment: str = "athlete",
                 status: str | None = "New", term: str | None = "ER") -> DataFrame:
    return listings.filter_leads(_t(spark, tables_dir, "leads"), segment, status, term)


def filter_bookings(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF,
                    upcoming: bool = True, status: str | None = "Scheduled",
                    segment: str | None = "athlete") -> DataFrame:
    return listings.filter_bookings(_t(spark, tables_dir, "bookings"), as_of, upcoming, status, segment)


def page_leads(spark: SparkSession, tables_dir: str, segment: str | None = "lifestyle",
               status: str | None = None, term: str | None = None, sort_by: str = "created_at",
               ascending: bool = False, page: int | str = 3, per_page: int = 25) -> DataFrame:
    return listings.page_leads(_t(spark, tables_dir, "leads"), segment, status, term, sort_by,
                               ascending, page, per_page)


def list_bookings(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF, n: int = 200) -> DataFrame:
    return listings.list_bookings(_t(spark, tables_dir, "bookings"), as_of, True, None, None, n)


def list_contacts(spark: SparkSession, tables_dir: str, segment: str | None = None,
                  term: str | None = None, n: int = 500) -> DataFrame:
    return listings.list_contacts(_t(spark, tables_dir, "contacts"), segment, term, n)


def list_deals(spark: SparkSession, tables_dir: str, segment: str = "athlete", n: int = 500) -> DataFrame:
    return listings.list_deals(_t(spark, tables_dir, "deals"), segment, n)


def list_purchases(spark: SparkSession, tables_dir: str, n: int = 200) -> DataFrame:
    return listings.list_purchases(_t(spark, tables_dir, "purchases"), n)


def interaction_feed(spark: SparkSession, tables_dir: str, segment: str | None = None,
                     n: int = 100) -> DataFrame:
    return listings.interaction_feed(_t(spark, tables_dir, "interactions"), segment, n)


def recent_activity(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return listings.recent_activity(
        load_table(spark, tables_dir, "leads", ["id", "first_name", "last_name", "created_at"]),
        load_table(spark, tables_dir, "bookings", ["id", "full_name", "created_at"]), n)


def recent_bookings(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return listings.recent_bookings(_t(spark, tables_dir, "bookings"), n)
