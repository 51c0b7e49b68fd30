"""Dashboard and funnel reports, as jobs over a folder of CRM tables.

Every job takes ``(spark, tables_dir)`` plus keyword parameters and returns a
lazy DataFrame. ``REPORT_AS_OF`` is the reporting instant of the bundled
sample tables, whose activity runs to mid-2025; pass ``as_of`` for any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.operators import kpis
from leadflow.sources.tables import load_table

REPORT_AS_OF = "2025-06-27 12:00:00"

DASHBOARD_KPIS_SQL = """
WITH l AS (
  SELECT count(*) AS total_leads,
         count(*) FILTER (WHERE segment = 'athlete') AS athlete_leads,
         count(*) FILTER (WHERE segment = 'lifestyle') AS lifestyle_leads,
         count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2025-06-23 00:00:00+00') AS leads_this_week,
         count(*) FILTER (WHERE lead_status IN ('New', 'Contacted')
                          AND created_at > TIMESTAMPTZ '2025-06-20 12:00:00+00') AS hot_leads,
         count(*) FILTER (WHERE lead_status = 'Closed') AS closed_leads
  FROM leads),
b AS (
  SELECT count(*) AS total_bookings,
         count(*) FILTER (WHERE booking_date >= DATE '2025-06-27') AS upcoming_bookings
  FROM bookings),
d AS (SELECT coalesce(sum(deal_value), 0) AS total_deal_value FROM deals),
p AS (SELECT count(*) AS total_purchases, coalesce(sum(amount_paid), 0) AS purchase_revenue
      FROM purchases)
SELECT CAST(total_leads AS BIGINT) AS total_leads,
       CAST(athlete_leads AS BIGINT) AS athlete_leads,
       CAST(lifestyle_leads AS BIGINT) AS lifestyle_leads,
       CAST(leads_this_week AS BIGINT) AS leads_this_week,
       CAST(hot_leads AS BIGINT) AS hot_leads,
       CAST(closed_leads AS BIGINT) AS closed_leads,
       CAST(coalesce(round(CAST(closed_leads AS DOUBLE) / nullif(total_leads, 0) * 100), 0) AS INTEGER)
         AS close_rate,
       CAST(total_bookings AS BIGINT) AS total_bookings,
       CAST(upcoming_bookings AS BIGINT) AS upcoming_bookings,
       CAST(total_deal_value AS DECIMAL(28,2)) AS total_deal_value,
       CAST(total_purchases AS BIGINT) AS total_purchases,
       CAST(purchase_revenue AS DECIMAL(28,2)) AS purchase_revenue,
       0 AS credit_balance
FROM l, b, d, p
"""

LEAD_COUNTS_SQL = """
SELECT count(*) AS total_leads,
       CAST(count(*) FILTER (WHERE segment = 'athlete') AS BIGINT) AS athlete_leads,
       CAST(count(*) FILTER (WHERE segment = 'lifestyle') AS BIGINT) AS lifestyle_leads
FROM leads
"""

LEADS_THIS_WEEK_SQL = """
SELECT count(*) AS leads_this_week FROM leads WHERE created_at >= TIMESTAMPTZ '2025-06-23 00:00:00+00'
"""

HOT_LEADS_SQL = """
SELECT count(*) AS hot_leads FROM leads
WHERE lead_status IN ('New', 'Contacted') AND created_at > TIMESTAMPTZ '2025-06-20 12:00:00+00'
"""

CLOSE_RATE_SQL = """
SELECT CAST(count(*) FILTER (WHERE lead_status = 'Closed') AS BIGINT) AS closed_leads,
       CAST(coalesce(round(CAST(count(*) FILTER (WHERE lead_status = 'Closed') AS DOUBLE)
                           / nullif(count(*), 0) * 100), 0) AS INTEGER) AS close_rate
FROM leads
"""

BOOKING_COUNTS_SQL = """
SELECT count(*) AS total_bookings,
       CAST(count(*) FILTER (WHERE booking_date >= DATE '2025-06-27') AS BIGINT) AS upcoming_bookings
FROM bookings
"""

DEAL_VALUE_TOTAL_SQL = """
SELECT CAST(coalesce(sum(deal_value), 0) AS DECIMAL(28,2)) AS total_deal_value FROM deals
"""

PURCHASE_TOTALS_SQL = """
SELECT count(*) AS total_purchases, CAST(coalesce(sum(amount_paid), 0) AS DECIMAL(28,2)) AS purchase_revenue
FROM purchases
"""

STATUS_COUNTS_SQL = """
SELECT coalesce(nullif(lead_status, ''), 'New') AS status, count(*) AS leads
FROM leads GROUP BY 1
"""

TOP_SOURCES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY leads DESC, source) AS INTEGER) AS rank, source, leads
FROM (SELECT coalesce(nullif(source, ''), 'Unknown') AS source, count(*) AS leads
      FROM leads GROUP BY 1)
QUALIFY rank <= 5
"""

SOURCE_FUNNEL_SQL = """
SELECT source, leads, booked, closed,
       CAST(round(CAST(closed AS DOUBLE) / leads * 100) AS INTEGER) AS close_rate
FROM (SELECT coalesce(nullif(source, ''), 'Unknown') AS source, count(*) AS leads,
             count(*) FILTER (WHERE lead_status IN ('Booked', 'Showed', 'Closed')) AS booked,
             count(*) FILTER (WHERE lead_status = 'Closed') AS closed
      FROM leads GROUP BY 1)
"""

WEEKLY_LEAD_COHORTS_SQL = """
SELECT CAST(date_trunc('week', timezone('UTC', created_at)) AS DATE) AS week_start, segment,
       count(*) AS leads,
       count(*) FILTER (WHERE lead_status IN ('Booked', 'Showed', 'Closed')) AS booked,
       count(*) FILTER (WHERE lead_status = 'Closed') AS closed,
       count(*) FILTER (WHERE opted_out) AS opted_out
FROM leads WHERE created_at IS NOT NULL GROUP BY 1, 2
"""

DEAL_VALUE_BY_STAGE_SQL = """
SELECT segment, stage, count(*) AS deals,
       CAST(coalesce(sum(deal_value), 0) AS DECIMAL(28,2)) AS total_value,
       count(deal_value) AS valued_deals,
       CAST(coalesce(sum(CAST(deal_value AS DECIMAL(38,4)) * close_probability / 100), 0)
            AS DECIMAL(38,4)) AS weighted_value
FROM deals GROUP BY 1, 2
"""


STALE_BOOKINGS_SQL = """
SELECT CAST(date_trunc('week', booking_date) AS DATE) AS week_start, segment, count(*) AS bookings,
       count(*) FILTER (WHERE lower(trim(status)) = 'scheduled') AS still_scheduled,
       count(*) FILTER (WHERE lower(trim(status)) = 'completed') AS completed,
       count(*) FILTER (WHERE lower(trim(status)) = 'cancelled') AS cancelled
FROM bookings WHERE booking_date < DATE '2025-06-27' GROUP BY 1, 2
"""


def _leads(spark: SparkSession, tables_dir: str, cols: list[str]) -> DataFrame:
    return load_table(spark, tables_dir, "leads", cols)


def dashboard_kpis(spark: SparkSession, tables_dir: str,
                   as_of: str = REPORT_AS_OF) -> DataFrame:
    """Flagship dashboard: one row of lead, funnel, booking, deal and purchase scalars."""
    return kpis.dashboard(
        _leads(spark, tables_dir, ["segment", "created_at", "lead_status"]),
        load_table(spark, tables_dir, "bookings", ["booking_date"]),
        load_table(spark, tables_dir, "deals", ["deal_value"]),
        load_table(spark, tables_dir, "purchases", ["amount_paid"]),
        as_of)


def dashboard_panels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's nested panels: status counts, top sources, recent activity and bookings."""
    return kpis.dashboard_panels(
        _leads(spark, tables_dir, ["id", "first_name", "last_name", "created_at", "lead_status", "source"]),
        load_table(spark, tables_dir, "bookings"))


def lead_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.lead_counts(_leads(spark, tables_dir, ["segment"]))


def leads_this_week(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return kpis.leads_this_week(_leads(spark, tables_dir, ["created_at"]), as_of)


def hot_leads(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return kpis.hot_leads(_leads(spark, tables_dir, ["created_at", "lead_status"]), as_of)


def close_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.close_rate(_leads(spark, tables_dir, ["lead_status"]))


def status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.status_counts(_leads(spark, tables_dir, ["lead_status"]))


def top_sources(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return kpis.top_sources(_leads(spark, tables_dir, ["source"]), n)


def booking_counts(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return kpis.booking_counts(load_table(spark, tables_dir, "bookings", ["booking_date"]), as_of)


def deal_value_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.deal_value_total(load_table(spark, tables_dir, "deals", ["deal_value"]))


def purchase_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.purchase_totals(load_table(spark, tables_dir, "purchases", ["amount_paid"]))


def source_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.source_funnel(_leads(spark, tables_dir, ["source", "lead_status"]))


def weekly_lead_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.weekly_lead_cohorts(
        _leads(spark, tables_dir, ["segment", "created_at", "lead_status", "opted_out"]))


def deal_value_by_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.deal_value_by_stage(
        load_table(spark, tables_dir, "deals", ["segment", "stage", "deal_value", "close_probability"]))


def stale_bookings(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Past bookings per segment and week, with those never marked completed or cancelled."""
    return kpis.stale_bookings(load_table(spark, tables_dir, "bookings", ["booking_date", "segment", "status"]),
                               as_of)
