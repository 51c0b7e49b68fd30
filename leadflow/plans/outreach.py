"""Outreach reports as jobs over a folder of CRM tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.functions.expressions import as_instant
from leadflow.operators import merges, outreach
from leadflow.plans import optout_jobs
from leadflow.plans.intake import APPLY_DATE_BLOCKS_SQL
from leadflow.plans.reports import REPORT_AS_OF
from leadflow.sources.tables import load_table

BLAST_SUMMARY_SQL = """
WITH f AS (SELECT blast_id, to_number, row_number() OVER (
             PARTITION BY blast_id ORDER BY coalesce(sent_at, created_at) NULLS LAST, id) AS n
           FROM blast_log WHERE status = 'failed'),
l AS (SELECT blast_id, list(to_number ORDER BY n) AS numbers FROM f WHERE n <= 10 GROUP BY 1)
SELECT blast_id, count(*) AS total, count(*) FILTER (WHERE status = 'sent') AS sent,
       count(*) FILTER (WHERE status = 'failed') AS failed, coalesce(any_value(numbers), []) AS failed_numbers
FROM blast_log LEFT JOIN l USING (blast_id) GROUP BY 1
"""

SPEED_TO_LEAD_SQL = """
WITH l AS (SELECT id, segment, coalesce(nullif(source, ''), 'Unknown') AS source, created_at
           FROM leads WHERE created_at IS NOT NULL),
w AS (SELECT l.id, l.segment, l.source, epoch_us(min(i.created_at)) - epoch_us(any_value(l.created_at)) AS wait
      FROM l LEFT JOIN interactions i ON i.lead_id = l.id AND i.segment = l.segment AND i.created_at >= l.created_at
      GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY segment, source ORDER BY wait NULLS LAST) AS n,
             count(wait) OVER (PARTITION BY segment, source) AS reached FROM w)
SELECT segment, source, count(*) AS leads, count(wait) AS reached,
       count(*) FILTER (WHERE wait < 86400000000) AS within_day,
       max(wait // 60000000) FILTER (WHERE n = (reached + 1) // 2) AS median_minutes
FROM r GROUP BY 1, 2
"""

BLOCKED_DATE_BOOKINGS_SQL = f"""
WITH d AS (SELECT blocked_date, count(*) AS blocks, max(block_seq) AS last FROM ({APPLY_DATE_BLOCKS_SQL}) GROUP BY 1)
SELECT b.id, b.booking_date, b.booking_time, b.full_name, b.phone, b.status,
       b.booking_date >= DATE '2025-06-27' AS upcoming, d.blocks, nullif(a.reason, '') AS reason
FROM bookings b JOIN d ON b.booking_date = d.blocked_date JOIN admin_actions a ON a._seq = d.last
"""

CAMPAIGN_REPLIES_SQL = """
WITH digits AS (SELECT DISTINCT p, regexp_replace(p, '[^0-9]', '', 'g') AS d
                FROM (SELECT to_number AS p FROM blast_log UNION ALL SELECT sender FROM inbound_sms)),
keys AS (SELECT p, CASE WHEN length(d) = 11 AND d[1] = '1' THEN d[2:] ELSE d END AS k FROM digits
         WHERE length(d) = 10 OR (length(d) = 11 AND d[1] = '1')),
s AS (SELECT k, blast_id, id, coalesce(sent_at, created_at) AS moment FROM blast_log JOIN keys ON p = to_number
      WHERE status IN ('sent', 'delivered') AND coalesce(sent_at, created_at) IS NOT NULL),
one AS (SELECT k, moment, arg_min(blast_id, id) AS blast_id FROM s GROUP BY 1, 2),
m AS (SELECT DISTINCT ON (message_id) message_id, received_at, sender, body FROM inbound_sms),
r AS (SELECT m.k, one.blast_id, m.opts_out FROM
        (SELECT keys.k, received_at, upper(regexp_replace(body, '^\\s+|\\s+$', '', 'g')) IN
                ('STOP', 'STOPALL', 'UNSUBSCRIBE', 'CANCEL', 'END', 'QUIT') AS opts_out FROM m JOIN keys ON p = sender) m
      ASOF JOIN one ON m.k = one.k AND m.received_at >= one.moment
      WHERE m.received_at - one.moment <= INTERVAL 336 HOURS)
SELECT b.blast_id, coalesce(s.recipients, 0) AS recipients, coalesce(r.replies, 0) AS replies,
       coalesce(r.repliers, 0) AS repliers, coalesce(r.opt_outs, 0) AS opt_outs
FROM (SELECT DISTINCT blast_id FROM blast_log) b
LEFT JOIN (SELECT blast_id, count(DISTINCT k) AS recipients FROM s GROUP BY 1) s USING (blast_id)
LEFT JOIN (SELECT blast_id, count(*) AS replies, count(DISTINCT k) AS repliers,
                  count(*) FILTER (WHERE opts_out) AS opt_outs FROM r GROUP BY 1) r USING (blast_id)
"""


def campaign_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replies and opt-outs that each campaign drew."""
    log = load_table(spark, tables_dir, "blast_log", ["id", "blast_id", "to_number", "status", "sent_at", "created_at"])
    return outreach.campaign_replies(log, load_table(spark, tables_dir, "inbound_sms"),
                                     optout_jobs.opt_outs(spark, tables_dir))


def blast_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery summary of every campaign in the send log."""
    return outreach.delivery_summary(load_table(
        spark, tables_dir, "blast_log", ["id", "blast_id", "to_number", "status", "sent_at", "created_at"]))


def texts_after_opt_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign texts to numbers whose owner had opted out before."""
    log = load_table(spark, tables_dir, "blast_log", ["id", "blast_id", "to_number", "status", "sent_at", "created_at"])
    return outreach.texts_after_opt_out(log, optout_jobs.opt_outs(spark, tables_dir))


def speed_to_lead(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How soon new leads have their first conversation."""
    return outreach.speed_to_lead(load_table(spark, tables_dir, "leads", ["id", "segment", "source", "created_at"]),
                                  load_table(spark, tables_dir, "interactions", ["lead_id", "segment", "created_at"]))


def blocked_date_bookings(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Bookings that staff should move, as their date is blocked."""
    blocked, _ = merges.apply_date_blocks(None, load_table(spark, tables_dir, "admin_actions"))
    bookings = load_table(spark, tables_dir, "bookings", ["id", "booking_date", "booking_time", "full_name", "phone", "status"])
    return outreach.blocked_date_bookings(bookings, blocked, as_instant(as_of).date())
