"""Opt-out jobs over a folder of CRM tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.operators import consent
from leadflow.sources.tables import load_table, new_run_dir, write_table

_OPT_OUTS_CTE = """
WITH m AS (SELECT DISTINCT ON (message_id) message_id, received_at, coalesce(sender, '') AS sender,
                  coalesce(body, '') AS body FROM inbound_sms),
o AS (SELECT message_id, received_at, sender,
             regexp_replace(regexp_replace(sender, '^\\+1', ''), '[^0-9]', '', 'g') AS normalized, body
      FROM m
      WHERE upper(regexp_replace(body, '^[\\p{Zs}\\p{Zl}\\p{Zp}\\t\\n\\x{0B}\\f\\r\\x{85}]+|[\\p{Zs}\\p{Zl}\\p{Zp}\\t\\n\\x{0B}\\f\\r\\x{85}]+$', '', 'g'))
            IN ('STOP', 'STOPALL', 'UNSUBSCRIBE', 'CANCEL', 'END', 'QUIT'))
"""

DETECT_OPT_OUTS_SQL = _OPT_OUTS_CTE + "SELECT * FROM o"

OPT_OUT_LOG_SQL = _OPT_OUTS_CTE + """
SELECT message_id, sender AS to_number, body AS message_body, 'opt_out' AS event_type,
       'processed' AS status, received_at AS created_at FROM o
"""

PROCESS_OPT_OUTS_SQL = _OPT_OUTS_CTE + """,
k AS (SELECT phone, max(received_at) AS t FROM (
        SELECT sender AS phone, received_at FROM o UNION ALL SELECT normalized, received_at FROM o)
      GROUP BY phone)
SELECT 'leads' AS tbl, l.id, max(k.t) AS opted_out_at FROM leads l JOIN k ON l.phone = k.phone GROUP BY l.id
UNION ALL
SELECT 'contacts', c.id, max(k.t) FROM contacts c JOIN k ON c.phone = k.phone GROUP BY c.id
"""

UNMATCHED_OPT_OUTS_SQL = _OPT_OUTS_CTE + """,
p AS (SELECT phone FROM leads WHERE phone IS NOT NULL
      UNION SELECT phone FROM contacts WHERE phone IS NOT NULL)
SELECT sender, normalized, count(*) AS messages, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at
FROM o
WHERE sender NOT IN (SELECT phone FROM p) AND normalized NOT IN (SELECT phone FROM p)
GROUP BY sender, normalized
"""


OPT_OUT_AUDIT_SQL = _OPT_OUTS_CTE + """,
r AS (SELECT 'leads' AS tbl, id, phone FROM leads UNION ALL SELECT 'contacts', id, phone FROM contacts)
SELECT tbl, id, messages, message_id, received_at, matched_on FROM (
  SELECT r.tbl, r.id, o.message_id, o.received_at,
         CASE WHEN r.phone = o.sender THEN 'sender' ELSE 'normalized' END AS matched_on,
         count(*) OVER (PARTITION BY r.tbl, r.id) AS messages,
         row_number() OVER (PARTITION BY r.tbl, r.id ORDER BY o.received_at, o.message_id) AS k
  FROM r JOIN o ON r.phone = o.sender OR r.phone = o.normalized)
WHERE k = 1
"""


def opt_outs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return consent.detect_opt_outs(load_table(spark, tables_dir, "inbound_sms"))


def detect_opt_outs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return opt_outs(spark, tables_dir)


def apply_opt_outs_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return consent.apply_opt_outs(load_table(spark, tables_dir, "leads"), opt_outs(spark, tables_dir))


def apply_opt_outs_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return consent.apply_opt_outs(load_table(spark, tables_dir, "contacts"), opt_outs(spark, tables_dir))


def opt_out_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return consent.opt_out_log(opt_outs(spark, tables_dir))


def unmatched_opt_outs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return consent.unmatched_opt_outs(opt_outs(spark, tables_dir),
                                      load_table(spark, tables_dir, "leads", ["phone"]),
                                      load_table(spark, tables_dir, "contacts", ["phone"]))


def opt_out_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which opt-out message flagged which lead or contact, and whether by raw or normalised sender."""
    return consent.opt_out_audit(opt_outs(spark, tables_dir),
                                 load_table(spark, tables_dir, "leads", ["id", "phone"]),
                                 load_table(spark, tables_dir, "contacts", ["id", "phone"]))


def process_opt_outs_tables(inbound: DataFrame, leads: DataFrame, contacts: DataFrame,
                            out_dir: str) -> DataFrame:
    """The whole opt-out job on given frames.

    Writes ``out_dir/leads`` and ``out_dir/contacts`` (the next tables) and
    ``out_dir/sms_log`` (rows to append to the SMS log); returns one row per
    marked record: tbl, id, opted_out_at.
    """
    found = write_table(consent.detect_opt_outs(inbound), f"{out_dir}/opt_outs")
    lead_marks = consent.opt_out_marks(leads, found)
    contact_marks = consent.opt_out_marks(contacts, found)
    marks = write_table(
        lead_marks.select(F.lit("leads").alias("tbl"), "id", "opted_out_at")
        .unionByName(contact_marks.select(F.lit("contacts").alias("tbl"), "id", "opted_out_at")),
        f"{out_dir}/marks")
    write_table(consent.apply_marks(leads, marks.where(F.col("tbl") == "leads").drop("tbl")),
                f"{out_dir}/leads")
    write_table(consent.apply_marks(contacts, marks.where(F.col("tbl") == "contacts").drop("tbl")),
                f"{out_dir}/contacts")
    write_table(consent.opt_out_log(found), f"{out_dir}/sms_log")
    return marks


def process_opt_outs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect opt-outs in inbound SMS, flag leads and contacts, log each opt-out."""
    return process_opt_outs_tables(
        load_table(spark, tables_dir, "inbound_sms"), load_table(spark, tables_dir, "leads"),
        load_table(spark, tables_dir, "contacts"), new_run_dir(spark, "process_opt_outs"))
