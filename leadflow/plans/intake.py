"""Intake and edit jobs: each reads its request log with an explicit schema,
quarantines refused requests with a reason, and writes the next tables into a
fresh run folder under the session's shared output root.

The returned DataFrame is a scan of what was written, so callers never
recompute the merge and the lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.operators import merges, quality, record_edits
from leadflow.plans.reports import REPORT_AS_OF
from leadflow.functions.ordering import global_row_number
from leadflow.sources.tables import load_table, new_run_dir, write_table

VALIDATE_LEAD_CHANGES_SQL = """
WITH h AS (SELECT segment, phone, count(*) AS n, min(id) AS holder FROM leads
           WHERE phone IS NOT NULL GROUP BY 1, 2)
SELECT c._seq,
  CASE
    WHEN c.op IS NULL OR c.op NOT IN ('upsert', 'patch', 'delete') THEN 'bad_op'
    WHEN c.segment IS NULL OR c.segment NOT IN ('athlete', 'lifestyle') THEN 'bad_segment'
    WHEN c.op IN ('patch', 'delete') AND c.lead_id IS NULL THEN 'missing_id'
    WHEN c.op IN ('patch', 'delete')
         AND NOT EXISTS (SELECT 1 FROM leads l WHERE l.id = c.lead_id AND l.segment = c.segment)
      THEN 'unknown_id'
    WHEN (c.segment = 'lifestyle' AND (list_contains(c._set, 'sport') OR list_contains(c._set, 'athlete_age')))
      OR (c.segment = 'athlete' AND list_contains(c._set, 'age')) THEN 'bad_column'
    WHEN c.op = 'patch' AND list_contains(c._set, 'phone') AND c.phone IS NOT NULL
         AND (h.n >= 2 OR (h.n = 1 AND h.holder <> c.lead_id)) THEN 'phone_taken'
  END AS reject_reason
FROM lead_changes c LEFT JOIN h ON h.segment = c.segment AND h.phone = c.phone
"""

DELETE_LEADS_SQL = """
SELECT * FROM leads l WHERE NOT EXISTS (
  SELECT 1 FROM lead_changes c WHERE c.op = 'delete' AND c.lead_id = l.id AND c.segment = l.segment)
"""

CLEAR_LEAD_REFERENCES_SQL = """
WITH d AS (SELECT DISTINCT l.id FROM leads l JOIN lead_changes c
           ON c.op = 'delete' AND c.lead_id = l.id AND c.segment = l.segment)
SELECT 'deals' AS tbl, x.id, 'lead_id' AS col, x.lead_id AS old_lead_id FROM deals x JOIN d ON x.lead_id = d.id
UNION ALL
SELECT 'interactions', x.id, 'lead_id', x.lead_id FROM interactions x JOIN d ON x.lead_id = d.id
UNION ALL
SELECT 'contacts', x.id, 'athlete_lead_id', x.athlete_lead_id FROM contacts x JOIN d ON x.athlete_lead_id = d.id
UNION ALL
SELECT 'contacts', x.id, 'lifestyle_lead_id', x.lifestyle_lead_id
FROM contacts x JOIN d ON x.lifestyle_lead_id = d.id
"""

UPSERT_SETTINGS_SQL = """
SELECT setting_key, arg_max(coalesce(setting_value, false), _seq) AS setting_value,
       arg_max(requested_at, _seq) AS updated_at
FROM admin_actions WHERE action = 'toggle' AND setting_key IS NOT NULL AND setting_key <> ''
GROUP BY setting_key
"""

APPLY_DATE_BLOCKS_SQL = """
WITH a AS (SELECT * FROM admin_actions WHERE action IN ('block', 'unblock') AND blocked_date IS NOT NULL),
u AS (SELECT blocked_date, max(_seq) AS last_unblock FROM a WHERE action = 'unblock' GROUP BY 1)
SELECT a._seq AS block_seq, a.blocked_date, nullif(a.reason, '') AS reason, a.requested_at AS created_at
FROM a LEFT JOIN u USING (blocked_date)
WHERE a.action = 'block' AND (u.last_unblock IS NULL OR a._seq > u.last_unblock)
"""

LIST_BLOCKED_DATES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY blocked_date, block_seq) AS INTEGER) AS row_no,
       blocked_date, reason, created_at
FROM ({APPLY_DATE_BLOCKS_SQL})
"""

INGEST_PURCHASES_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM purchase_intake),
f AS (SELECT stripe_session_id, arg_min(event_id, (received_at, event_id)) AS first_event FROM e
      WHERE stripe_session_id IS NOT NULL GROUP BY 1),
s AS (SELECT stripe_session_id, min(id) AS pid FROM purchases WHERE stripe_session_id IS NOT NULL GROUP BY 1)
SELECT e.event_id,
       CASE WHEN s.pid IS NULL AND (f.first_event IS NULL OR f.first_event = e.event_id)
            THEN 'inserted' ELSE 'duplicate' END AS outcome,
       s.pid AS matched_purchase_id,
       CASE WHEN s.pid IS NULL AND f.first_event <> e.event_id THEN f.first_event END AS matched_event_id
FROM e LEFT JOIN f USING (stripe_session_id) LEFT JOIN s USING (stripe_session_id)
"""

INGEST_INTERACTIONS_SQL = """
SELECT * FROM interactions
WHERE segment IN ('athlete', 'lifestyle') AND (raw_payload IS NULL OR json_valid(raw_payload))
"""


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "lead_changes")


def conform_lead_changes(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return merges.conform_lead_changes(_changes(spark, tables_dir), as_of)


def validate_lead_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merges.validate_lead_changes(_changes(spark, tables_dir),
                                        load_table(spark, tables_dir, "leads", ["id", "segment", "phone"]))


def upsert_leads(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF,
                 out_dir: str | None = None) -> DataFrame:
    """Apply lead upserts; write the next leads, the inserting requests and the quarantine."""
    out_dir = out_dir or new_run_dir(spark, "upsert_leads")
    nxt, inserting, rejects = merges.upsert_leads(load_table(spark, tables_dir, "leads"),
                                                  _changes(spark, tables_dir), as_of)
    write_table(rejects, f"{out_dir}/quarantine")
    write_table(inserting, f"{out_dir}/inserted_leads")
    return write_table(nxt, f"{out_dir}/leads")


def sync_contacts(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF,
                  out_dir: str | None = None) -> DataFrame:
    """Upsert contacts for the leads that this batch's upserts inserted; write the next contacts."""
    out_dir = out_dir or new_run_dir(spark, "sync_contacts")
    _, inserting, _ = merges.upsert_leads(load_table(spark, tables_dir, "leads"),
                                          _changes(spark, tables_dir), as_of)
    inserting = write_table(inserting, f"{out_dir}/inserted_leads")
    return write_table(merges.sync_contacts(load_table(spark, tables_dir, "contacts"), inserting, as_of),
                       f"{out_dir}/contacts")


def patch_leads(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF,
                out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "patch_leads")
    nxt, rejects = merges.patch_leads(load_table(spark, tables_dir, "leads"), _changes(spark, tables_dir), as_of)
    write_table(rejects, f"{out_dir}/quarantine")
    return write_table(nxt, f"{out_dir}/leads")


def delete_leads(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "delete_leads")
    nxt, _ = merges.delete_leads(load_table(spark, tables_dir, "leads"), _changes(spark, tables_dir))
    return write_table(nxt, f"{out_dir}/leads")


def clear_lead_references(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF,
                          out_dir: str | None = None) -> DataFrame:
    """NULL references to deleted leads in deals, interactions and contacts; list what changed."""
    out_dir = out_dir or new_run_dir(spark, "clear_lead_references")
    _, deleted = merges.delete_leads(load_table(spark, tables_dir, "leads", ["id", "segment"]),
                                     _changes(spark, tables_dir))
    deleted = write_table(deleted, f"{out_dir}/deleted_leads")
    cleared = []
    for tbl, fks in [("deals", ["lead_id"]), ("interactions", ["lead_id"]),
                     ("contacts", ["athlete_lead_id", "lifestyle_lead_id"])]:
        nxt, refs = merges.clear_references(load_table(spark, tables_dir, tbl), fks, deleted, as_of)
        write_table(nxt, f"{out_dir}/{tbl}")
        cleared.append(refs.select(F.lit(tbl).alias("tbl"), "id", "col", "old_lead_id"))
    out = cleared[0]
    for c in cleared[1:]:
        out = out.unionByName(c)
    return write_table(out, f"{out_dir}/cleared")


def backfill_contacts(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF,
                      out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "backfill_contacts")
    nxt = merges.backfill_contacts(
        load_table(spark, tables_dir, "contacts"),
        load_table(spark, tables_dir, "leads", ["id", "segment", "first_name", "last_name", "email", "phone"]),
        as_of, run_tag=out_dir)
    return write_table(nxt, f"{out_dir}/contacts")


def _booking_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "booking_changes")


def patch_bookings(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF,
                   out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "patch_bookings")
    nxt, rejects = merges.patch_bookings(load_table(spark, tables_dir, "bookings"),
                                         _booking_changes(spark, tables_dir), as_of)
    write_table(rejects, f"{out_dir}/quarantine")
    return write_table(nxt, f"{out_dir}/bookings")


def apply_booking_changes(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF,
                          out_dir: str | None = None) -> DataFrame:
    """Apply booking patches and deletes in arrival order; write the next bookings table."""
    out_dir = out_dir or new_run_dir(spark, "apply_booking_changes")
    nxt, rejects = merges.patch_bookings(load_table(spark, tables_dir, "bookings"),
                                         _booking_changes(spark, tables_dir), as_of, deletes_first=True)
    write_table(rejects, f"{out_dir}/quarantine")
    return write_table(nxt, f"{out_dir}/bookings")


def _actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "admin_actions")


def upsert_settings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "upsert_settings")
    nxt, rejects = merges.upsert_settings(None, _actions(spark, tables_dir))
    write_table(rejects, f"{out_dir}/quarantine")
    return write_table(nxt, f"{out_dir}/settings")


def settings_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    nxt, _ = merges.upsert_settings(None, _actions(spark, tables_dir))
    return merges.settings_map(nxt)


def apply_date_blocks(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "apply_date_blocks")
    nxt, rejects = merges.apply_date_blocks(None, _actions(spark, tables_dir))
    write_table(rejects, f"{out_dir}/quarantine")
    return write_table(nxt, f"{out_dir}/blocked_dates")


def list_blocked_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    blocks, _ = merges.apply_date_blocks(None, _actions(spark, tables_dir))
    ranked = global_row_number(blocks, [F.col("blocked_date").asc_nulls_last(), F.col("block_seq").asc()],
                               "row_no")
    return ranked.select("row_no", "blocked_date", "reason", "created_at")


def ingest_purchases(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF,
                     out_dir: str | None = None) -> DataFrame:
    """Checkout webhooks into purchases; writes the appended purchases and each event's outcome."""
    out_dir = out_dir or new_run_dir(spark, "ingest_purchases")
    outcomes, inserted = merges.ingest_purchases(load_table(spark, tables_dir, "purchases"),
                                                 load_table(spark, tables_dir, "purchase_intake"), as_of)
    outcomes = write_table(outcomes.drop("stripe_session_id"), f"{out_dir}/outcomes")
    write_table(inserted, f"{out_dir}/purchases_appended")
    write_table(outcomes.where(F.col("outcome") == "duplicate"), f"{out_dir}/duplicates")
    return outcomes


def create_bookings(bookings: DataFrame, requests: DataFrame, as_of: str, out_dir: str) -> DataFrame:
    """Turn booking requests into new bookings, write the next bookings table, and return the new ones."""
    new = write_table(quality.new_records(bookings.schema, requests, "bookings", as_of), f"{out_dir}/new_bookings")
    write_table(bookings.unionByName(new.drop("_seq")), f"{out_dir}/bookings")
    return new


def apply_contact_changes(contacts: DataFrame, bookings: DataFrame, requests: DataFrame, as_of: str, out_dir: str
                          ) -> DataFrame:
    """Edit and delete contacts by id; bookings of deleted contacts stay, without their link.

    Writes the next contacts and bookings, and the refused requests; returns the contacts.
    """
    nxt, deleted, rejects = record_edits.edit_by_id(contacts, requests, as_of, record_edits.CONTACT_COLUMNS, one_holder=True)
    write_table(rejects, f"{out_dir}/quarantine")
    deleted = write_table(deleted, f"{out_dir}/deleted_contacts")
    unlinked, _ = merges.clear_references(bookings, ["contact_id"], deleted, as_of)
    write_table(unlinked, f"{out_dir}/bookings")
    return write_table(nxt, f"{out_dir}/contacts")


def apply_deal_changes(deals: DataFrame, requests: DataFrame, as_of: str, out_dir: str, log: str) -> DataFrame:
    """Create, edit and delete deals; writes and returns the next deals, and writes the refused requests."""
    nxt, rejects = record_edits.edit_deals(deals, requests, as_of, log)
    write_table(rejects, f"{out_dir}/quarantine")
    return write_table(nxt, f"{out_dir}/deals")


def apply_purchase_changes(purchases: DataFrame, requests: DataFrame, as_of: str, out_dir: str) -> DataFrame:
    """Correct purchases and add new ones; writes and returns the next purchases, and writes the refused requests."""
    nxt, rejects = record_edits.edit_purchases(purchases, requests, as_of)
    write_table(rejects.select("id", "reject_reason"), f"{out_dir}/quarantine")
    return write_table(nxt, f"{out_dir}/purchases")


def ingest_interactions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate interaction records, append accepted ones by segment, quarantine the rest."""
    out_dir = out_dir or new_run_dir(spark, "ingest_interactions")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")  # repeated keys are valid JSON
    records = load_table(spark, tables_dir, "interactions")
    return quality.ingest_records(records, quality.interaction_reject_reason(), f"{out_dir}/store",
                                  f"{out_dir}/quarantine", partition_by=["segment"])


def ingest_lead_changes(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF,
                        out_dir: str | None = None) -> DataFrame:
    """The whole lead intake job.

    Requests are validated against the pre-batch leads and refused ones are
    quarantined with their reason. Upserts, patches and deletes are then
    applied together, with the result of applying them one at a time in
    arrival order; the leads the upserts inserted are synced to contacts, and
    references to deleted leads in deals, interactions and contacts are
    cleared. Writes every next table and returns a one-row summary.
    """
    out_dir = out_dir or new_run_dir(spark, "ingest_lead_changes")
    changes = write_table(_changes(spark, tables_dir), f"{out_dir}/requests")
    leads = load_table(spark, tables_dir, "leads")
    verdicts = write_table(merges.validate_lead_changes(changes, leads.select("id", "segment", "phone")),
                           f"{out_dir}/verdicts")
    write_table(verdicts.where(F.col("reject_reason").isNotNull()), f"{out_dir}/quarantine")

    final, inserting, deleted, refused = merges.apply_lead_requests(leads, changes, as_of)
    write_table(refused, f"{out_dir}/refused_in_order")
    inserting = write_table(inserting, f"{out_dir}/inserted_leads")
    deleted = write_table(deleted, f"{out_dir}/deleted_leads")
    final = write_table(final, f"{out_dir}/leads")
    contacts = write_table(merges.sync_contacts(load_table(spark, tables_dir, "contacts"), inserting, as_of),
                           f"{out_dir}/stage_contacts")
    counts = {}
    for tbl, fks, src in [("deals", ["lead_id"], load_table(spark, tables_dir, "deals")),
                          ("interactions", ["lead_id"], load_table(spark, tables_dir, "interactions")),
                          ("contacts", ["athlete_lead_id", "lifestyle_lead_id"], contacts)]:
        nxt, refs = merges.clear_references(src, fks, deleted, as_of)
        write_table(nxt, f"{out_dir}/{tbl}")
        counts[tbl] = write_table(refs, f"{out_dir}/cleared_{tbl}")
    summary = verdicts.agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("refused"))
    return summary.select(
        "requests", "refused",
        F.lit(final.count()).cast("long").alias("leads"),
        F.lit(inserting.count()).cast("long").alias("inserted"),
        F.lit(deleted.count()).cast("long").alias("deleted"),
        F.lit(contacts.count()).cast("long").alias("contacts"),
        *[F.lit(v.count()).cast("long").alias(f"cleared_{k}") for k, v in counts.items()])
