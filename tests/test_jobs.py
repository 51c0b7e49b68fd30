"""Jobs that write: what lands in their run folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from leadflow.operators import merges
from leadflow.plans import intake, optout_jobs
from leadflow.sources.schemas import SCHEMAS
from leadflow.sources.tables import load_table

AS_OF = "2025-06-27 12:00:00"


def _dir(scale="odd"):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _deliver_all_but_sevens(outbox):
    """Made-up delivery results for the test: numbers ending in 7 fail."""
    ok = ~F.coalesce(F.col("to_number").endswith("7"), F.lit(False))
    return outbox.select("blast_id", "lead_id", ok.alias("ok"), F.when(~ok, F.lit("undeliverable")).alias("error"))


def test_ingest_interactions_quarantines_with_reasons(spark):
    run = tempfile.mkdtemp(prefix="leadflow-ingest-")
    stored = intake.ingest_interactions(spark, _dir(), out_dir=f"{run}/job")
    quarantine = spark.read.parquet(f"{run}/job/quarantine")
    total = load_table(spark, _dir(), "interactions").count()
    assert stored.count() + quarantine.count() == total
    reasons = {r["reject_reason"] for r in quarantine.select("reject_reason").distinct().collect()}
    assert reasons <= {"bad_segment", "bad_json"} and reasons
    parts = sorted(n for n in os.listdir(f"{run}/job/store") if n.startswith("segment="))
    assert parts == ["segment=athlete", "segment=lifestyle"]


def test_clear_references_writes_next_tables(spark):
    run = tempfile.mkdtemp(prefix="leadflow-clear-")
    cleared = intake.clear_lead_references(spark, _dir(), out_dir=f"{run}/job")
    deleted = {r["id"] for r in spark.read.parquet(f"{run}/job/deleted_leads").collect()}
    deals = spark.read.parquet(f"{run}/job/deals")
    assert deals.count() == load_table(spark, _dir(), "deals").count()
    assert deals.where(F.col("lead_id").isin(list(deleted))).count() == 0
    stamped = {r["id"] for r in deals.where(F.col("updated_at") == F.lit(AS_OF).cast("timestamp")).collect()}
    assert {r["id"] for r in cleared.where(F.col("tbl") == "deals").collect()} <= stamped


def test_whole_lead_intake_applies_requests_in_order(spark):
    run = tempfile.mkdtemp(prefix="leadflow-intake-")
    summary = intake.ingest_lead_changes(spark, _dir(), out_dir=f"{run}/job").first()
    leads, changes = load_table(spark, _dir(), "leads"), load_table(spark, _dir(), "lead_changes")
    final, inserting, deleted, _ = merges.apply_lead_requests(leads, changes, AS_OF)
    written = spark.read.parquet(f"{run}/job/leads")
    assert sorted(map(repr, written.collect())) == sorted(map(repr, final.collect()))
    assert summary["leads"] == final.count()
    assert summary["inserted"] == inserting.count() and summary["deleted"] == deleted.count()
    assert summary["requests"] == changes.count()
    assert spark.read.parquet(f"{run}/job/quarantine").count() == summary["refused"]
    contacts = spark.read.parquet(f"{run}/job/contacts")
    gone = [r["id"] for r in deleted.collect()]
    assert contacts.where(F.col("athlete_lead_id").isin(gone) | F.col("lifestyle_lead_id").isin(gone)).count() == 0


def test_process_opt_outs_writes_tables_and_log(spark):
    run = tempfile.mkdtemp(prefix="leadflow-optout-")
    marks = optout_jobs.process_opt_outs_tables(load_table(spark, _dir(), "inbound_sms"),
                                                load_table(spark, _dir(), "leads"),
                                                load_table(spark, _dir(), "contacts"), f"{run}/job")
    leads = spark.read.schema(SCHEMAS["leads"]).parquet(f"{run}/job/leads")
    marked = {r["id"] for r in marks.where(F.col("tbl") == "leads").collect()}
    assert {r["id"] for r in leads.where(F.col("id").isin(list(marked))).where("opted_out").collect()} == marked
    log = spark.read.parquet(f"{run}/job/sms_log")
    assert log.count() == optout_jobs.detect_opt_outs(spark, _dir()).count()
    assert {r["event_type"] for r in log.collect()} == {"opt_out"}
