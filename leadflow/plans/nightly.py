"""The nightly run: all waiting requests of the day, then the dashboard's figures on the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.operators import kpis, merges
from leadflow.plans.optout_jobs import process_opt_outs_tables
from leadflow.plans.reports import REPORT_AS_OF
from leadflow.sources.tables import load_table, new_run_dir, write_table


def nightly_refresh(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF, out_dir: str | None = None
                    ) -> DataFrame:
    """Apply lead, opt-out, booking and purchase requests and write the next tables.

    Lead requests come first, in arrival order; contacts follow the leads that were inserted, and references to
    deleted leads are cleared. Opt-outs then mark the resulting leads and contacts. ``out_dir`` gets the next
    ``leads``, ``contacts``, ``deals``, ``interactions``, ``bookings`` and ``purchases``, the ``sms_log`` rows to
    append, and refused requests under ``quarantine``. Returns one row of dashboard figures over the new tables.
    """
    out_dir = out_dir or new_run_dir(spark, "nightly_refresh")

    def table(name: str) -> DataFrame:
        return load_table(spark, tables_dir, name)

    leads, inserting, deleted, refused = merges.apply_lead_requests(table("leads"), table("lead_changes"), as_of)
    write_table(refused, f"{out_dir}/quarantine/lead_changes")
    leads = write_table(leads, f"{out_dir}/before_opt_outs/leads")
    inserting, deleted = (write_table(df, f"{out_dir}/{name}") for df, name in (
        (inserting, "inserted_leads"), (deleted, "deleted_leads")))
    contacts = merges.sync_contacts(table("contacts"), inserting, as_of)
    contacts, _ = merges.clear_references(contacts, ["athlete_lead_id", "lifestyle_lead_id"], deleted, as_of)
    contacts = write_table(contacts, f"{out_dir}/before_opt_outs/contacts")
    for name in ("deals", "interactions"):
        write_table(merges.clear_references(table(name), ["lead_id"], deleted, as_of)[0], f"{out_dir}/{name}")
    process_opt_outs_tables(table("inbound_sms"), leads, contacts, out_dir)

    bookings, refused = merges.patch_bookings(table("bookings"), table("booking_changes"), as_of, deletes_first=True)
    write_table(refused, f"{out_dir}/quarantine/booking_changes")
    write_table(bookings, f"{out_dir}/bookings")
    outcomes, new = merges.ingest_purchases(table("purchases"), table("purchase_intake"), as_of)
    write_table(outcomes.where(F.col("outcome") == "duplicate").drop("stripe_session_id"),
                f"{out_dir}/quarantine/purchase_intake")
    write_table(table("purchases").unionByName(new), f"{out_dir}/purchases")

    written = {name: spark.read.schema(df.schema).parquet(f"{out_dir}/{name}") for name, df in (
        ("leads", leads), ("bookings", bookings), ("deals", table("deals")), ("purchases", new))}
    return kpis.dashboard_after_run(**written, as_of=as_of)
