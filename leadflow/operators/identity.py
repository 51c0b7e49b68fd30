"""Matching people across tables: normalised phone and email keys, linked groups.

``resolve_people`` links the records that share a key and finds the connected
groups. A key shared by a huge number of records (a front-desk phone) is reduced
to its smallest record before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.operators.components import connected_components
from leadflow.sources.tables import checkpointed
from leadflow.functions.expressions import email_key, phone_key


def cross_segment_people(leads: DataFrame) -> DataFrame:
    """Normalised phones held by at least one athlete lead and one lifestyle lead."""
    keyed = leads.select("id", "segment", phone_key(F.col("phone")).alias("phone_key")) \
        .where(F.col("phone_key").isNotNull())
    both = keyed.groupBy("phone_key").agg(F.count_distinct("segment").alias("n")).where("n > 1").select("phone_key")
    # Ids are gathered only for phones of both segments.
    return keyed.join(both, "phone_key", "left_semi").groupBy("phone_key").agg(
        F.count_if(F.col("segment") == "athlete").alias("athlete_leads"),
        F.count_if(F.col("segment") == "lifestyle").alias("lifestyle_leads"),
        F.array_sort(F.collect_list("id")).alias("lead_ids")).where("athlete_leads > 0 AND lifestyle_leads > 0")


def purchase_lead_match(purchases: DataFrame, leads: DataFrame) -> DataFrame:
    """Each purchase with the leads sharing its email key: count, smallest id, its status."""
    per_key = (leads.select(email_key(F.col("email")).alias("email_key"), "id", "lead_status")
               .where(F.col("email_key").isNotNull())
               .groupBy("email_key")
               .agg(F.count(F.lit(1)).alias("leads_matched"),
                    F.min_by(F.struct("id", "lead_status"), F.col("id")).alias("first")))
    p = purchases.select(F.col("id").alias("purchase_id"), email_key(F.col("email")).alias("email_key"))
    return (p.join(per_key, "email_key", "left")
            .select("purchase_id", "email_key",
                    F.coalesce(F.col("leads_matched"), F.lit(0)).alias("leads_matched"),
                    F.col("first.id").alias("lead_id"), F.col("first.lead_status").alias("lead_status")))


def interaction_followups(interactions: DataFrame, bookings: DataFrame) -> DataFrame:
    """Calls flagged for follow-up with no later booking from the same normalised phone."""
    calls = (interactions.where(F.coalesce(F.col("follow_up_needed"), F.lit(False)))
             .select("id", "segment", phone_key(F.col("phone")).alias("phone_key"), "created_at", "lead_id")
             .where(F.col("phone_key").isNotNull() & F.col("created_at").isNotNull()))
    last_booking = (bookings.select(phone_key(F.col("phone")).alias("phone_key"), "created_at")
                    .where(F.col("phone_key").isNotNull() & F.col("created_at").isNotNull())
                    .groupBy("phone_key").agg(F.max("created_at").alias("last_booked")))
    return (calls.join(last_booking, "phone_key", "left")
            .where(F.col("last_booked").isNull() | (F.col("last_booked") <= F.col("created_at")))
            .select("id", "segment", "phone_key", "created_at", "lead_id"))


def person_links(leads: DataFrame, contacts: DataFrame, bookings: DataFrame,
                 purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records (node) and record-to-key edges (node, key) of the people graph."""
    def keyed(df: DataFrame, tbl: str) -> DataFrame:
        return df.select(F.concat(F.lit(tbl + ":"), F.col("id")).alias("node"),
                         phone_key(F.col("phone")).alias("pk"), email_key(F.col("email")).alias("ek"))

    parts = [keyed(leads, "leads"), keyed(contacts, "contacts"),
             keyed(bookings, "bookings"), keyed(purchases, "purchases")]
    records = parts[0]
    for p in parts[1:]:
        records = records.unionByName(p)
    edges = (records.select("node", F.explode(F.array(
        F.concat(F.lit("p:"), F.col("pk")), F.concat(F.lit("e:"), F.col("ek")))).alias("key"))
        .where(F.col("key").isNotNull()))
    # A lead is linked to the contacts that reference its id.
    lead_ids = leads.select(F.col("id").alias("ref"))
    refs = (contacts.select(F.concat(F.lit("contacts:"), F.col("id")).alias("node"),
                            F.explode(F.array("athlete_lead_id", "lifestyle_lead_id")).alias("ref"))
            .where(F.col("ref").isNotNull())
            .join(lead_ids, "ref", "left_semi"))
    ref_edges = refs.select("node", F.concat(F.lit("l:"), F.col("ref")).alias("key")).unionByName(
        refs.select(F.concat(F.lit("leads:"), F.col("ref")).alias("node"),
                    F.concat(F.lit("l:"), F.col("ref")).alias("key")))
    return records.select("node"), edges.unionByName(ref_edges).distinct()


def connected_groups(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, group, group_min): each node's connected group and the group's smallest node name.

    Nodes get unique long ids (checkpointed at once, so every round sees the same ids). Holders of a key are
    linked to the key's smallest holder, so a key shared by a huge number of records gives one link for each,
    and the links are contracted in a number of rounds that grows with the logarithm of the longest chain.
    """
    ids = (nodes.select("node").distinct()
           .withColumn("nid", F.monotonically_increasing_id()).transform(checkpointed))
    held = edges.join(ids, "node").select("nid", "key").transform(checkpointed)
    first = held.groupBy("key").agg(F.min("nid").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    groups = connected_components(held.join(first, "key"), "nid", "first")
    named = (ids.join(groups.select(F.col("node").alias("nid"), "component"), "nid", "left")
             .select("node", F.coalesce("component", "nid").alias("group")))
    firsts = named.groupBy("group").agg(F.min("node").alias("group_min"), F.count(F.lit(1)).alias("group_size"))
    return named.join(firsts, "group")


def resolve_people(leads: DataFrame, contacts: DataFrame, bookings: DataFrame,
                   purchases: DataFrame) -> DataFrame:
    """Every record with its person id (smallest 'tbl:id' in its group) and group size."""
    nodes, edges = person_links(leads, contacts, bookings, purchases)
    groups = connected_groups(nodes, edges)
    return groups.select(F.split_part(F.col("node"), F.lit(":"), F.lit(1)).alias("tbl"),
                         F.expr("substring(node, instr(node, ':') + 1)").alias("record_id"),
                         F.col("group_min").alias("person_id"), "group_size")
