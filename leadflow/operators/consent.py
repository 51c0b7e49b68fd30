"""Opt-out processing: keyword detection, flagging leads and contacts, logging.

A record matches an opt-out when its stored phone equals the sender as sent
or the sender's digits. The two candidate keys are exploded into rows so the
match is an equi-join (an OR condition would plan as a nested loop), and the
opt-outs are reduced to one row per key before joining, so a very active
number never fans out against the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.expressions import OPT_OUT_KEYWORDS, normalise_sender, strip_unicode_blanks

def detect_opt_outs(inbound: DataFrame) -> DataFrame:
    """Messages whose whole trimmed, upper-cased body is an opt-out keyword.

    Redelivered copies of a message (same message_id) count once.
    """
    once = inbound.select("message_id", "received_at", "sender", "body").dropDuplicates(["message_id"])
    body = F.coalesce(F.col("body"), F.lit(""))
    sender = F.coalesce(F.col("sender"), F.lit(""))
    return (once.where(F.upper(strip_unicode_blanks(body)).isin(OPT_OUT_KEYWORDS))
            .select("message_id", "received_at", sender.alias("sender"),
                    normalise_sender(sender).alias("normalized"), body.alias("body")))


def opt_out_keys(opt_outs: DataFrame) -> DataFrame:
    """One row per phone text an opt-out names (raw or normalised), with its latest time."""
    return (opt_outs.select(F.explode(F.array_distinct(F.array("sender", "normalized"))).alias("phone"),
                            "received_at")
            .groupBy("phone").agg(F.max("received_at").alias("opt_out_at")))


def opt_out_marks(df: DataFrame, opt_outs: DataFrame) -> DataFrame:
    """(id, opted_out_at) for every record whose stored phone an opt-out names."""
    return (df.select("id", "phone").join(opt_out_keys(opt_outs), "phone")
            .groupBy("id").agg(F.max("opt_out_at").alias("opted_out_at")))


def apply_marks(df: DataFrame, marks: DataFrame) -> DataFrame:
    """Set opted_out, opted_out_at and updated_at on marked records; keep the rest."""
    m = marks.select(F.col("id").alias("__mid"), F.col("opted_out_at").alias("__at"))
    joined = df.join(m, df["id"] == m["__mid"], "left")
    hit = F.col("__mid").isNotNull()
    replaced = {
        "opted_out": F.when(hit, F.lit(True)).otherwise(F.col("opted_out")),
        "opted_out_at": F.when(hit, F.col("__at")).otherwise(F.col("opted_out_at")),
        "updated_at": F.when(hit, F.col("__at")).otherwise(F.col("updated_at")),
    }
    return joined.select(*[replaced.get(c, F.col(c)).alias(c) for c in df.columns])


def apply_opt_outs(df: DataFrame, opt_outs: DataFrame) -> DataFrame:
    """Flag leads or contacts whose stored phone equals an opt-out's sender, raw or normalised.

    The latest matching opt-out time wins; stored phones are compared as text
    and never reformatted. There is no opt-in.
    """
    return apply_marks(df, opt_out_marks(df, opt_outs))


def opt_out_log(opt_outs: DataFrame) -> DataFrame:
    """One SMS log row per opt-out message, matched or not."""
    return opt_outs.select(
        "message_id", F.col("sender").alias("to_number"), F.col("body").alias("message_body"),
        F.lit("opt_out").alias("event_type"), F.lit("processed").alias("status"),
        F.col("received_at").alias("created_at"))


def unmatched_opt_outs(opt_outs: DataFrame, leads: DataFrame, contacts: DataFrame) -> DataFrame:
    """Opt-out senders whose raw and normalised forms match no lead or contact phone."""
    per_sender = opt_outs.groupBy("sender", "normalized").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"))
    # Only stored phones that equal some sender text matter: cut both tables to
    # those (the candidate set is small and can be broadcast) before the anti-joins.
    candidates = opt_out_keys(opt_outs).select("phone")
    stored = (leads.select("phone").unionByName(contacts.select("phone"))
              .join(candidates, "phone", "left_semi").distinct())
    raw_hit = stored.select(F.col("phone").alias("sender"))
    norm_hit = stored.select(F.col("phone").alias("normalized"))
    return (per_sender.join(raw_hit, "sender", "left_anti")
            .join(norm_hit, "normalized", "left_anti")
            .select("sender", "normalized", "messages", "first_received_at", "last_received_at"))


def opt_out_audit(opt_outs: DataFrame, leads: DataFrame, contacts: DataFrame) -> DataFrame:
    """For every lead or contact that opt-out messages flag: how many do, and the first of them.

    ``matched_on`` is 'sender' when the stored phone equals that message's sender as sent, else 'normalized'.
    Messages are summed up per phone before the records are joined, so a phone that many
    records share and many messages name gives one row for each record.
    """
    key = F.explode(F.array_distinct(F.array("sender", "normalized"))).alias("phone")
    how = F.when(F.col("phone") == F.col("sender"), "sender").otherwise("normalized")
    first = F.min(F.struct("received_at", "message_id", how.alias("matched_on"))).alias("m")
    per_phone = (opt_outs.select("message_id", "received_at", "sender", key).where(F.col("phone").isNotNull())
                 .groupBy("phone").agg(F.count(F.lit(1)).alias("messages"), first))
    records = (leads.select(F.lit("leads").alias("tbl"), "id", "phone")
               .unionByName(contacts.select(F.lit("contacts").alias("tbl"), "id", "phone")))
    return records.join(per_phone, "phone").select(
        "tbl", "id", "messages", "m.message_id", "m.received_at", "m.matched_on")
