"""How well leads and campaign recipients are looked after: deliveries, waits, opt-outs kept, blocked days."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.expressions import or_default, phone_key
from leadflow.functions.ordering import last_before

SENT_STATUSES = ["sent", "delivered"]


def delivery_summary(blast_log: DataFrame, most_listed: int = 10) -> DataFrame:
    """Attempts, sent and failed per blast, with the first failed numbers in send order.

    The list is a per-blast top-k that Spark cuts before the shuffle, so a huge blast stays cheap.
    """
    counts = blast_log.groupBy("blast_id").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("status") == "sent").alias("sent"),
        F.count_if(F.col("status") == "failed").alias("failed"))
    order = Window.partitionBy("blast_id").orderBy(F.coalesce("sent_at", "created_at").asc_nulls_last(), "id")
    first = (blast_log.where(F.col("status") == "failed").withColumn("n", F.row_number().over(order))
             .where(F.col("n") <= most_listed).groupBy("blast_id")
             .agg(F.array_sort(F.collect_list(F.struct("n", "to_number"))).alias("numbers")))
    return counts.join(first, "blast_id", "left").select(
        "blast_id", "total", "sent", "failed",
        F.coalesce(F.transform("numbers", lambda x: x["to_number"]), F.array().cast("array<string>"))
        .alias("failed_numbers"))


def texts_after_opt_out(blast_log: DataFrame, opt_outs: DataFrame) -> DataFrame:
    """Texts that reached a number after its first opt-out, whatever notation either side used."""
    first = (opt_outs.select(phone_key(F.col("sender")).alias("phone_key"), "received_at")
             .where(F.col("phone_key").isNotNull())
             .groupBy("phone_key").agg(F.min("received_at").alias("opted_out_at")))
    sent = blast_log.where(F.col("status").isin(SENT_STATUSES)).select(
        "id", "blast_id", phone_key(F.col("to_number")).alias("phone_key"),
        F.coalesce("sent_at", "created_at").alias("sent_at"))
    return sent.join(first, "phone_key").where(F.col("sent_at") > F.col("opted_out_at")).select(
        "id", "blast_id", "phone_key", "sent_at", "opted_out_at")


def speed_to_lead(leads: DataFrame, interactions: DataFrame) -> DataFrame:
    """Per segment and source: leads, those reached, those reached within a day, and the median wait in minutes.

    Waits are ranked as whole minutes, so the median keeps a count for each minute and not each lead.
    """
    dated = leads.where(F.col("created_at").isNotNull()).select(
        F.col("id").alias("lead_id"), "segment", or_default(F.col("source"), "Unknown").alias("source"), "created_at")
    talks = interactions.where(F.col("lead_id").isNotNull()).select("lead_id", "segment", F.col("created_at").alias("at"))
    first = (talks.join(dated.select("lead_id", "segment", "created_at"), ["lead_id", "segment"])
             .where(F.col("at") >= F.col("created_at")).groupBy("lead_id", "segment").agg(F.min("at").alias("at")))
    wait = F.unix_micros("at") - F.unix_micros("created_at")
    return (dated.join(first, ["lead_id", "segment"], "left").withColumn("wait", wait)
            .withColumn("minutes", F.floor(F.col("wait") / 60_000_000))
            .groupBy("segment", "source").agg(
                F.count(F.lit(1)).alias("leads"), F.count("wait").alias("reached"),
                F.count_if(F.col("wait") < 86_400_000_000).alias("within_day"),
                F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY minutes)").cast("long").alias("median_minutes")))


def blocked_date_bookings(bookings: DataFrame, blocked: DataFrame, today: date) -> DataFrame:
    """Bookings on a blocked date, once each, with the number of blocks and the latest one's reason."""
    days = blocked.groupBy(F.col("blocked_date").alias("booking_date")).agg(
        F.count(F.lit(1)).alias("blocks"), F.max(F.struct("block_seq", "reason")).alias("last"))
    return bookings.join(days, "booking_date").select(
        "id", "booking_date", "booking_time", "full_name", "phone", "status",
        (F.col("booking_date") >= F.lit(today)).alias("upcoming"), "blocks", F.col("last.reason").alias("reason"))


def campaign_replies(blast_log: DataFrame, inbound: DataFrame, opt_outs: DataFrame, within_hours: int = 336) -> DataFrame:
    """Per campaign: recipients, replies, repliers and opt-outs.

    An inbound text is credited to the last campaign text that reached its sender's number before it (the smallest
    log id among equally late ones), if that is at most ``within_hours`` old. Sends and replies of a number form one
    timeline, cut into buckets of that length, so a very active number is spread over tasks.
    """
    sent = (blast_log.where(F.col("status").isin(SENT_STATUSES))
            .select("blast_id", "id", phone_key(F.col("to_number")).alias("phone_key"),
                    F.unix_micros(F.coalesce("sent_at", "created_at")).alias("at"))
            .where(F.col("phone_key").isNotNull() & F.col("at").isNotNull()))
    # One send for each number and moment.
    sends = sent.groupBy("phone_key", "at").agg(F.min_by("blast_id", "id").alias("blast_id"))
    texts = (inbound.select("message_id", "received_at", "sender").dropDuplicates(["message_id"])
             .join(opt_outs.select("message_id", F.lit(True).alias("opts_out")), "message_id", "left")
             .select(phone_key(F.col("sender")).alias("phone_key"), F.unix_micros("received_at").alias("at"),
                     F.coalesce("opts_out", F.lit(False)).alias("opts_out"))
             .where(F.col("phone_key").isNotNull()))
    window = within_hours * 3_600_000_000
    # A reply comes right after a send of the same moment.
    events = (sends.select("phone_key", (2 * F.col("at")).alias("order"), F.struct("blast_id", "at").alias("send"),
                           F.lit(None).cast("boolean").alias("opts_out"))
              .unionByName(texts.select("phone_key", (2 * F.col("at") + 1).alias("order"),
                                        F.lit(None).cast("struct<blast_id:string,at:bigint>").alias("send"), "opts_out")))
    credited = (last_before(events, ["phone_key"], "order", F.col("send"), "last", 2 * window)
                .where(F.col("opts_out").isNotNull() & (F.shiftright("order", 1) - F.col("last")["at"] <= window))
                .groupBy(F.col("last")["blast_id"].alias("blast_id"), "phone_key")
                .agg(F.count(F.lit(1)).alias("replies"), F.count_if("opts_out").alias("opt_outs")))
    # Counted per number first, so one huge campaign is added up by many tasks.
    reached = sent.select("blast_id", "phone_key").distinct().select("blast_id", F.lit(1).alias("recipients"))
    parts = (blast_log.select("blast_id").distinct()
             .unionByName(reached, allowMissingColumns=True)
             .unionByName(credited.select("blast_id", "replies", "opt_outs", F.lit(1).alias("repliers")),
                          allowMissingColumns=True))
    return parts.groupBy("blast_id").agg(*[
        F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("recipients", "replies", "repliers", "opt_outs")])
