"""Per-lead views: derived deals, linked deals, interactions and bookings, profiles.

Each child table is cut to its per-lead top-k with a ranking filter, which
Spark evaluates partially before the shuffle (a group limit), so a lead or a
shared front-desk number with a huge history never moves whole to one task.
Children are reduced to one row per lead before they meet the leads table,
so no join fans out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.sources.schemas import columns

# Default deal scoring by lead status: stage per segment, value per segment,
# close probability. Any other status, NULL included, is a new lead at 10%.
STAGE_RULES = {
    "Booked": ("Assessment Booked", "Consultation Booked", True, 50),
    "Showed": ("Assessment Complete", "Consultation Complete", True, 70),
    "Closed": ("Closed Won", "Closed Won", True, 100),
    "Contacted": ("New Lead", "New Lead", False, 25),
}
DEFAULT_STAGE = ("New Lead", "New Lead", False, 10)
PROGRAM_VALUE = {"athlete": "2400.00", "lifestyle": "1800.00"}


def derive_deals(leads: DataFrame) -> DataFrame:
    """One scored deal per lead from its exact status."""
    status = F.col("lead_status")
    athlete = F.col("segment") == "athlete"

    def pick(i: int) -> Column:
        expr = None
        for s, rule in STAGE_RULES.items():
            expr = (F.when(status == s, F.lit(rule[i])) if expr is None
                    else expr.when(status == s, F.lit(rule[i])))
        return expr.otherwise(F.lit(DEFAULT_STAGE[i]))

    stage = F.when(athlete, pick(0)).otherwise(pick(1))
    valued = pick(2)
    value = F.when(valued, F.when(athlete, F.lit(PROGRAM_VALUE["athlete"]))
                   .otherwise(F.lit(PROGRAM_VALUE["lifestyle"]))).otherwise(F.lit("0.00"))
    return leads.select(
        F.col("id").alias("lead_id"), "segment", "phone",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        stage.alias("stage"),
        value.cast("decimal(18,2)").alias("deal_value"),
        pick(3).cast("int").alias("close_probability"))


def lead_deal(leads: DataFrame, deals: DataFrame) -> DataFrame:
    """Per lead: its deal count in its own segment and one deal id (the smallest)."""
    per_lead = (deals.where(F.col("lead_id").isNotNull())
                .groupBy("lead_id", "segment")
                .agg(F.count(F.lit(1)).alias("deal_count"), F.min("id").alias("deal_id")))
    l = leads.select(F.col("id").alias("lead_id"), "segment")
    return (l.join(per_lead, ["lead_id", "segment"], "left")
            .select("lead_id", "segment",
                    F.coalesce(F.col("deal_count"), F.lit(0)).alias("deal_count"), "deal_id"))


def _top_per_key(df: DataFrame, keys: list[str], order: list[Column], n: int) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


def lead_interactions(leads: DataFrame, interactions: DataFrame, n: int = 20) -> DataFrame:
    """Each lead's ``n`` newest interactions of its own segment (NULL times first)."""
    top = _top_per_key(
        interactions.where(F.col("lead_id").isNotNull())
        .select("id", "lead_id", "segment", "created_at", "interaction_type", "summary"),
        ["lead_id", "segment"], [F.col("created_at").desc_nulls_first(), F.col("id").asc()], n)
    owners = leads.select(F.col("id").alias("lead_id"), "segment")
    return (top.join(owners, ["lead_id", "segment"], "left_semi")
            .select("lead_id", "rank", F.col("id").alias("interaction_id"), "created_at",
                    "interaction_type", "summary"))


def lead_bookings(leads: DataFrame, bookings: DataFrame, n: int = 10) -> DataFrame:
    """Each lead's ``n`` latest bookings by exact phone text, whatever their segment."""
    top = _top_per_key(
        bookings.where(F.col("phone").isNotNull() & (F.col("phone") != ""))
        .select(F.col("id").alias("booking_id"), "phone", "booking_date", "status"),
        ["phone"], [F.col("booking_date").desc_nulls_first(), F.col("booking_id").asc()], n)
    owners = leads.where(F.col("phone").isNotNull() & (F.col("phone") != "")) \
        .select(F.col("id").alias("lead_id"), "phone")
    return owners.join(top, "phone").select("lead_id", "rank", "booking_id", "booking_date", "status")


def attach_lead(events: DataFrame, leads: DataFrame) -> DataFrame:
    """Fill each event's lead_id from the lead with the same segment and phone.

    Unmatched events are dropped; with several candidate leads the smallest id
    wins. Leads are first reduced to one row per (segment, phone).
    """
    candidates = (leads.where(F.col("phone").isNotNull())
                  .groupBy("segment", "phone").agg(F.min("id").alias("lead_id")))
    return (events.where(F.col("phone").isNotNull()).drop("lead_id")
            .join(candidates, ["segment", "phone"]))


def lead_profiles(leads: DataFrame, deals: DataFrame, interactions: DataFrame,
                  bookings: DataFrame, n_interactions: int = 20, n_bookings: int = 10) -> DataFrame:
    """One nested row per lead: lead, pipeline (one deal or NULL), interactions[], bookings[].

    The deal is the lead's newest in its segment (created_at, then id). Lists
    are newest first and empty, never NULL, when a lead has none.
    """
    deal_cols = columns("deals")
    newest_deal = (_top_per_key(deals.where(F.col("lead_id").isNotNull()), ["lead_id", "segment"],
                                [F.col("created_at").desc_nulls_last(), F.col("id").asc()], 1)
                   .select("lead_id", "segment", F.struct(*deal_cols).alias("pipeline")))

    inter_cols = columns("interactions")
    inter = _top_per_key(interactions.where(F.col("lead_id").isNotNull()), ["lead_id", "segment"],
                         [F.col("created_at").desc_nulls_first(), F.col("id").asc()], n_interactions)
    inter_lists = (inter.groupBy("lead_id", "segment")
                   .agg(F.array_sort(F.collect_list(F.struct("rank", F.struct(*inter_cols).alias("row"))))
                        .alias("items"))
                   .select("lead_id", "segment", F.transform("items", lambda x: x["row"]).alias("interactions")))

    book_cols = columns("bookings")
    book = _top_per_key(bookings.where(F.col("phone").isNotNull() & (F.col("phone") != "")), ["phone"],
                        [F.col("booking_date").desc_nulls_first(), F.col("id").asc()], n_bookings)
    book_lists = (book.groupBy("phone")
                  .agg(F.array_sort(F.collect_list(F.struct("rank", F.struct(*book_cols).alias("row"))))
                       .alias("items"))
                  .select(F.col("phone").alias("__phone"),
                          F.transform("items", lambda x: x["row"]).alias("bookings")))

    lead_cols = columns("leads")
    base = leads.select(F.col("id").alias("lead_id"), "segment", "phone", F.struct(*lead_cols).alias("lead"))
    joined = (base.join(newest_deal, ["lead_id", "segment"], "left")
              .join(inter_lists, ["lead_id", "segment"], "left")
              .join(book_lists, (F.col("phone") == F.col("__phone")) & (F.col("phone") != ""), "left"))
    inter_type = inter_lists.schema["interactions"].dataType
    book_type = book_lists.schema["bookings"].dataType
    return joined.select(
        "lead_id", "lead", "pipeline",
        F.coalesce(F.col("interactions"), F.array().cast(inter_type)).alias("interactions"),
        F.coalesce(F.col("bookings"), F.array().cast(book_type)).alias("bookings"))


JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}


def profiles_as_json(profiles: DataFrame) -> DataFrame:
    """(lead_id, json): each profile as one JSON object, NULLs written as null."""
    return profiles.select(
        "lead_id",
        F.to_json(F.struct("lead", "pipeline", "interactions", "bookings"), JSON_OPTIONS).alias("json"))
