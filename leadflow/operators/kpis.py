"""Funnel KPIs over whole tables.

Each metric is an aggregate with a partial (map-side) and a final step, so
only one small buffer per task crosses the shuffle whatever the table size.
A report that needs several tables stacks narrow per-table flag columns and
runs a single global aggregate over the stack, instead of joining one-row
results together.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from leadflow.functions.expressions import (
    as_instant, or_default, rounded_percent, ts_lit, utc_date,
    utc_week_start_instant, week_start,
)
from leadflow.functions.ordering import combine_rows
from leadflow.operators import listings

FUNNEL_BOOKED = ["Booked", "Showed", "Closed"]
HOT_STATUSES = ["New", "Contacted"]


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def lead_count_exprs(as_of: str | datetime) -> dict[str, Column]:
    """The lead scalars of the dashboard, as aggregate expressions over ``leads``."""
    week0 = utc_week_start_instant(as_of)
    hot_after = as_instant(as_of) - timedelta(hours=168)
    status = F.col("lead_status")
    created = F.col("created_at")
    return {
        "total_leads": F.count(F.lit(1)),
        "athlete_leads": _count_if(F.col("segment") == "athlete"),
        "lifestyle_leads": _count_if(F.col("segment") == "lifestyle"),
        "leads_this_week": _count_if(created >= ts_lit(week0)),
        "hot_leads": _count_if(status.isin(HOT_STATUSES) & (created > ts_lit(hot_after))),
        "closed_leads": _count_if(status == "Closed"),
    }


def lead_counts(leads: DataFrame) -> DataFrame:
    return leads.agg(F.count(F.lit(1)).alias("total_leads"),
                     _count_if(F.col("segment") == "athlete").alias("athlete_leads"),
                     _count_if(F.col("segment") == "lifestyle").alias("lifestyle_leads"))


def leads_this_week(leads: DataFrame, as_of: str | datetime) -> DataFrame:
    return leads.agg(lead_count_exprs(as_of)["leads_this_week"].alias("leads_this_week"))


def hot_leads(leads: DataFrame, as_of: str | datetime) -> DataFrame:
    return leads.agg(lead_count_exprs(as_of)["hot_leads"].alias("hot_leads"))


def close_rate(leads: DataFrame) -> DataFrame:
    return (leads.agg(_count_if(F.col("lead_status") == "Closed").alias("closed_leads"),
                      F.count(F.lit(1)).alias("n"))
            .select("closed_leads", rounded_percent(F.col("closed_leads"), F.col("n")).alias("close_rate")))


def status_counts(leads: DataFrame) -> DataFrame:
    """Leads per status; NULL and empty statuses merge into 'New'."""
    return (leads.groupBy(or_default(F.col("lead_status"), "New").alias("status"))
            .agg(F.count(F.lit(1)).alias("leads")))


def top_sources(leads: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` largest sources by lead count, ties broken by source text."""
    counts = (leads.groupBy(or_default(F.col("source"), "Unknown").alias("source"))
              .agg(F.count(F.lit(1)).alias("leads")))
    top = counts.orderBy(F.desc("leads"), F.asc("source")).limit(n)
    # The window sees at most n rows, after the distributed top-n.
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("leads"), F.asc("source"))).cast("int").alias("rank"),
        "source", "leads")


def booking_count_exprs(as_of: str | datetime) -> dict[str, Column]:
    today = as_instant(as_of).date()
    return {
        "total_bookings": F.count(F.lit(1)),
        "upcoming_bookings": _count_if(F.col("booking_date") >= F.lit(today)),
    }


def booking_counts(bookings: DataFrame, as_of: str | datetime) -> DataFrame:
    return bookings.agg(*[v.alias(k) for k, v in booking_count_exprs(as_of).items()])


def money_sum(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)")


def deal_value_total(deals: DataFrame) -> DataFrame:
    return deals.agg(money_sum(F.col("deal_value")).alias("total_deal_value"))


def purchase_totals(purchases: DataFrame) -> DataFrame:
    return purchases.agg(F.count(F.lit(1)).alias("total_purchases"),
                         money_sum(F.col("amount_paid")).alias("purchase_revenue"))


DASHBOARD_COLUMNS = [
    "total_leads", "athlete_leads", "lifestyle_leads", "leads_this_week",
    "hot_leads", "closed_leads", "close_rate", "total_bookings",
    "upcoming_bookings", "total_deal_value", "total_purchases",
    "purchase_revenue", "credit_balance",
]


def dashboard(leads: DataFrame, bookings: DataFrame, deals: DataFrame,
              purchases: DataFrame, as_of: str | datetime,
              credits: DataFrame | None = None) -> DataFrame:
    """One row of funnel scalars over four (or five) whole tables.

    Each table contributes narrow 0/1 flag columns, the projections are
    stacked, and one global aggregate sums them. Every scan is pruned to the
    columns its flags need; partial sums are computed before the single-row
    exchange.
    """
    week0 = ts_lit(utc_week_start_instant(as_of))
    hot_after = ts_lit(as_instant(as_of) - timedelta(hours=168))
    today = F.lit(as_instant(as_of).date())

    def flag(cond: Column) -> Column:
        return F.coalesce(cond, F.lit(False)).cast("long")

    status = F.col("lead_status")
    lead_part = leads.select(
        F.lit(1).cast("long").alias("total_leads"),
        flag(F.col("segment") == "athlete").alias("athlete_leads"),
        flag(F.col("segment") == "lifestyle").alias("lifestyle_leads"),
        flag(F.col("created_at") >= week0).alias("leads_this_week"),
        flag(status.isin(HOT_STATUSES) & (F.col("created_at") > hot_after)).alias("hot_leads"),
        flag(status == "Closed").alias("closed_leads"))
    booking_part = bookings.select(
        F.lit(1).cast("long").alias("total_bookings"),
        flag(F.col("booking_date") >= today).alias("upcoming_bookings"))
    deal_part = deals.select(F.col("deal_value").alias("total_deal_value"))
    purchase_part = purchases.select(
        F.lit(1).cast("long").alias("total_purchases"),
        F.col("amount_paid").alias("purchase_revenue"))
    parts = [lead_part, booking_part, deal_part, purchase_part]
    if credits is not None:
        parts.append(credits.select(F.col("balance").cast("long").alias("credit_balance")))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    if credits is None:
        stacked = stacked.withColumn("credit_balance", F.lit(None).cast("long"))

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name)

    sums = stacked.agg(
        *[total(c) for c in ("total_leads", "athlete_leads", "lifestyle_leads",
                             "leads_this_week", "hot_leads", "closed_leads",
                             "total_bookings", "upcoming_bookings", "total_purchases")],
        money_sum(F.col("total_deal_value")).alias("total_deal_value"),
        money_sum(F.col("purchase_revenue")).alias("purchase_revenue"),
        # A single credits row is the balance; no row means 0.
        F.coalesce(F.max("credit_balance"), F.lit(0)).cast("int").alias("credit_balance"))
    return sums.select(
        *DASHBOARD_COLUMNS[:6],
        rounded_percent(F.col("closed_leads"), F.col("total_leads")).alias("close_rate"),
        *DASHBOARD_COLUMNS[7:])


def dashboard_after_run(leads: DataFrame, bookings: DataFrame, deals: DataFrame, purchases: DataFrame,
                        as_of: str | datetime) -> DataFrame:
    """The dashboard's scalars without the credit balance, and how many leads have opted out."""
    figures = combine_rows(dashboard(leads, bookings, deals, purchases, as_of),
                           leads.agg(_count_if(F.col("opted_out")).alias("opted_out_leads")))
    return figures.select(*DASHBOARD_COLUMNS[:7], "opted_out_leads", *DASHBOARD_COLUMNS[7:-1])


def source_funnel(leads: DataFrame) -> DataFrame:
    """Per source: leads, reached booking or later, closed, and the close rate."""
    status = F.col("lead_status")
    g = (leads.groupBy(or_default(F.col("source"), "Unknown").alias("source"))
         .agg(F.count(F.lit(1)).alias("leads"),
              _count_if(status.isin(FUNNEL_BOOKED)).alias("booked"),
              _count_if(status == "Closed").alias("closed")))
    return g.withColumn("close_rate", rounded_percent(F.col("closed"), F.col("leads")))


def weekly_lead_cohorts(leads: DataFrame) -> DataFrame:
    """Leads per (Monday-based UTC week of creation, segment) and how far they got."""
    status = F.col("lead_status")
    return (leads.where(F.col("created_at").isNotNull())
            .groupBy(week_start(utc_date(F.col("created_at"))).alias("week_start"), "segment")
            .agg(F.count(F.lit(1)).alias("leads"),
                 _count_if(status.isin(FUNNEL_BOOKED)).alias("booked"),
                 _count_if(status == "Closed").alias("closed"),
                 _count_if(F.col("opted_out")).alias("opted_out")))


def deal_value_by_stage(deals: DataFrame) -> DataFrame:
    """Deal counts, value and probability-weighted value per (segment, stage)."""
    value = F.col("deal_value")
    weighted = (value * F.col("close_probability").cast("decimal(10,0)")).cast("decimal(36,2)") \
        * F.lit(0.01).cast("decimal(3,2)")
    return (deals.groupBy("segment", "stage")
            .agg(F.count(F.lit(1)).alias("deals"),
                 money_sum(value).alias("total_value"),
                 F.count(value).alias("valued_deals"),
                 F.coalesce(F.sum(weighted), F.lit(0)).cast("decimal(38,4)").alias("weighted_value")))


def dashboard_panels(leads: DataFrame, bookings: DataFrame) -> DataFrame:
    """One row of the dashboard's nested panels.

    ``status_counts`` (status → leads), ``top_sources`` (five), ``recent_activity``
    (ten newest sign-ups and bookings) and ``recent_bookings`` (five newest).
    Each panel is reduced to its bounded rows before it is collected.
    """
    statuses = status_counts(leads).agg(
        F.map_from_entries(F.collect_list(F.struct("status", "leads"))).alias("status_counts"))
    sources = top_sources(leads, 5).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "source", "leads"))),
                    lambda x: F.struct(x["source"].alias("source"), x["leads"].alias("leads")))
        .alias("top_sources"))
    activity = listings.recent_activity(leads, bookings, 10).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("row_no", "type", "name", "time"))),
                    lambda x: F.struct(x["type"].alias("type"), x["name"].alias("name"), x["time"].alias("time")))
        .alias("recent_activity"))
    recent = listings.recent_bookings(bookings, 5)
    booking_cols = [c for c in recent.columns if c != "row_no"]
    latest = recent.agg(
        F.transform(F.array_sort(F.collect_list(F.struct("row_no", F.struct(*booking_cols).alias("b")))),
                    lambda x: x["b"]).alias("recent_bookings"))
    return combine_rows(statuses, sources, activity, latest)


def dashboard_with_panels(leads: DataFrame, bookings: DataFrame, deals: DataFrame, purchases: DataFrame,
                          as_of: str | datetime, credits: DataFrame | None = None) -> DataFrame:
    """The dashboard's scalars and its nested panels in one row."""
    return combine_rows(dashboard(leads, bookings, deals, purchases, as_of, credits),
                        dashboard_panels(leads, bookings))


def stale_bookings(bookings: DataFrame, as_of: str | datetime) -> DataFrame:
    """Bookings dated before ``as_of``'s UTC day, per segment and booking week, by outcome.

    ``still_scheduled`` counts those whose status (trimmed, any case) is still
    'scheduled': sessions that passed without being marked completed or
    cancelled, the candidates for a no-show follow-up.
    """
    today = F.lit(as_instant(as_of).date())
    status = F.lower(F.trim(F.col("status")))
    past = bookings.where(F.col("booking_date") < today)
    return (past.groupBy(week_start(F.col("booking_date")).alias("week_start"), "segment")
            .agg(F.count(F.lit(1)).alias("bookings"),
                 _count_if(status == "scheduled").alias("still_scheduled"),
                 _count_if(status == "completed").alias("completed"),
                 _count_if(status == "cancelled").alias("cancelled")))
