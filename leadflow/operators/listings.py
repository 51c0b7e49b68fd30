"""Lookups, searches, filters and sorted lists over the CRM tables.

Every ordering ends with a tie-break on ``id`` so a limit always returns the
same rows. Filters are plain column predicates; equality and ``isin`` tests
reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.expressions import SEGMENTS, as_instant, contains_ci, display_name, or_default
from leadflow.functions.ordering import numbered_page, numbered_top, sort_key, with_scalars

PEOPLE_SEARCH_FIELDS = ["first_name", "last_name", "phone", "email"]


def _check_segment(segment: str | None, allow_all: bool = False) -> None:
    allowed = SEGMENTS + (["all"] if allow_all else [])
    if segment is not None and segment not in allowed:
        raise ValueError(f"unknown segment {segment!r}; expected one of {allowed}")


def lookup_by_ids(df: DataFrame, ids: DataFrame, id_col: str = "id") -> DataFrame:
    """Rows whose id is in ``ids`` (one column); misses and repeats add nothing."""
    keys = ids.select(F.col(ids.columns[0]).alias(id_col)).where(F.col(id_col).isNotNull())
    return df.join(keys, id_col, "left_semi")


def search_people(df: DataFrame, term: str | None) -> DataFrame:
    """Case-insensitive substring match of ``term`` on each name, phone or email field."""
    if not term:
        return df
    cond: Column = F.lit(False)
    for c in PEOPLE_SEARCH_FIELDS:
        cond = cond | contains_ci(F.col(c), term)
    return df.where(cond)


def filter_leads(leads: DataFrame, segment: str | None = None, status: str | None = None,
                 term: str | None = None) -> DataFrame:
    """One segment's leads with one exact status ('All' or None: any) matching ``term``."""
    _check_segment(segment)
    out = leads
    if segment is not None:
        out = out.where(F.col("segment") == segment)
    if status is not None and status != "All":
        out = out.where(F.col("lead_status") == status)
    return search_people(out, term)


def filter_bookings(bookings: DataFrame, as_of: str | datetime, upcoming: bool = True,
                    status: str | None = None, segment: str | None = None) -> DataFrame:
    """Bookings of an exact status and segment; ``upcoming`` keeps dates from yesterday on."""
    out = bookings
    if upcoming:
        yesterday = as_instant(as_of).date() - timedelta(days=1)
        out = out.where(F.col("booking_date") >= F.lit(yesterday))
    if status is not None:
        out = out.where(F.col("status") == status)
    if segment is not None:
        out = out.where(F.col("segment") == segment)
    return out


def page_leads(leads: DataFrame, segment: str | None = None, status: str | None = None,
               term: str | None = None, sort_by: str = "created_at", ascending: bool = False,
               page: int | str | None = 1, per_page: int = 25) -> DataFrame:
    """One sorted page of filtered leads, with the exact filtered total on every row."""
    try:
        page_no = int(str(page))
    except (TypeError, ValueError):
        page_no = 1
    page_no = max(page_no, 1)
    filtered = filter_leads(leads, segment, status, term)
    order = [sort_key(sort_by, ascending), F.col("id").asc()]
    rows = numbered_page(filtered, list(dict.fromkeys([sort_by, "id"])), order, per_page, (page_no - 1) * per_page)
    total = filtered.agg(F.count(F.lit(1)).alias("total"))
    return with_scalars(rows, total).select("row_no", "total", *leads.columns)


def list_bookings(bookings: DataFrame, as_of: str | datetime, upcoming: bool = True,
                  status: str | None = None, segment: str | None = None, n: int = 200) -> DataFrame:
    """Bookings in date order (then id), first ``n``."""
    kept = filter_bookings(bookings, as_of, upcoming, status, segment)
    return numbered_top(kept, [sort_key("booking_date", True), F.col("id").asc()], n)


def newest_first(df: DataFrame, n: int, time_col: str = "created_at",
                 nulls_first: bool = True) -> DataFrame:
    """The ``n`` newest rows by ``time_col`` (NULL placement explicit), ties by id."""
    return numbered_top(df, [sort_key(time_col, False, nulls_first), F.col("id").asc()], n)


def list_contacts(contacts: DataFrame, segment: str | None = None, term: str | None = None,
                  n: int = 500) -> DataFrame:
    out = contacts if segment is None else contacts.where(F.col("segment") == segment)
    return newest_first(search_people(out, term), n)


def list_deals(deals: DataFrame, segment: str, n: int = 500) -> DataFrame:
    if segment not in SEGMENTS:
        raise ValueError(f"a deal list needs a segment, one of {SEGMENTS}")
    return newest_first(deals.where(F.col("segment") == segment), n)


def list_purchases(purchases: DataFrame, n: int = 200) -> DataFrame:
    return newest_first(purchases, n)


def interaction_feed(interactions: DataFrame, segment: str | None = None, n: int = 100) -> DataFrame:
    """Newest interactions of one segment or both; NULL times count as oldest."""
    _check_segment(segment)
    out = interactions if segment is None else interactions.where(F.col("segment") == segment)
    return newest_first(out, n, nulls_first=False)


def recent_bookings(bookings: DataFrame, n: int = 5) -> DataFrame:
    """Bookings created most recently (not by booking date); NULL times last."""
    return newest_first(bookings, n, nulls_first=False)


def recent_activity(leads: DataFrame, bookings: DataFrame, n: int = 10) -> DataFrame:
    """Newest lead sign-ups and bookings as one list of (type, name, time, record_id)."""
    lead_events = leads.select(
        F.lit("lead").alias("type"),
        display_name(F.col("first_name"), F.col("last_name")).alias("name"),
        F.col("created_at").alias("time"), F.col("id").alias("record_id"))
    booking_events = bookings.select(
        F.lit("booking").alias("type"),
        or_default(F.col("full_name"), "Unknown").alias("name"),
        F.col("created_at").alias("time"), F.col("id").alias("record_id"))
    events = lead_events.unionByName(booking_events)
    order = [sort_key("time", False, nulls_first=False), F.col("type").asc(), F.col("record_id").asc()]
    return numbered_top(events, order, n)
