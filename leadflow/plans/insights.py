"""Call and lead analytics as jobs over a folder of CRM tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.operators import analytics
from leadflow.sources.tables import load_table


def call_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.call_duration_quantiles(
        load_table(spark, tables_dir, "interactions", ["interaction_type", "duration_seconds"]))


INTENT_TREND_SQL = """
SELECT CAST(date_trunc('week', timezone('UTC', created_at)) AS DATE) AS week_start, segment,
       coalesce(nullif(trim(intent_detected), ''), 'unknown') AS intent, count(*) AS calls,
       count(*) FILTER (WHERE coalesce(booking_requested, false)) AS booking_requests,
       round(CAST(count(*) FILTER (WHERE coalesce(booking_requested, false)) AS DOUBLE) / count(*), 4)
         AS booking_share
FROM interactions WHERE created_at IS NOT NULL GROUP BY 1, 2, 3
"""


def intent_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly calls per segment and detected intent, with the share that asked to book."""
    return analytics.intent_trend(load_table(spark, tables_dir, "interactions",
                                             ["created_at", "segment", "intent_detected", "booking_requested"]))


def intent_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every call's intent with a model learned from the labelled calls."""
    return analytics.intent_classifier(load_table(spark, tables_dir, "interactions"))


def lead_close_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank open leads by their learned chance of closing."""
    return analytics.lead_close_propensity(
        load_table(spark, tables_dir, "leads"),
        load_table(spark, tables_dir, "interactions", ["lead_id", "segment", "booking_requested"]),
        load_table(spark, tables_dir, "bookings", ["phone"]))
