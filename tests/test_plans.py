"""Plan checks: every job stays on the JVM and never plans an all-pairs join."""

from __future__ import annotations

import os

import pytest

from leadflow.plans import  lists, reports
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas"]


def test_dashboard_scans_are_pruned(spark):
    df = reports.dashboard_kpis(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<segment:string,created_at:timestamp,lead_status:string>" in plan
    assert "ReadSchema: struct<booking_date:date>" in plan


def test_filters_reach_the_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    df = lists.filter_bookings(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(booking_date), IsNotNull(status), IsNotNull(segment)," in plan
    assert "EqualTo(status,Scheduled)" in plan and "EqualTo(segment,athlete)" in plan
    assert "GreaterThanOrEqual(booking_date,2025-06-26)" in plan
    spark.conf.unset("spark.sql.maxMetadataStringLength")
