"""Approximate device counts stay within 5% of the exact counts, and small counts are exact."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fleetlake.functions.clock import since
from fleetlake.operators import metrics
from fleetlake.plans.reports import build_star
from tests.conftest import data_root

AS_OF = "2026-03-16T00:00:00Z"


def test_hourly_and_headline_estimates(spark):
    tables = os.path.join(data_root(), "sf0.1")
    facts = build_star(spark, tables, AS_OF).facts.checkpoint(eager=True)
    week = facts.where(since("event_ts", AS_OF, metrics.WEEK))
    exact = {r[0]: r[1] for r in week.groupBy(F.date_trunc("hour", "event_ts")).agg(
        F.count_distinct("device_sk")).collect()}
    approx = {r[0]: r[1] for r in metrics.hourly_active_devices_approx(facts, AS_OF).collect()}
    assert approx.keys() == exact.keys()
    for hour, n in exact.items():
        if n <= 100:
            assert approx[hour] == n
        assert abs(approx[hour] - n) <= 0.05 * n
    tile = metrics.overview_totals_approx(facts, AS_OF).first()
    truth = metrics.overview_totals(facts, AS_OF).first()
    assert tile["total_events"] == truth["total_events"] and tile["error_rate"] == truth["error_rate"]
    assert abs(tile["active_devices"] - truth["active_devices"]) <= 0.05 * truth["active_devices"]


def test_empty_window_is_exactly_zero(spark):
    empty = spark.createDataFrame([], "device_sk long, event_ts timestamp, event_type string")
    row = metrics.overview_totals_approx(empty, AS_OF).first()
    assert (row["total_events"], row["active_devices"], row["error_rate"]) == (0, 0, 0.0)
    assert metrics.hourly_active_devices_approx(empty, AS_OF).count() == 0
