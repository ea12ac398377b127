"""Physical plans: filters reach the scan, scans read only needed columns, no Python
evaluation, and hot-key operators aggregate map-side."""

from __future__ import annotations

import io
import tempfile
from contextlib import redirect_stdout

from fleetlake.operators import ingest, metrics, staging, star
from fleetlake.plans import reports
from fleetlake.sources.tables import read_table

AS_OF = "2026-03-16T00:00:00Z"


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_staging_filter_is_pushed_to_the_scan(spark, small_tables):
    plan = _plan(staging.filter_valid_events(read_table(spark, small_tables, "raw_events"), AS_OF))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert pushed and "IsNotNull(event_id)" in pushed[0] and "LessThanOrEqual(timestamp" in pushed[0]


def test_scan_reads_only_used_columns(spark, small_tables):
    plan = _plan(reports.misfiled_raw_rows_report(spark, small_tables))
    schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "message" not in schema and "metrics_json" not in schema and "event_id" in schema


def test_no_python_evaluation_in_report_plans(spark, small_tables):
    frames = [
        reports.error_rate_by_device_report(spark, small_tables),
        reports.anomaly_error_burst_report(spark, small_tables),
        reports.mtbe_per_device_report(spark, small_tables),
        ingest.flatten_events(ingest.accepted(ingest.check_envelopes(read_table(spark, small_tables, "envelopes")))),
    ]
    for df in frames:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_latest_state_aggregates_before_the_shuffle(spark, small_tables):
    clean = staging.events_clean(read_table(spark, small_tables, "raw_events"), AS_OF)
    plan = _plan(star.latest_device_state(clean))
    assert "partial_max" in plan


def test_first_copy_uses_group_limit(spark, small_tables):
    plan = _plan(staging.events_clean(read_table(spark, small_tables, "raw_events"), AS_OF))
    assert "WindowGroupLimit" in plan


def test_dimension_join_is_broadcast_after_size_check(spark, small_tables):
    plan = _plan(reports.fct_events_report(spark, small_tables))
    assert "BroadcastHashJoin" in plan


def test_reports_read_stored_staging_and_only_the_days_of_their_window(spark, small_tables):
    plan = _plan(reports.device_health_report(spark, small_tables))
    assert "raw_events" not in plan and "report-staging" in plan
    assert any("PartitionFilters" in line and "event_date" in line and ">=" in line for line in plan.splitlines())


def test_events_are_dealt_by_id_before_they_are_sorted(spark, small_tables):
    """Sorting the splits of the input first takes memory for a whole split."""
    plan = staging.events_clean(read_table(spark, small_tables, "raw_events"), AS_OF)._jdf.queryExecution().executedPlan().toString()
    before_the_shuffle = plan[plan.index("Exchange"):]
    assert "Sort" in plan and "Sort" not in before_the_shuffle and "WindowGroupLimit" not in before_the_shuffle


def test_metrics_are_parsed_once_per_event(spark, small_tables):
    clean = read_table(spark, small_tables, "raw_events").withColumnRenamed("timestamp", "event_ts")
    plan = metrics.device_metrics_hourly(clean)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("parsejson") + plan.count("parse_json") == 1


def test_a_replayed_run_reads_the_dimension_once_and_does_not_shuffle_it(spark):
    from fleetlake.plans.replay import merge_changes
    from fleetlake.schemas import DIM_DEVICES

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([], DIM_DEVICES).write.parquet(f"{folder}/dim")
    opened = spark.createDataFrame([(1, "d", "1.0", "f")], "device_sk long, device_id string, firmware_version string, facility_id string")
    merged = merge_changes(spark.read.schema(DIM_DEVICES).parquet(f"{folder}/dim"), opened, "2026-03-02T01:05:00Z", 1)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1 and "hashpartitioning" not in plan
