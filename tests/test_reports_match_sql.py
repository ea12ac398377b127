"""Each report equals an independently written DuckDB statement over the same tables."""

from __future__ import annotations

import pytest

from fleetlake.operators import sql_health, sql_metrics, sql_quality, sql_staging, sql_star
from fleetlake.plans import etl, reports
from tests.conftest import assert_same_rows

# name: (report job, DuckDB statement, columns whose order the result fixes)
CASES = {
    "filter_valid_events": (reports.filter_valid_events_report, sql_staging.FILTER_VALID_EVENTS_SQL, None),
    "events_clean": (reports.events_clean_report, sql_staging.EVENTS_CLEAN_SQL, None),
    "staging_drop_counts": (reports.staging_drop_counts_report, sql_staging.STAGING_DROP_COUNTS_SQL, None),
    "misfiled_raw_rows": (reports.misfiled_raw_rows_report, sql_staging.MISFILED_RAW_ROWS_SQL, None),
    "dim_facilities": (reports.dim_facilities_report, sql_star.DIM_FACILITIES_SQL, None),
    "dim_firmware": (reports.dim_firmware_report, sql_star.DIM_FIRMWARE_SQL, None),
    "latest_device_state": (reports.latest_device_state_report, sql_star.LATEST_DEVICE_STATE_SQL, None),
    "scd2_merge": (reports.scd2_merge_report, sql_star.SCD2_MERGE_SQL, None),
    "scd2_merge_drop_absent": (reports.scd2_merge_drop_absent_report, sql_star.SCD2_MERGE_DROP_ABSENT_SQL, None),
    "fct_events": (reports.fct_events_report, sql_star.FCT_EVENTS_SQL, None),
    "fct_errors": (reports.fct_errors_report, sql_star.FCT_ERRORS_SQL, None),
    "device_state_as_of": (reports.device_state_as_of_report, sql_star.DEVICE_STATE_AS_OF_SQL, None),
    "device_version_changes": (reports.device_version_changes_report, sql_star.DEVICE_VERSION_CHANGES_SQL, None),
    "error_rate_by_device": (reports.error_rate_by_device_report, sql_metrics.ERROR_RATE_BY_DEVICE_SQL,
                             ["error_rate"]),
    "top_error_codes": (reports.top_error_codes_report, sql_metrics.TOP_ERROR_CODES_SQL,
                        ["error_code", "error_count"]),
    "mtbe_per_device": (reports.mtbe_per_device_report, sql_metrics.MTBE_PER_DEVICE_SQL, ["mtbe_seconds"]),
    "silent_devices": (reports.silent_devices_report, sql_metrics.SILENT_DEVICES_SQL, ["device_id"]),
    "firmware_cohort_errors": (reports.firmware_cohort_errors_report, sql_metrics.FIRMWARE_COHORT_ERRORS_SQL,
                               ["error_rate"]),
    "anomaly_error_burst": (reports.anomaly_error_burst_report, sql_metrics.ANOMALY_ERROR_BURST_SQL,
                            ["hour_bucket", "error_count"]),
    "overview_totals": (reports.overview_totals_report, sql_metrics.OVERVIEW_TOTALS_SQL, None),
    "events_per_hour": (reports.events_per_hour_report, sql_metrics.EVENTS_PER_HOUR_SQL, ["hour_bucket"]),
    "hourly_series_long": (reports.hourly_series_long_report, sql_metrics.HOURLY_SERIES_LONG_SQL, None),
    "recent_errors": (reports.recent_errors_report, sql_metrics.RECENT_ERRORS_SQL, ["event_ts", "event_id"]),
    "device_health": (reports.device_health_report, sql_metrics.DEVICE_HEALTH_SQL, None),
    "device_last_seen": (reports.device_last_seen_report, sql_metrics.DEVICE_LAST_SEEN_SQL, ["device_id"]),
    "firmware_upgrade_effect": (reports.firmware_upgrade_effect_report, sql_metrics.FIRMWARE_UPGRADE_EFFECT_SQL,
                                ["old_firmware", "new_firmware"]),
    "device_outages": (reports.device_outages_report, sql_metrics.DEVICE_OUTAGES_SQL, None),
    "error_incidents": (reports.error_incidents_report, sql_metrics.ERROR_INCIDENTS_SQL, None),
    "device_history_by_event_time": (etl.device_history_by_event_time_job, sql_star.DEVICE_HISTORY_BY_EVENT_TIME_SQL, None),
    "device_metrics_hourly": (reports.device_metrics_hourly_report, sql_metrics.DEVICE_METRICS_HOURLY_SQL, None),
    "raw_partition_sizes": (reports.raw_partition_sizes_report, sql_quality.RAW_PARTITION_SIZES_SQL, None),
    "reconcile_counts": (reports.reconcile_counts_report, sql_health.RECONCILE_COUNTS_SQL, None),
    "latest_etl_run": (reports.latest_etl_run_report, sql_health.LATEST_ETL_RUN_SQL, None),
    "last_successful_run": (reports.last_successful_run_report, sql_health.LAST_SUCCESSFUL_RUN_SQL, None),
    "run_outcomes": (reports.run_outcomes_report, sql_health.RUN_OUTCOMES_SQL, ["window_start"]),
    "ingest_outcomes": (reports.ingest_outcomes_report, sql_health.INGEST_OUTCOMES_SQL, ["window_start"]),
    "reject_alarm": (reports.reject_alarm_report, sql_health.REJECT_ALARM_SQL, ["window_start"]),
    "dead_letter_depth": (reports.dead_letter_depth_report, sql_health.DEAD_LETTER_DEPTH_SQL, None),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql_mid(spark, mid_tables, name):
    job, sql, ordered = CASES[name]
    assert_same_rows(job(spark, mid_tables), mid_tables, sql, ordered)


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql_odd(spark, odd_tables, name):
    job, sql, ordered = CASES[name]
    assert_same_rows(job(spark, odd_tables), odd_tables, sql, ordered)
