"""Report jobs over a lake's tables folder.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame. The star
schema is derived from the raw zone and the stored device dimension, exactly as
the hourly ETL would build it at the report's ``as_of``. Raw rows are deduplicated
once, into a staging table with a folder per day; the dimension and the facts read
that, and a report with a lookback reads only the days it covers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.clock import EVENT_DATE, AsOf
from fleetlake.operators import health, history, metrics, quality, staging, star
from fleetlake.plans.settings import report_clock
from fleetlake.session import new_work_dir
from fleetlake.sources.tables import read_table


@dataclass
class Star:
    clean: DataFrame
    dim: DataFrame
    dim_rows: int
    facts: DataFrame
    errors: DataFrame


def stored_staging(spark: SparkSession, tables_dir: str, as_of: AsOf) -> DataFrame:
    """Staging at ``as_of``, written once to the shared working folder with a folder per day."""
    clean = staging.events_clean(read_table(spark, tables_dir, "raw_events"), as_of)
    dated = clean.withColumn(EVENT_DATE, F.to_date("event_ts"))
    folder = new_work_dir(spark, "report-staging")
    dated.hint("rebalance", EVENT_DATE).write.partitionBy(EVENT_DATE).parquet(folder)
    return spark.read.schema(dated.schema).parquet(folder)


def build_star(spark: SparkSession, tables_dir: str, as_of: AsOf, on_absent: str = "keep") -> Star:
    """Staging, the merged device dimension and both facts at ``as_of``."""
    clean = stored_staging(spark, tables_dir, as_of)
    stored = read_table(spark, tables_dir, "device_versions")
    dim = star.scd2_merge(stored, star.latest_device_state(clean), as_of, on_absent=on_absent)
    dim_rows = dim.count()
    return Star(
        clean=clean,
        dim=dim,
        dim_rows=dim_rows,
        facts=star.fct_events(clean, dim, dim_rows),
        errors=star.fct_errors(clean, dim, dim_rows),
    )


def _clock(spark, as_of):
    return report_clock(spark, as_of).as_of


# -- staging ---------------------------------------------------------------


def filter_valid_events_report(spark: SparkSession, tables_dir: str, as_of: AsOf | None = None) -> DataFrame:
    """Raw rows staging accepts, one output row per accepted raw row."""
    raw = read_table(spark, tables_dir, "raw_events")
    return staging.filter_valid_events(raw, _clock(spark, as_of))


def events_clean_report(spark: SparkSession, tables_dir: str, as_of: AsOf | None = None) -> DataFrame:
    """The staging table computed from the raw zone."""
    raw = read_table(spark, tables_dir, "raw_events")
    return staging.events_clean(raw, _clock(spark, as_of))


def staging_drop_counts_report(spark: SparkSession, tables_dir: str, as_of: AsOf | None = None) -> DataFrame:
    """How many raw rows staging keeps, and why it drops the others."""
    raw = read_table(spark, tables_dir, "raw_events")
    return staging.staging_drop_counts(raw, _clock(spark, as_of))


def misfiled_raw_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows filed under a folder other than their UTC date and hour."""
    return staging.misfiled_raw_rows(read_table(spark, tables_dir, "raw_events"))


# -- star schema -----------------------------------------------------------


def dim_facilities_report(spark: SparkSession, tables_dir: str, as_of: AsOf | None = None) -> DataFrame:
    """Facility dimension of the current staging table."""
    return star.dim_facilities(events_clean_report(spark, tables_dir, as_of))


def dim_firmware_report(spark: SparkSession, tables_dir: str, as_of: AsOf | None = None) -> DataFrame:
    """Firmware dimension of the current staging table."""
    return star.dim_firmware(events_clean_report(spark, tables_dir, as_of))


def latest_device_state_report(spark: SparkSession, tables_dir: str, as_of: AsOf | None = None) -> DataFrame:
    """Each device's newest firmware and facility in staging."""
    return star.latest_device_state(events_clean_report(spark, tables_dir, as_of))


def scd2_merge_report(spark: SparkSession, tables_dir: str, as_of: AsOf | None = None) -> DataFrame:
    """The stored device dimension merged with the newest states, keeping absent devices."""
    return build_star(spark, tables_dir, _clock(spark, as_of)).dim


def scd2_merge_drop_absent_report(spark: SparkSession, tables_dir: str, as_of: AsOf | None = None) -> DataFrame:
    """The device merge where current rows of devices absent from staging are dropped."""
    return build_star(spark, tables_dir, _clock(spark, as_of), on_absent="drop").dim


def fct_events_report(spark: SparkSession, tables_dir: str, as_of: AsOf | None = None) -> DataFrame:
    """The event fact keyed by current device versions."""
    return build_star(spark, tables_dir, _clock(spark, as_of)).facts.drop(EVENT_DATE)


def fct_errors_report(spark: SparkSession, tables_dir: str, as_of: AsOf | None = None) -> DataFrame:
    """The error fact keyed by current device versions."""
    return build_star(spark, tables_dir, _clock(spark, as_of)).errors.drop(EVENT_DATE)


# -- metrics ---------------------------------------------------------------


def error_rate_by_device_report(spark: SparkSession, tables_dir: str, as_of: AsOf | None = None) -> DataFrame:
    """Last-day error share per device."""
    t = _clock(spark, as_of)
    s = build_star(spark, tables_dir, t)
    return metrics.error_rate_by_device(s.facts, s.dim, t, dim_rows=s.dim_rows)


def top_error_codes_report(spark: SparkSession, tables_dir: str, as_of: AsOf | None = None) -> DataFrame:
    """Ten most frequent error codes of the last week."""
    t = _clock(spark, as_of)
    return metrics.top_error_codes(build_star(spark, tables_dir, t).errors, t)


def mtbe_per_device_report(spark: SparkSession, tables_dir: str, as_of: AsOf | None = None) -> DataFrame:
    """Mean time between errors per device over the last week."""
    t = _clock(spark, as_of)
    s = build_star(spark, tables_dir, t)
    return metrics.mtbe_per_device(s.errors, s.dim, t, dim_rows=s.dim_rows)


def silent_devices_report(spark: SparkSession, tables_dir: str, as_of: AsOf | None = None) -> DataFrame:
    """Current devices silent for the last thirty minutes."""
    t = _clock(spark, as_of)
    s = build_star(spark, tables_dir, t)
    return metrics.silent_devices(s.facts, s.dim, t)


def firmware_cohort_errors_report(spark: SparkSession, tables_dir: str, as_of: AsOf | None = None) -> DataFrame:
    """Last-week error share per current firmware version."""
    t = _clock(spark, as_of)
    s = build_star(spark, tables_dir, t)
    return metrics.firmware_cohort_errors(s.facts, s.dim, t, dim_rows=s.dim_rows)


def anomaly_error_burst_report(spark: SparkSession, tables_dir: str, as_of: AsOf | None = None) -> DataFrame:
    """Device-hours with an error burst above three sample deviations."""
    t = _clock(spark, as_of)
    s = build_star(spark, tables_dir, t)
    return metrics.anomaly_error_burst(s.errors, s.dim, t, dim_rows=s.dim_rows)


def overview_totals_report(spark: SparkSession, tables_dir: str, as_of: AsOf | None = None) -> DataFrame:
    """Headline tile: events, active devices and error share of the last day."""
    t = _clock(spark, as_of)
    return metrics.overview_totals(build_star(spark, tables_dir, t).facts, t)


def overview_totals_approx_report(spark: SparkSession, tables_dir: str, as_of: AsOf | None = None) -> DataFrame:
    """Headline tile with an approximate active-device count."""
    t = _clock(spark, as_of)
    return metrics.overview_totals_approx(build_star(spark, tables_dir, t).facts, t)


def hourly_active_devices_approx_report(spark: SparkSession, tables_dir: str,
                                        as_of: AsOf | None = None) -> DataFrame:
    """Approximate distinct reporting devices per hour of the last week."""
    t = _clock(spark, as_of)
    return metrics.hourly_active_devices_approx(build_star(spark, tables_dir, t).facts, t)


def events_per_hour_report(spark: SparkSession, tables_dir: str, as_of: AsOf | None = None) -> DataFrame:
    """Hourly event and error counts of the last week."""
    t = _clock(spark, as_of)
    return metrics.events_per_hour(build_star(spark, tables_dir, t).facts, t)


def hourly_series_long_report(spark: SparkSession, tables_dir: str, as_of: AsOf | None = None) -> DataFrame:
    """Hourly counts in long form for charting."""
    return metrics.hourly_series_long(events_per_hour_report(spark, tables_dir, as_of))


def recent_errors_report(spark: SparkSession, tables_dir: str, as_of: AsOf | None = None) -> DataFrame:
    """The fifty newest errors of the last week."""
    t = _clock(spark, as_of)
    s = build_star(spark, tables_dir, t)
    return metrics.recent_errors(s.errors, s.dim, t, dim_rows=s.dim_rows)


def device_health_report(spark: SparkSession, tables_dir: str, as_of: AsOf | None = None) -> DataFrame:
    """Per-device error rate beside mean time between errors."""
    t = _clock(spark, as_of)
    s = build_star(spark, tables_dir, t)
    rates = metrics.error_rate_by_device(s.facts, s.dim, t, dim_rows=s.dim_rows)
    mtbe = metrics.mtbe_per_device(s.errors, s.dim, t, dim_rows=s.dim_rows)
    return metrics.device_health(rates, mtbe)


# -- history ---------------------------------------------------------------


def device_state_as_of_report(spark: SparkSession, tables_dir: str, state_at: AsOf | None = None) -> DataFrame:
    """Which version of each stored device was valid at the report's point in time."""
    t = report_clock(spark, state_at=state_at).state_at
    return history.device_state_as_of(read_table(spark, tables_dir, "device_versions"), t)


def device_version_changes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Firmware upgrades and facility moves recorded in the stored dimension."""
    return history.device_version_changes(read_table(spark, tables_dir, "device_versions"))


# -- pipeline health -------------------------------------------------------


def reconcile_counts_report(spark: SparkSession, tables_dir: str, as_of: AsOf | None = None) -> DataFrame:
    """Staging versus event fact row counts; fails when they differ by more than five percent."""
    s = build_star(spark, tables_dir, _clock(spark, as_of))
    check = health.reconcile_counts(s.clean, s.facts)
    return spark.createDataFrame([tuple(health.assert_reconciled(check)[c] for c in check.columns)], check.schema)


def latest_etl_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit row of the run that started last."""
    return health.latest_pipeline_run(read_table(spark, tables_dir, "etl_runs"))


def last_successful_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest successful run."""
    return health.last_successful_run(read_table(spark, tables_dir, "etl_runs"))


def run_outcomes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Succeeded and failed runs per five minutes."""
    return health.run_outcomes(read_table(spark, tables_dir, "etl_runs"))


def ingest_outcomes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest batches, failures and record counts per five minutes."""
    return health.ingest_outcomes(read_table(spark, tables_dir, "ingest_metrics")).orderBy("window_start")


def reject_alarm_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute periods with more than fifty rejects flagged."""
    outcomes = health.ingest_outcomes(read_table(spark, tables_dir, "ingest_metrics"))
    return health.reject_alarm(outcomes).orderBy("window_start")


def dead_letter_depth_report(spark: SparkSession, tables_dir: str, as_of: AsOf | None = None) -> DataFrame:
    """Current dead-letter backlog."""
    return health.dead_letter_depth(read_table(spark, tables_dir, "dlq_depth_samples"), _clock(spark, as_of))


def dead_letter_backlog_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth of the dead-letter backlog, minute by minute, from the ingest counters."""
    return health.dead_letter_backlog(read_table(spark, tables_dir, "ingest_metrics"))


def device_last_seen_report(spark: SparkSession, tables_dir: str, as_of: AsOf | None = None) -> DataFrame:
    """Current devices with their newest event time and minutes of silence."""
    t = _clock(spark, as_of)
    s = build_star(spark, tables_dir, t)
    return metrics.device_last_seen(s.facts, s.dim, t, dim_rows=s.dim_rows)


def firmware_upgrade_effect_report(spark: SparkSession, tables_dir: str, as_of: AsOf | None = None) -> DataFrame:
    """Error rates in the week before and after each firmware transition of the merged history."""
    t = _clock(spark, as_of)
    s = build_star(spark, tables_dir, t)
    changes = history.device_version_changes(s.dim)
    return history.firmware_upgrade_effect(changes, s.facts, s.dim, dim_rows=s.dim_rows)


def device_outages_report(spark: SparkSession, tables_dir: str, as_of: AsOf | None = None) -> DataFrame:
    """Stretches of the last week in which a device sent nothing for over thirty minutes."""
    t = _clock(spark, as_of)
    return metrics.device_outages(events_clean_report(spark, tables_dir, t), t)


def error_incidents_report(spark: SparkSession, tables_dir: str, as_of: AsOf | None = None) -> DataFrame:
    """Each storm of errors from one device as a single row, for on-call staff."""
    return metrics.error_incidents(events_clean_report(spark, tables_dir, as_of))


def device_metrics_hourly_report(spark: SparkSession, tables_dir: str, as_of: AsOf | None = None) -> DataFrame:
    """Number, range and mean of every reading per device, hour and metric."""
    return metrics.device_metrics_hourly(events_clean_report(spark, tables_dir, as_of))


# -- data quality ----------------------------------------------------------


def raw_partition_sizes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, rows and bytes per folder of the raw zone, to choose folders to compact."""
    return quality.raw_partition_sizes(read_table(spark, tables_dir, "raw_files"))


def data_quality_report(spark: SparkSession, tables_dir: str, as_of: AsOf | None = None) -> DataFrame:
    """How many rows of raw, staging and the device dimension fail each declared check."""
    t = _clock(spark, as_of)
    tables = {"raw_events": read_table(spark, tables_dir, "raw_events"), "events_clean": stored_staging(spark, tables_dir, t),
              "device_versions": read_table(spark, tables_dir, "device_versions")}
    return quality.run_checks(tables, quality.CHECKS, t)
