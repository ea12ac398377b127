"""Fleet metrics and anomaly detection over the star schema.

Every lookback keeps ``event_ts >= as_of - lookback`` with no upper bound.
Joins to the device dimension are inner joins on ``device_sk`` over all its
versions; the dimension is small and is broadcast once its size is checked.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.clock import AsOf, hour_bucket, in_window, ts_lit
from fleetlake.functions.sizing import broadcast_if_small
from fleetlake.operators.ingest import numeric_value, single_json_object

DAY = timedelta(days=1)
WEEK = timedelta(days=7)
SILENCE = timedelta(minutes=30)
INCIDENT_GAP = timedelta(minutes=5)
# Relative standard error of the approximate device counts (5% is five standard errors).
APPROX_RSD = 0.01


def _is_error():
    return F.col("event_type") == "error"


def _rate(errors: str, total: str):
    return F.coalesce(F.try_divide(F.col(errors).cast("double"), F.col(total).cast("double")), F.lit(0.0))


def _with_dim(facts: DataFrame, dim: DataFrame, cols: list[str], dim_rows: int | None) -> DataFrame:
    keys = broadcast_if_small(dim.select("device_sk", *cols), rows=dim_rows)
    return facts.join(keys, "device_sk", "inner")


def error_rate_by_device(facts: DataFrame, dim: DataFrame, as_of: AsOf, lookback: timedelta = DAY,
                         dim_rows: int | None = None) -> DataFrame:
    """Share of each device's events in the window that are errors, highest first."""
    window = in_window(facts, as_of, lookback).select("device_sk", "event_type")
    return (
        _with_dim(window, dim, ["device_id"], dim_rows)
        .groupBy("device_id")
        .agg(F.count(F.lit(1)).alias("total_events"), F.count_if(_is_error()).alias("error_count"))
        .withColumn("error_rate", _rate("error_count", "total_events"))
        .orderBy(F.col("error_rate").desc(), F.col("device_id").asc())
    )


def top_error_codes(errors: DataFrame, as_of: AsOf, lookback: timedelta = WEEK, k: int = 10) -> DataFrame:
    """The ``k`` most frequent codes; NULL is its own group; ties by code, NULL last."""
    return (
        in_window(errors, as_of, lookback)
        .groupBy("error_code")
        .agg(F.count(F.lit(1)).alias("error_count"))
        .orderBy(F.col("error_count").desc(), F.col("error_code").asc_nulls_last())
        .limit(k)
    )


def mtbe_per_device(errors: DataFrame, dim: DataFrame, as_of: AsOf, lookback: timedelta = WEEK,
                    dim_rows: int | None = None) -> DataFrame:
    """Mean whole seconds between consecutive errors per device, shortest first.

    Gaps are taken per ``device_sk`` in time order as differences of whole Unix
    seconds. Their sum telescopes to ``last - first``, so each key needs only
    its count, first and last time: an aggregation that reduces map-side, with
    no per-device sort even for a device sending most of the errors. Keys are
    then combined per ``device_id``; devices without a gap are absent.
    """
    secs = F.unix_seconds(F.col("event_ts"))
    per_key = (
        in_window(errors, as_of, lookback)
        .groupBy("device_sk")
        .agg(
            (F.count(F.lit(1)) - 1).alias("gaps"),
            (F.max(secs) - F.min(secs)).alias("gap_sum"),
        )
    )
    return (
        _with_dim(per_key, dim, ["device_id"], dim_rows)
        .groupBy("device_id")
        .agg(F.sum("gaps").alias("error_gaps"), F.sum("gap_sum").alias("_gap_sum"))
        .where(F.col("error_gaps") > 0)
        .select(
            "device_id",
            F.col("error_gaps").cast("long").alias("error_gaps"),
            (F.col("_gap_sum").cast("double") / F.col("error_gaps").cast("double")).alias("mtbe_seconds"),
        )
        .orderBy(F.col("mtbe_seconds").asc(), F.col("device_id").asc())
    )


def silent_devices(facts: DataFrame, dim: DataFrame, as_of: AsOf, silence: timedelta = SILENCE) -> DataFrame:
    """Current devices with no event in the window, in id order.

    An event stamped up to an hour ahead counts as recent. Devices with a
    current row that never reported are listed.
    """
    recent = in_window(facts, as_of, silence).select("device_sk").distinct()
    return (
        dim.where(F.col("is_current"))
        .join(recent, "device_sk", "left_anti")
        .select("device_id", "facility_id", "firmware_version")
        .orderBy("device_id")
    )


def firmware_cohort_errors(facts: DataFrame, dim: DataFrame, as_of: AsOf, lookback: timedelta = WEEK,
                           dim_rows: int | None = None) -> DataFrame:
    """Error share per firmware version of the dimension row the facts point at."""
    window = in_window(facts, as_of, lookback).select("device_sk", "event_type")
    return (
        _with_dim(window, dim, ["firmware_version"], dim_rows)
        .groupBy("firmware_version")
        .agg(F.count(F.lit(1)).alias("total_events"), F.count_if(_is_error()).alias("error_count"))
        .withColumn("error_rate", _rate("error_count", "total_events"))
        .orderBy(F.col("error_rate").desc(), F.col("firmware_version").asc_nulls_last())
    )


def anomaly_error_burst(errors: DataFrame, dim: DataFrame, as_of: AsOf, lookback: timedelta = WEEK,
                        sigma: float = 3.0, dim_rows: int | None = None) -> DataFrame:
    """Device-hours whose error count is above the device's hourly mean plus ``sigma`` sample deviations.

    The baseline covers only the device's hours with at least one error and
    includes the hour tested, so a device with ten or fewer error hours can
    never be flagged at three sigma. Per device the window holds at most one row
    per hour of the lookback, so the statistics window is bounded.
    """
    hourly = (
        in_window(errors, as_of, lookback)
        .groupBy("device_sk", hour_bucket("event_ts").alias("hour_bucket"))
        .agg(F.count(F.lit(1)).alias("error_count"))
    )
    per_key = Window.partitionBy("device_sk")
    scored = hourly.withColumn("mean_errors", F.avg("error_count").over(per_key)).withColumn(
        "std_errors", F.stddev_samp("error_count").over(per_key)
    )
    flagged = scored.where(
        F.col("std_errors").isNotNull()
        & (F.col("std_errors") > 0)
        & (F.col("error_count") > F.col("mean_errors") + F.lit(sigma) * F.col("std_errors"))
    )
    return (
        _with_dim(flagged, dim, ["device_id"], dim_rows)
        .select("device_id", "hour_bucket", "error_count", "mean_errors", "std_errors")
        .orderBy(F.col("hour_bucket").desc(), F.col("error_count").desc(), F.col("device_id").asc())
    )


def overview_totals(facts: DataFrame, as_of: AsOf, lookback: timedelta = DAY) -> DataFrame:
    """Always one row: events, exact distinct active devices and error share (0.0 when empty)."""
    return (
        in_window(facts, as_of, lookback)
        .agg(
            F.count(F.lit(1)).alias("total_events"),
            F.count_distinct("device_sk").alias("active_devices"),
            F.count_if(_is_error()).alias("_errors"),
        )
        .select("total_events", "active_devices", _rate("_errors", "total_events").alias("error_rate"))
    )


def overview_totals_approx(facts: DataFrame, as_of: AsOf, lookback: timedelta = DAY,
                           rsd: float = APPROX_RSD) -> DataFrame:
    """As :func:`overview_totals`, with a HyperLogLog estimate of active devices.

    The estimate needs a fixed-size sketch per partial aggregate instead of a
    shuffle of every distinct key; an empty window gives exactly 0.
    """
    return (
        in_window(facts, as_of, lookback)
        .agg(
            F.count(F.lit(1)).alias("total_events"),
            F.approx_count_distinct("device_sk", rsd).alias("active_devices"),
            F.count_if(_is_error()).alias("_errors"),
        )
        .select("total_events", "active_devices", _rate("_errors", "total_events").alias("error_rate"))
    )


def hourly_active_devices_approx(facts: DataFrame, as_of: AsOf, lookback: timedelta = WEEK) -> DataFrame:
    """Estimated distinct reporting devices per hour with facts, oldest first.

    A theta sketch keeps up to 4,096 keys as they are, so smaller counts are exact;
    beyond that it estimates within a few percent, at a fixed size per hour.
    """
    return (
        in_window(facts, as_of, lookback)
        .groupBy(hour_bucket("event_ts").alias("hour_bucket"))
        .agg(F.theta_sketch_estimate(F.theta_sketch_agg("device_sk")).cast("long").alias("active_devices"))
        .orderBy("hour_bucket")
    )


def events_per_hour(facts: DataFrame, as_of: AsOf, lookback: timedelta = WEEK) -> DataFrame:
    """Hourly event and error counts over the window, oldest hour first; empty hours absent."""
    return (
        in_window(facts, as_of, lookback)
        .groupBy(hour_bucket("event_ts").alias("hour_bucket"))
        .agg(F.count(F.lit(1)).alias("event_count"), F.count_if(_is_error()).alias("error_count"))
        .orderBy("hour_bucket")
    )


def hourly_series_long(hourly: DataFrame) -> DataFrame:
    """Two rows per hour, ``event_count`` and ``error_count``, for charting."""
    return hourly.unpivot(
        ["hour_bucket"], ["event_count", "error_count"], "series", "count"
    ).orderBy("hour_bucket", "series")


def recent_errors(errors: DataFrame, dim: DataFrame, as_of: AsOf, lookback: timedelta = WEEK, limit: int = 50,
                  dim_rows: int | None = None) -> DataFrame:
    """The ``limit`` newest errors of the window (ties by event_id), newest first.

    Sort-and-limit plans as a per-partition top-k merged once, never a full sort.
    """
    window = in_window(errors, as_of, lookback)
    return (
        _with_dim(window, dim, ["device_id"], dim_rows)
        .select("event_id", "event_ts", "device_id", "error_code", "message")
        .orderBy(F.col("event_ts").desc(), F.col("event_id").asc())
        .limit(limit)
    )


def device_health(rates: DataFrame, mtbe: DataFrame) -> DataFrame:
    """Last-day error rate beside mean time between errors, one row per device in either."""
    return rates.select("device_id", "total_events", "error_count", "error_rate").join(
        mtbe.select("device_id", "error_gaps", "mtbe_seconds"), "device_id", "full_outer"
    )


def device_last_seen(facts: DataFrame, dim: DataFrame, as_of: AsOf, dim_rows: int | None = None) -> DataFrame:
    """Each current device with the time of its newest event and the minutes since ``as_of``.

    Facts carry the current key, so one aggregation per key finds a device's
    newest event over all history. Devices that never reported have NULLs;
    an event stamped ahead of the run gives negative minutes. Longest silent first.
    """
    newest = facts.groupBy("device_sk").agg(F.max("event_ts").alias("last_event_ts"))
    current = broadcast_if_small(
        dim.where(F.col("is_current")).select("device_sk", "device_id", "facility_id", "firmware_version"),
        rows=dim_rows,
    )
    minutes = (F.unix_micros(ts_lit(as_of)) - F.unix_micros("last_event_ts")) / F.lit(60_000_000.0)
    return (
        newest.join(current, "device_sk", "right")
        .select("device_id", "facility_id", "firmware_version", "last_event_ts", minutes.alias("minutes_since"))
        .orderBy(F.col("minutes_since").desc_nulls_first(), F.col("device_id").asc())
    )


def device_outages(clean: DataFrame, as_of: AsOf, lookback: timedelta = WEEK, silence: timedelta = SILENCE) -> DataFrame:
    """Stretches longer than ``silence`` between two events of a device, or since its newest one.

    An outage cannot fit between two events of the same ``silence``-long slot of
    time, so each slot is first reduced to its first and last event. What is then put
    in order per device is a few hundred rows, however many events it sent. Outages
    that last have no ``resumed_at``.
    """
    micros = int(silence.total_seconds() * 1_000_000)
    slots = (
        in_window(clean, as_of, lookback)
        .groupBy("device_id", F.floor(F.unix_micros("event_ts") / F.lit(micros)).alias("_slot"))
        .agg(F.min("event_ts").alias("_first"), F.max("event_ts").alias("silent_from"))
    )
    following = F.lead("_first").over(Window.partitionBy("device_id").orderBy("_slot"))
    until = F.coalesce(F.col("resumed_at"), ts_lit(as_of))
    return (
        slots.withColumn("resumed_at", following)
        .where(F.unix_micros(until) - F.unix_micros("silent_from") > micros)
        .select("device_id", "silent_from", "resumed_at")
    )


def error_incidents(clean: DataFrame, gap: timedelta = INCIDENT_GAP) -> DataFrame:
    """Storms of errors per device: errors at most ``gap`` apart belong to one incident.

    Errors in the same ``gap``-long slot of time always do, so each slot is first
    reduced to one row per error code. Only these rows are put in order per device,
    and their number is bounded by the time covered, not by the errors in a storm.
    """
    micros = int(gap.total_seconds() * 1_000_000)
    slots = (
        clean.where(_is_error())
        .groupBy("device_id", F.floor(F.unix_micros("event_ts") / F.lit(micros)).alias("_slot"), "error_code")
        .agg(F.min("event_ts").alias("_first"), F.max("event_ts").alias("_last"), F.count(F.lit(1)).alias("_errors"))
    )
    by_slot = Window.partitionBy("device_id").orderBy("_slot")
    so_far = by_slot.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.max("_last").over(by_slot.rangeBetween(Window.unboundedPreceding, -1))
    starts = F.min("_first").over(by_slot.rangeBetween(Window.currentRow, Window.currentRow))
    opens = F.col("_before").isNull() | (F.unix_micros("_starts") - F.unix_micros("_before") > micros)
    return (
        slots.withColumns({"_before": before, "_starts": starts})
        .withColumn("started_at", F.max(F.when(opens, F.col("_starts"))).over(so_far))
        .groupBy("device_id", "started_at")
        .agg(F.max("_last").alias("ended_at"), F.sum("_errors").alias("error_count"), F.countDistinct("error_code").alias("code_count"))
    )


def device_metrics_hourly(clean: DataFrame) -> DataFrame:
    """Readings per device, hour and metric: how many, least, greatest and mean.

    Each key of ``metrics_json`` with a finite JSON number is a reading. Anything else
    is passed over, and so is text that is not exactly one JSON object.
    """
    # The optimiser repeats the parse in filters of its own before a plain explode, and repeats
    # the value in a filter on it. So texts without readings are dropped after counting.
    sent = clean.select("device_id", hour_bucket("event_ts").alias("hour_bucket"),
                        F.explode_outer(single_json_object(F.col("metrics_json"))).alias("metric", "_sent"))
    return (
        sent.withColumn("_value", numeric_value(F.col("_sent")))
        .groupBy("device_id", "hour_bucket", "metric")
        .agg(F.count("_value").alias("readings"), F.min("_value").alias("min_value"), F.max("_value").alias("max_value"),
             F.avg("_value").alias("mean_value"))
        .where("readings > 0")
    )
