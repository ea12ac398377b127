"""Staging to star schema: facility and firmware dimensions, the type 2 device
dimension and the two event facts.

Facts carry the surrogate key of the device's *current* dimension row, so older
events are charged to a device's newest firmware and facility.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.clock import EVENT_DATE, AsOf, ts_lit
from fleetlake.functions.sizing import broadcast_if_small, with_dense_index
from fleetlake.schemas import DIM_DEVICES

DIM_COLUMNS = [f.name for f in DIM_DEVICES.fields]
TRACKED = ("firmware_version", "facility_id")


def dim_facilities(clean: DataFrame) -> DataFrame:
    """Distinct facilities numbered 1..n in binary order of id, with the region code.

    The region is characters 5 and 6 of the id (``fac-eu-01`` gives ``eu``).
    Keys are renumbered on every run.
    """
    facilities = clean.select("facility_id").distinct()
    keyed = with_dense_index(facilities, "facility_id", "facility_sk")
    return keyed.select(
        "facility_sk",
        "facility_id",
        F.substring("facility_id", 5, 2).alias("region"),
    )


def dim_firmware(clean: DataFrame) -> DataFrame:
    """One row per firmware version with its first event time, numbered in string order.

    String order puts ``1.10.0`` before ``1.2.0``; keys are renumbered each run.
    """
    versions = clean.groupBy(F.col("firmware_version").alias("version")).agg(
        F.min("event_ts").alias("first_observed")
    )
    keyed = with_dense_index(versions, "version", "firmware_sk")
    return keyed.select("firmware_sk", "version", "first_observed")


def latest_device_state(clean: DataFrame) -> DataFrame:
    """Each device's firmware and facility from its newest event (ties: greatest event_id).

    A plain aggregation of the maximum ``(event_ts, event_id, ...)`` struct, so
    a device sending a large share of all events is reduced map-side before the
    shuffle instead of being sorted in one task.
    """
    newest = F.max(F.struct("event_ts", "event_id", *TRACKED)).alias("_s")
    return clean.groupBy("device_id").agg(newest).select(
        "device_id",
        F.col("_s.firmware_version").alias("firmware_version"),
        F.col("_s.facility_id").alias("facility_id"),
        F.col("_s.event_ts").alias("last_event_ts"),
    )


def device_days(clean: DataFrame) -> DataFrame:
    """States that each device reported per day: first and newest event of each, and the day's errors in it.

    ``clean`` has its ``event_date``. A few rows per device and day stand for all its events
    where the dimensions are concerned.
    """
    newest = F.max(F.struct("event_ts", "event_id"))
    return clean.groupBy(EVENT_DATE, "device_id", *TRACKED).agg(
        F.min("event_ts").alias("first_ts"), newest.alias("newest"), F.count_if(F.col("event_type") == "error").alias("errors"))


def latest_of_days(days: DataFrame) -> DataFrame:
    """:func:`latest_device_state` from :func:`device_days`."""
    return latest_device_state(days.select("device_id", "newest.*", *TRACKED))


def empty_dim_devices(spark) -> DataFrame:
    """The typed, empty device dimension a first run starts from."""
    return spark.createDataFrame([], DIM_DEVICES)


def scd2_merge(dim: DataFrame, latest: DataFrame, as_of: AsOf, on_absent: str = "keep") -> DataFrame:
    """Type 2 merge of the newest device states into the stored dimension.

    History rows pass unchanged. A current row whose device reports the same
    firmware and facility (NULL equal to NULL) is unchanged; otherwise it is
    closed at ``as_of`` and a new row opens. New devices open a row. New rows get
    ``max(device_sk) + rank(device_id)``. With ``on_absent="keep"`` a current
    row whose device is missing from ``latest`` stays; ``"drop"`` removes it,
    which is right only when ``latest`` covers all history.

    The current rows and the batch meet in one full outer join; new keys are
    numbered without a single-task window when there are many of them.
    """
    if on_absent not in ("keep", "drop"):
        raise ValueError("on_absent must be 'keep' or 'drop'")
    stored = dim.select(*DIM_COLUMNS)
    history = stored.where(~F.col("is_current"))
    current = stored.where(F.col("is_current"))
    batch = latest.select(
        "device_id",
        F.col("firmware_version").alias("_new_fw"),
        F.col("facility_id").alias("_new_fac"),
    )

    # A batch row is recognised by a marker that survives NULL attributes.
    marked_batch = batch.withColumn("_in_batch", F.lit(True))
    # One row per device (stored current row and/or batch state). It is
    # checkpointed so the batch aggregation upstream runs once for both the
    # carried-forward rows and the opened rows.
    both = (
        current.join(marked_batch, "device_id", "full_outer")
        .withColumn("_in_batch", F.coalesce(F.col("_in_batch"), F.lit(False)))
        .checkpoint(eager=True)
    )
    in_dim = F.col("device_sk").isNotNull()
    in_batch = F.col("_in_batch")
    same = F.col("firmware_version").eqNullSafe(F.col("_new_fw")) & F.col("facility_id").eqNullSafe(
        F.col("_new_fac")
    )

    kept_or_closed = both.where(in_dim & (in_batch | F.lit(on_absent == "keep"))).select(
        "device_sk",
        "device_id",
        "firmware_version",
        "facility_id",
        "valid_from",
        F.when(in_batch & ~same, ts_lit(as_of)).otherwise(F.col("valid_to")).alias("valid_to"),
        F.when(in_batch & ~same, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
    )

    opened = both.where(in_batch & (~in_dim | ~same)).select(
        "device_id",
        F.col("_new_fw").alias("firmware_version"),
        F.col("_new_fac").alias("facility_id"),
    )
    # New keys continue after the largest key ever issued (a scalar, 0 if empty).
    max_sk = stored.agg(F.max("device_sk")).first()[0] or 0
    numbered = with_dense_index(opened, "device_id", "device_sk", start=max_sk + 1)
    new_rows = numbered.select(
        "device_sk",
        "device_id",
        "firmware_version",
        "facility_id",
        ts_lit(as_of).alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
        F.lit(True).alias("is_current"),
    )
    return history.unionByName(kept_or_closed).unionByName(new_rows)


def current_keys(dim: DataFrame) -> DataFrame:
    """``device_id -> device_sk`` of the current dimension rows."""
    return dim.where(F.col("is_current")).select("device_id", "device_sk")


def _date_column(clean: DataFrame) -> list[str]:
    """The date folder of staging rows, if they have one; facts keep it, so that lookbacks prune."""
    return [EVENT_DATE] if EVENT_DATE in clean.columns else []


def fct_events(clean: DataFrame, dim: DataFrame, dim_rows: int | None = None) -> DataFrame:
    """Every staging event with its device's current key; events without one are dropped.

    The current-key table is broadcast when its size is checked to be small;
    beyond that the join shuffles and adaptive execution splits a hot device.
    """
    keys = broadcast_if_small(current_keys(dim), rows=dim_rows)
    return clean.join(keys, "device_id", "inner").select(
        "event_id", "device_sk", "event_ts", "event_type", "severity", "metrics_json", *_date_column(clean)
    )


def fct_errors(clean: DataFrame, dim: DataFrame, dim_rows: int | None = None) -> DataFrame:
    """Staging events whose type is exactly ``error``, with code, message and current key.

    Filtering staging first keeps the join to the error rows only; since
    ``event_id`` is unique in staging this equals joining the event fact back.
    """
    keys = broadcast_if_small(current_keys(dim), rows=dim_rows)
    return (
        clean.where(F.col("event_type") == "error")
        .join(keys, "device_id", "inner")
        .select("event_id", "device_sk", "event_ts", "error_code", "message", *_date_column(clean))
    )
