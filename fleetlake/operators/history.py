"""Reading the stored device history: point-in-time views and change logs."""

from __future__ import annotations

from datetime import timedelta
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.clock import AsOf, ts_lit
from fleetlake.functions.sizing import broadcast_if_small


def device_state_as_of(dim: DataFrame, t: AsOf) -> DataFrame:
    """The version of each device valid at ``t``: ``valid_from <= t < valid_to`` (open end allowed).

    A version closed exactly at ``t`` is excluded and one opened at ``t`` is included.
    """
    at = ts_lit(t)
    return dim.where(
        (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))
    ).select("device_sk", "device_id", "firmware_version", "facility_id", "valid_from")


def device_version_changes(dim: DataFrame) -> DataFrame:
    """One row per consecutive pair of a device's versions (by ``valid_from``, then key).

    A device has a handful of versions, so each window partition is small.
    """
    w = Window.partitionBy("device_id").orderBy("valid_from", "device_sk")
    return (
        dim.select(
            "device_id",
            F.col("valid_from").alias("changed_at"),
            F.lag("firmware_version").over(w).alias("old_firmware"),
            F.col("firmware_version").alias("new_firmware"),
            F.lag("facility_id").over(w).alias("old_facility"),
            F.col("facility_id").alias("new_facility"),
            F.row_number().over(w).alias("_pos"),
        )
        .where(F.col("_pos") > 1)
        .drop("_pos")
    )


def _plain(name: str) -> Column:
    """Without spaces at either end, and ASCII letters in lower case."""
    return F.translate(F.trim(name), ascii_uppercase, ascii_lowercase).alias(name)


def events_by_version(clean: DataFrame) -> DataFrame:
    """Staging events with the number of the device version they were sent under.

    A version is a run of events of a device, in order of event time and id, that name
    the same firmware and facility. Runs are found within each hour of a device first,
    so that no task sorts all events of a busy one; then the runs are joined over hours.
    """
    state = ["firmware_version", "facility_id"]
    events = clean.withColumns({c: _plain(c) for c in ["device_id", *state]}).withColumn("_hour", F.date_trunc("hour", "event_ts"))
    in_hour = Window.partitionBy("device_id", "_hour").orderBy("event_ts", "event_id")
    along = Window.partitionBy("device_id").orderBy("_hour", "_run")

    def changes(over: Window) -> Column:
        now = F.struct(*state)
        return F.when(now == F.lag(now).over(over), 0).otherwise(1)

    events = events.withColumn("_opens", changes(in_hour)).withColumn("_run", F.sum("_opens").over(in_hour)).drop("_opens")
    key = ["device_id", "_hour", "_run"]
    runs = events.select(*key, *state).distinct().withColumn("_opens", changes(along))
    numbered = runs.select(*key, F.sum("_opens").over(along).alias("version_no"))
    return events.join(numbered, key).drop("_hour", "_run")


def versions_of_events(events: DataFrame) -> DataFrame:
    """One row per device version of :func:`events_by_version`, with its validity, events and errors."""
    following = Window.partitionBy("device_id").orderBy("version_no")
    return (
        events.groupBy("device_id", "version_no", "firmware_version", "facility_id")
        .agg(F.min("event_ts").alias("valid_from"), F.count(F.lit(1)).alias("event_count"),
             F.count_if(F.col("event_type") == "error").alias("error_count"))
        .withColumn("valid_to", F.lead("valid_from").over(following))
        .select("device_id", "version_no", "firmware_version", "facility_id", "valid_from", "valid_to", "event_count", "error_count")
    )


def firmware_upgrade_effect(changes: DataFrame, facts: DataFrame, dim: DataFrame,
                            window: timedelta = timedelta(days=7), dim_rows: int | None = None) -> DataFrame:
    """Error rate in the ``window`` before and after each firmware transition, per old and new version.

    ``changes`` are rows of :func:`device_version_changes`; only firmware
    transitions count. Events are matched to the changes of their device whose
    windows cover them through day buckets: each change is expanded into the
    days its two windows touch, facts are joined on ``(device_id, day)`` and the
    exact bounds are applied afterwards, so an event meets only the few changes
    near it, never every change of its device.
    """
    days = int(window / timedelta(days=1)) + 1
    upgrades = changes.where(~F.col("old_firmware").eqNullSafe(F.col("new_firmware"))).select(
        "device_id", "changed_at", "old_firmware", "new_firmware"
    )
    offsets = F.sequence(F.lit(-days), F.lit(days))
    buckets = upgrades.select(
        "*", F.explode(F.transform(offsets, lambda d: F.date_add(F.to_date("changed_at"), d))).alias("day")
    )
    keyed = facts.select("device_sk", "event_ts", "event_type").join(
        broadcast_if_small(dim.select("device_sk", "device_id"), rows=dim_rows), "device_sk"
    ).withColumn("day", F.to_date("event_ts"))
    span = F.expr(f"INTERVAL {int(window.total_seconds())} SECONDS")
    matched = keyed.join(buckets, ["device_id", "day"]).where(
        (F.col("event_ts") >= F.col("changed_at") - span) & (F.col("event_ts") < F.col("changed_at") + span)
    )
    before = F.col("event_ts") < F.col("changed_at")
    is_error = F.col("event_type") == "error"
    per_change = matched.groupBy("device_id", "changed_at", "old_firmware", "new_firmware").agg(
        F.count_if(before).alias("events_before"),
        F.count_if(before & is_error).alias("errors_before"),
        F.count_if(~before).alias("events_after"),
        F.count_if(~before & is_error).alias("errors_after"),
    )
    keys = ["device_id", "changed_at", "old_firmware", "new_firmware"]
    counted = per_change.select(*[F.col(k).alias(f"_{k}") for k in keys], "events_before", "errors_before",
                                "events_after", "errors_after")
    same_change = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    all_changes = upgrades.join(counted, same_change[0] & same_change[1] & same_change[2] & same_change[3], "left")

    def rate(errors, events):
        return F.try_divide(F.col(errors).cast("double"), F.col(events).cast("double"))

    return (
        all_changes.groupBy("old_firmware", "new_firmware")
        .agg(
            F.count(F.lit(1)).alias("upgrades"),
            F.coalesce(F.sum("events_before"), F.lit(0)).cast("long").alias("events_before"),
            F.coalesce(F.sum("errors_before"), F.lit(0)).cast("long").alias("errors_before"),
            F.coalesce(F.sum("events_after"), F.lit(0)).cast("long").alias("events_after"),
            F.coalesce(F.sum("errors_after"), F.lit(0)).cast("long").alias("errors_after"),
        )
        .withColumn("error_rate_before", rate("errors_before", "events_before"))
        .withColumn("error_rate_after", rate("errors_after", "events_after"))
        .orderBy("old_firmware", "new_firmware")
    )
