"""Replaying the hourly ETL run by run to rebuild the full device history.

Run ``r`` (five past each hour) sees the raw rows whose filed hour ended by
``r``, builds staging at ``as_of = r``, takes each device's newest state and
merges it into the dimension the previous run published.

Rebuilding staging 336 times would rescan the raw zone on every run. Instead
one pass works out, for every raw copy, the first run that sees it and keeps it
(its folder is visible and its time is at most an hour ahead of the run); per
event id, the runs at which the kept copy changes; and per device, the runs at
which its newest state changes. The run loop then merges only those changes.
A device absent from a run's changes is unchanged by that run's merge, so the
published dimension after every run equals the full per-run merge.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions.clock import AsOf, to_utc, ts_lit
from fleetlake.functions.sizing import broadcast_if_small, with_dense_index
from fleetlake.operators.staging import MAX_CLOCK_SKEW, REQUIRED_COLUMNS
from fleetlake.plans.etl import DIM_DEVICES_TABLE
from fleetlake.plans.settings import REPLAY_FIRST_RUN, REPLAY_LAST_RUN
from fleetlake.schemas import DIM_DEVICES
from fleetlake.session import configure, new_work_dir
from fleetlake.sources.lake import Lake
from fleetlake.sources.tables import read_table

HOUR_US = 3_600_000_000


def _run_index(instant_us: Column, first_us: int) -> Column:
    """Index of the first run at or after an instant (runs are one hour apart), at least 0."""
    k = F.ceil((instant_us - F.lit(first_us)) / F.lit(HOUR_US))
    return F.greatest(k, F.lit(0)).cast("long")


def _copy_key() -> Column:
    """Staging's preference among copies of an event (earliest, then smallest columns, NULLs last)."""
    parts: list[Column] = [F.col("event_ts")]
    for c in ("device_id", "event_type", "severity", "device_type", "facility_id", "firmware_version",
              "error_code", "message", "metrics_json"):
        parts += [F.col(c).isNull(), F.col(c)]
    return F.struct(*parts, F.col("device_id").alias("_dev"), F.col("firmware_version").alias("_fw"),
                    F.col("facility_id").alias("_fac"))


def device_state_changes(raw: DataFrame, first_run: AsOf, last_run: AsOf,
                         max_skew: timedelta = MAX_CLOCK_SKEW) -> DataFrame:
    """Per device, the run indexes at which its newest state changes: ``(k, device_id, fw, facility)``.

    Every window here is bounded: per event id by its copies, per device by
    the number of runs.
    """
    first = to_utc(first_run)
    last_k = int((to_utc(last_run) - first) / timedelta(hours=1))
    first_us = int(first.timestamp() * 1_000_000)

    present = F.lit(True)
    for c in REQUIRED_COLUMNS:
        present = present & F.col(c).isNotNull()
    folder_end = F.try_to_timestamp(F.concat_ws(" ", "dt", "hour"), F.lit("yyyy-MM-dd HH")) + F.expr("INTERVAL 1 HOUR")
    visible_k = _run_index(F.unix_micros(folder_end), first_us)
    in_time_k = _run_index(F.unix_micros(F.col("timestamp")) - F.lit(int(max_skew / timedelta(microseconds=1))),
                           first_us)
    copies = (
        raw.where(present)
        .withColumn("k", F.greatest(visible_k, in_time_k))
        .where(F.col("k") <= last_k)
        .withColumnRenamed("timestamp", "event_ts")
    )

    # Kept copy of each event as runs advance: best copy per first run, then a
    # running minimum; rows where it changes open a new interval.
    per_point = copies.groupBy("event_id", "k").agg(F.min(_copy_key()).alias("best"))
    by_event = Window.partitionBy("event_id").orderBy("k")
    running = per_point.withColumn(
        "kept", F.min("best").over(by_event.rowsBetween(Window.unboundedPreceding, 0))
    )
    changed = running.withColumn("_prev", F.lag("kept").over(by_event)).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("kept"))
    )
    intervals = changed.select(
        "event_id",
        F.col("k").alias("from_k"),
        F.lead("k").over(by_event).alias("to_k"),
        F.col("kept._dev").alias("device_id"),
        F.struct(F.col("kept.event_ts").alias("ts"), F.col("event_id"), F.col("kept._fw").alias("fw"),
                 F.col("kept._fac").alias("fac")).alias("val"),
    ).checkpoint(eager=True)  # read four times below; about one row per event

    open_ended = intervals.where(F.col("to_k").isNull()).groupBy("device_id", F.col("from_k").alias("k")).agg(
        F.max("val").alias("a")
    )
    closed = intervals.where(F.col("to_k").isNotNull())
    closed_cover = closed.select(
        "device_id", F.explode(F.sequence("from_k", F.col("to_k") - 1)).alias("k"), "val"
    ).groupBy("device_id", "k").agg(F.max("val").alias("b"))
    points = (
        intervals.select("device_id", F.col("from_k").alias("k"))
        .unionByName(closed.select("device_id", F.col("to_k").alias("k")))
        .distinct()
    )

    by_device = Window.partitionBy("device_id").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    series = (
        points.join(open_ended, ["device_id", "k"], "left")
        .withColumn("a_run", F.max("a").over(by_device))
        .join(closed_cover, ["device_id", "k"], "left")
        .withColumn("m", F.greatest("a_run", "b"))
        .where(F.col("m").isNotNull())
        .select("device_id", "k", F.col("m.fw").alias("fw"), F.col("m.fac").alias("fac"))
    )
    ordered = Window.partitionBy("device_id").orderBy("k")
    prev = F.lag(F.struct("fw", "fac")).over(ordered)
    return (
        series.withColumn("_prev", prev)
        .where(F.col("_prev").isNull() | (F.col("_prev") != F.struct("fw", "fac")))
        .select("k", "device_id", F.col("fw").alias("firmware_version"), F.col("fac").alias("facility_id"))
    )


def merge_changes(dim: DataFrame, opened: DataFrame, run_at: AsOf, rows: int) -> DataFrame:
    """One run's type 2 merge when every batch device is new or changed.

    ``opened`` holds the run's new versions with their keys. Equal to
    :func:`fleetlake.operators.star.scd2_merge` with absent devices kept, for
    a batch holding only states that differ from the device's current row: each
    batch device's current row closes at ``run_at`` and its new row opens. The
    dimension is read once and, unless very many devices changed, not shuffled.
    """
    at = ts_lit(run_at)
    changed = broadcast_if_small(opened.select("device_id", F.lit(True).alias("_changed")), rows=rows)
    closes = F.col("is_current") & F.col("_changed").isNotNull()
    stored = dim.join(changed, "device_id", "left").select(
        "device_sk", "device_id", "firmware_version", "facility_id", "valid_from",
        F.when(closes, at).otherwise(F.col("valid_to")).alias("valid_to"),
        (F.col("is_current") & ~closes).alias("is_current"),
    )
    new_rows = opened.select(
        "device_sk", "device_id", "firmware_version", "facility_id", at.alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"), F.lit(True).alias("is_current"),
    )
    return stored.unionByName(new_rows)


def replay_hourly_etl(spark: SparkSession, lake: Lake, raw: DataFrame, first_run: AsOf = REPLAY_FIRST_RUN,
                      last_run: AsOf = REPLAY_LAST_RUN) -> DataFrame:
    """Run the device-dimension part of every hourly run in order; return the final dimension.

    Each run with state changes reads the dimension the previous run
    published, merges its changes and publishes the result as a new snapshot:
    one write per run. A run numbers its new versions after every key issued
    before it, in device id order, so all keys are assigned up front in
    ``(run, device_id)`` order.
    """
    configure(spark)
    first = to_utc(first_run)
    changes = device_state_changes(raw, first, last_run)
    order = F.concat(F.lpad(F.col("k").cast("string"), 12, "0"), F.col("device_id"))
    keyed = with_dense_index(changes.withColumn("_order", order), "_order", "device_sk").drop("_order")
    # One folder per run, so that a run reads its own changes only.
    folder = new_work_dir(spark, "replay-changes")
    keyed.withColumn("run", F.col("k")).hint("rebalance", "run").write.partitionBy("run").parquet(folder)
    sizes = spark.read.schema(keyed.schema).parquet(folder).groupBy("k").agg(F.count(F.lit(1)).alias("n")).orderBy("k")
    for k, n in ((int(r["k"]), int(r["n"])) for r in sizes.collect()):
        run_at: datetime = first + timedelta(hours=k)
        dim = lake.read(spark, *DIM_DEVICES_TABLE, schema=DIM_DEVICES)
        opened = spark.read.schema(keyed.schema).parquet(f"{folder}/run={k}").drop("k")
        # Each split of the old version is written as one file; small files share a split.
        lake.publish(merge_changes(dim, opened, run_at, n), *DIM_DEVICES_TABLE)
    return lake.read(spark, *DIM_DEVICES_TABLE, schema=DIM_DEVICES)


def hourly_etl_replay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay every hourly run over the folder's raw zone from an empty dimension."""
    lake = Lake(new_work_dir(spark, "replay"))
    return replay_hourly_etl(spark, lake, read_table(spark, tables_dir, "raw_events"))
