"""Live alarm for devices that fall silent.

Per device, Spark's state store keeps its newest event time and whether an alarm is
open. The clock is the arrival time of messages, as the stream's watermark. When it
passes the device's newest event by the limit, a timer raises the alarm, without
waiting for another message from that device. The next fresh message clears it.

Changes of alarms are appended through the file sink, which records in the checkpoint
and beside the files what each micro-batch wrote, so a restart neither repeats nor
loses one. An alarm cleared later has two rows there; :func:`alarms` joins them.

Messages have to arrive in order across micro-batches, as they do from a log; within
one, any order will do. Repeated messages change nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fleetlake.operators import ingest
from fleetlake.operators.metrics import SILENCE
from fleetlake.session import configure, new_work_dir
from fleetlake.sources.streams import read_event_stream

# Event times may run ahead of the arrival by this much; others are clock faults.
AHEAD = timedelta(hours=1)
# Stands for the clearing time of an alarm that is still open.
OPEN = 0
CHANGES = "device_id string, last_event long, alarm long, cleared long"
# newest event, first arrival, whether an alarm is open, and that alarm's last event and time; microseconds
STATE = "newest long, since long, silent boolean, last_event long, alarm long"
# The watermark stays one millisecond behind the newest arrival: messages as old as the watermark would be dropped.
TICK_MS = 1


def _micros(span: timedelta) -> int:
    return int(span.total_seconds() * 1_000_000)


class _Device:
    """What is known of one device; ``changes`` collects alarms raised and cleared."""

    def __init__(self, limit: int, state: tuple | None):
        self.limit, self.changes = limit, []
        self.newest, self.since, self.silent, self.last_event, self.alarm = state or (None, None, False, None, None)

    def clock(self, now: int) -> None:
        """Raise the alarm if the newest event is older than the limit at ``now``."""
        if self.newest is not None and not self.silent and self.newest + self.limit < now:
            self.silent, self.last_event, self.alarm = True, self.newest, max(self.newest + self.limit, self.since)
            self.changes.append((self.last_event, self.alarm, OPEN))

    def message(self, arrival: int, event: int) -> None:
        """Take in the newest event that arrived at one moment."""
        self.clock(arrival)
        self.newest = event if self.newest is None else max(self.newest, event)
        self.since = arrival if self.since is None else self.since
        if self.silent and self.newest + self.limit >= arrival:
            self.silent = False
            self.changes.append((self.last_event, self.alarm, arrival))
        self.clock(arrival)

    def state(self) -> tuple:
        return self.newest, self.since, self.silent, self.last_event, self.alarm


def _tracker(limit: int):
    def track(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        device = _Device(limit, state.getOption)
        if not state.hasTimedOut:
            # Only the newest event of each moment matters.
            moments = pd.concat([b.groupby("arrival")["event"].max() for b in batches]).groupby(level=0).max()
            for arrival, event in moments.items():
                device.message(int(arrival), int(event))
        # Zero before the first micro-batch has ended.
        now = state.getCurrentWatermarkMs() + TICK_MS
        device.clock(now * 1000)
        state.update(device.state())
        if not device.silent:
            state.setTimeoutTimestamp(max((device.newest + limit) // 1000 - TICK_MS, now - TICK_MS, 1))
        if device.changes:
            yield pd.DataFrame([(key[0], *c) for c in device.changes], columns=["device_id", "last_event", "alarm", "cleared"])

    return track


def start_silence_alarm(spark: SparkSession, envelopes: DataFrame, folder: str, checkpoint: str, limit: timedelta = SILENCE,
                        available_now: bool = False, processing_time: str = "30 seconds") -> StreamingQuery:
    """Watch a streaming DataFrame of envelopes and append changes of alarms to ``folder``."""
    configure(spark)
    checked = ingest.validate_events(ingest.decode_envelopes(envelopes.withWatermark("arrival_ts", f"{TICK_MS} milliseconds")))
    # Rejected messages move the clock too. A filter that doesn't read the arrival time would be moved before the watermark.
    valid = checked.where(F.when(F.col("arrival_ts").isNotNull(), F.col("reject_reason").isNull()))
    seen = (
        ingest.flatten_events(valid, keep=("arrival_ts",))
        .where(F.col("timestamp") <= F.col("arrival_ts") + F.lit(AHEAD))
        .select("device_id", "arrival_ts", F.unix_micros("arrival_ts").alias("arrival"), F.unix_micros("timestamp").alias("event"))
    )
    changes = seen.groupBy("device_id").applyInPandasWithState(
        _tracker(_micros(limit)), CHANGES, STATE, "append", GroupStateTimeout.EventTimeTimeout)
    writer = changes.writeStream.format("parquet").option("path", folder).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def alarms(spark: SparkSession, folder: str) -> DataFrame:
    """One row per silence: last event before it, when the alarm was due, and when it was cleared, if it was."""
    return (
        spark.read.schema(CHANGES).parquet(folder)
        .groupBy("device_id", "alarm").agg(F.max("last_event").alias("last_event"), F.nullif(F.max("cleared"), F.lit(OPEN)).alias("cleared"))
        .select("device_id", F.timestamp_micros("last_event").alias("last_event_ts"), F.timestamp_micros("alarm").alias("alarm_ts"),
                F.timestamp_micros("cleared").alias("cleared_ts"))
    )


def silent_device_alarm_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the folder's messages through the alarm; return every silence up to the newest arrival."""
    root = new_work_dir(spark, "silence-alarm")
    source = read_event_stream(spark, f"{tables_dir.rstrip('/')}/envelopes.parquet")
    start_silence_alarm(spark, source, f"{root}/alarms", f"{root}/_checkpoint", available_now=True).awaitTermination()
    return alarms(spark, f"{root}/alarms")
