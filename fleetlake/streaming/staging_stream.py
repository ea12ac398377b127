"""Keeping staging (and its hourly counts) current from the raw zone read as a stream.

Each micro-batch is merged into the published staging table by ``upsert_staging``, which
writes only the days that change. A late copy that is earlier than the stored one
replaces it; nothing is dropped as late, so no watermark is set.

The hourly event and error counts are maintained from the same merge: the
hours of the replaced rows lose a count and the hours of the winners gain one,
so an event moved to another hour by a later copy moves its count.

Each publish is a new snapshot, and merging a batch twice changes nothing, so
a replayed micro-batch after a restart is harmless; counts that fell behind a
staging publish (a stop between the two writes) are rebuilt from staging.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from fleetlake.functions.clock import AsOf, hour_bucket
from fleetlake.plans.etl import STAGING, upsert_staging
from fleetlake.plans.settings import report_clock
from fleetlake.schemas import EVENTS_CLEAN
from fleetlake.session import configure, new_work_dir
from fleetlake.sources.lake import Lake, current_snapshot_path
from fleetlake.sources.streams import read_raw_stream

HOURLY = ("staging", "hourly_event_counts")
# Column of the counts snapshot naming the staging version the counts describe.
SOURCE_COL = "_staging_version"
HOURLY_SCHEMA = StructType(
    [
        StructField("hour_bucket", TimestampType()),
        StructField("event_count", LongType()),
        StructField("error_count", LongType()),
    ]
)


def _hour_counts(rows: DataFrame, sign: int) -> DataFrame:
    return rows.groupBy(hour_bucket("event_ts").alias("hour_bucket")).agg(
        (F.count(F.lit(1)) * sign).alias("event_count"),
        (F.count_if(F.col("event_type") == "error") * sign).alias("error_count"),
    )


def _counts_of(clean: DataFrame) -> DataFrame:
    return _hour_counts(clean, 1).select(
        "hour_bucket", F.col("event_count").cast("long"), F.col("error_count").cast("long")
    )


def _publish_counts(lake: Lake, counts: DataFrame, staging_path: str) -> None:
    # Each counts snapshot names the staging version it describes, so a restart
    # can tell whether the counts kept up with the last staging publish.
    lake.publish(counts.withColumn(SOURCE_COL, F.lit(staging_path)), *HOURLY)


def _counts_source(spark: SparkSession, lake: Lake) -> str | None:
    if current_snapshot_path(spark, lake.table(*HOURLY)) is None:
        return None
    row = lake.read(spark, *HOURLY).select(SOURCE_COL).limit(1).first()
    return row[0] if row else None


def merge_batch(spark: SparkSession, lake: Lake, raw_batch: DataFrame, as_of: AsOf) -> dict:
    """Merge one batch of raw rows into staging and the hourly counts; return row counts.

    If a previous attempt stopped between the staging publish and the counts
    publish, the counts are rebuilt from staging before this batch is merged.
    """
    staging_path = current_snapshot_path(spark, lake.table(*STAGING))
    if staging_path is not None and _counts_source(spark, lake) != staging_path:
        _publish_counts(lake, _counts_of(lake.read(spark, *STAGING, schema=EVENTS_CLEAN)), staging_path)

    change = upsert_staging(spark, lake, raw_batch, as_of)
    if change is None:
        # A replayed batch or pure redeliveries: staging and the counts are already right.
        return {"changed": 0}
    counts = lake.read(spark, *HOURLY, schema=HOURLY_SCHEMA).select(*HOURLY_SCHEMA.names)
    delta = _hour_counts(change.added, 1).unionByName(_hour_counts(change.replaced, -1))
    merged = (
        counts.unionByName(delta)
        .groupBy("hour_bucket")
        .agg(F.sum("event_count").cast("long").alias("event_count"),
             F.sum("error_count").cast("long").alias("error_count"))
        .where(F.col("event_count") > 0)
    )
    _publish_counts(lake, merged, current_snapshot_path(spark, lake.table(*STAGING)))
    return {"changed": change.added.count(), "days": len(change.days)}


def start_staging_stream(spark: SparkSession, raw_stream: DataFrame, lake: Lake, checkpoint: str,
                         as_of: AsOf | None = None, available_now: bool = False, processing_time: str = "1 minute") -> StreamingQuery:
    """Start merging a streaming DataFrame of raw rows into ``lake``'s staging table.

    Each micro-batch is judged by the time at which it runs, or always by ``as_of``
    when a replay of the past needs a fixed clock.
    """
    configure(spark)

    def handle(batch: DataFrame, _batch_id: int) -> None:
        merge_batch(spark, lake, batch, as_of if as_of is not None else datetime.now(timezone.utc))

    writer = raw_stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def _run_to_end(spark: SparkSession, tables_dir: str, as_of: AsOf | None) -> Lake:
    lake = Lake(new_work_dir(spark, "staging-stream"))
    source = read_raw_stream(spark, f"{tables_dir.rstrip('/')}/raw_events.parquet")
    t = report_clock(spark, as_of).as_of
    start_staging_stream(spark, source, lake, f"{lake.root}/_checkpoints/staging", t, available_now=True)\
        .awaitTermination()
    return lake


def stream_clean_events_job(spark: SparkSession, tables_dir: str, as_of: AsOf | None = None) -> DataFrame:
    """Stream the folder's raw table into staging; return staging after the stream."""
    lake = _run_to_end(spark, tables_dir, as_of)
    return lake.read(spark, *STAGING, schema=EVENTS_CLEAN)


def hourly_event_counts_stream_job(spark: SparkSession, tables_dir: str, as_of: AsOf | None = None) -> DataFrame:
    """Stream the folder's raw table through staging; return the hourly counts after the stream."""
    lake = _run_to_end(spark, tables_dir, as_of)
    return lake.read(spark, *HOURLY).select(*HOURLY_SCHEMA.names).orderBy("hour_bucket")
