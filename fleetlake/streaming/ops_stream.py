"""Live ingest counters and reject alarm per five-minute period.

A streaming aggregation over the counter rows keeps one state row per period
in the state store, checkpointed with the query; without a watermark no late
report is dropped, and a late report updates its period. Update mode emits only
the periods changed by a micro-batch, which are upserted into a small snapshot
table; a restart resumes from the checkpointed state without double counting.
Breaching periods are emitted (and logged) in the micro-batch that breaches.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StructField, StructType, TimestampType

from fleetlake.operators import health
from fleetlake.session import configure, new_work_dir
from fleetlake.sources.lake import Lake
from fleetlake.sources.streams import read_metrics_stream

log = logging.getLogger(__name__)

OUTCOMES = ("ops", "ingest_outcomes")
ALARM = ("ops", "reject_alarm")
OUTCOMES_SCHEMA = StructType(
    [StructField("window_start", TimestampType())]
    + [StructField(c, LongType()) for c in ("invocations", "errors", "processed", "rejected")]
)
ALARM_SCHEMA = StructType(
    [StructField("window_start", TimestampType()), StructField("rejected", LongType()),
     StructField("breaching", BooleanType())]
)


def _upsert(spark: SparkSession, lake: Lake, table: tuple[str, str], schema: StructType, updated: DataFrame) -> None:
    current = lake.read(spark, *table, schema=schema)
    kept = current.join(updated.select("window_start"), "window_start", "left_anti")
    lake.publish(kept.unionByName(updated.select(*schema.names)), *table)


def start_ops_stream(spark: SparkSession, metrics_stream: DataFrame, lake: Lake, checkpoint: str,
                     threshold: int = health.REJECT_THRESHOLD, available_now: bool = False,
                     processing_time: str = "30 seconds") -> StreamingQuery:
    """Start the live per-period counters and alarm over a stream of counter rows."""
    configure(spark)
    outcomes = health.ingest_outcomes(metrics_stream)

    def handle(updated: DataFrame, batch_id: int) -> None:
        updated = updated.checkpoint(eager=True)
        _upsert(spark, lake, OUTCOMES, OUTCOMES_SCHEMA, updated)
        alarm = health.reject_alarm(updated, threshold)
        _upsert(spark, lake, ALARM, ALARM_SCHEMA, alarm)
        for row in alarm.where(F.col("breaching")).select("window_start", "rejected").toLocalIterator():
            log.warning("reject alarm: %s rejects in period starting %s (batch %s)",
                        row["rejected"], row["window_start"], batch_id)

    writer = outcomes.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def _run_to_end(spark: SparkSession, tables_dir: str) -> Lake:
    lake = Lake(new_work_dir(spark, "ops-stream"))
    source = read_metrics_stream(spark, f"{tables_dir.rstrip('/')}/ingest_metrics.parquet")
    start_ops_stream(spark, source, lake, f"{lake.root}/_checkpoints/ops", available_now=True).awaitTermination()
    return lake


def ingest_outcomes_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the folder's counter rows; return the per-period counters after the stream."""
    lake = _run_to_end(spark, tables_dir)
    return lake.read(spark, *OUTCOMES, schema=OUTCOMES_SCHEMA).orderBy("window_start")


def reject_alarm_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the folder's counter rows; return the per-period alarm after the stream."""
    lake = _run_to_end(spark, tables_dir)
    return lake.read(spark, *ALARM, schema=ALARM_SCHEMA).orderBy("window_start")
