"""Continuous ingest of the device message stream into the raw zone.

Each micro-batch is handled as one ingest batch: check, keep the last arrival
per event, append raw rows by hour, write rejects to the quarantine and record
one counter row. Progress lives in the query checkpoint, so a restart resumes
after the last committed micro-batch; a replayed micro-batch only repeats raw
rows already written (staging removes them) and replaces its own quarantine
partitions. There is no watermark: late events are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetlake.plans.ingest_jobs import ingest_batch
from fleetlake.session import configure, new_work_dir
from fleetlake.sources.lake import Lake, read_raw_zone
from fleetlake.sources.streams import read_event_stream


def start_ingest_stream(spark: SparkSession, envelopes: DataFrame, lake: Lake, checkpoint: str,
                        available_now: bool = False, processing_time: str = "10 seconds") -> StreamingQuery:
    """Start ingesting a streaming DataFrame of envelopes into ``lake``."""
    configure(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(spark, lake, batch, batch_id)

    writer = envelopes.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.queryName(f"ingest_{abs(hash(lake.root)) % 10**8}").start()


def ingest_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the folder's message table into a fresh raw zone; return the raw rows after the stream."""
    lake = Lake(new_work_dir(spark, "ingest-stream"))
    source = read_event_stream(spark, f"{tables_dir.rstrip('/')}/envelopes.parquet")
    query = start_ingest_stream(spark, source, lake, f"{lake.root}/_checkpoints/ingest", available_now=True)
    query.awaitTermination()
    return read_raw_zone(spark, lake.raw)
