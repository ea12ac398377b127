"""Streaming jobs: several micro-batches, a stop and a restart from the checkpoint,
and agreement with the batch results."""

from __future__ import annotations

import glob
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetlake.operators import health, ingest, staging
from fleetlake.plans.ingest_jobs import RAW_COLUMNS
from fleetlake.schemas import ENVELOPES, INGEST_METRICS, QUARANTINE, RAW_EVENTS
from fleetlake.sources import lake as lakes
from fleetlake.sources.streams import read_parquet_stream
from fleetlake.sources.tables import read_table
from fleetlake.streaming import ingest_stream, ops_stream, staging_stream

AS_OF = "2026-03-16T00:00:00Z"


def _split_into_files(df, folder, parts, order_col):
    """Write ``df`` as ``parts`` files in ``order_col`` order, one append per file."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for k in range(1, parts + 1):
        ranked.where(F.col("_part") == k).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_ingest_stream_restart_matches_batch(spark, small_tables):
    envelopes = read_table(spark, small_tables, "envelopes")
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/in"
    first, second = envelopes.where("seq < 1200"), envelopes.where("seq >= 1200")
    _split_into_files(first, src, 2, "seq")
    lake = lakes.Lake(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    ckpt = f"{lake.root}/_ckpt"

    def run():
        stream = read_parquet_stream(spark, src, ENVELOPES, max_files_per_trigger=1)
        ingest_stream.start_ingest_stream(spark, stream, lake, ckpt, available_now=True).awaitTermination()

    run()
    after_first = lakes.read_raw_zone(spark, lake.raw).count()
    _split_into_files(second, src, 2, "seq")
    run()  # restart: only the new files are read
    raw = lakes.read_raw_zone(spark, lake.raw)
    assert raw.count() > after_first

    checked = ingest.check_envelopes(envelopes)
    accepted_ids = {r[0] for r in ingest.accepted(checked).select("event_id").distinct().collect()}
    assert {r[0] for r in raw.select("event_id").distinct().collect()} == accepted_ids

    batch_kept = ingest.dedupe_last_wins(ingest.flatten_events(ingest.accepted(checked)), [])
    expected = {r["event_id"]: r["seq"] for r in batch_kept.collect()}
    flat_all = ingest.flatten_events(ingest.accepted(checked)).select(*RAW_COLUMNS, "seq")
    by_seq = {r["seq"]: tuple(r[c] for c in RAW_COLUMNS) for r in flat_all.collect()}
    raw_rows = {tuple(r) for r in raw.select(*RAW_COLUMNS).collect()}
    assert all(by_seq[s] in raw_rows for s in expected.values())

    quarantine = lakes.read_quarantine(spark, lake.quarantine)
    assert _rows(quarantine) == _rows(ingest.quarantine_rows(checked).select(*[f.name for f in QUARANTINE.fields]))
    metrics = lakes.read_ingest_metrics(spark, lake.ingest_metrics)
    assert metrics.count() == 4
    totals = metrics.agg(F.sum("processed"), F.sum("rejected"), F.sum("duplicates")).first()
    assert totals[0] + totals[1] + totals[2] == envelopes.count()


def test_staging_stream_equals_batch_staging(spark, small_tables):
    raw = read_table(spark, small_tables, "raw_events")
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/raw"
    # Out of time order on purpose: later folders first.
    _split_into_files(raw, src, 3, F.col("dt").desc())
    lake = lakes.Lake(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    stream = read_parquet_stream(spark, src, RAW_EVENTS, max_files_per_trigger=1)
    staging_stream.start_staging_stream(spark, stream, lake, f"{lake.root}/_ckpt", AS_OF,
                                        available_now=True).awaitTermination()
    clean = staging.events_clean(raw, AS_OF)
    assert _rows(lake.read(spark, "staging", "events_clean")) == _rows(clean)
    hourly = lake.read(spark, *staging_stream.HOURLY).select("hour_bucket", "event_count", "error_count")
    expected = clean.groupBy(F.date_trunc("hour", "event_ts").alias("hour_bucket")).agg(
        F.count(F.lit(1)).alias("event_count"), F.count_if(F.col("event_type") == "error").alias("error_count"))
    assert _rows(hourly) == _rows(expected)


def test_ops_stream_equals_batch_counters(spark, mid_tables):
    metrics = read_table(spark, mid_tables, "ingest_metrics")
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/m"
    _split_into_files(metrics, src, 3, F.col("batch_id").desc())
    lake = lakes.Lake(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    ckpt = f"{lake.root}/_ckpt"
    files = sorted(glob.glob(f"{src}/*.parquet"))
    assert len(files) == 3
    stream = read_parquet_stream(spark, src, INGEST_METRICS, max_files_per_trigger=1)
    ops_stream.start_ops_stream(spark, stream, lake, ckpt, available_now=True).awaitTermination()
    outcomes = lake.read(spark, *ops_stream.OUTCOMES, schema=ops_stream.OUTCOMES_SCHEMA)
    assert _rows(outcomes) == _rows(health.ingest_outcomes(metrics))
    alarm = lake.read(spark, *ops_stream.ALARM, schema=ops_stream.ALARM_SCHEMA)
    assert _rows(alarm) == _rows(health.reject_alarm(health.ingest_outcomes(metrics)))


def test_staging_counts_recover_after_a_stop_between_writes(spark, small_tables):
    raw = read_table(spark, small_tables, "raw_events")
    lake = lakes.Lake(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    first, second = raw.where("dt < '2026-03-09'"), raw.where("dt >= '2026-03-09'")
    staging_stream.merge_batch(spark, lake, first, AS_OF)
    # Simulate a stop after the staging publish of the second batch: publish
    # its merged staging without updating the counts.
    stored = lake.read(spark, "staging", "events_clean")
    lake.publish(staging.merge_into_staging(stored, second, AS_OF), "staging", "events_clean")
    staging_stream.merge_batch(spark, lake, second, AS_OF)  # the replayed batch
    clean = staging.events_clean(raw, AS_OF)
    assert _rows(lake.read(spark, "staging", "events_clean")) == _rows(clean)
    hourly = lake.read(spark, *staging_stream.HOURLY).select("hour_bucket", "event_count", "error_count")
    expected = clean.groupBy(F.date_trunc("hour", "event_ts").alias("hour_bucket")).agg(
        F.count(F.lit(1)).alias("event_count"), F.count_if(F.col("event_type") == "error").alias("error_count"))
    assert _rows(hourly) == _rows(expected)


def test_ops_stream_restart_counts_late_reports_once(spark, mid_tables):
    metrics = read_table(spark, mid_tables, "ingest_metrics")
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/m"
    early, late = metrics.where("batch_id % 3 <> 0"), metrics.where("batch_id % 3 = 0")
    _split_into_files(early, src, 2, "batch_ts")
    lake = lakes.Lake(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    ckpt = f"{lake.root}/_ckpt"

    def run():
        stream = read_parquet_stream(spark, src, INGEST_METRICS, max_files_per_trigger=1)
        ops_stream.start_ops_stream(spark, stream, lake, ckpt, available_now=True).awaitTermination()

    run()
    _split_into_files(late, src, 1, "batch_ts")  # reports for periods already emitted
    run()  # restart from the checkpoint
    outcomes = lake.read(spark, *ops_stream.OUTCOMES, schema=ops_stream.OUTCOMES_SCHEMA)
    assert _rows(outcomes) == _rows(health.ingest_outcomes(metrics))
