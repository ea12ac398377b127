"""Ingest jobs: one batch of wire messages into the raw zone, history backfill,
and the batch reports over the message table.

``ingest_batch`` is the unit the stream runs per micro-batch: check once, keep
the last arrival per event, append raw rows by hour, quarantine rejects and
record one counter row. A failed raw write fails the batch (after recording a
failed attempt); a failed counter write is logged and does not.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.clock import utc_date_text, utc_hour_text
from fleetlake.functions.sizing import spread_for_cpu
from fleetlake.operators import ingest
from fleetlake.schemas import INGEST_METRICS, RAW_EVENT_COLUMNS
from fleetlake.session import configure, new_work_dir
from fleetlake.sources.lake import (
    Lake,
    append_ingest_metrics,
    read_quarantine,
    read_raw_zone,
    write_quarantine,
    write_raw_events,
)
from fleetlake.sources.tables import read_table

log = logging.getLogger(__name__)

RAW_COLUMNS = list(RAW_EVENT_COLUMNS) + ["dt", "hour"]


@dataclass
class BatchCounts:
    processed: int = 0
    rejected: int = 0
    duplicates: int = 0
    groups: int = 0
    errors: int = 0


def _metrics_row(spark: SparkSession, batch_id: int, batch_ts: datetime, c: BatchCounts) -> DataFrame:
    return spark.createDataFrame(
        [(batch_id, batch_ts, c.processed, c.rejected, c.duplicates, c.groups, c.errors)], INGEST_METRICS
    )


def ingest_batch(spark: SparkSession, lake: Lake, envelopes: DataFrame, batch_id: int,
                 batch_ts: datetime | None = None) -> BatchCounts:
    """Ingest ``envelopes`` as one batch into ``lake``; return its counters.

    The checked batch and the kept rows are checkpointed once, so the raw
    write, the quarantine write and the counts all read the same rows (a
    replayed batch recomputes them identically from the same input).
    """
    configure(spark)
    batch_ts = batch_ts or datetime.now(timezone.utc)
    checked = ingest.check_envelopes(envelopes).checkpoint(eager=True)
    flat = ingest.flatten_events(ingest.accepted(checked))
    kept = ingest.dedupe_last_wins(flat, []).checkpoint(eager=True)
    stats = checked.agg(
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
        F.count_if(F.col("reject_reason").isNull()).alias("accepted"),
    ).first()
    written = kept.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("dt", "hour").alias("g")).first()
    counts = BatchCounts(
        processed=int(written["n"]),
        rejected=int(stats["rejected"] or 0),
        duplicates=int(stats["accepted"] or 0) - int(written["n"]),
        groups=int(written["g"]),
    )
    # An empty batch writes no files; its counter row still records zeros.
    try:
        if counts.processed:
            write_raw_events(kept.select(*RAW_COLUMNS), lake.raw)
        if counts.rejected:
            write_quarantine(ingest.quarantine_rows(checked), lake.quarantine)
    except Exception:
        _record(spark, lake, batch_id, batch_ts, BatchCounts(errors=1))
        raise
    _record(spark, lake, batch_id, batch_ts, counts)
    return counts


def _record(spark: SparkSession, lake: Lake, batch_id: int, batch_ts: datetime, counts: BatchCounts) -> None:
    try:
        append_ingest_metrics(_metrics_row(spark, batch_id, batch_ts, counts), lake.ingest_metrics)
    except Exception:
        log.exception("could not record counters of ingest batch %s", batch_id)


# -- history backfill --------------------------------------------------------


def parse_backfill_lines(lines: DataFrame) -> DataFrame:
    """JSON lines as raw rows, with no schema check and no deduplication.

    A line counts only if it is exactly one JSON object; missing keys give
    NULL, unknown keys are ignored and string fields are taken as sent. Time
    is the ISO text in UTC truncated to the millisecond; ``metrics`` is kept
    as JSON text.
    """
    fields = ingest.single_json_object(F.col("line"))
    df = spread_for_cpu(lines).select(F.explode(F.array(fields)).alias("_f")).where(F.col("_f").isNotNull())

    def value(name: str):
        return F.try_element_at(F.col("_f"), F.lit(name))

    def text(name: str):
        v = value(name)
        return F.when(~F.is_variant_null(v), F.try_variant_get(v, "$", "string"))

    ts = ingest._event_time(value("timestamp"))
    metrics = value("metrics")
    return df.select(
        text("event_id").alias("event_id"),
        text("device_id").alias("device_id"),
        ts.alias("timestamp"),
        *[text(c).alias(c) for c in ("event_type", "severity", "device_type", "facility_id",
                                     "firmware_version", "error_code", "message")],
        F.when(~F.is_variant_null(metrics), F.to_json(metrics)).alias("metrics_json"),
        utc_date_text(ts).alias("dt"),
        utc_hour_text(ts).alias("hour"),
    )


def backfill_load(lines: DataFrame, raw_path: str) -> dict:
    """Append parsed history lines to the raw zone; return loaded and dropped line counts."""
    parsed = parse_backfill_lines(lines)
    obs = Observation("backfill")
    write_raw_events(parsed, raw_path, observation=obs)
    loaded = int(obs.get.get("rows", 0))
    total = lines.count()
    return {"loaded": loaded, "dropped": total - loaded}


# -- jobs over a tables folder ------------------------------------------------


def _checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.check_envelopes(read_table(spark, tables_dir, "envelopes"))


def decode_envelopes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded payload text of every envelope, or why it could not be decoded."""
    decoded = ingest.decode_envelopes(read_table(spark, tables_dir, "envelopes"))
    return decoded.select("seq", "payload", "reject_reason")


def validate_envelopes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every envelope's event id and first failing event-schema rule."""
    return _checked(spark, tables_dir).select("seq", "event_id", "reject_reason")


def flatten_events_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accepted envelope as a raw row (with its seq)."""
    return ingest.flatten_events(ingest.accepted(_checked(spark, tables_dir)))


def dedupe_last_wins_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival minute and event id, the seq of the last accepted envelope."""
    checked = _checked(spark, tables_dir)
    acc = ingest.accepted(checked).select("event_id", "seq", ingest.batch_minute().alias("batch_start"))
    return acc.groupBy("batch_start", "event_id").agg(F.max("seq").alias("seq"))


def ingest_stats_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival minute: envelopes, processed, rejected, duplicates and hour folders."""
    checked = _checked(spark, tables_dir).withColumn("batch_start", ingest.batch_minute())
    flat = ingest.flatten_events(ingest.accepted(checked), keep=("batch_start",))
    kept = ingest.dedupe_last_wins(flat, ["batch_start"])
    return ingest.ingest_stats(checked, kept, ["batch_start"]).orderBy("batch_start")


def quarantine_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every rejected envelope to the quarantine by batch and return the quarantine."""
    lake = Lake(new_work_dir(spark, "quarantine"))
    write_quarantine(ingest.quarantine_rows(_checked(spark, tables_dir)), lake.quarantine)
    return read_quarantine(spark, lake.quarantine)


def quarantine_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected envelopes by hour of arrival and reason."""
    return ingest.quarantine_summary(_checked(spark, tables_dir))


def ingest_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the whole message table as one batch; return the raw rows written."""
    lake = Lake(new_work_dir(spark, "ingest"))
    ingest_batch(spark, lake, read_table(spark, tables_dir, "envelopes"), batch_id=0)
    return read_raw_zone(spark, lake.raw)


def encode_envelopes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row as a keyed base64 wire message."""
    return ingest.encode_envelopes(read_table(spark, tables_dir, "raw_events"))


def backfill_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the history lines into a fresh raw zone and return what was written."""
    lake = Lake(new_work_dir(spark, "backfill"))
    result = backfill_load(read_table(spark, tables_dir, "backfill_lines"), lake.raw)
    log.info("backfill loaded %(loaded)s lines, dropped %(dropped)s", result)
    return read_raw_zone(spark, lake.raw)


def ingest_arrival_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival hour: accepted messages and percentiles of their delivery lag."""
    return ingest.arrival_lag(_checked(spark, tables_dir))
