"""Failure handling of the ingest batch, quarantine reruns, count reconciliation, and
the replay's final state on real data."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from fleetlake.operators import health, ingest, staging, star
from fleetlake.plans import ingest_jobs, replay
from fleetlake.schemas import DIM_DEVICES
from fleetlake.sources import lake as lakes
from fleetlake.sources.tables import read_table


def _lake():
    return lakes.Lake(tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def test_failed_raw_write_fails_batch_and_records_attempt(spark, small_tables):
    lake = _lake()
    os.makedirs(os.path.dirname(lake.raw), exist_ok=True)
    with open(lake.raw, "w") as blocker:  # a file where the raw folder should be
        blocker.write("x")
    with pytest.raises(Exception):
        ingest_jobs.ingest_batch(spark, lake, read_table(spark, small_tables, "envelopes"), batch_id=7)
    rows = lakes.read_ingest_metrics(spark, lake.ingest_metrics).collect()
    assert [(r["batch_id"], r["errors"], r["processed"], r["rejected"]) for r in rows] == [(7, 1, 0, 0)]


def test_failed_counter_write_does_not_fail_batch(spark, small_tables):
    lake = _lake()
    os.makedirs(os.path.dirname(lake.ingest_metrics), exist_ok=True)
    with open(lake.ingest_metrics, "w") as blocker:  # a file where the counters folder should be
        blocker.write("x")
    counts = ingest_jobs.ingest_batch(spark, lake, read_table(spark, small_tables, "envelopes"), batch_id=1)
    assert counts.processed == lakes.read_raw_zone(spark, lake.raw).count() > 0


def test_batch_counts_match_envelopes(spark, small_tables):
    lake = _lake()
    envelopes = read_table(spark, small_tables, "envelopes")
    counts = ingest_jobs.ingest_batch(spark, lake, envelopes, batch_id=3)
    assert counts.processed + counts.rejected + counts.duplicates == envelopes.count()
    raw = lakes.read_raw_zone(spark, lake.raw)
    assert raw.select("event_id").distinct().count() == raw.count() == counts.processed
    assert counts.groups == raw.select("dt", "hour").distinct().count()


def test_quarantine_rerun_replaces_its_batches(spark, small_tables):
    lake = _lake()
    rejects = ingest.quarantine_rows(ingest.check_envelopes(read_table(spark, small_tables, "envelopes")))
    lakes.write_quarantine(rejects, lake.quarantine)
    lakes.write_quarantine(rejects, lake.quarantine)
    assert lakes.read_quarantine(spark, lake.quarantine).count() == rejects.count() > 0


@pytest.mark.parametrize("staging_rows,curated_rows,threshold,ok", [
    (640, 640, 0.0, True), (640, 608, 0.05, True), (640, 607, 0.05, False), (640, 673, 0.05, False), (0, 3, 0.05, True),
])
def test_reconcile_counts(spark, staging_rows, curated_rows, threshold, ok):
    row = health.reconcile_counts(spark.range(staging_rows), spark.range(curated_rows), threshold).first()
    assert (row["staging"], row["curated"], row["ok"]) == (staging_rows, curated_rows, ok)
    if ok:
        health.assert_reconciled(health.reconcile_counts(spark.range(staging_rows), spark.range(curated_rows),
                                                         threshold))
    else:
        with pytest.raises(health.ReconciliationError):
            health.assert_reconciled(health.reconcile_counts(spark.range(staging_rows),
                                                             spark.range(curated_rows), threshold))


def test_replay_final_state_is_latest_state_of_what_the_last_run_saw(spark, small_tables):
    raw = read_table(spark, small_tables, "raw_events")
    last = datetime(2026, 3, 16, 0, 5, tzinfo=timezone.utc)
    dim = replay.replay_hourly_etl(spark, _lake(), raw, datetime(2026, 3, 2, 1, 5, tzinfo=timezone.utc), last)
    folder_end = F.to_timestamp(F.concat_ws(" ", "dt", "hour"), "yyyy-MM-dd HH") + F.expr("INTERVAL 1 HOUR")
    seen = raw.where(folder_end <= F.lit(last.isoformat()).cast("timestamp"))
    latest = star.latest_device_state(staging.events_clean(seen, last))
    current = dim.where("is_current").select("device_id", "firmware_version", "facility_id")
    assert sorted(current.collect()) == sorted(latest.select("device_id", "firmware_version", "facility_id").collect())
    keys = sorted(r[0] for r in dim.select("device_sk").collect())
    assert keys == list(range(1, len(keys) + 1))
    assert dim.where("is_current").groupBy("device_id").count().where("count > 1").count() == 0
    assert set(dim.columns) == {f.name for f in DIM_DEVICES.fields}


def _wire(spark, events):
    import base64
    import json

    from fleetlake.schemas import ENVELOPES

    rows = [(base64.b64encode(json.dumps(e).encode()).decode(), e.get("device_id", "unknown"), i,
             datetime(2026, 3, 9, 1, 2, i, tzinfo=timezone.utc)) for i, e in enumerate(events)]
    return spark.createDataFrame(rows, ENVELOPES)


def _reading(number, time, **changes):
    # An invented gateway reading.
    return {"event_id": f"ev-{number:012x}", "device_id": f"dev-{number % 3:07d}", "timestamp": time, "event_type": "metric",
            "severity": "debug", "device_type": "gateway", "facility_id": "fac-sa-07", "firmware_version": "1.10.0"} | changes


def test_batch_counts_over_midnight_with_resends_and_rejects(spark):
    lake = _lake()
    sent = [_reading(n, f"2026-03-0{8 + n // 4}T{(21 + n) % 24:02d}:59:59.999Z") for n in range(4)]
    sent += [_reading(2, "2026-03-08T22:00:00Z"), _reading(9, "yesterday"), _reading(10, "2026-03-08T22:10:00Z", colour="red")]
    counts = ingest_jobs.ingest_batch(spark, lake, _wire(spark, sent), batch_id=1)
    assert (counts.processed, counts.rejected, counts.duplicates) == (4, 2, 1)
    stored = {r["event_id"]: r["hour"] for r in lakes.read_raw_zone(spark, lake.raw).collect()}
    assert stored == {f"ev-{n:012x}": h for n, h in enumerate(("21", "22", "22", "00"))}
    assert counts.groups == 3


def test_empty_batch_writes_nothing_and_counts_zeros(spark):
    from fleetlake.schemas import ENVELOPES

    lake = _lake()
    counts = ingest_jobs.ingest_batch(spark, lake, spark.createDataFrame([], ENVELOPES), batch_id=5)
    assert (counts.processed, counts.rejected, counts.duplicates, counts.groups, counts.errors) == (0, 0, 0, 0, 0)
    assert not os.path.exists(lake.raw) and not os.path.exists(lake.quarantine)
    rows = lakes.read_ingest_metrics(spark, lake.ingest_metrics).collect()
    assert [(r["batch_id"], r["processed"]) for r in rows] == [(5, 0)]


def test_quarantine_keeps_other_batches_and_counts_a_replay_once(spark, small_tables):
    lake = _lake()
    rejects = ingest.quarantine_rows(ingest.check_envelopes(read_table(spark, small_tables, "envelopes")))
    first, second = rejects.where("seq % 2 = 0"), rejects.where("seq % 2 = 1")
    lakes.write_quarantine(first, lake.quarantine)
    lakes.write_quarantine(second, lake.quarantine)
    lakes.write_quarantine(second, lake.quarantine)  # the replay of batch 1
    got = sorted(r["seq"] for r in lakes.read_quarantine(spark, lake.quarantine).collect())
    assert got == sorted(r["seq"] for r in rejects.collect())


def test_stream_keeps_rows_ahead_of_the_clock_until_they_are_due(spark, small_tables):
    from fleetlake.streaming.staging_stream import merge_batch

    lake, raw = _lake(), read_table(spark, small_tables, "raw_events")
    clocks = ["2026-03-05T00:00:00Z", "2026-03-09T12:00:00Z", "2026-03-16T00:00:00Z"]
    for n, clock in enumerate(clocks):  # most rows of the first batches lie ahead of their clock
        merge_batch(spark, lake, raw.where(F.pmod(F.xxhash64("event_id"), F.lit(3)) == n), clock)
    key = lambda df: sorted((r["event_id"], r["event_ts"]) for r in df.collect())
    # Rows without an id belong to no batch here and to no staging table either.
    assert key(lake.read(spark, "staging", "events_clean")) == key(staging.events_clean(raw, clocks[-1]))


def test_snapshots_go_on_after_a_million_versions(spark):
    root = _lake().table("curated", "numbers")
    spark.range(1).write.parquet(lakes.version_path(root, 999_999))
    for rows in (2, 3):
        lakes.publish_snapshot(spark.range(rows), root)
    assert lakes.current_snapshot_path(spark, root).endswith("v1000001")
    assert lakes.read_snapshot(spark, root).count() == 3


def test_facts_without_errors_are_readable(spark, small_tables):
    from fleetlake.plans import etl

    lake = _lake()
    raw = read_table(spark, small_tables, "raw_events").where("event_type = 'info'")
    etl.run_etl(spark, lake, raw, "2026-03-16T00:00:00Z")
    assert etl.read_fact(spark, lake, "fct_errors").count() == 0
    assert etl.read_fact(spark, lake, "fct_events").count() > 0
