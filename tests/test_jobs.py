"""Writing jobs: snapshots, the ETL run and its audit, backfill, compaction and the replay."""

from __future__ import annotations

import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from fleetlake.operators import staging, star
from fleetlake.plans import etl, ingest_jobs, maintenance, replay, reports
from fleetlake.schemas import BACKFILL_LINES, DIM_DEVICES, RAW_EVENTS
from fleetlake.sources import lake as lakes
from fleetlake.sources.tables import read_table


def _lake():
    return lakes.Lake(tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_failed_publish_leaves_previous_version(spark):
    lake = _lake()
    lake.publish(spark.range(3), "curated", "t")
    broken = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("boom"))).otherwise(F.col("id")))
    with pytest.raises(Exception):
        lake.publish(broken, "curated", "t")
    assert sorted(r[0] for r in lake.read(spark, "curated", "t").collect()) == [0, 1, 2]
    path, rows = lake.publish(spark.range(5), "curated", "t")
    assert rows == 5 and path.endswith("v000003")
    assert lake.read(spark, "curated", "t").count() == 5


def test_catalog_table_is_repointed(spark):
    lake = lakes.Lake(tempfile.mkdtemp(prefix="run-", dir="/tmp"), catalog_prefix="snaptest")
    lake.publish(spark.range(2), "curated", "t")
    lake.publish(spark.range(4), "curated", "t")
    assert spark.table("snaptest_curated.t").count() == 4


def test_run_etl_writes_tables_and_audits(spark, small_tables):
    lake = _lake()
    raw = read_table(spark, small_tables, "raw_events")
    stored = read_table(spark, small_tables, "device_versions")
    as_of = "2026-03-16T00:00:00Z"
    result = etl.run_etl(spark, lake, raw, as_of, initial_dim=stored)
    audit = result.audit.first()
    clean = staging.events_clean(raw, as_of)
    assert audit["status"] == "success" and audit["failure_reason"] is None
    assert audit["raw_records_read"] == raw.count()
    assert audit["clean_records_written"] == clean.count()
    assert audit["rejected_records"] == raw.count() - clean.count()
    assert audit["started_at"] <= audit["ended_at"]
    assert _rows(lake.read(spark, "staging", "events_clean")) == _rows(clean)
    expected_dim = reports.scd2_merge_report(spark, small_tables, as_of)
    assert _rows(lake.read(spark, "curated", "dim_devices")) == _rows(expected_dim)
    assert lake.read(spark, "curated", "fct_events").count() == clean.count()

    # A rerun starts from the dimension just published and changes nothing in it.
    etl.run_etl(spark, lake, raw, as_of, initial_dim=stored)
    assert _rows(lake.read(spark, "curated", "dim_devices")) == _rows(expected_dim)
    assert lakes.read_audit(spark, lake.audit).count() == 2


def test_run_etl_audits_a_failure_and_reraises(spark, small_tables):
    lake = _lake()
    raw = read_table(spark, small_tables, "raw_events").withColumn(
        "device_id", F.when(F.col("hour") == "05", F.raise_error(F.lit("broken input"))).otherwise(F.col("device_id"))
    )
    with pytest.raises(Exception):
        etl.run_etl(spark, lake, raw, "2026-03-16T00:00:00Z")
    row = lakes.read_audit(spark, lake.audit).first()
    assert row["status"] == "failed" and "broken input" in row["failure_reason"]


# Made-up history lines used only by this test.
LINES = [
    '{"event_id": "ev-1", "device_id": "dev-1", "timestamp": "2026-03-02T01:00:00.123Z", "metrics": {"a": 1}}',
    '{"event_id": "ev-1", "device_id": "dev-1", "timestamp": "2026-03-02T01:00:00.123Z", "metrics": {"a": 1}}',
    '{"event_id": "ev-2", "timestamp": "2026-03-02T02:00:00+00:00", "_note": "x", "metrics": null}   ',
    '{"event_id": "ev-3"}',
    '',
    '{"event_id": "ev-4", "device_id": "dev-',
    '{"event_id": "ev-5"} trailing',
]


def test_backfill_parses_lines_without_schema_checks(spark):
    lines = spark.createDataFrame([("f", i, line) for i, line in enumerate(LINES)], BACKFILL_LINES)
    rows = ingest_jobs.parse_backfill_lines(lines).collect()
    assert len(rows) == 4
    by_id = {}
    for r in rows:
        by_id.setdefault(r["event_id"], []).append(r)
    assert len(by_id["ev-1"]) == 2
    assert by_id["ev-1"][0]["timestamp"] == datetime(2026, 3, 2, 1, 0, 0, 123000)
    assert by_id["ev-1"][0]["dt"] == "2026-03-02" and by_id["ev-1"][0]["hour"] == "01"
    assert by_id["ev-2"][0]["metrics_json"] is None and by_id["ev-2"][0]["device_id"] is None
    assert by_id["ev-3"][0]["timestamp"] is None and by_id["ev-3"][0]["dt"] is None
    lake = _lake()
    result = ingest_jobs.backfill_load(lines, lake.raw)
    assert result == {"loaded": 4, "dropped": 3}
    assert lakes.read_raw_zone(spark, lake.raw).count() == 4


def test_compaction_keeps_rows_and_reduces_files(spark, small_tables):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = read_table(spark, small_tables, "raw_events")
    for k in range(3):
        lakes.write_raw_events(raw.where(F.pmod(F.xxhash64("event_id", "timestamp"), F.lit(3)) == k), f"{root}/raw")
    table = "compaction_test_raw"
    maintenance.register_raw_table(spark, table, f"{root}/raw")
    before = {(r["dt"], r["hour"]): r["files"] for r in maintenance.folder_file_counts(spark, table).collect()}
    maintenance.compact_raw_partitions(spark, table, f"{root}/compacted")
    after = {(r["dt"], r["hour"]): r["files"] for r in maintenance.folder_file_counts(spark, table).collect()}
    assert before.keys() == after.keys()
    assert max(after.values()) == 1 and max(before.values()) > 1
    cols = [f.name for f in RAW_EVENTS.fields]
    assert _rows(spark.table(table).select(*cols)) == _rows(raw.select(*cols))


def _replay_raw(spark):
    # Made-up raw rows over five filed hours: a firmware upgrade, a new device,
    # a copy with an earlier time filed an hour later, a clock an hour fast,
    # a row far in the future and an exact repeat.
    d = datetime(2026, 3, 2)

    def row(eid, dev, minutes, fw, fac, filed_hour, msg=None):
        ts = d + timedelta(minutes=minutes)
        return (eid, dev, ts, "info", "info", "sensor", fac, fw, None, msg, None, "2026-03-02", f"{filed_hour:02d}")

    rows = [
        row("e1", "dev-a", 10, "1.2.0", "fac-eu-01", 0),
        row("e1", "dev-a", 10, "1.2.0", "fac-eu-01", 0),
        row("e2", "dev-b", 20, "1.2.0", "fac-us-01", 0),
        row("e3", "dev-a", 70, "1.3.0", "fac-eu-01", 1),
        row("e4", "dev-b", 150, "1.2.0", "fac-us-02", 2, "late copy"),
        row("e4", "dev-b", 140, "1.2.1", "fac-us-02", 3, "early copy filed later"),
        row("e5", "dev-c", 300, "1.4.0", "fac-ap-01", 3),
        row("e6", "dev-a", 60 * 24 * 300, "9.9.9", "fac-eu-01", 2),
        row("e7", "dev-c", 200, "1.4.1", "fac-ap-01", 4),
    ]
    return spark.createDataFrame(rows, RAW_EVENTS)


def test_replay_equals_running_every_hour(spark):
    raw = _replay_raw(spark)
    first = datetime(2026, 3, 2, 1, 5, tzinfo=timezone.utc)
    last = datetime(2026, 3, 2, 6, 5, tzinfo=timezone.utc)
    dim = star.empty_dim_devices(spark)
    run = first
    while run <= last:
        folder_end = F.to_timestamp(F.concat_ws(" ", "dt", "hour"), "yyyy-MM-dd HH") + F.expr("INTERVAL 1 HOUR")
        seen = raw.where(folder_end <= F.lit(run.isoformat()).cast("timestamp"))
        latest = star.latest_device_state(staging.events_clean(seen, run))
        dim = star.scd2_merge(dim, latest, run).checkpoint(eager=True)
        run += timedelta(hours=1)
    got = replay.replay_hourly_etl(spark, _lake(), raw, first, last)
    assert _rows(got.select(*[f.name for f in DIM_DEVICES.fields])) == _rows(dim)
    keys = sorted(r["device_sk"] for r in got.collect())
    assert keys == list(range(1, len(keys) + 1))


def test_published_facts_prune_by_date_and_match_reports(spark, small_tables):
    from fleetlake.operators import metrics
    from fleetlake.plans import dashboard

    lake = _lake()
    as_of = "2026-03-16T00:00:00Z"
    etl.run_etl(spark, lake, read_table(spark, small_tables, "raw_events"), as_of,
                initial_dim=read_table(spark, small_tables, "device_versions"))
    published = dashboard.published_star(spark, lake)
    rates = metrics.error_rate_by_device(published.facts, published.dim, as_of, dim_rows=published.dim_rows)
    assert _rows(rates) == _rows(reports.error_rate_by_device_report(spark, small_tables, as_of))
    plan = rates._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan and "2026-03-15" in plan
    tiles = dashboard.dashboard_tiles(published, lakes.read_audit(spark, lake.audit),
                                      read_table(spark, small_tables, "dlq_depth_samples"), as_of)
    index = dashboard.refresh_dashboard(spark, lake, tiles).collect()
    assert len(index) == 14
