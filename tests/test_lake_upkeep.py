"""Redriving the quarantine, tables by name, snapshot retention, and columns that appear later."""

from __future__ import annotations

import base64
import json
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from fleetlake.operators import health, ingest, sql_health
from fleetlake.plans import catalog, etl, redrive, reports
from fleetlake.schemas import ENVELOPES, INGEST_METRICS
from fleetlake.sources import lake as lakes
from fleetlake.sources import day_tables, retention
from fleetlake.sources.tables import read_raw_events, read_table
from tests.conftest import assert_same_rows


def _lake():
    return lakes.Lake(tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def _quarantined(spark, lake):
    # Made-up messages: two with a key that the closed schema does not know, one of them sent again, and one that stays wrong.
    event = {"event_id": "ev-1", "device_id": "dev-1", "timestamp": "2026-03-08T22:00:00Z", "event_type": "info", "severity": "info",
             "device_type": "sensor", "facility_id": "fac-eu-01", "firmware_version": "1.2.0", "colour": "red"}
    sent = [event, event | {"message": "again"}, event | {"event_id": "ev-2", "timestamp": "2026-03-09T01:00:00Z"}, event | {"event_type": "odd"}]
    rows = [(base64.b64encode(json.dumps(e).encode()).decode(), "dev-1", i, datetime(2026, 3, 9, 1, 2, i, tzinfo=timezone.utc)) for i, e in enumerate(sent)]
    lakes.write_quarantine(ingest.quarantine_rows(ingest.check_envelopes(spark.createDataFrame(rows, ENVELOPES))), lake.quarantine)


def _redriven(spark, lake):
    raw = [(r.event_id, r.message, r.dt, r.hour) for r in lakes.read_raw_zone(spark, lake.raw).collect()]
    left = [(r.seq, r.reject_reason) for r in lakes.read_quarantine(spark, lake.quarantine).collect()]
    return sorted(raw), left


MOVED = [("ev-1", "again", "2026-03-08", "22"), ("ev-2", None, "2026-03-09", "01")], [(3, "bad_enum")]


def test_redrive_moves_messages_once(spark):
    lake = _lake()
    _quarantined(spark, lake)
    assert lakes.read_quarantine(spark, lake.quarantine).where("reject_reason = 'unknown_field'").count() == 4
    assert redrive.redrive_quarantine(spark, lake) == 1
    assert _redriven(spark, lake) == MOVED
    assert redrive.redrive_quarantine(spark, lake) == 0
    assert _redriven(spark, lake) == MOVED


@pytest.mark.parametrize("step", ["write_raw_events", "write_quarantine"])
def test_stopped_redrive_is_finished_by_the_next(spark, monkeypatch, step):
    lake = _lake()
    _quarantined(spark, lake)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(redrive, step, stop)
        with pytest.raises(RuntimeError, match="stopped"):
            redrive.redrive_quarantine(spark, lake)
    redrive.redrive_quarantine(spark, lake)
    assert _redriven(spark, lake) == MOVED


def test_quarantine_keeps_the_newest_reason(spark):
    lake = _lake()
    _quarantined(spark, lake)
    stored = lakes.read_quarantine(spark, lake.quarantine).checkpoint()
    lakes.write_quarantine(stored.where("seq = 1").withColumn("reject_reason", F.lit("bad_type")), lake.quarantine)
    found = {r.seq: r.reject_reason for r in lakes.read_quarantine(spark, lake.quarantine).collect()}
    assert found == {0: "unknown_field", 1: "bad_type", 2: "unknown_field", 3: "unknown_field"}


def test_tables_by_name_follow_their_files(spark, small_tables):
    lake, raw = _lake(), read_table(spark, small_tables, "raw_events")
    late = F.col("dt") >= "2026-03-12"
    lakes.write_raw_events(raw.where(~late), lake.raw)
    etl.run_etl(spark, lake, lakes.read_raw_zone(spark, lake.raw), "2026-03-16T00:00:00Z")
    count = lambda: {r.table_name: r.row_count for r in catalog.row_counts(spark, catalog.refresh_catalog(spark, lake, "upkeep_")).collect()}
    first = count()
    assert len(first) == 8 and first["upkeep_raw.events"] == raw.where(~late).count() and first["upkeep_curated.pipeline_runs"] == 1
    assert count() == first

    lakes.write_raw_events(raw.where(late), lake.raw)
    assert count()["upkeep_raw.events"] == raw.count()
    # A rebuild from fewer days: the others are gone by name, too.
    etl.run_etl(spark, lake, raw.where("dt = '2026-03-05'"), "2026-03-16T00:00:00Z")
    after = count()
    facts = etl.read_fact(spark, lake, "fct_events")
    assert after["upkeep_curated.fct_events"] == facts.count() < first["upkeep_curated.fct_events"]
    assert spark.table("upkeep_curated.fct_events").select("event_id").exceptAll(facts.select("event_id")).isEmpty()


def test_expiry_spares_the_newest_and_those_in_use(spark):
    root = _lake().table("curated", "numbers")
    for n in range(1, 6):
        lakes.publish_snapshot(spark.range(n), root)
    spark.range(9).write.parquet(lakes.version_path(root, 6))  # not published by the library
    with retention.lease(spark, root, 2) as path:
        assert retention.expire_snapshots(spark, root, keep=2) == [1, 3, 4]
        assert retention.expire_snapshots(spark, root, keep=2) == []
        assert spark.read.parquet(path).count() == 2
    assert retention.expire_snapshots(spark, root, keep=2) == [2]
    assert lakes.committed_versions(spark, root) == [5, 6]
    with pytest.raises(FileNotFoundError), retention.lease(spark, root, 1):
        pass


def test_expiry_keeps_days_that_newer_versions_share(spark):
    lake = _lake()
    rows = lambda *days: spark.createDataFrame([(d, datetime(2026, 3, d, 12)) for d in days], "id int, event_ts timestamp")
    lake.publish_days(rows(1, 2, 3), "staging", "t")
    lake.publish_days(rows(2), "staging", "t", replace={"2026-03-02"})
    lake.publish_days(rows(4), "staging", "t", replace={"2026-03-04"})
    assert retention.expire_snapshots(spark, lake.table("staging", "t"), keep=1) == [1, 2]
    assert sorted(r.id for r in lake.read(spark, "staging", "t").collect()) == [1, 2, 3, 4]


def test_columns_that_only_newer_folders_have(spark, small_tables, tmp_path):
    raw = read_table(spark, small_tables, "raw_events")
    old, new = raw.where("hour < '10'"), raw.where("hour >= '10'")
    for rows in (new.withColumn("signal_dbm", F.lit(-70)), old.drop("message")):
        rows.write.mode("append").partitionBy("dt", "hour").parquet(f"{tmp_path}/raw")
    found = read_raw_events(spark, f"{tmp_path}/raw", merge_schema=True)
    assert found.columns == [*raw.columns[:-2], "signal_dbm", "dt", "hour"]
    expected = old.withColumn("message", F.lit(None).cast("string")).withColumn("signal_dbm", F.lit(None).cast("int")).unionByName(
        new.withColumn("signal_dbm", F.lit(-70)))
    assert found.exceptAll(expected.select(*found.columns)).isEmpty() and found.count() == raw.count()


def test_dead_letter_backlog(spark, mid_tables, odd_tables):
    for tables in (mid_tables, odd_tables):
        assert_same_rows(reports.dead_letter_backlog_report(spark, tables), tables, sql_health.DEAD_LETTER_BACKLOG_SQL, ["sample_ts"])
    assert health.dead_letter_backlog(spark.createDataFrame([], INGEST_METRICS)).count() == 0


def test_stored_days_take_less_room_than_plain_parquet(spark, tmp_path):
    rows = spark.range(0, 20_000, 1, 1).select(F.sha2(F.col("id").cast("string"), 256).alias("event_id"), F.to_date(F.lit("2026-03-09")).alias("event_date"))
    rows.write.partitionBy("event_date").parquet(f"{tmp_path}/plain")
    day_tables.write_days(rows, f"{tmp_path}/table", clustered=True)
    plain, stored = (sum(f.stat().st_size for f in (tmp_path / d).rglob("*.parquet")) for d in ("plain", "table"))
    assert stored < 0.8 * plain
    assert spark.read.parquet(f"{tmp_path}/table/data").select("event_id").distinct().count() == 20_000
