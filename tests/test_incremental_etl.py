"""The incremental ETL equals a full rebuild and writes only the days that changed."""

from __future__ import annotations

import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from fleetlake.functions.clock import EVENT_DATE
from fleetlake.operators import staging, star
from fleetlake.plans import etl
from fleetlake.schemas import DIM_DEVICES, RAW_EVENTS
from fleetlake.sources import lake as lakes
from fleetlake.sources.tables import read_table

EARLIER, LATER = "2026-03-15T00:00:00Z", "2026-03-16T00:00:00Z"
TABLES = [("staging", "events_clean"), ("curated", "dim_facilities"), ("curated", "dim_firmware"), ("curated", "dim_devices"),
          ("curated", "fct_events"), ("curated", "fct_errors")]


def _lake():
    return lakes.Lake(tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def _rows(df):
    return sorted((tuple(r) for r in df.select(*sorted(df.columns)).collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def _writes(spark, lake, zone, name):
    return lake.day_list(spark, zone, name).days


def _event(number, day, device="dev-a", firmware="1.2.0", minute=0, kind="info"):
    # An invented reading.
    ts = datetime(2026, 3, day, 12, minute)
    return (f"ev-{number}", device, ts, kind, "info", "sensor", "fac-eu-01", firmware, None, None, None, "2026-03-14", "12")


def _raw(spark, *events):
    return spark.createDataFrame(list(events), RAW_EVENTS)


@pytest.mark.parametrize("folder", ["small_tables", "odd_tables"])
def test_equals_a_full_rebuild(spark, folder, request):
    tables = request.getfixturevalue(folder)
    raw, stored = read_table(spark, tables, "raw_events"), read_table(spark, tables, "device_versions")
    old, new = raw.where("dt < '2026-03-15'"), raw.where("dt >= '2026-03-15'")
    lake = _lake()
    etl.run_etl(spark, lake, old, EARLIER, initial_dim=stored)
    dim_before = lake.read(spark, "curated", "dim_devices")
    result = etl.run_incremental_etl(spark, lake, new, LATER)
    assert result.run.status == "success" and result.run.raw_records_read == new.count()

    clean = staging.events_clean(raw, LATER).checkpoint()
    dim = star.scd2_merge(dim_before, star.latest_device_state(clean), LATER).checkpoint()
    expected = [clean, star.dim_facilities(clean), star.dim_firmware(clean), dim, star.fct_events(clean, dim), star.fct_errors(clean, dim)]
    for (zone, name), frame in zip(TABLES, expected):
        assert _rows(lake.read(spark, zone, name).drop(EVENT_DATE)) == _rows(frame), name

    # The same rows again: one more audit row, no other change.
    versions = [lakes.current_snapshot_path(spark, lake.table(*t)) for t in TABLES]
    etl.run_incremental_etl(spark, lake, new, LATER)
    assert versions == [lakes.current_snapshot_path(spark, lake.table(*t)) for t in TABLES]
    assert lakes.read_audit(spark, lake.audit).count() == 3


def test_writes_only_days_with_changes(spark):
    lake = _lake()
    etl.run_etl(spark, lake, _raw(spark, *[_event(d, d, device=f"dev-{d % 3}") for d in range(2, 12)]), LATER)
    before = {t: _writes(spark, lake, *t) for t in (TABLES[0], TABLES[4])}
    # A copy from the day before moves event 5, and a new device reports on the 14th.
    etl.run_incremental_etl(spark, lake, _raw(spark, _event(5, 4, device="dev-2"), _event(14, 14, device="dev-new"), _event(7, 8)), LATER)
    for table, old in before.items():
        now = _writes(spark, lake, *table)
        assert {d for d in old.keys() | now.keys() if old.get(d) != now.get(d)} == {"2026-03-04", "2026-03-05", "2026-03-14"}, table
    assert "2026-03-05" not in now


def test_events_of_an_upgraded_device_get_its_new_key_on_every_day(spark):
    lake = _lake()
    days = [_event(d, d, device="dev-a" if d < 5 else "dev-b") for d in range(2, 9)]
    etl.run_etl(spark, lake, _raw(spark, *days), LATER)
    before = _writes(spark, lake, "curated", "fct_events")
    etl.run_incremental_etl(spark, lake, _raw(spark, _event(10, 10, firmware="1.3.0")), LATER)
    after = _writes(spark, lake, "curated", "fct_events")
    assert {d for d in before if before[d] != after[d]} == {"2026-03-02", "2026-03-03", "2026-03-04"}
    key = lake.read(spark, "curated", "dim_devices").where("is_current and device_id = 'dev-a'").first().device_sk
    facts = etl.read_fact(spark, lake, "fct_events")
    assert {r.event_id for r in facts.where(F.col("device_sk") == key).collect()} == {"ev-2", "ev-3", "ev-4", "ev-10"}


@pytest.mark.parametrize("fails_at", ["dim_firmware", "dim_devices", "fct_events", "fct_errors", "device_days"])
def test_a_run_after_a_stop_finishes_the_work(spark, monkeypatch, fails_at):
    lake = _lake()
    old = [_event(d, d, device=f"dev-{d % 2}", kind="error") for d in range(2, 6)]
    new = [_event(9, 9, device="dev-0", firmware="1.4.0"), _event(3, 2, device="dev-1", kind="error", minute=5)]
    etl.run_etl(spark, lake, _raw(spark, *old), LATER)

    def stop(self, rows, zone, name, publish, **how):
        if name == fails_at:
            raise RuntimeError("stopped")
        return publish(self, rows, zone, name, **how)

    with monkeypatch.context() as patch:
        for method in ("publish", "publish_days"):
            original = getattr(lakes.Lake, method)
            patch.setattr(lakes.Lake, method, lambda self, rows, zone, name, _p=original, **how: stop(self, rows, zone, name, _p, **how))
        with pytest.raises(RuntimeError, match="stopped"):
            etl.run_incremental_etl(spark, lake, _raw(spark, *new), LATER)
    etl.run_incremental_etl(spark, lake, _raw(spark, *new), LATER)
    clean = staging.events_clean(_raw(spark, *old, *new), LATER)
    dim = lake.read(spark, "curated", "dim_devices", schema=DIM_DEVICES)
    assert dim.where("is_current").count() == 2
    assert _rows(etl.read_fact(spark, lake, "fct_events").drop(EVENT_DATE)) == _rows(star.fct_events(clean, dim))
    assert _rows(etl.read_fact(spark, lake, "fct_errors").drop(EVENT_DATE)) == _rows(star.fct_errors(clean, dim))
    assert lakes.read_audit(spark, lake.audit).where("status = 'failed'").count() == 1


def test_rows_held_back_by_an_earlier_run_count_once_they_are_due(spark):
    lake = _lake()
    etl.run_etl(spark, lake, _raw(spark, _event(1, 2), _event(2, 9)), "2026-03-05T00:00:00Z")
    assert etl.read_fact(spark, lake, "fct_events").count() == 1
    etl.run_incremental_etl(spark, lake, _raw(spark), datetime(2026, 3, 9, 12) - timedelta(hours=1))
    assert etl.read_fact(spark, lake, "fct_events").count() == 2


def test_only_events_with_a_stored_copy_are_compared(spark, monkeypatch):
    lake, compared = _lake(), []
    etl.rebuild_staging(spark, lake, _raw(spark, _event(1, 13), _event(2, 13, minute=5)), EARLIER)
    compare = etl.better_copies
    monkeypatch.setattr(etl, "better_copies", lambda stored, incoming: compared.extend(r.event_id for r in incoming.collect()) or compare(stored, incoming))
    etl.upsert_staging(spark, lake, _raw(spark, _event(2, 13, minute=1), _event(3, 14), _event(4, 14)), LATER)
    assert compared == ["ev-2"]
    assert {(r.event_id, r.event_ts.minute) for r in lake.read(spark, *etl.STAGING).collect()} == {("ev-1", 0), ("ev-2", 1), ("ev-3", 0), ("ev-4", 0)}
