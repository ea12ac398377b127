"""Declared data quality checks on small tables whose faults are counted by hand."""

from __future__ import annotations

from datetime import datetime

from fleetlake.operators import quality
from fleetlake.schemas import DIM_DEVICES, EVENTS_CLEAN, RAW_EVENTS

AS_OF = "2026-03-16T00:00:00Z"


def _event(**changed):
    # Made up for the test.
    row = dict(event_id="a", device_id="d", timestamp=datetime(2026, 3, 15), event_type="info", severity="info",
               device_type="t", facility_id="f", firmware_version="1") | changed
    return tuple(row.get(f.name) for f in RAW_EVENTS)


def test_failing_rows_per_check(spark):
    raw = spark.createDataFrame([
        _event(), _event(), _event(event_id="b", event_type="Info"), _event(event_id=None, severity=None),
        _event(event_id=None), _event(event_id="c", timestamp=datetime(2026, 3, 16, 1, 0, 1)),
        _event(event_id="e", timestamp=datetime(2026, 3, 16, 1))], RAW_EVENTS)
    t = datetime(2026, 3, 1)
    dim = spark.createDataFrame([
        (1, "x", "1", "f", t, t, False), (2, "x", "2", "f", t, None, True), (2, "y", "1", "f", t, t, True),
        (3, "z", "1", "f", t, None, False)], DIM_DEVICES)
    tables = {"raw_events": raw, "events_clean": spark.createDataFrame([], EVENTS_CLEAN), "device_versions": dim}
    rows = quality.run_checks(tables, quality.CHECKS, AS_OF).collect()
    assert len(rows) == 27 and all(r.passed == (r.rows_failed == 0) for r in rows)
    assert {(r.table_name, r.column_name, r.check_name): r.rows_failed for r in rows if r.rows_failed} == {
        ("raw_events", "event_id", "not_null"): 2, ("raw_events", "severity", "not_null"): 1,
        ("raw_events", "event_type", "allowed_values"): 1, ("raw_events", "timestamp", "not_future"): 1,
        ("raw_events", "event_id", "unique"): 2, ("device_versions", "device_sk", "unique"): 2,
        ("device_versions", "device_id", "one_current"): 1, ("device_versions", "valid_to", "closed_when_replaced"): 2}
