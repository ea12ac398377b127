"""Type 2 merge rules, staging order and history views on small hand-made frames."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from fleetlake.operators import history, staging, star
from fleetlake.schemas import DIM_DEVICES, RAW_EVENTS

T0 = datetime(2026, 3, 1, 0, 5)
T1 = datetime(2026, 3, 2, 0, 5)
AS_OF = "2026-03-16T00:00:00Z"
AS_OF_NAIVE = datetime(2026, 3, 16)


def _dim(spark):
    rows = [
        (1, "dev-a", "1.2.0", "fac-eu-01", T0, None, True),
        (2, "dev-b", "1.2.0", "fac-eu-02", T0, None, True),
        (3, "dev-c", "1.2.0", "fac-us-01", T0, T1, False),
        (4, "dev-c", "1.3.0", "fac-us-01", T1, None, True),
        (5, "dev-d", None, "fac-ap-01", T0, None, True),
        (6, "dev-f", "1.3.1", "fac-eu-01", T0, None, True),
    ]
    return spark.createDataFrame(rows, DIM_DEVICES)


def _latest(spark):
    rows = [("dev-a", "1.2.0", "fac-eu-01"), ("dev-b", "1.4.0", "fac-eu-02"), ("dev-c", "1.3.0", "fac-us-02"),
            ("dev-d", None, "fac-ap-01"), ("dev-e", "1.10.0", "fac-sa-01")]
    return spark.createDataFrame(rows, "device_id string, firmware_version string, facility_id string")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_scd2_merge_keeps_history_and_absent_devices(spark):
    merged = star.scd2_merge(_dim(spark), _latest(spark), AS_OF)
    assert _rows(merged) == sorted([
        (1, "dev-a", "1.2.0", "fac-eu-01", T0, None, True),
        (2, "dev-b", "1.2.0", "fac-eu-02", T0, AS_OF_NAIVE, False),
        (3, "dev-c", "1.2.0", "fac-us-01", T0, T1, False),
        (4, "dev-c", "1.3.0", "fac-us-01", T1, AS_OF_NAIVE, False),
        (5, "dev-d", None, "fac-ap-01", T0, None, True),
        (6, "dev-f", "1.3.1", "fac-eu-01", T0, None, True),
        (7, "dev-b", "1.4.0", "fac-eu-02", AS_OF_NAIVE, None, True),
        (8, "dev-c", "1.3.0", "fac-us-02", AS_OF_NAIVE, None, True),
        (9, "dev-e", "1.10.0", "fac-sa-01", AS_OF_NAIVE, None, True),
    ])


def test_scd2_merge_drop_absent_loses_only_the_absent_current_row(spark):
    merged = star.scd2_merge(_dim(spark), _latest(spark), AS_OF, on_absent="drop")
    keys = {r["device_sk"] for r in merged.collect()}
    assert 6 not in keys and {1, 2, 3, 4, 5, 7, 8, 9} <= keys


def test_scd2_merge_rerun_changes_nothing(spark):
    once = star.scd2_merge(_dim(spark), _latest(spark), AS_OF)
    twice = star.scd2_merge(once, _latest(spark), AS_OF)
    assert _rows(once) == _rows(twice)


def test_scd2_merge_from_empty_dimension(spark):
    merged = star.scd2_merge(star.empty_dim_devices(spark), _latest(spark), AS_OF)
    rows = merged.orderBy("device_sk").collect()
    assert [r["device_id"] for r in rows] == ["dev-a", "dev-b", "dev-c", "dev-d", "dev-e"]
    assert [r["device_sk"] for r in rows] == [1, 2, 3, 4, 5]
    assert all(r["is_current"] and r["valid_to"] is None for r in rows)


def test_one_current_row_per_device(spark):
    merged = star.scd2_merge(_dim(spark), _latest(spark), AS_OF)
    counts = merged.where("is_current").groupBy("device_id").count().where("count > 1").count()
    assert counts == 0


def test_dense_index_follows_key_order_over_many_ranges(spark):
    from fleetlake.functions import sizing

    keys = spark.range(0, 5000).select(F.format_string("dev-%07d", F.col("id") * 7919 % 100003).alias("k"))
    numbered = sizing.with_dense_index(keys, "k", "i", start=11)
    got = [(r["k"], r["i"]) for r in numbered.orderBy("i").collect()]
    want = [(k, i + 11) for i, k in enumerate(sorted(r["k"] for r in keys.collect()))]
    assert got == want


def _raw(spark, rows):
    full = [r + (None,) * (13 - len(r)) for r in rows]
    return spark.createDataFrame(full, RAW_EVENTS)


def test_staging_keeps_earliest_copy_and_breaks_ties_by_columns(spark):
    t = datetime(2026, 3, 10, 12)
    later = datetime(2026, 3, 10, 12, 1)
    base = ("dev-1", t, "info", "info", "sensor", "fac-eu-01", "1.2.0")
    rows = [
        ("ev-1",) + ("dev-1", later, "info", "info", "sensor", "fac-eu-01", "1.2.0"),
        ("ev-1",) + base + (None, "b"),
        ("ev-1",) + base + (None, "a"),
        ("ev-1",) + base + (None, None),
        ("EV-1",) + base,
        ("ev-2", None, t, "info", "info", "sensor", "fac-eu-01", "1.2.0"),
        ("ev-3",) + ("dev-1", datetime(2026, 3, 16, 1), "info", "info", "sensor", "fac-eu-01", "1.2.0"),
        ("ev-4",) + ("dev-1", datetime(2026, 3, 16, 1, 0, 0, 1000), "info", "info", "sensor", "fac-eu-01", "1.2.0"),
        ("ev-5",) + ("dev-1", datetime(2026, 3, 16, 1, 0, 0, 1000), "info", "info", "sensor", "fac-eu-01", "1.2.0"),
    ]
    raw = _raw(spark, rows)
    clean = {r["event_id"]: r for r in staging.events_clean(raw, AS_OF).collect()}
    assert set(clean) == {"ev-1", "EV-1", "ev-3"}
    assert clean["ev-1"]["event_ts"] == t and clean["ev-1"]["message"] == "a"
    counts = {r["outcome"]: r["row_count"] for r in staging.staging_drop_counts(raw, AS_OF).collect()}
    assert counts == {"kept": 3, "duplicate": 3, "missing_required": 1, "future": 2}


def test_version_changes_and_point_in_time(spark):
    dim = _dim(spark)
    changes = _rows(history.device_version_changes(dim))
    assert changes == [("dev-c", T1, "1.2.0", "1.3.0", "fac-us-01", "fac-us-01")]
    at_t1 = {r["device_sk"] for r in history.device_state_as_of(dim, "2026-03-02T00:05:00Z").collect()}
    assert at_t1 == {1, 2, 4, 5, 6}
    before = {r["device_sk"] for r in history.device_state_as_of(dim, "2026-03-02T00:04:59Z").collect()}
    assert before == {1, 2, 3, 5, 6}
