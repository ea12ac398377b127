"""The hourly replay against a brute force that rebuilds staging at every one of the
336 runs with DuckDB and merges the device history in plain Python."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest

from fleetlake.plans import replay
from fleetlake.sources.lake import Lake
from fleetlake.sources.tables import read_table

FIRST = datetime(2026, 3, 2, 1, 5)
RUNS = 336


def brute_force_history(tables_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"""CREATE TABLE raw AS SELECT *, timezone('UTC', "timestamp") AS ts,
                    strptime(dt || ' ' || hour, '%Y-%m-%d %H') + INTERVAL 1 HOUR AS folder_end
                    FROM read_parquet('{os.path.join(tables_dir, "raw_events.parquet")}')""")
    dim: list[dict] = []
    current: dict[str, dict] = {}
    for i in range(RUNS):
        run = FIRST + timedelta(hours=i)
        latest = con.execute("""
            WITH clean AS (
              SELECT * FROM (
                SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ts, device_id NULLS LAST,
                  event_type NULLS LAST, severity NULLS LAST, device_type NULLS LAST, facility_id NULLS LAST,
                  firmware_version NULLS LAST, error_code NULLS LAST, message NULLS LAST,
                  metrics_json NULLS LAST) AS rn
                FROM raw
                WHERE folder_end <= ? AND ts <= ? + INTERVAL 1 HOUR
                  AND event_id IS NOT NULL AND device_id IS NOT NULL AND ts IS NOT NULL
                  AND event_type IS NOT NULL AND severity IS NOT NULL AND device_type IS NOT NULL
                  AND facility_id IS NOT NULL AND firmware_version IS NOT NULL
              ) WHERE rn = 1
            )
            SELECT device_id, firmware_version, facility_id FROM (
              SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY ts DESC, event_id DESC) AS rn2
              FROM clean
            ) WHERE rn2 = 1 ORDER BY device_id""", [run, run]).fetchall()
        next_key = len(dim) + 1
        for device_id, fw, fac in latest:
            row = current.get(device_id)
            if row is not None and (row["firmware_version"], row["facility_id"]) == (fw, fac):
                continue
            if row is not None:
                row["valid_to"], row["is_current"] = run, False
            new = {"device_sk": next_key, "device_id": device_id, "firmware_version": fw, "facility_id": fac,
                   "valid_from": run, "valid_to": None, "is_current": True}
            next_key += 1
            dim.append(new)
            current[device_id] = new
    return dim


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_replay_equals_brute_force(spark, scale):
    from tests.conftest import data_root

    tables = os.path.join(data_root(), scale)
    if not os.path.isdir(tables):
        pytest.skip("no tables")
    import tempfile

    want = brute_force_history(tables)
    got = replay.replay_hourly_etl(spark, Lake(tempfile.mkdtemp(prefix="run-", dir="/tmp")),
                                   read_table(spark, tables, "raw_events"))
    cols = ["device_sk", "device_id", "firmware_version", "facility_id", "valid_from", "valid_to", "is_current"]
    assert sorted(tuple(r[c] for c in cols) for r in got.collect()) == sorted(tuple(r[c] for c in cols) for r in want)
