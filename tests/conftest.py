"""Shared fixtures: one local Spark session, the tables folders and a DuckDB view set."""

from __future__ import annotations

import json
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = ("raw_events", "envelopes", "backfill_lines", "device_versions", "ingest_metrics",
          "etl_runs", "dlq_depth_samples", "raw_files")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("fleetlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_tables() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_tables() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables folder")
    return path


def duckdb_rows(tables_dir: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value, json_cols: bool):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        from datetime import timezone

        return value.astimezone(timezone.utc).replace(tzinfo=None)
    if json_cols and isinstance(value, str):
        try:
            return json.dumps(json.loads(value), sort_keys=True)
        except ValueError:
            return value
    if hasattr(value, "item"):
        return value.item()
    return value


def normalise(cols, rows, json_columns=("metrics_json",)):
    out = []
    for r in rows:
        out.append(tuple(_norm(v, c in json_columns) for c, v in zip(cols, r)))
    return out


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(df, tables_dir: str, sql: str, ordered_by: list[str] | None = None):
    """The Spark result equals the DuckDB result as a multiset (and in order when asked)."""
    spark_cols = df.columns
    spark_rows = [tuple(r) for r in df.collect()]
    duck_cols, duck_rows = duckdb_rows(tables_dir, sql)
    assert spark_cols == duck_cols, (spark_cols, duck_cols)
    a = normalise(spark_cols, spark_rows)
    b = normalise(duck_cols, duck_rows)
    assert len(a) == len(b), (len(a), len(b))
    assert sorted(a, key=sort_key) == sorted(b, key=sort_key)
    if ordered_by:
        idx = [spark_cols.index(c) for c in ordered_by]
        assert [tuple(r[i] for i in idx) for r in a] == [tuple(r[i] for i in idx) for r in b]
