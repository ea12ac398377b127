"""Wire-message checks: the Spark validation against a plain-Python statement of the
event rules, over the whole message table and over hand-made edge cases."""

from __future__ import annotations

import base64
import binascii
import json
import math
import re
from datetime import datetime, timedelta, timezone

import pytest

from fleetlake.operators import ingest
from fleetlake.schemas import ENVELOPES
from fleetlake.sources.tables import read_table

REQUIRED = ["event_id", "device_id", "timestamp", "event_type", "severity", "device_type", "facility_id",
            "firmware_version"]
ALLOWED = set(REQUIRED) | {"error_code", "message", "metrics"}
STRINGS = [f for f in REQUIRED if f != "timestamp"] + ["error_code", "message"]
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?\Z")
NUMBER = re.compile(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\Z")


class _Reject(Exception):
    pass


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Reject("bad_json")
    return dict(pairs)


def _no_constants(name):
    raise _Reject("bad_json")


def python_time(value):
    """Independent reading of a sent time; None if invalid."""
    if isinstance(value, bool):
        return None
    if isinstance(value, (int, float)):
        if isinstance(value, float) and not math.isfinite(value):
            return None
        ms = value if abs(value) > 2e10 else value * 1000
        try:
            return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(milliseconds=math.floor(ms))
        except OverflowError:
            return None
    if isinstance(value, str) and ISO.match(value):
        text = value.replace(" ", "T").replace("Z", "+00:00")
        try:
            t = datetime.fromisoformat(text)
        except ValueError:
            return None
        if t.tzinfo is None:
            t = t.replace(tzinfo=timezone.utc)
        t = t.astimezone(timezone.utc)
        return t.replace(microsecond=t.microsecond // 1000 * 1000)
    return None


def python_check(data):
    """(event_id, reason) following the event rules, written without Spark."""
    if data is None or len(data) % 4 or not re.fullmatch(r"[A-Za-z0-9+/]*={0,2}", data):
        return None, "bad_envelope"
    try:
        text = base64.b64decode(data, validate=True).decode("utf-8")
    except (binascii.Error, UnicodeDecodeError):
        return None, "bad_envelope"
    try:
        obj = json.loads(text, object_pairs_hook=_no_dupes, parse_constant=_no_constants)
    except (_Reject, ValueError):
        return None, "bad_json"
    if not isinstance(obj, dict):
        return None, "bad_json"
    event_id = obj.get("event_id") if isinstance(obj.get("event_id"), str) else None
    if set(obj) - ALLOWED:
        return event_id, "unknown_field"
    if any(obj.get(f) is None for f in REQUIRED):
        return event_id, "missing_field"
    if any(obj.get(f) is not None and not isinstance(obj.get(f), str) for f in STRINGS):
        return event_id, "bad_type"
    if obj["event_type"] not in ("info", "warning", "error", "metric") or obj["severity"] not in (
            "debug", "info", "warning", "error", "critical"):
        return event_id, "bad_enum"
    if python_time(obj["timestamp"]) is None:
        return event_id, "bad_timestamp"
    metrics = obj.get("metrics")
    if metrics is not None:
        if not isinstance(metrics, dict):
            return event_id, "bad_metrics"
        for v in metrics.values():
            ok = (isinstance(v, (int, float)) and not isinstance(v, bool)) or isinstance(v, bool) or (
                isinstance(v, str) and NUMBER.match(v) and math.isfinite(float(v)))
            if not ok:
                return event_id, "bad_metrics"
    return event_id, None


def test_validation_matches_python_statement_over_whole_table(spark, mid_tables):
    envelopes = read_table(spark, mid_tables, "envelopes")
    got = {r["seq"]: (r["event_id"], r["reject_reason"])
           for r in ingest.check_envelopes(envelopes).select("seq", "event_id", "reject_reason").collect()}
    want = {r["seq"]: python_check(r["data"]) for r in envelopes.select("seq", "data").collect()}
    assert got.keys() == want.keys()
    diff = {k: (got[k], want[k]) for k in got if got[k] != want[k]}
    assert not diff, list(diff.items())[:5]
    assert {v[1] for v in got.values()} >= {None, "bad_envelope", "bad_json", "unknown_field", "missing_field"}


def test_flattened_rows_match_python_reading(spark, mid_tables):
    envelopes = read_table(spark, mid_tables, "envelopes")
    flat = {r["seq"]: r for r in ingest.flatten_events(ingest.accepted(ingest.check_envelopes(envelopes))).collect()}
    for r in envelopes.select("seq", "data").collect():
        event_id, reason = python_check(r["data"])
        if reason is not None:
            assert r["seq"] not in flat
            continue
        row = flat[r["seq"]]
        obj = json.loads(base64.b64decode(r["data"]).decode("utf-8"))
        assert row["event_id"] == obj["event_id"]
        assert row["message"] == obj.get("message")
        want_ts = python_time(obj["timestamp"]).replace(tzinfo=None)
        assert row["timestamp"] == want_ts
        assert row["dt"] == want_ts.strftime("%Y-%m-%d") and row["hour"] == want_ts.strftime("%H")
        metrics = obj.get("metrics")
        if metrics is None:
            assert row["metrics_json"] is None
        else:
            assert json.loads(row["metrics_json"]) == {k: float(v) for k, v in metrics.items()}


def _envelopes(spark, payloads):
    rows = []
    for i, p in enumerate(payloads):
        data = p if isinstance(p, str) and p.startswith("RAW:") else p
        if isinstance(p, bytes):
            data = base64.b64encode(p).decode()
        elif isinstance(p, dict):
            data = base64.b64encode(json.dumps(p).encode()).decode()
        elif isinstance(p, str) and p.startswith("RAW:"):
            data = p[4:]
        elif p is None:
            data = None
        else:
            data = base64.b64encode(p.encode()).decode()
        rows.append((data, "k", i, datetime(2026, 3, 15, 0, 0, i, tzinfo=timezone.utc)))
    return spark.createDataFrame(rows, ENVELOPES)


# Made-up event used only by these tests.
GOOD = {"event_id": "ev-00000000a7c3", "device_id": "dev-0031415", "timestamp": "2026-03-08T21:47:09Z",
        "event_type": "metric", "severity": "debug", "device_type": "gateway", "facility_id": "fac-sa-07",
        "firmware_version": "1.10.0", "error_code": None, "message": "vent half open", "metrics": {"temp_c": -4.25}}


def _with(**changes):
    d = dict(GOOD)
    for k, v in changes.items():
        if v is ...:
            d.pop(k)
        else:
            d[k] = v
    return d


CASES = [
    (GOOD, None),
    (_with(extra=1), "unknown_field"),
    (_with(event_id=5), "bad_type"),
    ("{'event_id': 'x'}", "bad_json"),
    (json.dumps(GOOD) + " trailing", "bad_json"),
    (json.dumps(GOOD) + ", null", "bad_json"),
    (json.dumps(GOOD) + "] x", "bad_json"),
    (json.dumps(GOOD) + "], [", "bad_json"),
    (_with(timestamp="2026-03-08T21:47:09Z\n"), "bad_timestamp"),
    (_with(metrics={"cpu": "1e999"}), "bad_metrics"),
    ('{"event_id": "a", "event_id": "b"}', "bad_json"),
    (json.dumps(GOOD)[:-1].replace('"message": "vent half open"', '"message": NaN') + "}", "bad_json"),
    ("", "bad_json"),
    ("[1]", "bad_json"),
    (_with(metrics={"cpu": "1.5", "ok": True}), None),
    (_with(metrics={"cpu": None}), "bad_metrics"),
    (_with(metrics={"cpu": "n/a"}), "bad_metrics"),
    (_with(metrics={"cpu": {"a": 1}}), "bad_metrics"),
    (_with(metrics=[1, 2]), "bad_metrics"),
    (_with(metrics=None), None),
    (_with(metrics=...), None),
    (_with(timestamp="now"), "bad_timestamp"),
    (_with(timestamp="10:15:30"), "bad_timestamp"),
    (_with(timestamp="2026-02-30T00:00:00Z"), "bad_timestamp"),
    (_with(timestamp=""), "bad_timestamp"),
    (_with(timestamp=True), "bad_timestamp"),
    (_with(timestamp=1773006429), None),
    (_with(timestamp=1773006429123), None),
    (_with(timestamp="2026-03-08T23:47:09+02:00"), None),
    (_with(timestamp="2026-03-08 21:47:09.123456"), None),
    (_with(timestamp="2026-03-08"), None),
    (_with(timestamp=None), "missing_field"),
    (_with(device_id=...), "missing_field"),
    (_with(event_type="ERROR"), "bad_enum"),
    (_with(severity="fatal"), "bad_enum"),
    (_with(error_code=7), "bad_type"),
    ("RAW:eyJhIjoxfQ", "bad_envelope"),
    ("RAW:@@@@", "bad_envelope"),
    ("RAW:/w==", "bad_envelope"),
    (None, "bad_envelope"),
]


@pytest.mark.parametrize("payload,reason", CASES, ids=[str(i) for i in range(len(CASES))])
def test_edge_case_reason(spark, payload, reason):
    row = ingest.check_envelopes(_envelopes(spark, [payload])).select("reject_reason").first()
    assert row["reject_reason"] == reason
    data = _envelopes(spark, [payload]).first()["data"]
    assert python_check(data)[1] == reason


def test_same_instant_whatever_the_sent_form(spark):
    forms = [_with(timestamp=t) for t in ("2026-03-08T21:47:09.123Z", "2026-03-08T23:47:09.123+02:00",
                                            "2026-03-08 21:47:09.123", 1773006429.123, 1773006429123)]
    rows = ingest.flatten_events(ingest.accepted(ingest.check_envelopes(_envelopes(spark, forms)))).collect()
    assert {r["timestamp"] for r in rows} == {datetime(2026, 3, 8, 21, 47, 9, 123000)}
    assert {(r["dt"], r["hour"]) for r in rows} == {("2026-03-08", "21")}


def test_metric_values_become_doubles(spark):
    rows = ingest.flatten_events(ingest.accepted(ingest.check_envelopes(
        _envelopes(spark, [_with(metrics={"a": "2.5", "b": True, "c": False, "d": 3})])))).collect()
    assert json.loads(rows[0]["metrics_json"]) == {"a": 2.5, "b": 1.0, "c": 0.0, "d": 3.0}


def test_decoded_payload_keeps_bytes(spark):
    text = '{"message": "定期レポート  送信"}  '
    row = ingest.decode_envelopes(_envelopes(spark, [text])).first()
    assert row["payload"] == text and row["reject_reason"] is None


def test_last_arrival_wins_within_batch(spark):
    copies = [_with(message=f"copy {i}") for i in range(3)]
    env = _envelopes(spark, copies)
    flat = ingest.flatten_events(ingest.accepted(ingest.check_envelopes(env)))
    kept = ingest.dedupe_last_wins(flat, []).collect()
    assert len(kept) == 1 and kept[0]["seq"] == 2 and kept[0]["message"] == "copy 2"


def test_batch_counts_add_up(spark, mid_tables):
    checked = ingest.check_envelopes(read_table(spark, mid_tables, "envelopes")).withColumn(
        "batch_start", ingest.batch_minute())
    flat = ingest.flatten_events(ingest.accepted(checked), keep=("batch_start",))
    kept = ingest.dedupe_last_wins(flat, ["batch_start"])
    stats = ingest.ingest_stats(checked, kept, ["batch_start"]).collect()
    assert all(r["envelopes"] == r["processed"] + r["rejected"] + r["duplicates"] for r in stats)
    assert sum(r["envelopes"] for r in stats) == checked.count()


def test_encoded_rows_flatten_back(spark, small_tables):
    raw = read_table(spark, small_tables, "raw_events")
    enc = ingest.encode_envelopes(raw)
    assert enc.count() == raw.count()
    sample = enc.limit(200).collect()
    for r in sample:
        obj = json.loads(base64.b64decode(r["data"]).decode("utf-8"))
        assert set(obj) == ALLOWED
        assert r["partition_key"] == (obj["device_id"] if obj["device_id"] is not None else "unknown")


def test_encode_then_flatten_round_trip(spark, mid_tables):
    from pyspark.sql import functions as F

    raw = read_table(spark, mid_tables, "raw_events").withColumn("seq", F.monotonically_increasing_id())
    raw = raw.checkpoint(eager=True)
    env = ingest.encode_envelopes(raw, keep=("seq",)).withColumn("arrival_ts", F.current_timestamp())
    back = ingest.flatten_events(ingest.accepted(ingest.check_envelopes(env)))
    cols = ["event_id", "device_id", "timestamp", "event_type", "severity", "device_type", "facility_id",
            "firmware_version", "error_code", "message"]
    pairs = back.alias("b").join(raw.alias("r"), "seq").select(
        *[F.col(f"b.{c}").alias(f"b_{c}") for c in cols + ["metrics_json"]],
        *[F.col(f"r.{c}").alias(f"r_{c}") for c in cols + ["metrics_json"]],
    ).collect()
    assert len(pairs) > 0.9 * raw.count()
    for r in pairs:
        assert all(r[f"b_{c}"] == r[f"r_{c}"] for c in cols), r
        parsed = (lambda t: None if t is None else json.loads(t))
        assert parsed(r["b_metrics_json"]) == parsed(r["r_metrics_json"])


def test_arrival_lag_matches_exact_lags(spark, mid_tables):
    import math

    envelopes = read_table(spark, mid_tables, "envelopes")
    report = {r["arrival_hour"]: r for r in ingest.arrival_lag(ingest.check_envelopes(envelopes)).collect()}
    lags: dict = {}
    for r in envelopes.select("data", "arrival_ts").collect():
        if python_check(r["data"])[1] is not None:
            continue
        obj = json.loads(base64.b64decode(r["data"]).decode("utf-8"))
        arrival = r["arrival_ts"]
        lag = (arrival - python_time(obj["timestamp"]).replace(tzinfo=None)).total_seconds()
        lags.setdefault(arrival.replace(minute=0, second=0, microsecond=0), []).append(lag)
    assert report.keys() == lags.keys()
    for hour, values in lags.items():
        values.sort()
        row = report[hour]
        assert row["messages"] == len(values)
        assert math.isclose(row["max_lag_seconds"], values[-1], abs_tol=1e-6)
        assert math.isclose(row["late_share"], sum(v > 1800 for v in values) / len(values))
        for q, col in ((0.5, "p50_lag_seconds"), (0.95, "p95_lag_seconds"), (0.99, "p99_lag_seconds")):
            assert values[0] - 1e-6 <= row[col] <= values[-1] + 1e-6
            rank = sum(v <= row[col] + 1e-6 for v in values)
            assert rank >= math.ceil(q * len(values)) - max(1, len(values) // 10_000)
