"""Table schemas and the closed event schema of wire messages.

Every table the library reads or writes has one explicit ``StructType`` here, so
scans never infer types (inference would turn the ``dt``/``hour`` folder names
into a date and an integer).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Allowed values of the two enumerated event fields (case-sensitive).
EVENT_TYPES = ("info", "warning", "error", "metric")
SEVERITIES = ("debug", "info", "warning", "error", "critical")

# Wire fields that must be present and non-null, then the optional ones.
REQUIRED_FIELDS = (
    "event_id",
    "device_id",
    "timestamp",
    "event_type",
    "severity",
    "device_type",
    "facility_id",
    "firmware_version",
)
OPTIONAL_FIELDS = ("error_code", "message", "metrics")
ALLOWED_FIELDS = REQUIRED_FIELDS + OPTIONAL_FIELDS

# Wire fields that must hold JSON strings when present and non-null.
STRING_FIELDS = tuple(f for f in REQUIRED_FIELDS if f != "timestamp") + ("error_code", "message")

# Reject reasons, in the order they are tested; the first that applies wins.
REJECT_REASONS = (
    "bad_envelope",
    "bad_json",
    "unknown_field",
    "missing_field",
    "bad_type",
    "bad_enum",
    "bad_timestamp",
    "bad_metrics",
)

# The eleven event columns of the raw zone, in table order.
RAW_EVENT_COLUMNS = (
    "event_id",
    "device_id",
    "timestamp",
    "event_type",
    "severity",
    "device_type",
    "facility_id",
    "firmware_version",
    "error_code",
    "message",
    "metrics_json",
)
PARTITION_COLUMNS = ("dt", "hour")

# Staging columns: the raw columns with ``timestamp`` renamed ``event_ts``.
CLEAN_COLUMNS = tuple("event_ts" if c == "timestamp" else c for c in RAW_EVENT_COLUMNS)

_S = T.StringType()
_TS = T.TimestampType()
_L = T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_EVENTS = _struct(
    *[(c, _TS if c == "timestamp" else _S) for c in RAW_EVENT_COLUMNS],
    ("dt", _S),
    ("hour", _S),
)

EVENTS_CLEAN = _struct(*[(c, _TS if c == "event_ts" else _S) for c in CLEAN_COLUMNS])

ENVELOPES = _struct(("data", _S), ("partition_key", _S), ("seq", _L), ("arrival_ts", _TS))

QUARANTINE = _struct(
    ("data", _S),
    ("partition_key", _S),
    ("seq", _L),
    ("arrival_ts", _TS),
    ("reject_reason", _S),
    ("batch_start", _TS),
)

BACKFILL_LINES = _struct(("source_file", _S), ("line_no", _L), ("line", _S))

DIM_DEVICES = _struct(
    ("device_sk", _L),
    ("device_id", _S),
    ("firmware_version", _S),
    ("facility_id", _S),
    ("valid_from", _TS),
    ("valid_to", _TS),
    ("is_current", T.BooleanType()),
)

INGEST_METRICS = _struct(
    ("batch_id", _L),
    ("batch_ts", _TS),
    ("processed", _L),
    ("rejected", _L),
    ("duplicates", _L),
    ("groups", _L),
    ("errors", _L),
)

PIPELINE_RUNS = _struct(
    ("run_id", _S),
    ("started_at", _TS),
    ("ended_at", _TS),
    ("raw_records_read", _L),
    ("clean_records_written", _L),
    ("rejected_records", _L),
    ("status", _S),
    ("failure_reason", _S),
)

DLQ_DEPTH_SAMPLES = _struct(("sample_ts", _TS), ("depth", _L))

# Listing of the raw zone's files.
RAW_FILES = _struct(("path", _S), ("dt", _S), ("hour", _S), ("row_count", _L), ("size_bytes", _L), ("written_at", _TS))

# Schemas of the tables a tables folder holds, by table name.
TABLE_SCHEMAS = {
    "raw_events": RAW_EVENTS,
    "envelopes": ENVELOPES,
    "backfill_lines": BACKFILL_LINES,
    "device_versions": DIM_DEVICES,
    "ingest_metrics": INGEST_METRICS,
    "etl_runs": PIPELINE_RUNS,
    "dlq_depth_samples": DLQ_DEPTH_SAMPLES,
    "raw_files": RAW_FILES,
}
