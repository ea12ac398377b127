"""DuckDB statements of ingest and raw-zone results, for checking the Spark jobs."""

# Every raw row unchanged (repeats kept), times in naive UTC.
RAW_EVENTS_ROWS_SQL = """SELECT event_id, device_id, timezone('UTC', "timestamp") AS "timestamp", event_type, severity,
       device_type, facility_id, firmware_version, error_code, message, metrics_json, dt, hour
FROM raw_events"""

# Base64 payloads decoded to UTF-8 text, or rejected as bad envelopes.
DECODE_ENVELOPES_SQL = """WITH d AS (
  SELECT seq,
         CASE WHEN data IS NOT NULL AND length(data) % 4 = 0 AND regexp_full_match(data, '[A-Za-z0-9+/]*={0,2}')
              THEN TRY(decode(from_base64(data))) END AS payload
  FROM envelopes
)
SELECT seq, payload, CASE WHEN payload IS NULL THEN 'bad_envelope' END AS reject_reason FROM d"""
