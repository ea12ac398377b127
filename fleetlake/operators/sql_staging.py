"""DuckDB statements of the staging results, for checking the Spark jobs.

They run over the tables registered as views under their names, at the default
report instant, and state the results independently of the DataFrame code.
Times are converted to naive UTC first.
"""

# The default report instant and the latest accepted event time (one hour later).
AS_OF = "TIMESTAMP '2026-03-16 00:00:00'"
LATEST_ACCEPTED = "TIMESTAMP '2026-03-16 01:00:00'"

RAW_CTE = """raw AS (
  SELECT event_id, device_id, timezone('UTC', "timestamp") AS "timestamp", event_type, severity,
         device_type, facility_id, firmware_version, error_code, message, metrics_json, dt, hour
  FROM raw_events
)"""

FILTERED_CTE = f"""filtered AS (
  SELECT event_id, device_id, "timestamp" AS event_ts, event_type, severity, device_type,
         facility_id, firmware_version, error_code, message, metrics_json
  FROM raw
  WHERE event_id IS NOT NULL AND device_id IS NOT NULL AND "timestamp" IS NOT NULL
    AND event_type IS NOT NULL AND severity IS NOT NULL AND device_type IS NOT NULL
    AND facility_id IS NOT NULL AND firmware_version IS NOT NULL
    AND "timestamp" <= {LATEST_ACCEPTED}
)"""

CLEAN_ORDER = """event_ts, device_id NULLS LAST, event_type NULLS LAST, severity NULLS LAST,
    device_type NULLS LAST, facility_id NULLS LAST, firmware_version NULLS LAST,
    error_code NULLS LAST, message NULLS LAST, metrics_json NULLS LAST"""

CLEAN_CTE = f"""clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY {CLEAN_ORDER}) AS rn
    FROM filtered
  ) WHERE rn = 1
)"""

# Raw rows staging accepts.
FILTER_VALID_EVENTS_SQL = f"WITH {RAW_CTE}, {FILTERED_CTE} SELECT * FROM filtered"

# The staging table: one row per event_id, earliest copy first.
EVENTS_CLEAN_SQL = f"WITH {RAW_CTE}, {FILTERED_CTE}, {CLEAN_CTE} SELECT * FROM clean"

# Raw rows counted by what staging does with them.
STAGING_DROP_COUNTS_SQL = f"""WITH {RAW_CTE},
staged AS (
  SELECT *, CASE
    WHEN event_id IS NULL OR device_id IS NULL OR "timestamp" IS NULL OR event_type IS NULL
      OR severity IS NULL OR device_type IS NULL OR facility_id IS NULL OR firmware_version IS NULL
      THEN 'missing_required'
    WHEN "timestamp" > {LATEST_ACCEPTED} THEN 'future'
    ELSE 'valid' END AS stage
  FROM raw
),
ranked AS (
  SELECT stage, row_number() OVER (
    PARTITION BY stage, event_id
    ORDER BY "timestamp", device_id NULLS LAST, event_type NULLS LAST, severity NULLS LAST,
      device_type NULLS LAST, facility_id NULLS LAST, firmware_version NULLS LAST,
      error_code NULLS LAST, message NULLS LAST, metrics_json NULLS LAST) AS rn
  FROM staged
)
SELECT CASE WHEN stage <> 'valid' THEN stage WHEN rn = 1 THEN 'kept' ELSE 'duplicate' END AS outcome,
       count(*)::BIGINT AS row_count
FROM ranked GROUP BY 1"""

# Raw rows whose folder differs from their UTC date and hour.
MISFILED_RAW_ROWS_SQL = f"""WITH {RAW_CTE}
SELECT event_id, "timestamp", dt, hour,
       strftime("timestamp", '%Y-%m-%d') AS expected_dt, strftime("timestamp", '%H') AS expected_hour
FROM raw
WHERE "timestamp" IS NOT NULL
  AND (dt <> strftime("timestamp", '%Y-%m-%d') OR hour <> strftime("timestamp", '%H'))"""

# Hourly counts over all of staging (no lookback).
HOURLY_CLEAN_COUNTS_SQL = f"""WITH {RAW_CTE}, {FILTERED_CTE}, {CLEAN_CTE}
SELECT date_trunc('hour', event_ts) AS hour_bucket, count(*)::BIGINT AS event_count,
       count(*) FILTER (WHERE event_type = 'error')::BIGINT AS error_count
FROM clean GROUP BY 1 ORDER BY 1"""
