"""DuckDB statements of the fleet metrics, for checking the Spark jobs."""

from fleetlake.operators.sql_staging import AS_OF, CLEAN_CTE, FILTERED_CTE, RAW_CTE
from fleetlake.operators.sql_star import STAR_CTES

_DAY = f"{AS_OF} - INTERVAL 1 DAY"
_WEEK = f"{AS_OF} - INTERVAL 7 DAY"

_RATES_CTE = f"""rates AS (
  SELECT d.device_id, count(*)::BIGINT AS total_events,
         count(*) FILTER (WHERE f.event_type = 'error')::BIGINT AS error_count,
         (count(*) FILTER (WHERE f.event_type = 'error'))::DOUBLE / count(*) AS error_rate
  FROM facts f JOIN dim d ON d.device_sk = f.device_sk
  WHERE f.event_ts >= {_DAY}
  GROUP BY d.device_id
)"""

_MTBE_CTE = f"""gaps AS (
  SELECT e.device_sk,
         floor(epoch(e.event_ts))::BIGINT
           - floor(epoch(lag(e.event_ts) OVER (PARTITION BY e.device_sk ORDER BY e.event_ts)))::BIGINT AS gap
  FROM errors e WHERE e.event_ts >= {_WEEK}
),
mtbe AS (
  SELECT d.device_id, count(g.gap)::BIGINT AS error_gaps, avg(g.gap)::DOUBLE AS mtbe_seconds
  FROM gaps g JOIN dim d ON d.device_sk = g.device_sk
  WHERE g.gap IS NOT NULL
  GROUP BY d.device_id
)"""

# Last-day error share per device.
ERROR_RATE_BY_DEVICE_SQL = f"WITH {STAR_CTES}, {_RATES_CTE} SELECT * FROM rates ORDER BY error_rate DESC"

# Ten most frequent codes of the week.
TOP_ERROR_CODES_SQL = f"""WITH {STAR_CTES}
SELECT error_code, count(*)::BIGINT AS error_count
FROM errors WHERE event_ts >= {_WEEK}
GROUP BY error_code ORDER BY error_count DESC, error_code ASC NULLS LAST LIMIT 10"""

# Mean seconds between consecutive errors per device.
MTBE_PER_DEVICE_SQL = f"WITH {STAR_CTES}, {_MTBE_CTE} SELECT * FROM mtbe ORDER BY mtbe_seconds"

# Current devices without events in the last thirty minutes.
SILENT_DEVICES_SQL = f"""WITH {STAR_CTES}
SELECT d.device_id, d.facility_id, d.firmware_version
FROM dim d
WHERE d.is_current
  AND NOT EXISTS (SELECT 1 FROM facts f WHERE f.device_sk = d.device_sk
                  AND f.event_ts >= {AS_OF} - INTERVAL 30 MINUTE)
ORDER BY d.device_id"""

# Week error share per firmware version of the dimension row.
FIRMWARE_COHORT_ERRORS_SQL = f"""WITH {STAR_CTES}
SELECT d.firmware_version, count(*)::BIGINT AS total_events,
       count(*) FILTER (WHERE f.event_type = 'error')::BIGINT AS error_count,
       (count(*) FILTER (WHERE f.event_type = 'error'))::DOUBLE / count(*) AS error_rate
FROM facts f JOIN dim d ON d.device_sk = f.device_sk
WHERE f.event_ts >= {_WEEK}
GROUP BY d.firmware_version ORDER BY error_rate DESC"""

# Hours in which a device had over three sample deviations more errors than in its mean hour.
ANOMALY_ERROR_BURST_SQL = f"""WITH {STAR_CTES}
SELECT dim.device_id, date_trunc('hour', errors.event_ts) AS hour_bucket, count(*)::BIGINT AS error_count,
       (avg(count(*)) OVER same_device)::DOUBLE AS mean_errors,
       (stddev_samp(count(*)) OVER same_device)::DOUBLE AS std_errors
FROM errors JOIN dim USING (device_sk)
WHERE errors.event_ts >= {_WEEK}
GROUP BY device_sk, dim.device_id, hour_bucket
WINDOW same_device AS (PARTITION BY device_sk)
QUALIFY std_errors > 0 AND (error_count - mean_errors) / std_errors > 3
ORDER BY hour_bucket DESC, error_count DESC"""

# Headline tile of the last day.
OVERVIEW_TOTALS_SQL = f"""WITH {STAR_CTES}
SELECT count(*)::BIGINT AS total_events, count(DISTINCT device_sk)::BIGINT AS active_devices,
       coalesce((count(*) FILTER (WHERE event_type = 'error'))::DOUBLE / nullif(count(*), 0), 0.0) AS error_rate
FROM facts WHERE event_ts >= {_DAY}"""

_HOURLY_CTE = f"""hourly AS (
  SELECT date_trunc('hour', event_ts) AS hour_bucket, count(*)::BIGINT AS event_count,
         count(*) FILTER (WHERE event_type = 'error')::BIGINT AS error_count
  FROM facts WHERE event_ts >= {_WEEK} GROUP BY 1
)"""

# Hourly counts of the week.
EVENTS_PER_HOUR_SQL = f"WITH {STAR_CTES}, {_HOURLY_CTE} SELECT * FROM hourly ORDER BY hour_bucket"

# Hourly counts in long form.
HOURLY_SERIES_LONG_SQL = f"""WITH {STAR_CTES}, {_HOURLY_CTE}
SELECT hour_bucket, 'event_count' AS series, event_count AS count FROM hourly
UNION ALL
SELECT hour_bucket, 'error_count' AS series, error_count AS count FROM hourly
ORDER BY hour_bucket, series"""

# The fifty newest errors of the week.
RECENT_ERRORS_SQL = f"""WITH {STAR_CTES}
SELECT e.event_id, e.event_ts, d.device_id, e.error_code, e.message
FROM errors e JOIN dim d ON d.device_sk = e.device_sk
WHERE e.event_ts >= {_WEEK}
ORDER BY e.event_ts DESC, e.event_id ASC LIMIT 50"""

# Error rate beside mean time between errors.
DEVICE_HEALTH_SQL = f"""WITH {STAR_CTES}, {_RATES_CTE}, {_MTBE_CTE}
SELECT coalesce(r.device_id, m.device_id) AS device_id, r.total_events, r.error_count, r.error_rate,
       m.error_gaps, m.mtbe_seconds
FROM rates r FULL OUTER JOIN mtbe m ON r.device_id = m.device_id"""

# Current devices with their newest event time and minutes since the run.
DEVICE_LAST_SEEN_SQL = f"""WITH {STAR_CTES},
newest AS (SELECT device_sk, max(event_ts) AS last_event_ts FROM facts GROUP BY 1)
SELECT d.device_id, d.facility_id, d.firmware_version, n.last_event_ts,
       (epoch_us({AS_OF}) - epoch_us(n.last_event_ts)) / 60000000.0 AS minutes_since
FROM dim d LEFT JOIN newest n ON n.device_sk = d.device_sk
WHERE d.is_current
ORDER BY minutes_since DESC NULLS FIRST, d.device_id"""

# Error rates in the week before and after each firmware transition.
FIRMWARE_UPGRADE_EFFECT_SQL = f"""WITH {STAR_CTES},
changes AS (
  SELECT device_id, changed_at, old_firmware, new_firmware FROM (
    SELECT device_id, valid_from AS changed_at,
           lag(firmware_version) OVER w AS old_firmware, firmware_version AS new_firmware,
           row_number() OVER w AS pos
    FROM dim WINDOW w AS (PARTITION BY device_id ORDER BY valid_from, device_sk)
  ) WHERE pos > 1 AND old_firmware IS DISTINCT FROM new_firmware
),
per_change AS (
  SELECT c.device_id, c.changed_at, c.old_firmware, c.new_firmware,
         count(f.event_id) FILTER (WHERE f.event_ts < c.changed_at) AS events_before,
         count(f.event_id) FILTER (WHERE f.event_ts < c.changed_at AND f.event_type = 'error') AS errors_before,
         count(f.event_id) FILTER (WHERE f.event_ts >= c.changed_at) AS events_after,
         count(f.event_id) FILTER (WHERE f.event_ts >= c.changed_at AND f.event_type = 'error') AS errors_after
  FROM changes c
  LEFT JOIN (SELECT f.*, d.device_id FROM facts f JOIN dim d ON d.device_sk = f.device_sk) f
    ON f.device_id = c.device_id AND f.event_ts >= c.changed_at - INTERVAL 7 DAY
   AND f.event_ts < c.changed_at + INTERVAL 7 DAY
  GROUP BY 1, 2, 3, 4
)
SELECT old_firmware, new_firmware, count(*)::BIGINT AS upgrades,
       sum(events_before)::BIGINT AS events_before, sum(errors_before)::BIGINT AS errors_before,
       sum(events_after)::BIGINT AS events_after, sum(errors_after)::BIGINT AS errors_after,
       sum(errors_before)::DOUBLE / nullif(sum(events_before), 0) AS error_rate_before,
       sum(errors_after)::DOUBLE / nullif(sum(events_after), 0) AS error_rate_after
FROM per_change GROUP BY 1, 2 ORDER BY 1, 2"""

# Silences of over thirty minutes, from each event to the next of its device.
DEVICE_OUTAGES_SQL = f"""WITH {RAW_CTE}, {FILTERED_CTE}, {CLEAN_CTE}
SELECT device_id, event_ts AS silent_from,
       lead(event_ts) OVER (PARTITION BY device_id ORDER BY event_ts) AS resumed_at
FROM clean WHERE event_ts >= {_WEEK}
QUALIFY coalesce(resumed_at, {AS_OF}) - event_ts > INTERVAL 30 MINUTE"""

# Errors of a device at most five minutes apart, as one row.
ERROR_INCIDENTS_SQL = f"""WITH {RAW_CTE}, {FILTERED_CTE}, {CLEAN_CTE},
marked AS (
  SELECT *, coalesce(event_ts - lag(event_ts) OVER (PARTITION BY device_id ORDER BY event_ts) > INTERVAL 5 MINUTE, true) AS opens
  FROM clean WHERE event_type = 'error'
),
numbered AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY device_id ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS incident FROM marked
)
SELECT device_id, min(event_ts) AS started_at, max(event_ts) AS ended_at, count(*)::BIGINT AS error_count,
       count(DISTINCT error_code)::BIGINT AS code_count
FROM numbered GROUP BY device_id, incident"""

# Numbers in metrics_json per device, hour and key.
DEVICE_METRICS_HOURLY_SQL = f"""WITH {RAW_CTE}, {FILTERED_CTE}, {CLEAN_CTE},
sent AS (
  SELECT c.device_id, date_trunc('hour', c.event_ts) AS hour_bucket, e.key AS metric, e.value::VARCHAR::DOUBLE AS v
  FROM (SELECT * FROM clean WHERE CASE WHEN json_valid(metrics_json) THEN json_type(metrics_json) = 'OBJECT' END) c,
       json_each(c.metrics_json) e
  WHERE e.type IN ('UBIGINT', 'BIGINT', 'DOUBLE')
)
SELECT device_id, hour_bucket, metric, count(*)::BIGINT AS readings, min(v) AS min_value, max(v) AS max_value,
       avg(v) AS mean_value
FROM sent GROUP BY ALL"""
