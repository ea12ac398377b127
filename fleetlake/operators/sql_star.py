"""DuckDB statements of the star schema results, for checking the Spark jobs."""

from fleetlake.operators.sql_staging import AS_OF, CLEAN_CTE, FILTERED_CTE, RAW_CTE

LATEST_CTE = """latest AS (
  SELECT device_id, firmware_version, facility_id, event_ts AS last_event_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY event_ts DESC, event_id DESC) AS rn
    FROM clean
  ) WHERE rn = 1
)"""

STORED_CTE = """stored AS (
  SELECT device_sk, device_id, firmware_version, facility_id,
         timezone('UTC', valid_from) AS valid_from, timezone('UTC', valid_to) AS valid_to, is_current
  FROM device_versions
)"""


def _merge_ctes(keep_absent: bool) -> str:
    absent_rule = "" if keep_absent else "AND l_id IS NOT NULL"
    return f"""joined AS (
  SELECT c.*, l.device_id AS l_id, l.firmware_version AS l_fw, l.facility_id AS l_fac
  FROM (SELECT * FROM stored WHERE is_current) c
  FULL OUTER JOIN latest l ON c.device_id = l.device_id
),
compared AS (
  SELECT *, (firmware_version IS NOT DISTINCT FROM l_fw AND facility_id IS NOT DISTINCT FROM l_fac) AS same
  FROM joined
),
carried AS (
  SELECT device_sk, device_id, firmware_version, facility_id, valid_from,
         CASE WHEN l_id IS NOT NULL AND NOT same THEN {AS_OF} ELSE valid_to END AS valid_to,
         CASE WHEN l_id IS NOT NULL AND NOT same THEN false ELSE is_current END AS is_current
  FROM compared WHERE device_sk IS NOT NULL {absent_rule}
),
opened AS (
  SELECT l_id AS device_id, l_fw AS firmware_version, l_fac AS facility_id
  FROM compared WHERE l_id IS NOT NULL AND (device_sk IS NULL OR NOT same)
),
new_rows AS (
  SELECT (SELECT coalesce(max(device_sk), 0) FROM stored) + row_number() OVER (ORDER BY device_id) AS device_sk,
         device_id, firmware_version, facility_id, {AS_OF} AS valid_from,
         CAST(NULL AS TIMESTAMP) AS valid_to, true AS is_current
  FROM opened
),
dim AS (
  SELECT * FROM stored WHERE NOT is_current
  UNION ALL SELECT * FROM carried
  UNION ALL SELECT * FROM new_rows
)"""


FACTS_CTES = """facts AS (
  SELECT c.event_id, d.device_sk, c.event_ts, c.event_type, c.severity, c.metrics_json
  FROM clean c JOIN dim d ON d.device_id = c.device_id AND d.is_current
),
errors AS (
  SELECT c.event_id, d.device_sk, c.event_ts, c.error_code, c.message
  FROM clean c JOIN dim d ON d.device_id = c.device_id AND d.is_current
  WHERE c.event_type = 'error'
)"""

# Everything from raw rows to both facts, keeping absent devices.
STAR_CTES = f"{RAW_CTE}, {FILTERED_CTE}, {CLEAN_CTE}, {LATEST_CTE}, {STORED_CTE}, {_merge_ctes(True)}, {FACTS_CTES}"

# Facility dimension.
DIM_FACILITIES_SQL = f"""WITH {RAW_CTE}, {FILTERED_CTE}, {CLEAN_CTE}
SELECT row_number() OVER (ORDER BY facility_id)::BIGINT AS facility_sk, facility_id,
       substring(facility_id, 5, 2) AS region
FROM (SELECT DISTINCT facility_id FROM clean)"""

# Firmware dimension.
DIM_FIRMWARE_SQL = f"""WITH {RAW_CTE}, {FILTERED_CTE}, {CLEAN_CTE}
SELECT row_number() OVER (ORDER BY version)::BIGINT AS firmware_sk, version, first_observed
FROM (SELECT firmware_version AS version, min(event_ts) AS first_observed FROM clean GROUP BY 1)"""

# Each device's newest state.
LATEST_DEVICE_STATE_SQL = f"WITH {RAW_CTE}, {FILTERED_CTE}, {CLEAN_CTE}, {LATEST_CTE} SELECT * FROM latest"

# The merged device dimension, keeping absent devices.
SCD2_MERGE_SQL = f"WITH {STAR_CTES} SELECT * FROM dim"

# The merged device dimension, dropping current rows of absent devices.
SCD2_MERGE_DROP_ABSENT_SQL = (
    f"WITH {RAW_CTE}, {FILTERED_CTE}, {CLEAN_CTE}, {LATEST_CTE}, {STORED_CTE}, {_merge_ctes(False)} "
    "SELECT * FROM dim"
)

# Event fact.
FCT_EVENTS_SQL = f"WITH {STAR_CTES} SELECT * FROM facts"

# Error fact.
FCT_ERRORS_SQL = f"WITH {STAR_CTES} SELECT * FROM errors"

# Published dimension: its name and row count.
PUBLISH_SNAPSHOT_SQL = f"WITH {STAR_CTES} SELECT 'dim_devices' AS table_name, count(*)::BIGINT AS row_count FROM dim"

# Versions valid at the default point in time.
DEVICE_STATE_AS_OF_SQL = f"""WITH {STORED_CTE}
SELECT device_sk, device_id, firmware_version, facility_id, valid_from
FROM stored
WHERE valid_from <= TIMESTAMP '2026-03-05 12:00:00'
  AND (valid_to IS NULL OR TIMESTAMP '2026-03-05 12:00:00' < valid_to)"""

# Consecutive version pairs of each device.
DEVICE_VERSION_CHANGES_SQL = f"""WITH {STORED_CTE}
SELECT device_id, changed_at, old_firmware, new_firmware, old_facility, new_facility FROM (
  SELECT device_id, valid_from AS changed_at,
         lag(firmware_version) OVER w AS old_firmware, firmware_version AS new_firmware,
         lag(facility_id) OVER w AS old_facility, facility_id AS new_facility,
         row_number() OVER w AS pos
  FROM stored
  WINDOW w AS (PARTITION BY device_id ORDER BY valid_from, device_sk)
) WHERE pos > 1"""

# Runs of events of a device with the same firmware and facility, in order of event time.
DEVICE_HISTORY_BY_EVENT_TIME_SQL = f"""WITH {RAW_CTE}, {FILTERED_CTE}, {CLEAN_CTE},
named AS (
  SELECT lower(trim(device_id, ' ')) AS device_id, lower(trim(firmware_version, ' ')) AS firmware_version,
         lower(trim(facility_id, ' ')) AS facility_id, event_ts, event_id, event_type
  FROM clean
),
marked AS (
  SELECT *, coalesce((firmware_version, facility_id) <> (lag(firmware_version) OVER w, lag(facility_id) OVER w), true) AS opens
  FROM named WINDOW w AS (PARTITION BY device_id ORDER BY event_ts, event_id)
),
numbered AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY device_id ORDER BY event_ts, event_id ROWS UNBOUNDED PRECEDING)::BIGINT AS version_no
  FROM marked
),
versions AS (
  SELECT device_id, version_no, firmware_version, facility_id, min(event_ts) AS valid_from, count(*)::BIGINT AS event_count,
         count(*) FILTER (WHERE event_type = 'error')::BIGINT AS error_count
  FROM numbered GROUP BY ALL
)
SELECT device_id, version_no, firmware_version, facility_id, valid_from,
       lead(valid_from) OVER (PARTITION BY device_id ORDER BY version_no) AS valid_to, event_count, error_count
FROM versions"""
