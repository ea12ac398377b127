"""DuckDB statements of the pipeline health results, for checking the Spark jobs."""

from fleetlake.operators.sql_staging import AS_OF
from fleetlake.operators.sql_star import STAR_CTES

_RUNS_CTE = """runs AS (
  SELECT run_id, timezone('UTC', started_at) AS started_at, timezone('UTC', ended_at) AS ended_at,
         raw_records_read, clean_records_written, rejected_records, status, failure_reason
  FROM etl_runs
)"""

_METRICS_CTE = """m AS (
  SELECT make_timestamp((floor(epoch_us(timezone('UTC', batch_ts)) / 300000000) * 300000000)::BIGINT) AS window_start,
         processed, rejected, errors
  FROM ingest_metrics
)"""

# Staging versus event fact counts.
RECONCILE_COUNTS_SQL = f"""WITH {STAR_CTES},
c AS (SELECT (SELECT count(*) FROM clean)::BIGINT AS staging, (SELECT count(*) FROM facts)::BIGINT AS curated)
SELECT staging, curated,
       CASE WHEN staging = 0 THEN 0.0 ELSE abs(staging - curated)::DOUBLE / staging END AS delta,
       0.05::DOUBLE AS threshold,
       (CASE WHEN staging = 0 THEN 0.0 ELSE abs(staging - curated)::DOUBLE / staging END) <= 0.05 AS ok
FROM c"""

# Run that started last.
LATEST_ETL_RUN_SQL = f"""WITH {_RUNS_CTE}
SELECT DISTINCT * FROM runs ORDER BY started_at DESC, run_id DESC LIMIT 1"""

# Newest successful run.
LAST_SUCCESSFUL_RUN_SQL = f"""WITH {_RUNS_CTE}
SELECT DISTINCT * FROM runs WHERE status = 'success' ORDER BY started_at DESC, run_id DESC LIMIT 1"""

# Run results per five minutes of end time.
RUN_OUTCOMES_SQL = f"""WITH {_RUNS_CTE},
d AS (SELECT DISTINCT run_id, ended_at, status FROM runs)
SELECT make_timestamp((floor(epoch_us(ended_at) / 300000000) * 300000000)::BIGINT) AS window_start,
       count(*) FILTER (WHERE status = 'success')::BIGINT AS succeeded,
       count(*) FILTER (WHERE status = 'failed')::BIGINT AS failed
FROM d GROUP BY 1 ORDER BY 1"""

# Ingest counters per five minutes.
INGEST_OUTCOMES_SQL = f"""WITH {_METRICS_CTE}
SELECT window_start, count(*)::BIGINT AS invocations, sum(errors)::BIGINT AS errors,
       sum(processed)::BIGINT AS processed, sum(rejected)::BIGINT AS rejected
FROM m GROUP BY 1 ORDER BY 1"""

# Five-minute reject alarm.
REJECT_ALARM_SQL = f"""WITH {_METRICS_CTE}
SELECT window_start, sum(rejected)::BIGINT AS rejected, sum(rejected) > 50 AS breaching
FROM m GROUP BY 1 ORDER BY 1"""

# Newest one-minute maximum depth of the last fifteen minutes.
DEAD_LETTER_DEPTH_SQL = f"""WITH s AS (
  SELECT timezone('UTC', sample_ts) AS ts, depth FROM dlq_depth_samples
),
w AS (
  SELECT date_trunc('minute', ts) AS minute, max(depth) AS depth FROM s
  WHERE ts >= {AS_OF} - INTERVAL 15 MINUTE AND ts <= {AS_OF}
  GROUP BY 1
)
SELECT coalesce((SELECT depth FROM w ORDER BY minute DESC LIMIT 1), 0)::BIGINT AS depth"""

DEAD_LETTER_BACKLOG_SQL = """
WITH minutes AS (
  SELECT date_trunc('minute', batch_ts) AS sample_ts, sum(rejected) AS rejected
  FROM (SELECT DISTINCT * FROM ingest_metrics) GROUP BY 1
)
SELECT sample_ts, CAST(sum(rejected) OVER (ORDER BY sample_ts) AS BIGINT) AS depth FROM minutes ORDER BY sample_ts
"""
