-- Expected rows of the query of the same name, in DuckDB SQL over the
-- tables card_txn, merchant_target, copy_lines and audit_log.
-- The 105 weekly windows from 2024-01-01 to 2026-01-01 with the runs the weekly job
-- logged for exactly their bounds (repeated log rows once) and the resulting state.
WITH w AS (
  SELECT CAST(DATE '2024-01-01' + CAST(i * 7 AS INTEGER) AS DATE) AS window_start,
         least(CAST(DATE '2024-01-01' + CAST(i * 7 + 7 AS INTEGER) AS DATE), DATE '2026-01-01') AS window_end
  FROM range(0, 105) AS r(i)
),
a AS (
  SELECT DISTINCT * FROM audit_log WHERE job_name = 'card_merchants_windowed'
),
r AS (
  SELECT window_start, window_end,
    count(*) FILTER (WHERE upper(trim(run_status)) = 'SUCCESS') AS success_runs,
    count(*) FILTER (WHERE upper(trim(run_status)) = 'FAILED') AS failed_runs,
    count(*) FILTER (WHERE upper(trim(run_status)) = 'RUNNING') AS running_runs,
    CAST(max(final_ts) FILTER (WHERE upper(trim(run_status)) = 'SUCCESS') AS TIMESTAMP) AS last_success_ts
  FROM a GROUP BY window_start, window_end
)
SELECT w.window_start, w.window_end,
  coalesce(r.success_runs, 0) AS success_runs,
  coalesce(r.failed_runs, 0) AS failed_runs,
  coalesce(r.running_runs, 0) AS running_runs,
  r.last_success_ts,
  CASE WHEN coalesce(r.success_runs, 0) > 0 THEN 'loaded'
       WHEN coalesce(r.failed_runs, 0) > 0 THEN 'failed'
       WHEN coalesce(r.running_runs, 0) > 0 THEN 'running'
       ELSE 'never' END AS state
FROM w LEFT JOIN r ON r.window_start = w.window_start AND r.window_end = w.window_end
