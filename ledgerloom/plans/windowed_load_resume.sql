-- Expected rows of the query of the same name, in DuckDB SQL over the
-- tables card_txn, merchant_target, copy_lines and audit_log.
-- The 105 weekly windows from 2024-01-01 to 2026-01-01; a window with a
-- SUCCESS row of the weekly job for exactly its bounds is skipped.
WITH w AS (
  SELECT CAST(DATE '2024-01-01' + CAST(i * 7 AS INTEGER) AS DATE) AS window_start,
         least(CAST(DATE '2024-01-01' + CAST(i * 7 + 7 AS INTEGER) AS DATE), DATE '2026-01-01') AS window_end
  FROM range(0, 105) AS r(i)
),
done AS (
  SELECT DISTINCT window_start, window_end FROM audit_log
  WHERE job_name = 'card_merchants_windowed' AND upper(trim(run_status)) = 'SUCCESS'
)
SELECT w.window_start, w.window_end,
  CASE WHEN d.window_start IS NULL THEN 'loaded' ELSE 'skipped' END AS action
FROM w LEFT JOIN done d ON d.window_start = w.window_start AND d.window_end = w.window_end
