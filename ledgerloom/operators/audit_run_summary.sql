-- Expected rows of the query of the same name, in DuckDB SQL over the
-- tables card_txn, merchant_target, copy_lines and audit_log.
WITH a AS (SELECT DISTINCT * FROM audit_log)
SELECT job_name,
  count(*) AS runs,
  count(*) FILTER (WHERE upper(trim(run_status)) = 'SUCCESS') AS successes,
  count(*) FILTER (WHERE upper(trim(run_status)) = 'FAILED') AS failures,
  count(*) FILTER (WHERE final_ts IS NULL) AS unfinished,
  CAST(max(final_ts) FILTER (WHERE upper(trim(run_status)) = 'SUCCESS') AS TIMESTAMP) AS last_success_ts,
  CAST(sum(record_count_diff) FILTER (WHERE upper(trim(run_status)) = 'SUCCESS') AS BIGINT) AS rows_added
FROM a GROUP BY job_name
