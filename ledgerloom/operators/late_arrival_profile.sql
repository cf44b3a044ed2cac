-- Expected rows of the query of the same name, in DuckDB SQL over the
-- tables card_txn, merchant_target, copy_lines and audit_log.
SELECT CAST(datediff('day', transaction_posted_dt, record_load_date) AS INTEGER) AS lag_days,
  count(*) AS row_cnt,
  CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
FROM card_txn
WHERE transaction_posted_dt IS NOT NULL AND record_load_date IS NOT NULL
GROUP BY 1
