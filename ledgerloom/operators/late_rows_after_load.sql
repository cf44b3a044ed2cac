-- Expected rows of the query of the same name, in DuckDB SQL over the
-- tables card_txn, merchant_target, copy_lines and audit_log.
-- Weekly windows from 2024-01-01 that the weekly job loaded successfully, with the
-- valid rows posted in each and those loaded on a day after its last successful load.
WITH w AS (
  SELECT window_start, window_end, CAST(max(final_ts) AS TIMESTAMP) AS last_load_ts
  FROM audit_log
  WHERE job_name = 'card_merchants_windowed' AND upper(trim(run_status)) = 'SUCCESS'
  GROUP BY window_start, window_end
  HAVING window_start IS NOT NULL
     AND window_end > window_start AND window_end <= CAST(window_start + 7 AS DATE)
     AND datediff('day', DATE '2024-01-01', window_start) % 7 = 0
),
f AS (
  SELECT CAST(DATE '2024-01-01' + CAST(floor(datediff('day', DATE '2024-01-01', transaction_posted_dt) / 7) * 7 AS INTEGER) AS DATE) AS window_start,
    transaction_posted_dt, record_load_date, usd_amt
  FROM card_txn
  WHERE merchant_nbr IS NOT NULL AND merchant_nbr <> '000000000000000'
    AND merchant_sic_cde IS NOT NULL AND merchant_sic_cde <> '0000'
    AND transaction_posted_dt IS NOT NULL
)
SELECT w.window_start, w.window_end, w.last_load_ts,
  count(f.window_start) AS posted_rows,
  count(*) FILTER (WHERE f.record_load_date > CAST(w.last_load_ts AS DATE)) AS late_rows,
  CAST(sum(f.usd_amt) FILTER (WHERE f.record_load_date > CAST(w.last_load_ts AS DATE)) AS DECIMAL(28,2)) AS late_usd
FROM w LEFT JOIN f ON f.window_start = w.window_start AND f.transaction_posted_dt < w.window_end
GROUP BY w.window_start, w.window_end, w.last_load_ts
