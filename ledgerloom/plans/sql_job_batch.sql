WITH dated AS (
  SELECT * FROM card_txn WHERE transaction_posted_dt >= DATE '1970-01-01' AND transaction_posted_dt < DATE '2100-01-01'
)
SELECT 1 AS job_no, 'by_category' AS job_name, 'SUCCESS' AS run_status,
       count(DISTINCT coalesce(merchant_sic_cde, 'null')) AS target_rows, count(*) AS total_tnx_count FROM dated
UNION ALL
SELECT 2, 'by_country', 'SUCCESS', count(DISTINCT coalesce(merchant_country_cde, 'null')), count(*) FROM dated
UNION ALL
SELECT 3, 'broken', 'FAILED', NULL, NULL
UNION ALL
SELECT 4, 'by_load_date', 'SUCCESS', count(DISTINCT coalesce(CAST(record_load_date AS VARCHAR), 'null')), count(*) FROM dated
