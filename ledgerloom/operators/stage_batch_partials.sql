-- Expected rows of the query of the same name, in DuckDB SQL over the
-- tables card_txn, merchant_target, copy_lines and audit_log.
-- Weekly partials at account grain, 2024-01-01 to 2026-01-01.
WITH facts AS (
  SELECT * FROM card_txn
  WHERE merchant_nbr IS NOT NULL AND merchant_nbr <> '000000000000000'
    AND merchant_sic_cde IS NOT NULL AND merchant_sic_cde <> '0000'
    AND transaction_posted_dt >= DATE '2024-01-01' AND transaction_posted_dt < DATE '2026-01-01'
),
tagged AS (SELECT *, CAST(DATE '2024-01-01' + CAST(floor(datediff('day', DATE '2024-01-01', transaction_posted_dt) / 7) * 7 AS INTEGER) AS DATE) AS batch_start FROM facts)
SELECT
  batch_start,
  acquirer_member_id, merchant_ica_nbr, mvv_id, merchant_nbr, merchant_nm, merchant_city_nm, merchant_state_nm, merchant_postal_cde, merchant_country_cde, merchant_sic_cde,
  business_card_account_nbr,
  CAST(sum(usd_amt) AS DECIMAL(28,2)) AS usd_sum,
  count(*) AS row_cnt,
  min(transaction_posted_dt) AS first_dt,
  max(transaction_posted_dt) AS last_dt
FROM tagged
GROUP BY batch_start, acquirer_member_id, merchant_ica_nbr, mvv_id, merchant_nbr, merchant_nm, merchant_city_nm, merchant_state_nm, merchant_postal_cde, merchant_country_cde, merchant_sic_cde, business_card_account_nbr
