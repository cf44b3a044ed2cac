-- Expected rows of the query of the same name, in DuckDB SQL over the
-- tables card_txn, merchant_target, copy_lines and audit_log.
WITH t AS (
  SELECT count(*) AS tgt_rows, CAST(sum(total_usd_amount) AS DECIMAL(38,2)) AS tgt_total_usd,
    CAST(sum(total_tnx_count) AS BIGINT) AS tgt_total_tnx,
    min(first_occur_date) AS min_first_occur, max(last_tnx_date) AS max_last_tnx
  FROM merchant_target
),
e AS (
  SELECT count(DISTINCT concat_ws('|', acquirer_member_id, merchant_ica_nbr, mvv_id, merchant_nbr, merchant_nm, merchant_city_nm, merchant_state_nm, merchant_postal_cde, merchant_country_cde, merchant_sic_cde)) AS expected_rows, CAST(sum(usd_amt) AS DECIMAL(28,2)) AS expected_total_usd,
    count(*) AS expected_total_tnx
  FROM card_txn WHERE merchant_nbr IS NOT NULL AND merchant_nbr <> '000000000000000'
    AND merchant_sic_cde IS NOT NULL AND merchant_sic_cde <> '0000'
)
SELECT tgt_rows, tgt_total_usd, tgt_total_tnx, expected_rows, expected_total_usd, expected_total_tnx,
  tgt_rows IS NOT DISTINCT FROM expected_rows AS rows_match,
  tgt_total_usd IS NOT DISTINCT FROM expected_total_usd AS usd_match,
  tgt_total_tnx IS NOT DISTINCT FROM expected_total_tnx AS tnx_match,
  min_first_occur, max_last_tnx
FROM t, e
