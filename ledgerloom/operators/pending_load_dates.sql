-- Expected rows of the query of the same name, in DuckDB SQL over the
-- tables card_txn, merchant_target, copy_lines and audit_log.
SELECT record_load_date, count(*) AS row_cnt, count(DISTINCT concat_ws('|', acquirer_member_id, merchant_ica_nbr, mvv_id, merchant_nbr, merchant_nm, merchant_city_nm, merchant_state_nm, merchant_postal_cde, merchant_country_cde, merchant_sic_cde)) AS merchant_cnt
FROM card_txn
WHERE merchant_nbr IS NOT NULL AND merchant_nbr <> '000000000000000'
    AND merchant_sic_cde IS NOT NULL AND merchant_sic_cde <> '0000' AND record_load_date IS NOT NULL
  AND record_load_date NOT IN (SELECT record_load_date FROM merchant_target WHERE record_load_date IS NOT NULL)
GROUP BY record_load_date
