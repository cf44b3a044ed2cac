-- Expected rows of the query of the same name, in DuckDB SQL over the
-- tables card_txn, merchant_target, copy_lines and audit_log.
SELECT concat_ws('', acquirer_member_id, merchant_ica_nbr, mvv_id, merchant_nbr, merchant_nm, merchant_city_nm, merchant_state_nm, merchant_postal_cde, merchant_country_cde, merchant_sic_cde) AS legacy_key,
  count(DISTINCT concat_ws('|', acquirer_member_id, merchant_ica_nbr, mvv_id, merchant_nbr, merchant_nm, merchant_city_nm, merchant_state_nm, merchant_postal_cde, merchant_country_cde, merchant_sic_cde)) AS party_cnt, count(*) AS row_cnt
FROM card_txn WHERE merchant_nbr IS NOT NULL AND merchant_nbr <> '000000000000000'
    AND merchant_sic_cde IS NOT NULL AND merchant_sic_cde <> '0000'
GROUP BY 1 HAVING count(DISTINCT concat_ws('|', acquirer_member_id, merchant_ica_nbr, mvv_id, merchant_nbr, merchant_nm, merchant_city_nm, merchant_state_nm, merchant_postal_cde, merchant_country_cde, merchant_sic_cde)) > 1
