-- Expected rows of the query of the same name, in DuckDB SQL over the
-- tables card_txn, merchant_target, copy_lines and audit_log.
SELECT count(*) AS row_cnt,
  count(*) FILTER (WHERE party_id IS NULL) AS null_keys,
  (SELECT count(*) FROM (SELECT party_id FROM merchant_target WHERE party_id IS NOT NULL GROUP BY party_id HAVING count(*) > 1)) AS repeated_keys,
  count(*) FILTER (WHERE party_id IS NOT NULL AND party_id <> concat_ws('|', acquirer_member_id, merchant_ica_nbr, mvv_id, merchant_nbr, merchant_nm, merchant_city_nm, merchant_state_nm, merchant_postal_cde, merchant_country_cde, merchant_sic_cde)) AS mismatched_keys,
  count(*) FILTER (WHERE record_load_date IS NULL) AS null_load_dates
FROM merchant_target
