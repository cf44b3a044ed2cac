-- Expected rows of the query of the same name, in DuckDB SQL over the
-- tables card_txn, merchant_target, copy_lines and audit_log.
SELECT acquirer_member_id, merchant_ica_nbr, mvv_id, merchant_nbr, merchant_nm, merchant_city_nm, merchant_state_nm, merchant_postal_cde, merchant_country_cde, merchant_sic_cde, business_card_account_nbr, usd_amt, transaction_posted_dt, party_id, record_load_date, count(*) AS copies
FROM card_txn
GROUP BY acquirer_member_id, merchant_ica_nbr, mvv_id, merchant_nbr, merchant_nm, merchant_city_nm, merchant_state_nm, merchant_postal_cde, merchant_country_cde, merchant_sic_cde, business_card_account_nbr, usd_amt, transaction_posted_dt, party_id, record_load_date
HAVING count(*) > 1
