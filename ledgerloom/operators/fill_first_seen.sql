-- Expected rows of the query of the same name, in DuckDB SQL over the
-- tables card_txn, merchant_target, copy_lines and audit_log.
-- NULL first-seen dates filled with the earliest posting date of the key text.
WITH p AS (
  SELECT concat_ws('|', acquirer_member_id, merchant_ica_nbr, mvv_id, merchant_nbr, merchant_nm, merchant_city_nm, merchant_state_nm, merchant_postal_cde, merchant_country_cde, merchant_sic_cde) AS party_id, min(transaction_posted_dt) AS first
  FROM card_txn WHERE merchant_nbr IS NOT NULL AND merchant_nbr <> '000000000000000'
    AND merchant_sic_cde IS NOT NULL AND merchant_sic_cde <> '0000'
  GROUP BY 1
)
SELECT t.party_id, t.card_network, t.acquirer_member_id, t.merchant_ica_nbr, t.mvv_id, t.merchant_nbr, t.merchant_nm, t.merchant_city_nm, t.merchant_state_nm, t.merchant_postal_cde, t.merchant_country_cde, t.merchant_sic_cde, t.counter_party_cnt, t.total_usd_amount, t.total_tnx_count, t.last_tnx_date, t.record_load_date, t.phone_number, t.url, t.merchant_address_clean, t.merchant_city_nm_clean, t.merchant_state_nm_clean, t.merchant_country_cde_clean, t.merchant_location_code, t.merchant_party_name_clean, t.merchant_party_abbriviation, t.merchant_acquirer_abbriviation, t.finstrp_raw_name, t.fnstrip_party_name_clean, t.party_name_array, t.party_cleansing_process_date, t.party_cleansing_source, t.spgid, t.spgid_match_validation_code, t.spgid_match_validation_date, t.spgid_match_validation_id, t.spgid_match_resolution_source, t.spgid_match_confidence_score, t.duns_number, t.duns_match_validation_code, t.duns_match_validation_date, t.duns_match_validation_id, t.duns_match_resolution_source, t.duns_match_confidence_score, t.merchant_usb_ac360_arrangement_id, t.merchant_usb_lpid_txt, t.merchant_usb_source_type, t.merchant_acquirer_duns_number, t.merchant_acquirer_duns_match_validation_code, t.merchant_acquirer_duns_match_validation_date, t.merchant_acquirer_duns_match_validation_id, t.merchant_acquirer_duns_match_resolution_source, t.merchant_acquirer_duns_match_confidence_score, t.merchant_nbr_clean, coalesce(t.first_occur_date, p.first) AS first_occur_date
FROM merchant_target t LEFT JOIN p ON p.party_id = t.party_id
