-- Expected rows of the query of the same name, in DuckDB SQL over the
-- tables card_txn, merchant_target, copy_lines and audit_log.
WITH c AS (
  SELECT count(*) AS total_rows, count(phone_number) AS phone_number, count(url) AS url, count(merchant_address_clean) AS merchant_address_clean, count(merchant_city_nm_clean) AS merchant_city_nm_clean, count(merchant_state_nm_clean) AS merchant_state_nm_clean, count(merchant_country_cde_clean) AS merchant_country_cde_clean, count(merchant_location_code) AS merchant_location_code, count(merchant_party_name_clean) AS merchant_party_name_clean, count(merchant_party_abbriviation) AS merchant_party_abbriviation, count(merchant_acquirer_abbriviation) AS merchant_acquirer_abbriviation, count(finstrp_raw_name) AS finstrp_raw_name, count(fnstrip_party_name_clean) AS fnstrip_party_name_clean, count(party_name_array) AS party_name_array, count(party_cleansing_process_date) AS party_cleansing_process_date, count(party_cleansing_source) AS party_cleansing_source, count(spgid) AS spgid, count(spgid_match_validation_code) AS spgid_match_validation_code, count(spgid_match_validation_date) AS spgid_match_validation_date, count(spgid_match_validation_id) AS spgid_match_validation_id, count(spgid_match_resolution_source) AS spgid_match_resolution_source, count(spgid_match_confidence_score) AS spgid_match_confidence_score, count(duns_number) AS duns_number, count(duns_match_validation_code) AS duns_match_validation_code, count(duns_match_validation_date) AS duns_match_validation_date, count(duns_match_validation_id) AS duns_match_validation_id, count(duns_match_resolution_source) AS duns_match_resolution_source, count(duns_match_confidence_score) AS duns_match_confidence_score, count(merchant_usb_ac360_arrangement_id) AS merchant_usb_ac360_arrangement_id, count(merchant_usb_lpid_txt) AS merchant_usb_lpid_txt, count(merchant_usb_source_type) AS merchant_usb_source_type, count(merchant_acquirer_duns_number) AS merchant_acquirer_duns_number, count(merchant_acquirer_duns_match_validation_code) AS merchant_acquirer_duns_match_validation_code, count(merchant_acquirer_duns_match_validation_date) AS merchant_acquirer_duns_match_validation_date, count(merchant_acquirer_duns_match_validation_id) AS merchant_acquirer_duns_match_validation_id, count(merchant_acquirer_duns_match_resolution_source) AS merchant_acquirer_duns_match_resolution_source, count(merchant_acquirer_duns_match_confidence_score) AS merchant_acquirer_duns_match_confidence_score, count(merchant_nbr_clean) AS merchant_nbr_clean
  FROM merchant_target
)
SELECT column_name, CAST(filled_cnt AS BIGINT) AS filled_cnt,
  CASE WHEN total_rows > 0 THEN CAST(filled_cnt AS DOUBLE) / total_rows END AS filled_share
FROM c UNPIVOT (filled_cnt FOR column_name IN (phone_number, url, merchant_address_clean, merchant_city_nm_clean, merchant_state_nm_clean, merchant_country_cde_clean, merchant_location_code, merchant_party_name_clean, merchant_party_abbriviation, merchant_acquirer_abbriviation, finstrp_raw_name, fnstrip_party_name_clean, party_name_array, party_cleansing_process_date, party_cleansing_source, spgid, spgid_match_validation_code, spgid_match_validation_date, spgid_match_validation_id, spgid_match_resolution_source, spgid_match_confidence_score, duns_number, duns_match_validation_code, duns_match_validation_date, duns_match_validation_id, duns_match_resolution_source, duns_match_confidence_score, merchant_usb_ac360_arrangement_id, merchant_usb_lpid_txt, merchant_usb_source_type, merchant_acquirer_duns_number, merchant_acquirer_duns_match_validation_code, merchant_acquirer_duns_match_validation_date, merchant_acquirer_duns_match_validation_id, merchant_acquirer_duns_match_resolution_source, merchant_acquirer_duns_match_confidence_score, merchant_nbr_clean))
