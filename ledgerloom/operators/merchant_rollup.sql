-- Expected rows of the query of the same name, in DuckDB SQL over the
-- tables card_txn, merchant_target, copy_lines and audit_log.
-- All valid transactions rolled up per merchant tuple, loaded on 2026-01-01.
WITH facts AS (
  SELECT * FROM card_txn
  WHERE merchant_nbr IS NOT NULL AND merchant_nbr <> '000000000000000'
    AND merchant_sic_cde IS NOT NULL AND merchant_sic_cde <> '0000'
    AND transaction_posted_dt >= DATE '1970-01-01' AND transaction_posted_dt < DATE '2100-01-01'
)
SELECT
  concat_ws('|', acquirer_member_id, merchant_ica_nbr, mvv_id, merchant_nbr, merchant_nm, merchant_city_nm, merchant_state_nm, merchant_postal_cde, merchant_country_cde, merchant_sic_cde) AS party_id,
  CAST(NULL AS VARCHAR) AS card_network,
  acquirer_member_id, merchant_ica_nbr, mvv_id, merchant_nbr, merchant_nm, merchant_city_nm, merchant_state_nm, merchant_postal_cde, merchant_country_cde, merchant_sic_cde,
  count(DISTINCT business_card_account_nbr) AS counter_party_cnt,
  CAST(sum(usd_amt) AS DECIMAL(28,2)) AS total_usd_amount,
  count(*) AS total_tnx_count,
  max(transaction_posted_dt) AS last_tnx_date,
  DATE '2026-01-01' AS record_load_date,
  CAST(NULL AS VARCHAR) AS phone_number,
  CAST(NULL AS VARCHAR) AS url,
  CAST(NULL AS VARCHAR) AS merchant_address_clean,
  CAST(NULL AS VARCHAR) AS merchant_city_nm_clean,
  CAST(NULL AS VARCHAR) AS merchant_state_nm_clean,
  CAST(NULL AS VARCHAR) AS merchant_country_cde_clean,
  CAST(NULL AS VARCHAR) AS merchant_location_code,
  CAST(NULL AS VARCHAR) AS merchant_party_name_clean,
  CAST(NULL AS VARCHAR) AS merchant_party_abbriviation,
  CAST(NULL AS VARCHAR) AS merchant_acquirer_abbriviation,
  CAST(NULL AS VARCHAR) AS finstrp_raw_name,
  CAST(NULL AS VARCHAR) AS fnstrip_party_name_clean,
  CAST(NULL AS VARCHAR) AS party_name_array,
  CAST(NULL AS DATE) AS party_cleansing_process_date,
  CAST(NULL AS VARCHAR) AS party_cleansing_source,
  CAST(NULL AS VARCHAR) AS spgid,
  CAST(NULL AS VARCHAR) AS spgid_match_validation_code,
  CAST(NULL AS DATE) AS spgid_match_validation_date,
  CAST(NULL AS VARCHAR) AS spgid_match_validation_id,
  CAST(NULL AS VARCHAR) AS spgid_match_resolution_source,
  CAST(NULL AS DOUBLE) AS spgid_match_confidence_score,
  CAST(NULL AS VARCHAR) AS duns_number,
  CAST(NULL AS VARCHAR) AS duns_match_validation_code,
  CAST(NULL AS DATE) AS duns_match_validation_date,
  CAST(NULL AS VARCHAR) AS duns_match_validation_id,
  CAST(NULL AS VARCHAR) AS duns_match_resolution_source,
  CAST(NULL AS DOUBLE) AS duns_match_confidence_score,
  CAST(NULL AS VARCHAR) AS merchant_usb_ac360_arrangement_id,
  CAST(NULL AS VARCHAR) AS merchant_usb_lpid_txt,
  CAST(NULL AS VARCHAR) AS merchant_usb_source_type,
  CAST(NULL AS VARCHAR) AS merchant_acquirer_duns_number,
  CAST(NULL AS VARCHAR) AS merchant_acquirer_duns_match_validation_code,
  CAST(NULL AS DATE) AS merchant_acquirer_duns_match_validation_date,
  CAST(NULL AS VARCHAR) AS merchant_acquirer_duns_match_validation_id,
  CAST(NULL AS VARCHAR) AS merchant_acquirer_duns_match_resolution_source,
  CAST(NULL AS DOUBLE) AS merchant_acquirer_duns_match_confidence_score,
  CAST(NULL AS VARCHAR) AS merchant_nbr_clean,
  min(transaction_posted_dt) AS first_occur_date
FROM facts
GROUP BY acquirer_member_id, merchant_ica_nbr, mvv_id, merchant_nbr, merchant_nm, merchant_city_nm, merchant_state_nm, merchant_postal_cde, merchant_country_cde, merchant_sic_cde
