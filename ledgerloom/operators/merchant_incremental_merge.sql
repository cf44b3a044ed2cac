-- Expected rows of the query of the same name, in DuckDB SQL over the
-- tables card_txn, merchant_target, copy_lines and audit_log.
-- New facts are those whose load date is NOT IN the target's load dates; their new
-- key texts are inserted, then all target keys with facts get fresh metrics and a
-- filled first-seen date.
WITH valid AS (
  SELECT *, concat_ws('|', acquirer_member_id, merchant_ica_nbr, mvv_id, merchant_nbr, merchant_nm, merchant_city_nm, merchant_state_nm, merchant_postal_cde, merchant_country_cde, merchant_sic_cde) AS key_text FROM card_txn WHERE merchant_nbr IS NOT NULL AND merchant_nbr <> '000000000000000'
    AND merchant_sic_cde IS NOT NULL AND merchant_sic_cde <> '0000'
),
flagged AS (
  SELECT *,
    (record_load_date IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM merchant_target WHERE record_load_date IS NULL)
     AND record_load_date NOT IN (SELECT record_load_date FROM merchant_target WHERE record_load_date IS NOT NULL)) AS is_new
  FROM valid
),
p AS (
  SELECT key_text AS party_id,
  count(DISTINCT business_card_account_nbr) AS cnt,
  CAST(sum(usd_amt) AS DECIMAL(28,2)) AS amt,
  count(*) AS n,
  max(transaction_posted_dt) AS last,
  min(transaction_posted_dt) AS first,
  bool_or(is_new) AS any_new
  FROM flagged GROUP BY key_text
),
k AS (
  SELECT key_text AS party_id, acquirer_member_id, merchant_ica_nbr, mvv_id, merchant_nbr, merchant_nm, merchant_city_nm, merchant_state_nm, merchant_postal_cde, merchant_country_cde, merchant_sic_cde FROM (
    SELECT key_text, acquirer_member_id, merchant_ica_nbr, mvv_id, merchant_nbr, merchant_nm, merchant_city_nm, merchant_state_nm, merchant_postal_cde, merchant_country_cde, merchant_sic_cde, count(*) AS total_tnx_count FROM flagged GROUP BY key_text, acquirer_member_id, merchant_ica_nbr, mvv_id, merchant_nbr, merchant_nm, merchant_city_nm, merchant_state_nm, merchant_postal_cde, merchant_country_cde, merchant_sic_cde
  )
  QUALIFY row_number() OVER (PARTITION BY key_text ORDER BY total_tnx_count DESC, acquirer_member_id ASC NULLS FIRST, merchant_ica_nbr ASC NULLS FIRST, mvv_id ASC NULLS FIRST, merchant_nbr ASC NULLS FIRST, merchant_nm ASC NULLS FIRST, merchant_city_nm ASC NULLS FIRST, merchant_state_nm ASC NULLS FIRST, merchant_postal_cde ASC NULLS FIRST, merchant_country_cde ASC NULLS FIRST, merchant_sic_cde ASC NULLS FIRST) = 1
)
SELECT t.party_id, t.card_network, t.acquirer_member_id, t.merchant_ica_nbr, t.mvv_id, t.merchant_nbr, t.merchant_nm, t.merchant_city_nm, t.merchant_state_nm, t.merchant_postal_cde, t.merchant_country_cde, t.merchant_sic_cde, CASE WHEN p.party_id IS NOT NULL THEN p.cnt ELSE t.counter_party_cnt END AS counter_party_cnt, CASE WHEN p.party_id IS NOT NULL THEN p.amt ELSE t.total_usd_amount END AS total_usd_amount, CASE WHEN p.party_id IS NOT NULL THEN p.n ELSE t.total_tnx_count END AS total_tnx_count, CASE WHEN p.party_id IS NOT NULL THEN p.last ELSE t.last_tnx_date END AS last_tnx_date, t.record_load_date, t.phone_number, t.url, t.merchant_address_clean, t.merchant_city_nm_clean, t.merchant_state_nm_clean, t.merchant_country_cde_clean, t.merchant_location_code, t.merchant_party_name_clean, t.merchant_party_abbriviation, t.merchant_acquirer_abbriviation, t.finstrp_raw_name, t.fnstrip_party_name_clean, t.party_name_array, t.party_cleansing_process_date, t.party_cleansing_source, t.spgid, t.spgid_match_validation_code, t.spgid_match_validation_date, t.spgid_match_validation_id, t.spgid_match_resolution_source, t.spgid_match_confidence_score, t.duns_number, t.duns_match_validation_code, t.duns_match_validation_date, t.duns_match_validation_id, t.duns_match_resolution_source, t.duns_match_confidence_score, t.merchant_usb_ac360_arrangement_id, t.merchant_usb_lpid_txt, t.merchant_usb_source_type, t.merchant_acquirer_duns_number, t.merchant_acquirer_duns_match_validation_code, t.merchant_acquirer_duns_match_validation_date, t.merchant_acquirer_duns_match_validation_id, t.merchant_acquirer_duns_match_resolution_source, t.merchant_acquirer_duns_match_confidence_score, t.merchant_nbr_clean, coalesce(t.first_occur_date, p.first) AS first_occur_date
FROM merchant_target t LEFT JOIN p ON p.party_id = t.party_id
UNION ALL
SELECT p.party_id, CAST(NULL AS VARCHAR) AS card_network, k.acquirer_member_id, k.merchant_ica_nbr, k.mvv_id, k.merchant_nbr, k.merchant_nm, k.merchant_city_nm, k.merchant_state_nm, k.merchant_postal_cde, k.merchant_country_cde, k.merchant_sic_cde, p.cnt AS counter_party_cnt, p.amt AS total_usd_amount, p.n AS total_tnx_count, p.last AS last_tnx_date, DATE '2026-01-01' AS record_load_date, CAST(NULL AS VARCHAR) AS phone_number, CAST(NULL AS VARCHAR) AS url, CAST(NULL AS VARCHAR) AS merchant_address_clean, CAST(NULL AS VARCHAR) AS merchant_city_nm_clean, CAST(NULL AS VARCHAR) AS merchant_state_nm_clean, CAST(NULL AS VARCHAR) AS merchant_country_cde_clean, CAST(NULL AS VARCHAR) AS merchant_location_code, CAST(NULL AS VARCHAR) AS merchant_party_name_clean, CAST(NULL AS VARCHAR) AS merchant_party_abbriviation, CAST(NULL AS VARCHAR) AS merchant_acquirer_abbriviation, CAST(NULL AS VARCHAR) AS finstrp_raw_name, CAST(NULL AS VARCHAR) AS fnstrip_party_name_clean, CAST(NULL AS VARCHAR) AS party_name_array, CAST(NULL AS DATE) AS party_cleansing_process_date, CAST(NULL AS VARCHAR) AS party_cleansing_source, CAST(NULL AS VARCHAR) AS spgid, CAST(NULL AS VARCHAR) AS spgid_match_validation_code, CAST(NULL AS DATE) AS spgid_match_validation_date, CAST(NULL AS VARCHAR) AS spgid_match_validation_id, CAST(NULL AS VARCHAR) AS spgid_match_resolution_source, CAST(NULL AS DOUBLE) AS spgid_match_confidence_score, CAST(NULL AS VARCHAR) AS duns_number, CAST(NULL AS VARCHAR) AS duns_match_validation_code, CAST(NULL AS DATE) AS duns_match_validation_date, CAST(NULL AS VARCHAR) AS duns_match_validation_id, CAST(NULL AS VARCHAR) AS duns_match_resolution_source, CAST(NULL AS DOUBLE) AS duns_match_confidence_score, CAST(NULL AS VARCHAR) AS merchant_usb_ac360_arrangement_id, CAST(NULL AS VARCHAR) AS merchant_usb_lpid_txt, CAST(NULL AS VARCHAR) AS merchant_usb_source_type, CAST(NULL AS VARCHAR) AS merchant_acquirer_duns_number, CAST(NULL AS VARCHAR) AS merchant_acquirer_duns_match_validation_code, CAST(NULL AS DATE) AS merchant_acquirer_duns_match_validation_date, CAST(NULL AS VARCHAR) AS merchant_acquirer_duns_match_validation_id, CAST(NULL AS VARCHAR) AS merchant_acquirer_duns_match_resolution_source, CAST(NULL AS DOUBLE) AS merchant_acquirer_duns_match_confidence_score, CAST(NULL AS VARCHAR) AS merchant_nbr_clean, p.first AS first_occur_date
FROM p JOIN k ON k.party_id = p.party_id
WHERE p.any_new AND NOT EXISTS (SELECT 1 FROM merchant_target t WHERE t.party_id = p.party_id)
