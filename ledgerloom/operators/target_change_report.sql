-- Expected rows of the query of the same name, in DuckDB SQL over the
-- tables card_txn, merchant_target, copy_lines and audit_log.
-- The frozen target against the full-range full refresh of it.
WITH facts AS (
  SELECT * FROM card_txn
  WHERE merchant_nbr IS NOT NULL AND merchant_nbr <> '000000000000000'
    AND merchant_sic_cde IS NOT NULL AND merchant_sic_cde <> '0000'
    AND transaction_posted_dt >= DATE '1970-01-01' AND transaction_posted_dt < DATE '2100-01-01'
),
rolled AS (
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
),
incoming AS (
  SELECT * FROM rolled
  QUALIFY row_number() OVER (PARTITION BY party_id ORDER BY total_tnx_count DESC, acquirer_member_id ASC NULLS FIRST, merchant_ica_nbr ASC NULLS FIRST, mvv_id ASC NULLS FIRST, merchant_nbr ASC NULLS FIRST, merchant_nm ASC NULLS FIRST, merchant_city_nm ASC NULLS FIRST, merchant_state_nm ASC NULLS FIRST, merchant_postal_cde ASC NULLS FIRST, merchant_country_cde ASC NULLS FIRST, merchant_sic_cde ASC NULLS FIRST) = 1
),
after AS (
SELECT t.* FROM merchant_target t
WHERE NOT EXISTS (SELECT 1 FROM incoming i WHERE i.party_id = t.party_id)
UNION ALL
SELECT * FROM incoming
),
j AS (
  SELECT coalesce(a.party_id, b.party_id) AS party_id, b.party_id IS NULL AS is_new,
    CAST(b.card_network IS DISTINCT FROM a.card_network AS INTEGER) + CAST(b.acquirer_member_id IS DISTINCT FROM a.acquirer_member_id AS INTEGER) + CAST(b.merchant_ica_nbr IS DISTINCT FROM a.merchant_ica_nbr AS INTEGER) + CAST(b.mvv_id IS DISTINCT FROM a.mvv_id AS INTEGER) + CAST(b.merchant_nbr IS DISTINCT FROM a.merchant_nbr AS INTEGER) + CAST(b.merchant_nm IS DISTINCT FROM a.merchant_nm AS INTEGER) + CAST(b.merchant_city_nm IS DISTINCT FROM a.merchant_city_nm AS INTEGER) + CAST(b.merchant_state_nm IS DISTINCT FROM a.merchant_state_nm AS INTEGER) + CAST(b.merchant_postal_cde IS DISTINCT FROM a.merchant_postal_cde AS INTEGER) + CAST(b.merchant_country_cde IS DISTINCT FROM a.merchant_country_cde AS INTEGER) + CAST(b.merchant_sic_cde IS DISTINCT FROM a.merchant_sic_cde AS INTEGER) + CAST(b.counter_party_cnt IS DISTINCT FROM a.counter_party_cnt AS INTEGER) + CAST(b.total_usd_amount IS DISTINCT FROM a.total_usd_amount AS INTEGER) + CAST(b.total_tnx_count IS DISTINCT FROM a.total_tnx_count AS INTEGER) + CAST(b.last_tnx_date IS DISTINCT FROM a.last_tnx_date AS INTEGER) + CAST(b.record_load_date IS DISTINCT FROM a.record_load_date AS INTEGER) + CAST(b.phone_number IS DISTINCT FROM a.phone_number AS INTEGER) + CAST(b.url IS DISTINCT FROM a.url AS INTEGER) + CAST(b.merchant_address_clean IS DISTINCT FROM a.merchant_address_clean AS INTEGER) + CAST(b.merchant_city_nm_clean IS DISTINCT FROM a.merchant_city_nm_clean AS INTEGER) + CAST(b.merchant_state_nm_clean IS DISTINCT FROM a.merchant_state_nm_clean AS INTEGER) + CAST(b.merchant_country_cde_clean IS DISTINCT FROM a.merchant_country_cde_clean AS INTEGER) + CAST(b.merchant_location_code IS DISTINCT FROM a.merchant_location_code AS INTEGER) + CAST(b.merchant_party_name_clean IS DISTINCT FROM a.merchant_party_name_clean AS INTEGER) + CAST(b.merchant_party_abbriviation IS DISTINCT FROM a.merchant_party_abbriviation AS INTEGER) + CAST(b.merchant_acquirer_abbriviation IS DISTINCT FROM a.merchant_acquirer_abbriviation AS INTEGER) + CAST(b.finstrp_raw_name IS DISTINCT FROM a.finstrp_raw_name AS INTEGER) + CAST(b.fnstrip_party_name_clean IS DISTINCT FROM a.fnstrip_party_name_clean AS INTEGER) + CAST(b.party_name_array IS DISTINCT FROM a.party_name_array AS INTEGER) + CAST(b.party_cleansing_process_date IS DISTINCT FROM a.party_cleansing_process_date AS INTEGER) + CAST(b.party_cleansing_source IS DISTINCT FROM a.party_cleansing_source AS INTEGER) + CAST(b.spgid IS DISTINCT FROM a.spgid AS INTEGER) + CAST(b.spgid_match_validation_code IS DISTINCT FROM a.spgid_match_validation_code AS INTEGER) + CAST(b.spgid_match_validation_date IS DISTINCT FROM a.spgid_match_validation_date AS INTEGER) + CAST(b.spgid_match_validation_id IS DISTINCT FROM a.spgid_match_validation_id AS INTEGER) + CAST(b.spgid_match_resolution_source IS DISTINCT FROM a.spgid_match_resolution_source AS INTEGER) + CAST(b.spgid_match_confidence_score IS DISTINCT FROM a.spgid_match_confidence_score AS INTEGER) + CAST(b.duns_number IS DISTINCT FROM a.duns_number AS INTEGER) + CAST(b.duns_match_validation_code IS DISTINCT FROM a.duns_match_validation_code AS INTEGER) + CAST(b.duns_match_validation_date IS DISTINCT FROM a.duns_match_validation_date AS INTEGER) + CAST(b.duns_match_validation_id IS DISTINCT FROM a.duns_match_validation_id AS INTEGER) + CAST(b.duns_match_resolution_source IS DISTINCT FROM a.duns_match_resolution_source AS INTEGER) + CAST(b.duns_match_confidence_score IS DISTINCT FROM a.duns_match_confidence_score AS INTEGER) + CAST(b.merchant_usb_ac360_arrangement_id IS DISTINCT FROM a.merchant_usb_ac360_arrangement_id AS INTEGER) + CAST(b.merchant_usb_lpid_txt IS DISTINCT FROM a.merchant_usb_lpid_txt AS INTEGER) + CAST(b.merchant_usb_source_type IS DISTINCT FROM a.merchant_usb_source_type AS INTEGER) + CAST(b.merchant_acquirer_duns_number IS DISTINCT FROM a.merchant_acquirer_duns_number AS INTEGER) + CAST(b.merchant_acquirer_duns_match_validation_code IS DISTINCT FROM a.merchant_acquirer_duns_match_validation_code AS INTEGER) + CAST(b.merchant_acquirer_duns_match_validation_date IS DISTINCT FROM a.merchant_acquirer_duns_match_validation_date AS INTEGER) + CAST(b.merchant_acquirer_duns_match_validation_id IS DISTINCT FROM a.merchant_acquirer_duns_match_validation_id AS INTEGER) + CAST(b.merchant_acquirer_duns_match_resolution_source IS DISTINCT FROM a.merchant_acquirer_duns_match_resolution_source AS INTEGER) + CAST(b.merchant_acquirer_duns_match_confidence_score IS DISTINCT FROM a.merchant_acquirer_duns_match_confidence_score AS INTEGER) + CAST(b.merchant_nbr_clean IS DISTINCT FROM a.merchant_nbr_clean AS INTEGER) + CAST(b.first_occur_date IS DISTINCT FROM a.first_occur_date AS INTEGER) AS changed
  FROM merchant_target b FULL OUTER JOIN after a ON a.party_id = b.party_id
)
SELECT party_id,
  CASE WHEN is_new THEN 'added' WHEN changed > 0 THEN 'updated' ELSE 'unchanged' END AS change,
  CAST(CASE WHEN is_new THEN 0 ELSE changed END AS INTEGER) AS changed_cols
FROM j
