-- Expected rows of the query of the same name, in DuckDB SQL over the
-- tables card_txn, merchant_target, copy_lines and audit_log.
WITH facts AS (
  SELECT * FROM card_txn
  WHERE merchant_nbr IS NOT NULL AND merchant_nbr <> '000000000000000'
    AND merchant_sic_cde IS NOT NULL AND merchant_sic_cde <> '0000'
    AND transaction_posted_dt >= DATE '1970-01-01' AND transaction_posted_dt < DATE '2100-01-01'
),
t AS (SELECT acquirer_member_id, merchant_ica_nbr, mvv_id, merchant_nbr, merchant_nm, merchant_city_nm, merchant_state_nm, merchant_postal_cde, merchant_country_cde, merchant_sic_cde, count(*) AS n FROM facts GROUP BY acquirer_member_id, merchant_ica_nbr, mvv_id, merchant_nbr, merchant_nm, merchant_city_nm, merchant_state_nm, merchant_postal_cde, merchant_country_cde, merchant_sic_cde)
SELECT concat_ws('|', acquirer_member_id, merchant_ica_nbr, mvv_id, merchant_nbr, merchant_nm, merchant_city_nm, merchant_state_nm, merchant_postal_cde, merchant_country_cde, merchant_sic_cde) AS party_id, count(*) AS tuple_cnt, CAST(sum(n) AS BIGINT) AS total_tnx_count
FROM t GROUP BY 1 HAVING count(*) > 1
