-- Expected rows of the query of the same name, in DuckDB SQL over the
-- tables card_txn, merchant_target, copy_lines and audit_log.
-- The ten busiest key texts over the full range.
WITH facts AS (
  SELECT * FROM card_txn
  WHERE merchant_nbr IS NOT NULL AND merchant_nbr <> '000000000000000'
    AND merchant_sic_cde IS NOT NULL AND merchant_sic_cde <> '0000'
    AND transaction_posted_dt >= DATE '1970-01-01' AND transaction_posted_dt < DATE '2100-01-01'
),
c AS (SELECT concat_ws('|', acquirer_member_id, merchant_ica_nbr, mvv_id, merchant_nbr, merchant_nm, merchant_city_nm, merchant_state_nm, merchant_postal_cde, merchant_country_cde, merchant_sic_cde) AS party_id, count(*) AS row_cnt FROM facts GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY row_cnt DESC, party_id ASC) AS INTEGER) AS rank,
  party_id, row_cnt, CAST(row_cnt AS DOUBLE) / (SELECT count(*) FROM facts) AS share
FROM c
ORDER BY row_cnt DESC, party_id ASC
LIMIT 10
