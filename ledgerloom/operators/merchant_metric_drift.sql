-- Expected rows of the query of the same name, in DuckDB SQL over the
-- tables card_txn, merchant_target, copy_lines and audit_log.
WITH p AS (
  SELECT concat_ws('|', acquirer_member_id, merchant_ica_nbr, mvv_id, merchant_nbr, merchant_nm, merchant_city_nm, merchant_state_nm, merchant_postal_cde, merchant_country_cde, merchant_sic_cde) AS party_id,
    count(DISTINCT business_card_account_nbr) AS counter_party_cnt,
    CAST(sum(usd_amt) AS DECIMAL(28,2)) AS total_usd_amount,
    count(*) AS total_tnx_count,
    max(transaction_posted_dt) AS last_tnx_date
  FROM card_txn WHERE merchant_nbr IS NOT NULL AND merchant_nbr <> '000000000000000'
    AND merchant_sic_cde IS NOT NULL AND merchant_sic_cde <> '0000' GROUP BY 1
)
SELECT t.party_id, t.counter_party_cnt AS old_counter_party_cnt, p.counter_party_cnt AS new_counter_party_cnt, t.total_usd_amount AS old_total_usd_amount, p.total_usd_amount AS new_total_usd_amount, t.total_tnx_count AS old_total_tnx_count, p.total_tnx_count AS new_total_tnx_count, t.last_tnx_date AS old_last_tnx_date, p.last_tnx_date AS new_last_tnx_date
FROM merchant_target t JOIN p ON p.party_id = t.party_id
WHERE t.counter_party_cnt IS DISTINCT FROM p.counter_party_cnt OR t.total_usd_amount IS DISTINCT FROM p.total_usd_amount OR t.total_tnx_count IS DISTINCT FROM p.total_tnx_count OR t.last_tnx_date IS DISTINCT FROM p.last_tnx_date
