WITH valid AS (
  SELECT *, concat_ws('|', acquirer_member_id, merchant_ica_nbr, mvv_id, merchant_nbr, merchant_nm, merchant_city_nm, merchant_state_nm, merchant_postal_cde, merchant_country_cde, merchant_sic_cde) AS k
  FROM card_txn WHERE merchant_nbr <> '000000000000000' AND merchant_sic_cde <> '0000'
)
SELECT k AS party_id, count(*) FILTER (record_load_date >= DATE '2026-01-01') AS new_rows,
       count(DISTINCT business_card_account_nbr) AS counter_party_cnt,
       CAST(sum(usd_amt) AS DECIMAL(28, 2)) AS total_usd_amount, count(*) AS total_tnx_count,
       max(transaction_posted_dt) AS last_tnx_date, k IN (SELECT party_id FROM merchant_target) AS in_target
FROM valid GROUP BY k HAVING new_rows > 0
