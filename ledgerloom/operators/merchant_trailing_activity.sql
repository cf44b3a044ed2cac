WITH valid AS (
  SELECT concat_ws('|', acquirer_member_id, merchant_ica_nbr, mvv_id, merchant_nbr, merchant_nm, merchant_city_nm, merchant_state_nm, merchant_postal_cde, merchant_country_cde, merchant_sic_cde) AS party_id,
         CAST(date_trunc('month', transaction_posted_dt) AS DATE) AS posted_month, business_card_account_nbr AS account, usd_amt
  FROM card_txn WHERE merchant_nbr <> '000000000000000' AND merchant_sic_cde <> '0000' AND transaction_posted_dt IS NOT NULL
),
months AS (
  SELECT CAST(unnest(generate_series(min(posted_month), max(posted_month), INTERVAL 1 MONTH)) AS DATE) AS month FROM valid
)
SELECT month, party_id, count(DISTINCT account) AS counter_party_cnt,
       CAST(sum(usd_amt) AS DECIMAL(28, 2)) AS total_usd_amount, count(*) AS total_tnx_count,
       count(DISTINCT posted_month) AS active_months
FROM months JOIN valid ON posted_month <= month AND posted_month > month - INTERVAL 12 MONTH
GROUP BY month, party_id
