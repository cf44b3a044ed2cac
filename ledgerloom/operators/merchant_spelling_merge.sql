WITH valid AS (
  SELECT *, concat_ws('|', acquirer_member_id, merchant_ica_nbr, mvv_id, merchant_nbr, merchant_nm, merchant_city_nm, merchant_state_nm, merchant_postal_cde, merchant_country_cde, merchant_sic_cde) AS k
  FROM card_txn WHERE merchant_nbr <> '000000000000000' AND merchant_sic_cde <> '0000'
),
spelling AS (SELECT merchant_nbr, k, count(*) AS n FROM valid GROUP BY ALL),
main AS (
  SELECT merchant_nbr, k AS party_id, count(*) OVER (PARTITION BY merchant_nbr) AS spellings
  FROM spelling QUALIFY row_number() OVER (PARTITION BY merchant_nbr ORDER BY n DESC, k) = 1
),
ids AS (
  SELECT merchant_nbr,
         CASE WHEN count(DISTINCT t.spgid) = 1 THEN max(t.spgid) END AS spgid,
         CASE WHEN count(DISTINCT t.duns_number) = 1 THEN max(t.duns_number) END AS duns_number
  FROM spelling s JOIN (SELECT party_id, spgid, duns_number FROM merchant_target) t ON t.party_id = s.k
  GROUP BY merchant_nbr
)
SELECT merchant_nbr, max(party_id) AS party_id, max(spellings) AS spellings,
       count(DISTINCT business_card_account_nbr) AS counter_party_cnt,
       CAST(sum(usd_amt) AS DECIMAL(28, 2)) AS total_usd_amount, count(*) AS total_tnx_count,
       min(transaction_posted_dt) AS first_occur_date, max(transaction_posted_dt) AS last_tnx_date,
       max(spgid) AS spgid, max(duns_number) AS duns_number
FROM (SELECT merchant_nbr, business_card_account_nbr, usd_amt, transaction_posted_dt FROM valid)
JOIN main USING (merchant_nbr) LEFT JOIN ids USING (merchant_nbr)
GROUP BY merchant_nbr
