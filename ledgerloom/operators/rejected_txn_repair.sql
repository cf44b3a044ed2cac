WITH txn AS (
  SELECT *, coalesce(merchant_nbr, '000000000000000') = '000000000000000' AS rejected
  FROM card_txn WHERE merchant_sic_cde <> '0000'
)
SELECT acquirer_member_id, merchant_ica_nbr, mvv_id, merchant_nm, merchant_city_nm, merchant_state_nm,
       merchant_postal_cde, merchant_country_cde, merchant_sic_cde,
       count(DISTINCT merchant_nbr) FILTER (NOT rejected) AS candidates,
       CASE WHEN count(DISTINCT merchant_nbr) FILTER (NOT rejected) = 1
            THEN max(merchant_nbr) FILTER (NOT rejected) END AS merchant_nbr,
       count(*) FILTER (rejected) AS row_cnt,
       CAST(sum(usd_amt) FILTER (rejected) AS DECIMAL(28, 2)) AS total_usd_amount
FROM txn
GROUP BY acquirer_member_id, merchant_ica_nbr, mvv_id, merchant_nm, merchant_city_nm, merchant_state_nm,
         merchant_postal_cde, merchant_country_cde, merchant_sic_cde
HAVING count(*) FILTER (rejected) > 0
