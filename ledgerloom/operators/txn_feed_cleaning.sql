WITH sent AS (SELECT *, count(*) OVER (PARTITION BY txn_id) AS deliveries FROM txn_feed),
clean AS (SELECT * FROM sent QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY delivery_id DESC) = 1)
SELECT txn_id, delivery_id, acquirer_member_id, merchant_ica_nbr, mvv_id, merchant_nbr, merchant_nm, merchant_city_nm,
       merchant_state_nm, merchant_postal_cde, merchant_country_cde, merchant_sic_cde, business_card_account_nbr,
       usd_amt, transaction_posted_dt, record_load_date, deliveries,
       count(*) OVER (PARTITION BY acquirer_member_id, merchant_ica_nbr, mvv_id, merchant_nbr, merchant_nm,
                      merchant_city_nm, merchant_state_nm, merchant_postal_cde, merchant_country_cde,
                      merchant_sic_cde, business_card_account_nbr, usd_amt, transaction_posted_dt) - 1 AS twin_purchases
FROM clean
