WITH folded AS (SELECT stream_id, max(batch_id) AS last_batch FROM stream_state GROUP BY stream_id),
every AS (
  SELECT stream_id, party_id, business_card_account_nbr, usd_amt, tnx_count, first_tnx_date, last_tnx_date, batch_id
  FROM stream_state
  UNION ALL
  SELECT DISTINCT stream_id, party_id, business_card_account_nbr, usd_amt, tnx_count, first_tnx_date, last_tnx_date,
         batch_id
  FROM stream_staged LEFT JOIN folded USING (stream_id)
  WHERE last_batch IS NULL OR batch_id > last_batch
)
SELECT stream_id, party_id, business_card_account_nbr, CAST(sum(usd_amt) AS DECIMAL(28, 2)) AS usd_amt,
       CAST(sum(tnx_count) AS BIGINT) AS tnx_count, min(first_tnx_date) AS first_tnx_date,
       max(last_tnx_date) AS last_tnx_date, max(batch_id) AS batch_id
FROM every
GROUP BY stream_id, party_id, business_card_account_nbr
