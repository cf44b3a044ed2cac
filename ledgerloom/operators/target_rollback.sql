WITH kept AS (
  SELECT * FROM target_change c
  WHERE version_id < (SELECT max(version_id) FROM target_change m WHERE m.target_id = c.target_id)
)
SELECT target_id, party_id, version_id, counter_party_cnt, total_usd_amount, total_tnx_count, last_tnx_date
FROM kept
QUALIFY row_number() OVER (PARTITION BY target_id, party_id ORDER BY version_id DESC) = 1 AND NOT removed
