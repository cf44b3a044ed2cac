WITH streams AS (SELECT stream_id FROM stream_state UNION SELECT stream_id FROM stream_staged)
SELECT stream_id,
       (SELECT max(batch_id) FROM stream_state t WHERE t.stream_id = s.stream_id) AS last_folded_batch,
       (SELECT count(*) FROM stream_state t WHERE t.stream_id = s.stream_id) AS state_rows,
       (SELECT count(DISTINCT batch_id) FROM stream_staged g WHERE g.stream_id = s.stream_id) AS staged_batches,
       (SELECT count(DISTINCT batch_id) FROM stream_staged g WHERE g.stream_id = s.stream_id AND batch_id >
          coalesce((SELECT max(batch_id) FROM stream_state t WHERE t.stream_id = g.stream_id), -1)) AS waiting_batches
FROM streams s
