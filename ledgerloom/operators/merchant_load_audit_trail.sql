WITH versions AS (SELECT DISTINCT target_id, version_id FROM target_change),
latest AS (
  SELECT v.target_id, v.version_id, c.party_id, arg_max(c.removed, c.version_id) AS removed
  FROM versions v JOIN target_change c ON c.target_id = v.target_id AND c.version_id <= v.version_id
  GROUP BY ALL
),
sizes AS (SELECT target_id, version_id, count(*) FILTER (NOT removed) AS n FROM latest GROUP BY ALL),
steps AS (
  SELECT target_id, version_id, n AS rows_after,
         coalesce(lag(n) OVER (PARTITION BY target_id ORDER BY version_id), 0) AS rows_before
  FROM sizes
),
logged AS (SELECT DISTINCT * FROM load_run)
SELECT l.*, s.rows_before, s.rows_after,
       CASE WHEN l.version_id IS NULL THEN 'unpublished'
            WHEN s.version_id IS NULL THEN 'missing'
            WHEN l.initial_record_count = s.rows_before AND l.final_record_count = s.rows_after THEN 'match'
            ELSE 'mismatch' END AS result
FROM logged l LEFT JOIN steps s ON s.target_id = l.target_id AND s.version_id = l.version_id
UNION ALL
SELECT NULL, target_id, version_id, NULL, NULL, NULL, NULL, NULL, NULL, rows_before, rows_after, 'unaudited'
FROM steps s
WHERE NOT EXISTS (SELECT 1 FROM logged l WHERE l.target_id = s.target_id AND l.version_id = s.version_id)
