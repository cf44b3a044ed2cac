-- Expected rows of the query of the same name, in DuckDB SQL over the
-- tables card_txn, merchant_target, copy_lines and audit_log.
-- Loads whose lines, in line_no order, equal those of an earlier load.
WITH c AS (
  SELECT load_id, string_agg(line, chr(1) ORDER BY line_no) AS content, count(*) AS line_cnt
  FROM copy_lines GROUP BY load_id
)
SELECT a.load_id, min(b.load_id) AS original_load_id, a.line_cnt
FROM c a JOIN c b ON a.content = b.content AND a.line_cnt = b.line_cnt AND b.load_id < a.load_id
GROUP BY a.load_id, a.line_cnt
