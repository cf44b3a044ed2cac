-- Expected rows of the query of the same name, in DuckDB SQL over the
-- tables card_txn, merchant_target, copy_lines and audit_log.
-- Row counts of the three sandbox copies equal those of their sources.
SELECT 'card_txn_sandbox' AS copy_name, 'card_txn' AS source_table, count(*) AS row_count FROM card_txn
UNION ALL
SELECT 'merchant_target_frozen', 'merchant_target', count(*) FROM merchant_target
UNION ALL
SELECT 'merchant_target_sandbox', 'merchant_target', count(*) FROM merchant_target
