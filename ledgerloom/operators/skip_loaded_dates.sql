-- Expected rows of the query of the same name, in DuckDB SQL over the
-- tables card_txn, merchant_target, copy_lines and audit_log.
-- Transactions whose load date is NOT IN the target's load dates.
SELECT * FROM card_txn
WHERE record_load_date NOT IN (SELECT record_load_date FROM merchant_target)
