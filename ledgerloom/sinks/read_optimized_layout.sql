-- Expected rows of the query of the same name, in DuckDB SQL over the
-- tables card_txn, merchant_target, copy_lines and audit_log.
-- Every transaction with the first day of its posting month.
SELECT *, CAST(date_trunc('month', transaction_posted_dt) AS DATE) AS posted_month FROM card_txn
