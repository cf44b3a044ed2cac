-- Expected rows of the query of the same name, in DuckDB SQL over the
-- tables card_txn, merchant_target, copy_lines and audit_log.
SELECT CAST(date_trunc('month', transaction_posted_dt) AS DATE) AS month, count(*) AS row_cnt
FROM card_txn WHERE merchant_nbr IS NOT NULL AND merchant_nbr <> '000000000000000'
    AND merchant_sic_cde IS NOT NULL AND merchant_sic_cde <> '0000'
GROUP BY 1 ORDER BY 1 ASC NULLS LAST
