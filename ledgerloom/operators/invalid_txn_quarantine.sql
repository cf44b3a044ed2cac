-- Expected rows of the query of the same name, in DuckDB SQL over the
-- tables card_txn, merchant_target, copy_lines and audit_log.
SELECT * FROM (
  SELECT *,
    CASE WHEN merchant_nbr IS NULL THEN 'merchant_nbr_null'
         WHEN merchant_nbr = '000000000000000' THEN 'merchant_nbr_zero'
         WHEN merchant_sic_cde IS NULL THEN 'sic_null'
         WHEN merchant_sic_cde = '0000' THEN 'sic_zero' END AS reason
  FROM card_txn
) WHERE reason IS NOT NULL
