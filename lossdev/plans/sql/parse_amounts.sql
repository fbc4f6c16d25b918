-- The ledger with each amount as keyed and, if it is a plain number that fits, as money.
SELECT transaction_id, claim_id, transaction_date, transaction_type, amount AS amount_raw,
       CASE WHEN regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(amount AS DECIMAL(18, 2)) END
           AS amount_numeric
FROM claims_transactions
