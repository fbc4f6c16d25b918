-- The rejected rows with their first and all their reasons.
WITH failed AS (
    SELECT *, concat_ws(',',
        CASE WHEN is_orphan THEN 'orphan_claim_id' END,
        CASE WHEN is_non_numeric THEN 'non_numeric_amount' END,
        CASE WHEN is_negative_or_zero_payment THEN 'negative_or_zero_payment' END,
        CASE WHEN is_date_out_of_bounds THEN 'date_out_of_bounds' END,
        CASE WHEN is_duplicate THEN 'duplicate_transaction' END) AS rules_triggered
    FROM flag_transactions
    WHERE NOT is_valid
)
SELECT transaction_id, claim_id, transaction_date, transaction_type, amount_raw, amount_numeric,
       split_part(rules_triggered, ',', 1) AS rule_name, rules_triggered
FROM failed
