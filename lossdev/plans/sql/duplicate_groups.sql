-- The sets of raw rows that say the same thing.
SELECT claim_id, transaction_date, transaction_type, amount, count(*) AS row_count,
       string_agg(transaction_id, ',' ORDER BY transaction_id) AS transaction_ids
FROM claims_transactions
GROUP BY claim_id, transaction_date, transaction_type, amount
HAVING count(*) > 1
